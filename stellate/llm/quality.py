"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit for each failed rule; policies are versioned sets of rules, applied
and compared later by bit operations alone, without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.corpus import read_documents

SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8

# A rule's bit is its position here; new rules go to the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "capitals": "10 * n_capitals > 4 * word_chars",
}
MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")
# Policies name the rules they apply. Published versions are never changed.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length", "capitals"),
}
CURRENT_POLICY = "2"


def _words(text: str) -> Column:
    return F.filter(F.split(F.col(text), SPACE, -1), lambda word: word != "")


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements that the rules use in place of ``text``.

    A null text measures like an empty one: zero everywhere. Columns named like
    a measurement are replaced.
    """
    columns = [c for c in docs.columns if c not in ("text", *MEASUREMENTS)]
    split = docs.select(*columns, F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {
            "_words": _words("text"),
            "_lines": F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    # One hash for each window of eight words, in order.
    windows = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("_words") - WINDOW_WORDS + 1, F.lit(1))),
        lambda i: F.xxhash64(F.slice("_words", i, WINDOW_WORDS)),
    )
    hashed = split.withColumn("_windows", windows)
    # Sorted by (hash, place), equal windows are neighbours. Most texts repeat
    # no window and skip the sort.
    places = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    hash_at = lambda k: F.get("_places", k)["h"]
    repeated = F.transform(
        "_places", lambda p, k: F.when((p["h"] == hash_at(k - 1)) | (p["h"] == hash_at(k + 1)), p["i"])
    )
    found = hashed.withColumn("_places", places).withColumn("_repeated", F.sort_array(F.array_compact(repeated)))
    # Each repeated window adds the words that the one before it didn't cover.
    added = F.transform(
        "_repeated",
        lambda i, k: F.when(k == 0, WINDOW_WORDS).otherwise(F.least(i - F.get("_repeated", k - 1), F.lit(WINDOW_WORDS))),
    )
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")),
        "n_capitals": F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(F.aggregate(added, F.lit(0), lambda total, n: total + n), F.lit(0)),
    }
    return found.select(*columns, *[c.cast("long").alias(name) for name, c in counts.items()])


def rule_bit(name: str) -> int:
    """The ledger bit of a rule."""
    return 1 << list(RULES).index(name)


def policy_mask(version: str) -> int:
    """The bits of all rules that a policy applies."""
    return sum(rule_bit(name) for name in POLICIES[version])


def quality_ledger(docs: DataFrame) -> DataFrame:
    """One row for each document: its other columns, the measurements, and ``failed`` with the bits of the failed rules."""
    failed = sum((F.when(F.expr(rule), F.lit(rule_bit(name))).otherwise(F.lit(0)) for name, rule in RULES.items()), F.lit(0))
    return measure(docs.drop("failed")).withColumn("failed", failed.cast("long"))


def passes(version: str = CURRENT_POLICY) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(version))) == 0


def rule_ablation(ledger: DataFrame, version: str = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those kept if the policy went without it.

    Documents are first counted by their failure bits, so the comparison works
    on at most one row for each combination of rules. An empty ledger gives
    zeros.
    """
    mask = policy_mask(version)
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_bit(r)).cast("long").alias("bit")) for r in POLICIES[version]])
    names = ledger.sparkSession.range(1).select(F.explode(rules).alias("r")).select("r.*")
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
    return (
        names.join(patterns, F.col("bits").bitwiseAND(F.col("bit")) != 0, "left")
        .groupBy("rule")
        .agg(count(F.lit(True)).alias("n_failed"), count(F.col("bits") == F.col("bit")).alias("n_only_this"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdicts of the current policy for the whole ``documents`` table."""
    ledger = quality_ledger(read_documents(spark, folder).select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        (~passes("base")).alias("base_failed"),
        passes().alias("kept"),
        "failed",
    )
