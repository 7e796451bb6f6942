"""Parsing raw accident CSV lines against the declared raw schema.

Input is one row per physical line: ``file_name``, ``line_no`` (1-based) and
``line``. Lines are judged with JVM-side regular expressions only, so parsing
stays inside whole-stage code generation and works the same on a batch table
of lines or on a stream of landed files.

Rules:

* One trailing carriage return is stripped from every line, and a byte-order
  mark from the start of line 1.
* Line 1 of each file is the header; empty lines are skipped.
* A data line is CSV: comma separated, a field in double quotes may hold
  commas, and a doubled quote inside it is one quote. It is good when it has
  exactly nine fields, a timestamp ``yyyy-MM-dd HH:mm:ss`` that is a real
  calendar time, a duration that is empty or digits with an optional point
  and fraction, and an empty or integer night flag and vehicle count.
* Empty fields become null; text is kept exactly, without trimming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.schema import RAW_COLUMNS

# One CSV field: a quoted field with doubled inner quotes, or unquoted text
# without commas or quotes. The possessive repeat keeps long fields off the stack.
FIELD_PATTERN = r'("(?:[^"]|"")*+"|[^,"]*)'
# A whole line of exactly nine fields. \z anchors at the very end, so a
# remaining carriage return is not mistaken for a line end.
LINE_PATTERN = "^" + FIELD_PATTERN + ("," + FIELD_PATTERN) * (len(RAW_COLUMNS) - 1) + r"\z"
# A field preceded by its separator; applied to "," + line.
TOKEN_PATTERN = "," + FIELD_PATTERN
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
BYTE_ORDER_MARK = "\ufeff"

# Outcome of judging a line: a loaded record, a quarantined data line, or a
# header or empty line that is neither.
GOOD, BAD, SKIPPED = "good", "bad", "skipped"


def _unquote(token: Column) -> Column:
    inner = F.substring(token, 2, F.length(token) - 2)
    text = F.when(token.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(token)
    return F.when(text != "", text)


def _timestamp(text: Column) -> Column:
    parts = [F.substring(text, pos, n).cast("int") for pos, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))]
    seconds = F.substring(text, 18, 2).cast("int")
    valid = text.rlike(TIMESTAMP_PATTERN) & (seconds < 60)
    return F.when(valid, F.try_make_timestamp_ntz(*parts, seconds.cast("decimal(8,6)")))


def judge_lines(lines: DataFrame) -> DataFrame:
    """Add the judgement of every line.

    Added columns: ``is_data`` (a non-empty line after the header), ``good``
    and the nine typed raw columns (null unless ``good``). Each step is its
    own projection, so every sub-expression is evaluated once per line.
    """
    keep = [F.col(c) for c in lines.columns]
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")).otherwise(text)
    staged = lines.select(*keep, text.alias("_text"))
    staged = staged.select(
        *keep,
        ((F.col("line_no") > 1) & (F.col("_text") != "")).alias("is_data"),
        F.when(
            F.col("_text").rlike(LINE_PATTERN),
            F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(TOKEN_PATTERN), F.lit(1)),
        ).alias("_tok"),
    )
    staged = staged.select(
        *keep, "is_data", F.col("_tok").isNotNull().alias("_shape"),
        *[_unquote(F.col("_tok")[i]).alias(f"_f_{name}") for i, name in enumerate(RAW_COLUMNS)],
    )
    fields = {name: F.col(f"_f_{name}") for name in RAW_COLUMNS}
    typed = {
        "accident_id": fields["accident_id"],
        "accident_datetime": _timestamp(fields["accident_datetime"]),
        "city": fields["city"],
        "road_type": fields["road_type"],
        "weather": fields["weather"],
        "severity": fields["severity"],
        "duration_minutes": fields["duration_minutes"].cast("double"),
        "is_night": fields["is_night"].try_cast("int"),
        "vehicles_involved": fields["vehicles_involved"].try_cast("int"),
    }

    def optional_int(name: str) -> Column:
        v = fields[name]
        return v.isNull() | (v.rlike(INTEGER_PATTERN) & F.col(f"_v_{name}").isNotNull())

    staged = staged.select(*keep, "is_data", "_shape", *fields.values(), *[typed[c].alias(f"_v_{c}") for c in RAW_COLUMNS])
    good = (
        F.col("is_data")
        & F.col("_shape")
        & F.col("_v_accident_datetime").isNotNull()
        & (fields["duration_minutes"].isNull() | fields["duration_minutes"].rlike(DECIMAL_PATTERN))
        & optional_int("is_night")
        & optional_int("vehicles_involved")
    )
    staged = staged.select(*keep, "is_data", F.coalesce(good, F.lit(False)).alias("good"), *[f"_v_{c}" for c in RAW_COLUMNS])
    status = F.when(F.col("good"), GOOD).when(F.col("is_data"), BAD).otherwise(SKIPPED)
    return staged.select(
        *keep,
        "is_data",
        "good",
        status.alias("status"),
        *[F.when(F.col("good"), F.col(f"_v_{c}")).alias(c) for c in RAW_COLUMNS],
    )


JUDGED_COLUMNS = ["file_name", "line_no", "line", *RAW_COLUMNS, "status"]


def write_judged(judged: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store judged lines partitioned by ``status``.

    Splitting by a partition column rather than by two filters parses every
    line once and keeps the plan free of a predicate that would repeat the
    whole parse.
    """
    judged.select(*JUDGED_COLUMNS).write.mode(mode).partitionBy("status").parquet(path)


def good_records(stored: DataFrame) -> DataFrame:
    """Well-formed records with their file and line, typed by the raw schema."""
    return stored.where(F.col("status") == GOOD).select("file_name", "line_no", *RAW_COLUMNS)


def quarantine(stored: DataFrame) -> DataFrame:
    """Every bad data line, with its file, line number and text as delivered."""
    return stored.where(F.col("status") == BAD).select("file_name", "line_no", "line")


def file_summary(judged: DataFrame) -> DataFrame:
    """Per file: data lines after the header, good lines and bad lines."""
    return judged.groupBy("file_name").agg(
        F.count(F.when(F.col("is_data"), F.lit(1))).alias("data_lines"),
        F.count(F.when(F.col("good"), F.lit(1))).alias("good_lines"),
        F.count(F.when(F.col("is_data") & ~F.col("good"), F.lit(1))).alias("bad_lines"),
    )


def lines_of_files(files: DataFrame, path_col: str = "file_name", content_col: str = "value") -> DataFrame:
    """Physical lines of whole files read as one row each (``wholetext``).

    A final line feed ends the last line rather than starting an empty one.
    """
    content = F.col(content_col)
    body = F.when(content.endswith("\n"), F.expr(f"substring({content_col}, 1, length({content_col}) - 1)")).otherwise(content)
    return files.select(
        F.col(path_col).alias("file_name"),
        F.posexplode(F.split(body, "\n")).alias("_pos", "line"),
    ).select("file_name", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")
