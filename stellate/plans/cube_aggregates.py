"""Cube questions answered from small stored aggregates, and a search for unusual members."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators.cube import Cube
from stellate.operators.star import Star
from stellate.operators.star_store import current_load, new_load_id, publish
from stellate.plans.cube_queries import BASE_GRAIN, CUBE_AGGREGATE_TABLE_SQL
from stellate.session import scratch_path

MEASURES = ["accident_count", "duration_sum", "vehicles_sum"]
AGGREGATES = {
    "base": BASE_GRAIN,
    "by_month": ["year", "month", "is_night", "city"],
    "by_place": ["year", "city", "road_type", "severity"],
}


@dataclass
class AggregateCube(Cube):
    """A cube that reads stored aggregates instead of the facts.

    ``grains`` has each aggregate's attributes. A question is answered from the
    aggregate with the fewest attributes among those that hold all it groups or
    filters by. Every measure is a sum, so sums of cells give the same answer.
    """

    folder: str = ""
    grains: Mapping[str, Sequence[str]] = field(default_factory=lambda: dict(AGGREGATES))

    def chosen(self, attributes: Sequence[str]) -> str:
        """The name of the aggregate that answers a question about ``attributes``."""
        covering = [name for name, grain in self.grains.items() if set(attributes) <= set(grain)]
        if not covering:
            raise KeyError(f"no stored aggregate holds {', '.join(attributes)}")
        return min(covering, key=lambda name: len(self.grains[name]))

    def cells(self, attributes: Sequence[str]) -> DataFrame:
        name = self.chosen(attributes)
        stored = self.star.fact.sparkSession.read.parquet(f"{self.folder}/{name}")
        # The sums take the places of the facts' columns.
        return stored.withColumnsRenamed({"duration_sum": "duration_minutes", "vehicles_sum": "vehicles_involved"})


def store_aggregates(star: Star, target: str, grains: Mapping[str, Sequence[str]] = AGGREGATES) -> AggregateCube:
    """Store the aggregates of ``star`` as one load under ``target``; ``base`` must hold all attributes.

    The facts are read once: coarser aggregates are built from the base cells.
    Readers see the previous load until all aggregates are complete.
    """
    spark, load_id = star.fact.sparkSession, new_load_id()
    folder = f"{target}/loads/{load_id}"
    Cube(star).query(grains["base"], MEASURES).write.parquet(f"{folder}/base")
    base = AggregateCube(star, folder=folder, grains={"base": grains["base"]})
    for name, grain in grains.items():
        if name != "base":
            base.query(grain, MEASURES).write.parquet(f"{folder}/{name}")
    publish(spark, target, load_id)
    return AggregateCube(star, folder=current_load(spark, target), grains=grains)


QUESTIONS: dict[str, tuple[list[str], dict[str, Any]]] = {
    "month_counts": (["year", "month"], {}),
    "city_night": (["city", "is_night"], {}),
    "severe_2025": (["city", "road_type"], {"severity": "Severe", "year": 2025}),
    "type_counts": (["severity", "weather"], {}),
}
ANSWER = {"year": "int", "month": "int", "is_night": "int", "city": "string", "road_type": "string", "severity": "string", "weather": "string"}

_ANSWERS = {"month_counts": "by_month", "city_night": "by_month", "severe_2025": "by_place", "type_counts": "base"}
_PARTS = [
    f"SELECT '{question}' AS question, "
    + ", ".join(c if c in rows else f"NULL AS {c}" for c in ANSWER)
    + f", '{_ANSWERS[question]}' AS answered_from, CAST(SUM(accident_count) AS BIGINT) AS accident_count, "
    + "SUM(CAST(round(duration_sum * 10) AS BIGINT)) / 10.0 / NULLIF(SUM(accident_count), 0) AS avg_duration_min FROM cells "
    + ("WHERE " + " AND ".join(f"{k} = {v!r}" for k, v in where.items()) if where else "")
    + f" GROUP BY {', '.join(rows)}"
    for question, (rows, where) in QUESTIONS.items()
]
CUBE_ANSWERS_SQL = f"WITH cells AS ({CUBE_AGGREGATE_TABLE_SQL})\n" + "\nUNION ALL ".join(_PARTS)


def cube_answers_from_aggregates(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The reporting questions' groups with count and average duration, and which aggregate answered each."""
    cube = store_aggregates(Star.read(spark, folder), target or scratch_path(spark, "cube_aggregates"))
    answers = [
        cube.query(rows, ["accident_count", "avg_duration"], where).select(
            F.lit(question).alias("question"),
            *[(F.col(c) if c in rows else F.lit(None)).cast(kind).alias(c) for c, kind in ANSWER.items()],
            F.lit(cube.chosen([*rows, *where])).alias("answered_from"),
            "accident_count",
            F.col("avg_duration").alias("avg_duration_min"),
        )
        for question, (rows, where) in QUESTIONS.items()
    ]
    return reduce(DataFrame.unionByName, answers)


# --------------------------------------------------------------------------
# Members that occur together more or less often than chance suggests
# --------------------------------------------------------------------------

CALENDAR_ATTRIBUTES = ["month", "hour", "day_of_week"]
PAIRED_ATTRIBUTES = [*CALENDAR_ATTRIBUTES, "city", "road_type", "severity", "weather"]
PAIRS = [(a, b) for a, b in combinations(PAIRED_ATTRIBUTES, 2) if b not in CALENDAR_ATTRIBUTES]

CUBE_UNUSUAL_PAIRS_SQL = """
WITH flat AS (
  SELECT {columns} FROM fact_accident JOIN dim_time USING (time_id) JOIN dim_location USING (location_id)
  JOIN dim_accident_type USING (accident_type_id)),
total AS (SELECT CAST(COUNT(*) AS DOUBLE) AS t FROM flat),
members AS ({members}),
pairs AS ({pairs}),
counts AS (
  SELECT attribute_1, a.member AS member_1, attribute_2, b.member AS member_2,
         CAST(a.n AS DOUBLE) AS a, CAST(b.n AS DOUBLE) AS b,
         COALESCE(p.n, 0) AS n
  FROM (VALUES {names}) AS v(attribute_1, attribute_2)
  JOIN members a ON a.attribute = attribute_1 JOIN members b ON b.attribute = attribute_2
  LEFT JOIN pairs p ON p.first = attribute_1 AND p.second = attribute_2
       AND p.one IS NOT DISTINCT FROM a.member AND p.other IS NOT DISTINCT FROM b.member)
SELECT attribute_1, member_1, attribute_2, member_2, CAST(n AS BIGINT) AS accident_count, a * b / t AS expected_count,
       CASE WHEN a < t AND b < t THEN (t * n - a * b) * sqrt(t) / sqrt(a * b * (t - a) * (t - b)) END AS deviation
FROM counts, total
""".format(
    columns=", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in PAIRED_ATTRIBUTES),
    members=" UNION ALL ".join(f"SELECT '{c}' AS attribute, {c} AS member, COUNT(*) AS n FROM flat GROUP BY {c}" for c in PAIRED_ATTRIBUTES),
    pairs=" UNION ALL ".join(
        f"SELECT '{a}' AS first, {a} AS one, '{b}' AS second, {b} AS other, COUNT(*) AS n FROM flat GROUP BY {a}, {b}" for a, b in PAIRS
    ),
    names=", ".join(f"('{a}', '{b}')" for a, b in PAIRS),
)


def unusual_pairs(rows: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """How often each two members of the paired attributes occur together, and how far that is from chance.

    deviation is the standardised difference between accident_count and
    expected_count, null for a member that all rows share. The rows are reduced
    to distinct combinations of members before they are counted pair by pair.
    """
    names = list(dict.fromkeys(name for pair in pairs for name in pair))
    path = scratch_path(rows.sparkSession, "member_combinations")
    rows.groupBy(*[F.col(c).cast("string").alias(c) for c in names]).agg(F.count("*").alias("n")).write.parquet(path)
    cells = rows.sparkSession.read.parquet(path)
    member = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("member")) for c in names]))
    members = cells.select(member.alias("m"), "n").groupBy("m").agg(F.sum("n").alias("size"))
    together = F.explode(F.array(*[
        F.struct(F.struct(F.lit(a).alias("attribute"), F.col(a).alias("member")).alias("one"), F.struct(F.lit(b).alias("attribute"), F.col(b).alias("member")).alias("other"))
        for a, b in pairs
    ]))
    counted = cells.select(together.alias("p"), "n").groupBy("p").agg(F.sum("n").alias("n"))
    kinds = rows.sparkSession.createDataFrame(list(pairs), "first string, second string")
    one = members.select(F.col("m").alias("one"), F.col("size").alias("a"), F.col("m.attribute").alias("first"))
    other = members.select(F.col("m").alias("other"), F.col("size").alias("b"), F.col("m.attribute").alias("second"))
    every = kinds.join(one, "first").join(other, "second").select(F.struct("one", "other").alias("p"), "a", "b")
    total = F.lit(float(cells.agg(F.sum("n")).first()[0] or 0))
    a, b, n = F.col("a").cast("double"), F.col("b").cast("double"), F.coalesce("n", F.lit(0))
    deviation = (total * n - a * b) * F.sqrt(total) / F.sqrt(a * b * (total - a) * (total - b))
    return every.join(counted, "p", "left").select(
        F.col("p.one.attribute").alias("attribute_1"),
        F.col("p.one.member").alias("member_1"),
        F.col("p.other.attribute").alias("attribute_2"),
        F.col("p.other.member").alias("member_2"),
        n.cast("long").alias("accident_count"),
        (a * b / total).alias("expected_count"),
        F.when((a < total) & (b < total), deviation).alias("deviation"),
    )


def cube_unusual_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs of members of different dimensions or attributes, with their deviation from chance."""
    return unusual_pairs(Star.read(spark, folder).flat(), PAIRS)
