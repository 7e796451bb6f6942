"""A fact table laid out for lookups by any of its keys.

Sorted by one key, a table answers only that key's lookups quickly. Here rows
follow a space-filling curve (Z-order) over all three: each key's values are cut
into ranges with about as many rows, and the bits of the three range numbers
alternate. Any small part of the table then holds a narrow range of every key,
and the smallest and largest values that Parquet keeps for each row group let a
reader skip those without the key it wants.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators.star import Star
from stellate.schema import FACT_COLUMNS, FACT_SCHEMA
from stellate.sources.csv_export import default_output

LOOKUP_KEYS = ["time_id", "location_id", "accident_type_id"]
RANGE_BITS = 5
# Small row groups leave more to skip; each still holds some 100,000 facts.
ROW_GROUP_BYTES = 2 << 20
RANK_ERROR = 0.002


def curve_position(rows: DataFrame, keys: list[str], bits: int = RANGE_BITS) -> Column:
    """A row's place on the curve over ``keys``, from 2^bits ranges of each.

    The ranges' bounds are estimated, which shifts rows a little and changes no
    result.
    """
    shares = [i / 2**bits for i in range(1, 2**bits)]
    bounds = rows.approxQuantile(keys, shares, RANK_ERROR)
    position = F.lit(0).cast("long")
    for i, (key, limits) in enumerate(zip(keys, bounds)):
        part = reduce(lambda a, b: a + b, [(F.col(key) > limit).cast("long") for limit in sorted(set(limits))], F.lit(0).cast("long"))
        for bit in range(bits):
            moved = F.shiftleft(F.shiftright(part, bit).bitwiseAND(1), bit * len(keys) + len(keys) - 1 - i)
            position = position.bitwiseOR(moved)
    return position


def store_for_lookups(fact: DataFrame, path: str, partitions: int | None = None) -> None:
    """Store ``fact`` along the curve over its three keys, replacing the table at ``path``."""
    count = partitions or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = fact.withColumn("_position", curve_position(fact, LOOKUP_KEYS))
    # Keys after the position split a part of the curve that holds very many rows.
    order = ["_position", *LOOKUP_KEYS]
    laid = placed.repartitionByRange(count, *order).sortWithinPartitions(*order).drop("_position")
    laid.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)


FACT_KEY_LOOKUP_SQL = """
SELECT 'time_id' AS lookup_key, * FROM fact_accident WHERE time_id BETWEEN 2025010100 AND 2025010123
UNION ALL SELECT 'location_id', * FROM fact_accident WHERE location_id = 1
UNION ALL SELECT 'accident_type_id', * FROM fact_accident WHERE accident_type_id = 1
"""


def look_up(spark: SparkSession, path: str, key: str, low: int, high: int) -> DataFrame:
    """The stored facts whose ``key`` lies between ``low`` and ``high``, with ``lookup_key``, the key's name."""
    found = spark.read.schema(FACT_SCHEMA).parquet(path).where(F.col(key).between(low, high))
    return found.select(F.lit(key).alias("lookup_key"), *FACT_COLUMNS)


def fact_key_lookup(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    day: int = 20250101,
    location_id: int = 1,
    accident_type_id: int = 1,
) -> DataFrame:
    """The stored accidents of one day, of one location and of one accident type."""
    path = output_dir or default_output(spark, "fact_for_lookups")
    store_for_lookups(Star.read(spark, folder).fact, path)
    wanted = [("time_id", day * 100, day * 100 + 23), ("location_id", location_id, location_id), ("accident_type_id", accident_type_id, accident_type_id)]
    return reduce(DataFrame.unionByName, [look_up(spark, path, *values) for values in wanted])
