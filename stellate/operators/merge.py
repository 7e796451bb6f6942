"""Upserts into stored Parquet tables keyed by a column.

Parquet has no MERGE, so a table is stored in hash buckets of its key
(``bucket = pmod(xxhash64(key), buckets)``). An upsert reads only the buckets
its new rows fall into, combines old and new rows per key, and writes new
versions of these buckets beside the old ones. A small state record, written
last, names the valid version of every bucket: a stopped upsert leaves the
table as it was, and readers never see half of one.

The combine step must be idempotent: applying the same rows twice gives the
same table. That makes a replayed micro-batch harmless.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.session import path_exists, scratch_path

DEFAULT_BUCKETS = 64

Combine = Callable[[DataFrame], DataFrame]


def bucket_of(keys: str | list[str], buckets: int) -> F.Column:
    cols = [keys] if isinstance(keys, str) else keys
    return F.pmod(F.xxhash64(*[F.col(k) for k in cols]), F.lit(buckets)).cast("int")


def read_state(spark: SparkSession, table_path: str) -> dict | None:
    """The newest state record: its number, the schema, the bucket count and the buckets of each valid version."""
    records = f"{table_path}/states"
    if not path_exists(spark, records):
        return None
    states = spark.read.schema("value string, state long").text(records)
    newest = states.orderBy(F.col("state").desc()).first()
    if newest is None:  # the very first upsert was stopped
        return None
    return json.loads(newest["value"]) | {"state": newest["state"]}


def publish_state(spark: SparkSession, table_path: str, number: int, state: dict) -> None:
    """Make ``state`` the table's newest; it holds at most one entry for each bucket."""
    record = spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1)
    record.write.mode("append").text(f"{table_path}/states/state={number}")


def _stored_rows(spark: SparkSession, table_path: str, state: dict, buckets: set[int] | None = None) -> DataFrame:
    """The valid rows with their ``bucket``, of all buckets or the given ones; other folders are pruned."""
    schema = T.StructType.fromJson(state["schema"])
    valid = []
    for version, held in state["versions"].items():
        wanted = [b for b in held if buckets is None or b in buckets]
        if wanted:
            valid.append((F.col("version") == version) & F.col("bucket").isin(wanted))
    if not valid:
        return spark.createDataFrame([], schema).withColumn("bucket", F.lit(0))
    stored = T.StructType([*schema.fields, T.StructField("version", T.StringType()), T.StructField("bucket", T.IntegerType())])
    rows = spark.read.schema(stored).parquet(f"{table_path}/rows")
    return rows.where(reduce(lambda a, b: a | b, valid)).drop("version")


def read_upserted(spark: SparkSession, table_path: str) -> DataFrame:
    """The current rows of a table kept by :func:`upsert`."""
    state = read_state(spark, table_path)
    if state is None:
        raise FileNotFoundError(f"no upsert into {table_path} was finished")
    return _stored_rows(spark, table_path, state).drop("bucket")


def upsert(
    spark: SparkSession,
    table_path: str,
    updates: DataFrame,
    key: str | list[str],
    combine: Combine,
    buckets: int = DEFAULT_BUCKETS,
    bucket_key: str | list[str] | None = None,
    unique_updates: bool = False,
) -> None:
    """Upsert ``updates`` into the table at ``table_path`` by ``key``.

    ``combine`` receives old and new rows of the touched keys together (same
    columns, plus ``bucket`` and ``_new``: 1 for an update row, 0 for a stored
    row) and must return one row per key. The rows arrive placed by bucket,
    so a combine that groups by ``bucket`` together with the key needs no
    further shuffle. ``updates`` may hold several rows per key. ``bucket_key``
    (default ``key``) chooses the columns hashed into buckets; it must be part
    of the key.

    ``buckets`` also bounds the parallelism of one upsert, since each bucket is
    combined and written by a task of its own; size it so a bucket holds a few
    hundred megabytes of the table. A table keeps the count of its first upsert.

    ``unique_updates`` declares that ``updates`` holds one row per key; the
    first write of a table then skips the combine (and its sort).
    """
    state = read_state(spark, table_path)
    if state is not None:
        buckets = state["buckets"]
    new = updates.withColumn("bucket", bucket_of(bucket_key or key, buckets))
    both = new.withColumn("_new", F.lit(1))
    touched: set[int] = set()
    if state is not None:
        # The updates are staged once, so listing their buckets and combining
        # them do not compute them twice (in a stream, reread the source).
        batch_path = scratch_path(spark, "upsert_batch")
        new.write.parquet(batch_path)
        new = spark.read.schema(new.schema).parquet(batch_path)
        touched = {r["bucket"] for r in new.select("bucket").distinct().collect()}
        if not touched:
            return
        old = _stored_rows(spark, table_path, state, touched).withColumn("_new", F.lit(0))
        both = old.unionByName(new.withColumn("_new", F.lit(1)))
    # The one shuffle: every row goes to the task of its bucket, where the
    # combine and the write of that bucket both run.
    placed = both.repartitionById(buckets, "bucket")
    merged = (placed if state is None and unique_updates else combine(placed)).drop("_new")
    version = f"v{uuid.uuid4().hex}"
    merged.write.partitionBy("bucket").parquet(f"{table_path}/rows/version={version}")
    schema = T.StructType([f for f in merged.schema.fields if f.name != "bucket"])
    if state is None:
        files = spark.read.schema(merged.schema).parquet(f"{table_path}/rows/version={version}")
        touched = {r["bucket"] for r in files.select("bucket").distinct().collect()}
    versions = {v: [b for b in held if b not in touched] for v, held in (state["versions"] if state else {}).items()}
    versions = {v: held for v, held in versions.items() if held} | {version: sorted(touched)}
    number = state["state"] + 1 if state else 0
    publish_state(spark, table_path, number, {"schema": schema.jsonValue(), "buckets": buckets, "versions": versions})


def latest_per_key(rows: DataFrame, key: str | list[str], order: list[F.Column]) -> DataFrame:
    """One row per key: the first by ``order``.

    When ``rows`` carry the ``bucket`` of an upsert, the window also
    partitions by it, which the placement by bucket already satisfies.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if "bucket" in rows.columns:
        keys = ["bucket", *keys]
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def distinct_by_key(key: str | list[str]) -> Callable[[DataFrame], DataFrame]:
    """Combine for insert-if-absent: one row per key, stored rows first."""

    def combine(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, key, [F.col("_new").asc()])

    return combine


def replace_by_key(key: str | list[str]) -> Callable[[DataFrame], DataFrame]:
    """Combine for running totals: the update row of a key replaces the stored one."""

    def combine(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, key, [F.col("_new").desc()])

    return combine
