"""Tables kept as a log of micro-batches, published together.

A batch is appended as it comes and never rewrites what is stored. Each table has
a fold, which reduces any rows of it to what counts (the latest row per key, the
sum per group), and which readers apply. When a table has grown to a number of
batches, they are folded into one.

A state record, written last, names the valid batches of all tables. A batch
that was stopped before leaves nothing behind for readers, and one that is
replayed after it is already valid is skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stellate.operators.merge import publish_state, read_state

FOLD_AFTER = 20

Fold = Callable[[DataFrame], DataFrame]


class BatchLog:
    """Tables below ``path``, each with the fold that reduces its rows."""

    def __init__(self, spark: SparkSession, path: str, folds: Mapping[str, Fold], fold_after: int = FOLD_AFTER):
        self.spark, self.path, self.folds, self.fold_after = spark, path, folds, fold_after

    def last_batch(self) -> int:
        """The number of the last valid batch, -1 if there is none."""
        state = read_state(self.spark, self.path)
        return -1 if state is None else state["batch"]

    def _read(self, name: str, table: dict) -> DataFrame:
        schema = T.StructType.fromJson(table["schema"])
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{name}/{folder}" for folder in table["folders"]])

    def rows(self, name: str) -> DataFrame | None:
        """All valid rows of a table, not folded; None before the first batch."""
        state = read_state(self.spark, self.path)
        return None if state is None else self._read(name, state["tables"][name])

    def read(self, name: str) -> DataFrame:
        """The folded table."""
        rows = self.rows(name)
        if rows is None:
            raise FileNotFoundError(f"no batch of {self.path} was finished")
        return self.folds[name](rows)

    def append(self, batch: int, **tables: DataFrame | Callable[[DataFrame], DataFrame]) -> None:
        """Add a batch to all tables; batches come in ascending order, and one that is valid already is skipped.

        A table may be given as a function of the rows just written to the table before it.
        """
        state = read_state(self.spark, self.path) or {"state": -1, "batch": -1, "tables": {}}
        if batch <= state["batch"]:
            return
        found, written = {}, None
        for name, new in tables.items():
            new, folder = new if isinstance(new, DataFrame) else new(written), uuid.uuid4().hex
            new.write.parquet(f"{self.path}/{name}/{folder}")
            written = self.spark.read.schema(new.schema).parquet(f"{self.path}/{name}/{folder}")
            known = state["tables"].get(name, {"folders": []})["folders"]
            found[name] = {"schema": new.schema.jsonValue(), "folders": [*known, folder]}
            if len(found[name]["folders"]) > self.fold_after:
                folder = uuid.uuid4().hex
                self.folds[name](self._read(name, found[name])).select(new.columns).write.parquet(f"{self.path}/{name}/{folder}")
                found[name]["folders"] = [folder]
        publish_state(self.spark, self.path, state["state"] + 1, {"batch": batch, "tables": found})
