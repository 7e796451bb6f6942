"""A cube over the star schema: members, measures, slices and subtotals.

A cube query names attributes for the rows, base and calculated measures,
and a slicer of attribute members. It is answered as one ``groupBy`` over
fact rows joined to just the dimensions the query touches, so Catalyst keeps
the partial aggregation next to the scan and the broadcast joins.

Semantics carried over from multidimensional queries:

* A base measure is the sum of a fact column; a sum over no values is empty
  (null), not zero.
* A measure may pin attribute members (for example the night count is the
  count with ``is_night = 1``). A pinned member replaces the slicer's member
  of the same attribute, so such a slicer cannot be pushed into a filter; it
  becomes a condition on the other measures instead.
* Calculated members are column expressions over the aggregated measures,
  evaluated after aggregation at every level, so ratios are recomputed from
  sums rather than averaged.
* Non-empty rows: a row whose requested measures are all empty is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.functions.numeric import ratio, tenths
from stellate.operators.star import Star

# Which dimension holds each attribute.
ATTRIBUTE_DIMENSION = {
    "year": "time",
    "month": "time",
    "day": "time",
    "hour": "time",
    "day_of_week": "time",
    "is_night": "time",
    "is_weekend": "time",
    "city": "location",
    "road_type": "location",
    "severity": "accident_type",
    "weather": "accident_type",
}

# The calendar hierarchy, coarsest level first.
CALENDAR = ("year", "month")


@dataclass(frozen=True)
class Measure:
    """A base measure: the sum of a fact column, optionally at pinned members.

    ``exact_tenths`` sums one-decimal values as integer tenths, which makes
    the sum exact and independent of the order of partial sums.
    """

    name: str
    column: str
    pins: Mapping[str, Any] = field(default_factory=dict)
    exact_tenths: bool = False
    cast: str = "long"


@dataclass(frozen=True)
class Calculated:
    """A calculated member over aggregated base measures."""

    name: str
    formula: Callable[[Mapping[str, Column]], Column]
    needs: tuple[str, ...] = ()


ACCIDENT_COUNT = Measure("accident_count", "accident_count")
DURATION_SUM = Measure("duration_sum", "duration_minutes", exact_tenths=True, cast="double")
VEHICLES_SUM = Measure("vehicles_sum", "vehicles_involved")
NIGHT_COUNT = Measure("night_accidents", "accident_count", pins={"is_night": 1})

NIGHT_RATIO = Calculated(
    "night_ratio",
    lambda m: ratio(m["night_accidents"], m["accident_count"]),
    needs=("night_accidents", "accident_count"),
)
AVG_DURATION = Calculated(
    "avg_duration",
    lambda m: ratio(m["duration_sum"], m["accident_count"]),
    needs=("duration_sum", "accident_count"),
)

BASE_MEASURES = {m.name: m for m in (ACCIDENT_COUNT, DURATION_SUM, VEHICLES_SUM, NIGHT_COUNT)}
CALCULATED = {c.name: c for c in (NIGHT_RATIO, AVG_DURATION)}


def _member_condition(members: Mapping[str, Any]) -> Column | None:
    cond = None
    for attr, value in members.items():
        c = F.col(attr).isNull() if value is None else (F.col(attr) == F.lit(value))
        cond = c if cond is None else cond & c
    return cond


@dataclass
class Cube:
    """Measures over a star, queried by attribute members."""

    star: Star
    measures: Mapping[str, Measure] = field(default_factory=lambda: dict(BASE_MEASURES))
    calculated: Mapping[str, Calculated] = field(default_factory=lambda: dict(CALCULATED))

    def cells(self, attributes: Sequence[str]) -> DataFrame:
        """Fact rows joined to the dimensions holding ``attributes`` only."""
        dims = []
        for attr in attributes:
            dim = ATTRIBUTE_DIMENSION[attr]
            if dim not in dims:
                dims.append(dim)
        order = [d for d in ("time", "location", "accident_type") if d in dims]
        return self.star.rows(*order)

    def members(self, level: str) -> DataFrame:
        """Members of a level with their ancestors, without the All member."""
        if level in CALENDAR:
            cols = list(CALENDAR[: CALENDAR.index(level) + 1])
        else:
            cols = [level]
        dim = ATTRIBUTE_DIMENSION[level]
        table = {"time": "dim_time", "location": "dim_location", "accident_type": "dim_accident_type"}[dim]
        return self.star.table(table).select(*cols).distinct().orderBy(*cols)

    def _aggregate(self, measure: Measure, slicer: Mapping[str, Any], filtered: set[str]) -> Column:
        # Conditions still to apply: slicer members not already filtered and not
        # replaced by this measure's pins, then the pins themselves.
        conds = {a: v for a, v in slicer.items() if a not in filtered and a not in measure.pins}
        conds.update(measure.pins)
        cond = _member_condition(conds)
        value = tenths(measure.column) if measure.exact_tenths else F.col(measure.column)
        total = F.sum(value if cond is None else F.when(cond, value))
        if measure.exact_tenths:
            return (total / 10.0).cast(measure.cast)
        return total.cast(measure.cast)

    def query(
        self,
        rows: Sequence[str] = (),
        measures: Sequence[str] = ("accident_count",),
        slicer: Mapping[str, Any] | None = None,
        non_empty: bool = True,
        rollup: bool = False,
        cube: bool = False,
        level_column: str | None = None,
    ) -> DataFrame:
        """Cells of ``rows`` with ``measures``, under ``slicer``.

        ``rollup`` adds subtotals along ``rows`` from right to left and the
        grand total; ``cube`` adds every subset. ``level_column`` names a
        string column of 0/1 flags telling which row attributes are rolled up.
        """
        slicer = dict(slicer or {})
        wanted_calc = [self.calculated[m] for m in measures if m in self.calculated]
        base_names: list[str] = []
        for name in measures:
            if name in self.measures:
                base_names.append(name)
        for calc in wanted_calc:
            for need in calc.needs:
                if need not in base_names:
                    base_names.append(need)
        base = [self.measures[n] for n in base_names]

        pinned = {a for m in base for a in m.pins}
        pushable = {a: v for a, v in slicer.items() if a not in pinned}
        attributes = list(rows) + list(slicer) + sorted(pinned)
        cells = self.cells(attributes) if attributes else self.star.fact
        cond = _member_condition(pushable)
        if cond is not None:
            cells = cells.where(cond)
        aggs = [self._aggregate(m, slicer, set(pushable)).alias(m.name) for m in base]

        if not rows:
            out = cells.agg(*aggs)
        elif rollup or cube:
            grouped = cells.rollup(*rows) if rollup else cells.cube(*rows)
            out = grouped.agg(*aggs, F.grouping_id().alias("_gid"))
        else:
            out = cells.groupBy(*rows).agg(*aggs)

        # A pinned attribute that is also on the rows: spread the pinned
        # member's value to the other members with the same remaining keys.
        for m in base:
            on_rows = [a for a in m.pins if a in rows]
            if on_rows:
                # Subtotals of the same keys are no members, so each level spreads its own.
                others = [r for r in rows if r not in on_rows] + ["_gid"] * (rollup or cube)
                out = out.withColumn(m.name, F.max(m.name).over(Window.partitionBy(*others)))

        # A slicer on a pinned attribute picks its rows last, so that it doesn't hide the pinned member.
        for i, name in enumerate(rows):
            if name in pinned and name in slicer:
                chosen = _member_condition({name: slicer[name]})
                if rollup or cube:
                    chosen = chosen | (F.col("_gid").bitwiseAND(1 << (len(rows) - 1 - i)) != 0)
                out = out.where(chosen)

        measure_cols = {n: F.col(n) for n in base_names}
        for calc in wanted_calc:
            out = out.withColumn(calc.name, calc.formula(measure_cols))
        if non_empty:
            present = None
            for name in measures:
                c = F.col(name).isNotNull()
                present = c if present is None else present | c
            if present is not None:
                out = out.where(present)
        level = []
        if (rollup or cube) and level_column:
            width = len(rows)
            level = [F.lpad(F.bin(F.col("_gid")), width, "0").alias(level_column)]
        return out.select(*level, *rows, *measures)
