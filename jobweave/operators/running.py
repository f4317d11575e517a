"""Running sums, minima and maxima over groups of any size.

A standard window sorts each group in a single task. This module splits each group into blocks by
the high bits of its integer order column. Each block is aggregated to one row, running values
over those rows are computed recursively, and each block is then scanned with its carry-in row
prepended. Three levels cover 64 bits. Regardless of skew, a window holds at most 2^16 input
rows or 2^24 narrow block summary rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, asc_nulls_first, desc, lit, shiftright

_BLOCK_BITS = (16, 24)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding or following rows. It must also merge its partial results."""

    aggregate: Callable[[str], Column]
    value: Column
    looks_back: bool


def agg_preceding(
    aggregate: Callable[[str], Column], value: Column
) -> RunningAggregate:
    """Define an `F.sum`, `F.min` or `F.max` of `value` over preceding rows (null if none)."""
    return RunningAggregate(aggregate, value, looks_back=True)


def agg_following(
    aggregate: Callable[[str], Column], value: Column
) -> RunningAggregate:
    """Define an `F.sum`, `F.min` or `F.max` of `value` over following rows (null if none)."""
    return RunningAggregate(aggregate, value, looks_back=False)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    aggregates: Mapping[str, RunningAggregate],
    order_bits: int = 64,
) -> DataFrame:
    """Add running aggregates within each group of `keys`.

    `order` names an integer column that is unique within a group; nulls sort first. If its
    values fit in 40 bits, set `order_bits` accordingly to skip one level of recursion. `df`
    is read twice, so materialize it first if it is expensive to compute.
    """
    block_bits = _BLOCK_BITS if order_bits > sum(_BLOCK_BITS) else _BLOCK_BITS[:1]
    inputs = df.withColumns({name: spec.value for name, spec in aggregates.items()})
    return _scan(inputs, list(keys), order, aggregates, block_bits)


def _scan(
    df: DataFrame,
    keys: list[str],
    order: str,
    aggregates: Mapping[str, RunningAggregate],
    block_bits: Sequence[int],
) -> DataFrame:
    """Replace each column named in `aggregates` with its running aggregate."""
    block_col = f"_block_{len(block_bits)}"
    block_id = shiftright(order, block_bits[0]) if block_bits else lit(0)
    blocks = df.withColumns({block_col: block_id, "_own": lit(True)})
    if block_bits:
        totals = blocks.groupBy(*keys, block_col).agg(
            *(spec.aggregate(name).alias(name) for name, spec in aggregates.items())
        )
        carry_in = _scan(totals, keys, block_col, aggregates, block_bits[1:]).dropna(
            "all", subset=[*aggregates]
        )
        blocks = blocks.unionByName(carry_in, allowMissingColumns=True)

    def build_window_aggregate(name: str, spec: RunningAggregate) -> Column:
        # Reverse the sort to aggregate following rows: Spark recomputes an unbounded-following
        # frame for every row, but evaluates an unbounded-preceding frame incrementally.
        sort_order = asc(order) if spec.looks_back else desc(order)
        window = Window.partitionBy(*keys, block_col).orderBy(
            asc_nulls_first("_own"), sort_order
        )
        return spec.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    results = blocks.withColumns(
        {name: build_window_aggregate(name, spec) for name, spec in aggregates.items()}
    )
    return results.filter("_own").drop("_own", block_col)
