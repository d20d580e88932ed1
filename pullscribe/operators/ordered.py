"""Order-dependent calculations over groups of any size.

Window functions run within :mod:`slices <pullscribe.operators.slices>`, and results that cross a
slice boundary are corrected using one or two summary rows per slice. Keys must be non-null, and
``order`` must be unique within each group. Rows are shuffled once, but their key and order columns
are scanned several times, so pass a table or a materialized result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pullscribe.operators.slices import (
    SLICE_COLUMN,
    RangeSlicer,
    preceding_slices_window,
    within_slice_window,
    repartition_by_slice,
)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _aggregate_preceding_slices(
    slicer: RangeSlicer,
    labelled: DataFrame,
    **aggregations: tuple[Callable[..., Column], Column]
) -> DataFrame:
    """Compute ``name = agg_func(value)`` over the preceding slices of each multi-slice group.

    Each function must be able to merge its own partial results, like ``sum`` and ``max``. Only one
    group crosses each slice boundary, so the broadcast has at most one row per shuffle partition.
    """
    keys = slicer.keys
    summaries = (
        labelled.filter(slicer.continues())
        .groupBy(*keys, (F.col(SLICE_COLUMN) + 1).alias(SLICE_COLUMN))
        .agg(
            *[
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregations.items()
            ]
        )
    )
    window = _cumulative_window(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
    totals = {
        name: agg_func(name).over(window)
        for name, (agg_func, _) in aggregations.items()
    }
    return F.broadcast(summaries.withColumns(totals))


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``previous``.

    ``previous`` is the preceding row's first ``order`` column, or null for the first row.
    """
    slicer = RangeSlicer(df, keys, order)
    labelled = slicer.label(df)
    numbered = add_row_numbers_to_slices(
        slicer, repartition_by_slice(labelled), order, labelled
    )
    return numbered.select(*df.columns, "position", "previous")


def add_row_numbers_to_slices(
    slicer: RangeSlicer,
    partitioned: DataFrame,
    order: Sequence[str],
    labelled: DataFrame,
) -> DataFrame:
    """Like :func:`add_row_numbers`, but for rows that are already ``partitioned`` by slice.

    ``labelled`` holds the same rows, in whichever form is cheapest to count.
    """
    carry = _aggregate_preceding_slices(
        slicer, labelled, _before=(F.sum, F.lit(1)), _latest=(F.max, F.col(order[0]))
    )
    window = within_slice_window(slicer.keys, order)
    return partitioned.join(carry, [*slicer.keys, SLICE_COLUMN], "left").select(
        *partitioned.columns,
        (F.coalesce("_before", F.lit(0)) + F.row_number().over(window)).alias(
            "position"
        ),
        F.coalesce(F.lag(order[0]).over(window), "_latest").alias("previous"),
    )


def add_exclusive_prefix_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``before``, the sum of ``value_col`` over the preceding rows in each group."""
    slicer = RangeSlicer(df, keys, order)
    labelled = slicer.label(df)
    carry = _aggregate_preceding_slices(
        slicer, labelled, _before=(F.sum, F.col(value_col))
    )
    slice_prefix_sum = F.sum(value_col).over(
        _cumulative_window(within_slice_window(keys, order))
    ) - F.col(value_col)
    prefix_sum = F.coalesce("_before", F.lit(0)) + slice_prefix_sum
    joined = repartition_by_slice(labelled).join(carry, [*keys, SLICE_COLUMN], "left")
    return joined.select(*df.columns, prefix_sum.alias("before"))


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    on: str,
    strict: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same key, added as the struct ``match``.

    A right row qualifies if its ``on`` is at or before the left row's, or before it if ``strict``.
    ``match`` holds the right side's other columns, which also break ties: the greatest wins.
    The two sides are unioned and scanned in order, which avoids a many-to-many join.
    """
    value_cols = [name for name in right.columns if name not in (*keys, on)]
    # The hash lets left rows with equal ``on`` values spread across slices.
    probes = left.withColumns(
        {"_side": F.lit(-1 if strict else 1), "_spread": F.xxhash64("*")}
    )
    events = right.select(
        *keys, on, F.lit(0).alias("_side"), F.struct(*value_cols).alias("match")
    )
    order = [on, "_side", "match", "_spread"]
    timeline = probes.unionByName(events, allowMissingColumns=True)
    slicer = RangeSlicer(timeline, keys, order)
    labelled = slicer.label(timeline)
    is_event = F.col("_side") == 0
    carry = _aggregate_preceding_slices(
        slicer, labelled, _carried=(F.max, F.when(is_event, F.struct(on, "match")))
    )
    latest_match = F.last("match", ignorenulls=True).over(
        _cumulative_window(within_slice_window(keys, order))
    )
    return (
        repartition_by_slice(labelled)
        .join(carry, [*keys, SLICE_COLUMN], "left")
        .withColumn("match", F.coalesce(latest_match, "_carried.match"))
        .filter(~is_event)
        .select(*left.columns, "match")
    )


def collapse_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each run of consecutive rows with equal ``value_col`` in a group (gaps and islands).

    Each output row has the keys, the nullable value, the run ``length`` and three structs of the
    ``order`` columns: the run's ``first`` row, its ``last`` row and the ``next`` row after it.
    """
    window = within_slice_window(keys, order)
    sort_key = F.struct(*order)
    partial_runs = (
        RangeSlicer(df, keys, order)
        .deal(df.select(*keys, *order, value_col))
        .withColumn(
            "_starts",
            (F.row_number().over(window) == 1)
            | _differs_from_previous(value_col, window),
        )
        .withColumn("next", F.lead(sort_key).over(window))
        .withColumn("_piece", F.count_if("_starts").over(_cumulative_window(window)))
        .groupBy(*keys, SLICE_COLUMN, "_piece", value_col)
        .agg(*_build_run_aggregates(sort_key, sort_key, F.lit(1)))
    )
    # Only a slice's first and last runs can cross a slice boundary. They are merged in their group's
    # null ``_lane`` partition; interior runs are already complete and stay partitioned by slice.
    is_interior = (F.col("_piece") > 1) & F.col("next").isNotNull()
    merge_window = Window.partitionBy(*keys, "_lane").orderBy(SLICE_COLUMN, "_piece")
    return (
        partial_runs.withColumn("_lane", F.when(is_interior, F.col(SLICE_COLUMN)))
        .withColumn(
            "_starts",
            (F.col("_piece") > 1) | _differs_from_previous(value_col, merge_window),
        )
        .withColumn("next", F.coalesce("next", F.lead("first").over(merge_window)))
        .withColumn(
            "_run", F.count_if("_starts").over(_cumulative_window(merge_window))
        )
        .groupBy(*keys, "_lane", "_run", value_col)
        .agg(*_build_run_aggregates(F.col("first"), F.col("last"), F.col("length")))
        .drop("_lane", "_run")
    )


def _differs_from_previous(value_col: str, window: WindowSpec) -> Column:
    return ~F.col(value_col).eqNullSafe(F.lag(value_col).over(window))


def _build_run_aggregates(first: Column, last: Column, length: Column) -> list[Column]:
    return [
        F.min(first).alias("first"),
        F.max(last).alias("last"),
        F.max_by("next", last).alias("next"),
        F.sum(length).alias("length"),
    ]


def find_running_sum_peak(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    delta_col: str,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Find the peak running sum of ``delta_col`` by ``order_col``, which must be unique per group.

    Return one row per group: the maximum running sum as ``peak``, the first ``order_col`` value at
    which it occurs as ``peak_at``, and the group total of each column in ``sum_cols``.
    """

    def build_peak_aggregates(position_col: str) -> list[Column]:
        peak_at = F.min_by(position_col, F.struct(-F.col("_level"), position_col))
        sums = [F.sum(name).alias(name) for name in sum_cols]
        return [F.max("_level").alias("peak"), peak_at.alias("peak_at"), *sums]

    offset = F.coalesce(F.sum("_net").over(preceding_slices_window(keys)), F.lit(0))
    return (
        RangeSlicer(df, keys, [order_col])
        .deal(df.select(*keys, order_col, delta_col, *sum_cols))
        .withColumn(
            "_level",
            F.sum(delta_col).over(
                _cumulative_window(within_slice_window(keys, [order_col]))
            ),
        )
        .groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum(delta_col).alias("_net"), *build_peak_aggregates(order_col))
        .withColumn("_level", F.col("peak") + offset)
        .groupBy(*keys)
        .agg(*build_peak_aggregates("peak_at"))
    )
