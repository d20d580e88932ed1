"""Range-partition ordered groups of any size into slices that each fit in one task.

A window partitioned by key sends each group to one task, and one pull request may hold a third
of all rows. *Slices* are instead equal-sized ranges of (key, order), one per shuffle partition.
Their boundaries follow the data distribution, so neither hot keys nor traffic bursts cause skew.

A row's slice is known before it is shuffled, so all windows over the slices share one shuffle.
The boundaries come from a hash-based sample and are deterministic across evaluations.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pullscribe.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"

_CUTS, _FIRST = "_cuts", "_first_slice"
_SAMPLES_PER_SLICE = 50


class RangeSlicer:
    """Range partitioner over (key, order), with boundaries sampled from ``df`` in a lazy subquery."""

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self._point = F.struct(*keys, *order)
        self._slices = get_shuffle_partitions(df.sparkSession)
        stride = df.agg(
            F.floor(F.count("*") / (self._slices * _SAMPLES_PER_SLICE)) + 1
        ).scalar()
        sample = df.filter(F.xxhash64(self._point) % stride == 0).agg(
            F.sort_array(F.collect_set(self._point)).alias("points")
        )
        lower_bounds = F.transform(
            F.sequence(F.lit(0), F.lit(self._slices - 1)),
            lambda slice_id: F.get(
                "points", (slice_id / self._slices * F.size("points")).cast("int")
            ),
        )
        # Boundary n is the inclusive lower bound of slice n. Slice 0 also holds all smaller values.
        self._cuts = sample.select(F.array_distinct(lower_bounds)).scalar()

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID, which increases with (key, order)."""
        return self._search(df, SLICE_COLUMN, lambda boundary: boundary <= self._point)

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign slice IDs and repartition so that each slice has its own partition."""
        return repartition_by_slice(self.label(df))

    def deal_copies(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row to every slice that may contain its key."""
        key = F.struct(*self.keys)
        with_first_slice = self._search(
            lookup_df, _FIRST, lambda boundary: self._key_of(boundary) < key
        )
        with_slice_range = self._search(
            with_first_slice,
            SLICE_COLUMN,
            lambda boundary: self._key_of(boundary) <= key,
        )
        replicated = with_slice_range.withColumn(
            SLICE_COLUMN, F.explode(F.sequence(_FIRST, SLICE_COLUMN))
        )
        return repartition_by_slice(replicated.drop(_FIRST))

    def continues(self) -> Column:
        """Return whether a labelled row's group continues in the next slice."""
        return self._key_of(F.get(self._cuts, F.col(SLICE_COLUMN) + 1)) == F.struct(
            *self.keys
        )

    def opens(self) -> Column:
        """Return whether a labelled row's group is guaranteed to have no rows in earlier slices."""
        boundary_key = self._key_of(F.get(self._cuts, F.col(SLICE_COLUMN)))
        return (F.col(SLICE_COLUMN) == 0) | (boundary_key != F.struct(*self.keys))

    def _key_of(self, boundary: Column) -> Column:
        return F.when(
            boundary.isNotNull(),
            F.struct(*[boundary[key].alias(key) for key in self.keys]),
        )

    def _search(
        self, df: DataFrame, output_column: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Add the index of the last boundary matching ``predicate``, by unrolled binary search."""
        df = df.withColumns({_CUTS: self._cuts, output_column: F.lit(0)})
        for bit in reversed(range((self._slices - 1).bit_length())):
            probe = F.col(output_column) + 2**bit
            next_index = F.when(predicate(F.get(_CUTS, probe)), probe).otherwise(
                F.col(output_column)
            )
            df = df.withColumn(output_column, next_index)
        # Predicate pushdown would inline each step into the next, growing the filter exponentially.
        # The explode generator acts as a pushdown barrier.
        return df.drop(_CUTS).withColumn(
            output_column, F.explode(F.array(output_column))
        )


def repartition_by_slice(labelled: DataFrame) -> DataFrame:
    """Give each slice its own partition, avoiding the collisions of a window's hash partitioning."""
    return labelled.repartitionById(
        get_shuffle_partitions(labelled.sparkSession), SLICE_COLUMN
    )


def within_slice_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Return a window over a group's rows within one slice."""
    return Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)


def preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over a group's preceding slices. Expects one row per group and slice."""
    return (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
