"""Ordered window calculations over groups that may be too large for one task.

A Spark window sends each group to a single task. Here, groups are first range-partitioned into
consecutive slices. The window runs within each slice, and a summary table with one row per slice
carries state forward from earlier slices. Results are exact and independent of slice boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from smeltery.operators.combine import null_safe_join
from smeltery.session import materialize

SLICE = "_slice"
LARGE_GROUP_ROWS = 20_000
_SAMPLED_PER_LARGE_GROUP = 50


@dataclass(frozen=True)
class RangePartitionedGroups:
    """Rows grouped by ``keys`` and sorted by ascending ``order``, each tagged with a slice id.

    Slice ids increase with the sort order and are null for groups that are not split.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def cut_all(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Range-partition the whole table evenly. Best for a few large groups or no grouping keys.

        Spark samples to choose the range boundaries, so the result is materialized to keep them
        stable.
        """
        partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE, F.spark_partition_id()
        )
        return cls(materialize(partitioned_df, "slices"), keys, order_by)

    @classmethod
    def cut_large(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        large_rows: int = LARGE_GROUP_ROWS,
    ) -> Self:
        """Range-partition only groups estimated by sampling to have at least ``large_rows`` rows.

        Best for many small groups with possible hot keys. All rows are retained. Rows tied on
        ``order_by`` cannot be split across slices, so reduce them to one first if there may be many.
        """
        min_samples = min(_SAMPLED_PER_LARGE_GROUP, large_rows)
        sample_counts_df = (
            df.select(*keys)
            .sample(min_samples / large_rows, seed=1)
            .groupBy(*keys)
            .count()
        )
        hot_keys_df = materialize(
            sample_counts_df.where(F.col("count") >= min_samples).select(*keys),
            "large-groups",
        )
        null_slice = F.lit(None).cast("int")
        if hot_keys_df.isEmpty():
            return cls(df.withColumn(SLICE, null_slice), keys, order_by)
        large_groups = cls.cut_all(
            null_safe_join(df, hot_keys_df, keys, "left_semi"), keys, order_by
        )
        small_groups_df = null_safe_join(df, hot_keys_df, keys, "left_anti").withColumn(
            SLICE, null_slice
        )
        return cls(small_groups_df.unionByName(large_groups.rows), keys, order_by)

    def where(self, condition: Column) -> Self:
        return replace(self, rows=self.rows.where(condition))

    def with_previous(self, name: str, value: Column) -> Self:
        """Add the previous row's ``value`` as column ``name``, or null for a group's first row.

        ``value`` itself must not be null.
        """
        last_values_df = (
            self.rows.where(F.col(SLICE).isNotNull())
            .groupBy(*self.keys, SLICE)
            .agg(F.max_by(value, F.struct(*self.order)).alias("_end"))
        )
        carryover_df = last_values_df.select(
            self._part().alias("_part"),
            F.lag("_end").over(self._across()).alias("_carried"),
        )
        previous = F.coalesce(F.lag(value).over(self._within()), F.col("_carried"))
        result_df = self._joined(carryover_df, "left").withColumn(name, previous)
        return replace(self, rows=result_df.drop("_part", "_carried"))

    def with_running_sums(self, **values: Column) -> Self:
        """Add a cumulative sum ``running_<name>`` and group total ``total_<name>`` per value."""
        slice_sums_df = self.rows.groupBy(*self.keys, SLICE).agg(
            *(F.sum(value).alias(f"_{name}") for name, value in values.items())
        )
        preceding_window = self._across().rowsBetween(Window.unboundedPreceding, -1)
        group_window = self._across().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carryover_df = slice_sums_df.select(
            self._part().alias("_part"),
            *(
                F.sum(f"_{name}").over(preceding_window).alias(f"running_{name}")
                for name in values
            ),
            *(
                F.sum(f"_{name}").over(group_window).alias(f"total_{name}")
                for name in values
            ),
        )
        running_window = self._within().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_sums = {
            f"running_{name}": F.zeroifnull(f"running_{name}")
            + F.sum(value).over(running_window)
            for name, value in values.items()
        }
        return replace(
            self,
            rows=self._joined(carryover_df, "inner")
            .withColumns(running_sums)
            .drop("_part"),
        )

    def _part(self) -> Column:
        """Return the group keys and slice id as a struct, so the join and window share a shuffle."""
        return F.struct(*self.keys, SLICE)

    def _joined(self, carryover_df: DataFrame, how: str) -> DataFrame:
        return self.rows.withColumn("_part", self._part()).join(
            carryover_df, "_part", how
        )

    def _within(self) -> WindowSpec:
        return Window.partitionBy("_part").orderBy(*self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE)


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> RangePartitionedGroups:
    """Return each group's distinct values in order, with their frequencies in ``count``."""
    return RangePartitionedGroups.cut_all(
        df.groupBy(*keys, value_col).count(), keys, [value_col]
    )


def middle_values(value_counts: RangePartitionedGroups) -> DataFrame:
    """Return the exact ``lower_middle`` and ``upper_middle`` medians of each histogram group.

    The two are equal when the row count is odd. Null values are ignored.
    """
    value = F.col(value_counts.order[0])
    cumulative_df = (
        value_counts.where(value.isNotNull())
        .with_running_sums(rows=F.col("count"))
        .rows
    )
    twice_running_count = 2 * F.col("running_rows")
    total_count = F.col("total_rows")
    return cumulative_df.groupBy(*value_counts.keys).agg(
        F.min(F.when(twice_running_count >= total_count, value)).alias("lower_middle"),
        F.min(F.when(twice_running_count > total_count, value)).alias("upper_middle"),
    )
