"""Skew-safe ordered operations that never process a large group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
)

from swayrank.plans.skew import profile_keys
from swayrank.plans.workspace import materialize

Order = Sequence[Column | str]

_SLICE = "_slice"


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    Spark applies the limit in every map task before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group is never shuffled in full.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= k)


def top_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows overall, with a ``position`` assigned after the limit."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("position", position)


def iter_distinct_pages(
    df: DataFrame, column: Column | str, page_size: int
) -> Iterator[list]:
    """Yield pages of a column's distinct non-null values in ascending order."""
    values = df.select(column).toDF("value").dropna().distinct()
    remaining = values
    while page := [row.value for row in remaining.orderBy("value").take(page_size)]:
        yield page
        if len(page) < page_size:
            return
        remaining = values.where(col("value") > page[-1])


def iter_distinct_values(df: DataFrame, column: Column | str) -> Iterator:
    """Iterate over a column's distinct non-null values in ascending order, for per-value jobs."""
    return chain.from_iterable(iter_distinct_pages(df, column, page_size=1_000))


@dataclass(frozen=True)
class OrderedGroups:
    """Running aggregates over ordered groups of any size.

    A large group is range-partitioned into slices. Each slice is aggregated in its own window and
    combined with the aggregate of the preceding slices. A partition boundary splits at most one
    group, so there are fewer of these prefix aggregates than partitions and they can be broadcast.
    """

    _rows: DataFrame
    _groups: Sequence[str]
    _order: Order
    _has_slices: bool = True

    @classmethod
    def of_few(
        cls, df: DataFrame, group_cols: Sequence[str], order_by: Order
    ) -> OrderedGroups:
        """Range-partition a few large groups. Pass empty ``group_cols`` for a global ordering."""
        partitioned = df.repartitionByRange(*group_cols, *order_by)
        # Range bounds are sampled, so materialize to keep them stable across repeated reads.
        return cls(
            materialize(partitioned.withColumn(_SLICE, spark_partition_id())),
            group_cols,
            order_by,
        )

    @classmethod
    def of_small(
        cls, df: DataFrame, group_cols: Sequence[str], order_by: Order
    ) -> OrderedGroups:
        """Wrap groups with no hot keys. Rows already partitioned by group are not reshuffled."""
        return cls(
            df.withColumn(_SLICE, lit(-1)), group_cols, order_by, _has_slices=False
        )

    @classmethod
    def of_many(
        cls, df: DataFrame, group_cols: Sequence[str], order_by: Order
    ) -> OrderedGroups:
        """Wrap many mostly small groups, range-partitioning only those with hot keys."""
        profile = profile_keys(df, group_cols)
        if not profile.hot_hashes:
            return cls.of_small(df, group_cols, order_by)
        regular_df, hot_df = profile.split(df, *group_cols)
        sliced = cls.of_few(hot_df, group_cols, order_by)
        return cls(
            regular_df.withColumn(_SLICE, lit(-1)).unionByName(sliced._rows),
            group_cols,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, _rows=self._rows.where(condition))

    def count_before(self, output_col: str) -> OrderedGroups:
        """Add each row's 0-based index within its group."""
        return self.sum_before(output_col, lit(1))

    def sum_before(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the sum of ``value`` over the preceding rows of the group, or 0 if there are none."""
        summed = self._before(
            output_col, value, F.sum, lambda a, b: coalesce(a + b, a, b)
        )
        return replace(summed, _rows=summed._rows.fillna(0, [output_col]))

    def max_before(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the maximum ``value`` over the preceding rows of the group."""
        return self._before(output_col, value, F.max, greatest)

    def min_before(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the minimum ``value`` over the preceding rows of the group."""
        return self._before(output_col, value, F.min, least)

    def _before(
        self, output_col: str, value: Column, agg_fn: Callable, merge_fn: Callable
    ) -> OrderedGroups:
        keys = [*self._groups, _SLICE]
        windowed = self._rows.withColumn(
            output_col, agg_fn(value).over(_preceding_rows_window(keys, self._order))
        )
        if not self._has_slices:
            return replace(self, _rows=windowed)
        prefix_aggs = (
            self._rows.where(col(_SLICE) >= 0)
            .groupBy(*keys)
            .agg(agg_fn(value).alias("_carry"))
            .withColumn(
                "_carry",
                agg_fn("_carry").over(_preceding_rows_window(self._groups, [_SLICE])),
            )
            .dropna(subset="_carry")
        )
        joined = windowed.join(broadcast(prefix_aggs), keys, "left")
        merged = joined.withColumn(output_col, merge_fn(col(output_col), col("_carry")))
        return replace(self, _rows=merged.drop("_carry"))


def _preceding_rows_window(group_cols: Sequence[str], order_by: Order):
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
