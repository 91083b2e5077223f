"""Exact running totals and ranks within groups of any size.

A window function processes each group in one task. To handle skew, hot groups are first split into
contiguous slices of the sort order. The window runs per slice, and each result is then combined
with the aggregate carried over from the other slices.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    lit,
    spark_partition_id,
)

from bidwright.operators.skew import MAX_HOT_KEYS, skew_aware_join
from bidwright.session import get_slice_rows
from bidwright.sources.scratch import stage


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the preceding rows of a group, or over the whole group.

    ``combine`` merges the within-slice result with the cross-slice result; either may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = -1

    def over(self, value: Column, window: WindowSpec) -> Column:
        """Aggregate ``value`` over an ordered window, with the frame ending at ``last_row``."""
        frame = window.rowsBetween(Window.unboundedPreceding, self.last_row)
        return self.combine(self.aggregate(value).over(frame), lit(None))


def count_preceding() -> WindowAggregate:
    """Count the preceding rows in the group, giving a zero-based rank."""
    return sum_preceding(lit(1))


def count_in_group() -> WindowAggregate:
    """Count all rows in the group."""
    return WindowAggregate(lit(1), F.sum, _prefer_carried, Window.unboundedFollowing)


def sum_preceding(value: Column) -> WindowAggregate:
    """Sum ``value`` over the preceding rows in the group; 0 for the first row."""
    return WindowAggregate(value, F.sum, _null_safe_add)


def max_preceding(value: Column) -> WindowAggregate:
    """Take the maximum non-null ``value`` over the preceding rows in the group."""
    return WindowAggregate(value, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, WindowAggregate],
    share: Column | None = None,
    sizes: DataFrame | None = None,
    shuffle_first: bool = False,
) -> DataFrame:
    """Add one column per window aggregate.

    ``share`` must be uniformly distributed over [0, 1) and non-decreasing along ``order_by``.
    Random orderings provide such a value, which avoids range partitioning to assign the slices.

    Counting the groups scans ``df`` a second time, so it should be staged unless ``sizes``
    (``group_cols`` and ``count``) is given. Estimated sizes are enough, as they affect only how
    the work is partitioned.

    With ``shuffle_first``, the ``order_by`` expressions are evaluated after the shuffle, so that
    large sort keys are not shuffled.
    """

    def apply_aggregates(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        partitioned = (
            input_df.repartition(*partition_cols) if shuffle_first else input_df
        )
        return _with_window_aggregates(
            partitioned, partition_cols, order_by, aggregates
        )

    skew_info = _find_hot_groups(
        df.groupBy(*group_cols).count() if sizes is None else sizes, group_cols
    )
    if skew_info is None:
        return apply_aggregates(df, group_cols)

    hot_groups, num_slices = skew_info
    with_slice_counts = skew_aware_join(
        df if sizes is None else stage(df), broadcast(hot_groups), group_cols
    )
    if share is not None:
        sliced = with_slice_counts.withColumn("_slice", floor(col("_slices") * share))
        hot_rows = sliced.filter("_slices IS NOT NULL")
    else:
        range_partitioned = with_slice_counts.filter(
            "_slices IS NOT NULL"
        ).repartitionByRange(num_slices, *group_cols, *order_by)
        hot_rows = stage(range_partitioned.withColumn("_slice", spark_partition_id()))
        sliced = hot_rows.unionByName(
            with_slice_counts.filter("_slices IS NULL"), allowMissingColumns=True
        )

    slice_keys = [*group_cols, "_slice"]
    carry_cols = {name: f"_carried_{name}" for name in aggregates}
    slice_totals = hot_rows.groupBy(*slice_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    slice_window = Window.partitionBy(*group_cols).orderBy("_slice")
    carry_df = slice_totals.select(
        *slice_keys,
        *(
            agg.over(col(name), slice_window).alias(carry_cols[name])
            for name, agg in aggregates.items()
        ),
    )
    combined_cols = {
        name: agg.combine(col(name), col(carry_cols[name]))
        for name, agg in aggregates.items()
    }
    return (
        skew_aware_join(
            apply_aggregates(sliced, slice_keys), broadcast(carry_df), slice_keys
        )
        .withColumns(combined_cols)
        .drop("_slice", "_slices", *carry_cols.values())
    )


def _find_hot_groups(
    sizes: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, int] | None:
    """Return the hot groups with their ``_slices``, and the total slice count.

    The total is capped at about ``MAX_HOT_KEYS``. Returns None if there are no hot groups.
    """
    spark = sizes.sparkSession
    threshold = get_slice_rows(spark)
    hot_sizes = (
        sizes.filter(f"count > {threshold}")
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    if not hot_sizes.num_rows:
        return None
    num_hot_rows = sum(hot_sizes["count"].to_pylist())
    rows_per_slice = max(threshold, math.ceil(num_hot_rows / MAX_HOT_KEYS))
    hot_groups = spark.createDataFrame(hot_sizes).selectExpr(
        *group_cols, f"ceil(count / {rows_per_slice}) AS _slices"
    )
    return hot_groups, math.ceil(num_hot_rows / rows_per_slice)


def _with_window_aggregates(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, WindowAggregate],
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    return df.withColumns(
        {name: agg.over(agg.value, window) for name, agg in aggregates.items()}
    )


def _null_safe_add(local: Column, carried: Column) -> Column:
    zero = lit(0)
    return coalesce(local, zero) + coalesce(carried, zero)


def _prefer_carried(local: Column, carried: Column) -> Column:
    return coalesce(carried, local)
