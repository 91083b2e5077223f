"""Outlier filters and kernel density estimates for a single numeric column.

Each first collects summary statistics and then uses them as literals, so the input is scanned more
than once and should be staged.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expr,
    floor,
    log1p,
    signum,
    when,
)

from bidwright.sources.scratch import stage
from bidwright.sources.tables import small_table

SIGMAS = 3

# Buckets are log-scaled, so fewer than 400,000 of them cover the full range of doubles.
BUCKETS_PER_LOG_UNIT = 256
SUB_BUCKETS_PER_BUCKET = 256

CURVE_POINTS = 200
CURVE_MARGIN = 3
CURVE_SCHEMA = {"point": "int", "x": "double", "density": "double"}
MIN_DENSITY = 1e-300
BINS_PER_BANDWIDTH = 64


@dataclass(frozen=True)
class Summary:
    """Count, mean, sample standard deviation and range of a column's non-null values."""

    count: int
    mean: float | None
    std: float | None
    low: float | None
    high: float | None

    @classmethod
    def merged(cls, summaries: Sequence["Summary"]) -> "Summary":
        """Merge the summaries of several non-empty subsets into one."""
        if len(summaries) == 1:
            return summaries[0]
        count = sum(s.count for s in summaries)
        mean = math.fsum(s.count * s.mean for s in summaries) / count
        sum_of_squares = math.fsum(
            (s.count - 1) * (s.std or 0) ** 2 + s.count * (s.mean - mean) ** 2
            for s in summaries
        )
        std = math.sqrt(sum_of_squares / (count - 1)) if count > 1 else None
        return cls(
            count,
            mean,
            std,
            min(s.low for s in summaries),
            max(s.high for s in summaries),
        )

    @property
    def varies(self) -> bool:
        """Whether there are at least two distinct values."""
        return self.low != self.high

    @property
    def bandwidth(self) -> float:
        """The kernel density bandwidth, by Scott's rule."""
        return self.std * self.count**-0.2

    @property
    def limits(self) -> tuple[float, float]:
        """The exclusive lower and upper bounds for non-outlier values."""
        return self.mean - SIGMAS * self.std, self.mean + SIGMAS * self.std


def summarize(rows: DataFrame, column: str) -> Summary:
    """Compute a column's summary statistics in one pass."""
    return Summary(*rows.agg(*_summary_aggregates(column)).first())


def three_sigma_filter(rows: DataFrame, column: str) -> DataFrame:
    """Keep rows strictly within three standard deviations of the mean.

    Returns no rows if the column is constant.
    """
    summary = summarize(rows, column)
    if not summary.varies:
        return rows.limit(0)
    lower, upper = summary.limits
    return rows.filter((col(column) > lower) & (col(column) < upper))


def remove_outliers_iteratively(
    rows: DataFrame, column: str
) -> tuple[DataFrame, list[Summary]]:
    """Repeat the three-sigma filter until it removes no more rows (sigma clipping).

    Returns the remaining rows and the summary at the start of each pass. Heavy tails need dozens
    of passes, so these run on summaries of narrow buckets, which merge exactly. Buckets that
    straddle a bound are re-read in a single scan and subdivided until none straddles one.
    """
    value = col(column)
    rows = stage(rows.filter(value.isNotNull()).sortWithinPartitions(column))
    log_bucket_id = floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    buckets = _summarize_buckets(rows, column, log_bucket_id)
    if not buckets:
        return rows, []

    while True:
        pass_summaries, boundary_buckets = _filter_buckets(buckets)
        if not boundary_buckets:
            return (
                rows.filter(
                    value.between(pass_summaries[-1].low, pass_summaries[-1].high)
                ),
                pass_summaries,
            )
        range_filters = [
            value.between(bucket.low, bucket.high) for bucket in boundary_buckets
        ]
        scaled_positions = [
            when(
                in_range, 2 * index + (value - bucket.low) / (bucket.high - bucket.low)
            )
            for index, (in_range, bucket) in enumerate(
                zip(range_filters, boundary_buckets)
            )
        ]
        sub_bucket_id = floor(coalesce(*scaled_positions) * SUB_BUCKETS_PER_BUCKET)
        buckets = [bucket for bucket in buckets if bucket not in boundary_buckets]
        buckets += _summarize_buckets(
            rows.filter(reduce(or_, range_filters)), column, sub_bucket_id
        )


def density_curve(value_counts: DataFrame, column: str) -> DataFrame:
    """Compute an exact kernel density estimate from distinct values and the ``count`` of each.

    Uses a Gaussian kernel with Scott's bandwidth, evaluated at evenly spaced points. Returns no
    rows if the column is constant.
    """
    weighted_values = value_counts.selectExpr(
        f"double({column}) AS centre", "count AS mass"
    ).dropna()
    agg_exprs = [
        "sum(mass)",
        "sum(mass * centre) / sum(mass)",
        "min(centre)",
        "max(centre)",
    ]
    count, mean, low, high = weighted_values.selectExpr(*agg_exprs).first()
    if low == high:
        return small_table(value_counts.sparkSession, [], CURVE_SCHEMA)
    sum_of_squares = weighted_values.agg(
        F.sum(col("mass") * (col("centre") - mean) ** 2)
    ).first()[0]
    return _evaluate_kde(
        weighted_values,
        Summary(count, mean, math.sqrt(sum_of_squares / (count - 1)), low, high),
    )


def binned_density_curve(rows: DataFrame, column: str) -> DataFrame:
    """Approximate ``density_curve`` for a high-cardinality column by using narrow bins."""
    summary = summarize(rows, column)
    if not summary.varies:
        return small_table(rows.sparkSession, [], CURVE_SCHEMA)
    value = col(column)
    weighted_values = (
        rows.filter(value.isNotNull())
        .groupBy(
            floor((value - summary.low) * (BINS_PER_BANDWIDTH / summary.bandwidth))
        )
        .agg(avg(value).alias("centre"), F.count("*").alias("mass"))
    )
    return _evaluate_kde(weighted_values, summary)


def _evaluate_kde(weighted_values: DataFrame, summary: Summary) -> DataFrame:
    bandwidth = summary.bandwidth
    start = summary.low - CURVE_MARGIN * bandwidth
    step = (summary.high + CURVE_MARGIN * bandwidth - start) / (CURVE_POINTS - 1)
    x = start + col("point") * step
    distance = (x - col("centre")) / bandwidth
    scale = summary.count * bandwidth * math.sqrt(2 * math.pi)
    density = F.sum(col("mass") * exp(-0.5 * distance * distance)) / scale
    return (
        weighted_values.selectExpr(
            "centre", "mass", f"explode(sequence(0, {CURVE_POINTS - 1})) AS point"
        )
        .groupBy("point")
        .agg(when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"))
        .select("point", x.alias("x"), "density")
    )


def _filter_buckets(buckets: list[Summary]) -> tuple[list[Summary], set[Summary]]:
    """Sigma-clip whole buckets, returning each pass's summary and the buckets straddling a bound.

    The summaries are exact if no bucket straddles a bound.
    """
    pass_summaries, boundary_buckets = [], set()
    while True:
        pass_summaries.append(Summary.merged(buckets))
        if not pass_summaries[-1].varies:
            return pass_summaries, boundary_buckets
        lower, upper = pass_summaries[-1].limits
        for bound in (lower, upper):
            boundary_buckets |= {
                b for b in buckets if b.varies and b.low <= bound <= b.high
            }
        inlier_buckets = [b for b in buckets if lower < (b.low + b.high) / 2 < upper]
        if len(inlier_buckets) in (0, len(buckets)):
            return pass_summaries, boundary_buckets
        buckets = inlier_buckets


def _summary_aggregates(column: str) -> list[Column]:
    function_names = ("count", "avg", "stddev_samp", "min", "max")
    return [expr(f"{name}(double({column}))") for name in function_names]


def _summarize_buckets(
    rows: DataFrame, column: str, bucket_id: Column
) -> list[Summary]:
    return [
        Summary(*row[1:])
        for row in rows.groupBy(bucket_id).agg(*_summary_aggregates(column)).collect()
    ]
