"""Aggregate expressions for measure columns.

Standard deviations use Spark's running moments, which stay accurate for counters in the billions and, unlike sums of
squares, cannot overflow on 12-digit error codes.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    covar_pop,
    greatest,
    lit,
    nullif,
    rint,
    shiftright,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from sensorlake.schemas import DEVIATION, MEASURE, TOTAL

REPORTED_STATISTICS = ("avg", "min", "max", "stddev")
MEASURE_SCALE_FACTOR = 10**MEASURE.scale

# Below this limit, a measure has at most 15 significant digits, all of which a double preserves.
_EXACT_DOUBLE_LIMIT = 10 ** (15 - MEASURE.scale)
_LOW_BITS = 30


def exact_sum(measure: str) -> Column:
    """Return the exact decimal sum of a measure, or null if there are no values.

    Spark buffers a decimal sum of this precision as bytes, which it decodes and encodes for every row. Instead, the
    high and low bits of each unscaled value are summed as longs, which fit eight billion values of any magnitude.
    """
    double_value = col(measure).cast("double")
    unscaled = when(
        F.abs(double_value) < _EXACT_DOUBLE_LIMIT,
        rint(double_value * MEASURE_SCALE_FACTOR).cast("long"),
    ).otherwise((col(measure) * MEASURE_SCALE_FACTOR).cast("long"))
    high_sum = F.sum(shiftright(unscaled, _LOW_BITS))
    low_sum = F.sum(unscaled.bitwiseAND(2**_LOW_BITS - 1))
    return (
        (high_sum.cast("decimal(19,0)") * 2**_LOW_BITS + low_sum)
        * Decimal(1).scaleb(-MEASURE.scale)
    ).cast(TOTAL)


def mean(measure: str) -> Column:
    """Return the mean of non-null values as a double, or null if there are none. The sum is exact in any row order."""
    return try_divide(F.sum(measure).cast("double"), F.count(measure))


def exact_mean(measure: str) -> Column:
    """Return the mean using decimal division. Slower than `mean`, but equal values give equal means for any count."""
    return try_divide(F.sum(measure), F.count(measure)).cast("double")


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide by a positive integer and round the exact quotient once, half away from zero.

    Rounding the result of a decimal division would round twice, which can give the wrong result near a tie.
    """
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    unscaled = call_function(
        "div",
        numerator * (2 * 10**scale) + rounding_offset,
        nullif(denominator, lit(0)) * 2,
    )
    return unscaled * lit(Decimal(1).scaleb(-scale))


def rounded_mean(measure: str) -> Column:
    """Return the mean rounded to six decimal places, the scale of a stored measure."""
    return rounded_ratio(F.sum(measure), F.count(measure), MEASURE.scale).cast(MEASURE)


def has_variation(measure: str) -> Column:
    """Check whether a group has at least two distinct values. Unlike variance, this has no floating-point error."""
    return F.min(measure) < F.max(measure)


def sample_stddev(measure: str) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 if all values are equal."""
    return when(has_variation(measure), stddev_samp(measure)).when(
        F.count(measure) > 1, 0.0
    )


def rounded_stddev(measure: str) -> Column:
    """Return the sample standard deviation to six decimal places. It can need one more digit than a measure."""
    return sample_stddev(measure).cast(DEVIATION)


def statistic_column_names(
    fields: Sequence[str], statistics: Sequence[str] = REPORTED_STATISTICS
) -> list[str]:
    """Return column names such as `field1_avg`, grouped by field."""
    return [f"{field}_{statistic}" for field in fields for statistic in statistics]


@cache
def summarize(*fields: str) -> tuple[Column, ...]:
    """Build aggregate expressions over readings: six statistics per field, plus `reading_count`."""
    aggregates = {}
    for field in fields:
        total = exact_sum(field)
        aggregates |= {
            f"{field}_avg": try_divide(total.cast("double"), F.count(field)),
            f"{field}_min": F.min(field),
            f"{field}_max": F.max(field),
            f"{field}_stddev": sample_stddev(field),
            f"{field}_count": F.count(field),
            f"{field}_sum": total,
        }
    aggregates["reading_count"] = F.count("*")
    return tuple(column.alias(name) for name, column in aggregates.items())


@cache
def combine_summaries(*fields: str) -> tuple[Column, ...]:
    """Build expressions that merge partial aggregates from `summarize` into a summary of all underlying readings."""
    aggregates = {}
    for field in fields:
        count = F.sum(f"{field}_count")
        total = F.sum(f"{field}_sum")
        min_value = F.min(f"{field}_min")
        max_value = F.max(f"{field}_max")
        overall_mean = try_divide(total.cast("double"), count)
        variance = try_divide(_sum_squared_deviations(field, overall_mean), count - 1)
        aggregates |= {
            f"{field}_avg": overall_mean,
            f"{field}_min": min_value,
            f"{field}_max": max_value,
            f"{field}_stddev": when(min_value < max_value, sqrt(variance)).when(
                count > 1, 0.0
            ),
            f"{field}_count": count,
            f"{field}_sum": total.cast(TOTAL),
        }
    aggregates["reading_count"] = F.sum("reading_count")
    return tuple(column.alias(name) for name, column in aggregates.items())


def _sum_squared_deviations(field: str, overall_mean: Column) -> Column:
    """Return the sum of squared deviations from `overall_mean`: the within-group plus the between-group term.

    For k groups with counts n and means m, the second term is k * (cov(n * m, m) - overall_mean * cov(n, m)). This
    takes one pass and, unlike raw sums of squares, avoids catastrophic cancellation on large, nearly equal values.
    """
    count = col(f"{field}_count")
    group_mean = col(f"{field}_avg")
    total = count * group_mean
    within_groups = coalesce(F.sum(col(f"{field}_stddev") ** 2 * (count - 1)), lit(0.0))
    between_groups = F.count(group_mean) * (
        covar_pop(total, group_mean) - overall_mean * covar_pop(count, group_mean)
    )
    return within_groups + greatest(between_groups, lit(0.0))
