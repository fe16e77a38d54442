"""Distribution statistics: column profiles, exact medians, z-scores and drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from courtcast.functions.literals import bigint
from courtcast.functions.numeric import floor_divide, offset_from, weighted_mean
from courtcast.operators.columns import columns_of_type, named, numeric_columns
from courtcast.operators.joins import broadcast_if_small, join_null_safe
from courtcast.operators.ordered import with_running_totals

# At this accuracy the sketch's rank error is 0.1%, so the true median lies within the bounds.
_MEDIAN_BOUND_QUANTILES = [0.495, 0.505]
_MEDIAN_BOUND_ACCURACY = 1000
_DECIMAL_LIMIT = 1e37


def _build_column_aggregates(name: str, shift: Column, is_integer: bool) -> Column:
    """Build a struct of one column's profile aggregates, subtracting ``shift`` for the moments."""
    value = named(name)
    shifted_double = offset_from(value, shift)
    shifted_decimal = (value if is_integer else F.lit(None)).cast(
        "decimal(19,0)"
    ) - shift
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(value).alias("n_values"),
        (F.count("*") - F.count(value)).alias("n_null"),
        F.count_if(value == 0).alias("n_zero"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        shift.cast("decimal(19,0)").alias("_origin"),
        F.sum(shifted_decimal).alias("_sum"),
        F.try_sum(F.try_multiply(shifted_decimal, shifted_decimal)).alias("_squares"),
        F.avg(shifted_double).alias("_rough_mean"),
        F.stddev_samp(shifted_double).alias("_rough_std"),
    )


def profile_numeric_columns(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return counts, range, mean and sample standard deviation per group and numeric column.

    This runs one wide aggregation and unpivots only its small result. Integers are shifted by their
    value in the first row and summed as decimals, so that large, closely spaced ids keep their
    variance. They fall back to doubles only where the sum of squares would overflow the decimals.
    """
    columns = [name for name in numeric_columns(df) if name not in group]
    integer_columns = columns_of_type(df, IntegralType)
    first_row = df.select(*map(named, integer_columns)).first()
    shifts = (
        {name: first_row[name] or 0 for name in integer_columns} if first_row else {}
    )
    aggregates = (
        _build_column_aggregates(
            name, bigint(shifts.get(name, 0)), name in integer_columns
        )
        for name in columns
    )
    aggregated_df = df.groupBy(*group).agg(F.array(*aggregates).alias("_columns"))

    n, total = F.col("n_values"), F.col("_sum")
    # With total = n * quotient + remainder, squared deviations from quotient are exact integers.
    quotient = floor_divide(total, F.nullifzero(n))
    remainder = F.try_mod(total, n)
    sum_sq_about_quotient = F.col("_squares") - F.try_multiply(
        quotient, total + remainder
    )
    sum_sq_about_mean = sum_sq_about_quotient.cast("double") - F.try_divide(
        F.pow(remainder, 2), n
    )
    max_offset = F.greatest(
        F.col("max_value") - F.col("_origin"), F.col("_origin") - F.col("min_value")
    )
    fits_in_decimal = n * F.pow(max_offset, 2) < _DECIMAL_LIMIT
    exact_std = F.when(fits_in_decimal, F.sqrt(F.try_divide(sum_sq_about_mean, n - 1)))
    exact_mean = F.try_divide((total + n * F.col("_origin")).cast("double"), n)
    return aggregated_df.select(*group, F.inline("_columns")).select(
        *group,
        *("column_name", "n_values", "n_null", "n_zero", "min_value", "max_value"),
        F.coalesce(exact_mean, "_rough_mean").alias("mean_value"),
        F.coalesce(exact_std, "_rough_std").alias("std_value"),
    )


def compute_exact_stats(
    df: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``n_values``, ``mean_value``, ``median_value`` and ``std_value`` for each group.

    The built-in median holds all values of a group in one task. Instead, approximate percentiles
    bound the median first. Values are clamped to those bounds, which leaves the median unchanged,
    so only about 1% of the values are shuffled and sorted.
    """
    summary_df = broadcast_if_small(
        df.groupBy(*group).agg(
            F.count(value_col).alias("n_values"),
            F.avg(value_col).alias("mean_value"),
            F.stddev_samp(value_col).alias("std_value"),
            F.percentile_approx(
                value_col, _MEDIAN_BOUND_QUANTILES, _MEDIAN_BOUND_ACCURACY
            ).alias("_bracket"),
        )
    )
    clamped = F.least(
        F.greatest(F.col(value_col), F.get("_bracket", 0)), F.get("_bracket", 1)
    )
    counts_df = (
        join_null_safe(df.filter(F.col(value_col).isNotNull()), summary_df, group)
        .groupBy(*group, clamped.alias("_value"))
        .count()
    )
    lower_median, upper_median = (
        F.min(F.when(F.col("count_so_far") >= rank, F.col("_value")))
        for rank in (
            floor_divide(F.col("count_total") + offset, 2) for offset in (1, 2)
        )
    )
    medians_df = (
        with_running_totals(counts_df, group, ["_value"], ["count"])
        .groupBy(*group)
        .agg((lower_median / 2 + upper_median / 2).alias("median_value"))
    )
    return join_null_safe(summary_df, medians_df, group, "left").select(
        *group, "n_values", "mean_value", "median_value", "std_value"
    )


def standardize(
    df: DataFrame, columns: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Convert ``columns`` to z-scores using each group's mean and sample standard deviation.

    A z-score is null if the value is null or the group has fewer than two distinct values.
    """

    def build_stats(name: str) -> Column:
        stddev = F.when(F.min(name) < F.max(name), F.stddev_samp(name))
        return F.struct(F.avg(name).alias("mean"), stddev.alias("deviation")).alias(
            name
        )

    stats_df = df.groupBy(*group).agg(
        F.struct(*map(build_stats, columns)).alias("_scales")
    )
    if group:
        df = join_null_safe(df, broadcast_if_small(stats_df), group)
    else:
        df = df.withColumn("_scales", stats_df.scalar())
    z_scores = {
        name: F.try_divide(
            F.col(name) - F.col(f"_scales.{name}.mean"), f"_scales.{name}.deviation"
        )
        for name in columns
    }
    return df.withColumns(z_scores).drop("_scales")


def compare_samples(
    df: DataFrame, group: Sequence[str], value_col: str, is_first_sample: Column
) -> DataFrame:
    """Return the sizes, means and Kolmogorov-Smirnov distance of two samples within each group.

    ``is_first_sample`` assigns each row to a sample. Null values are excluded from both.
    """
    is_not_null = F.col(value_col).isNotNull()
    counts_df = df.groupBy(*group, value_col).agg(
        F.count_if(is_not_null & is_first_sample).alias("first"),
        F.count_if(is_not_null & ~is_first_sample).alias("second"),
    )
    first_cdf = F.try_divide("first_so_far", "first_total")
    second_cdf = F.try_divide("second_so_far", "second_total")
    return (
        with_running_totals(counts_df, group, [value_col], ["first", "second"])
        .groupBy(*group)
        .agg(
            F.sum("first").alias("n_first"),
            F.sum("second").alias("n_second"),
            weighted_mean(F.col(value_col), F.col("first")).alias("mean_first"),
            weighted_mean(F.col(value_col), F.col("second")).alias("mean_second"),
            F.max(F.abs(first_cdf - second_cdf)).alias("ks_distance"),
        )
    )
