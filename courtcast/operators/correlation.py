"""Single-pass Pearson and Spearman correlations across many columns.

The correlation matrix for a few columns uses Spark's regression aggregates. For hundreds of pairs,
each task reduces its partition to co-moments with a few matrix products, and Spark merges the
results (Chan et al., 1979). Neither approach uses ``corr``, which fails on a constant column.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from courtcast.execution import materialize, register_module_by_value
from courtcast.functions.literals import array_literal
from courtcast.functions.numeric import finite, offset_from, round_half_even
from courtcast.operators.columns import (
    columns_of_type,
    create_literal_df,
    drop_incomplete_rows,
    numeric_columns,
    union_by_name,
)
from courtcast.operators.joins import broadcast_if_small
from courtcast.operators.ordered import with_running_totals

register_module_by_value(__name__)

_PAIR_KEYS = ("feature_a", "feature_b")
_PAIR_SCHEMA = "feature_a string, feature_b string"
# Total row weight, the two means, and the sums of products of deviations from the means.
_MOMENTS = ("n", "x", "y", "xx", "yy", "xy")
_FAR = 1e-4


def _compute_moments(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple:
    n = weights.sum()
    if not n:
        return (0.0,) * len(_MOMENTS)
    # Shift by the first value so that a constant column has deviations of exactly zero.
    mean_x = x[0] + weights @ (x - x[0]) / n
    mean_y = y[0] + weights @ (y - y[0]) / n
    dx, dy = x - mean_x, y - mean_y
    return (
        n,
        mean_x,
        mean_y,
        weights @ (dx * dx),
        weights @ (dy * dy),
        weights @ (dx * dy),
    )


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows. Each array has one row per moment."""
    n = left[0] + right[0]
    right_fraction = right[0] / np.maximum(n, 1)
    dx, dy = mean_deltas = right[1:3] - left[1:3]
    correction = np.array([dx * dx, dy * dy, dx * dy]) * left[0] * right_fraction
    return np.vstack(
        [n, left[1:3] + mean_deltas * right_fraction, left[3:] + right[3:] + correction]
    )


def _compute_batch_moments(
    values: np.ndarray, weights: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute moments for each pair of rows ``a`` and ``b`` of ``values`` where both are finite."""
    is_valid = np.isfinite(values)
    first_valid = values[np.arange(len(values)), is_valid.argmax(axis=1)]
    shifts = np.where(is_valid.any(axis=1), first_valid, 0)
    shifted = np.where(is_valid, values - shifts[:, None], 0)
    valid_weights = (is_valid * weights).T
    n = (is_valid @ valid_weights)[a, b]
    sums = shifted @ valid_weights
    squares = shifted**2 @ valid_weights
    x = sums[a, b] / np.maximum(n, 1)
    y = sums[b, a] / np.maximum(n, 1)
    xx = squares[a, b] - n * x * x
    yy = squares[b, a] - n * y * y
    xy = ((shifted * weights) @ shifted.T)[a, b] - n * x * y
    moments = np.array([n, shifts[a] + x, shifts[b] + y, xx, yy, xy])
    # Values far from a column's shift lose precision to cancellation, so recompute those pairs.
    for pair in np.flatnonzero(
        (xx < _FAR * squares[a, b]) | (yy < _FAR * squares[b, a])
    ):
        mask = is_valid[a[pair]] & is_valid[b[pair]]
        moments[:, pair] = _compute_moments(
            values[a[pair], mask], values[b[pair], mask], weights[mask]
        )
    return moments


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], pairs: Sequence[tuple[str, str]]
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((len(_MOMENTS), len(pairs)))
    for batch in filter(len, batches):
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        a, b = np.vectorize(batch.schema.get_field_index)(pairs).T
        moments = _merge_moments(
            moments, _compute_batch_moments(values[:-1], values[-1], a, b)
        )
    yield pa.record_batch(
        [*map(list, zip(*pairs)), *moments], names=[*_PAIR_KEYS, *_MOMENTS]
    )


def _compute_correlations(
    df: DataFrame, pairs: Iterable[tuple[str, str]], weight: Column | None = None
) -> DataFrame:
    pairs = list(pairs)
    numeric_df = df.select(
        *(
            F.col(name).cast("double")
            for name in sorted({name for pair in pairs for name in pair})
        ),
        (F.lit(1) if weight is None else weight).cast("double").alias("_copies"),
    )
    schema = ", ".join([_PAIR_SCHEMA, *(f"{name} double" for name in _MOMENTS)])
    moments_df = numeric_df.mapInArrow(
        partial(_compute_partition_moments, pairs=pairs), schema
    ).filter("n > 0")

    n = F.col("n")
    pair_window = Window.partitionBy(*_PAIR_KEYS)
    deviations = {
        f"d{axis}": F.col(axis)
        - F.sum(n * F.col(axis)).over(pair_window) / F.sum(n).over(pair_window)
        for axis in "xy"
    }
    dx, dy = F.col("dx"), F.col("dy")
    xx = F.sum(F.col("xx") + n * dx * dx)
    yy = F.sum(F.col("yy") + n * dy * dy)
    xy = F.sum(F.col("xy") + n * dx * dy)
    x_varies = (F.sum("xx") > 0) | (F.min("x") < F.max("x"))
    y_varies = (F.sum("yy") > 0) | (F.min("y") < F.max("y"))
    pearson = F.when(x_varies & y_varies, F.try_divide(xy, F.sqrt(xx) * F.sqrt(yy)))
    r = F.col("correlation")
    return (
        union_by_name(
            [moments_df, create_literal_df(df.sparkSession, _PAIR_SCHEMA, pairs)]
        )
        .withColumns(deviations)
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.zeroifnull(F.sum(n)).cast("bigint").alias("n_rows"),
            pearson.alias("correlation"),
        )
        .withColumn("correlation", F.when(F.abs(r) > 1, F.signum(r)).otherwise(r))
    )


def compute_pearson_pairs(
    df: DataFrame, columns: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Return ``n_rows`` and ``correlation`` for each column pair ``feature_a`` < ``feature_b``.

    Each pair uses the rows where both values are finite. Its correlation is null if either column
    is constant over those rows. ``weight`` is an optional frequency weight for each row.
    """
    return _compute_correlations(df, combinations(sorted(columns), 2), weight)


def compute_pearson_matrix(
    df: DataFrame, columns: Sequence[str] | None = None, decimals: int = 2
) -> DataFrame:
    """Return the rounded correlation matrix of ``columns`` (default: all numeric).

    Rows are labeled by the ``feature`` column.
    """
    columns = list(columns or numeric_columns(df))
    long_columns = columns_of_type(df, LongType)

    def to_double(name: str) -> Column:
        """Convert to double, shifting longs by one of their values so large ids keep precision."""
        if name not in long_columns:
            return finite(name)
        return offset_from(F.col(name), df.select(name).dropna().limit(1).scalar())

    indices = range(len(columns))
    pairs = ({"a": a, "b": b} for a, b in combinations_with_replacement(indices, 2))
    x, y = F.col("x"), F.col("y")
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.try_divide(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x))
    )
    upper_triangle_df = (
        df.select(F.array(*map(to_double, columns)).alias("values"))
        .select("values", F.inline(array_literal(pairs, "struct<a: int, b: int>")))
        .select(
            "a", "b", F.get("values", "a").alias("x"), F.get("values", "b").alias("y")
        )
        .dropna()
        .groupBy("a", "b")
        .agg(F.when(both_vary, pearson).alias("correlation"))
    )
    diagonal_df = create_literal_df(
        df.sparkSession, "a int, b int", zip(indices, indices)
    )
    symmetric_pairs = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    rounded = round_half_even(F.col("correlation"), decimals)
    return (
        union_by_name([upper_triangle_df, diagonal_df])
        .repartition(1)
        .select(F.inline(symmetric_pairs), "correlation")
        .groupBy("a")
        .agg(
            F.array(*(F.max(F.when(F.col("b") == i, rounded)) for i in indices)).alias(
                "r"
            )
        )
        .sortWithinPartitions("a")
        .select(
            F.get(array_literal(columns), "a").alias("feature"),
            *(F.get("r", i).alias(name) for i, name in enumerate(columns)),
        )
    )


def compute_average_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value with its rank within its column. Ties get their average rank."""
    unpivoted_df = df.unpivot([], list(columns), "_column", "_value")
    counts_df = unpivoted_df.groupBy("_column", "_value").count()
    rank = F.col("count_so_far") - (F.col("count") - 1) / 2
    ranks_df = broadcast_if_small(
        with_running_totals(counts_df, ["_column"], ["_value"], ["count"]).select(
            "_column", "_value", rank.alias("_rank")
        )
    )
    for name in columns:
        column_ranks_df = ranks_df.filter(F.col("_column") == name).select(
            F.col("_value").alias(name), F.col("_rank").alias(f"_rank_{name}")
        )
        df = df.join(column_ranks_df, name)
    return df.select(*(F.col(f"_rank_{name}").alias(name) for name in columns))


def compute_spearman_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``compute_pearson_pairs`` to ranks, using only rows complete in all ``columns``."""
    complete_df = materialize(drop_incomplete_rows(df.select(*columns)))
    return compute_pearson_pairs(compute_average_ranks(complete_df, columns), columns)
