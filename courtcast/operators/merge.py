"""Many-to-many joins with salting for hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.execution import materialize
from courtcast.functions.literals import bigint
from courtcast.operators.columns import named, union_by_name
from courtcast.operators.joins import broadcast_if_small, join_null_safe
from courtcast.operators.skew import (
    MAX_GROUP_ROWS,
    repartition_deterministically,
    get_shuffle_partitions,
    spread_groups,
)

_SALT_COLUMNS = ("_left_salt", "_right_salt")


def drop_overlapping_columns(
    right: DataFrame, left: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Drop the non-key columns of ``right`` that also exist in ``left``."""
    overlapping = set(left.columns) - set(join_keys)
    return right.select(
        *(named(name) for name in right.columns if name not in overlapping)
    )


def _find_hot_keys(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], max_matches: int
) -> DataFrame:
    """Return the keys with over ``max_matches`` matches and the salt count for each side."""
    keys_df = union_by_name(
        [
            left.select(*join_keys, F.lit(True).alias("_is_left")),
            right.select(*join_keys),
        ]
    )
    n_left = F.count("_is_left").cast("double")
    n_right = F.count("*") - n_left

    def compute_salt_count(n_rows: Column, n_other_rows: Column) -> Column:
        return F.ceil(
            n_rows * F.least(n_other_rows, F.lit(math.sqrt(max_matches))) / max_matches
        )

    key_stats_df = keys_df.groupBy(*join_keys).agg(
        (n_left * n_right).alias("_matches"),
        compute_salt_count(n_left, n_right).alias(_SALT_COLUMNS[0]),
        compute_salt_count(n_right, n_left).alias(_SALT_COLUMNS[1]),
    )
    return key_stats_df.filter(F.col("_matches") > max_matches).drop("_matches")


def _add_salts(
    df: DataFrame, join_keys: Sequence[str], salt_col: str, other_salt_col: str
) -> DataFrame:
    """Assign each row a salt for its side, and replicate it for every salt of the other side."""
    repartitioned_df = repartition_deterministically(df, get_shuffle_partitions(df))
    salted_df = (
        repartitioned_df.withColumn(
            salt_col,
            F.pmod(F.xxhash64(*map(named, repartitioned_df.columns)), F.col(salt_col)),
        )
        .withColumn(
            other_salt_col, F.explode(F.sequence(bigint(0), F.col(other_salt_col) - 1))
        )
        .drop("copy_no")
    )
    return spread_groups(salted_df, [*join_keys, *_SALT_COLUMNS])


def merge_prefer_left(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    max_matches: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Run a null-safe inner join on ``join_keys``, taking overlapping columns from ``left``.

    Unmatched rows are dropped, and duplicate keys produce one row per match. Adaptive query
    execution detects skew by input size, so it would miss a key with few input rows but very many
    matches. Such keys are salted on both sides, into buckets of about ``max_matches`` matches.
    """
    right = drop_overlapping_columns(right, left, join_keys)
    hot_keys_df = materialize(_find_hot_keys(left, right, join_keys, max_matches))
    if hot_keys_df.isEmpty():
        return join_null_safe(left, right, join_keys)

    hot_keys_df = broadcast_if_small(hot_keys_df, hot_keys_df.count())
    unskewed_dfs = (
        join_null_safe(df, hot_keys_df, join_keys, "left_anti") for df in (left, right)
    )
    salted_join_df = join_null_safe(
        _add_salts(
            join_null_safe(left, hot_keys_df, join_keys), join_keys, *_SALT_COLUMNS
        ),
        _add_salts(
            join_null_safe(right, hot_keys_df, join_keys),
            join_keys,
            *reversed(_SALT_COLUMNS)
        ),
        [*join_keys, *_SALT_COLUMNS],
    )
    return join_null_safe(*unskewed_dfs, join_keys).union(
        salted_join_df.drop(*_SALT_COLUMNS)
    )
