"""Null-safe joins and size-checked broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.execution import materialize

MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``MAX_BROADCAST_ROWS`` rows.

    If ``n_rows`` is omitted, ``df`` is checkpointed before counting so it is computed only once.
    """
    if n_rows is None:
        df = materialize(df)
        n_rows = df.count()
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, keeping the left key columns in their original positions."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Semi-join a large ``df`` to keep the rows whose ``join_keys`` appear in ``keys_df``.

    As long as there are few distinct keys, Spark filters ``df`` without shuffling it.
    """
    return join_null_safe(
        df, keys_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )
