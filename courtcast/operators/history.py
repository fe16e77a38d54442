"""Build a version history (SCD Type 2) from repeated fetches of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.text import concat_matching_names
from courtcast.operators.columns import nans_to_nulls
from courtcast.operators.ordered import (
    with_trailing_aggregates,
    apply_skew_aware_window,
    with_row_numbers,
)
from courtcast.operators.skew import MAX_GROUP_ROWS


def build_version_history(
    fetches: DataFrame,
    key_cols: Sequence[str],
    tracked_cols: Sequence[str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return one row per version: a key's first fetch, and each that changes ``tracked_cols``.

    A version is valid from ``valid_from`` until ``valid_to``, which is null for the current one.
    ``changed_columns`` lists the columns that differ from the previous version. NaN is treated as
    null, and comparisons are null-safe.
    """
    is_first = F.col("_before").isNull()
    changed_columns = concat_matching_names(
        {name: ~F.col(name).eqNullSafe(F.col("_before")[name]) for name in tracked_cols}
    )
    order_by = ["valid_from"]

    def build_versions(df: DataFrame, sliced: bool) -> DataFrame:
        lagged_df = with_trailing_aggregates(
            df,
            key_cols,
            order_by,
            1,
            {"_before": F.last(F.struct(*tracked_cols))},
            sliced,
        )
        changes_df = lagged_df.filter(is_first | (changed_columns != "")).select(
            *df.columns, F.when(~is_first, changed_columns).alias("changed_columns")
        )
        numbered_df = with_row_numbers(changes_df, key_cols, order_by, sliced)
        valid_to_agg = {"valid_to": F.last("valid_from")}
        return with_trailing_aggregates(
            numbered_df, key_cols, order_by, 1, valid_to_agg, sliced, descending=True
        ).select(
            *key_cols,
            F.col("place").cast("int").alias("version_no"),
            "valid_from",
            "valid_to",
            "changed_columns",
            *tracked_cols,
        )

    snapshots_df = nans_to_nulls(
        fetches.select(
            *key_cols, F.col("fetched_at").alias("valid_from"), *tracked_cols
        )
    )
    return apply_skew_aware_window(
        snapshots_df.distinct(),
        key_cols,
        build_versions,
        max_group_rows,
        sized_by=fetches,
    )
