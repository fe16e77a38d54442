"""Running totals and trailing windows over groups of any size.

A regular window sorts a whole group in one task. With ``sliced`` set, these operators first
range-partition the rows, run the window on each *segment* (one group within one partition), and
pass each segment only the offsets or boundary rows it needs from the others. Disable ``sliced``
only for groups that are known to fit in a task.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtcast.execution import materialize
from courtcast.operators.joins import join_null_safe
from courtcast.operators.ranking import top_n_per_group
from courtcast.operators.skew import MAX_GROUP_ROWS, dispatch_by_group_size

_SLICE_COLUMN = "_slice"


def _range_partition(df: DataFrame, sort_key: Sequence[Column | str]) -> DataFrame:
    # Range bounds are sampled, so checkpoint to give all downstream reads the same partitions.
    partitioned_df = df.repartitionByRange(*sort_key)
    return materialize(partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id()))


def _build_window_sums(
    value_cols: Sequence[str], window: WindowSpec
) -> dict[str, Column]:
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        f"{name}_{suffix}": F.sum(name).over(frame)
        for name in value_cols
        for suffix, frame in (("so_far", running_frame), ("total", full_frame))
    }


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    value_cols: Sequence[str],
    sliced: bool = True,
) -> DataFrame:
    """Add ``<col>_so_far`` (including the current row) and ``<col>_total`` within each group.

    ``order`` must be unique within a group, and ``value_cols`` must not contain nulls.
    """
    if not sliced:
        return df.withColumns(
            _build_window_sums(value_cols, Window.partitionBy(*group).orderBy(*order))
        )

    df = _range_partition(df, [*group, *order])
    segment_key = [_SLICE_COLUMN, *group]
    local_totals_df = with_running_totals(
        df, segment_key, order, value_cols, sliced=False
    )
    if df.rdd.getNumPartitions() <= 1:
        return local_totals_df.drop(_SLICE_COLUMN)

    offsets = {
        f"{name}_{suffix}": F.col(f"{name}_{suffix}") - F.col(name)
        for name in value_cols
        for suffix in ("so_far", "total")
    }
    segment_sums_df = df.groupBy(*segment_key).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets_df = (
        with_running_totals(
            segment_sums_df, group, [_SLICE_COLUMN], value_cols, sliced=False
        )
        .withColumn("_pieces", F.count("*").over(Window.partitionBy(*group)))
        .filter(F.col("_pieces") > 1)
        .select(
            *segment_key,
            F.struct(*(offset.alias(n) for n, offset in offsets.items())).alias(
                "_rest"
            ),
        )
    )
    # Only a partition's first and last groups can span partitions, so the broadcast holds at most
    # two rows per partition.
    return (
        join_null_safe(local_totals_df, F.broadcast(offsets_df), segment_key, "left")
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"_rest.{name}") for name in offsets}
        )
        .drop("_rest", _SLICE_COLUMN)
    )


def with_row_numbers(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    sliced: bool = True,
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and ``n_places``, the group size."""
    numbered_df = with_running_totals(
        df.withColumn("_row", F.lit(1)), group, order, ["_row"], sliced
    )
    return numbered_df.select(
        *df.columns,
        F.col("_row_so_far").alias("place"),
        F.col("_row_total").alias("n_places"),
    )


def with_trailing_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    lookback: int,
    aggregates: Mapping[str, Column],
    sliced: bool = True,
    descending: bool = False,
) -> DataFrame:
    """Add ``aggregates`` over up to ``lookback`` preceding rows within each group."""
    sort_fn, reverse_sort_fn = (F.desc, F.asc) if descending else (F.asc, F.desc)
    sort_cols = [sort_fn(name) for name in order]
    if not sliced:
        window = (
            Window.partitionBy(*group).orderBy(*sort_cols).rowsBetween(-lookback, -1)
        )
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    columns = df.columns
    df = _range_partition(df, [*group, *sort_cols])
    segment_key = [_SLICE_COLUMN, *group]
    tails_df = (
        top_n_per_group(
            df,
            segment_key,
            [reverse_sort_fn(name) for name in order],
            lookback,
            "_from_end",
        )
        .groupBy(*segment_key)
        .agg(F.collect_list(F.struct(*columns)).alias("_tail"))
    )
    # Segments are never empty, so the tails of ``lookback`` segments always cover the window.
    preceding_window = (
        Window.partitionBy(*group).orderBy(_SLICE_COLUMN).rowsBetween(-lookback, -1)
    )
    overlap_df = tails_df.select(
        _SLICE_COLUMN,
        F.flatten(F.collect_list("_tail").over(preceding_window)).alias("_rows"),
    ).select(F.inline("_rows"), _SLICE_COLUMN, F.lit(False).alias("_own"))
    extended_df = df.withColumn("_own", F.lit(True)).unionByName(overlap_df)
    return (
        with_trailing_aggregates(
            extended_df,
            segment_key,
            order,
            lookback,
            aggregates,
            sliced=False,
            descending=descending,
        )
        .filter("_own")
        .drop("_own", _SLICE_COLUMN)
    )


def apply_skew_aware_window(
    df: DataFrame,
    group: Sequence[str],
    window_fn: Callable[..., DataFrame],
    max_group_rows: int = MAX_GROUP_ROWS,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Call ``window_fn(df, sliced=...)``, range-partitioning only oversized groups to save cost."""
    single_task_fn = partial(window_fn, sliced=False)
    distributed_fn = partial(window_fn, sliced=True)
    return dispatch_by_group_size(
        df, group, single_task_fn, distributed_fn, max_group_rows, sized_by
    )
