"""Top-N selection and deduplication for groups of any size."""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.operators.columns import union_by_name
from courtcast.operators.joins import MAX_BROADCAST_ROWS, filter_by_keys
from courtcast.operators.skew import MAX_GROUP_ROWS, dispatch_by_group_size

_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 500_000
_FILTER_WORDS = 1 << 19


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, numbered from 1 in ``rank_col``.

    Spark plans this pattern as a window group limit: each map task keeps only ``n`` rows per
    group before the shuffle, so a hot group is never collected in one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_row(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group by ``order``."""
    return top_n_per_group(rows, group, order, 1, "_place").drop("_place")


def latest_per_key(
    rows: DataFrame, key: Sequence[str], version: str = "fetched_at"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version``. Null keys compare equal."""
    return first_row(rows, key, [F.desc(version)])


def latest_in_bounded_tasks(
    rows: DataFrame,
    key: Sequence[str],
    version: str = "fetched_at",
    together: Sequence[str] = (),
) -> DataFrame:
    """Apply ``latest_per_key`` to a stored table of any size, scaling partitions with row count.

    Rows are co-partitioned by ``together``, a subset of the key, so grouping by it needs no
    further shuffle. Partition sizes are counted first, and rows in oversized partitions are
    repartitioned by the full key. After that, only duplicate keys can overload a partition, and
    ``latest_per_key`` drops those before its shuffle.
    """
    n_rows = rows.count()
    if n_rows <= _MAX_ROWS_PER_TASK:
        return latest_per_key(rows, key, version)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(n_rows / _MAX_ROWS_PER_TASK))
    partition_cols = together or key
    partition_id = F.pmod(F.hash(*partition_cols), F.lit(n_partitions))
    sizes_df = rows.groupBy(partition_id.alias("task")).count()
    oversized_ids = [
        row.task
        for row in sizes_df.filter(F.col("count") > 2 * _MAX_ROWS_PER_TASK).collect()
    ]
    unskewed_df = (
        rows.filter(~partition_id.isin(oversized_ids)) if oversized_ids else rows
    )
    latest_df = latest_per_key(
        unskewed_df.repartition(n_partitions, *partition_cols), key, version
    )
    if not oversized_ids:
        return latest_df
    deduplicate = latest_in_bounded_tasks if together else latest_per_key
    return latest_df.union(
        deduplicate(rows.filter(partition_id.isin(oversized_ids)), key, version)
    )


def latest_of_few_repeats(
    rows: DataFrame, key: Sequence[str], version: str
) -> DataFrame:
    """Apply ``latest_per_key`` to a stored table in which most keys are unique.

    A fixed-size bitset marks the key hashes that occur more than once. A row whose bit is unset
    has a unique key and skips the shuffle. All other rows are deduplicated by their actual keys.
    """

    def get_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
        )
        return F.pmod(F.shiftright(key_hash, 6), _FILTER_WORDS), mask

    hashes_df = rows.select(F.xxhash64(*key).alias("hash")).repartition("hash")
    duplicate_hashes_df = hashes_df.groupBy("hash").count().filter(F.col("count") > 1)
    word_index, mask = get_word_and_mask(F.col("hash"))
    bitset_df = duplicate_hashes_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_index, mask = get_word_and_mask(F.xxhash64(*key))
    joined_df = rows.join(F.broadcast(bitset_df), word_index == F.col("_word"), "left")
    is_unique = F.zeroifnull("_bits").bitwiseAND(mask) == 0
    unique_df, candidates_df = (
        joined_df.filter(cond).drop("_word", "_bits")
        for cond in (is_unique, ~is_unique)
    )
    return unique_df.union(latest_per_key(candidates_df, key, version))


def get_new_or_updated_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    version: str | None = None,
) -> DataFrame:
    """Return one incoming row for each key that is new or has a later ``version`` than stored.

    An anti-join would shuffle all of ``existing_df``; this shuffles only the rows that pass
    ``filter_by_keys``.
    """
    matched_df = filter_by_keys(existing_df, incoming_df, key)
    return _select_latest_incoming(incoming_df, matched_df, key, version, first_row)


def get_new_or_updated_rows_clustered(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    cluster_col: str,
    version: str | None = None,
    buckets: int = 1,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute ``get_new_or_updated_rows`` in a single shuffle, clustered for writing.

    Rows with the same value of ``cluster_col``, one of the key columns, stay adjacent and so
    compress well. The partition count scales with the row count and aligns with the number of
    hash ``buckets`` of that column. A value with more than ``max_group_rows`` rows is partitioned
    by the full key instead.
    """
    values_df = union_by_name(
        [
            incoming_df.select(cluster_col, F.lit(1).alias("_arrived")),
            existing_df.select(cluster_col),
        ]
    )
    sizes_df = values_df.groupBy(cluster_col).agg(
        F.count("_arrived").alias("new"), F.count("*").alias("all")
    )
    stats = sizes_df.agg(F.sum("new"), F.sum("all"), F.max("all")).first()
    n_incoming, n_rows, largest_group_size = (stat or 0 for stat in stats)
    if n_incoming <= MAX_BROADCAST_ROWS:
        existing_df = filter_by_keys(existing_df, incoming_df, key)
        n_rows = n_incoming
    parallelism = incoming_df.sparkSession.sparkContext.defaultParallelism
    min_partitions = math.ceil(
        max(
            1,
            min(parallelism, n_rows / _MIN_ROWS_PER_TASK),
            n_rows / _MAX_ROWS_PER_TASK,
        )
    )
    n_partitions = next(
        n
        for n in range(min_partitions, min_partitions + buckets)
        if n % buckets == 0 or buckets % n == 0
    )

    def deduplicate_clustered(
        rows: DataFrame, group: Sequence[str], order: Sequence[Column]
    ) -> DataFrame:
        deduplicate = partial(
            first_row, group=list(dict.fromkeys([cluster_col, *group])), order=order
        )

        def repartition_and_deduplicate(df: DataFrame) -> DataFrame:
            return deduplicate(df.repartition(n_partitions, cluster_col))

        if largest_group_size <= max_group_rows:
            return repartition_and_deduplicate(rows)
        return dispatch_by_group_size(
            rows,
            [cluster_col],
            repartition_and_deduplicate,
            deduplicate,
            max_group_rows,
            values_df,
        )

    return _select_latest_incoming(
        incoming_df, existing_df, key, version, deduplicate_clustered
    )


def _select_latest_incoming(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    version: str | None,
    first: Callable[..., DataFrame],
) -> DataFrame:
    version_cols = [version] if version else []
    candidates_df = union_by_name(
        [
            incoming_df,
            existing_df.select(*key, *version_cols, F.lit(True).alias("_stored")),
        ]
    )
    latest_df = first(
        candidates_df, key, [F.desc(name) for name in (*version_cols, "_stored")]
    )
    return latest_df.filter(F.col("_stored").isNull()).drop("_stored")


def team_ranking_order(score: str) -> list[Column]:
    """Return the sort order for all team rankings: score descending, name (nulls last), then id."""
    return [F.desc(score), F.asc_nulls_last("team_name"), F.asc("team_id")]
