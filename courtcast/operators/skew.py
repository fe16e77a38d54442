"""Data skew handling: avoid processing an oversized group in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.execution import materialize
from courtcast.operators.columns import named
from courtcast.operators.joins import broadcast_if_small, join_null_safe
from courtcast.sources.parquet import store_for_reuse

MAX_GROUP_ROWS = 250_000
COPIES_PER_CHUNK = 4096


def dispatch_by_group_size(
    rows: DataFrame,
    group: Sequence[str],
    single_task_fn: Callable[[DataFrame], DataFrame],
    distributed_fn: Callable[[DataFrame], DataFrame],
    max_group_rows: int = MAX_GROUP_ROWS,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``single_task_fn`` to groups that fit in a task and ``distributed_fn`` to the rest.

    ``single_task_fn`` may collect a group in one task; ``distributed_fn`` must not, and is usually
    more expensive. Group sizes are measured on ``sized_by`` if given: a cheaper table with at least
    as many rows per group.
    """
    sizes_df = (rows if sized_by is None else sized_by).groupBy(*group).count()
    skewed_keys_df = materialize(
        sizes_df.filter(F.col("count") > max_group_rows).drop("count")
    )
    if skewed_keys_df.isEmpty():
        return single_task_fn(rows)
    skewed_keys_df = broadcast_if_small(skewed_keys_df, skewed_keys_df.count())
    rows = store_for_reuse(rows)
    unskewed_df = single_task_fn(
        join_null_safe(rows, skewed_keys_df, group, "left_anti")
    )
    return unskewed_df.unionByName(
        distributed_fn(join_null_safe(rows, skewed_keys_df, group, "left_semi"))
    )


def with_group_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    aggregates: Mapping[str, Column],
    salt_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group-level ``aggregates`` to each row, keeping only groups that satisfy ``having``.

    Unlike a window, this never collects a group in one task. Aggregates are combined map-side and
    joined back using a salt derived from ``salt_by``, a column that varies within a group. Each
    group's result is replicated only for the salts that it uses. Keys must not be null.
    """
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.hash(salt_by), F.lit(get_shuffle_partitions(rows)))
    )
    aggregated_df = salted_df.groupBy(*group).agg(
        F.collect_set("_salt").alias("_salt"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    filtered_df = aggregated_df if having is None else aggregated_df.filter(having)
    replicated_df = filtered_df.withColumn("_salt", F.explode("_salt"))
    return salted_df.join(replicated_df, [*group, "_salt"]).drop("_salt")


def repartition_deterministically(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Checkpoint rows with a partitioning and order that depend only on their values.

    Seeded algorithms are reproducible only on the same partitions in the same order. Duplicate
    rows are shuffled as counted chunks, so even a huge number of them is spread across all
    partitions. The ``copy_no`` column numbers the duplicates.
    """
    columns = [named(name) for name in rows.columns]
    n_copies = F.col("_copies")
    chunk_start = F.col("_first_copy")
    chunks_df = (
        rows.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first_copy",
            F.explode(F.sequence(F.lit(1), n_copies, F.lit(COPIES_PER_CHUNK))),
        )
    )
    copy_numbers = F.sequence(
        chunk_start, F.least(n_copies, chunk_start + COPIES_PER_CHUNK - 1)
    )
    return materialize(
        chunks_df.repartition(n_partitions, *columns, chunk_start)
        .sortWithinPartitions(*columns, chunk_start)
        .select(*columns, F.explode(copy_numbers).alias("copy_no"))
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread_groups(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Repartition by ``group`` for work that is compute-heavy relative to its data size.

    Adaptive query execution sizes partitions by bytes alone, and would coalesce many such groups
    into one task that runs them sequentially.
    """
    return rows.repartition(get_shuffle_partitions(rows), *group)
