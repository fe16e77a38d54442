"""Replay stored tables through a streaming job, for backfills and checkpoint recovery tests."""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courtcast.execution import (
    run_concurrently,
    use_small_splits,
    repartition_small_scan,
)
from courtcast.sources.folders import Folder
from courtcast.sources.parquet import write_parquet

DEFAULT_DELIVERIES = 3


class ReplayFeed:
    """Splits a table into batches of files (deliveries) and feeds them to a file source stream."""

    _READY = "_READY"

    def __init__(self, df: DataFrame, folder: Folder, deliveries: int):
        self._schema = df.schema
        self._folder = folder
        self._pending = folder / "pending"
        self._inbox = folder / "inbox"
        if not (self._inbox / self._READY).exists():
            # Assign rows round-robin so duplicates and corrections arrive separately and out of order.
            assigned_df = df.withColumn(
                "delivery", F.monotonically_increasing_id() % deliveries
            )
            with use_small_splits(folder.spark):
                repartitioned_df = repartition_small_scan(assigned_df)
                partition_cols = ["delivery"]
                write_parquet(
                    repartitioned_df,
                    self._pending,
                    partition_cols,
                    rebalance=False,
                    compression="zstd",
                )
            self._inbox.mark(self._READY)

    def deliver(self, delivery_id: int) -> None:
        """Move a delivery into the inbox directory; a no-op if it is empty or already moved."""
        partition_dir = f"delivery={delivery_id}"
        if (self._pending / partition_dir).exists():
            (self._pending / partition_dir).move_to(self._inbox / partition_dir)

    def stream(self) -> DataFrame:
        """Read the inbox directory as a stream, with roughly one delivery per micro-batch."""
        file_counts = Counter(
            delivery for _, delivery, _ in self._folder.find("*/delivery=*/*.parquet")
        )
        return (
            self._folder.spark.readStream.schema(self._schema)
            .options(
                recursiveFileLookup=True,
                maxFilesPerTrigger=max(file_counts.values(), default=1),
            )
            .parquet(self._inbox.path)
        )


def run_available_now(writer: DataStreamWriter, checkpoint: Folder) -> None:
    """Start the query from the checkpoint, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_tables(
    tables: Sequence[DataFrame],
    build_writer: Callable[..., DataStreamWriter],
    folder: Folder,
    deliveries: int = DEFAULT_DELIVERIES,
) -> None:
    """Stream ``tables`` through ``build_writer(*streams)``, restarting the query once midway.

    The restarted query recovers from the checkpoint alone. Replaying into the same folder again
    resumes the run without redelivering any data.
    """
    feeds = run_concurrently(
        folder.spark,
        (
            partial(ReplayFeed, df, folder / f"feed_{i}", deliveries)
            for i, df in enumerate(tables)
        ),
    )
    midpoint = (deliveries + 1) // 2
    for delivery_ids in (range(midpoint), range(midpoint, deliveries)):
        for feed in feeds:
            for delivery_id in delivery_ids:
                feed.deliver(delivery_id)
        run_available_now(
            build_writer(*(feed.stream() for feed in feeds)), folder / "checkpoint"
        )
