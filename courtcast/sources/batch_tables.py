"""Parquet tables written incrementally in batches.

Each batch is written to its own directory and becomes visible once its commit marker exists. A
partial write therefore leaves the table unchanged, and retrying a batch creates no duplicates:
the atomicity and idempotency that a ``foreachBatch`` sink needs. Concurrent writers are not
supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtcast.operators.columns import conform_to_schema
from courtcast.operators.joins import filter_by_keys
from courtcast.operators.ranking import (
    latest_of_few_repeats,
    latest_per_key,
    get_new_or_updated_rows,
    get_new_or_updated_rows_clustered,
)
from courtcast.sources.folders import Folder
from courtcast.sources.parquet import restore_empty_strings, write_parquet

NUM_BUCKETS = 32


class BatchTable:
    """An append-only table. Reads include each row's batch ID in the ``BATCH`` column.

    Disable ``rebalance`` to avoid a shuffle when batches are already partitioned for writing.
    """

    BATCH = "batch_no"
    _MARKER = "_COMPLETE"

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.rebalance = rebalance

    def batches(self) -> list[int]:
        """Return the IDs of committed batches in ascending order."""
        markers = self.folder.find(f"{self.BATCH}=*/{self._MARKER}")
        return sorted(int(name.removeprefix(f"{self.BATCH}=")) for name, _ in markers)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return (self._folder_of(batch_id) / self._MARKER).exists()

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write and commit a batch, overwriting any earlier attempt, and return the stored rows."""
        df = df.select(*self.schema.names)
        write_parquet(
            df, self._folder_of(batch_id), self.partition_by, self.rebalance, "zstd"
        )
        self._folder_of(batch_id).mark(self._MARKER)
        return self.read_batches([batch_id])

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches())

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, which must be committed."""
        spark = self.folder.spark
        schema = StructType(list(self.schema)).add(self.BATCH, "long")
        if not batch_ids:
            return conform_to_schema(spark.range(0), schema).limit(0)
        reader = spark.read.schema(schema).option("basePath", self.folder.path)
        df = reader.parquet(*(self._folder_of(batch_id).path for batch_id in batch_ids))
        return restore_empty_strings(df, self.partition_by).select(*schema.names)

    def _folder_of(self, batch_id: int) -> Folder:
        return self.folder / f"{self.BATCH}={batch_id}"


@dataclass(frozen=True)
class HashBuckets:
    """Hash partitioning on one key ``column``, so lookups can prune unrelated buckets.

    Looking up v values scans about v / ``count`` of the table, so a large table needs many more
    buckets than there are distinct values per batch. Bucketing cannot change once data is written.
    """

    column: str
    count: int = NUM_BUCKETS

    def number(self) -> Column:
        return F.pmod(F.hash(self.column), F.lit(self.count))


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a changelog of batches.

    Each batch writes only the changed rows, regardless of table size. A full snapshot is written
    every ``snapshot_every`` batches to bound the number of change batches that a read must merge.
    """

    WITHDRAWN = "is_withdrawn"
    _BUCKET = "bucket"

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: Sequence[str],
        buckets: HashBuckets | None = None,
        snapshot_every: int = 32,
    ):
        self.key = list(key)
        self.schema = schema
        self.buckets = buckets
        self.snapshot_every = snapshot_every
        storage_schema = StructType(list(schema)).add(self.WITHDRAWN, "boolean")
        partition_by = []
        if buckets:
            storage_schema = storage_schema.add(self._BUCKET, "integer")
            partition_by = [self._BUCKET]
            layout_marker = f"_BUCKETS_{buckets.column}_{buckets.count}"
            if not folder.find("_BUCKETS_*"):
                folder.mark(layout_marker)
            elif not (folder / layout_marker).exists():
                raise ValueError(f"{folder.path} was not written with {buckets}.")
        self.changes = BatchTable(
            folder / "changes", storage_schema, partition_by, rebalance=False
        )
        self.snapshots = BatchTable(folder / "snapshots", storage_schema, partition_by)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        seldom_replaced: bool = False,
    ) -> DataFrame:
        """Read the current rows, or the table as it was just before batch ``before``.

        ``matching`` filters by a subset of the key columns, which must include the bucket column.
        ``seldom_replaced`` greatly reduces the shuffle when most keys were written only once.
        """
        versions = self._versions(
            self._next_batch() if before is None else before, matching
        )
        if matching is not None:
            versions = filter_by_keys(versions, matching, matching.columns)
        deduplicate = latest_of_few_repeats if seldom_replaced else latest_per_key
        latest_df = deduplicate(versions, self.key, BatchTable.BATCH)
        return latest_df.filter(~F.col(self.WITHDRAWN)).select(*self.schema.names)

    def upsert(self, df: DataFrame, batch_id: int, rebalance: bool = True) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the stored rows.

        Rows with ``WITHDRAWN`` set to true are tombstones that delete their key. ``rebalance``
        shuffles the rows by bucket before writing.
        """
        df = self._as_stored(df).select(*self.changes.schema.names)
        if self.buckets and rebalance:
            df = df.hint("rebalance", self._BUCKET)
        stored_df = self.changes.write(df, batch_id)
        if (batch_id + 1) % self.snapshot_every == 0:
            self.snapshots.write(self._as_stored(self.read(batch_id + 1)), batch_id)
        return stored_df

    def unseen(
        self,
        df: DataFrame,
        before: int,
        version_col: str | None = None,
        together: str | None = None,
    ) -> DataFrame:
        """Return one row of ``df`` for each key that is new or has a newer ``version_col``.

        If ``together`` names a key column, the result is clustered by it and ready to write.
        """
        stored_df = self._versions(before, df)
        if together is None:
            return get_new_or_updated_rows(df, stored_df, self.key, version_col)
        num_buckets = (
            self.buckets.count
            if self.buckets and self.buckets.column == together
            else 1
        )
        return get_new_or_updated_rows_clustered(
            df, stored_df, self.key, together, version_col, num_buckets
        )

    def merge_newer(self, df: DataFrame, version_col: str = "fetched_at") -> None:
        """Upsert rows with a new key or a newer ``version_col`` as the next batch."""
        batch_id = self._next_batch()
        cluster_col = self.buckets.column if self.buckets else None
        self.upsert(
            self.unseen(df, batch_id, version_col, cluster_col),
            batch_id,
            rebalance=False,
        )

    def _next_batch(self) -> int:
        return max(self.changes.batches(), default=-1) + 1

    def _as_stored(self, df: DataFrame) -> DataFrame:
        if self.WITHDRAWN not in df.columns:
            df = df.withColumn(self.WITHDRAWN, F.lit(False))
        return (
            df.withColumn(self._BUCKET, self.buckets.number()) if self.buckets else df
        )

    def _versions(self, before: int, lookup_df: DataFrame | None) -> DataFrame:
        """Read the latest snapshot and subsequent changes, pruned to the buckets of ``lookup_df``.

        Searches backwards from ``before``, so the cost does not grow with the table's history.
        """
        snapshot_ids = range(self.snapshot_every - 1, before, self.snapshot_every)
        snapshot_id = next(filter(self.snapshots.has, reversed(snapshot_ids)), -1)
        change_ids = [
            batch_id
            for batch_id in range(snapshot_id + 1, before)
            if self.changes.has(batch_id)
        ]
        versions = self.changes.read_batches(change_ids)
        if snapshot_id >= 0:
            versions = versions.unionByName(self.snapshots.read_batches([snapshot_id]))
        if before and self.buckets and lookup_df is not None:
            bucket_ids = lookup_df.agg(F.collect_set(self.buckets.number())).first()[0]
            versions = versions.filter(F.col(self._BUCKET).isin(bucket_ids))
        return versions
