"""Read and write partitioned and unpartitioned Parquet tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, reduce
from operator import truediv

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from courtcast.execution import switched_on
from courtcast.sources.folders import Folder, ScratchFolder, create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_temporary_tables: ContextVar[list[ScratchFolder]] = ContextVar("temporary_tables")


def restore_empty_strings(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Restore empty strings that partition paths store as null. Assumes no truly null partitions."""
    string_columns = (
        name
        for name in partition_by
        if isinstance(rows.schema[name].dataType, StringType)
    )
    return rows.withColumns(
        {name: F.coalesce(name, F.lit("")) for name in string_columns}
    )


def read_parquet(
    table: Folder, schema: StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read with an explicit schema, so that a partition like ``season=2011-12`` stays a string."""
    df = table.spark.read.schema(schema).parquet(table.path)
    return (
        restore_empty_strings(df, partition_by).select(*schema.names)
        if partition_by
        else df
    )


def write_parquet(
    rows: DataFrame,
    table: Folder,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
    compression: str | None = None,
) -> DataFrame:
    """Overwrite ``table`` with ``rows``, and read it back.

    ``rebalance`` shuffles partitioned output, so that a small partition gets one file and a large
    one is written by many tasks.
    """
    output_df = (
        rows.hint("rebalance", *partition_by) if partition_by and rebalance else rows
    )
    writer = output_df.write.partitionBy(*partition_by)
    table.replace(partial(writer.parquet, compression=compression))
    return read_parquet(table, rows.schema, partition_by)


def overwrite_partitions(
    rows: DataFrame, table: Folder, partition_by: Sequence[str]
) -> None:
    """Overwrite the partitions present in ``rows``, and leave all others untouched."""
    if not table.exists():
        write_parquet(rows, table, partition_by)
        return
    staging = table.staging()
    write_parquet(rows, staging, partition_by)
    for path_segments in staging.find(
        "/".join(f"{column}=*" for column in partition_by)
    ):
        reduce(truediv, path_segments, staging).move_to(
            reduce(truediv, path_segments, table)
        )


def store_for_reuse(rows: DataFrame) -> DataFrame:
    """Truncate lineage by materializing ``rows`` as a Parquet table in a shared scratch folder.

    Unlike a checkpoint, the table gives the planner its true size and supports column pruning.
    """
    return write_parquet(rows, create_scratch_folder(rows.sparkSession, "rows"))


def checkpoint_step(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Materialize one step of a long job like ``store_for_reuse``, but with less disk usage.

    The table is zstd-compressed, and Spark cleans up the step's shuffle files once it is written.
    Inside ``temporary_steps``, the table is deleted on exit unless ``lasting`` is set.
    """
    spark = rows.sparkSession
    table = create_scratch_folder(spark, "step")
    with switched_on(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(table.path, compression="zstd")
    if not lasting:
        _temporary_tables.get([]).append(table)
    return read_parquet(table, rows.schema)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the temporary tables that ``checkpoint_step`` created inside the block."""
    created_tables = []
    token = _temporary_tables.set(created_tables)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for table in created_tables:
            table.discard()
