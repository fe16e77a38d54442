"""Streaming reads and writes inside tasks, for file formats that Spark has no writer for.

Each task attempt writes uniquely named files to a hidden staging directory and reports their paths.
Only files from attempts that Spark accepted are committed to their final names, so retried or
speculative tasks leave no visible duplicates. Nothing is deleted.
"""

import posixpath
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.execution import register_module_by_value
from courtcast.sources.folders import Folder
from courtcast.sources.parquet import checkpoint_step

register_module_by_value(__name__)

_MANIFEST_PATH = "_manifest/files"
_STAGING_DIR = "_pending"
_MANIFEST_SCHEMA = "file string, n_items long"
_BUFFER_BYTES = 1 << 20

# A file name and the file's content as (byte chunk, item count) pairs.
Shard = tuple[str, Iterable[tuple[bytes, int]]]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and the path within it."""
    scheme = urlsplit(path).scheme
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        "s3" + path.removeprefix("s3a") if scheme == "s3a" else path
    )


def open_shard(path: str) -> pa.NativeFile:
    """Open a stream of a file's raw bytes, without decompression."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_stream(
        fs_path, compression=None, buffer_size=_BUFFER_BYTES
    )


def _write_staged_shards(
    folder: str,
    shards_of: Callable[[Iterator[pa.RecordBatch]], Iterable[Shard]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(folder)
    for file_name, chunks in shards_of(batches):
        staging_path = posixpath.join(root, _STAGING_DIR, uuid4().hex)
        n_items = 0
        filesystem.create_dir(posixpath.dirname(staging_path))
        with filesystem.open_output_stream(staging_path, None, _BUFFER_BYTES) as stream:
            for chunk, count in chunks:
                stream.write(chunk)
                n_items += count
        yield pa.record_batch(
            {"file": [file_name], "n_items": [n_items], "pending": [staging_path]}
        )


def _commit_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(folder)
    for batch in batches:
        for staged_file in batch.to_pylist():
            final_path = posixpath.join(root, staged_file["file"])
            if filesystem.get_file_info(final_path).type == fs.FileType.NotFound:
                filesystem.move(staged_file["pending"], final_path)
        yield batch.drop_columns("pending")


def write_shards(
    rows: DataFrame,
    path: str,
    shards_of: Callable[[Iterator[pa.RecordBatch]], Iterable[Shard]],
) -> None:
    """Write the files that ``shards_of`` produces for each partition to a new folder."""
    folder = Folder(rows.sparkSession, path)
    write_partition = partial(_write_staged_shards, folder.absolute_path, shards_of)
    staged = checkpoint_step(
        rows.mapInArrow(write_partition, f"{_MANIFEST_SCHEMA}, pending string")
    )
    committed = staged.mapInArrow(
        partial(_commit_shards, folder.absolute_path), _MANIFEST_SCHEMA
    )
    committed.write.parquet(f"{folder.path}/{_MANIFEST_PATH}")


def list_shards(folder: Folder) -> DataFrame:
    """Return the ``file``, ``n_items`` and ``path`` of each file written by ``write_shards``."""
    manifest = folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{folder.path}/{_MANIFEST_PATH}"
    )
    return manifest.withColumn(
        "path", F.concat(F.lit(f"{folder.absolute_path}/"), "file")
    )


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a file listing by path, since its rows are small but expensive to process."""
    return files.repartitionByRange(max(files.count(), 1), "path")
