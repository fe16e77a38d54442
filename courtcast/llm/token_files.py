"""Read and write a tokenized corpus as compact binary files, sorted by document id.

Token ids are replaced by their frequency rank over the whole corpus, so the 256 most frequent take
one byte each, and are encoded with ``stream_vbyte``. A folder contains:

* ``ranks``, a Parquet table of ``rank``, ``token_id`` and ``occurrences``;
* ``tokens-*.svb`` files, whose names sort in corpus order. Each is a sequence of frames.

A frame is little-endian and consists of the magic bytes ``SVB1``; the document, token and data byte
counts and the CRC-32 of the body (32 bits each); an entry per document with its id (64 bits), a
null flag for the id (8 bits) and its token count (32 bits); the control bytes; and the data bytes.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.execution import register_module_by_value, switched_on
from courtcast.llm.batches import list_lengths, lengths_to_offsets, slice_by_bytes
from courtcast.llm.columns import text_of
from courtcast.llm.shards import (
    Shard,
    list_shards,
    repartition_by_file,
    open_shard,
    write_shards,
)
from courtcast.llm.stream_vbyte import control_size, decode, encode
from courtcast.llm.tokenizing import TextEncoder, TokenizerSpec
from courtcast.operators.columns import named
from courtcast.operators.ordered import with_running_totals
from courtcast.sources.folders import Folder
from courtcast.sources.parquet import checkpoint_step, temporary_steps

register_module_by_value(__name__)

RANKS_DIR = "ranks"
_RANKS_SCHEMA = "rank long, token_id long, occurrences long"
_TOKENIZED_SCHEMA = "position long, doc_id long, ids binary"
_MAGIC = b"SVB1"
_HEADER_FORMAT = "<4s4I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_FRAME_BYTES = 1 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_POSITIONS_PER_PARTITION = 1 << 36


def _tokenize(
    spec: TokenizerSpec,
    end_id: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's packed token ids and its sequential ``position`` in a sorted partition."""
    encoder = TextEncoder(spec)
    position = TaskContext.get().partitionId() * _POSITIONS_PER_PARTITION
    for batch in batches:
        doc_ids = batch["doc_id"]
        for token_lists in encoder.encode(batch["text"]):
            lengths, n_documents = list_lengths(token_lists), len(token_lists)
            ids = np.insert(
                token_lists.flatten().to_numpy().astype(id_type),
                np.cumsum(lengths),
                end_id,
            )
            packed = [
                ids[start:end].tobytes()
                for start, end in pairwise(lengths_to_offsets(lengths + 1))
            ]
            columns = [position + np.arange(n_documents), doc_ids[:n_documents], packed]
            yield pa.record_batch(columns, names=["position", "doc_id", "ids"])
            position = position + n_documents
            doc_ids = doc_ids[n_documents:]


def _unpack_token_ids(
    packed: pa.Array, id_type: np.dtype
) -> tuple[np.ndarray, list[int]]:
    buffers = packed.to_pylist()
    return np.frombuffer(b"".join(buffers), id_type), [
        len(ids) // id_type.itemsize for ids in buffers
    ]


def _count_ids(
    n_ids: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_ids, np.int64)
    for batch in batches:
        for chunk in slice_by_bytes(batch["ids"], _FRAME_BYTES):
            counts += np.bincount(
                _unpack_token_ids(batch["ids"][chunk], id_type)[0], minlength=n_ids
            )
    yield pa.record_batch(
        {"token_id": np.flatnonzero(counts), "occurrences": counts[counts > 0]}
    )


def _rank_tokens_by_frequency(
    tokenized: DataFrame, n_ids: int, id_type: np.dtype
) -> pa.Table:
    """Rank observed token ids by descending frequency. The vocabulary bounds the result's size."""
    count_ids = partial(_count_ids, n_ids, id_type)
    partial_counts = tokenized.select("ids").mapInArrow(
        count_ids, "token_id long, occurrences long"
    )
    totals = (
        partial_counts.groupBy("token_id")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    ranked = totals.sort_by([("occurrences", "descending"), ("token_id", "ascending")])
    return ranked.add_column(0, "rank", pa.array(np.arange(ranked.num_rows)))


def _encode_frame(
    documents: pa.RecordBatch, rank_of_id: np.ndarray, id_type: np.dtype
) -> tuple[bytes, int]:
    ids, lengths = _unpack_token_ids(documents["ids"], id_type)
    entries = np.empty(len(lengths), _ENTRY_DTYPE)
    entries["doc_id"] = documents["doc_id"].fill_null(0)
    entries["is_null"] = documents["doc_id"].is_null()
    entries["n_tokens"] = lengths
    control, data = encode(rank_of_id[ids])
    body = entries.tobytes() + control + data
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(entries), len(ids), len(data), zlib.crc32(body)
    )
    return header + body, len(ids)


def _iter_contiguous_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield frame-sized document batches, each with the start position of its contiguous run."""
    run_start = next_position = None
    for batch in filter(len, batches):
        positions = batch["position"].to_numpy()
        boundaries = np.flatnonzero(np.diff(positions) != 1) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            if positions[start] != next_position:
                run_start = int(positions[start])
            next_position, run = positions[stop - 1] + 1, batch[start:stop]
            yield from (
                (run_start, run[chunk])
                for chunk in slice_by_bytes(run["ids"], _FRAME_BYTES)
            )


def _build_shards(
    rank_of_id: np.ndarray, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[Shard]:
    """Yield one shard per run of consecutive documents, which avoids a second sort."""
    for run_start, run_batches in groupby(
        _iter_contiguous_batches(batches), itemgetter(0)
    ):
        frames = (
            _encode_frame(documents, rank_of_id, id_type)
            for _, documents in run_batches
        )
        yield f"tokens-{run_start:016x}.svb", frames


@temporary_steps()
def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: TokenizerSpec,
    end_id: int,
    text_bytes_per_task: int = 1 << 27,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids to the folder ``path``.

    A null text is treated as empty and produces only ``end_id``. Null ids sort last, rows that share
    an id are ordered by a hash of their text, and duplicate rows are kept. Other columns are
    ignored. Empty input produces a folder without token files. An existing folder is moved aside.
    """
    spark = documents.sparkSession
    texts = documents.select(
        named(id_column).cast("long").alias("doc_id"),
        text_of(text_column).alias("text"),
    )
    text_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = n_cores * max(1, round(text_bytes / text_bytes_per_task / n_cores))
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(n_tasks, *sort_keys).sortWithinPartitions(
        *sort_keys
    )

    n_ids = max(end_id, *tokenizer.load().get_vocab().values()) + 1
    id_type = np.min_scalar_type(n_ids - 1)
    tokenize = partial(_tokenize, tokenizer, end_id, id_type)
    # Limit the Arrow batch size, since each batch is buffered several times before tokenization.
    with switched_on(spark, _ARROW_BATCH_BYTES_KEY, "7m"):
        tokenized = checkpoint_step(
            sorted_texts.mapInArrow(tokenize, _TOKENIZED_SCHEMA)
        )
    ranks = _rank_tokens_by_frequency(tokenized, n_ids, id_type)
    rank_of_id = np.zeros(n_ids, np.uint32)
    rank_of_id[ranks["token_id"].to_numpy()] = ranks["rank"].to_numpy()

    def write_output(folder: str) -> None:
        spark.createDataFrame(ranks, _RANKS_SCHEMA).write.parquet(
            f"{folder}/{RANKS_DIR}"
        )
        write_shards(tokenized, folder, partial(_build_shards, rank_of_id, id_type))

    Folder(spark, path).replace(write_output)


def read_frames(stream: BinaryIO) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document entries and decoded ranks of each frame in a token file."""
    while header := stream.read(_HEADER_BYTES):
        if len(header) < _HEADER_BYTES or not header.startswith(_MAGIC):
            raise ValueError("Expected the start of a token frame.")
        _, n_documents, n_tokens, n_data_bytes, checksum = struct.unpack(
            _HEADER_FORMAT, header
        )
        control_offset = n_documents * _ENTRY_DTYPE.itemsize
        data_offset = control_offset + control_size(n_tokens)
        body = stream.read(data_offset + n_data_bytes)
        if zlib.crc32(body) != checksum:
            raise ValueError("A token frame does not match its checksum.")
        ranks = decode(body[control_offset:data_offset], body[data_offset:], n_tokens)
        yield np.frombuffer(body, _ENTRY_DTYPE, n_documents), ranks


def _read_files(
    id_of_rank: np.ndarray, listings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in (file for listing in listings for file in listing.to_pylist()):
        token_offset = file["n_items_so_far"] - file["n_items"]
        with open_shard(file["path"]) as stream:
            for entries, ranks in read_frames(stream):
                ids, lengths = id_of_rank[ranks], entries["n_tokens"].astype(np.int64)
                doc_ids = pa.array(
                    entries["doc_id"].copy(), mask=entries["is_null"].copy()
                )
                offsets = lengths_to_offsets(lengths)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": token_offset + offsets[:-1],
                        "n_tokens": lengths,
                        "ids": [
                            ids[start:end].tobytes() for start, end in pairwise(offsets)
                        ],
                    }
                )
                token_offset += len(ids)
        if token_offset != file["n_items_so_far"]:
            raise ValueError(
                f"{file['path']} does not hold as many tokens as were written."
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of token files as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` per document.

    ``start`` is the document's token offset in the corpus. ``ids`` holds the original tokenizer ids
    as little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    folder = Folder(spark, path)
    ranks = (
        spark.read.schema(_RANKS_SCHEMA).parquet((folder / RANKS_DIR).path).toArrow()
    )
    id_of_rank = ranks.sort_by("rank")["token_id"].to_numpy().astype("<u4")
    files = checkpoint_step(
        with_running_totals(list_shards(folder), [], ["file"], ["n_items"])
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return repartition_by_file(files).mapInArrow(
        partial(_read_files, id_of_rank), schema
    )
