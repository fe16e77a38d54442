"""Exact substring deduplication across documents, using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one machine, but the subtree under a prefix can be
built from the suffixes with that prefix alone. Prefixes are therefore extended until each has few
enough suffixes to fit in one task's memory (Mansour et al., "ERA", 2011), and each task finds the
repeats in its own subtrees.

The trees are sparse, to avoid shuffling a full window of text for each word. Each window of
``min_words`` words is represented by the suffix at its *anchor* (minimizer): the word n-gram in it
with the smallest hash. Equal windows have equal anchors, so no repeat is missed, while about twenty
adjacent windows share one suffix. Hashes only partition the suffixes; the trees compare the words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from courtcast.execution import register_module_by_value, repartition_small_scan
from courtcast.llm.batches import (
    find_group_starts,
    slice_by_weight,
    slice_by_bytes,
    rebatch_by_key,
)
from courtcast.llm.columns import text_of, unpack_row, pack_row
from courtcast.llm.hashing import hash_ngrams, hash_words
from courtcast.llm.suffix_trees import find_maximal_repeats
from courtcast.operators.columns import named, union_by_name
from courtcast.operators.joins import broadcast_if_small
from courtcast.operators.skew import with_group_aggregates
from courtcast.sources.parquet import checkpoint_step, temporary_steps

register_module_by_value(__name__)

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_ANCHOR_SITE_COLUMNS = ["position", "n_before", "n_after"]
_ANCHOR_SCHEMA = (
    "doc_id long, text_hash long, anchor long, position int, n_before int, n_after int"
)
_SUFFIX_SCHEMA = (
    "doc_id long, text_hash long, position int, n_before int, passage string"
)
_REPEAT_SCHEMA = "doc_id long, text_hash long, start int, stop int"
_DEDUP_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
    }
)
_SLICE_BYTES = 1 << 22


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Minimum repeat length (``min_words``) and maximum leaves per subtree (``group_suffixes``).

    Only ``min_words`` affects the result. Each suffix uses about 2 KB of task memory.
    """

    min_words: int = 50
    group_suffixes: int = 20_000

    @property
    def anchor_words(self) -> int:
        return max(self.min_words // 5, 1)


def _compute_text_anchors(text: bytes, search: SubstringDedupSettings) -> np.ndarray:
    """Return each anchor's hash and position, and how far its windows extend on either side."""
    words = text.split()
    if len(words) < search.min_words:
        return np.empty((4, 0), np.int64)
    ngram_hashes = hash_ngrams(hash_words(words), search.anchor_words).view(np.int64)
    min_offsets = sliding_window_view(
        ngram_hashes, search.min_words - search.anchor_words + 1
    ).argmin(axis=1)
    window_anchors = min_offsets + np.arange(len(min_offsets))
    positions, starts, n_windows = np.unique(
        window_anchors, return_index=True, return_counts=True
    )
    ends = starts + n_windows - 1 + search.min_words
    return np.array(
        [ngram_hashes[positions], positions, positions - starts, ends - positions]
    )


def _find_anchors(
    search: SubstringDedupSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        doc_anchors = [
            _compute_text_anchors(text.as_py(), search)
            for text in batch["text"].cast(pa.binary())
        ]
        doc_indices = np.repeat(
            np.arange(len(batch)), [anchors.shape[1] for anchors in doc_anchors]
        )
        hashes, *site_columns = np.hstack(doc_anchors)
        columns = [
            *batch.select(_DOCUMENT_KEYS).take(doc_indices).columns,
            hashes,
            *np.int32(site_columns),
        ]
        yield pa.record_batch(
            columns, names=[*_DOCUMENT_KEYS, "anchor", *_ANCHOR_SITE_COLUMNS]
        )


def _extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for documents in (
            batch[chunk] for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES)
        ):
            passages = []
            for text, sites in zip(
                documents["text"].cast(pa.binary()), documents["sites"]
            ):
                words = text.as_py().split()
                for position, n_before, n_after in map(dict.values, sites.as_py()):
                    passages.append(
                        b" ".join(words[position - n_before : position + n_after])
                    )
            doc_keys = documents.select(_DOCUMENT_KEYS).take(
                documents["sites"].value_parent_indices()
            )
            position, n_before, _ = documents["sites"].flatten().flatten()
            columns = [
                *doc_keys.columns,
                position,
                n_before,
                pa.array(passages, pa.string()),
            ]
            yield pa.record_batch(
                columns, names=[*_DOCUMENT_KEYS, "position", "n_before", "passage"]
            )


def _build_anchored_suffixes(
    texts: DataFrame, search: SubstringDedupSettings
) -> DataFrame:
    """Build the sparse tree's suffixes, skipping anchors that occur in only one document."""
    anchors = checkpoint_step(
        repartition_small_scan(texts).mapInArrow(
            partial(_find_anchors, search), _ANCHOR_SCHEMA
        )
    )
    doc_id_bounds = {"first": F.min("doc_id"), "last": F.max("doc_id")}
    shared_anchors = with_group_aggregates(
        anchors, ["anchor"], doc_id_bounds, "doc_id", F.expr("first < last")
    )
    sites = shared_anchors.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_set(F.struct(*_ANCHOR_SITE_COLUMNS)).alias("sites")
    )
    return checkpoint_step(
        texts.join(sites, _DOCUMENT_KEYS).mapInArrow(_extract_suffixes, _SUFFIX_SCHEMA)
    )


def _prefix_key(depth: int) -> Column:
    """Hash a suffix's first ``depth`` words into a partition key."""
    context_and_prefix = F.expr(f"substring_index(passage, ' ', n_before + {depth})")
    return F.xxhash64(F.substring_index(context_and_prefix, " ", -depth))


def partition_by_prefix(
    suffixes: DataFrame, max_depth: int, group_suffixes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Key each suffix by the shortest ``prefix`` of 1, 2, 4... words whose group is small enough.

    Also returns the suffixes, if any, whose groups still exceed ``group_suffixes`` at ``max_depth``
    words.
    """
    assigned_dfs, depth = [], 1
    while True:
        keyed = suffixes.withColumn("prefix", _prefix_key(depth))
        group_sizes = keyed.groupBy("prefix").count()
        hot_prefixes = checkpoint_step(
            group_sizes.where(F.col("count") > group_suffixes).select("prefix")
        )
        n_hot_prefixes = hot_prefixes.count()
        if not n_hot_prefixes:
            return union_by_name([*assigned_dfs, keyed]), None
        hot_prefixes = broadcast_if_small(hot_prefixes, n_hot_prefixes)
        assigned_dfs.append(keyed.join(hot_prefixes, "prefix", "left_anti"))
        suffixes = checkpoint_step(
            keyed.join(hot_prefixes, "prefix", "left_semi").drop("prefix")
        )
        if depth == max_depth:
            return union_by_name(assigned_dfs), suffixes
        depth = min(2 * depth, max_depth)


def _search_subtrees(
    search: SubstringDedupSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find repeats in each subtree, batching small subtrees up to ``group_suffixes`` leaves."""
    for suffixes in rebatch_by_key(batches, ["prefix"]):
        bounds = np.append(find_group_starts(suffixes, ["prefix"]), len(suffixes))
        for group_slice in slice_by_weight(np.diff(bounds), search.group_suffixes):
            subtrees = suffixes[bounds[group_slice.start] : bounds[group_slice.stop]]
            start, stop = find_maximal_repeats(subtrees, search.min_words)
            columns = [*subtrees.select(_DOCUMENT_KEYS).columns, start, stop]
            yield pa.record_batch(
                columns, names=[*_DOCUMENT_KEYS, "start", "stop"]
            ).filter(start < stop)


def _expand_to_windows(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Explode each anchored suffix into one suffix per window that it represents."""
    shifts = F.explode(F.sequence(F.lit(0), F.size("words") - min_words)).alias("shift")
    windows = suffixes.withColumn("words", F.split("passage", " ")).select("*", shifts)
    return windows.select(
        *_DOCUMENT_KEYS,
        (F.col("position") - F.col("n_before") + F.col("shift")).alias("position"),
        F.lit(0).alias("n_before"),
        F.array_join(F.slice("words", F.col("shift") + 1, min_words), " ").alias(
            "passage"
        ),
    )


def _find_repeats(texts: DataFrame, search: SubstringDedupSettings) -> DataFrame:
    """Find word ranges, possibly overlapping, that also occur in a document with a smaller id."""

    def find_subtree_repeats(suffixes: DataFrame) -> DataFrame:
        partitioned = suffixes.repartition("prefix").sortWithinPartitions("prefix")
        return partitioned.mapInArrow(partial(_search_subtrees, search), _REPEAT_SCHEMA)

    sparse_suffixes = _build_anchored_suffixes(texts, search)
    assigned, skewed = partition_by_prefix(
        sparse_suffixes, search.anchor_words, search.group_suffixes
    )
    repeat_dfs = [find_subtree_repeats(assigned)]
    if skewed is not None:
        # A prefix longer than the anchor could separate equal windows, so fall back to a dense tree.
        dense_suffixes = _expand_to_windows(skewed, search.min_words)
        assigned, skewed = partition_by_prefix(
            dense_suffixes, search.min_words, search.group_suffixes
        )
        repeat_dfs.append(find_subtree_repeats(assigned))
    if skewed is not None:
        # A prefix as long as a window already identifies the repeat, so no subtree is needed.
        hashed_windows = skewed.withColumn("passage", F.unhex(F.sha2("passage", 256)))
        with_first_doc = with_group_aggregates(
            hashed_windows, ["passage"], {"first": F.min("doc_id")}, "doc_id"
        )
        start = F.col("position")
        range_columns = [start.alias("start"), (start + search.min_words).alias("stop")]
        repeat_dfs.append(
            with_first_doc.where("first < doc_id").select(
                *_DOCUMENT_KEYS, *range_columns
            )
        )
    return union_by_name(repeat_dfs)


def _remove_repeats(text: bytes | None, repeats: list[dict] | None) -> dict:
    """Merge overlapping or adjacent ranges in the sorted ``repeats`` and remove them from the text."""
    if not repeats:
        return {
            "text": text,
            "n_words": len((text or b"").split()),
            "n_removed": 0,
            "removed": [],
        }
    removed = repeats[:1]
    for repeat in repeats[1:]:
        if repeat["start"] <= removed[-1]["stop"]:
            removed[-1]["stop"] = max(removed[-1]["stop"], repeat["stop"])
        else:
            removed.append(repeat)
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    offsets = [
        0,
        *word_starts[[bound for span in removed for bound in span.values()]],
        len(text),
    ]
    deduped_text = b"".join(
        text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
    )
    return {
        "text": deduped_text.rstrip() if offsets[-2] == len(text) else deduped_text,
        "n_words": len(word_starts) - 1,
        "n_removed": sum(span["stop"] - span["start"] for span in removed),
        "removed": removed,
    }


def _deduplicate_texts(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, repeats in batches:
        for chunk in slice_by_bytes(texts, _SLICE_BYTES):
            texts_and_repeats = (
                texts[chunk].cast(pa.binary()).to_pylist(),
                repeats[chunk].to_pylist(),
            )
            yield pa.array(
                list(map(_remove_repeats, *texts_and_repeats)), _DEDUP_RESULT_TYPE
            )


def remove_repeated_passages(
    documents: DataFrame,
    search: SubstringDedupSettings = SubstringDedupSettings(),
    with_details: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word in a window that also occurs in a document with a smaller id.

    Windows are matched on the original input by exact words, ignoring whitespace differences.
    Every row is returned, with only the repeats removed from its text. Each removed span includes
    its trailing whitespace, or its leading whitespace at the end of a text. ``with_details`` adds
    ``n_words`` (before removal), ``n_removed`` and ``removed`` (the ``start`` and ``stop`` word
    index of each span), replacing any existing columns with these names.

    A null text stays null and has no words. Rows that share an id are not deduplicated against each
    other, nor is a document against itself. Rows with a null id are excluded from matching.
    """
    text = text_of(text_column)
    packed = documents.select(
        pack_row(documents),
        named(id_column).cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    sorted_repeats = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias(
        "repeats"
    )
    with temporary_steps():
        repeats = _find_repeats(
            packed.drop("row").where(F.col("doc_id").isNotNull()), search
        )
        repeats_by_doc = checkpoint_step(
            repeats.groupBy(*_DOCUMENT_KEYS).agg(sorted_repeats), lasting=True
        )

    dedup_udf = F.arrow_udf(_deduplicate_texts, from_arrow_type(_DEDUP_RESULT_TYPE))
    dedup_result = dedup_udf(F.make_valid_utf8(F.col("row")[text_column]), "repeats")
    deduped = (
        packed.drop("text")
        .join(repeats_by_doc, _DOCUMENT_KEYS, "left")
        .select("row", dedup_result.alias("cut"))
    )
    details = {
        name: F.col("cut")[name]
        for name in _DEDUP_RESULT_TYPE.names[1:]
        if with_details
    }
    return unpack_row(deduped, {text_column: F.col("cut.text"), **details})
