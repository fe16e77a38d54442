"""Near-duplicate clustering using Order MinHash and banded alignment.

Two texts are near duplicates if their edit similarity, ``1 - word edit distance / longer length``,
meets a threshold. A cluster (``class_id``) is a connected component of near-duplicate pairs.

A sketch selects the few word k-mers with the smallest hashes, each labelled by occurrence number,
in text order (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019). Texts that
match on any sketch share an LSH bucket and become candidates. Every candidate pair is accounted for
without materializing all the pairs in a bucket:

1. Exact duplicates are linked, and only one representative is processed further.
2. Each bucket member is aligned with the member that has the smallest id. This connects a group of
   near duplicates with a linear number of alignments.
3. Buckets that still span several clusters are split into tiles. Within each tile, bit signatures
   prune the pairs that cannot meet the threshold, and the few remaining pairs are aligned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.execution import register_module_by_value, repartition_small_scan
from courtcast.llm.alignment import label_occurrences, is_within_edit_distance
from courtcast.llm.batches import (
    find_group_starts,
    build_list_array,
    slice_by_bytes,
    rebatch_by_key,
)
from courtcast.llm.columns import text_of, pack_row
from courtcast.llm.hashing import GOLDEN_GAMMA, hash_ngrams, mix64, hash_words
from courtcast.operators.columns import named
from courtcast.operators.components import connected_components, with_component_roots
from courtcast.operators.joins import broadcast_if_small
from courtcast.operators.ranking import first_row
from courtcast.operators.skew import with_group_aggregates
from courtcast.sources.parquet import checkpoint_step, temporary_steps

register_module_by_value(__name__)

_WORD_HASH_DTYPE = np.dtype("<u4")
_SKETCH_SCHEMA = "doc_id long, digest binary, words binary, buckets array<long>"
_SIGNATURE_SCHEMA = (
    "doc_id long, n_words long, bucket_tags binary, n_bits long, signature binary"
)
_PAIR_SCHEMA = "one long, other long"
_TILE_KEYS = ("bucket", "n_bits", "row_block", "column_block")
_SLICE_BYTES = 1 << 22
_MAX_CELLS = 1 << 20
_BITS_PER_WORD = 16
_MIN_SIZE_EXPONENT = 8
_FOLDS = 4


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts that share a fraction J of their k-mers, in the same order, collide in at least one bucket
    with probability of about ``1 - (1 - J ** sketch_length) ** n_sketches``. With the defaults this
    exceeds 0.997 for J >= 0.3, which still holds with one edit in every nine words.
    """

    similarity: float = 0.8
    kmer_words: int = 5
    sketch_length: int = 2
    n_sketches: int = 64
    tile_rows: int = 2048
    seed: int = 0

    def allowed_edits(self, max_length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance for near duplicates, given the longer text's length."""
        return np.floor(max_length * (1 - self.similarity) + 1e-9).astype(np.int64)

    def multipliers(self) -> np.ndarray:
        """Return one odd multiplier per sketch, each defining a permutation of the k-mer hashes."""
        return (
            np.random.default_rng(self.seed).integers(
                0, 1 << 32, self.n_sketches, np.uint32
            )
            | 1
        )


def sketch(
    words: np.ndarray, settings: OrderMinHash, multipliers: np.ndarray
) -> np.ndarray:
    """Return a text's LSH bucket for each sketch. A text shorter than k words is a single k-mer."""
    if not len(words):
        return np.empty(0, np.int64)
    kmers = mix64(
        label_occurrences(hash_ngrams(words, min(settings.kmer_words, len(words))))
    )
    selected_positions = np.empty(
        (len(multipliers), min(settings.sketch_length, len(kmers))), np.int64
    )
    chunk_size = max(_MAX_CELLS // len(kmers), 1)
    for start in range(0, len(multipliers), chunk_size):
        permuted = multipliers[start : start + chunk_size, None] * kmers.astype(
            np.uint32
        )
        for min_positions in selected_positions[start : start + chunk_size].T:
            min_positions[:] = permuted.argmin(axis=1)
            permuted[np.arange(len(min_positions)), min_positions] = 0xFFFFFFFF
    buckets = multipliers.astype(np.uint64)
    for positions in np.sort(selected_positions, axis=1).T:
        buckets = (buckets + kmers[positions]) * GOLDEN_GAMMA
    return buckets.view(np.int64)


def _sketch_texts(
    settings: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    multipliers = settings.multipliers()
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
            lowercased = (
                text.lower().encode() for text in batch["text"][row_slice].to_pylist()
            )
            hashed_texts = [hash_words(text.split()) for text in lowercased]
            buckets = [sketch(words, settings, multipliers) for words in hashed_texts]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "digest": [xxhash.xxh3_128_digest(words) for words in hashed_texts],
                    "words": [
                        words.astype(_WORD_HASH_DTYPE).tobytes()
                        for words in hashed_texts
                    ],
                    "buckets": build_list_array(
                        np.concatenate(buckets), list(map(len, buckets))
                    ),
                }
            )


def _filter_by_edit_distance(
    settings: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def is_near_duplicate(*packed_texts: pa.BinaryScalar) -> bool:
        left, right = (
            np.frombuffer(words.as_buffer(), _WORD_HASH_DTYPE) for words in packed_texts
        )
        return is_within_edit_distance(
            left, right, int(settings.allowed_edits(max(len(left), len(right))))
        )

    for batch in batches:
        is_match = pa.array(
            map(is_near_duplicate, batch["one_words"], batch["other_words"]), pa.bool_()
        )
        yield batch.select(["one", "other"]).filter(is_match)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: OrderMinHash
) -> DataFrame:
    """Return the candidate pairs that are within the edit distance threshold.

    The ``one`` join key can be heavily skewed. It is joined last, when row size reflects alignment
    cost, so that Spark splits skewed partitions in proportion to that cost.
    """
    for side in ("other", "one"):
        pairs = pairs.join(
            texts.select("doc_id", "words").toDF(side, f"{side}_words"), side
        )
    return pairs.mapInArrow(partial(_filter_by_edit_distance, settings), _PAIR_SCHEMA)


def _compute_signatures(
    settings: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a bitset signature for each text, setting one bit per word and sizing it by length.

    If the text's shortest possible near duplicate would use a smaller signature, one of that size
    is emitted as well.
    """

    def get_size_exponent(n_words: int) -> int:
        return max(int(n_words * _BITS_PER_WORD).bit_length(), _MIN_SIZE_EXPONENT)

    for batch in filter(len, batches):
        rows = []
        for doc_id, packed_words, buckets in zip(
            *batch.select(["doc_id", "words", "buckets"]).columns
        ):
            words = mix64(
                label_occurrences(
                    np.frombuffer(packed_words.as_buffer(), _WORD_HASH_DTYPE)
                )
            )
            min_length = len(words) - settings.allowed_edits(len(words))
            doc_fields = (
                doc_id.as_py(),
                len(words),
                _get_bucket_tags(buckets.values.to_numpy()).tobytes(),
            )
            for exponent in range(
                get_size_exponent(min_length), get_size_exponent(len(words)) + 1
            ):
                bits = np.zeros(1 << exponent, bool)
                bits[words % len(bits)] = True
                rows.append((*doc_fields, len(bits), np.packbits(bits).tobytes()))
        column_names = ["doc_id", "n_words", "bucket_tags", "n_bits", "signature"]
        yield pa.record_batch(list(zip(*rows)), names=column_names)


def _get_bucket_tags(buckets: np.ndarray) -> np.ndarray:
    return (buckets >> 32).astype(np.int32)


def _unpack_matrix(packed: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype).reshape(len(packed), -1)


def _find_tile_candidates(
    tile: pa.RecordBatch, settings: OrderMinHash
) -> Iterator[np.ndarray]:
    """Yield a tile's cross-cluster (row, column) pairs that pass the signature filter.

    A bit set in only one signature implies a word missing from the other text, and thus an edit.
    OR-folded signatures prune most pairs cheaply. A pair that shares several buckets is emitted
    only for the first of them.
    """
    ids, cluster_ids, lengths = (
        tile[name].to_numpy() for name in ("doc_id", "class_id", "n_words")
    )
    rows = np.flatnonzero(tile["is_row"])
    columns = np.flatnonzero(tile["is_column"])
    tags = _unpack_matrix(tile["bucket_tags"], np.int32)
    tile_tag = _get_bucket_tags(tile["bucket"].to_numpy()[0])
    full_signatures = _unpack_matrix(tile["signature"], np.uint64)
    folded_signatures = np.bitwise_or.reduce(
        full_signatures.reshape(len(tile), _FOLDS, -1), axis=1
    )

    def passes_signature_filter(
        signatures: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        popcount_a, popcount_b, popcount_both = (
            np.bitwise_count(bits).sum(axis=-1, dtype=np.int64)
            for bits in (signatures[a], signatures[b], signatures[a] & signatures[b])
        )
        max_matches = (
            np.minimum(lengths[a] - popcount_a, lengths[b] - popcount_b) + popcount_both
        )
        max_length = np.maximum(lengths[a], lengths[b])
        return max_length - max_matches <= settings.allowed_edits(max_length)

    chunk_size = max(
        _MAX_CELLS // (len(columns) * (folded_signatures.shape[1] + tags.shape[1])), 1
    )
    for start in range(0, len(rows), chunk_size):
        row_chunk = rows[start : start + chunk_size, None]
        # Pairs with both texts outside the largest cluster appear in both orders; keep only one.
        is_canonical = (ids[row_chunk] < ids[columns]) | (
            cluster_ids[columns] == tile["largest"][0].as_py()
        )
        is_candidate = is_canonical & (cluster_ids[row_chunk] != cluster_ids[columns])
        is_candidate &= passes_signature_filter(folded_signatures, row_chunk, columns)
        a, b = (side[is_candidate] for side in np.broadcast_arrays(row_chunk, columns))
        should_emit = tags[a, (tags[a] == tags[b]).argmax(axis=1)] == tile_tag
        should_emit[should_emit] = passes_signature_filter(
            full_signatures, a[should_emit], b[should_emit]
        )
        yield np.sort([ids[a[should_emit]], ids[b[should_emit]]], axis=0)


def _prefilter_pairs(
    settings: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, _TILE_KEYS):
        starts = find_group_starts(tiles, _TILE_KEYS)
        cluster_ids = tiles["class_id"].to_numpy()
        has_pairs = np.minimum.reduceat(cluster_ids, starts) < np.maximum.reduceat(
            cluster_ids, starts
        )
        for flag_column in ("is_row", "is_column"):
            has_pairs &= np.logical_or.reduceat(np.asarray(tiles[flag_column]), starts)
        candidate_pairs = [
            pairs
            for start, stop in compress(pairwise([*starts, len(tiles)]), has_pairs)
            for pairs in _find_tile_candidates(tiles[start:stop], settings)
        ]
        if candidate_pairs:
            yield pa.record_batch(
                list(np.hstack(candidate_pairs)), names=["one", "other"]
            )


def _find_candidate_pairs(
    members: DataFrame, texts: DataFrame, settings: OrderMinHash
) -> DataFrame:
    """Return the pairs that share a bucket, are in different clusters and may be near duplicates.

    Each bucket is a comparison grid with one column per member and one row per member outside its
    largest cluster. A bucket with one huge cluster and a few outliers thus needs only a few rows.
    """
    cluster_sizes = members.groupBy("bucket", "class_id").count()
    grids = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "class_id"))["class_id"].alias("largest"),
        F.sum("count").alias("n_columns"),
        (F.sum("count") - F.max("count")).alias("n_rows"),
    )
    # Skip two-member buckets, since their only pair has already been verified.
    grids = checkpoint_step(
        grids.filter((F.col("n_rows") > 0) & (F.col("n_columns") > 2))
    )
    grid_members = members.join(broadcast_if_small(grids, grids.count()), "bucket")

    n_row_blocks, n_column_blocks = (
        F.ceil(F.col(count_column) / settings.tile_rows)
        for count_column in ("n_rows", "n_columns")
    )
    doc_row_block, doc_column_block = (
        F.pmod(F.xxhash64("doc_id"), n) for n in (n_row_blocks, n_column_blocks)
    )
    is_row = (F.col("class_id") != F.col("largest")) & (
        F.col("row_block") == doc_row_block
    )
    all_column_blocks = F.sequence(F.lit(0), n_column_blocks - 1)
    column_blocks = F.when(is_row, all_column_blocks).otherwise(
        F.array(doc_column_block)
    )
    tiles = (
        grid_members.withColumn(
            "row_block", F.explode(F.sequence(F.lit(0), n_row_blocks - 1))
        )
        .withColumn("column_block", F.explode(column_blocks))
        .withColumns(
            {"is_row": is_row, "is_column": F.col("column_block") == doc_column_block}
        )
        .join(
            texts.mapInArrow(partial(_compute_signatures, settings), _SIGNATURE_SCHEMA),
            "doc_id",
        )
        .drop("n_rows", "n_columns")
    )
    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    return sorted_tiles.mapInArrow(partial(_prefilter_pairs, settings), _PAIR_SCHEMA)


@temporary_steps()
def _find_duplicate_edges(texts: DataFrame, settings: OrderMinHash) -> DataFrame:
    """Return enough verified edges to connect each cluster, given ``doc_id`` and ``text`` rows."""
    valid_texts = repartition_small_scan(texts.filter(F.col("doc_id").isNotNull()))
    sketches = checkpoint_step(
        valid_texts.mapInArrow(partial(_sketch_texts, settings), _SKETCH_SCHEMA)
    )

    def with_group_id_range(df: DataFrame, key: str) -> DataFrame:
        id_range = {"first": F.min("doc_id"), "last": F.max("doc_id")}
        return with_group_aggregates(
            df, [key], id_range, "doc_id", F.col("first") < F.col("last")
        )

    def pair_with_min_id(df: DataFrame) -> DataFrame:
        return df.select("first", "doc_id").toDF("one", "other").filter("one != other")

    exact_edges = pair_with_min_id(
        with_group_id_range(sketches.select("doc_id", "digest"), "digest")
    )
    unique_sketches = first_row(sketches.drop("words"), ["digest"], ["doc_id"])
    doc_buckets = unique_sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    members = checkpoint_step(with_group_id_range(doc_buckets, "bucket").drop("last"))
    candidates = sketches.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    words = checkpoint_step(
        first_row(candidates, ["doc_id", "digest"], ["doc_id"]).drop("digest")
    )

    edges = checkpoint_step(
        exact_edges.union(
            _verify_pairs(pair_with_min_id(members).distinct(), words, settings)
        )
    )
    components = connected_components(edges)
    clustered_members = with_component_roots(
        members.drop("first"), "doc_id", components, "class_id"
    )
    cross_cluster_edges = _verify_pairs(
        _find_candidate_pairs(clustered_members, words, settings), words, settings
    )
    return checkpoint_step(components.union(cross_cluster_edges), lasting=True)


def _assign_class_ids(
    documents: DataFrame, settings: OrderMinHash, id_column: str, text_column: str
) -> DataFrame:
    doc_id = named(id_column).cast("long").alias("doc_id")
    texts = documents.select(doc_id, text_of(text_column).alias("text"))
    components = connected_components(_find_duplicate_edges(texts, settings))
    return with_component_roots(
        documents.select(doc_id, pack_row(documents)), "doc_id", components, "class_id"
    )


def near_duplicate_classes(
    documents: DataFrame,
    settings: OrderMinHash = OrderMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``class_id``, the smallest id in its cluster, for every row.

    Texts are lowercased and split on ASCII whitespace before comparison. All texts with no words,
    including nulls, form one cluster. Rows with the same id are treated as one document, which
    matches anything that any of its texts matches. Rows with a null id are excluded from matching
    and get a null ``class_id``. Other columns are ignored.
    """
    return _assign_class_ids(documents, settings, id_column, text_column).drop("row")


def drop_near_duplicates(
    documents: DataFrame,
    settings: OrderMinHash = OrderMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``near_duplicate_classes`` cluster.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id
    are kept.
    """
    clustered = _assign_class_ids(documents, settings, id_column, text_column)
    representatives = clustered.filter(F.col("doc_id") == F.col("class_id"))
    deduplicated = first_row(
        representatives, ["doc_id"], [F.col("row")[text_column]]
    ).select("row.*")
    return deduplicated.union(documents.filter(named(id_column).isNull()))
