"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Each dimension is treated as a term. A task builds an inverted index over one block of candidates,
then accumulates the weighted postings of each non-zero query term into a dense score array. A
partial sort selects the block's top k, and Spark merges the per-block results. Cost scales only
with the non-zero components, so the same code handles sparse term weights and quantized embeddings.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.execution import register_module_by_value
from courtcast.llm.batches import list_lengths, lengths_to_offsets, concat_ranges
from courtcast.llm.vectors import (
    top_k_indices,
    count_blocks,
    assign_block,
    select_finite_vectors,
    merge_top_k,
    search_in_tiles,
)
from courtcast.sources.parquet import checkpoint_step

register_module_by_value(__name__)

_HITS_SCHEMA = "query_id long, vec_id long, score long"
_SCORE_LIMIT = 2.0**63


@dataclass(frozen=True)
class _SparseRows:
    """Sparse vectors in coordinate (COO) format, with rows sorted by vector id."""

    ids: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table) -> "_SparseRows":
        vectors = vectors.sort_by("vec_id")
        list_array = vectors["vector"].combine_chunks()
        lengths = list_lengths(list_array)
        weights = list_array.flatten().to_numpy()
        rows = np.repeat(np.arange(len(list_array)), lengths)
        terms = concat_ranges(0, lengths)
        is_nonzero = weights != 0
        return cls(
            vectors["vec_id"].to_numpy(),
            rows[is_nonzero],
            terms[is_nonzero],
            weights[is_nonzero],
        )

    def postings(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Build an inverted index that maps each term to its row indices and weights."""
        order = np.argsort(self.terms, kind="stable")
        terms, starts = np.unique(self.terms[order], return_index=True)
        entries = zip(terms.tolist(), np.split(order, starts[1:]))
        return {
            term: (self.rows[indices], self.weights[indices])
            for term, indices in entries
        }

    def greatest_norm(self) -> float:
        return np.sqrt(
            np.bincount(self.rows, self.weights.astype(float) ** 2).max(initial=0)
        )


def _search_block(
    query_rows: pa.Table, candidate_rows: pa.Table, n_hits: int
) -> pa.Table:
    queries = _SparseRows.of(query_rows)
    candidates = _SparseRows.of(candidate_rows)
    if queries.greatest_norm() * candidates.greatest_norm() >= _SCORE_LIMIT:
        raise OverflowError("Scores may not fit in 64 bits; choose a smaller scale.")
    postings = candidates.postings()
    offsets = lengths_to_offsets(np.bincount(queries.rows, minlength=len(queries.ids)))
    n_hits = min(n_hits, len(candidates.ids))
    top_ids, top_scores = np.empty((2, len(queries.ids), n_hits), np.int64)
    for row, row_slice in enumerate(map(slice, offsets, offsets[1:])):
        scores = np.zeros(len(candidates.ids), np.int64)
        for term, query_weight in zip(
            queries.terms[row_slice].tolist(), queries.weights[row_slice]
        ):
            if term in postings:
                posting_rows, weights = postings[term]
                np.add.at(scores, posting_rows, query_weight * weights)
        top_indices = top_k_indices(scores, n_hits)
        top_ids[row], top_scores[row] = candidates.ids[top_indices], scores[top_indices]
    columns = [np.repeat(queries.ids, n_hits), top_ids.ravel(), top_scores.ravel()]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 1.0,
    exclude_own_id: bool = True,
    block_candidates: int = 16_384,
    block_queries: int = 4_096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Each component x is quantized to ``floor(scale * x)``, and shorter vectors are treated as
    zero-padded. Ties go to the smaller id, and all candidates are returned if there are fewer than
    ``k``. Rows with a null id, a null vector or a null or non-finite component are skipped; rows
    with the same id count once. Other columns are ignored. The search fails if the vectors are
    large enough that a score could overflow 64 bits.

    Each task holds one block of candidates and one block of queries in memory at a time.
    """

    def quantize(df: DataFrame) -> DataFrame:
        quantized = F.transform(
            "vector", lambda component: F.floor(component * float(scale))
        )
        vectors = select_finite_vectors(df, id_column, vector_column)
        return checkpoint_step(vectors.withColumn("vector", quantized))

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_block(query_rows, candidate_rows, k + exclude_own_id)

    quantized_candidates = quantize(candidates)
    n_blocks = count_blocks(quantized_candidates.count(), block_candidates)
    index = quantized_candidates.withColumn("part", assign_block("vec_id", n_blocks))
    hits = search_in_tiles(
        quantize(queries), index, n_blocks, block_queries, search, _HITS_SCHEMA
    )
    return merge_top_k(hits, k, exclude_own_id)
