"""Approximate nearest neighbour search using greedy beam search on a ``NeighborGraph``.

Each query keeps a beam of the highest-scoring nodes visited so far, and expands the best unexpanded
ones until every node in the beam has been expanded. Each step is vectorized across a batch of
queries. Every shard is searched, and Spark merges the per-shard results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from courtcast.execution import register_module_by_value
from courtcast.llm.batches import padded
from courtcast.llm.neighbor_graph import (
    SLOT_DTYPE,
    NeighborGraph,
    to_padded_matrix,
    select_searchable_vectors,
)
from courtcast.llm.vectors import merge_top_k, search_in_tiles
from courtcast.operators.columns import union_by_name
from courtcast.sources.parquet import checkpoint_step

register_module_by_value(__name__)

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_ids": pa.list_(pa.int64()), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 64
_EXPANSIONS_PER_STEP = 8


def beam_search(
    vectors: np.ndarray, adjacency: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's final beam as slots and scores, sorted by descending score, then slot."""
    beam_width = min(beam_width, len(vectors))
    rows = np.arange(len(queries))[:, None]

    def compute_scores(query_indices: np.ndarray, slots: np.ndarray) -> np.ndarray:
        return np.einsum(
            "ij,ij->i", queries.take(query_indices, axis=0), vectors.take(slots, axis=0)
        )

    beam = np.tile(
        np.arange(beam_width) * len(vectors) // beam_width, (len(queries), 1)
    )
    scores = compute_scores(rows.repeat(beam_width), beam.ravel()).reshape(beam.shape)
    visited, expanded = np.zeros((2, len(queries), len(vectors)), bool)
    visited[rows, beam] = True
    while True:
        top_indices = np.lexsort((beam, -scores))[:, :beam_width]
        beam = beam[rows, top_indices]
        scores = scores[rows, top_indices]
        is_expanded = expanded[rows, beam]
        if is_expanded.all():
            return beam, scores
        frontier = beam[
            rows, np.argsort(is_expanded, kind="stable")[:, :_EXPANSIONS_PER_STEP]
        ]
        expanded[rows, frontier] = True
        neighbors = np.sort(
            adjacency[frontier].reshape(len(queries), -1).astype(np.int32)
        )
        is_new = ~visited[rows, neighbors] & (np.diff(neighbors, prepend=-1) != 0)
        query_indices, new_slots, counts = (
            np.nonzero(is_new)[0],
            neighbors[is_new],
            is_new.sum(axis=1),
        )
        visited[query_indices, new_slots] = True
        new_scores = compute_scores(query_indices, new_slots)
        beam = np.hstack([beam, padded(new_slots, counts, counts.max(), len(vectors))])
        scores = np.hstack([scores, padded(new_scores, counts, counts.max(), -np.inf)])


def _search_shard(
    query_rows: pa.Table, shard: pa.Table, n_hits: int, beam_width: int
) -> pa.Table:
    if not (query_rows.num_rows and shard.num_rows):
        return _HITS_SCHEMA.empty_table()
    nodes = (
        shard.select(["first_id", "vec_ids", "vector"]).drop_null().sort_by("first_id")
    )
    edges = shard.select(["slot", "links"]).drop_null().sort_by("slot")
    adjacency = np.frombuffer(b"".join(edges["links"].to_pylist()), SLOT_DTYPE).reshape(
        nodes.num_rows, -1
    )
    vectors = to_padded_matrix(nodes["vector"])
    queries = to_padded_matrix(query_rows["vector"], vectors.shape[1])[
        :, : vectors.shape[1]
    ]
    batch_results = [
        beam_search(
            vectors, adjacency, queries[start : start + _QUERY_BATCH_SIZE], beam_width
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE)
    ]
    slots, scores = (np.vstack(arrays)[:, :n_hits] for arrays in zip(*batch_results))
    query_ids = query_rows["vec_id"].to_numpy().repeat(slots.shape[1])
    return pa.table(
        [query_ids, nodes["vec_ids"].take(slots.ravel()), scores.ravel()],
        schema=_HITS_SCHEMA,
    )


def search_graph(
    index: NeighborGraph,
    queries: DataFrame,
    k: int,
    beam_width: int = 128,
    exclude_own_id: bool = True,
    block_queries: int = 4_096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` hits.

    The score is the exact inner product in double precision, and ties go to the smaller id. All
    rows are returned if the index has fewer than ``k``. A wider beam improves recall at a higher
    cost. Queries are filtered by the same rules as in ``build_neighbor_graph``. Skipped queries
    return no rows, as does any query on an empty index.
    """
    if k > index.settings.max_k:
        raise ValueError(
            f"This index was built for at most {index.settings.max_k} neighbours."
        )
    n_hits = k + exclude_own_id

    def search(query_rows: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_rows, shard, n_hits, max(beam_width, n_hits))

    valid_queries = checkpoint_step(
        select_searchable_vectors(queries, id_column, vector_column)
    )
    shards = union_by_name([index.nodes, index.edges.select("part", "slot", "links")])
    schema = from_arrow_schema(_HITS_SCHEMA).toDDL()
    node_hits = search_in_tiles(
        valid_queries, shards, index.n_shards, block_queries, search, schema
    )
    hits = node_hits.withColumn("vec_id", F.explode(F.slice("vec_ids", 1, n_hits)))
    return merge_top_k(hits, k, exclude_own_id)
