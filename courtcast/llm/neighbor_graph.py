"""Approximate k-nearest-neighbour graph for maximum inner product search, built with NN-descent.

NN-descent assumes that a neighbour's neighbour is likely to be a neighbour (Dong, Charikar and Li,
2011). Starting from a random graph, each round self-joins the graph to collect the adjacency lists
of each node's forward and reverse neighbours. Each node keeps its top candidates, and the rounds
repeat until the graph converges.

Vectors are hash-partitioned into shards of bounded size, each with its own graph. A search then
traverses a shard within one task, and its recall does not fall as the table grows. The joins
shuffle only slots, the compact shard-local indices of the nodes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.execution import register_module_by_value
from courtcast.llm.batches import build_list_array, list_lengths, padded
from courtcast.llm.vectors import count_blocks, assign_block, select_finite_vectors
from courtcast.operators.columns import union_by_name
from courtcast.operators.ranking import top_n_per_group
from courtcast.operators.skew import spread_groups
from courtcast.sources.parquet import checkpoint_step

register_module_by_value(__name__)

_GRAPH_SCHEMA = (
    "part int, slot int, nearest array<int>, links binary, via array<int>, n_new int"
)
SLOT_DTYPE = np.dtype("<u2")
_NODE_BATCH_SIZE = 32


@dataclass(frozen=True)
class GraphSettings:
    """NN-descent settings. Each node keeps ``degree`` neighbours and as many reverse neighbours.

    Each round fetches the adjacency lists of ``sample`` of these, preferring new ones. Iteration
    stops once the fraction of neighbours that changed is at most ``settled``. A search returns at
    most ``max_k`` rows.
    """

    degree: int = 32
    sample: int = 16
    settled: float = 0.05
    max_rounds: int = 12
    shard_nodes: int = 16_384
    max_k: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shard_nodes > 60_000:
            raise ValueError(
                "Slots have 16 bits, so a shard takes at most 60,000 nodes."
            )


@dataclass(frozen=True)
class NeighborGraph:
    """A graph index stored as node and edge tables, both with the shard number in ``part``.

    ``nodes`` holds each distinct ``vector`` with its smallest ``vec_ids``. A node's slot is its
    index within its shard, ordered by ``first_id``. ``edges`` holds each ``slot`` with its
    ``nearest`` neighbours and its full adjacency list, ``links``.
    """

    nodes: DataFrame
    edges: DataFrame
    n_shards: int
    settings: GraphSettings


def to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to a common length of at least ``min_width``."""
    list_array = vectors.combine_chunks()
    lengths = list_lengths(list_array)
    return padded(
        list_array.flatten().to_numpy(), lengths, lengths.max(initial=min_width)
    )


def select_searchable_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return the result of ``select_finite_vectors`` without the zero vectors."""
    vectors = select_finite_vectors(df, id_column, vector_column)
    return vectors.filter(F.exists("vector", lambda component: component != 0))


def _select_top_neighbors(
    vectors: np.ndarray, slots: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """For each node in ``slots``, select the top distinct slots from its row of ``candidates``."""
    candidates = np.sort(candidates, axis=1)
    scores = np.matmul(vectors.take(candidates, axis=0), vectors[slots, :, None])[
        ..., 0
    ]
    scores[
        (candidates == slots[:, None]) | (np.diff(candidates, axis=1, prepend=-1) == 0)
    ] = -np.inf
    return np.take_along_axis(
        candidates, np.argpartition(-scores, degree - 1)[:, :degree], axis=1
    )


def _build_edges(
    shard_id: int,
    nearest: np.ndarray,
    is_new: np.ndarray,
    sample_size: int,
    rng: np.random.Generator,
) -> pa.Table:
    """Build a shard's edges, linking each node to its nearest and sampled reverse neighbours."""
    n_nodes, degree = nearest.shape
    shuffled = rng.permutation(nearest.size)
    edge_order = shuffled[np.argsort(nearest.ravel()[shuffled], kind="stable")]
    targets = nearest.ravel()[edge_order]
    ranks = np.arange(nearest.size) - np.searchsorted(targets, targets)
    is_sampled = ranks < degree
    # Unfilled entries get random links, which let a search escape tight clusters.
    reverse_neighbors = rng.integers(n_nodes, size=nearest.shape)
    reverse_neighbors[targets[is_sampled], ranks[is_sampled]] = (
        edge_order[is_sampled] // degree
    )
    reverse_priority = np.full(nearest.shape, -1)
    reverse_priority[targets[is_sampled], ranks[is_sampled]] = is_new.ravel()[
        edge_order[is_sampled]
    ]

    links = np.hstack([nearest, reverse_neighbors]).astype(np.int32)
    priority = np.hstack([is_new, reverse_priority]) + rng.random(links.shape)
    sampled_links = np.take_along_axis(
        links, np.argsort(-priority)[:, :sample_size], axis=1
    )
    return pa.table(
        {
            "part": np.full(n_nodes, shard_id, np.int32),
            "slot": np.arange(n_nodes, dtype=np.int32),
            "nearest": build_list_array(
                links[:, :degree].ravel(), np.full(n_nodes, degree)
            ),
            "links": [row.tobytes() for row in links.astype(SLOT_DTYPE)],
            "via": build_list_array(
                sampled_links.ravel(), np.full(n_nodes, sampled_links.shape[1])
            ),
            "n_new": is_new.sum(axis=1, dtype=np.int32),
        }
    )


def _init_random_graph(nodes: DataFrame, settings: GraphSettings) -> DataFrame:
    def init_shard(shard: pa.Table) -> pa.Table:
        shard_id = shard["part"][0].as_py()
        n_nodes = shard["count"][0].as_py()
        rng = np.random.default_rng([settings.seed, shard_id])
        nearest = rng.integers(n_nodes, size=(n_nodes, settings.degree))
        return _build_edges(
            shard_id, nearest, np.ones(nearest.shape, bool), settings.sample, rng
        )

    shard_sizes = spread_groups(nodes.groupBy("part").count(), ["part"])
    return shard_sizes.groupBy("part").applyInArrow(init_shard, _GRAPH_SCHEMA)


def _run_nn_descent_round(
    nodes: DataFrame, graph: DataFrame, settings: GraphSettings, round_no: int
) -> DataFrame:
    """Run one round: collect each node's two-hop candidates and keep its top neighbours."""

    def refine_shard(adjacency: pa.Table, shard: pa.Table) -> pa.Table:
        shard_id = shard["part"][0].as_py()
        vectors = to_padded_matrix(shard.sort_by("first_id")["vector"])
        adjacency = adjacency.sort_by("slot")
        prev_nearest = to_padded_matrix(adjacency["nearest"].drop_null())
        candidates = np.frombuffer(
            b"".join(adjacency["links"].drop_null().to_pylist()), SLOT_DTYPE
        )
        candidates = candidates.reshape(len(vectors), -1)
        nearest = np.empty_like(prev_nearest)
        for start in range(0, len(vectors), _NODE_BATCH_SIZE):
            slots = np.arange(start, min(start + _NODE_BATCH_SIZE, len(vectors)))
            batch_candidates = np.hstack([prev_nearest[slots], candidates[slots]])
            nearest[slots] = _select_top_neighbors(
                vectors, slots, batch_candidates, settings.degree
            )
        is_new = (nearest[:, :, None] != prev_nearest[:, None, :]).all(axis=2)
        rng = np.random.default_rng([settings.seed, shard_id, round_no])
        return _build_edges(shard_id, nearest, is_new, settings.sample, rng)

    sampled_edges = graph.select("part", "slot", F.explode("via").alias("via"))
    neighbor_links = graph.select("part", F.col("slot").alias("via"), "links")
    two_hop_links = sampled_edges.join(neighbor_links, ["part", "via"]).drop("via")
    adjacency = union_by_name(
        [graph.select("part", "slot", "links", "nearest"), two_hop_links]
    )
    by_shard = (
        spread_groups(df, ["part"]).groupBy("part") for df in (adjacency, nodes)
    )
    return (
        next(by_shard).cogroup(next(by_shard)).applyInArrow(refine_shard, _GRAPH_SCHEMA)
    )


def build_neighbor_graph(
    df: DataFrame,
    settings: GraphSettings = GraphSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> NeighborGraph:
    """Build the graph index. Identical vectors share one node, so duplicates cannot trap a search.

    Rows with a null id, or a vector that is null, zero or has a null or non-finite component, are
    excluded. Rows are deduplicated by id, and shorter vectors are zero-padded. Other columns are
    ignored.
    """
    vectors = select_searchable_vectors(df, id_column, vector_column)
    # Ties are broken by the smaller id, so a search never needs more ids per distinct vector.
    capped_vectors = top_n_per_group(
        vectors, ["vector"], ["vec_id"], settings.max_k + 1
    )
    id_aggs = F.min("vec_id").alias("first_id"), F.sort_array(
        F.collect_list("vec_id")
    ).alias("vec_ids")
    distinct_vectors = checkpoint_step(capped_vectors.groupBy("vector").agg(*id_aggs))
    n_nodes = distinct_vectors.count()
    n_shards = count_blocks(n_nodes, settings.shard_nodes)
    nodes = distinct_vectors.withColumn("part", assign_block("first_id", n_shards))

    graph = checkpoint_step(_init_random_graph(nodes, settings))
    for round_no in range(1, settings.max_rounds + 1):
        graph = checkpoint_step(
            _run_nn_descent_round(nodes.drop("vec_ids"), graph, settings, round_no)
        )
        n_new = graph.agg(F.zeroifnull(F.sum("n_new"))).first()[0]
        if n_new <= settings.settled * settings.degree * n_nodes:
            break
    return NeighborGraph(nodes, graph.drop("via", "n_new"), n_shards, settings)
