import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.llm import jobs
from courtcast.llm.graph_search import search_graph
from courtcast.llm.neighbor_graph import GraphSettings, build_neighbor_graph
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EMBEDDINGS_SCHEMA, read_table_rows


def compute_exact_neighbors(vectors: np.ndarray, k: int) -> np.ndarray:
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    return np.argsort(-scores, kind="stable")[:, :k]


def compute_recall(result_df, vectors: np.ndarray, k: int) -> float:
    query_ids, ranks, neighbor_ids, scores = map(
        np.array, zip(*collect_sorted_rows(result_df))
    )
    assert ranks.tolist() == list(range(1, k + 1)) * math.ceil(len(vectors) / 20)
    np.testing.assert_allclose(
        scores, (vectors[query_ids] * vectors[neighbor_ids]).sum(axis=1), atol=1e-12
    )
    return (
        (compute_exact_neighbors(vectors, k)[query_ids] == neighbor_ids[:, None])
        .any(axis=1)
        .mean()
    )


def make_embeddings_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)


def test_job_meets_recall_threshold(spark, small_dir):
    rows = sorted(
        read_table_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(jobs.approximate_neighbors(spark, small_dir), vectors, 20)
        >= 0.95
    )


def test_recall_across_shards_with_clustered_unnormalized_vectors(spark):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(40, 24))[rng.integers(40, size=4000)]
    scaled = (centers + 0.2 * rng.normal(size=centers.shape)) * rng.uniform(
        0.5, 2, (4000, 1)
    )
    vectors = scaled.astype(np.float32).astype(float)
    df = make_embeddings_df(spark, vectors)
    index = build_neighbor_graph(df, GraphSettings(shard_nodes=2000))
    assert (index.n_shards, index.edges.count()) == (2, 4000)
    assert (
        compute_recall(
            search_graph(index, df.filter("vec_id % 20 = 0"), 10), vectors, 10
        )
        >= 0.95
    )


def test_nn_descent_graph_meets_recall_threshold(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = build_neighbor_graph(
        make_embeddings_df(spark, vectors), GraphSettings(degree=10, sample=6)
    )
    nearest = np.array([row.nearest for row in index.edges.orderBy("slot").collect()])
    assert (nearest[:, :, None] == compute_exact_neighbors(vectors, 10)[:, None]).any(
        axis=1
    ).mean() >= 0.9


def test_handles_edge_case_rows_ties_and_many_duplicate_vectors(spark):
    edge_cases = [
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (2, [-1.0]),
        (3, [0.0, 0.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, math.inf]),
        (7, []),
        (None, [9.0, 9.0]),
    ]
    df = spark.createDataFrame(
        edge_cases + [(n, [1.0, 0.0]) for n in range(10, 500)], EMBEDDINGS_SCHEMA
    )
    df = df.withColumns(
        dict.fromkeys(["vector", "part", "slot", "place"], F.lit("clash"))
    )
    index = build_neighbor_graph(df, GraphSettings(max_k=3, max_rounds=2))
    assert collect_sorted_rows(
        search_graph(index, df.filter("vec_id IN (3, 6, 10)"), 3)
    ) == [
        (10, 1, 1, 2.0),
        (10, 2, 11, 1.0),
        (10, 3, 12, 1.0),
    ]
    with pytest.raises(ValueError, match="at most 3"):
        search_graph(index, df, 4)


def test_handles_fewer_than_k_rows(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [-3.0])], EMBEDDINGS_SCHEMA)
    index = build_neighbor_graph(df)
    assert collect_sorted_rows(search_graph(index, df, 20)) == [
        (1, 1, 2, -3.0),
        (2, 1, 1, -3.0),
    ]
    assert search_graph(index, df.limit(0), 20).isEmpty()
    assert search_graph(build_neighbor_graph(df.limit(0)), df, 20).isEmpty()
