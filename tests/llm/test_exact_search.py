import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from courtcast.llm import jobs, jobs_sql
from courtcast.llm.exact_search import exact_top_k
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EMBEDDINGS_SCHEMA, run_sql_on_table


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_sql_on_table(jobs_sql.EXACT_NEIGHBORS, small_dir, "embeddings")
    assert_same_rows(jobs.exact_neighbors(spark, small_dir), expected)


def test_multi_block_search_matches_brute_force_on_sparse_vectors_with_ties(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-2, 3, (120, 12)) * (rng.random((120, 12)) < 0.2)
    df = spark.createDataFrame(
        list(enumerate(vectors.astype(float).tolist())), EMBEDDINGS_SCHEMA
    )
    result_df = exact_top_k(
        df.filter("vec_id < 30"), df, 4, block_candidates=25, block_queries=8
    )

    expected = []
    for query_id, scores in enumerate((vectors @ vectors.T)[:30].tolist()):
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:4]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    assert collect_sorted_rows(result_df) == expected


def test_handles_edge_case_rows(spark):
    vectors = [
        (0, [1.0, -0.3]),
        (0, [1.0, -0.3]),
        (1, [0.0, 0.0]),
        (2, [2.0]),
        (3, [0.25, 1.0, 9.0]),
        (4, []),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [1.0, -math.inf]),
        (None, [5.0, 5.0]),
    ]
    df = spark.createDataFrame(vectors, EMBEDDINGS_SCHEMA)
    df = df.withColumns(
        dict.fromkeys(["vector", "part", "score", "rank"], F.lit("clash"))
    )
    result_df = exact_top_k(df.filter("vec_id IN (0, 5, 7)"), df, k=9, scale=2)
    assert collect_sorted_rows(result_df) == [
        (0, 1, 2, 8),
        (0, 2, 1, 0),
        (0, 3, 4, 0),
        (0, 4, 3, -2),
    ]


def test_handles_empty_inputs_and_self_matches(spark):
    df = spark.createDataFrame([(1, [3.0])], EMBEDDINGS_SCHEMA)
    assert exact_top_k(df, df.limit(0), 3).isEmpty()
    assert exact_top_k(df.limit(0), df, 3).isEmpty()
    assert collect_sorted_rows(exact_top_k(df, df, 3, exclude_own_id=False)) == [
        (1, 1, 1, 9)
    ]


def test_raises_on_score_overflow(spark):
    df = spark.createDataFrame([(1, [4e9]), (2, [4e9])], EMBEDDINGS_SCHEMA)
    with pytest.raises(PythonException, match="64 bits"):
        exact_top_k(df, df, 1).collect()
