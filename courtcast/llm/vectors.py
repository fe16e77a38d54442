"""Helpers shared by both vector searches: vector validation, query blocking and top-k ranking."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.execution import register_module_by_value
from courtcast.operators.columns import named
from courtcast.operators.ranking import first_row, top_n_per_group
from courtcast.operators.skew import spread_groups

register_module_by_value(__name__)

_TILE_KEYS = ("part", "query_block")


def select_finite_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``vec_id`` and ``vector`` (as doubles) where the id is non-null and the vector finite.

    Rows are deduplicated by id, keeping the greatest vector.
    """
    vectors = df.select(
        named(id_column).cast("long").alias("vec_id"),
        named(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite)
    return first_row(valid_vectors, ["vec_id"], [F.desc("vector")])


def count_blocks(n_rows: int, rows_per_block: int) -> int:
    """Return the number of blocks needed for ``n_rows``, at up to about ``rows_per_block`` each."""
    return max(1, math.ceil(n_rows / rows_per_block))


def assign_block(key: str, n_blocks: int) -> Column:
    """Hash ``key`` to a block number, distributing distinct keys evenly."""
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def search_in_tiles(
    queries: DataFrame,
    index: DataFrame,
    n_parts: int,
    queries_per_block: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``search(queries, part)`` for every pair of query block and index partition."""
    n_blocks = count_blocks(queries.count(), queries_per_block)
    query_tiles = queries.withColumn("query_block", assign_block("vec_id", n_blocks))
    query_tiles = spread_groups(
        query_tiles.withColumn("part", _explode_range(n_parts)), _TILE_KEYS
    )
    index_tiles = spread_groups(
        index.withColumn("query_block", _explode_range(n_blocks)), _TILE_KEYS
    )
    return (
        query_tiles.groupBy(*_TILE_KEYS)
        .cogroup(index_tiles.groupBy(*_TILE_KEYS))
        .applyInArrow(search, schema)
    )


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, unsorted. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    above_cutoff = np.flatnonzero(scores > cutoff)
    return np.concatenate(
        [above_cutoff, np.flatnonzero(scores == cutoff)[: k - len(above_cutoff)]]
    )


def merge_top_k(hits: DataFrame, k: int, exclude_own_id: bool) -> DataFrame:
    """Return each query's top ``k`` hits across partitions, ranked from 1. Ties go to the lower id."""
    candidates = (
        hits.filter(F.col("query_id") != F.col("vec_id")) if exclude_own_id else hits
    )
    top_hits = top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")
