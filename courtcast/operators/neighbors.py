"""Exact k-nearest-neighbor search in low dimensions, using equi-joins.

Points are partitioned into equal-sized cells by splitting on the rank of each feature in turn
(sort-tile-recursive packing; Leutenegger et al., 1997). A query first searches its nearest cell,
which gives a radius guaranteed to contain its neighbors. It then searches only the cells that
intersect that radius, so the cost per query does not grow with the number of points.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.execution import materialize
from courtcast.functions.literals import bigint
from courtcast.functions.numeric import floor_divide
from courtcast.operators.joins import broadcast_if_small
from courtcast.operators.ordered import with_row_numbers
from courtcast.operators.ranking import top_n_per_group
from courtcast.operators.skew import MAX_GROUP_ROWS

POINTS_PER_CELL = 64


@dataclass(frozen=True)
class _TileSplit:
    """One level of the tiling: each of ``tiles`` tiles is split into ``parts`` along a feature."""

    feature: str
    tiles: int
    parts: int


def _plan_splits(features: Sequence[str], max_cells: int) -> list[_TileSplit]:
    """Plan splits of nearly equal fan-out that produce at most ``max_cells`` cells."""
    splits, n_tiles = [], 1
    for i, feature in enumerate(features):
        max_parts = max_cells // n_tiles
        n_parts = min(max_parts, math.ceil(max_parts ** (1 / (len(features) - i))))
        if n_parts > 1:
            splits.append(_TileSplit(feature, n_tiles, n_parts))
            n_tiles *= n_parts
    return splits or [_TileSplit(features[0], 1, 1)]


def _get_coordinate(feature: str) -> Column:
    return F.col("neighbor")[feature]


def _tile(
    points: DataFrame,
    n_points: int,
    splits: Sequence[_TileSplit],
    point_key: list[Column],
) -> DataFrame:
    """Assign each point a ``_tile`` id. Ties are broken by key, so no tile can be oversized."""
    points = points.withColumn("_tile", bigint(0))
    for split in splits:
        sliced = split.tiles == 1 or n_points / split.tiles > MAX_GROUP_ROWS
        numbered_df = with_row_numbers(
            points, ["_tile"], [_get_coordinate(split.feature), *point_key], sliced
        )
        part = floor_divide((F.col("place") - 1) * split.parts, F.col("n_places"))
        points = numbered_df.select(
            "neighbor", (F.col("_tile") * split.parts + part).alias("_tile")
        )
    return materialize(points)


def _build_tile_index(
    points: DataFrame, splits: Sequence[_TileSplit]
) -> list[DataFrame]:
    """Return one DataFrame per split, listing each ``_tile`` with its ``_parts`` and bounds."""
    n_cells = splits[-1].tiles * splits[-1].parts
    memberships = (
        F.struct(
            F.lit(level).alias("level"),
            floor_divide(F.col("_tile"), n_cells // split.tiles).alias("tile"),
            floor_divide(F.col("_tile"), n_cells // (split.tiles * split.parts)).alias(
                "part"
            ),
            _get_coordinate(split.feature).alias("value"),
        )
        for level, split in enumerate(splits)
    )
    index_df = materialize(
        points.select(F.inline(F.array(*memberships)))
        .groupBy("level", "tile", "part")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .groupBy("level", F.col("tile").alias("_tile"))
        .agg(F.collect_list(F.struct("part", "low", "high")).alias("_parts"))
    )
    return [
        index_df.filter(F.col("level") == level).drop("level")
        for level in range(len(splits))
    ]


def _join_tile_parts(
    queries: DataFrame, split: _TileSplit, parts_df: DataFrame
) -> DataFrame:
    """Add the ``_parts`` of each query's ``_tile``, skipping the join if there is only one tile."""
    if split.tiles == 1:
        return queries.withColumn("_parts", parts_df.select("_parts").scalar())
    return queries.join(
        broadcast_if_small(parts_df, split.tiles * split.parts), "_tile"
    )


def _squared_distance_to_part(feature: str, part: Column) -> Column:
    distance = F.greatest(
        part["low"] - F.col(feature), F.col(feature) - part["high"], F.lit(0.0)
    )
    return distance * distance


def _find_nearest_part(feature: str) -> Column:
    part_distances = F.transform(
        "_parts",
        lambda part: F.struct(
            _squared_distance_to_part(feature, part), part["part"].alias("part")
        ),
    )
    return F.array_min(part_distances)["part"]


def find_nearest_neighbors(
    queries: DataFrame,
    points: DataFrame,
    features: Sequence[str],
    key_cols: Sequence[str],
    k: int,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return the ``k`` nearest points to each query by Euclidean distance (all, if fewer exist).

    ``key_cols`` identifies a row in both tables, and ``features`` must be finite. The result has
    the query's key, a 1-based rank ``place``, ``distance``, and the point's row as the struct
    ``neighbor``.
    """
    # Keep at most ``k`` points with identical coordinates, since no query can need more.
    pruned_df = top_n_per_group(points, features, key_cols, k, "_copy")
    points = materialize(pruned_df.select(F.struct(*points.columns).alias("neighbor")))
    n_points = points.count()
    point_key = [F.col("neighbor")[name] for name in key_cols]
    splits = _plan_splits(features, n_points // max(points_per_cell, k))
    points = _tile(points, n_points, splits, point_key)
    levels = list(zip(splits, _build_tile_index(points, splits)))
    points = broadcast_if_small(points, n_points)
    n_cells = math.prod(split.parts for split in splits)

    deltas = [F.col(name) - _get_coordinate(name) for name in features]
    squared_distance = sum(delta * delta for delta in deltas)
    # Deduplicate queries with identical coordinates so that they share one search.
    query_cells_df = queries.select(*features).distinct()
    for split, parts_df in levels:
        query_cells_df = _join_tile_parts(query_cells_df, split, parts_df).withColumn(
            "_tile", _find_nearest_part(split.feature)
        )
        query_cells_df = query_cells_df.drop("_parts")
    top_k_distances = F.slice(F.sort_array(F.collect_list(squared_distance)), 1, k)
    frontier_df = (
        query_cells_df.join(points, "_tile")
        .groupBy(*features)
        .agg(
            F.min("_tile").alias("_home"), F.array_max(top_k_distances).alias("_radius")
        )
        .withColumn("_gap", F.lit(0.0))
    )

    for split, parts_df in levels:
        initial_part = floor_divide(
            F.col("_home"), n_cells // (split.tiles * split.parts)
        )
        updates = {
            "_tile": F.col("_part.part"),
            "_gap": F.col("_gap")
            + _squared_distance_to_part(split.feature, F.col("_part")),
        }
        frontier_df = (
            _join_tile_parts(frontier_df, split, parts_df)
            .withColumn("_part", F.explode("_parts"))
            .withColumns(updates)
            .filter(
                (F.col("_gap") < F.col("_radius")) | (F.col("_tile") == initial_part)
            )
            .drop("_parts", "_part")
        )
    candidates_df = (
        frontier_df.join(points, "_tile")
        .filter(squared_distance <= F.col("_radius"))
        .select(*features, "neighbor", F.sqrt(squared_distance).alias("distance"))
    )
    nearest_df = top_n_per_group(candidates_df, features, ["distance", *point_key], k)
    return (
        queries.select(*key_cols, *features)
        .join(nearest_df, list(features))
        .drop(*features)
    )
