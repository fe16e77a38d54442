"""Point margins adjusted for opponent strength.

Within a league season the strengths r solve, for every team,

    (n_games + 1) * r(team) - (sum over its games of r(opponent)) = sum of its margins.

The matrix is symmetric positive definite, so the conjugate gradient method applies. Its rows sum to
one, so the error in any strength is bounded by the largest residual. A typical league season is
solved within one task. Oversized ones are solved by the same method using DataFrame operations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.execution import materialize, register_module_by_value
from courtcast.operators.games import explode_team_perspectives
from courtcast.operators.skew import dispatch_by_group_size, spread_groups
from courtcast.sources.parquet import store_for_reuse

register_module_by_value(__name__)

TOLERANCE = 1e-7
MAX_MATCHUPS_PER_TASK = 2_000_000

_GROUP_KEY = ["league_id", "season"]
_TEAM_KEY = [*_GROUP_KEY, "team_id"]
_STRENGTHS_SCHEMA = (
    "league_id long, season string, team_id long, n_games long, "
    "strength double, schedule_strength double"
)


def _solve_group(matchups: pa.Table) -> pa.Table:
    matchups = matchups.sort_by(
        [("team_id", "ascending"), ("opponent_id", "ascending")]
    )
    team_id, opponent_id, games, margin = (
        matchups[name].to_numpy()
        for name in ("team_id", "opponent_id", "games", "margin")
    )
    unique_ids, first_row_idx, team_idx = np.unique(
        team_id, return_index=True, return_inverse=True
    )
    opponent_idx = np.searchsorted(unique_ids, opponent_id)
    n_games = np.bincount(team_idx, games)

    def sum_over_opponents(values: np.ndarray) -> np.ndarray:
        return np.bincount(team_idx, games * values[opponent_idx])

    strength = np.zeros(len(unique_ids))
    direction = residual = np.bincount(team_idx, margin)
    while np.abs(residual).max() > TOLERANCE:
        matvec = (n_games + 1) * direction - sum_over_opponents(direction)
        norm_sq = (residual * residual).sum()
        step = norm_sq / (direction * matvec).sum()
        strength = strength + step * direction
        residual = residual - step * matvec
        direction = residual + (residual * residual).sum() / norm_sq * direction

    team_keys = matchups.select(_TEAM_KEY).take(first_row_idx)
    metrics = [
        n_games.astype("int64"),
        strength,
        sum_over_opponents(strength) / n_games,
    ]
    return pa.table(
        [*team_keys.columns, *metrics],
        names=[*_TEAM_KEY, "n_games", "strength", "schedule_strength"],
    )


def _solve_per_group(matchups: DataFrame) -> DataFrame:
    return (
        spread_groups(matchups, _GROUP_KEY)
        .groupBy(*_GROUP_KEY)
        .applyInArrow(_solve_group, _STRENGTHS_SCHEMA)
    )


def _solve_distributed(matchups: DataFrame) -> DataFrame:
    matchups = materialize(matchups)
    strength = F.col("strength")
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")

    def with_opponent_sum(teams_df: DataFrame, value_col: str) -> DataFrame:
        """Add ``opponents``: the sum of ``value_col`` over a team's opponents, once per game."""
        opponent_values_df = teams_df.select(
            *_GROUP_KEY, F.col("team_id").alias("opponent_id"), value_col
        )
        sums_df = (
            matchups.join(opponent_values_df, [*_GROUP_KEY, "opponent_id"])
            .groupBy(*_TEAM_KEY)
            .agg(F.sum(F.col("games") * F.col(value_col)).alias("opponents"))
        )
        return teams_df.join(sums_df, _TEAM_KEY)

    teams_df = (
        matchups.groupBy(*_TEAM_KEY)
        .agg(F.sum("games").alias("n_games"), F.sum("margin").alias("residual"))
        .withColumns({"strength": F.lit(0.0), "direction": F.lit(0.0)})
    )
    prev_norm_sq = 1.0
    while True:
        norm_sq, max_residual = teams_df.agg(
            F.sum(residual * residual), F.max(F.abs(residual))
        ).first()
        if max_residual is None or max_residual <= TOLERANCE:
            break
        teams_df = teams_df.withColumn(
            "direction", residual + norm_sq / prev_norm_sq * direction
        )
        matvec_expr = (F.col("n_games") + 1) * direction - F.col("opponents")
        teams_df = (
            with_opponent_sum(teams_df, "direction")
            .withColumn("image", matvec_expr)
            .drop("opponents")
        )
        teams_df = store_for_reuse(teams_df)
        step = norm_sq / teams_df.agg(F.sum(direction * matvec)).first()[0]
        teams_df = teams_df.withColumns(
            {
                "strength": strength + step * direction,
                "residual": residual - step * matvec,
            }
        )
        prev_norm_sq = norm_sq

    schedule_strength = (F.col("opponents") / F.col("n_games")).alias(
        "schedule_strength"
    )
    return with_opponent_sum(teams_df, "strength").select(
        *_TEAM_KEY, "n_games", "strength", schedule_strength
    )


def compute_adjusted_strengths(
    games_df: DataFrame,
    max_matchups: int = MAX_MATCHUPS_PER_TASK,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute each team's ``n_games``, ``strength`` and ``schedule_strength`` per league season.

    ``games_df`` comes from ``pair_teams`` and has ``pts`` for both teams. Strengths are in points
    per game and average zero. Schedule strength is the mean opponent strength, weighted by games.
    """
    margin = F.col("own.pts").cast("double") - F.col("opponent.pts")
    matchups = (
        explode_team_perspectives(games_df)
        .groupBy(
            *_GROUP_KEY, "own.team_id", F.col("opponent.team_id").alias("opponent_id")
        )
        .agg(F.count("*").alias("games"), F.sum(margin).alias("margin"))
    )
    return dispatch_by_group_size(
        matchups,
        _GROUP_KEY,
        _solve_per_group,
        _solve_distributed,
        max_matchups,
        sized_by,
    )
