"""Operators that pair the two team rows of a game."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_teams(
    team_games: DataFrame, game_key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per ``game_key`` with exactly two team rows, as the structs ``a`` and ``b``.

    Each struct holds ``team_id`` and ``columns``; ``a`` is the team with the smaller id. This uses
    an aggregation rather than a self-join, so a heavily skewed game id adds almost no cost.
    """
    team_struct = F.struct("team_id", *columns)
    return (
        team_games.groupBy(*game_key)
        .agg(
            F.count("*").alias("_teams"),
            F.min_by(team_struct, "team_id").alias("a"),
            F.max_by(team_struct, "team_id").alias("b"),
        )
        .filter(F.col("_teams") == 2)
        .drop("_teams")
    )


def explode_team_perspectives(games: DataFrame) -> DataFrame:
    """Explode each paired game into one row per team, with ``own`` and ``opponent`` structs."""
    perspectives = (
        F.struct(F.col(own).alias("own"), F.col(opponent).alias("opponent"))
        for own, opponent in ("ab", "ba")
    )
    return games.select("*", F.inline(F.array(*perspectives))).drop("a", "b")
