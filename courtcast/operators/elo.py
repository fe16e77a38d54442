"""Elo ratings, computed sequentially game by game.

Every game depends on both teams' earlier games, so the work can only be parallelized across
*pools*: sets of teams that only play each other. A normal-sized league is one pool, processed in a
single task. An oversized league is split into its connected components, and a pool that is still
too large is processed in consecutive chunks of bounded size, with ratings checkpointed in between.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.execution import materialize, register_module_by_value
from courtcast.functions.numeric import floor_divide
from courtcast.operators.columns import union_by_name
from courtcast.operators.components import connected_components, with_component_roots
from courtcast.operators.joins import filter_by_keys
from courtcast.operators.ordered import with_row_numbers
from courtcast.operators.ranking import first_row
from courtcast.operators.skew import dispatch_by_group_size, spread_groups
from courtcast.sources.batch_tables import BatchTable
from courtcast.sources.folders import create_scratch_folder
from courtcast.sources.parquet import write_parquet

register_module_by_value(__name__)

INITIAL_RATING = 1500.0
K_FACTOR = 20.0
ELO_SCALE = 400.0
MAX_GAMES_PER_TASK = 1_000_000

_POOL_KEY = ("league_id", "pool")
_GAME_ORDER = ("game_date", "game_id", "season", "season_type")
_PHASE_RATINGS_SCHEMA = (
    "league_id long, pool long, team_id long, season string, season_type string, n_games long, "
    "start_rating double, end_rating double, last_turn long"
)


def _split_independent_batches(matchups: np.ndarray) -> Iterator[slice]:
    """Split games, given as rows of two teams, into batches in which no team plays twice."""
    order_by_team = np.argsort(matchups.ravel(), kind="stable")
    has_next_game = np.diff(matchups.ravel()[order_by_team]) == 0
    next_game = np.full(matchups.size, len(matchups))
    next_game[order_by_team[:-1][has_next_game]] = order_by_team[1:][has_next_game] // 2
    batch_ends = np.minimum.accumulate(next_game[::-1])[::-2]
    start = 0
    while start < len(matchups):
        yield slice(start, start := batch_ends[start])


def _compute_chunk_ratings(
    pool: tuple, games: pd.DataFrame, carried: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Compute ratings for one chunk of a pool's games, from the prior ratings in ``carried``."""
    games = games.sort_values(list(_GAME_ORDER))
    team_ids, matchups = np.unique(games[["a", "b"]].to_numpy(), return_inverse=True)
    ratings = np.full(len(team_ids), INITIAL_RATING)
    if carried is not None:
        ratings[np.searchsorted(team_ids, carried["team_id"])] = carried["end_rating"]

    outcomes, (pre_game, post_game) = games["outcome"].to_numpy(), np.empty(
        (2, *matchups.shape)
    )
    for batch in _split_independent_batches(matchups):
        pre_game[batch] = ratings[matchups[batch]]
        expected = 1 / (
            1 + 10 ** ((pre_game[batch, 1] - pre_game[batch, 0]) / ELO_SCALE)
        )
        post_game[batch] = pre_game[batch] + (outcomes[batch] - expected)[:, None] * (
            K_FACTOR,
            -K_FACTOR,
        )
        ratings[matchups[batch]] = post_game[batch]

    game_indices = np.arange(len(games)).repeat(2)
    team_games = games[["season", "season_type"]].iloc[game_indices]
    team_games = team_games.assign(
        team_id=team_ids[matchups.ravel()],
        turn=game_indices,
        before=pre_game.ravel(),
        after=post_game.ravel(),
    )
    phase_ratings = team_games.groupby(
        ["team_id", "season", "season_type"], as_index=False
    ).agg(
        n_games=("turn", "size"),
        start_rating=("before", "first"),
        end_rating=("after", "last"),
        last_turn=("turn", "last"),
    )
    return phase_ratings.assign(**dict(zip(_POOL_KEY, pool)))


def _compute_elo_single_pass(games: DataFrame) -> DataFrame:
    partitioned_df = spread_groups(
        games.withColumn("pool", F.col("league_id")), _POOL_KEY
    )
    ratings_df = partitioned_df.groupBy(*_POOL_KEY).applyInPandas(
        lambda pool, pdf: _compute_chunk_ratings(pool, pdf), _PHASE_RATINGS_SCHEMA
    )
    return ratings_df.drop("pool", "last_turn")


def _assign_pools(games: DataFrame) -> DataFrame:
    """Add each game's ``pool``: the smallest team id in its connected component of the league."""
    team_a, team_b = (
        F.struct("league_id", F.col(side).alias("team_id")) for side in "ab"
    )
    components_df = connected_components(games.select(team_a, team_b))
    pooled_df = with_component_roots(
        games.withColumn("team", team_a), "team", components_df, "pool"
    )
    return pooled_df.select(*games.columns, F.col("pool.team_id").alias("pool"))


def _compute_elo_in_chunks(games: DataFrame, max_games: int) -> DataFrame:
    scratch_dir = create_scratch_folder(games.sparkSession, "elo")
    numbered_df = with_row_numbers(_assign_pools(games), _POOL_KEY, _GAME_ORDER)
    chunk_col = floor_divide(F.col("place") - 1, max_games).alias("stretch")
    chunked_df = numbered_df.select(*games.columns, "pool", chunk_col)
    games = write_parquet(chunked_df, scratch_dir / "games", ["stretch"])

    phases_table = BatchTable(scratch_dir / "phases", _PHASE_RATINGS_SCHEMA)
    ratings_df = phases_table.read()
    team_key = [*_POOL_KEY, "team_id"]
    latest_first = [F.desc(BatchTable.BATCH), F.desc("last_turn")]
    for chunk_id in range(games.agg(F.zeroifnull(F.max("stretch"))).first()[0] + 1):
        chunk_df = games.where(F.col("stretch") == chunk_id)
        teams_df = chunk_df.select(
            *_POOL_KEY, F.explode(F.array("a", "b")).alias("team_id")
        )
        prior_ratings_df = filter_by_keys(ratings_df, teams_df, team_key)
        cogrouped = (
            spread_groups(chunk_df, _POOL_KEY)
            .groupBy(*_POOL_KEY)
            .cogroup(prior_ratings_df.groupBy(*_POOL_KEY))
        )
        new_ratings_df = phases_table.write(
            cogrouped.applyInPandas(_compute_chunk_ratings, _PHASE_RATINGS_SCHEMA),
            chunk_id,
        )
        ratings_df = materialize(
            first_row(
                union_by_name([ratings_df, new_ratings_df]), team_key, latest_first
            )
        )
    return (
        phases_table.read()
        .groupBy("league_id", "team_id", "season", "season_type")
        .agg(
            F.sum("n_games").alias("n_games"),
            F.min_by("start_rating", BatchTable.BATCH).alias("start_rating"),
            F.max_by("end_rating", BatchTable.BATCH).alias("end_rating"),
        )
    )


def compute_elo_by_phase(
    games: DataFrame,
    max_games: int = MAX_GAMES_PER_TASK,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return ``n_games``, ``start_rating`` and ``end_rating`` per team, season and season type.

    ``games`` is the output of ``pair_teams`` and must have ``pts`` for both teams. Each league's
    games are processed in order of date and id, and ratings are not reset between seasons.
    """
    outcome = F.when(F.col("a.pts") == F.col("b.pts"), 0.5).otherwise(
        (F.col("a.pts") > F.col("b.pts")).cast("double")
    )
    outcomes_df = games.select(
        "league_id",
        *_GAME_ORDER,
        F.col("a.team_id").alias("a"),
        F.col("b.team_id").alias("b"),
        outcome.alias("outcome"),
    ).withColumn("game_date", F.unix_date("game_date"))
    compute_in_chunks = partial(_compute_elo_in_chunks, max_games=max_games)
    return dispatch_by_group_size(
        outcomes_df,
        ["league_id"],
        _compute_elo_single_pass,
        compute_in_chunks,
        max_games,
        sized_by,
    )
