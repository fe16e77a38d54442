"""Bracket probabilities and playoff history for each team, as of the start of the playoffs."""

from math import comb

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.functions.stages import deep_playoff_run, playoff_stage
from courtcast.operators.ranking import top_n_per_group
from courtcast.plans.teams import WINS_PER_SERIES
from courtcast.schemas import PLAYOFFS, REGULAR_SEASON
from courtcast.sources.tables import SourceTables

# Seeds in bracket order, top to bottom. Adjacent seeds play each other, then adjacent winners.
BRACKET_SEED_ORDER = (1, 16, 8, 9, 5, 12, 4, 13, 6, 11, 3, 14, 7, 10, 2, 15)
_ROUND_PROBABILITY_COLUMNS = ("p_second_round", "p_deep_run", "p_finals", "p_champion")
_LEAGUE_SEASON_KEY = ("league_id", "season")


def series_win_probability(strength: Column, opponent_strength: Column) -> Column:
    """Return the series win probability, with game win probability proportional to strength."""
    p_win = strength / (strength + opponent_strength)
    p_loss = opponent_strength / (strength + opponent_strength)
    loss_terms = (
        comb(WINS_PER_SERIES - 1 + n, n) * p_loss**n for n in range(WINS_PER_SERIES)
    )
    return p_win**WINS_PER_SERIES * sum(loss_terms)


def _round_win_probability(round_no: int, p_reach: Column) -> Column:
    """Return the probability of winning a round, from each team's probability of reaching it.

    A team's possible opponents are the teams in the sibling sub-bracket.
    """
    sub_bracket = F.shiftright("slot", round_no)
    team = F.struct(sub_bracket.alias("stretch"), "strength", p_reach.alias("arrival"))
    bracket_teams = F.collect_list(team).over(Window.partitionBy(*_LEAGUE_SEASON_KEY))
    opponents = F.filter(
        bracket_teams, lambda other: other["stretch"] == sub_bracket.bitwiseXOR(1)
    )

    def add_win_probability(acc: Column, opponent: Column) -> Column:
        return acc + opponent["arrival"] * series_win_probability(
            F.col("strength"), opponent["strength"]
        )

    return p_reach * F.aggregate(opponents, F.lit(0.0), add_win_probability)


def playoff_bracket_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each playoff qualifier's exact probability of winning one to four rounds.

    A team's strength is (wins + 1) / (losses + 1) in the regular season. The 16 strongest teams
    of a league season qualify, with ties broken by the lower team id. League seasons with fewer
    than 16 teams are excluded.
    """
    records_df = SourceTables(spark, data_dir).current_team_seasons(REGULAR_SEASON)
    strength = ((F.col("w") + 1.0) / (F.col("l") + 1.0)).alias("strength")
    teams_df = records_df.filter("w >= 0 AND l >= 0").select(
        *_LEAGUE_SEASON_KEY, "team_id", strength
    )
    bracket_df = (
        top_n_per_group(
            teams_df,
            _LEAGUE_SEASON_KEY,
            [F.desc("strength"), "team_id"],
            len(BRACKET_SEED_ORDER),
            "seed",
        )
        .withColumn(
            "n_seeds", F.count("*").over(Window.partitionBy(*_LEAGUE_SEASON_KEY))
        )
        .filter(F.col("n_seeds") == len(BRACKET_SEED_ORDER))
        .withColumn(
            "slot", F.array_position(F.lit(list(BRACKET_SEED_ORDER)), F.col("seed")) - 1
        )
    )
    p_reach = F.lit(1.0)
    for round_no, name in enumerate(_ROUND_PROBABILITY_COLUMNS):
        bracket_df = bracket_df.withColumn(
            name, _round_win_probability(round_no, p_reach)
        )
        p_reach = F.col(name)
    return bracket_df.select(
        *_LEAGUE_SEASON_KEY, "team_id", "seed", *_ROUND_PROBABILITY_COLUMNS
    )


def team_playoff_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's playoff record before each regular season, whether or not it qualified.

    The same season's playoffs are excluded, so the columns are leakage-free forecast features.
    """
    is_valid_playoff_row = (F.col("season_type") == PLAYOFFS) & F.col(
        "playoff_stage"
    ).isNotNull()
    deep_run = deep_playoff_run(F.col("playoff_stage")).alias("deep")
    playoff_run = F.when(is_valid_playoff_row, F.struct("season", "w", deep_run))
    # A team has at most two current rows per season, and the regular-season row sorts first.
    history_window = Window.partitionBy("team_id").orderBy(
        "season", F.col("season_type") == PLAYOFFS
    )
    last_run = F.last(playoff_run, ignorenulls=True).over(history_window)
    return (
        SourceTables(spark, data_dir)
        .current_team_seasons(REGULAR_SEASON, PLAYOFFS)
        .select("*", playoff_stage())
        .select(
            "team_id",
            "league_id",
            "season",
            "season_type",
            F.count(playoff_run).over(history_window).alias("n_appearances"),
            F.zeroifnull(F.sum(playoff_run["w"]).over(history_window)).alias(
                "prior_wins"
            ),
            F.zeroifnull(F.sum(playoff_run["deep"]).over(history_window)).alias(
                "n_deep_runs"
            ),
            last_run["season"].alias("last_playoff_season"),
            last_run["w"].alias("last_playoff_wins"),
        )
        .filter(F.col("season_type") == REGULAR_SEASON)
        .drop("season_type")
    )
