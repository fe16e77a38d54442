"""Column expressions for the nine box score efficiency metrics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtcast.functions.numeric import finite

METRIC_INPUTS = tuple(
    "min fgm fga fg3m fg3a fta oreb dreb reb ast tov plus_minus".split()
)

METRICS = (
    "effective_field_goal_pct",
    "turnover_ratio",
    "offensive_rebound_rate",
    "assist_turnover_ratio",
    "three_point_rate",
    "free_throw_rate",
    "rebound_rate",
    "defensive_rebound_rate",
    "net_rating_proxy",
)
DESCRIPTIVE_METRICS = ("three_point_rate", "rebound_rate", "defensive_rebound_rate")
MODEL_FEATURES = tuple(name for name in METRICS if name not in DESCRIPTIVE_METRICS)

# A made three-pointer counts as an extra 0.5 field goals; a free throw attempt as 0.44 possessions.
THREE_POINT_BONUS = 0.5
POSSESSIONS_PER_FREE_THROW = 0.44


def effective_field_goal_pct(fgm: Column, fg3m: Column, fga: Column) -> Column:
    """Compute field goal percentage adjusted for the extra value of three-pointers (eFG%)."""
    return F.try_divide(fgm + fg3m * THREE_POINT_BONUS, fga)


def estimate_possessions(fga: Column, oreb: Column, tov: Column, fta: Column) -> Column:
    """Estimate a team's possessions using the standard box score formula."""
    return fga - oreb + tov + fta * POSSESSIONS_PER_FREE_THROW


def efficiency_metrics(
    names: Sequence[str] = METRICS, statistic: Callable[[str], Column] = finite
) -> list[Column]:
    """Return the requested metrics. Each is null if an operand is null or its denominator is zero.

    ``statistic`` maps an input column name to an operand. The default uses each row's finite
    values; pass an aggregate such as ``F.avg`` to compute metrics per group. Offensive and
    defensive rebound rates are shares of the team's own rebounds, so they need no opponent data.
    """
    minutes, fgm, fga, fg3m, fg3a, fta, oreb, dreb, reb, ast, tov, plus_minus = (
        statistic(name) for name in METRIC_INPUTS
    )
    plays = fga + fta * POSSESSIONS_PER_FREE_THROW + ast + tov
    formulas = {
        "effective_field_goal_pct": effective_field_goal_pct(fgm, fg3m, fga),
        "turnover_ratio": F.try_divide(tov * 100, plays),
        "offensive_rebound_rate": F.try_divide(oreb, reb),
        "assist_turnover_ratio": F.try_divide(ast, tov),
        "three_point_rate": F.try_divide(fg3a, fga),
        "free_throw_rate": F.try_divide(fta, fga),
        "rebound_rate": F.try_divide(reb, minutes),
        "defensive_rebound_rate": F.try_divide(dreb, reb),
        "net_rating_proxy": plus_minus,
    }
    return [formulas[name].alias(name) for name in names]
