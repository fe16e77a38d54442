"""Column expressions that derive the playoff stage a team reached from its win count."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtcast.schemas import PLAYOFFS

# Stages in bracket order, with the (min, max) playoff wins of a team that finishes in each.
STAGE_WIN_RANGES = {
    "First Round": (0, 3),
    "Second Round": (4, 7),
    "Conference Finals": (8, 11),
    "Finals": (12, 15),
    "Champion": (16, 20),
}
STAGES = tuple(STAGE_WIN_RANGES)
DEEP_STAGES = STAGES[STAGES.index("Conference Finals") :]
UNKNOWN_STAGE = "Unknown"


def playoff_stage(wins_col: str = "w") -> Column:
    """Map a playoff win count to its stage, or to null if the count is out of range."""
    wins = F.col(wins_col)
    return F.coalesce(
        *(
            F.when((wins > min_wins - 1) & (wins <= max_wins), stage)
            for stage, (min_wins, max_wins) in STAGE_WIN_RANGES.items()
        )
    ).alias("playoff_stage")


def stage_if_playoffs(wins_col: str = "w") -> Column:
    """Return the stage for playoff rows, and null for any other season type."""
    return F.when(F.col("season_type") == PLAYOFFS, playoff_stage(wins_col)).alias(
        "playoff_stage"
    )


def deep_playoff_run(stage: Column) -> Column:
    """Return 1 for the conference finals or better, and 0 otherwise, including unknown stages."""
    return F.when(stage.isin(*DEEP_STAGES), 1).otherwise(0).alias("deep_playoff_run")
