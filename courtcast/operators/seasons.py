"""Season filters and splits. Seasons are strings such as '2024-25', ordered by code point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.stages import UNKNOWN_STAGE

AUXILIARY_SUFFIX = "-reg"


def get_max_season(df: DataFrame) -> str | None:
    """Return the latest season, or None if there are no rows."""
    return df.agg(F.max("season")).first()[0]


def get_distinct_seasons(df: DataFrame) -> list[str]:
    """Return the distinct seasons in ascending order."""
    return df.agg(F.sort_array(F.collect_set("season"))).first()[0]


def get_target_season(df: DataFrame) -> str | None:
    """Return the season to forecast: the latest one not marked as auxiliary."""
    return get_max_season(df.filter(~F.col("season").contains(AUXILIARY_SUFFIX)))


def in_season(season: str | None) -> Column:
    """Return a predicate for rows in ``season``. It is never null, so it is safe to negate."""
    return F.col("season").eqNullSafe(season)


def filter_latest_season(df: DataFrame) -> DataFrame:
    """Return the rows of the latest season."""
    return df.filter(F.col("season") == get_max_season(df))


def holdout_split(df: DataFrame, season: str | None) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (rows outside ``season``) and a test set (rows in it)."""
    return df.filter(~in_season(season)), df.filter(in_season(season))


def mark_auxiliary_rows(regular_df: DataFrame) -> DataFrame:
    """Mark regular-season rows as negative training examples that are never forecast."""
    return regular_df.withColumns(
        {
            "playoff_stage": F.lit(UNKNOWN_STAGE),
            "season": F.concat("season", F.lit(AUXILIARY_SUFFIX)),
        }
    )


def is_auxiliary() -> Column:
    """Return a predicate for rows produced by ``mark_auxiliary_rows``."""
    return F.col("playoff_stage") == UNKNOWN_STAGE


def append_latest_regular(playoffs_df: DataFrame, regular_df: DataFrame) -> DataFrame:
    """Append the latest regular season to the playoff rows, marked as auxiliary."""
    return playoffs_df.unionByName(
        mark_auxiliary_rows(filter_latest_season(regular_df))
    )
