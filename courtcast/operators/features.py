"""Build the modeling datasets from season statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from courtcast.functions.metrics import METRIC_INPUTS, METRICS, efficiency_metrics
from courtcast.functions.stages import playoff_stage
from courtcast.operators.columns import with_pushdown_barrier
from courtcast.schemas import TEAM_IDENTIFIERS, TEAM_SEASON_STATS, select_fields

FEATURE_INPUTS = select_fields(
    TEAM_SEASON_STATS, [*TEAM_IDENTIFIERS, "w", *METRIC_INPUTS]
)

_IDENTIFIER_FIELDS = select_fields(TEAM_SEASON_STATS, TEAM_IDENTIFIERS).fields
_METRIC_FIELDS = [StructField(name, DoubleType()) for name in METRICS]
_STAGE_FIELD = StructField("playoff_stage", StringType())
PLAYOFF_FEATURES = StructType([*_IDENTIFIER_FIELDS, _STAGE_FIELD, *_METRIC_FIELDS])
REGULAR_FEATURES = StructType([*_IDENTIFIER_FIELDS, *_METRIC_FIELDS])


def with_metrics(box_scores: DataFrame) -> DataFrame:
    """Add the nine efficiency metrics to a DataFrame with box score columns."""
    return with_pushdown_barrier(box_scores, *efficiency_metrics())


def build_playoff_features(
    team_stats: DataFrame, id_cols: Sequence[str] = TEAM_IDENTIFIERS
) -> DataFrame:
    """Return ``id_cols``, the stage reached and the nine metrics for each playoff row."""
    return with_metrics(team_stats).select(*id_cols, playoff_stage(), *METRICS)


def build_regular_features(
    team_stats: DataFrame, id_cols: Sequence[str] = TEAM_IDENTIFIERS
) -> DataFrame:
    """Return ``id_cols`` and the nine metrics for each row."""
    return with_metrics(team_stats).select(*id_cols, *METRICS)
