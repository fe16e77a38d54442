"""Collection stage: ingest statistics service responses and write the raw datasets."""

from collections.abc import Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtcast import schemas
from courtcast.execution import run_concurrently, repartition_small_scan
from courtcast.functions.literals import array_literal
from courtcast.functions.numeric import finite
from courtcast.operators.columns import create_literal_df, union_by_name
from courtcast.schemas import (
    PER_GAME,
    PLAYOFFS,
    REGULAR_SEASON,
    SEASONS,
    TEAM_STATISTICS,
    TOTALS,
)
from courtcast.sources import datasets, responses
from courtcast.sources.csv_files import write_csv
from courtcast.sources.extracts import ExtractStore, filter_by_request
from courtcast.sources.folders import Folder
from courtcast.sources.parquet import read_parquet, overwrite_partitions, write_parquet
from courtcast.sources.progress import ProgressTracker
from courtcast.sources.responses import REQUEST_KEY
from courtcast.sources.tables import SourceTables, filter_per_game
from courtcast.sources.workspace import Workspace

MAX_ATTEMPTS = 5
# A player response contains only the columns that precede `season` in its table schema.
PLAYER_RESPONSE_SCHEMAS = {
    "player_base": schemas.PLAYER_BASE_STATS,
    "player_advanced": schemas.PLAYER_ADVANCED_STATS,
    "game_logs": schemas.PLAYER_GAME_LOGS,
}

_PLAYOFF_PER_GAME_PARAMS = {"season_type": PLAYOFFS, "per_mode": PER_GAME}
_REGULAR_PER_GAME_PARAMS = {"season_type": REGULAR_SEASON, "per_mode": PER_GAME}
_RAW_DATASETS = {
    datasets.PLAYER_PER_GAME: ("player_base_stats", _PLAYOFF_PER_GAME_PARAMS),
    datasets.PLAYER_ADVANCED: ("player_advanced_stats", _PLAYOFF_PER_GAME_PARAMS),
    datasets.PLAYOFF_TEAMS: ("team_season_stats", _PLAYOFF_PER_GAME_PARAMS),
    datasets.REGULAR_TEAMS: ("team_season_stats", _REGULAR_PER_GAME_PARAMS),
    datasets.GAME_LOGS: ("player_game_logs", {"season_type": PLAYOFFS}),
}
_TABLE_BY_MEASURE = {"Base": "player_base_stats", "Advanced": "player_advanced_stats"}
_TABLE_BY_LEVEL = {"P": "player_game_logs", "T": "team_game_logs"}


def write_raw_datasets(
    tables: SourceTables, raw_dir: Folder, seasons: Sequence[str] | None = SEASONS
) -> dict[str, DataFrame]:
    """Write the five raw datasets as CSV and read them back. ``seasons=None`` means all seasons."""

    def write_dataset(dataset: str) -> DataFrame:
        table, request_params = _RAW_DATASETS[dataset]
        df = filter_by_request(tables.read(table), seasons, **request_params)
        return write_csv(
            repartition_small_scan(df), raw_dir / datasets.raw_file_name(dataset)
        )

    written_dfs = run_concurrently(
        tables.spark, (partial(write_dataset, dataset) for dataset in _RAW_DATASETS)
    )
    return dict(zip(_RAW_DATASETS, written_dfs))


def collect_raw_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[str] = SEASONS,
) -> DataFrame:
    """Extract the five raw datasets from the source tables and summarize each by season."""
    written_dfs = write_raw_datasets(
        SourceTables(spark, data_dir), Workspace(spark, output_dir).raw, seasons
    )
    combined_df = union_by_name(
        df.select(F.lit(dataset).alias("dataset"), "season", "team_id", "min")
        for dataset, df in written_dfs.items()
    )
    return combined_df.groupBy("dataset", "season").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("team_id").alias("n_teams"),
        F.sum(finite("min")).alias("total_min"),
    )


class SeasonCollection:
    """One run of a resumable load into a table partitioned by season.

    The run can be interrupted at any point. A season is complete only once it is checkpointed.
    Later runs skip checkpointed seasons and overwrite the partitions of the others.
    """

    def __init__(self, source_df: DataFrame, table: Folder, progress_dir: Folder):
        self.source = source_df
        self.table = table
        self.progress = ProgressTracker(progress_dir)

    def store(self, seasons: Sequence[str]) -> None:
        """Overwrite the partitions for the given seasons without checkpointing them."""
        overwrite_partitions(
            filter_by_request(self.source, seasons), self.table, ["season"]
        )

    def collect(self, seasons: Sequence[str], batch_size: int = 5) -> None:
        """Write and checkpoint pending seasons. An interruption loses at most one batch."""
        pending_seasons = [
            season for season in seasons if not self.progress.is_finished(season)
        ]
        for batch in batched(pending_seasons, batch_size):
            self.store(batch)
            for season in batch:
                self.progress.record(season)


def collect_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[str] = SEASONS,
    interrupted_season: str = "2020-21",
) -> DataFrame:
    """Collect playoff game logs in two runs, interrupting the first before a season's checkpoint.

    Returns each season's totals and the number of the run that completed it.
    """
    workspace = Workspace(spark, output_dir)
    game_logs_df = (
        SourceTables(spark, data_dir)
        .read("player_game_logs")
        .filter(F.col("season_type") == PLAYOFFS)
    )
    table_dir = workspace.tables / datasets.GAME_LOGS
    progress_dir = workspace.progress / datasets.GAME_LOGS

    interrupted_run = SeasonCollection(game_logs_df, table_dir, progress_dir)
    interrupted_run.collect(seasons[: seasons.index(interrupted_season)])
    if not interrupted_run.progress.is_finished(interrupted_season):
        interrupted_run.store([interrupted_season])
    SeasonCollection(game_logs_df, table_dir, progress_dir).collect(seasons)

    totals_df = (
        read_parquet(table_dir, game_logs_df.schema, ["season"])
        .groupBy("season")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("game_id").alias("n_games"),
            F.sum("pts").alias("total_pts"),
        )
    )
    checkpoints = ProgressTracker(progress_dir).finished_by_run.items()
    runs_df = create_literal_df(
        spark, "season string, finished_by_run int", checkpoints
    )
    return runs_df.join(totals_df, "season", "left").fillna(0)


def ingest_responses(
    responses_df: DataFrame,
    dataset: str,
    schema: StructType,
    workspace: Workspace,
    keep: Sequence[str],
    dedup_keys: Sequence[str] = (),
    quarantine: str = "stat_responses",
) -> DataFrame:
    """Parse responses into a typed table partitioned by season and quarantine rejected records.

    See ``responses.read_entries`` for the parsing arguments; ``keep`` must include ``season``.
    """
    entries_df, rejected_df = responses.read_entries(
        responses_df, schema, keep, dedup_keys
    )
    write_tasks = [
        partial(write_parquet, entries_df, workspace.tables / dataset, ["season"]),
        partial(workspace.quarantine.write, quarantine, rejected_df),
    ]
    return run_concurrently(workspace.spark, write_tasks)[0]


def ingest_player_datasets(
    responses_df: DataFrame, workspace: Workspace
) -> dict[str, DataFrame]:
    """Parse all valid player responses into the three typed raw datasets, without deduplicating.

    ``responses_df`` must contain the request key columns, ``fetched_at``, ``http_status``,
    ``payload`` and ``dataset`` ('player_base', 'player_advanced' or 'game_logs').
    """

    def ingest_dataset(dataset: str) -> DataFrame:
        table_schema = PLAYER_RESPONSE_SCHEMAS[dataset]
        return ingest_responses(
            responses_df.filter(F.col("dataset") == dataset),
            dataset,
            table_schema[: table_schema.names.index("season")],
            workspace,
            keep=[*REQUEST_KEY, "fetched_at"],
            quarantine=f"{dataset}_responses",
        )

    written_dfs = run_concurrently(
        workspace.spark,
        (partial(ingest_dataset, name) for name in PLAYER_RESPONSE_SCHEMAS),
    )
    return dict(zip(PLAYER_RESPONSE_SCHEMAS, written_dfs))


def ingest_stat_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the latest valid response per request into a typed team table partitioned by season.

    Failed responses and entries with the wrong number of fields are quarantined.
    """
    workspace = Workspace(spark, output_dir)
    responses_df = SourceTables(spark, data_dir).read("stat_responses")
    metadata_cols = ["response_id", *REQUEST_KEY]
    return ingest_responses(
        responses_df,
        "team_stats",
        TEAM_STATISTICS,
        workspace,
        metadata_cols,
        REQUEST_KEY,
    )


def collection_coverage(
    spark: SparkSession, data_dir: str, seasons: Sequence[str] = SEASONS
) -> DataFrame:
    """Report the outcome of each league's expected requests; all but 'complete' need a retry."""
    join_keys = ["league_id", "season", "season_type"]
    responses_df = SourceTables(spark, data_dir).read("stat_responses")
    expected_df = (
        responses_df.select("league_id")
        .distinct()
        .withColumn("season", F.explode(array_literal(seasons)))
        .withColumn("season_type", F.explode(F.lit([PLAYOFFS, REGULAR_SEASON])))
    )

    is_valid = F.col("reason").isNull()
    latest_entry_count = F.max_by(
        "n_entries", F.when(is_valid, F.struct("fetched_at", "response_id"))
    )
    retries_exhausted = (F.col("attempt") >= MAX_ATTEMPTS) & F.col(
        "http_status"
    ).isNull()
    outcome = (
        F.when(latest_entry_count > 0, "complete")
        .when(latest_entry_count == 0, "empty")
        .when(F.bool_or(retries_exhausted), "retries_exhausted")
        .otherwise("failed")
    )
    attempted_df = (
        responses.validate_responses(
            filter_by_request(filter_per_game(responses_df), seasons)
        )
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(is_valid).alias("n_good"),
            outcome.alias("outcome"),
        )
    )
    unattempted_defaults = {"n_attempts": 0, "n_good": 0, "outcome": "never_asked"}
    return expected_df.join(attempted_df, join_keys, "left").fillna(
        unattempted_defaults
    )


def load_player_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[str] = SEASONS[-3:],
    per_mode: str = TOTALS,
    season_type: str = PLAYOFFS,
    measure: str = "Advanced",
) -> DataFrame:
    """Store the player extracts by request parameters and load the requested subset."""
    tables = SourceTables(spark, data_dir)
    store = ExtractStore(Workspace(spark, output_dir).extracts)
    write_tasks = (
        partial(store.store_player_stats, tables.read(table), table_measure)
        for table_measure, table in _TABLE_BY_MEASURE.items()
    )
    run_concurrently(spark, write_tasks)
    return store.player_stats(seasons, per_mode, season_type, measure)


def load_team_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[str] = ("2011-12", *SEASONS[-2:]),
    per_mode: str = PER_GAME,
    season_type: str = REGULAR_SEASON,
) -> DataFrame:
    """Store the team extracts by request parameters and load the requested subset."""
    store = ExtractStore(Workspace(spark, output_dir).extracts)
    store.store_team_stats(SourceTables(spark, data_dir).read("team_season_stats"))
    return store.team_stats(seasons, per_mode, season_type)


def load_game_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[str] = SEASONS,
    level: str = "T",
    season_type: str = PLAYOFFS,
) -> DataFrame:
    """Store the player and team game logs by request parameters and load the requested subset."""
    tables = SourceTables(spark, data_dir)
    store = ExtractStore(Workspace(spark, output_dir).extracts)
    write_tasks = (
        partial(store.store_game_logs, tables.read(table), table_level)
        for table_level, table in _TABLE_BY_LEVEL.items()
    )
    run_concurrently(spark, write_tasks)
    return store.game_logs(seasons, level, season_type)


def export_game_logs_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all player game logs as standard CSV and read them back."""
    game_logs_df = repartition_small_scan(
        SourceTables(spark, data_dir).read("player_game_logs")
    )
    return write_csv(
        game_logs_df,
        Workspace(spark, output_dir).root / "exports" / "player_game_logs.csv",
    )
