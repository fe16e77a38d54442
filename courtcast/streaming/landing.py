"""Streaming ingestion jobs that append incoming records to a table exactly once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from courtcast.execution import run_concurrently
from courtcast.operators.features import (
    FEATURE_INPUTS,
    REGULAR_FEATURES,
    build_regular_features,
)
from courtcast.schemas import (
    PLAYER_GAME_KEY,
    PLAYER_GAME_LOGS,
    RAW_FILES,
    TEAM_IDENTIFIERS,
    select_fields,
)
from courtcast.sources import datasets
from courtcast.sources.batch_tables import (
    NUM_BUCKETS,
    BatchTable,
    HashBuckets,
    KeyedTable,
)
from courtcast.sources.folders import Folder
from courtcast.sources.raw_files import (
    REJECTS_SCHEMA,
    find_rejects,
    split_into_blocks,
    parse_valid_records,
)
from courtcast.sources.tables import SourceTables
from courtcast.sources.workspace import Workspace
from courtcast.streaming.replay import DEFAULT_DELIVERIES, replay_tables


def landed_game_logs_table(folder: Folder) -> BatchTable:
    """Return the table of deduplicated player game logs, partitioned by batch and season."""
    return BatchTable(folder, PLAYER_GAME_LOGS, ["season"], rebalance=False)


def landed_lines_writer(
    lines: DataFrame, table: BatchTable, buckets: int = NUM_BUCKETS
) -> DataStreamWriter:
    """Build a writer that appends each fetched record once, however late its duplicates arrive.

    Ingested keys are tracked in a separate index, hashed into ``buckets`` by fetch date.
    Duplicates share that date, so a batch looks up only its own dates and never scans the table.
    """
    index_schema = select_fields(
        PLAYER_GAME_LOGS, [*PLAYER_GAME_KEY, "fetched_at"]
    ).add("fetch_day", "date")
    index = KeyedTable(
        table.folder / "index",
        index_schema,
        index_schema.names,
        HashBuckets("fetch_day", buckets),
    )
    fetch_day = {"fetch_day": F.col("fetched_at").cast("date")}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = index.unseen(
            batch_df.withColumns(fetch_day), batch_id, together="game_id"
        )
        written_df = table.write(new_df, batch_id)
        index.upsert(written_df.withColumns(fetch_day), batch_id)

    return lines.writeStream.foreachBatch(process_batch)


def stream_land_game_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Ingest and deduplicate player game logs; return totals by league, season and season type."""
    workspace = Workspace(spark, output_dir)
    table = landed_game_logs_table(workspace.tables / "landed_lines")
    game_logs = SourceTables(spark, data_dir).read("player_game_logs")
    build_writer = partial(landed_lines_writer, table=table, buckets=buckets)
    replay_tables(
        [game_logs], build_writer, workspace.streams / "landed_lines", deliveries
    )
    return (
        table.read()
        .groupBy("league_id", "season", "season_type")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("game_id").alias("n_games"),
            F.zeroifnull(F.sum("pts")).alias("total_pts"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def file_features_table(folder: Folder) -> BatchTable:
    """Return the regular-season feature table, which includes each row's source file ID."""
    return BatchTable(folder, StructType([RAW_FILES["file_id"], *REGULAR_FEATURES]))


def file_features_writer(
    files: DataFrame, table: BatchTable, quarantine: BatchTable
) -> DataStreamWriter:
    """Build a writer that appends features from regular-season files and quarantines rejects."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        blocks = split_into_blocks(batch_df)
        records = parse_valid_records(blocks, FEATURE_INPUTS, ["file_id"])
        features = build_regular_features(records, ["file_id", *TEAM_IDENTIFIERS])
        writes = [
            partial(table.write, features, batch_id),
            partial(quarantine.write, find_rejects(blocks), batch_id),
        ]
        run_concurrently(batch_df.sparkSession, writes)

    return datasets.filter_dataset_files(
        files, datasets.REGULAR_TEAMS
    ).writeStream.foreachBatch(process_batch)


def stream_raw_files_to_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Incrementally compute features from regular-season files, reading each file only once."""
    workspace = Workspace(spark, output_dir)
    table = file_features_table(workspace.tables / "file_features")
    quarantine = BatchTable(
        workspace.quarantine.folder / "streamed_files", REJECTS_SCHEMA
    )
    build_writer = partial(file_features_writer, table=table, quarantine=quarantine)
    files = SourceTables(spark, data_dir).read("raw_files")
    replay_tables(
        [files], build_writer, workspace.streams / "file_features", deliveries
    )
    return table.read().drop(BatchTable.BATCH)
