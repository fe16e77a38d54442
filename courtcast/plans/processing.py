"""Process raw CSV files into clean, typed tables."""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from courtcast import schemas
from courtcast.execution import run_concurrently
from courtcast.functions.text import RANK_SUFFIX
from courtcast.operators.columns import (
    create_literal_df,
    drop_rank_columns,
    union_by_name,
)
from courtcast.operators.merge import merge_prefer_left
from courtcast.schemas import PLAYER_SEASON_KEY, PLAYOFFS
from courtcast.sources import datasets
from courtcast.sources.folders import Folder, create_scratch_folder
from courtcast.sources.parquet import store_for_reuse, write_parquet
from courtcast.sources.raw_files import (
    REJECT_COLUMNS,
    validate_records,
    read_blocks,
    count_block_records,
    find_rejects,
    split_into_blocks,
    parse_valid_records,
    with_headers,
)
from courtcast.sources.tables import SourceTables, filter_per_game
from courtcast.sources.workspace import Layer, Workspace

PLAYER_STATS = "player_stats"
REJECTS_TABLE = "raw_files"
MAX_DATASETS = 10_000

_TEAM_FILE_SCHEMA = schemas.select_fields(
    schemas.TEAM_SEASON_STATS, [*schemas.TEAM_STATISTICS.names, "season"]
)
GAME_LOG_FILE_SCHEMA = schemas.PLAYER_GAME_LOGS[
    : schemas.PLAYER_GAME_LOGS.names.index("season") + 1
]


def to_table_name(dataset: str) -> str:
    """Percent-encode a dataset name into a path-safe, non-hidden folder name."""
    escaped = re.sub(
        r"\A[._]", lambda match: f"%{ord(match[0]):X}", quote(dataset, safe="")
    )
    return escaped or "%00"


def write_processed(
    cleaned_dfs: Mapping[str, DataFrame],
    processed_layer: Layer,
    invalid_datasets: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Write the cleaned datasets, plus the merged player table if both its inputs are present.

    Tables from earlier runs are withdrawn for ``invalid_datasets``, as is a previously merged
    player table that new player data has made stale.
    """
    writes = (
        partial(processed_layer.write, to_table_name(name), df)
        for name, df in cleaned_dfs.items()
    )
    written_dfs = dict(
        zip(cleaned_dfs, run_concurrently(processed_layer.folder.spark, writes))
    )
    for name in invalid_datasets:
        processed_layer.withdraw(to_table_name(name))
    player_datasets = [datasets.PLAYER_PER_GAME, datasets.PLAYER_ADVANCED]
    player_dfs = [written_dfs.get(name) for name in player_datasets]
    if all(
        df is not None and set(PLAYER_SEASON_KEY) <= set(df.columns)
        for df in player_dfs
    ):
        merged_df = merge_prefer_left(*player_dfs, PLAYER_SEASON_KEY)
        written_dfs[PLAYER_STATS] = processed_layer.write(PLAYER_STATS, merged_df)
    elif PLAYER_STATS not in written_dfs and not {
        *written_dfs,
        *invalid_datasets,
    }.isdisjoint(player_datasets):
        processed_layer.withdraw(PLAYER_STATS)
    return written_dfs


def _collect_dataset_columns(blocks: DataFrame) -> list[Row]:
    """Collect each ``dataset`` with its non-rank ``columns``, ordered by average header position.

    Each dataset is written as a separate table, so these names must be collected to the driver.
    """
    non_rank_names = F.filter("names", lambda name: ~name.endswith(RANK_SUFFIX))
    exploded_names = F.posexplode_outer(
        F.when(F.col("file_fault").isNull(), non_rank_names)
    ).alias("position", "name")
    ordered_names = F.sort_array(F.collect_list(F.struct("position", "name")))["name"]
    rows = (
        blocks.filter(F.col("first_line_no") == 1)
        .select("dataset", exploded_names)
        .groupBy("dataset", "name")
        .agg(F.avg("position").alias("position"))
        .groupBy("dataset")
        .agg(F.array_compact(ordered_names).alias("columns"))
        .take(MAX_DATASETS + 1)
    )
    if len(rows) > MAX_DATASETS:
        raise ValueError(
            f"Over {MAX_DATASETS} datasets: the pieces of one must share a file name."
        )
    return rows


def _build_dataset_schema(dataset: str, columns: Sequence[str]) -> StructType:
    """Build a schema from the declared types, keeping unknown columns as strings to avoid data loss."""
    declared_types = {
        field.name: field.dataType
        for field in datasets.DATASET_SCHEMAS.get(dataset, ())
    }
    return StructType(
        [StructField(name, declared_types.get(name, StringType())) for name in columns]
    )


def _build_catalog(
    blocks: DataFrame, rejected_df: DataFrame, dataset_columns: Sequence[Row]
) -> DataFrame:
    is_first_block = F.col("first_line_no") == 1
    column_rows = (
        (dataset, ",".join(sorted(columns))) for dataset, columns in dataset_columns
    )
    metadata_dfs = [
        blocks.select("dataset", "first_line_no", "file_fault", "n_records"),
        rejected_df.select(
            datasets.extract_dataset_name(F.col("file_name")).alias("dataset"),
            "line_no",
        ),
        create_literal_df(
            blocks.sparkSession, "dataset string, column_names string", column_rows
        ),
    ]
    return (
        union_by_name(metadata_dfs)
        .groupBy("dataset")
        .agg(
            F.count_if(is_first_block).alias("n_files"),
            F.count("file_fault").alias("n_rejected_files"),
            (F.zeroifnull(F.sum("n_records")) - F.count("line_no")).alias("n_rows"),
            F.count("line_no").alias("n_quarantined"),
            F.max("column_names").alias("column_names"),
        )
    )


def process_blocks(
    blocks: DataFrame, workspace: Workspace, always: Sequence[str] = ()
) -> DataFrame:
    """Clean and write every ``dataset`` in the given file blocks, and return the dataset catalog.

    The datasets in ``always`` are written even if they have no valid files.
    """
    # Partition the blocks by dataset hash so that each dataset's write reads only its partition.
    blocks = write_parquet(
        blocks.withColumns(
            {"n_records": count_block_records(), "shelf": F.xxhash64("dataset")}
        ),
        create_scratch_folder(workspace.spark, "blocks"),
        ["shelf"],
        rebalance=False,
    )
    dataset_columns, rejected_df = run_concurrently(
        workspace.spark,
        [
            partial(_collect_dataset_columns, blocks),
            lambda: workspace.quarantine.write(REJECTS_TABLE, find_rejects(blocks)),
        ],
    )

    def parse_dataset(dataset: str) -> DataFrame:
        in_dataset = (F.col("shelf") == F.xxhash64(F.lit(dataset))) & (
            F.col("dataset") == dataset
        )
        return parse_valid_records(
            blocks.filter(in_dataset),
            _build_dataset_schema(dataset, columns_by_dataset[dataset]),
        )

    columns_by_dataset = dict.fromkeys(always, ["season"]) | {
        name: columns for name, columns in dataset_columns if columns
    }
    invalid_datasets = [
        name for name, _ in dataset_columns if name not in columns_by_dataset
    ]
    cleaned_dfs = run_concurrently(
        workspace.spark, (partial(parse_dataset, name) for name in columns_by_dataset)
    )
    write_processed(
        dict(zip(columns_by_dataset, cleaned_dfs)),
        workspace.processed,
        invalid_datasets,
    )
    return _build_catalog(blocks, rejected_df, dataset_columns)


def process_team_files(tables: SourceTables, workspace: Workspace) -> None:
    """Process only the two team datasets, which are all that features and forecasts need."""
    team_datasets = (datasets.PLAYOFF_TEAMS, datasets.REGULAR_TEAMS)
    files = datasets.filter_dataset_files(tables.read("raw_files"), *team_datasets)
    process_blocks(split_into_blocks(files), workspace, always=team_datasets)


def process_raw_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write every CSV dataset in the raw folder, and merge the two player datasets.

    Returns the catalog: each dataset's file counts, valid and quarantined row counts, and columns.
    """
    files = datasets.filter_csv_files(SourceTables(spark, data_dir).read("raw_files"))
    return process_blocks(split_into_blocks(files), Workspace(spark, output_dir))


def clean_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw header field with its normalized name and whether it is dropped or collides."""
    clean_name = F.get("names", F.col("position"))
    return (
        with_headers(
            datasets.filter_csv_files(SourceTables(spark, data_dir).read("raw_files"))
        )
        .select(
            "file_id",
            "names",
            F.posexplode_outer("raw_names").alias("position", "raw_name"),
        )
        .filter(F.col("position").isNotNull())
        .select(
            "file_id",
            (F.col("position") + 1).alias("column_no"),
            "raw_name",
            clean_name.alias("clean_name"),
            clean_name.endswith(RANK_SUFFIX).alias("is_dropped"),
            (F.size("names") - F.size(F.array_remove("names", clean_name)) > 1).alias(
                "collides"
            ),
        )
    )


def _validate_and_quarantine(
    blocks: DataFrame, schema: StructType, keep: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Run ``validate_records`` in a single pass, quarantine the rejects and return all records."""
    metadata_columns = sorted({*keep, *REJECT_COLUMNS} - {"reason"})
    validated_df = store_for_reuse(validate_records(blocks, schema, metadata_columns))
    workspace.quarantine.write(
        REJECTS_TABLE, validated_df.dropna(subset="reason").select(*REJECT_COLUMNS)
    )
    return validated_df


def _scan_valid_records(
    files: DataFrame, schema: StructType, keep: Sequence[str], workspace: Workspace
) -> DataFrame:
    validated_df = _validate_and_quarantine(
        split_into_blocks(files), schema, keep, workspace
    )
    return validated_df.filter(F.col("reason").isNull()).select(*keep, *schema.names)


def process_game_log_files(folder: Folder, workspace: Workspace) -> DataFrame:
    """Process game log CSV files of any size from disk without failing on malformed records.

    Valid records are written to the processed game logs, with short ones padded with nulls.
    Malformed records are quarantined. Returns every record with its ``outcome``: 'ok', 'padded',
    'overlong' or 'bad_quotes'. Data columns are null for the last two.
    """
    validated_df = _validate_and_quarantine(
        read_blocks(folder), GAME_LOG_FILE_SCHEMA, ["is_short"], workspace
    )
    reason = F.col("reason")
    valid_df = validated_df.filter(reason.isNull()).select(*GAME_LOG_FILE_SCHEMA.names)
    workspace.processed.write(datasets.GAME_LOGS, valid_df)
    outcome = (
        F.when(reason == "badly_quoted_record", "bad_quotes")
        .when(reason == "overlong_record", "overlong")
        .when(F.col("is_short"), "padded")
        .otherwise("ok")
    )
    return validated_df.dropna(subset="line_no").select(
        outcome.alias("outcome"), *GAME_LOG_FILE_SCHEMA.names
    )


def scan_team_stats_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all raw team files into one typed table, quarantining malformed files and records."""
    raw_files = SourceTables(spark, data_dir).read("raw_files")
    files = datasets.filter_dataset_files(
        raw_files, datasets.PLAYOFF_TEAMS, datasets.REGULAR_TEAMS
    )
    return _scan_valid_records(
        files, _TEAM_FILE_SCHEMA, ["file_id", "dataset"], Workspace(spark, output_dir)
    )


def scan_game_log_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all raw game log files into one typed table, with source file id and line number."""
    files = datasets.filter_dataset_files(
        SourceTables(spark, data_dir).read("raw_files"), datasets.GAME_LOGS
    )
    return _scan_valid_records(
        files,
        GAME_LOG_FILE_SCHEMA,
        ["file_id", "line_no"],
        Workspace(spark, output_dir),
    )


def merge_player_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each player's per-game and advanced playoff statistics and write the result."""
    tables = SourceTables(spark, data_dir)
    base, advanced = (
        drop_rank_columns(filter_per_game(tables.read(name), PLAYOFFS))
        for name in ("player_base_stats", "player_advanced_stats")
    )
    merged_df = merge_prefer_left(base, advanced, PLAYER_SEASON_KEY)
    return Workspace(spark, output_dir).processed.write(PLAYER_STATS, merged_df)
