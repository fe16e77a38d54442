"""Names, file names and schemas of the datasets in the raw folder."""

from collections import defaultdict
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast import schemas
from courtcast.execution import run_concurrently
from courtcast.operators.columns import union_by_name
from courtcast.sources.csv_files import read_clean_csv
from courtcast.sources.folders import Folder

# The five raw datasets. Each is delivered as '<dataset>_2015_2025.csv'.
PLAYER_PER_GAME = "player_per_game_playoffs"
PLAYER_ADVANCED = "player_advanced_playoffs"
PLAYOFF_TEAMS = "playoff_team_stats"
REGULAR_TEAMS = "regular_team_stats"
GAME_LOGS = "game_logs"
YEARS_SUFFIX = "_2015_2025"
EXTENSION = ".csv"

DATASET_SCHEMAS = {
    PLAYER_PER_GAME: schemas.PLAYER_BASE_STATS,
    PLAYER_ADVANCED: schemas.PLAYER_ADVANCED_STATS,
    PLAYOFF_TEAMS: schemas.TEAM_SEASON_STATS,
    REGULAR_TEAMS: schemas.TEAM_SEASON_STATS,
    GAME_LOGS: schemas.PLAYER_GAME_LOGS,
}


def raw_file_name(dataset: str, suffix: str = YEARS_SUFFIX) -> str:
    """Return the expected raw file name for a dataset."""
    return f"{dataset}{suffix}{EXTENSION}"


def extract_dataset_name(file_name: Column, suffix: str = YEARS_SUFFIX) -> Column:
    """Derive the dataset name by removing the extension and year suffix from a CSV file name."""
    stem = F.left(file_name, F.length(file_name) - len(EXTENSION))
    return F.replace(stem, F.lit(suffix))


def filter_csv_files(files: DataFrame, suffix: str = YEARS_SUFFIX) -> DataFrame:
    """Filter to the top-level CSV files of the raw folder and add a ``dataset`` column."""
    file_name = F.col("file_name")
    top_level_files = files.filter(
        file_name.endswith(EXTENSION) & ~file_name.contains("/")
    )
    return top_level_files.withColumn(
        "dataset", extract_dataset_name(file_name, suffix)
    )


def filter_dataset_files(files: DataFrame, *datasets: str) -> DataFrame:
    """Filter to files whose name exactly matches the raw file name of one of ``datasets``."""
    return filter_csv_files(
        files.filter(F.col("file_name").isin(*map(raw_file_name, datasets)))
    )


def read_csv_catalog(
    folder: Folder, suffix: str = YEARS_SUFFIX, line_breaks: bool = True
) -> dict[str, DataFrame]:
    """Read each ``*.csv`` file or folder in ``folder`` with ``read_clean_csv``, keyed by dataset."""
    if not folder.exists():
        raise FileNotFoundError(f"No raw folder at {folder.path}")
    dataset_paths = defaultdict(list)
    for (name,) in folder.find(f"[^._]*{EXTENSION}"):
        dataset_paths[name.removesuffix(EXTENSION).replace(suffix, "")].append(
            folder / name
        )

    def read_dataset(dataset: str) -> DataFrame:
        schema = DATASET_SCHEMAS.get(dataset)
        return union_by_name(
            read_clean_csv(path, schema, line_breaks) for path in dataset_paths[dataset]
        )

    return dict(
        zip(
            dataset_paths,
            run_concurrently(
                folder.spark, (partial(read_dataset, name) for name in dataset_paths)
            ),
        )
    )
