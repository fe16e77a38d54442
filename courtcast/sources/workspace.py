"""Output layers for the jobs, organized as folders under one root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtcast.operators.columns import conform_to_schema
from courtcast.sources.csv_files import read_clean_csv, write_csv
from courtcast.sources.folders import Folder, create_scratch_folder
from courtcast.sources.parquet import read_parquet, write_parquet


@dataclass(frozen=True)
class Layer:
    """A folder of named tables, either all Parquet or all CSV."""

    folder: Folder
    as_csv: bool = False

    def location(self, name: str) -> Folder:
        return self.folder / (f"{name}.csv" if self.as_csv else name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with ``df``, and read it back."""
        return (write_csv if self.as_csv else write_parquet)(df, self.location(name))

    def withdraw(self, name: str) -> None:
        """Archive the named table, if it exists, so that readers do not pick up stale data."""
        if self.location(name).exists():
            self.location(name).set_aside()

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the ``schema`` columns by name, filling missing columns with null."""
        if self.as_csv:
            return conform_to_schema(
                read_clean_csv(self.location(name), schema), schema
            )
        return read_parquet(self.location(name), schema)


class Workspace:
    """Output locations for one pipeline run.

    ``as_csv`` makes the processed and feature layers use CSV as well, for tools that only read CSV.
    Without ``output_dir``, the root is a new folder under the shared checkpoint directory.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None = None, as_csv: bool = False
    ):
        self.spark = spark
        self.root = (
            Folder(spark, str(output_dir))
            if output_dir
            else create_scratch_folder(spark, "run")
        )
        self.extracts = self.root / "extracts"
        self.raw = self.root / "raw"
        self.processed = Layer(self.root / "processed", as_csv)
        self.features = Layer(self.root / "features", as_csv)
        self.quarantine = Layer(self.root / "quarantine")
        self.scores = Layer(self.root / "results")
        self.reports = Layer(self.root / "results", as_csv=True)
        self.models = self.root / "models"
        self.tables = self.root / "tables"
        self.streams = self.root / "streams"
        self.progress = self.root / "progress"
