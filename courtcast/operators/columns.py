"""Operators that rename, select, align and reshape columns."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructType

from courtcast.functions.literals import array_literal
from courtcast.functions.numeric import is_finite, nan_to_null
from courtcast.functions.text import RANK_SUFFIX
from courtcast.schemas import TEAM_IDENTIFIERS


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def clean_names(headers: Sequence[str]) -> list[str]:
    """Lowercase and strip headers, and replace spaces with underscores. Raise on collisions."""
    names = [header.lower().strip().replace(" ", "_") for header in headers]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Column names collide once cleaned: {duplicates}")
    return names


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column using ``clean_names``."""
    return df.toDF(*clean_names(df.columns))


def drop_rank_columns(df: DataFrame) -> DataFrame:
    """Drop the source service's rank columns, which are redundant with the statistics."""
    return df.drop(*(name for name in df.columns if name.endswith(RANK_SUFFIX)))


def prefix_columns(
    df: DataFrame, prefix: str = "reg_", exclude: Sequence[str] = TEAM_IDENTIFIERS
) -> DataFrame:
    """Add ``prefix`` to every column name except those in ``exclude``."""
    return df.toDF(*(name if name in exclude else prefix + name for name in df.columns))


def columns_of_type(df: DataFrame, data_type: type | tuple[type, ...]) -> list[str]:
    """Return the names of the columns whose type is an instance of ``data_type``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns, including identifiers."""
    return columns_of_type(df, NumericType)


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = columns_of_type(df, (DoubleType, FloatType))
    return df.withColumns({name: nan_to_null(named(name)) for name in float_columns})


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of ``columns`` (default: all)."""
    float_columns = columns_of_type(df, (DoubleType, FloatType))
    conditions = (
        is_finite(named(name)) if name in float_columns else named(name).isNotNull()
        for name in columns or df.columns
    )
    return df.filter(reduce(and_, conditions))


def with_pushdown_barrier(df: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive aliased columns so that predicate pushdown cannot evaluate them twice.

    Spark pushes a filter below a projection by inlining the projected expressions into it. It
    cannot do that with the output of a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, filling those missing from ``df`` with null."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (named(field.name) if field.name in existing_columns else F.lit(None))
            .cast(field.dataType.simpleString())
            .alias(field.name)
            for field in schema
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as report labels, without Python tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = (dict(zip(schema.names, row, strict=True)) for row in rows)
    records_array = array_literal(records, schema.simpleString())
    return spark.range(1, numPartitions=1).select(F.inline(records_array))


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so per-column summaries list every column even for empty input."""
    return union_by_name([df, df.sparkSession.range(1, numPartitions=1).select()])


def with_global_aggregates(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add table-wide aggregates to every row using a scalar subquery."""
    aggregates_df = df.agg(
        F.struct(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return df.withColumn("_overall", aggregates_df.scalar()).select(
        *df.columns, "_overall.*"
    )
