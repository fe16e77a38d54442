"""Map arrays of cells to typed columns when the header order varies by source."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from courtcast.functions.literals import array_literal
from courtcast.functions.text import parse_value

CellReader = Callable[[Column, DataType], Column]

_POSITIONS_COLUMN = "_positions"


def make_text_cell_reader(fields_col: str) -> CellReader:
    """Return a reader that parses the value at a position in the string array ``fields_col``."""
    return lambda position, data_type: parse_value(
        F.get(fields_col, position), data_type
    )


def resolve_column_positions(
    sources_df: DataFrame, headers_col: str, schema: StructType
) -> DataFrame:
    """Find the first position of each ``schema`` column in ``headers_col``, once per source."""
    column_names = array_literal(schema.names)
    positions = F.transform(
        column_names, lambda name: F.array_position(headers_col, name) - 1
    )
    return sources_df.withColumn(_POSITIONS_COLUMN, positions.cast("array<int>"))


def select_typed_columns(
    df: DataFrame,
    schema: StructType,
    read_cell: CellReader,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Select ``passthrough_cols``, then each ``schema`` column as ``read_cell(index, data_type)``.

    Columns of the same type are read in a single ``transform``, because one expression per column
    would generate a method too large for the JVM to compile.
    """
    indexes_by_type = defaultdict(list)
    for index, field in enumerate(schema):
        indexes_by_type[field.dataType].append(index)

    def read_values(data_type: DataType) -> Column:
        indexes = array_literal(indexes_by_type[data_type], "int")
        return F.transform(indexes, lambda index: read_cell(index, data_type))

    array_cols = {
        data_type: f"_values_{i}" for i, data_type in enumerate(indexes_by_type)
    }
    columns = (
        F.get(
            array_cols[field.dataType], indexes_by_type[field.dataType].index(index)
        ).alias(field.name)
        for index, field in enumerate(schema)
    )
    typed_df = df.select(
        *passthrough_cols,
        *(read_values(dtype).alias(name) for dtype, name in array_cols.items()),
    )
    return typed_df.select(*passthrough_cols, *columns)


def bind_columns(
    df: DataFrame,
    schema: StructType,
    read_cell: CellReader,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Select typed columns at the positions from ``resolve_column_positions`` (-1 if missing)."""
    return select_typed_columns(
        df,
        schema,
        lambda index, data_type: read_cell(F.get(_POSITIONS_COLUMN, index), data_type),
        passthrough_cols,
    )
