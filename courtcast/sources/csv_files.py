"""Read and write CSV files with headers, for interchange with other tools."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from courtcast.functions.text import (
    BYTE_ORDER_MARK,
    count_csv_fields,
    is_number,
    parse_value,
)
from courtcast.operators.binding import make_text_cell_reader, select_typed_columns
from courtcast.operators.columns import (
    with_pushdown_barrier,
    drop_rank_columns,
    named,
    normalize_column_names,
)
from courtcast.sources.folders import Folder
from courtcast.sources.raw_files import validate_records, read_blocks

# Use RFC 4180 quoting and preserve whitespace. Spark's defaults trim and escape with backslashes.
_DIALECT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    **_DIALECT_OPTIONS,
    "lineSep": "\n",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Cap the file size, because multiline CSV files are not splittable.
    "maxRecordsPerFile": 1_000_000,
}
_READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_CORRUPT_RECORD_COLUMN = "_irregular_record"


def read_csv(source: Folder, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``. Fails if a header or a value does not match ``schema``."""
    return (
        source.spark.read.schema(schema)
        .options(**_READ_OPTIONS, lineSep="\n")
        .csv(source.path)
    )


def write_csv(rows: DataFrame, target: Folder) -> DataFrame:
    """Overwrite ``target`` with ``rows`` as a folder of CSV files, and read them back.

    The files preserve row order. All values round-trip except empty strings, which become null.
    """
    target.replace(rows.write.options(**_WRITE_OPTIONS).csv)
    return read_csv(target, rows.schema)


def _infer_types(raw_df: DataFrame, column_names: list[str]) -> dict[str, DataType]:
    """Infer the narrowest type (long, double or string) that fits all values of each column."""
    if not column_names:
        return {}
    max_type_ranks = []
    for name in column_names:
        value = parse_value(named(name), StringType())
        type_rank = (
            F.when(value.try_cast("bigint").isNotNull(), 0)
            .when(is_number(value), 1)
            .when(value.isNotNull(), 2)
        )
        max_type_ranks.append(F.coalesce(F.max(type_rank), F.lit(2)))
    types = (LongType(), DoubleType(), StringType())
    return {
        name: types[rank]
        for name, rank in zip(column_names, raw_df.agg(*max_type_ranks).first())
    }


def _build_string_schema(column_names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def _assert_valid_records(
    rows: DataFrame, is_valid: Column, record: Column, source: Folder
) -> DataFrame:
    error_message = F.concat(
        F.lit(f"Overlong or badly quoted record in {source.path}: "), record
    )
    return rows.filter(F.assert_true(is_valid, error_message).isNull())


def _read_multiline_csv(source: Folder) -> DataFrame:
    """Read all fields as strings, with one task per file so that quoted fields may span lines."""
    reader = source.spark.read.options(**_READ_OPTIONS)
    header = reader.csv(source.path, header=False, mode="PERMISSIVE").first()
    if header is None:
        raise ValueError(f"No CSV header in {source.path}")
    schema = _build_string_schema(
        [*(name or "" for name in header), _CORRUPT_RECORD_COLUMN]
    )
    records = reader.csv(
        source.path,
        schema,
        header=True,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        unescapedQuoteHandling="RAISE_ERROR",
    )
    # Spark pads or truncates records with the wrong field count, and only flags them as corrupt
    # if it reads all columns, so prevent column pruning.
    fields = F.array(*map(named, schema.names))
    unpruned_df = records.select(F.explode(F.array(fields)).alias("fields"))
    corrupt_record = F.get("fields", len(header))
    fits_header = count_csv_fields(F.btrim(corrupt_record, F.lit("\r\n"))) <= len(
        header
    )
    valid_df = _assert_valid_records(
        unpruned_df, corrupt_record.isNull() | fits_header, corrupt_record, source
    )
    names_without_bom = (
        name.removeprefix(BYTE_ORDER_MARK) for name in schema.names[:-1]
    )
    columns = (
        F.get("fields", index).alias(name)
        for index, name in enumerate(names_without_bom)
    )
    return normalize_column_names(valid_df.select(*columns))


def _read_single_line_csv(source: Folder) -> DataFrame:
    """Read all fields as strings. Files are split across tasks, so records must not span lines."""
    blocks = read_blocks(source)
    headers = blocks.select("names", "file_fault").distinct().take(2)
    if len(headers) != 1 or headers[0].file_fault:
        raise ValueError(
            f"Expected one usable CSV header in {source.path}, but found {headers}"
        )
    records = validate_records(
        blocks, _build_string_schema(headers[0].names), ["record"]
    )
    positional_df = records.toDF(
        "record", "reason", *map(str, range(len(headers[0].names)))
    )
    valid_df = _assert_valid_records(
        positional_df, F.col("reason").isNull(), F.col("record"), source
    )
    return valid_df.drop("record", "reason").toDF(*headers[0].names)


def read_clean_csv(
    source: Folder, declared_schema: StructType | None = None, line_breaks: bool = True
) -> DataFrame:
    """Read an arbitrary CSV file, or a folder of CSV files that share a header.

    Column names are normalized and rank columns dropped. Columns in ``declared_schema`` use their
    declared type, which keeps seasons and padded IDs as strings; other types are inferred. Short
    records are padded with nulls, and overlong or badly quoted records fail the read.

    ``line_breaks`` allows line breaks in quoted fields, at the cost of one task per file. Otherwise
    files are read in splits, and a multiline field fails the read. File size does not affect which
    mode is used.
    """
    raw_df = drop_rank_columns(
        (_read_multiline_csv if line_breaks else _read_single_line_csv)(source)
    )
    types = {field.name: field.dataType for field in declared_schema or ()}
    types |= _infer_types(
        raw_df, [name for name in raw_df.columns if name not in types]
    )
    schema = StructType([StructField(name, types[name]) for name in raw_df.columns])
    # Normalized column names never contain spaces, so this alias cannot collide.
    records = with_pushdown_barrier(
        raw_df, F.array(*map(named, raw_df.columns)).alias("all fields")
    )
    return select_typed_columns(records, schema, make_text_cell_reader("all fields"))
