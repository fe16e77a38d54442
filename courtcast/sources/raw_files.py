"""Read raw CSV files that each have their own header and one record per line.

Spark's CSV reader maps all files in a read to one header by position, so it cannot union files
with different columns. This module splits each file into *blocks* of lines that include the file's
normalized header, so any task can validate a block and resolve its columns by name. Blocks come
from a table of whole-file contents (``split_into_blocks``) or from files of any size on disk
(``read_blocks``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtcast.functions.numeric import floor_divide
from courtcast.functions.text import (
    BYTE_ORDER_MARK,
    clean_header,
    parse_csv_fields,
    count_csv_fields,
)
from courtcast.operators.binding import (
    bind_columns,
    resolve_column_positions,
    make_text_cell_reader,
)
from courtcast.operators.columns import with_pushdown_barrier
from courtcast.operators.joins import broadcast_if_small
from courtcast.operators.ordered import with_running_totals
from courtcast.operators.skew import spread_groups, with_group_aggregates
from courtcast.sources.folders import Folder
from courtcast.sources.parquet import store_for_reuse

LINES_PER_BLOCK = 2000
REJECTS_SCHEMA = (
    "file_id long, file_name string, reason string, line_no long, record string"
)
REJECT_COLUMNS = ("file_id", "file_name", "reason", "line_no", "record")


def _parse_header(rows: DataFrame) -> DataFrame:
    """Replace the ``header`` line with ``raw_names``, normalized ``names`` and ``file_fault``."""
    names = F.col("names")
    header_error = (
        F.when(F.col("header").isNull(), "missing_header")
        .when(names.isNull(), "badly_quoted_header")
        .when(F.size(F.array_distinct(names)) < F.size(names), "colliding_names")
    )
    return (
        rows.withColumn("raw_names", parse_csv_fields(F.col("header")))
        .withColumn("names", F.transform("raw_names", clean_header))
        .withColumn("file_fault", header_error)
        .drop("header")
    )


def with_headers(files: DataFrame) -> DataFrame:
    """Parse each file's header, which is the first non-empty line of ``file_text``.

    Adds ``header_no``, ``raw_names``, normalized ``names``, and ``file_fault`` (null if valid).
    """
    header_pattern = rf"\A{BYTE_ORDER_MARK}?+((?:\r?\n)*+)((?:[^\r\n]++|\r(?!\n))*+)"
    blank_lines, header = (
        F.regexp_extract("file_text", header_pattern, group) for group in (1, 2)
    )
    header_columns = {
        "header": F.nullif(header, F.lit("")),
        "header_no": F.regexp_count(blank_lines, F.lit("\n")) + 1,
    }
    return _parse_header(files.withColumns(header_columns))


def split_into_blocks(
    files: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Split each file into blocks of ``lines`` starting at ``first_line_no``, and repartition them.

    A file with a ``file_fault`` yields a single block with null ``lines``.
    """
    lines = F.when(F.col("file_fault").isNull(), F.split("file_text", "\r?\n"))
    n_lines = F.coalesce(F.array_size("lines"), F.lit(1))
    block_starts = F.sequence(F.lit(1), n_lines, F.lit(lines_per_block))
    return (
        with_headers(files)
        .withColumn("lines", lines)
        .drop("file_text", "raw_names")
        .withColumn("first_line_no", F.explode(block_starts))
        .withColumn("lines", F.slice("lines", "first_line_no", lines_per_block))
        .repartition("file_id", "first_line_no")
    )


def _relative_file_name(folder: Folder, uri: Column) -> Column:
    """Return a file's path relative to ``folder``. Spark part files map to their parent folder."""
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    relative_path = F.substr(path, F.lit(len(folder.absolute_path) + 2))
    return F.regexp_replace(relative_path, r"/part-[^/]*\z", "")


def read_blocks(folder: Folder, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Read all files under a folder as blocks, in the same format as ``split_into_blocks``.

    Files are read in splits, so no task has to hold an entire file. Line numbers and file headers
    are joined on afterwards, from a metadata table with one row per block.
    """
    block_key = ["uri", "split", "block_no"]
    indexed_lines = folder.spark.read.text(
        folder.path, lineSep="\n", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("order"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    blocks = store_for_reuse(
        indexed_lines.withColumn(
            "block_no", floor_divide(F.col("order"), lines_per_block)
        )
        .transform(spread_groups, block_key)
        .groupBy(*block_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("order", "line")))["line"].alias(
                "lines"
            )
        )
    )

    first_nonempty_line = F.get(F.array_remove("lines", ""), 0)
    block_metadata = blocks.select(
        *block_key,
        F.size("lines").alias("n_lines"),
        first_nonempty_line.alias("first_text"),
        F.array_position("lines", first_nonempty_line).alias("text_place"),
    )
    nonempty_line_no = F.col("first_line_no") + F.col("text_place") - 1
    header_aggs = {
        "header": F.min_by("first_text", nonempty_line_no),
        "header_no": F.min(nonempty_line_no),
    }
    block_offsets = with_running_totals(
        store_for_reuse(block_metadata), ["uri"], block_key[1:], ["n_lines"]
    ).withColumn("first_line_no", F.col("n_lines_so_far") - F.col("n_lines") + 1)
    block_headers = with_group_aggregates(
        block_offsets, ["uri"], header_aggs, salt_by="first_line_no"
    )
    has_valid_header = F.col("file_fault").isNull()
    return (
        blocks.join(
            broadcast_if_small(
                block_headers.select(*block_key, "first_line_no", *header_aggs)
            ),
            block_key,
        )
        .transform(_parse_header)
        .filter(has_valid_header | (F.col("first_line_no") == 1))
        .withColumn("lines", F.when(has_valid_header, F.col("lines")))
        .withColumn("file_id", F.xxhash64("uri"))
        .withColumn("file_name", _relative_file_name(folder, F.col("uri")))
        .drop(*block_key, "raw_names")
    )


def _is_record(line: Column, offset: Column) -> Column:
    return (line != "") & (F.col("first_line_no") + offset > F.col("header_no"))


def count_block_records() -> Column:
    """Count a block's records, including malformed ones. The count is null for an invalid file."""
    return F.array_size(F.filter("lines", _is_record))


def _explode_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per ``record`` with its ``line_no``, and one per invalid file."""
    return (
        blocks.withColumn("width", F.array_size("names"))
        .select("*", F.posexplode_outer("lines").alias("_offset", "record"))
        .filter(
            _is_record(F.col("record"), F.col("_offset"))
            | F.col("file_fault").isNotNull()
        )
        .withColumn("line_no", F.col("first_line_no").cast("bigint") + F.col("_offset"))
    )


def _reject_reason(n_fields: Column) -> Column:
    """Return the reject reason for a row of ``_explode_records``, or null if it is valid."""
    return (
        F.when(F.col("file_fault").isNotNull(), F.col("file_fault"))
        .when(n_fields.isNull(), "badly_quoted_record")
        .when(n_fields > F.col("width"), "overlong_record")
    )


def validate_records(
    blocks: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse and validate blocks, returning one row per record and one per invalid file.

    The result has the ``keep`` columns, ``reason``, and the ``schema`` columns. ``keep`` may
    include ``line_no``, ``record``, ``is_short`` and file-level columns. Only rejected rows retain
    the raw ``record``, and only valid rows have parsed values. Values are resolved by normalized
    column name, and are null if the file lacks the column, the record is too short, or
    ``parse_value`` returns null.
    """
    records = _explode_records(resolve_column_positions(blocks, "names", schema))
    n_fields = F.array_size("fields")
    is_valid = F.col("reason").isNull()
    validated_df = (
        with_pushdown_barrier(
            records, parse_csv_fields(F.col("record")).alias("fields")
        )
        .withColumns(
            {"reason": _reject_reason(n_fields), "is_short": n_fields < F.col("width")}
        )
        .withColumn("record", F.when(~is_valid, F.col("record")))
        .withColumn("fields", F.when(is_valid, F.col("fields")))
    )
    return bind_columns(
        validated_df, schema, make_text_cell_reader("fields"), [*keep, "reason"]
    )


def parse_valid_records(
    blocks: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse blocks like ``validate_records``, but return only valid rows, without ``reason``."""
    records = _explode_records(resolve_column_positions(blocks, "names", schema))
    parsed_df = with_pushdown_barrier(
        records, parse_csv_fields(F.col("record")).alias("fields")
    )
    valid_df = parsed_df.filter(_reject_reason(F.array_size("fields")).isNull())
    return bind_columns(valid_df, schema, make_text_cell_reader("fields"), keep)


def find_rejects(blocks: DataFrame) -> DataFrame:
    """Return rejected files and records with their ``reason``. Files have a null ``line_no``.

    Fields are only counted here, which is much cheaper than parsing them.
    """
    counted_df = with_pushdown_barrier(
        _explode_records(blocks), count_csv_fields(F.col("record")).alias("n_fields")
    )
    validated_df = counted_df.withColumn("reason", _reject_reason(F.col("n_fields")))
    return validated_df.dropna(subset="reason").select(*REJECT_COLUMNS)
