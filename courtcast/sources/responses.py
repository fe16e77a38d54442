"""Parse JSON responses from the statistics service.

Both readers parse each payload once, and materialize the result before returning it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from courtcast.execution import use_small_splits, switched_on
from courtcast.functions.text import parse_value
from courtcast.operators.binding import bind_columns, resolve_column_positions
from courtcast.operators.columns import with_pushdown_barrier
from courtcast.operators.ranking import first_row
from courtcast.sources.parquet import store_for_reuse

REQUEST_KEY = ("league_id", "season", "season_type", "per_mode")
HTTP_OK = 200

# JSON allows duplicate keys, and the last value wins. By default Spark rejects such documents.
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def _get_json_array(
    document: Column | str, path: str, element_type: str = "variant"
) -> Column:
    """Return the JSON array at ``path``, or null if there is none."""
    return F.try_variant_get(document, path, f"array<{element_type}>")


def _extract_result_set(responses: DataFrame) -> DataFrame:
    """Replace ``payload`` with the lowercased ``headers`` and ``entries`` of its first result set.

    ``reason`` explains why a response is invalid, and is null for a valid one.
    """
    # The parser stops after one value, so wrap the payload in an array to detect trailing content.
    wrapped_payload = _get_json_array(
        F.try_parse_json(F.concat(F.lit("["), "payload", F.lit(",0]"))), "$"
    )
    document = F.when(F.size("_listed") == 2, F.get("_listed", 0))
    headers = _get_json_array(document, "$.resultSets[0].headers", "string")
    reason = (
        F.when(F.col("http_status").isNull(), "connection_failed")
        .when(F.col("http_status") != HTTP_OK, "http_error")
        .when(document.isNull(), "invalid_json")
        .when(F.col("headers").isNull() | F.col("entries").isNull(), "no_result_set")
    )
    parsed_df = with_pushdown_barrier(
        with_pushdown_barrier(responses, wrapped_payload.alias("_listed")),
        F.transform(headers, lambda header: F.lower(header)).alias("headers"),
        _get_json_array(document, "$.resultSets[0].rowSet").alias("entries"),
    )
    return parsed_df.withColumn("reason", reason).drop("payload", "_listed")


def validate_responses(responses: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``n_entries`` and a reject ``reason``, which is null if valid."""
    with switched_on(responses.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        counted_df = _extract_result_set(responses).withColumn(
            "n_entries", F.array_size("entries")
        )
        return store_for_reuse(counted_df.drop("headers", "entries"))


def _drop_superseded_responses(
    parsed_df: DataFrame, request_key: Sequence[str]
) -> DataFrame:
    """Keep the latest valid response for each request, and all invalid responses."""
    keyed_df = parsed_df.withColumn(
        "_failure", F.when(F.col("reason").isNotNull(), F.col("response_id"))
    )
    return first_row(
        keyed_df,
        [*request_key, "_failure"],
        [F.desc("fetched_at"), F.desc("response_id")],
    )


def _parse_cells(entry_column: str, entry_json: Column) -> Column:
    """Return an entry's cells as text, or null if it is not an array.

    String cells are quoted and unescaped. Unpacking a variant costs a copy and a cast per cell, so
    it is reserved for entries with escapes or nested values. The others are tokenized from their
    compact JSON text with a regex.
    """

    def format_cell(cell: Column) -> Column:
        text, quote = cell.try_cast("string"), F.lit('"')
        is_string = F.schema_of_variant(cell) == "STRING"
        return F.when(is_string, F.concat(quote, text, quote)).otherwise(text)

    # A number that overflows a double is serialized the same as the string 'Infinity'.
    is_flat = entry_json.rlike(r"\A\[[^\[{\\]*+\z") & ~entry_json.contains("Infinity")
    array_body = F.substring(entry_json, 2, F.length(entry_json) - 2)
    tokens = F.regexp_extract_all(array_body, F.lit('"[^"]*+"|[^,]++'), 0)
    return F.when(is_flat, tokens).otherwise(
        F.transform(_get_json_array(entry_column, "$"), format_cell)
    )


def _parse_typed_entries(
    parsed_df: DataFrame, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    """Return one row per entry of a valid response and per invalid response, with any ``reason``."""

    def read_cell(position: Column, data_type: DataType) -> Column:
        text = F.get("cells", position)
        is_string = text.startswith('"')
        unquoted = F.substring(text, 2, F.length(text) - 2)
        if isinstance(data_type, StringType):
            return F.when(is_string, unquoted)
        parsed_string, parsed_literal = (
            parse_value(value, data_type) for value in (unquoted, text)
        )
        return F.when(is_string, parsed_string).otherwise(parsed_literal)

    is_valid = F.col("reason").isNull()
    exploded_entry = F.explode(
        F.when(is_valid, F.col("entries")).otherwise(F.array(F.lit(None)))
    )
    reason = (
        F.when(~is_valid, F.col("reason"))
        .when(F.col("cells").isNull(), "entry_not_a_list")
        .when(F.size("cells") != F.col("width"), "wrong_entry_length")
    )
    resolved_df = resolve_column_positions(parsed_df, "headers", schema).withColumn(
        "width", F.size("headers")
    )
    serialized_df = with_pushdown_barrier(
        resolved_df.withColumn("entry", exploded_entry),
        F.to_json("entry").alias("as_json"),
    )
    entries = with_pushdown_barrier(
        serialized_df, _parse_cells("entry", F.col("as_json")).alias("cells")
    )
    validated_df = entries.withColumn("reason", reason)
    annotated_df = validated_df.withColumn("entry", F.when(~is_valid, F.col("as_json")))
    return bind_columns(annotated_df, schema, read_cell, [*keep, "reason", "entry"])


def read_entries(
    responses: DataFrame,
    schema: StructType,
    keep: Sequence[str],
    dedup_key: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Parse responses into valid entries that conform to ``schema``, and rejects.

    Both DataFrames start with the responses' ``keep`` columns. Columns are matched to headers by
    name, ignoring case; a missing header or a value that does not fit the column's type yields
    null. Rejected responses and entries have a ``reason``, and rejected entries retain their JSON
    text in ``entry``. If ``dedup_key`` is given, only the latest valid response per key is used.
    """
    spark = responses.sparkSession
    with switched_on(spark, _ALLOW_DUPLICATE_KEYS_CONF), use_small_splits(spark):
        parsed_df = _extract_result_set(responses)
        retained_df = (
            _drop_superseded_responses(parsed_df, dedup_key) if dedup_key else parsed_df
        )
        entries = store_for_reuse(_parse_typed_entries(retained_df, schema, keep))
    valid_df = entries.filter(F.col("reason").isNull()).drop("reason", "entry")
    return valid_df, entries.dropna(subset="reason").drop(*schema.names)
