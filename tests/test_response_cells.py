"""Flat entries are parsed directly from JSON text and must yield the same values as nested ones."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtcast.sources import responses
from tests.comparing import collect_sorted_rows

# Synthetic cases: a cell's JSON, followed by its expected string, long and double values.
CELL_CASES = [
    ('" a, b] "', " a, b] ", None, None),
    ('""', "", None, None),
    ('"null"', "null", None, None),
    ('"007"', "007", 7, 7.0),
    (r'"\"7\""', '"7"', None, None),
    (r'"é"', "é", None, None),
    ("1.2E10", None, 12_000_000_000, 1.2e10),
    ("-0.50", None, None, -0.5),
    ("1e999", None, None, None),
    ("true", None, None, None),
    ("null", None, None, None),
    ('{"a": 1, "b": 2}', None, None, None),
]


def test_flat_entry_is_parsed_from_text_without_variant(spark):
    null_entry_df = spark.range(1).select(F.lit(None).cast("variant").alias("entry"))
    cells_df = null_entry_df.select(
        responses._parse_cells("entry", F.lit('[1,"a,b",null]'))
    )
    assert cells_df.first()[0] == ["1", '"a,b"', "null"]


def test_nested_sibling_cell_does_not_affect_parsed_values(spark):
    template = '{"resultSets": [{"headers": ["A", "B", "C", "D"], "rowSet": [[%s]]}]}'
    payloads = [
        (case_index, 200, template % ", ".join([cell, cell, cell, sibling_cell]))
        for case_index, (cell, *_) in enumerate(CELL_CASES)
        for sibling_cell in ("0", "[0, 1]")
    ]
    responses_df = spark.createDataFrame(
        payloads, "number int, http_status int, payload string"
    )
    schema = StructType.fromDDL("a string, b long, c double")
    entries_df, skipped_df = responses.read_entries(responses_df, schema, ["number"])
    assert collect_sorted_rows(entries_df) == [
        (i, *case[1:]) for i, case in enumerate(CELL_CASES) for _ in range(2)
    ]
    assert skipped_df.isEmpty()
