import csv
import io
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from courtcast.functions.metrics import METRIC_INPUTS, efficiency_metrics
from courtcast.functions.numeric import finite, offset_from, round_half_even
from courtcast.functions.stages import deep_playoff_run, playoff_stage
from courtcast.functions.text import (
    clean_header,
    parse_csv_fields,
    count_csv_fields,
    parse_value,
)
from courtcast.operators.columns import clean_names
from tests.building import make_team_season


def evaluate_expression(spark, expression, values, sql_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {sql_type}")
    return [row[0] for row in df.coalesce(1).select(expression).collect()]


def compute_metrics(spark, **overrides):
    box_score = [
        float(make_team_season(1, **overrides)[name]) for name in METRIC_INPUTS
    ]
    df = spark.createDataFrame([box_score], list(METRIC_INPUTS))
    return df.select(*efficiency_metrics()).first().asDict()


def test_metrics_match_hand_computed_values(spark):
    assert compute_metrics(spark, reb=41, plus_minus=-2.5) == pytest.approx(
        {
            "effective_field_goal_pct": 45 / 80,
            "turnover_ratio": 1200 / 124.8,
            "offensive_rebound_rate": 10 / 41,
            "assist_turnover_ratio": 2.0,
            "three_point_rate": 0.375,
            "free_throw_rate": 0.25,
            "rebound_rate": 41 / 48,
            "defensive_rebound_rate": 30 / 41,
            "net_rating_proxy": -2.5,
        },
        rel=1e-12,
    )


@pytest.mark.parametrize(
    "changes, missing",
    [
        ({"tov": 0}, {"assist_turnover_ratio"}),
        ({"ast": math.nan}, {"assist_turnover_ratio", "turnover_ratio"}),
        (
            {"min": math.inf, "plus_minus": -math.inf},
            {"rebound_rate", "net_rating_proxy"},
        ),
    ],
)
def test_invalid_operand_nulls_only_dependent_metrics(spark, changes, missing):
    metrics = compute_metrics(spark, **changes)
    assert {name for name, value in metrics.items() if value is None} == missing


def test_playoff_stage_boundaries(spark):
    stage_by_wins = {
        -1.0: None,
        0.0: "First Round",
        3.0: "First Round",
        3.5: "Second Round",
        7.0: "Second Round",
        8.0: "Conference Finals",
        11.0: "Conference Finals",
        12.0: "Finals",
        15.0: "Finals",
        16.0: "Champion",
        20.0: "Champion",
        21.0: None,
        math.nan: None,
        None: None,
    }
    assert evaluate_expression(
        spark, playoff_stage("x"), stage_by_wins, "double"
    ) == list(stage_by_wins.values())


def test_deep_run_starts_at_conference_finals(spark):
    stages = [
        "Second Round",
        "Conference Finals",
        "Finals",
        "Champion",
        "Unknown",
        None,
    ]
    assert evaluate_expression(spark, deep_playoff_run(F.col("x")), stages) == [
        0,
        1,
        1,
        1,
        0,
        0,
    ]


def test_finite_nulls_nan_and_infinity(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, finite("x"), values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_rounds_half_to_even_without_negative_zero(spark):
    rounded = evaluate_expression(
        spark, round_half_even(F.col("x"), 2), [0.125, 0.575, -0.001], "double"
    )
    assert list(map(str, rounded)) == ["0.12", "0.57", "0.0"]


def test_offset_is_exact_for_large_integers_and_handles_overflow(spark):
    offset = offset_from(F.col("x"), F.lit(2**62))
    assert evaluate_expression(spark, offset, [2**62 + 1, -(2**63)], "long") == [
        1.0,
        -3.0 * 2**62,
    ]


def test_clean_header_and_clean_names_are_consistent(spark):
    cases = {
        " A  B ": "a__b",
        "Équipe No": "équipe_no",
        "\tPTS RANK ": "pts_rank",
        "": "",
    }
    assert evaluate_expression(spark, clean_header(F.col("x")), cases) == list(
        cases.values()
    )
    assert clean_names(list(cases)) == list(cases.values())


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"\\ é', max_size=5), min_size=2, max_size=5), min_size=20
    )
)
def test_csv_fields_round_trip_with_standard_quoting(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate_expression(spark, parse_csv_fields(F.col("x")), lines) == records
    assert evaluate_expression(spark, count_csv_fields(F.col("x")), lines) == list(
        map(len, records)
    )


def test_stray_or_unclosed_quotes_return_null(spark):
    # Intentionally malformed records.
    records = ['a"b,c', '"a"b,c', 'a,"b', 'a, "b"', '"a""']
    assert (
        evaluate_expression(spark, parse_csv_fields(F.col("x")), records) == [None] * 5
    )
    assert (
        evaluate_expression(spark, count_csv_fields(F.col("x")), records) == [None] * 5
    )


def test_long_record_is_parsed_without_truncation(spark):
    record = '"' + 'a""' * 50_000 + '"' + ",x" * 50_000
    assert evaluate_expression(spark, parse_csv_fields(F.col("x")), [record]) == [
        ['a"' * 50_000] + ["x"] * 50_000
    ]


@pytest.mark.parametrize(
    "data_type, parsed",
    [
        (StringType(), {" a ": " a ", "007": "007", "NA": None, "na": "na", "": None}),
        (
            LongType(),
            {"007": 7, "-3": -3, "12.0": 12, "12.5": None, "9" * 20: None, "--": None},
        ),
        (
            DoubleType(),
            {"1e2": 100.0, "-.5": -0.5, "inf": None, "nan": None, "tbd": None},
        ),
        (
            DoubleType(),
            {"12f": None, "3d": None, "0x1p3": None, " +5. ": 5.0, "1e999": None},
        ),
        (
            LongType(),
            {"1.0E10": 10**10, "1e-1": None, "1e-99": None, "1e19": None, "12f": None},
        ),
        (
            DateType(),
            {"2020-02-29": date(2020, 2, 29), "2021-02-29": None, "2011-12": None},
        ),
    ],
)
def test_parse_value(spark, data_type, parsed):
    assert evaluate_expression(
        spark, parse_value(F.col("x"), data_type), parsed
    ) == list(parsed.values())
