import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtcast.execution import repartition_small_scan
from courtcast.operators import columns, seasons
from courtcast.operators.merge import merge_prefer_left
from courtcast.operators.ranking import (
    team_ranking_order,
    top_n_per_group,
    latest_per_key,
    get_new_or_updated_rows,
)
from courtcast.operators.skew import repartition_deterministically
from tests.comparing import assert_same_rows, collect_sorted_rows


def make_df_with_columns(spark, *names):
    return spark.range(1).select(*(F.lit(1).alias(name) for name in names))


def test_normalizes_column_names_then_drops_rank_columns(spark):
    raw_df = make_df_with_columns(
        spark, " Team Id ", "PTS RANK", "rank", "rank_x", "A.B"
    )
    cleaned_df = columns.drop_rank_columns(columns.normalize_column_names(raw_df))
    assert cleaned_df.columns == ["team_id", "rank", "rank_x", "a.b"]


def test_normalize_column_names_raises_on_collision(spark):
    with pytest.raises(ValueError, match="min"):
        columns.normalize_column_names(make_df_with_columns(spark, "MIN", " min"))


def test_prefix_columns_skips_identifier_columns(spark):
    prefixed_df = columns.prefix_columns(
        make_df_with_columns(spark, "team_id", "pts", "season")
    )
    assert prefixed_df.columns == ["team_id", "reg_pts", "season"]


def test_numeric_columns_include_ids(spark):
    df = spark.createDataFrame(
        [], "team_id long, season string, pts double, played date"
    )
    assert columns.numeric_columns(df) == ["team_id", "pts"]


def test_drops_rows_with_null_or_non_finite_values(spark):
    rows = [("", 1.0), (None, 1.0), ("a", None), ("a", math.nan), ("a", -math.inf)]
    df = spark.createDataFrame(rows, "name string, value double")
    assert collect_sorted_rows(columns.drop_incomplete_rows(df)) == [("", 1.0)]


def test_conform_to_schema_selects_casts_and_adds_missing_columns(spark):
    schema = StructType.fromDDL("b double, missing string")
    assert collect_sorted_rows(
        columns.conform_to_schema(make_df_with_columns(spark, "a", "b"), schema)
    ) == [(1.0, None)]


def test_union_by_name_fills_missing_columns_with_null(spark):
    union_df = columns.union_by_name(
        [
            spark.createDataFrame([("2020-21", 1, 2)], "season string, a int, b int"),
            spark.createDataFrame([(3, 4, "2021-22")], "c int, a int, season string"),
        ]
    )
    assert collect_sorted_rows(union_df, "season", "a", "b", "c") == [
        ("2020-21", 1, 2, None),
        ("2021-22", 4, None, 3),
    ]


def test_merge_prefers_left_columns_and_joins_null_and_duplicate_keys(spark):
    left_rows = [(None, 1), ("left", None), ("twice", 2), ("twice", 2), ("alone", 3)]
    right_rows = [
        (1, "right", 10),
        (None, "right", 20),
        (2, "right", 30),
        (2, "right", 30),
    ]
    merged_df = merge_prefer_left(
        spark.createDataFrame(left_rows, "shared string, key int"),
        spark.createDataFrame(right_rows, "key int, shared string, extra int"),
        ["key"],
    )
    assert merged_df.columns == ["shared", "key", "extra"]
    assert (
        collect_sorted_rows(merged_df)
        == [(None, 1, 10), ("left", None, 20)] + [("twice", 2, 30)] * 4
    )


def test_merge_distributes_skewed_keys_without_changing_results(spark):
    def make_skewed_df(n_rows: int, n_hot_rows: int, value_col: str):
        join_key = F.when(F.col("id") >= n_hot_rows, F.col("id") % 50).alias("key")
        return spark.range(n_rows).select(join_key, (F.col("id") % 3).alias(value_col))

    left_df = make_skewed_df(500, 400, "a.b")
    right_df = make_skewed_df(360, 300, "c")
    salted_df = merge_prefer_left(left_df, right_df, ["key"], max_matches=900)
    assert_same_rows(salted_df, merge_prefer_left(left_df, right_df, ["key"]))
    partition_sizes = [
        n for _, n in salted_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_latest_per_key_keeps_entire_latest_row_including_nulls(spark):
    rows = [(1, 1, "old"), (1, 2, None), (1, 2, None), (None, 1, "a"), (None, 3, "b")]
    df = spark.createDataFrame(rows, "key int, fetched_at int, value string")
    assert collect_sorted_rows(latest_per_key(df, ["key"])) == [
        (None, 3, "b"),
        (1, 2, None),
    ]


def test_get_new_or_updated_rows_returns_new_keys_and_newer_versions(spark):
    existing_df = spark.createDataFrame(
        [(1, 5), (2, 5), (3, 5), (9, 5)], "key int, version int"
    )
    incoming_df = spark.createDataFrame(
        [(1, 4), (2, 5), (3, 6), (3, 7), (4, 1), (4, 1)], existing_df.schema
    )
    assert collect_sorted_rows(
        get_new_or_updated_rows(incoming_df, existing_df, ["key"], "version")
    ) == [(3, 7), (4, 1)]
    assert collect_sorted_rows(
        get_new_or_updated_rows(incoming_df, existing_df, ["key"])
    ) == [(4, 1)]


def test_team_ranking_breaks_ties_by_name_code_point_with_nulls_last(spark):
    teams = [
        (1, None, 0.0),
        (2, "a", 0.0),
        (3, "Z", -0.0),
        (5, " z", 0.0),
        (4, " z", 0.0),
    ]
    df = spark.createDataFrame(teams, "team_id int, team_name string, score double")
    top_teams_df = top_n_per_group(
        df.withColumn("league", F.lit(1)), ["league"], team_ranking_order("score"), 4
    )
    assert collect_sorted_rows(top_teams_df, "place", "team_id") == [
        (1, 4),
        (2, 5),
        (3, 3),
        (4, 2),
    ]


def test_holdout_split_uses_latest_regular_season_for_training_only(spark):
    playoffs_df = spark.createDataFrame(
        [("2022-23", "Finals", 1.0), ("2023-24", "Champion", 2.0)],
        "season string, playoff_stage string, x double",
    )
    regular_df = spark.createDataFrame(
        [(3.0, "2023-24"), (4.0, "2024-25")], "x double, season string"
    )
    combined_df = seasons.append_latest_regular(playoffs_df, regular_df)
    train_df, test_df = seasons.holdout_split(
        combined_df, seasons.get_target_season(combined_df)
    )
    assert collect_sorted_rows(train_df) == [
        ("2022-23", "Finals", 1.0),
        ("2024-25-reg", "Unknown", 4.0),
    ]
    assert collect_sorted_rows(test_df) == [("2023-24", "Champion", 2.0)]


def test_repartitions_scan_only_when_it_underutilizes_cores(spark):
    n_cores = spark.sparkContext.defaultParallelism
    single_partition_df, parallel_df = (
        spark.range(100, numPartitions=n_partitions) for n_partitions in (1, n_cores)
    )
    assert repartition_small_scan(single_partition_df).rdd.getNumPartitions() > 1
    assert repartition_small_scan(parallel_df) is parallel_df


def test_deterministic_repartition_ignores_input_partitioning_and_distributes_duplicates(
    spark,
):
    df = spark.range(300_000).select(F.least("id", F.lit(100_000)).alias("value"))
    results = [
        repartition_deterministically(input_df, 4)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
        for input_df in (df.coalesce(1), df.repartition(7))
    ]
    assert results[0].equals(results[1])
    assert len(results[0].drop_duplicates(["value", "copy_no"])) == 300_000
    assert results[0]["task"].value_counts().max() < 120_000
