import math
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtcast.functions.metrics import METRICS
from courtcast.operators.bootstrap import auc_interval
from courtcast.operators.correlation import (
    compute_pearson_matrix,
    compute_pearson_pairs,
    compute_spearman_pairs,
)
from courtcast.operators.distributions import (
    compute_exact_stats,
    profile_numeric_columns,
    standardize,
)
from courtcast.operators.roc import roc_auc
from courtcast.plans import baselines, exploration
from courtcast.plans.shared_sql import CURRENT_PLAYOFF_TEAMS, METRIC_FORMULAS
from tests.comparing import pairwise_auc, collect_sorted_rows, run_sql_to_pandas

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_auc_with_ties_missing_scores_and_missing_classes(spark):
    cases = {
        "ranked": [(0.9, 1), (0.8, 0), (0.7, 1), (0.7, 0), (0.1, 0), (None, 1)],
        "all equal": [(0.0, 1), (-0.0, 0)],
        "one class": [(0.2, 1), (0.3, 1)],
        "unscored": [(None, 0), (None, 1)],
    }
    df = spark.createDataFrame(
        [(case, *row) for case, rows in cases.items() for row in rows],
        "case string, score double, actual int",
    )
    assert collect_sorted_rows(roc_auc(df, ["case"])) == [
        ("all equal", 1, 1, 0.5),
        ("one class", 2, 0, None),
        ("ranked", 2, 3, 4.5 / 6),
        ("unscored", 0, 0, None),
    ]


def test_auc_matches_pairwise_auc_and_is_invariant_to_monotonic_transform(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"actual": rng.integers(0, 2, 600)})
    pdf["score"] = rng.normal(pdf["actual"]).round(1)
    df = spark.createDataFrame(pdf)
    for scores_df in (df, df.withColumn("score", F.exp("score"))):
        expected = pairwise_auc(pdf["score"], pdf["actual"])
        assert roc_auc(scores_df).first().auc == pytest.approx(expected)


def test_bootstrap_interval_approximates_naive_resampling_and_is_deterministic(spark):
    rng = np.random.default_rng(2)
    labels = (np.arange(160) < 40).astype("int32")
    scores = rng.normal(labels).round(1)
    resamples = rng.integers(0, 160, (4000, 160))
    aucs = [pairwise_auc(scores[indices], labels[indices]) for indices in resamples]
    low, high = np.percentile(aucs, [2.5, 97.5])

    pdf = pd.DataFrame({"season": "full", "score": scores, "actual": labels})
    df = spark.createDataFrame(pd.concat([pdf, pdf.head(3).assign(season="one class")]))
    full_row, one_class_row = collect_sorted_rows(
        auc_interval(df, ["season"], scores_per_block=7)
    )
    assert full_row[4:] == pytest.approx((low, high), abs=0.15 * (high - low))
    assert one_class_row == ("one class", 3, 0, None, None, None)
    assert (
        collect_sorted_rows(
            auc_interval(df.repartition(3), ["season"], scores_per_block=7)
        )[0]
        == full_row
    )


def test_season_intervals_contain_exact_auc(spark, medium_dir):
    valid_filter = "w BETWEEN 0 AND 20 AND plus_minus IS NOT NULL"
    teams_by_season = run_sql_to_pandas(
        f"FROM {CURRENT_PLAYOFF_TEAMS} WHERE {valid_filter}", medium_dir
    ).groupby("season")
    intervals = baselines.auc_bootstrap_interval(spark, medium_dir).collect()
    assert len(intervals) == teams_by_season.ngroups
    for row in intervals:
        season_teams = teams_by_season.get_group(row.season)
        assert row.auc == pytest.approx(
            pairwise_auc(season_teams["plus_minus"], season_teams["w"] >= 8)
        )
        assert 0 <= row.auc_low < row.auc < row.auc_high <= 1


def test_pearson_is_pairwise_complete_and_null_for_constants(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"a": np.sort(rng.normal(1e6, 1, 50_000)), "constant": 0.1})
    pdf["b"] = pdf["a"] + rng.normal(size=len(pdf))
    pdf["sparse"] = np.where(pdf.index % 3, np.nan, rng.normal(size=len(pdf)))
    pdf["steady_where_sparse"] = np.where(pdf.index % 3, pdf["b"], 0.7)
    pdf["step"] = (pdf.index >= 25_000) * 1.0
    pdf.loc[::50, "b"] = np.inf
    expected_matrix = pdf.corr()

    df = spark.createDataFrame(pdf).coalesce(2)
    pairs = compute_pearson_pairs(df, list(pdf)).collect()
    assert len(pairs) == 15
    for a, b, n_rows, correlation in pairs:
        assert n_rows == np.isfinite(pdf[[a, b]]).all(axis=1).sum()
        expected = expected_matrix.loc[a, b]
        assert correlation == (
            None if math.isnan(expected) else pytest.approx(expected, abs=1e-9)
        )


def test_pearson_matrix_preserves_precision_of_large_ids(spark):
    values = [(2**62 + 1, 1.0), (2**62 + 2, None), (2**62 + 3, 2.0), (2**62 + 4, 5.0)]
    matrix_df = compute_pearson_matrix(
        spark.createDataFrame(values, "team_id long, pts double")
    )
    assert list(map(tuple, matrix_df.collect())) == [
        ("team_id", 1.0, 0.89),
        ("pts", 0.89, 1.0),
    ]


def test_spearman_with_ties(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(4).integers(0, 6, (300, 2)), columns=["a", "b"]
    )
    pdf["c"] = (pdf["a"] + pdf["b"]) ** 5
    expected = pdf.corr("spearman")
    for a, b, _, correlation in compute_spearman_pairs(
        spark.createDataFrame(pdf), "abc"
    ).collect():
        assert correlation == pytest.approx(expected.loc[a, b])


def test_median_is_exact_across_group_sizes(spark):
    rng = np.random.default_rng(5)
    sizes = [*range(1, 12), 99, 100, 200, 201, 400, 1000, 1001, 120_000]
    pdf = pd.DataFrame({"size": np.repeat(sizes, sizes)})
    pdf["value"] = rng.lognormal(size=len(pdf))
    stats_df = compute_exact_stats(
        spark.createDataFrame(pdf).repartition(5), ["size"], "value"
    )
    expected = pdf.groupby("size")["value"].median().to_dict()
    assert dict(collect_sorted_rows(stats_df, "size", "median_value")) == pytest.approx(
        expected, rel=1e-12
    )


def test_profile_handles_large_ids_constants_and_nulls(spark):
    ids = [2**62 + n for n in (0, 1, 1, 9)]
    df = spark.createDataFrame(
        [
            ("s", id_, 2**62 + 3, None, single)
            for id_, single in zip(ids, [0, None, None, None])
        ],
        "season string, id long, constant long, empty long, single long",
    )
    profile_df = profile_numeric_columns(df, ["season"])
    assert collect_sorted_rows(
        profile_df, "column_name", "n_values", "n_zero", "max_value", "std_value"
    ) == [
        ("constant", 4, 0, 2**62 + 3, 0.0),
        ("empty", 0, 0, None, None),
        ("id", 4, 0, 2**62 + 9, pytest.approx(statistics.stdev(ids), rel=1e-12)),
        ("single", 1, 1, 0, None),
    ]


def test_z_scores_are_null_with_fewer_than_two_distinct_values(spark):
    values = [("varied", 1.0), ("varied", 3.0), ("varied", None), ("one", 1.0)]
    df = spark.createDataFrame(values + [("same", 0.1)] * 7, "season string, x double")
    assert collect_sorted_rows(standardize(df, ["x"], ["season"]).dropna()) == [
        ("varied", pytest.approx(-math.sqrt(0.5))),
        ("varied", pytest.approx(math.sqrt(0.5))),
    ]


def test_approx_quantiles_are_within_rank_error_bound(spark, medium_dir):
    game_logs = run_sql_to_pandas(
        f"SELECT season, {METRIC_FORMULAS} FROM player_game_logs", medium_dir
    )
    logs_by_season = dict(list(game_logs.groupby("season")))
    quantiles = exploration.approx_metric_quantiles(spark, medium_dir).collect()
    assert len(quantiles) == len(logs_by_season) * len(METRICS) * 5
    for season, metric, pct, n_values, value in quantiles:
        values = logs_by_season[season][metric].dropna()
        assert n_values == len(values)
        assert (
            (values < value).mean() - 0.005
            <= pct / 100
            <= (values <= value).mean() + 0.005
        )


def test_approx_distinct_counts_are_within_five_percent(spark, medium_dir):
    exact_counts = run_sql_to_pandas(
        """SELECT season, season_type, count(*), count(DISTINCT player_id), count(DISTINCT team_id),
            count(DISTINCT game_id)
        FROM player_game_logs GROUP BY CUBE (season, season_type) ORDER BY ALL NULLS FIRST""",
        medium_dir,
    )
    approx_counts = collect_sorted_rows(
        exploration.approx_distinct_coverage(spark, medium_dir)
    )
    for approx_row, exact_row in zip(
        approx_counts, exact_counts.itertuples(index=False), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05)
