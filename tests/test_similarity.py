import numpy as np
import pytest

from courtcast.functions.metrics import MODEL_FEATURES
from courtcast.models.clustering import k_means
from courtcast.operators.neighbors import find_nearest_neighbors
from courtcast.plans.exploration import (
    STYLE_FEATURES,
    similar_team_seasons,
    team_style_clusters,
)
from courtcast.plans.shared_sql import CURRENT_PLAYOFF_TEAMS, CURRENT_REGULAR_TEAMS
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql_to_pandas


def pairwise_distances(left, right) -> np.ndarray:
    return np.linalg.norm(np.asarray(left)[:, None] - np.asarray(right), axis=2)


@pytest.mark.parametrize("n_points", [0, 3, 900])
def test_nearest_neighbors_are_exact_with_duplicates_ties_and_outliers(
    spark, many_partitions, n_points
):
    rng = np.random.default_rng(n_points)
    points = rng.normal(size=(n_points, 4))
    queries = rng.normal(size=(60, 4))
    points[: n_points // 3] = queries[:10] = 0.25
    points[:, 1], points[:, 3] = points[:, 1].round(), 7.0
    queries[-5:] *= 50

    def to_df(values):
        rows = [(row_id, *map(float, row)) for row_id, row in enumerate(values)]
        return spark.createDataFrame(
            rows, "id long, a double, b double, c double, d double"
        )

    neighbors_df = find_nearest_neighbors(
        to_df(queries), to_df(points), list("abcd"), ["id"], 5, 5
    )
    exact_distances = pairwise_distances(queries, points)
    rows = collect_sorted_rows(neighbors_df, "id", "place", "neighbor.id", "distance")
    assert [distance for *_, distance in rows] == pytest.approx(
        np.sort(exact_distances)[:, :5].ravel()
    )
    assert all(
        distance == pytest.approx(exact_distances[query, point])
        for query, _, point, distance in rows
    )
    assert len({(query, point) for query, _, point, _ in rows}) == len(rows)


def test_similar_teams_match_brute_force_search(spark, medium_dir):
    features = list(MODEL_FEATURES)
    teams = run_sql_to_pandas(
        f"FROM {CURRENT_PLAYOFF_TEAMS} ORDER BY team_id", medium_dir
    )
    teams = teams.dropna(subset=["playoff_stage", *features])
    teams[features] = (teams[features] - teams[features].mean()) / teams[features].std()
    is_latest = teams["season"] == teams["season"].max()
    exact_distances = pairwise_distances(
        teams.loc[is_latest, features], teams.loc[~is_latest, features]
    )
    nearest = teams[~is_latest].iloc[exact_distances.argsort()[:, :5].ravel()]

    actual = (
        similar_team_seasons(spark, medium_dir)
        .toPandas()
        .sort_values(["team_id", "place"])
    )
    assert actual["distance"].tolist() == pytest.approx(
        np.sort(exact_distances)[:, :5].ravel()
    )
    assert actual["neighbor_team_id"].tolist() == nearest["team_id"].tolist()
    assert actual["neighbor_deep_run"].tolist() == (nearest["w"] >= 8).tolist()


def compute_min_clustering_cost(points: np.ndarray, n_clusters: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, n_clusters, replace=False)
        for _ in range(50):
            labels = pairwise_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[labels == cluster].mean(axis=0) for cluster in set(labels)
            ]
        costs.append((pairwise_distances(points, centroids).min(axis=1) ** 2).sum())
    return min(costs)


def test_style_clusters_are_compact_converged_and_deterministic(spark, medium_dir):
    features = list(STYLE_FEATURES)
    teams = run_sql_to_pandas(f"FROM {CURRENT_REGULAR_TEAMS}", medium_dir).dropna(
        subset=features
    )
    by_season = teams.groupby("season")[features]
    teams[features] = by_season.transform(lambda x: (x - x.mean()) / x.std())
    clusters_df = team_style_clusters(spark, medium_dir)
    actual = teams.merge(clusters_df.toPandas(), validate="1:1")
    centroid_distances = pairwise_distances(
        actual[features], actual.groupby("cluster_no")[features].mean()
    )

    assert len(actual) == len(teams) and set(actual["cluster_no"]) == {0, 1, 2, 3}
    assert actual["distance"].tolist() == pytest.approx(
        centroid_distances[actual.index, actual["cluster_no"]]
    )
    assert (centroid_distances.argmin(axis=1) == actual["cluster_no"]).mean() >= 0.98
    assert (actual["distance"] ** 2).sum() <= 1.1 * compute_min_clustering_cost(
        actual[features].to_numpy(), 4
    )
    assert_same_rows(team_style_clusters(spark, medium_dir), clusters_df)


@pytest.mark.parametrize("spots", [[0.0], [0.0, 1.0], [0.0, 0.001, 1.0, 500.0]])
def test_k_means_with_at_most_k_distinct_points_assigns_one_cluster_each(spark, spots):
    df = spark.createDataFrame(
        list(enumerate([0.0] * 200 + spots)), "id long, x double"
    )
    clusters = k_means(df, ["id"], ["x"], 4).toPandas()
    assert clusters["cluster_no"].nunique() == len(spots)
    assert clusters["distance"].max() == 0
