"""Compare each job's output with its reference SQL query, where one exists."""

import importlib
import pkgutil
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

import courtcast
from courtcast.cli import discover_jobs
from tests.building import write_landed_tables, make_dirty_dataset, uncoalesced
from tests.comparing import assert_same_rows, run_sql

JOBS = discover_jobs()
SQL_STATEMENTS = {
    name.lower(): statement
    for module in pkgutil.walk_packages(courtcast.__path__, "courtcast.")
    if module.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.lower() in JOBS
}

# These reports return one row per label even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_game_auc": 9,
    "collect_resume_after_stop": 10,
    "correlation_matrix": 10,
    "feature_drift": 6,
    "game_log_rank_correlations": 28,
    "logistic_baseline": 7,
    "metric_auc_screen": 18,
    "player_stat_correlations": 325,
    "process_collected_csv": 6,
    "tune_forest": 4,
}
JOBS_REQUIRING_FOREST = {
    "explain_forecast",
    "feature_importances",
    "forecast_calibration",
    "forecast_from_regular_season",
    "forecast_latest_season",
    "fully_grown_forest",
    "landed_tables_to_forecast",
    "permutation_importances",
    "predict_playoff_stage",
    "raw_files_to_forecast",
    "stream_score_teams",
    "train_and_save_forest",
}


@pytest.fixture(scope="module")
def rough_dir(small_dir, tmp_path_factory):
    return make_dirty_dataset(small_dir, tmp_path_factory.mktemp("rough"))


def run_jobs_concurrently(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the jobs for all selected tests that use the requesting fixture.

    Jobs run concurrently because a single small job leaves cores idle.
    """
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="module")
def on_rough_tables(request, spark, rough_dir):
    with uncoalesced(spark):
        return run_jobs_concurrently(request, spark, rough_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    return run_jobs_concurrently(
        request, spark, write_landed_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", sorted(SQL_STATEMENTS))
def test_job_matches_reference_sql_on_dirty_data(on_rough_tables, rough_dir, name):
    expected = run_sql(SQL_STATEMENTS[name], rough_dir)
    assert expected.num_rows
    assert_same_rows(on_rough_tables[name].result(), expected)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOBS_REQUIRING_FOREST))
def test_job_handles_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", sorted(JOBS_REQUIRING_FOREST))
def test_forest_job_raises_on_empty_tables(on_empty_tables, name):
    with pytest.raises(ValueError, match="no season|Training needs"):
        on_empty_tables[name].result()
