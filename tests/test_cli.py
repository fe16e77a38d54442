import pandas as pd
import pytest

from courtcast.cli import discover_jobs, main
from courtcast.models.forest import load_forest
from courtcast.sources.folders import Folder
from tests.comparing import read_report


def test_list_prints_every_job_with_summary(capsys):
    main(["list"])
    summaries = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert summaries.keys() == discover_jobs().keys() and all(summaries.values())


def test_pipeline_runs_end_to_end_with_csv_layers(spark, small_dir, tmp_path):
    output_args = ["--output", str(tmp_path)]
    main(
        [
            "collect",
            "--data",
            small_dir,
            *output_args,
            "--seasons",
            "2020-21",
            "2021-22",
            "2023-24",
        ]
    )
    main(["process", "--csv", *output_args])
    main(["features", "--csv", *output_args])
    main(["forecast", "--csv", "--trees", "10", *output_args])

    assert (tmp_path / "processed/player_stats.csv").is_dir()
    assert (tmp_path / "features/reg_team_modeling_dataset.csv").is_dir()
    assert read_report(tmp_path, "roc_auc")["season"].tolist() == ["2023-24"]


def test_run_writes_report_under_job_name(spark, small_dir, tmp_path):
    main(["run", "season_roc_auc", "--data", small_dir, "--output", str(tmp_path)])
    assert (
        pd.read_parquet(tmp_path / "results/season_roc_auc")["auc"].between(0, 1).all()
    )


def test_run_passes_parameters_to_job(spark, small_dir, tmp_path, capsys):
    run_args = [
        "run",
        "load_team_stats",
        "--data",
        small_dir,
        "--output",
        str(tmp_path),
    ]
    param_args = ["--set", "seasons=2016-17,2017-18", "--set", "season_type=Playoffs"]
    main([*run_args, *param_args, "--show", "999"])
    stdout = capsys.readouterr().out
    assert all(value in stdout for value in ("2016-17", "2017-18", "Playoffs"))
    assert not any(value in stdout for value in ("2024-25", "Regular Season"))
    with pytest.raises(SystemExit, match="per_mode"):
        main([*run_args, "--set", "mode=Totals"])


def test_run_passes_forest_settings_to_job(spark, small_dir, tmp_path):
    forest_args = [
        "--fully-grown",
        "--trees",
        "3",
        "--max-depth",
        "1",
        "--max-bins",
        "8",
    ]
    main(
        [
            "run",
            "train_and_save_forest",
            "--data",
            small_dir,
            "--output",
            str(tmp_path),
            *forest_args,
        ]
    )
    model = load_forest(Folder(spark, str(tmp_path / "models/deep_run_forest")))
    assert (model.getNumTrees, model.getMaxDepth(), model.getMaxBins()) == (3, 1, 8)


def test_process_quarantines_malformed_record_and_continues(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    # Deliberately malformed CSV.
    (tmp_path / "raw/arenas_2015_2025.csv").write_text('Name,Seats\nHall\n"Dome,5\n')
    main(["process", "--quarantine", "--output", str(tmp_path)])
    assert pd.read_parquet(tmp_path / "processed/arenas").values.tolist() == [
        ["Hall", None]
    ]
    assert pd.read_parquet(tmp_path / "quarantine/raw_files")["line_no"].tolist() == [3]
