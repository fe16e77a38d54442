"""Tests for ingesting raw files and API responses. All malformed input here is synthetic."""

import csv
import json
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from courtcast.plans import collection, collection_sql, processing, processing_sql
from courtcast.schemas import PLAYER_GAME_LOGS
from courtcast.sources.csv_files import read_clean_csv, read_csv, write_csv
from courtcast.sources.datasets import read_csv_catalog
from courtcast.sources.folders import Folder
from courtcast.sources.raw_files import (
    read_blocks,
    find_rejects,
    split_into_blocks,
    parse_valid_records,
)
from courtcast.sources.tables import SourceTables
from courtcast.sources.workspace import Workspace
from tests.building import (
    write_landed_tables,
    line,
    make_timestamp,
    make_raw_file,
    response,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

GAME_LOGS_FILE = "game_logs_2015_2025.csv"
BOM = "\N{BYTE ORDER MARK}"
PARAMETRIZE_LINE_BREAKS = pytest.mark.parametrize(
    "line_breaks", [False, True], ids=["split", "whole"]
)


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write_csv_folder(spark, folder, text: str) -> Folder:
    (folder / "a.csv").write_bytes(text.encode())
    return Folder(spark, str(folder))


def test_game_log_scan_maps_columns_by_name_and_quarantines_malformed_input(
    spark, tmp_path
):
    texts = [
        BOM
        + '\r\n Game Id ,PLAYER_NAME,"PTS",W Rank\r\n007," A, ""B"" ",12,1\r\n\r\n008,NA\r\n',
        'pts,season\ntbd,2011-12\n1,2,3\n"open,x\n  ',
        "PTS, pts\n1,2",
        '"pts\n1',
        "\n\n",
        None,
        "pts",
    ]
    files = [
        make_raw_file(file_id, GAME_LOGS_FILE, text)
        for file_id, text in enumerate(texts)
    ]
    data_dir = write_landed_tables(
        tmp_path,
        raw_files=[*files, make_raw_file(9, f"old/{GAME_LOGS_FILE}", "pts\n1")],
    )
    scanned_df = processing.scan_game_log_csv(spark, data_dir, tmp_path / "out")

    assert collect_sorted_rows(
        scanned_df, "file_id", "line_no", "game_id", "player_name", "pts", "season"
    ) == [
        (0, 3, "007", ' A, "B" ', 12, None),
        (0, 5, "008", None, None, None),
        (1, 2, None, None, None, "2011-12"),
        (1, 5, None, None, None, None),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine/raw_files"))
    assert collect_sorted_rows(quarantine_df, "file_id", "line_no", "reason") == [
        (1, 3, "overlong_record"),
        (1, 4, "badly_quoted_record"),
        (2, None, "colliding_names"),
        (3, None, "badly_quoted_header"),
        (4, None, "missing_header"),
        (5, None, "missing_header"),
    ]
    headers_df = processing.clean_csv_headers(spark, data_dir)
    assert_same_rows(headers_df, run_sql(processing_sql.CLEAN_CSV_HEADERS, data_dir))


def test_split_into_blocks_preserves_line_numbers(spark, tmp_path):
    text = "\n" * 9 + "n\n" + "\n".join(map(str, range(11, 101)))
    files_df = SourceTables(
        spark,
        write_landed_tables(tmp_path, raw_files=[make_raw_file(1, "a.csv", text)]),
    ).read("raw_files")
    blocks_df = split_into_blocks(files_df, lines_per_block=7)
    records_df = parse_valid_records(
        blocks_df, StructType.fromDDL("n long"), ["line_no"]
    )
    assert blocks_df.count() == 15
    assert collect_sorted_rows(records_df) == [
        (line_no, line_no) for line_no in range(11, 101)
    ]


def test_processing_writes_every_dataset_under_processed_folder(spark, tmp_path):
    raw_files = [
        (
            "player_per_game_playoffs.csv",
            "PLAYER_ID,TEAM_ID,SEASON,MIN\n1,,2011-12,30\n2,5,x,9",
        ),
        (
            "player_advanced_playoffs.csv",
            "SEASON,TEAM_ID,PLAYER_ID,MIN,PACE\n2011-12,NA,1,31,99",
        ),
        ("arenas_2015_2025.csv", "Name,Noise Rank\nHall,1"),
        ("arenas.csv", "Seats (a.k.a. `size`),name,\n10,Dome,x"),
        ("...csv", "up\n1"),
        (".csv", "nameless\n1"),
        ("ranks.csv", "w_rank\n1"),
        ("broken.csv", None),
        ("ignored.CSV", "a\n1"),
    ]
    data_dir = write_landed_tables(
        tmp_path,
        raw_files=[make_raw_file(n, *file) for n, file in enumerate(raw_files)],
    )
    for _ in range(2):
        catalog_df = processing.process_raw_folder(spark, data_dir, tmp_path / "out")
    assert_same_rows(catalog_df, run_sql(processing_sql.PROCESS_RAW_FOLDER, data_dir))

    def read_processed(dataset: str):
        return spark.read.parquet(
            str(tmp_path / "out/processed" / processing.to_table_name(dataset))
        )

    assert collect_sorted_rows(read_processed("player_stats")) == [
        (1, None, "2011-12", 30.0, 99.0)
    ]
    assert read_processed("arenas").columns == ["seats_(a.k.a._`size`)", "name", ""]
    assert collect_sorted_rows(read_processed("arenas")) == [
        (None, "Hall", None),
        ("10", "Dome", "x"),
    ]
    assert (read_processed("..").columns, read_processed("").columns) == (
        ["up"],
        ["nameless"],
    )


def payload(headers, row_set, *extra_result_sets) -> str:
    return json.dumps(
        {"resultSets": [{"headers": headers, "rowSet": row_set}, *extra_result_sets]}
    )


def test_response_ingestion_maps_columns_by_header_and_quarantines_invalid_input(
    spark, tmp_path
):
    headers = ["w", "Team_Name", "EXTRA", "TEAM_ID", "W", "MIN"]
    row_set = [[4, " NA ", {}, 2**60, 9, 48], [4.5, "NA", 0, True, 9, [1]]]
    row_set += (
        [[None, 7, 0, "x", 9, 0.1]]
        + [[1, "", 0, 1, 9, 1e-320]] * 2
        + [[1], "text", None]
    )
    extra_result_set = {"headers": ["W"], "rowSet": [[1]]}
    responses = [
        response(1, payload(["W"], [[1]]), fetched_at=make_timestamp(1)),
        response(
            2, payload(headers, row_set, extra_result_set), fetched_at=make_timestamp(1)
        ),
        response(3, payload(["W"], [[3]])),
        response(4, payload(["W"], [[4]])[:-2], fetched_at=make_timestamp(2)),
        response(5, payload(["W"], [[5]]) + " {}", fetched_at=make_timestamp(2)),
        response(6, payload("W", [[6]]), fetched_at=make_timestamp(2)),
        response(
            7, payload(["W"], [[7]]), fetched_at=make_timestamp(2), http_status=500
        ),
        response(8, None, fetched_at=make_timestamp(2), http_status=None),
    ]
    data_dir = write_landed_tables(tmp_path, stat_responses=responses)
    teams_df = collection.ingest_stat_responses(spark, data_dir, tmp_path / "out")

    assert collect_sorted_rows(
        teams_df, "response_id", "team_id", "team_name", "w", "min", "pts"
    ) == [
        (2, None, None, None, 0.1, None),
        (2, None, "NA", None, None, None),
        (2, 1, "", 1, 1e-320, None),
        (2, 1, "", 1, 1e-320, None),
        (2, 2**60, " NA ", 4, 48.0, None),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine/stat_responses"))
    assert collect_sorted_rows(quarantine_df, "response_id", "reason") == [
        (2, "entry_not_a_list"),
        (2, "entry_not_a_list"),
        (2, "wrong_entry_length"),
        (4, "invalid_json"),
        (5, "invalid_json"),
        (6, "no_result_set"),
        (7, "http_error"),
        (8, "connection_failed"),
    ]
    assert (tmp_path / "out/tables/team_stats/season=2020-21").is_dir()


def test_coverage_classifies_all_five_outcomes(spark, tmp_path):
    responses = [
        response(1, payload(["W"], [[1]]), season="a"),
        response(
            2,
            None,
            season="a",
            attempt=5,
            http_status=None,
            fetched_at=make_timestamp(1),
        ),
        response(3, payload(["W"], [[1]]), season="b"),
        response(4, payload(["W"], []), season="b"),
        response(5, None, season="c", attempt=5, http_status=None),
        response(6, "<html>", season="d", attempt=5, http_status=503),
        response(7, payload(["W"], [[1]]), season="e", per_mode="Totals"),
    ]
    coverage_df = collection.collection_coverage(
        spark, write_landed_tables(tmp_path, stat_responses=responses), "abcde"
    )
    assert collect_sorted_rows(
        coverage_df.filter("season_type = 'Playoffs'"), "season", "n_good", "outcome"
    ) == [
        ("a", 1, "complete"),
        ("b", 2, "empty"),
        ("c", 0, "retries_exhausted"),
        ("d", 0, "failed"),
        ("e", 0, "never_asked"),
    ]


def test_export_is_standard_csv_and_round_trips(spark, tmp_path):
    names = [
        " padded ",
        'a, "b"',
        '""',
        '"',
        "back\\",
        '\\"',
        "NA",
        "#",
        "Žé",
        " ",
        "",
        None,
    ]
    names += [
        "line\nbreak",
        "line\r\nbreak",
        "line\rbreak",
        "\n",
        BOM,
        "\t",
        "x" * 70_000,
    ]
    fetched_at = datetime(2021, 3, 14, 2, 30, 0, 1)
    game_logs = [
        line(1, 1, n, player_name=name, fetched_at=fetched_at)
        for n, name in enumerate(names)
    ]
    data_dir = write_landed_tables(tmp_path, player_game_logs=game_logs)

    exported_df = collection.export_game_logs_csv(spark, data_dir, tmp_path / "out")
    assert_same_rows(
        exported_df, run_sql(collection_sql.EXPORT_GAME_LOGS_CSV, data_dir)
    )
    parsed_rows = []
    for part_path in (tmp_path / "out/exports/player_game_logs.csv").glob("part-*"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            parsed_rows += csv.DictReader(csv_file)
    parsed_rows.sort(key=lambda row: int(row["player_id"]))
    assert [row["player_name"] for row in parsed_rows] == [name or "" for name in names]


def test_read_csv_fails_on_header_schema_mismatch(spark, tmp_path):
    folder = Folder(spark, str(tmp_path)) / "table.csv"
    write_csv(spark.createDataFrame([(1, 2)], "a int, b int"), folder)
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv(folder, StructType.fromDDL("b int, a int")).collect()


@PARAMETRIZE_LINE_BREAKS
def test_read_clean_csv_applies_schema_and_infers_undeclared_columns(
    spark, tmp_path, line_breaks
):
    text = (
        BOM
        + "SEASON,Game Id,PTS,W RANK,Seats,Share,Note\r\n2011-12,007,NA,1,5,0.5,5\r\n"
    )
    (tmp_path / "a.csv").write_bytes((text + "2010-11,008,3,2,N/A,1,x\r\n").encode())
    source = Folder(spark, str(tmp_path)) / "a.csv"
    df = read_clean_csv(source, PLAYER_GAME_LOGS, line_breaks)
    assert df.dtypes == [
        ("season", "string"),
        ("game_id", "string"),
        ("pts", "bigint"),
        ("seats", "bigint"),
        ("share", "double"),
        ("note", "string"),
    ]
    assert collect_sorted_rows(df) == [
        ("2010-11", "008", 3, None, 1.0, "x"),
        ("2011-12", "007", None, 5, 0.5, "5"),
    ]


def test_reads_folder_as_csv_catalog_and_as_raw_blocks(spark, tmp_path):
    names = ["a_2015_2025.csv", "b c+d.csv", "e.CSV", "notes.txt", "old/f.csv"]
    (tmp_path / "old").mkdir()
    for name in names:
        (tmp_path / name).write_text("N\n1\n")
    folder = Folder(spark, str(tmp_path))
    for _ in range(2):
        write_csv(spark.range(1, 2, numPartitions=1).toDF("N"), folder / "parts.csv")

    catalog = {
        name: collect_sorted_rows(df) for name, df in read_csv_catalog(folder).items()
    }
    assert catalog == dict.fromkeys(["a", "b c+d", "parts"], [(1,)])
    blocks = collect_sorted_rows(read_blocks(folder), "file_name", "lines")
    assert blocks == [(name, ["N", "1"]) for name in [*names, "parts.csv"]]
    with pytest.raises(FileNotFoundError):
        read_csv_catalog(folder / "missing")


@pytest.mark.parametrize("n_records", [1, 200])
def test_quoted_multiline_field_is_parsed_at_any_file_size(
    spark, tmp_path, tiny_splits, n_records
):
    source = write_csv_folder(
        spark, tmp_path, "id,name\n" + '1,"Smith\nJr, John"\n' * n_records
    )
    assert (
        collect_sorted_rows(read_clean_csv(source))
        == [(1, "Smith\nJr, John")] * n_records
    )
    with pytest.raises(Exception, match="badly quoted record"):
        read_clean_csv(source, line_breaks=False).count()


@PARAMETRIZE_LINE_BREAKS
def test_short_records_are_padded(spark, tmp_path, line_breaks):
    source = write_csv_folder(
        spark, tmp_path, 'a,reason,c\n1\n\n2,"x,y,z"\r\n3,z,4\n5,'
    )
    assert collect_sorted_rows(read_clean_csv(source, line_breaks=line_breaks)) == [
        (1, None, None),
        (2, "x,y,z", None),
        (3, "z", 4),
        (5, None, None),
    ]


@PARAMETRIZE_LINE_BREAKS
@pytest.mark.parametrize("record", ["1,2,3", "1,2,", '1,"a"b', '"1,2'])
def test_overlong_and_badly_quoted_records_fail(spark, tmp_path, line_breaks, record):
    source = write_csv_folder(spark, tmp_path, f"pts,w_rank\n1,2\n{record}\n")
    with pytest.raises(Exception, match="badly quoted record|Unescaped quote"):
        read_clean_csv(source, PLAYER_GAME_LOGS, line_breaks).count()


def test_reading_file_in_splits_matches_parsing_in_memory_text(
    spark, tmp_path, tiny_splits
):
    body = "\r\n".join(f'{n},"x' if n % 50 == 0 else f"{n},a\rb" for n in range(300))
    text = "\n" * 300 + f"N,Note\r\n{body}"
    schema = StructType.fromDDL("n long, note string")
    disk_blocks_df = read_blocks(
        write_csv_folder(spark, tmp_path, text), lines_per_block=20
    )
    files_df = spark.createDataFrame(
        [(1, "a.csv", text)], ["file_id", "file_name", "file_text"]
    )
    text_blocks_df = split_into_blocks(files_df)

    assert disk_blocks_df.count() > 30
    assert_same_rows(
        *(
            parse_valid_records(df, schema, ["line_no"])
            for df in (disk_blocks_df, text_blocks_df)
        )
    )
    assert collect_sorted_rows(find_rejects(disk_blocks_df), "line_no") == [
        (302 + n,) for n in range(0, 300, 50)
    ]


def test_malformed_game_logs_on_disk_are_processed_or_quarantined(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "b.csv").write_text("pts,PTS\n1,2\n")
    source = write_csv_folder(
        spark, raw_dir, BOM + 'GAME ID,PTS\n007,1\n"008,2\n009\n010,3,x\n'
    )
    outcomes_df = processing.process_game_log_files(source, Workspace(spark, tmp_path))
    assert collect_sorted_rows(outcomes_df, "outcome", "game_id", "pts") == [
        ("bad_quotes", None, None),
        ("ok", "007", 1),
        ("overlong", None, None),
        ("padded", "009", None),
    ]
    processed_df = spark.read.parquet(str(tmp_path / "processed/game_logs"))
    assert collect_sorted_rows(processed_df, "game_id") == [("007",), ("009",)]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine/raw_files"))
    assert collect_sorted_rows(quarantine_df, "file_name", "record", "reason") == [
        ("a.csv", '"008,2', "badly_quoted_record"),
        ("a.csv", "010,3,x", "overlong_record"),
        ("b.csv", None, "colliding_names"),
    ]


def test_fully_rejected_dataset_leaves_no_stale_output(spark, tmp_path):
    names = ["x.csv", "player_per_game_playoffs.csv", "player_advanced_playoffs.csv"]
    for run, text in enumerate(["player_id,team_id,season\n1,1,a", "a,A\n1,2"]):
        files = [
            make_raw_file(file_id, name, text) for file_id, name in enumerate(names)
        ]
        processing.process_raw_folder(
            spark, write_landed_tables(tmp_path / str(run), raw_files=files), tmp_path
        )
        assert len(list(tmp_path.glob("processed/[!_]*"))) == (0 if run else 4)


def test_payload_with_duplicate_json_keys_is_accepted(spark, tmp_path):
    row_set = '[[1e10, "12f", {"a": 1, "a": 2}]]'
    result_set = f'{{"headers": ["TEAM_ID", "MIN", "X"], "rowSet": {row_set}}}'
    text = f'{{"resource": "a", "resource": "b", "resultSets": [{result_set}]}}'
    data_dir = write_landed_tables(tmp_path, stat_responses=[response(1, text)])
    teams_df = collection.ingest_stat_responses(spark, data_dir)
    assert collect_sorted_rows(teams_df, "team_id", "min") == [(10**10, None)]
    attempted_df = collection.collection_coverage(spark, data_dir).filter(
        "n_attempts > 0"
    )
    assert collect_sorted_rows(attempted_df, "outcome") == [("complete",)]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_player_responses_are_ingested_into_three_datasets(spark, tmp_path):
    logs_payload = payload(
        ["GAME_DATE", "GAME_ID", "PLAYER_NAME"], [["2021-05-01", "007", ""]]
    )
    responses = [
        response(1, logs_payload),
        response(2, logs_payload),
        response(3, logs_payload[:-1]),
    ]
    responses_df = SourceTables(
        spark, write_landed_tables(tmp_path, stat_responses=responses)
    ).read("stat_responses")
    log_responses_df = responses_df.selectExpr("*", "'game_logs' AS dataset")
    datasets = collection.ingest_player_datasets(
        log_responses_df, Workspace(spark, tmp_path)
    )

    expected = [("007", date(2021, 5, 1), "")] * 2
    assert (
        collect_sorted_rows(
            datasets.pop("game_logs"), "game_id", "game_date", "player_name"
        )
        == expected
    )
    assert [df.count() for df in datasets.values()] == [0, 0]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine/game_logs_responses"))
    assert collect_sorted_rows(quarantine_df, "reason") == [("invalid_json",)]
