"""Builders for small source tables used in tests. All names and values are synthetic."""

import re
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from courtcast.schemas import TABLE_SCHEMAS

_BOX_SCORE_DEFAULTS = dict(
    min=48,
    fgm=40,
    fga=80,
    fg3m=10,
    fg3a=30,
    ftm=15,
    fta=20,
    oreb=10,
    dreb=30,
    reb=40,
    ast=24,
    tov=12,
    stl=7,
    blk=5,
    pf=20,
    pts=105,
    plus_minus=0,
)
_REQUEST_DEFAULTS = dict(
    league_id=1, season="2020-21", season_type="Playoffs", per_mode="PerGame"
)


@contextmanager
def uncoalesced(spark):
    """Disable AQE partition coalescing so small shuffles span several partitions, like large ones."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


def make_timestamp(day: int) -> datetime:
    return datetime(2021, 5, 1) + timedelta(days=day)


def make_team_season(team_id: int, **overrides) -> dict:
    row = dict(
        team_id=team_id,
        team_name=f"Team {team_id}",
        gp=4,
        w=0,
        l=4,
        fetched_at=make_timestamp(0),
    )
    return {**_BOX_SCORE_DEFAULTS, **_REQUEST_DEFAULTS, **row, **overrides}


def make_league_history(league_id: int) -> list[dict]:
    """Generate four seasons of 40 teams, where the top 10 by point differential make a deep run.

    The other statistics are noise, except for the rebounds, which are constant.
    """
    rng = np.random.default_rng(league_id)
    return [
        make_team_season(
            league_id * 100 + rank,
            league_id=league_id,
            season=season,
            season_type=season_type,
            w=8 + rank % 9 if rank >= 30 else rank % 8,
            plus_minus=rank - 20 + rng.normal(),
            **{
                name: _BOX_SCORE_DEFAULTS[name] + rng.normal()
                for name in ("fgm", "fta", "ast", "tov")
            },
        )
        for season in ("2021-22", "2022-23", "2023-24", "2024-25")
        for rank in range(40)
        for season_type in ("Playoffs", "Regular Season")
    ]


def make_player_season(player_id: int, team_id: int | None, **overrides) -> dict:
    row = dict(
        player_id=player_id,
        team_id=team_id,
        gp=4,
        fetched_at=make_timestamp(0),
        net_rating=1.0,
    )
    return {**_BOX_SCORE_DEFAULTS, **_REQUEST_DEFAULTS, **row, **overrides}


def make_team_game(game_number: int, team_id: int, **overrides) -> dict:
    game_date = date(2021, 4, 1) + timedelta(days=game_number)
    row = dict(
        game_id=f"{game_number:05d}",
        team_id=team_id,
        game_date=game_date,
        fetched_at=make_timestamp(0),
    )
    return {
        **_BOX_SCORE_DEFAULTS,
        **_REQUEST_DEFAULTS,
        "wl": "W",
        "matchup": "AAA vs. BBB",
        **row,
        **overrides,
    }


def line(game_number: int, team_id: int, player_id: int, **overrides) -> dict:
    return make_team_game(
        game_number,
        team_id,
        **{"player_id": player_id, "player_name": "Player", **overrides},
    )


def response(response_id: int, payload: str | None, **overrides) -> dict:
    row = dict(
        response_id=response_id,
        attempt=1,
        http_status=200,
        fetched_at=make_timestamp(0),
    )
    return {**_REQUEST_DEFAULTS, **row, "payload": payload, **overrides}


def make_raw_file(file_id: int, file_name: str, file_text: str | None) -> dict:
    return dict(
        file_id=file_id,
        file_name=file_name,
        landed_at=make_timestamp(0),
        file_text=file_text,
    )


def write_landed_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every source table as Parquet; tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_landed_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


_NON_NULL_COLUMNS = {
    "player_id",
    "team_id",
    "game_id",
    "fetched_at",
    *_REQUEST_DEFAULTS,
}
_MALFORMED_NUMBERS = ("12f", "3d", "0x1p3", "1.5.2", "1e", "-2.5e-1", "Infinity")


def _add_corrupted_copies(
    tables: dict[str, list[dict]], rng: np.random.Generator
) -> None:
    """Append copies of files and responses with malformed numbers, broken lines and duplicate keys."""

    def corrupt_numbers(text: str, template: str) -> str:
        def maybe_corrupt(match: re.Match) -> str:
            should_corrupt = rng.random() < 0.02
            return (
                template.format(rng.choice(_MALFORMED_NUMBERS))
                if should_corrupt
                else match[0]
            )

        return re.sub(r"(?<=[, ])\d+\.\d+(?=,)", maybe_corrupt, text)

    def corrupt_record(record: str) -> str:
        return rng.choice(
            [record, record.rsplit(",", 4)[0], f'"{record}'], p=[0.9, 0.05, 0.05]
        )

    for file in [row for row in tables["raw_files"] if row["file_text"]]:
        text = "\n".join(
            map(corrupt_record, corrupt_numbers(file["file_text"], "{}").split("\n"))
        )
        tables["raw_files"].append(
            {**file, "file_id": -1 - file["file_id"], "file_text": text}
        )
    for original in [row for row in tables["stat_responses"] if row["payload"]]:
        payload = corrupt_numbers(original["payload"], '"{}"').replace(
            "{", '{"note": 1, "note": 2, ', 1
        )
        overrides = {"response_id": -1 - original["response_id"], "payload": payload}
        overrides["fetched_at"] = original["fetched_at"] + timedelta(1)
        tables["stat_responses"].append(original | overrides)


def make_dirty_dataset(data_dir: str, folder: Path) -> str:
    """Copy the tables, injecting nulls, infinities, zeros, duplicates and refetched rows.

    Some refetched games also move to another season or season type, and corrupted copies of the
    files and responses are added.
    """
    rng = np.random.default_rng(7)
    tables = {name: read_landed_rows(data_dir, name) for name in TABLE_SCHEMAS}
    _add_corrupted_copies(tables, np.random.default_rng(8))
    for name, rows in tables.items():
        if name in ("stat_responses", "raw_files"):
            continue
        for i, row in enumerate(rng.choice(rows, len(rows) // 4), start=1):
            refetch = {
                **row,
                "fetched_at": row["fetched_at"] + timedelta(3, microseconds=i),
            }
            for column in rng.choice(sorted(set(row) - _NON_NULL_COLUMNS), 3):
                edge_values = {
                    float: [0.0, -0.0, np.nan, np.inf, -np.inf],
                    int: [0, -1],
                    str: ["", "w"],
                }
                choices = [None, *edge_values.get(type(row[column]), [])]
                refetch[column] = choices[rng.integers(len(choices))]
            if "game_id" in row and i % 9 == 0:
                refetch |= {"season": "2018-19", "season_type": "Playoffs"}
            rows += [refetch] * (1 + i % 2)
    return write_landed_tables(folder, **tables)
