"""Tests for WARC reading and writing. All pages and archives are synthetic; some are deliberately corrupt."""

import gzip
import hashlib
import io
import zlib

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from courtcast.llm import jobs, jobs_sql, shards
from courtcast.llm.warc import CorruptArchiveError, parse_records, read_warc, write_warc
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_words, run_sql_on_table

PAGES_SCHEMA = "page_id long, url string, html string"
SAMPLE_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n  http://example.org/\r\n"
    b"WARC-Block-Digest: sha256:%s\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
) % hashlib.sha256(b"hello").hexdigest().encode()


def parse_archive(archive: bytes) -> list[dict]:
    return list(parse_records(io.BytesIO(archive)))


def split_gzip_members(archive: bytes) -> list[bytes]:
    members = []
    while archive:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(archive))
        archive = decompressor.unused_data
    return members


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_sql_on_table(jobs_sql.ARCHIVE_PAGES, small_dir, "pages")
    assert_same_rows(jobs.archive_pages(spark, small_dir), expected)


def test_payloads_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        SAMPLE_RECORD.decode(),
        " ".join(make_random_words(300_000, 0)),
        "one",
        "two",
        "three",
    ]
    pages = spark.createDataFrame(
        [(n, f"http://x/{n}", t) for n, t in enumerate(texts)], PAGES_SCHEMA
    )
    output_dir = tmp_path / "with space"
    write_warc(
        pages.withColumn("payload", F.lit("clash")), str(output_dir), file_bytes=600
    )
    assert collect_sorted_rows(
        read_warc(spark, str(output_dir)), "page_id", "url", "payload"
    ) == [(n, f"http://x/{n}", text.encode()) for n, text in enumerate(texts)]
    members_per_file = [
        split_gzip_members(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    ]
    assert len(members_per_file) > 2 and sum(map(len, members_per_file)) == len(texts)


def test_revisit_records_handle_nulls_ties_and_min_size(
    spark, tmp_path, many_partitions
):
    pages = [
        (1, "http://x/a b\r\nWARC-Type: forged", "long enough"),
        (None, None, "long enough"),
        (3, "http://x/", "long enough"),
        (3, "http://x/", "long enough"),
        (4, "", None),
        (5, "http://x/", ""),
    ]
    write_warc(
        spark.createDataFrame(pages, PAGES_SCHEMA),
        str(tmp_path / "out"),
        min_revisit_bytes=11,
    )
    records = read_warc(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(
        records, "page_id", "record_type", "refers_to", "payload_bytes", "url"
    ) == [
        (None, "revisit", 3, 11, "about:blank"),
        (1, "revisit", 3, 11, "http://x/a%20b%0D%0AWARC-Type:%20forged"),
        (3, "response", None, 11, "http://x/"),
        (3, "response", None, 11, "http://x/"),
        (4, "response", None, 0, "about:blank"),
        (5, "response", None, 0, "http://x/"),
    ]


def test_empty_input_overwrites_existing_archive(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "http://x/", None), (2, "http://x/", "")], PAGES_SCHEMA
    )
    output_dir = str(tmp_path / "out")
    write_warc(pages, output_dir)
    assert collect_sorted_rows(
        read_warc(spark, output_dir), "page_id", "refers_to"
    ) == [(1, 2), (2, None)]
    write_warc(pages.limit(0), output_dir)
    assert read_warc(spark, output_dir).isEmpty()


def test_parses_third_party_archives():
    for archive in (gzip.compress(SAMPLE_RECORD) * 2, gzip.compress(SAMPLE_RECORD * 2)):
        records = [
            (r["record_type"], r["url"], r["payload"]) for r in parse_archive(archive)
        ]
        assert records == [("resource", "http://example.org/", b"hello")] * 2


@pytest.mark.parametrize(
    "archive, complaint",
    [
        (gzip.compress(SAMPLE_RECORD)[:-3], "within a gzip member"),
        (gzip.compress(SAMPLE_RECORD)[:-8] + bytes(8), "Damaged gzip"),
        (gzip.compress(SAMPLE_RECORD[:-6]), "within a record"),
        (gzip.compress(SAMPLE_RECORD.replace(b"hello", b"jello")), "warc-block-digest"),
        (
            gzip.compress(
                SAMPLE_RECORD.replace(b"Block", b"Payload").replace(b"hel", b"jel")
            ),
            "payload",
        ),
        (
            gzip.compress(SAMPLE_RECORD.replace(b"Length: 5", b"Length: 4")),
            "does not end where",
        ),
        (
            gzip.compress(SAMPLE_RECORD.replace(b"Length: 5", b"Length: five")),
            "Expected a WARC header",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_raises_on_corrupt_archive(archive, complaint):
    with pytest.raises(CorruptArchiveError, match=complaint):
        parse_archive(archive)


def test_error_includes_corrupt_file_name(spark, tmp_path):
    (tmp_path / "bad.warc.gz").write_bytes(gzip.compress(SAMPLE_RECORD)[:30])
    with pytest.raises(PythonException, match="bad.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_commits_only_accepted_task_attempt(tmp_path):
    output_uri = f"file:{tmp_path}"

    def run_task_attempt(content: bytes) -> list[pa.RecordBatch]:
        return list(
            shards._write_staged_shards(
                output_uri, lambda _: [("a.bin", [(content, 1)])], iter([])
            )
        )

    run_task_attempt(b"lost")
    accepted_batches = run_task_attempt(b"accepted")
    run_task_attempt(b"speculative")
    for _ in range(2):
        list(shards._commit_shards(output_uri, iter(accepted_batches)))
    assert [path.read_bytes() for path in tmp_path.glob("*.bin")] == [b"accepted"]
