import io
import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtcast.llm import jobs, stream_vbyte, tokenizing
from courtcast.llm.token_files import (
    RANKS_DIR,
    read_frames,
    read_token_files,
    write_token_files,
)
from courtcast.llm.tokenizing import TextEncoder, TokenizerSpec
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    make_random_words,
    read_table_rows,
)


def load_tokenizer_spec(
    name: str = jobs.WORD_TOKENIZER, by_words: bool = True
) -> TokenizerSpec:
    return TokenizerSpec.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], name)), by_words
    )


def encode_with_reference(
    spec: TokenizerSpec, texts: list[str | None]
) -> list[list[int]]:
    encodings = spec.load().encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def build_expected_rows(spec: TokenizerSpec, documents: list[tuple]) -> list[tuple]:
    doc_ids, texts = zip(*documents)
    token_arrays = [
        np.array([*ids, 1], "<u4") for ids in encode_with_reference(spec, texts)
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return list(
        zip(
            doc_ids,
            offsets,
            map(len, token_arrays),
            (ids.tobytes() for ids in token_arrays),
        )
    )


def test_stream_vbyte_encodes_known_values():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0203, 0x040506, 0x0708090A, 255])
    )
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes([1, 3, 2, 6, 5, 4, 10, 9, 8, 7, 255])


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trip(values):
    control, data = stream_vbyte.encode(np.array(values))
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values


@pytest.mark.parametrize("memory", [0, 1 << 20])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, memory):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", memory)
    encoder = TextEncoder(load_tokenizer_spec())
    for texts in (
        EDGE_CASE_TEXTS[:4],
        EDGE_CASE_TEXTS,
        [" ".join(make_random_words(3000, 0))],
        EDGE_CASE_TEXTS,
    ):
        actual = [
            ids
            for batch in encoder.encode(pa.array(texts))
            for ids in batch.to_pylist()
        ]
        assert actual == encode_with_reference(load_tokenizer_spec(), texts)


def test_job_matches_reference_tokenizer(spark, small_dir):
    documents = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    )
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in build_expected_rows(load_tokenizer_spec(), documents)
    ]
    assert collect_sorted_rows(jobs.export_token_ids(spark, small_dir)) == expected


@pytest.mark.parametrize(
    "name, by_words", [(jobs.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, name, by_words):
    spec = load_tokenizer_spec(name, by_words)
    output_dir = tmp_path / "tokens"
    rows = [(-5, None), *enumerate(EDGE_CASE_TEXTS), (8, "twice"), (8, "twice")]
    rows += [(2**40, " ".join(make_random_words(150_000, 1))), (None, "last")]
    documents = spark.createDataFrame(rows[::-1], DOCUMENTS_SCHEMA).withColumn(
        "ids", F.lit("clash")
    )
    write_token_files(
        documents, str(output_dir), spec, end_id=1, text_bytes_per_task=200_000
    )
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert list(map(tuple, actual)) == build_expected_rows(spec, rows)

    token_counts = Counter(
        np.frombuffer(b"".join(row.ids for row in actual), "<u4").tolist()
    )
    expected_ranking = sorted(
        token_counts.items(), key=lambda item: (-item[1], item[0])
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(spark.read.parquet(str(output_dir / RANKS_DIR)))
    ] == expected_ranking


def test_rejects_corrupt_frames_and_handles_empty_input(spark, tmp_path):
    documents = spark.createDataFrame([(1, "a few words")], DOCUMENTS_SCHEMA)
    output_dir = tmp_path / "tokens"
    write_token_files(documents, str(output_dir), load_tokenizer_spec(), end_id=1)
    (content,) = (path.read_bytes() for path in output_dir.glob("*.svb"))
    for corrupted in (content[:-1], content[:-1] + b"\xff", content[1:]):
        with pytest.raises(ValueError, match="token frame"):
            list(read_frames(io.BytesIO(corrupted)))

    write_token_files(
        documents.limit(0), str(output_dir), load_tokenizer_spec(), end_id=1
    )
    assert read_token_files(spark, str(output_dir)).isEmpty()
