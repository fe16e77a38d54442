from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from courtcast.llm import jobs
from courtcast.llm.byte_bpe import ByteBpe
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    make_random_words,
    read_table_rows,
)

SINGLE_BYTES = tuple(bytes([byte]) for byte in range(256))


def make_reference_encoder(tokenizer: ByteBpe):
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens)}
    encoding = tiktoken.Encoding(
        "test", pat_str=tokenizer.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def round_trip(spark, tokenizer: ByteBpe, texts: list[str | None]) -> list[tuple]:
    documents = spark.createDataFrame(
        list(enumerate(texts)), DOCUMENTS_SCHEMA
    ).withColumn("ids", F.lit(0))
    encoded = documents.withColumn("ids", tokenizer.encode(F.col("text")))
    decoded = encoded.select("doc_id", "ids", tokenizer.decode(F.col("ids")))
    return [row[1:] for row in collect_sorted_rows(decoded)]


def test_job_matches_tiktoken(spark, small_dir):
    encode = make_reference_encoder(jobs.load_byte_tokenizer())
    expected = []
    for row in read_table_rows(small_dir, "documents"):
        ids = encode(row["text"])
        hash_inputs = " ".join(map(str, ids)), row["text"]
        digests = (sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(jobs.byte_bpe_round_trip(spark, small_dir)) == sorted(
        expected
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark):
    tokenizer = jobs.load_byte_tokenizer()
    rng = np.random.default_rng(0)
    alphabet = sorted(set("".join(EDGE_CASE_TEXTS)))
    char_indices = rng.integers(len(alphabet), size=(300, 60))
    random_texts = ["".join(alphabet[i] for i in indices) for indices in char_indices]
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        " ".join(make_random_words(400_000, 0)),
    ]
    encode = make_reference_encoder(tokenizer)
    expected = [(encode(text or ""), (text or "").encode()) for text in texts]
    assert round_trip(spark, tokenizer, texts) == expected


def test_merges_lowest_rank_first_and_breaks_ties_leftmost(spark):
    tokenizer = ByteBpe((*SINGLE_BYTES, b"bc", b"ab", b"aa", b"xyz"))
    actual = [
        ids for ids, _ in round_trip(spark, tokenizer, ["abc", "aaa", "xyz", "xyzx"])
    ]
    assert actual == [[97, 256], [258, 97], [259], list(b"xyzx")]


def test_handles_null_ids_and_empty_input(spark):
    tokenizer = ByteBpe(SINGLE_BYTES)
    ids_df = spark.createDataFrame(
        [(None,), ([104, None],), ([255],)], "ids array<int>"
    )
    assert collect_sorted_rows(ids_df.select(tokenizer.decode(F.col("ids")))) == [
        (None,),
        (None,),
        (b"\xff",),
    ]
    assert round_trip(spark, tokenizer, []) == []


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 single bytes"):
        ByteBpe(SINGLE_BYTES[1:])
