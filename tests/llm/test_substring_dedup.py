import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.llm import jobs, jobs_sql
from courtcast.llm.substring_dedup import (
    SubstringDedupSettings,
    partition_by_prefix,
    remove_repeated_passages,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_random_words, run_sql_on_table


def brute_force_dedup(texts: list[list[str]], min_words: int) -> list[list[str]]:
    first_seen, deduped_texts = {}, []
    for doc_id, words in enumerate(texts):
        duplicate_positions = set()
        for start in range(len(words) - min_words + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + min_words]), doc_id)
                < doc_id
            ):
                duplicate_positions.update(range(start, start + min_words))
        deduped_texts.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return deduped_texts


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_sql_on_table(jobs_sql.REPEATED_PASSAGES, small_dir, "documents")
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(jobs.repeated_passages(spark, small_dir), expected)


@pytest.mark.parametrize("group_suffixes", [12, 20_000])
def test_overlapping_repeats_match_brute_force(spark, many_partitions, group_suffixes):
    rng = np.random.default_rng(0)
    shared_words = make_random_words(30, 1000)
    texts = [
        make_random_words(n % 50, n, vocabulary=2)
        + shared_words[rng.integers(15) :]
        + make_random_words(n % 7, n)
        for n in range(80)
    ] + [["la"] * n for n in (9, 10, 40, 11)]
    documents = spark.createDataFrame(
        [(n, " ".join(t)) for n, t in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    deduped_df = remove_repeated_passages(
        documents, SubstringDedupSettings(10, group_suffixes)
    )
    assert [
        text.split() for _, text in collect_sorted_rows(deduped_df, "doc_id", "text")
    ] == brute_force_dedup(texts, 10)


def test_extends_prefixes_only_for_oversized_groups(spark):
    passages = ["x rare one", "rare two", "the a", "the a", "x the b", *["the end"] * 3]
    rows = [(passage.count("x"), passage) for passage in passages]
    suffixes = spark.createDataFrame(rows, "n_before int, passage string")
    partitioned_df, oversized_df = partition_by_prefix(
        suffixes, max_depth=2, group_suffixes=2
    )
    groups_df = partitioned_df.groupBy("prefix").agg(
        F.sort_array(F.collect_list("passage")).alias("members")
    )
    assert collect_sorted_rows(groups_df, "members") == [
        (["rare two", "x rare one"],),
        (["the a", "the a"],),
        (["x the b"],),
    ]
    assert collect_sorted_rows(oversized_df, "passage") == [("the end",)] * 3


def test_handles_edge_case_rows(spark):
    passage = " ".join(make_random_words(50, 1))
    long_text = " ".join(make_random_words(200_000, 2))
    truncated_passage = passage.partition(" ")[2]
    rows = [
        (None, passage),
        (1, f"{passage} {passage}"),
        (2, f"é\u00a0b\n\n{passage.replace(' ', '\t\r\n')} stays  so\n{passage}\n"),
        (3, passage),
        (3, passage),
        (3, "another text"),
        (4, truncated_passage),
        (5, None),
        (6, ""),
        (7, long_text),
        (8, f"{long_text} end"),
    ]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    documents = documents.withColumns(
        dict.fromkeys(["cut", "row", "n_words"], F.lit("clash"))
    )
    deduped_df = remove_repeated_passages(documents)
    assert deduped_df.columns == [*documents.columns, "n_removed", "removed"]
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "n_words", "n_removed", "removed"
    ) == [
        (None, passage, 50, 0, []),
        (1, f"{passage} {passage}", 100, 0, []),
        (2, "é\u00a0b\n\nstays  so", 103, 100, [(1, 51), (53, 103)]),
        (3, "", 50, 50, [(0, 50)]),
        (3, "", 50, 50, [(0, 50)]),
        (3, "another text", 2, 0, []),
        (4, truncated_passage, 49, 0, []),
        (5, None, 0, 0, []),
        (6, "", 0, 0, []),
        (7, long_text, 200_000, 0, []),
        (8, "end", 200_001, 200_000, [(0, 200_000)]),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(
        spark.createDataFrame([], DOCUMENTS_SCHEMA)
    ).isEmpty()
