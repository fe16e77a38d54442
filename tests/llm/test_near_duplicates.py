import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtcast.llm import jobs, near_duplicates
from courtcast.llm.alignment import (
    banded_edit_distance,
    count_unmatched_words,
    is_within_edit_distance,
)
from courtcast.llm.hashing import hash_words
from courtcast.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    near_duplicate_classes,
    sketch,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_random_words, read_table_rows


def codes(words: list[str]) -> np.ndarray:
    return hash_words([word.encode() for word in words])


def edit_distance(left: np.ndarray, right: np.ndarray) -> int:
    row = offsets = np.arange(len(right) + 1)
    for word in left:
        row = np.concatenate(
            [row[:1] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != word))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force_clusters(texts: dict[int, str]) -> list[tuple[int, int]]:
    word_hashes = {
        doc_id: codes(text.lower().split()) for doc_id, text in texts.items()
    }
    clusters = {doc_id: doc_id for doc_id in sorted(texts)}
    for left_id, left in word_hashes.items():
        for right_id, right in word_hashes.items():
            max_edits = max(len(left), len(right)) // 5
            if left_id < right_id and count_unmatched_words(
                left, right
            ) <= max_edits >= edit_distance(left, right):
                min_label, max_label = sorted([clusters[left_id], clusters[right_id]])
                clusters = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in clusters.items()
                }
    return list(clusters.items())


def apply_random_edits(words: list[str], n_edits: int, seed: int) -> list[str]:
    rng = np.random.default_rng(seed)
    words = list(words)
    for new_word in make_random_words(n_edits, seed):
        index = rng.integers(len(words))
        words[index : index + 1] = [[], [new_word], [new_word, words[index]]][
            rng.integers(3)
        ]
    return words


@settings(deadline=None, max_examples=150)
@given(st.integers(1, 500), st.integers(0, 99), st.integers(2, 30), st.integers(0, 150))
def test_banded_edit_distance_matches_full_edit_distance(
    length, edit_percent, vocab_size, band
):
    words = make_random_words(length, band, vocab_size)
    left = codes(words)
    right = codes(apply_random_edits(words, length * edit_percent // 100, vocab_size))
    expected = edit_distance(left, right)
    actual = banded_edit_distance(left, right, band)
    assert actual == expected if expected <= band else actual > band
    assert is_within_edit_distance(left, right, band) == (expected <= band)


def test_band_widens_for_moved_passage():
    words = make_random_words(3000, 0)
    original = codes(words)
    rotated = codes(words[290:] + words[:290])
    assert is_within_edit_distance(
        original, rotated, 580
    ) and not is_within_edit_distance(original, rotated, 579)


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(n_sketches=400)

    def estimate_similarity(left: list[str], right: list[str]) -> float:
        sketches = (
            sketch(codes(words), minhash, minhash.multipliers())
            for words in (left, right)
        )
        return np.mean(np.equal(*sketches))

    first = make_random_words(500, 1)
    second = make_random_words(500, 2)
    assert estimate_similarity(first + second, first + second) == 1
    assert 0.4 < estimate_similarity(first + second, second + first) < 0.6
    assert 0.15 < estimate_similarity(first, first + first) < 0.35


def test_job_matches_brute_force(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    actual = collect_sorted_rows(
        jobs.near_duplicates(spark, small_dir), "doc_id", "class_id"
    )
    assert actual == brute_force_clusters(texts)
    assert any(doc_id != class_id for doc_id, class_id in actual)


def test_finds_duplicates_when_buckets_start_with_false_positives(
    spark, many_partitions
):
    passage = make_random_words(100, 0)
    # Texts 0 to 9 share the same k-mers, so they come first in the buckets, but are too long or short to match.
    word_lists = [
        passage[:75],
        passage[25:],
        *(passage + make_random_words(45, n) for n in range(1, 9)),
    ]
    word_lists += [passage + make_random_words(10 + n, n) for n in range(10, 40)]
    word_lists += [
        apply_random_edits(make_random_words(120, 99), 3, n) for n in range(40)
    ]
    texts = {n: " ".join(words) for n, words in enumerate(word_lists)}
    documents = spark.createDataFrame(list(texts.items()), DOCUMENTS_SCHEMA)
    clusters_df = near_duplicate_classes(documents, OrderMinHash(tile_rows=8))
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(texts)


def test_finds_all_duplicates_when_all_texts_hash_to_same_buckets(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "sketch", lambda *_: np.array([1 << 40, 2 << 40])
    )
    # Build pairs of varying length, on both sides of the edit distance threshold.
    word_lists = [make_random_words(5 + 3 * n, n, vocabulary=200) for n in range(60)]
    word_lists += [
        apply_random_edits(words, len(words) // 5 + n % 3, n)
        for n, words in enumerate(word_lists)
    ]
    texts = {n: " ".join(words) for n, words in enumerate(word_lists)}
    documents = spark.createDataFrame(list(texts.items()), DOCUMENTS_SCHEMA)
    expected = brute_force_clusters(texts)
    assert 70 < len({class_id for _, class_id in expected}) < 110
    assert (
        collect_sorted_rows(
            near_duplicate_classes(documents, OrderMinHash(tile_rows=32))
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_doc = make_random_words(60_000, 3)
    short_doc = make_random_words(50, 4)
    rows = [
        (1, None),
        (2, " \n"),
        (3, "Two  words"),
        (3, "Two  words"),
        (4, "two\nWORDS"),
        (5, "other words"),
        (None, "other words"),
        (6, " ".join(long_doc)),
        (7, " ".join(apply_random_edits(long_doc, 300, 5))),
        (8, " ".join(short_doc)),
        (9, " ".join(short_doc[:40] + make_random_words(10, 6))),
        (10, " ".join(make_random_words(11, 7) + short_doc[11:])),
    ]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    documents = documents.withColumns(
        dict.fromkeys(["class_id", "row", "a.b"], F.lit("clash"))
    )
    assert [
        class_id
        for _, class_id in collect_sorted_rows(near_duplicate_classes(documents))
    ] == [None, 1, 1, 3, 3, 3, 5, 6, 6, 8, 8, 10]
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "class_id") == [
        (n, "clash") for n in (None, 1, 3, 5, 6, 8, 10)
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_classes(spark.createDataFrame([], DOCUMENTS_SCHEMA)).isEmpty()
