"""Tests for the toxicity classifier. All toxic examples are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.llm import jobs, toxicity
from courtcast.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.comparing import pairwise_auc, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, DOCUMENTS_SCHEMA, make_random_words

LABELS_SCHEMA = "doc_id long, toxic int"
SMALL_SETTINGS = ToxicitySettings(n_buckets=1 << 16)


def make_text_with_word(word: str, seed: int) -> str:
    return " ".join(
        [
            *make_random_words(20, seed, 300),
            word,
            *make_random_words(20, seed + 1000, 300),
        ]
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, make_text_with_word("pleasant" if n % 4 else "blunderhead", n))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(201)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (4, 1),
    ]
    documents = spark.createDataFrame(
        [*rows, rows[0], (200, None), (None, "x")], DOCUMENTS_SCHEMA
    )
    return documents, spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity_model(*labelled, SMALL_SETTINGS)


def test_holdout_accuracy_without_label_leakage(spark, medium_dir, tmp_path):
    scores_df = jobs.toxicity_scores(spark, medium_dir)
    labelled_df = scores_df.join(jobs.read_table(spark, medium_dir, "labels"), "doc_id")
    holdout_pdf = labelled_df.where("held_out").toPandas()
    assert pairwise_auc(holdout_pdf.score, holdout_pdf.toxic) >= 0.85
    assert (holdout_pdf.predicted == holdout_pdf.toxic).mean() >= 0.9

    flipped_label = F.when(F.col("held_out"), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labelled_df.select("doc_id", flipped_label.alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert collect_sorted_rows(
        jobs.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores_df)


def test_detects_unseen_misspellings(spark, model):
    words = ["blunderhaed", "BLUNDERRHEAD!", "blund3rhead", "pleasent", "unrelated"]
    rows = [(n, make_text_with_word(word, 500 + n)) for n, word in enumerate(words)]
    filtered_df = drop_toxic(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), model)
    assert collect_sorted_rows(filtered_df, "doc_id") == [(3,), (4,)]


def test_handles_edge_case_rows(spark, model):
    text_with_toxic_suffix = " ".join(
        make_random_words(1_000_000, 0, 300) + ["blunderhead"] * 30_000
    )
    texts = [text_with_toxic_suffix, None, *EDGE_CASE_TEXTS, "...", "a"]
    documents = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
    scored_df = score_toxicity(documents.withColumn("score", F.lit("clash")), model)
    _, scores, predictions = zip(
        *collect_sorted_rows(scored_df, "doc_id", "score", "predicted")
    )
    assert all(0 <= score <= 1 for score in scores)
    assert predictions[:4] == (1, 0, 0, 0) and scores[1] == scores[2] == scores[3]
    for text in (None, "", "a"):
        assert (
            drop_toxic(
                spark.createDataFrame([(None, text)] * 2, DOCUMENTS_SCHEMA), model
            ).count()
            == 2
        )
    assert score_toxicity(documents.limit(0), model).isEmpty()


def test_training_is_independent_of_partitioning(labelled, model):
    retrained_model = train_toxicity_model(
        *(df.repartition(5) for df in labelled), SMALL_SETTINGS
    )
    np.testing.assert_array_equal(retrained_model.embeddings, model.embeddings)


@pytest.mark.parametrize("bound", [{"max_examples": 30}, {"max_example_bytes": 5000}])
def test_training_sample_respects_size_limits(labelled, monkeypatch, bound):
    monkeypatch.setattr(toxicity, "fit", lambda texts, *_: texts.to_pylist())
    settings = ToxicitySettings(**bound)
    sample = train_toxicity_model(*labelled, settings)
    assert 20 < len(sample) <= settings.max_examples
    assert sum(map(len, sample)) <= settings.max_example_bytes


def test_predicts_non_toxic_when_trained_without_labels(labelled):
    documents, labels = labelled
    scored_df = score_toxicity(
        documents, train_toxicity_model(documents, labels.limit(0), SMALL_SETTINGS)
    )
    assert collect_sorted_rows(scored_df.select("score", "predicted").distinct()) == [
        (pytest.approx(0.25), 0)
    ]
