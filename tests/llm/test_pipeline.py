import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtcast.llm import jobs
from courtcast.sources.parquet import checkpoint_step
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_random_words


def run_pipeline_stages(spark, input_df, data_dir) -> list:
    outputs = [input_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(checkpoint_step(stage(spark, outputs[-1], data_dir)))
    assert all(output.dtypes == input_df.dtypes for output in outputs[:-1])
    return outputs


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return jobs.read_table(spark, small_dir, "documents")


def test_each_stage_transforms_corpus(spark, small_dir, documents, tmp_path):
    # Two synthetic documents that share exactly one passage.
    overlapping_texts = {
        n: " ".join(make_random_words(60, 0) + make_random_words(100, n))
        for n in (9001, 9002)
    }
    synthetic_rows = [
        (n, text, "en", "planted", len(text)) for n, text in overlapping_texts.items()
    ]
    corpus = documents.union(spark.createDataFrame(synthetic_rows, documents.schema))
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    (tmp_path / "labels.parquet").symlink_to(f"{small_dir}/labels.parquet")

    *text_dfs, encoded_df = run_pipeline_stages(spark, corpus, str(tmp_path))
    raw, filtered, deduped, trimmed, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in text_dfs
    )
    assert set(raw) > set(filtered) > set(deduped)
    assert len({text for _, text in deduped}) == len(deduped)
    assert dict(trimmed).keys() == dict(deduped).keys()
    assert (dict(trimmed)[9001], dict(trimmed)[9002].split()) == (
        overlapping_texts[9001],
        make_random_words(100, 9002),
    )
    assert text_dfs[3].filter(F.col("n_chars") != F.length("text")).isEmpty()
    assert set(mixed) < set(trimmed) and len(mixed) > len(set(mixed))

    decoded_text = jobs.load_byte_tokenizer().decode(F.col("token_ids")).cast("string")
    assert collect_sorted_rows(encoded_df.select("doc_id", decoded_text)) == mixed
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_sorted_rows(encoded_df)


def test_all_stages_handle_edge_case_rows(spark, small_dir, documents):
    rows = [
        (None, None, None, None, None),
        (1, None, "en", "a", None),
        (2, "", None, "a", 0),
        (3, "w1 w2", "en", None, 5),
        (3, "w1 w2", "en", None, 5),
        (4, " ".join(make_random_words(100_000, 0)), "en", "b", 1),
    ]
    conflicting_cols = [
        "score",
        "class_id",
        "n_words",
        "removed",
        "size",
        "copies",
        "row",
        "token_ids",
    ]
    input_df = spark.createDataFrame(rows, documents.schema)
    outputs = run_pipeline_stages(
        spark,
        input_df.withColumns(dict.fromkeys(conflicting_cols, F.lit("x"))),
        small_dir,
    )
    assert collect_sorted_rows(outputs[3], "doc_id", *conflicting_cols) == [
        (n, *"x" * 8) for n in (None, 1, 3, 4)
    ]
    assert collect_sorted_rows(outputs[5], "doc_id") == collect_sorted_rows(
        outputs[4], "doc_id"
    )


def test_handles_empty_input(spark, small_dir, documents):
    assert all(
        output.isEmpty()
        for output in run_pipeline_stages(spark, documents.limit(0), small_dir)
    )
