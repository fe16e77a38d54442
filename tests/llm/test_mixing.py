from collections import Counter

import pytest
from pyspark.sql import functions as F

from courtcast.llm import jobs
from courtcast.llm.mixing import Mixture, mix_sources, plan_mixture, weights_by_name
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import read_table_rows

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_job_reports_sizes_and_targets(spark, small_dir):
    documents = read_table_rows(small_dir, "documents")
    sizes = Counter()
    for row in documents:
        sizes[row["source"]] += len(row["text"].encode().split())
    targets = compute_expected_targets(sizes)
    actual_by_doc_id = {
        row.doc_id: row for row in jobs.source_mixture(spark, small_dir).collect()
    }
    assert len(actual_by_doc_id) == len(documents)
    for row in documents:
        actual = actual_by_doc_id[row["doc_id"]]
        source = row["source"]
        assert (actual.size, actual.source_size) == (
            len(row["text"].encode().split()),
            sizes[source],
        )
        assert actual.target == pytest.approx(targets[source])
        assert abs(actual.copies - targets[source] / sizes[source]) < 1
        assert actual.taken == actual.size * actual.copies <= 3 * actual.size


def test_redistributes_capped_budget_and_approximates_targets(spark, many_partitions):
    doc_counts = {"hot": 9000, "a": 30, "B": 700, "é": 800, "🙂": 1500, "\uffee": 5}
    doc_counts |= {"": 1000, None: 1100}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    documents = spark.createDataFrame(
        [(n, "a\tb", s) for n, s in enumerate(sources)], SOURCED_DOCUMENTS_SCHEMA
    )
    targets = compute_expected_targets(
        {source: 2 * count for source, count in doc_counts.items()}
    )
    plan_df = plan_mixture(documents, jobs.DEFAULT_MIXTURE)
    assert dict(
        plan_df.select("source", "target").distinct().collect()
    ) == pytest.approx(targets)

    mixed_rows = mix_sources(documents.repartition(5), jobs.DEFAULT_MIXTURE).collect()
    word_counts = {
        source: 2 * count
        for source, count in Counter(row.source for row in mixed_rows).items()
    }
    assert word_counts == pytest.approx(targets, rel=0.08)
    planned_copies = dict(
        plan_df.filter("copies > 0").select("doc_id", "copies").collect()
    )
    assert Counter(row.doc_id for row in mixed_rows) == planned_copies


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    rows = [
        (1, None, "blank"),
        (2, "", "blank"),
        (None, "a\u00a0b", None),
        (3, "x", None),
    ]
    rows += [(3, "x", None), (4, long_text, "long"), (5, "unwanted", "other")]
    documents = spark.createDataFrame(rows, SOURCED_DOCUMENTS_SCHEMA)
    documents = documents.withColumns(
        dict.fromkeys(["rate", "row", "copies"], F.lit("clash"))
    )
    mixture = Mixture(
        weights_by_name({"blank": 1, None: 1, "long": 1}), budget=9, max_rate=2
    )
    assert collect_sorted_rows(
        plan_mixture(documents, mixture), "doc_id", "size", "target", "copies"
    ) == [
        (None, 1, 6.0, 2),
        (1, 0, 0.0, 0),
        (2, 0, 0.0, 0),
        (3, 1, 6.0, 2),
        (3, 1, 6.0, 2),
        (4, 300_000, 600_000.0, 2),
        (5, 1, 0.0, 0),
    ]
    mixed_df = mix_sources(documents, mixture)
    assert mixed_df.columns == documents.columns
    expected_ids = (None, None, 3, 3, 3, 3, 4, 4)
    assert collect_sorted_rows(mixed_df, "doc_id", "copies") == [
        (doc_id, "clash") for doc_id in expected_ids
    ]
    assert mix_sources(documents.limit(0), jobs.DEFAULT_MIXTURE).isEmpty()
