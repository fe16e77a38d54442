import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.operators import components
from courtcast.operators.components import connected_components, with_component_roots
from courtcast.operators.skew import with_group_aggregates
from tests.comparing import collect_sorted_rows


def make_edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "a long, b long")


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_components_match_min_label_propagation(
    spark, many_partitions, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(components, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    pairs = np.random.default_rng(0).integers(0, 150, (110, 2)).tolist()
    expected = list(range(150))
    for _ in expected:
        for src, dst in pairs:
            expected[src] = expected[dst] = min(expected[src], expected[dst])
    components_df = connected_components(
        make_edges_df(spark, [*pairs, (3, None), (7, 7)])
    )
    assert collect_sorted_rows(
        with_component_roots(spark.range(150), "id", components_df, "pool")
    ) == list(enumerate(expected))


def test_long_chain_converges_in_logarithmic_iterations(spark, monkeypatch):
    iterations = []
    original_step = components._rehang
    monkeypatch.setattr(
        components,
        "_rehang",
        lambda *args: iterations.append(1) or original_step(*args),
    )
    components_df = connected_components(spark.range(999).select("id", F.col("id") + 1))
    assert collect_sorted_rows(components_df) == [(node, 0) for node in range(1, 1000)]
    # Ten iterations each halve the chain, and one more detects convergence.
    assert len(iterations) <= 11


def test_empty_edges_yield_no_components(spark):
    assert connected_components(make_edges_df(spark, [])).isEmpty()


def test_group_aggregates_are_added_to_all_rows_of_groups_matching_having(
    spark, many_partitions
):
    input_df = spark.range(100).withColumn("key", F.greatest(F.lit(97), "id"))
    aggregates = {"size": F.count("*"), "last": F.max("id")}
    result_df = with_group_aggregates(
        input_df, ["key"], aggregates, "id", having=F.col("size") > 1
    )
    assert collect_sorted_rows(result_df, "id", "size", "last") == [
        (n, 98, 97) for n in range(98)
    ]
