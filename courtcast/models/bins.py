"""Quantile bin edges for the model features, computed from exact ranks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.metrics import MODEL_FEATURES
from courtcast.functions.numeric import floor_divide
from courtcast.operators.ordered import with_running_totals


def compute_bin_edges(
    training: DataFrame, group: Sequence[str], max_bins: int
) -> DataFrame:
    """Return each group's total and positive counts and per-feature quantile edges (``cuts``)."""
    value_counts = (
        training.select(
            "*", F.posexplode(F.array(*MODEL_FEATURES)).alias("feature", "value")
        )
        .groupBy(*group, "feature", "value")
        .agg(F.count("*").alias("n_train"), F.sum("actual").alias("n_positive"))
    )
    count_aggs = [F.sum(name).alias(name) for name in ("n_train", "n_positive")]
    twice_mid_rank = 2 * F.col("n_train_so_far") - F.col("n_train")
    bin_index = floor_divide(twice_mid_rank * max_bins, 2 * F.col("n_train_total"))
    bins = F.sort_array(F.collect_list(F.struct("low", "high")))
    midpoints = F.zip_with(
        bins,
        F.slice(bins, 2, max_bins),
        lambda lower, upper: lower["high"] / 2 + upper["low"] / 2,
    )
    return (
        with_running_totals(value_counts, [*group, "feature"], ["value"], ["n_train"])
        .groupBy(*group, "feature", bin_index)
        .agg(F.min("value").alias("low"), F.max("value").alias("high"), *count_aggs)
        .groupBy(*group, "feature")
        .agg(F.array_compact(midpoints).alias("cuts"), *count_aggs)
        .groupBy(*group, "n_train", "n_positive")
        .agg(
            F.sort_array(F.collect_list(F.struct("feature", "cuts")))["cuts"].alias(
                "cuts"
            )
        )
    )
