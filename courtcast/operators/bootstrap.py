"""Bootstrap confidence intervals for ROC-AUC.

Uses the Poisson bootstrap (Chamandy et al., 2012): each resample includes each row a Poisson(1)
number of times, so tasks can sample independently. Rows with the same score and class are sampled
together, so the cost scales with the number of distinct scores rather than the number of rows.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.numeric import floor_divide
from courtcast.operators.joins import join_null_safe
from courtcast.operators.ordered import with_running_totals
from courtcast.operators.roc import build_auc_aggregates, count_classes_by_score
from courtcast.operators.skew import spread_groups
from courtcast.schemas import select_fields

SCORES_PER_BLOCK = 4096


def _resample_blocks(
    blocks_df: DataFrame, group: Sequence[str], resamples: int, seed: int
) -> DataFrame:
    """Compute sampled class counts and within-block concordant pairs per block and resample."""
    key_cols = [*group, "block"]

    def resample_block(block_key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("score")
        rng = np.random.default_rng([seed, int(counts["block_hash"].iloc[0]) % 2**64])
        positives = rng.poisson(counts["positives"], (resamples, len(counts)))
        negatives = rng.poisson(counts["negatives"], (resamples, len(counts)))
        concordant_pairs = positives * (negatives.cumsum(axis=1) - negatives / 2)
        return pd.DataFrame(
            {
                **dict(zip(key_cols, block_key)),
                "resample": np.arange(resamples),
                "positives": positives.sum(axis=1),
                "negatives": negatives.sum(axis=1),
                "won_inside": concordant_pairs.sum(axis=1),
            }
        )

    schema = (
        select_fields(blocks_df.schema, key_cols)
        .add("resample", "long")
        .add("won_inside", "double")
    )
    return (
        spread_groups(
            blocks_df.withColumn("block_hash", F.xxhash64(*key_cols)), key_cols
        )
        .groupBy(*key_cols)
        .applyInPandas(
            resample_block, schema.add("positives", "long").add("negatives", "long")
        )
    )


def auc_interval(
    df: DataFrame,
    group: Sequence[str],
    score_col: str = "score",
    label_col: str = "actual",
    resamples: int = 500,
    confidence: float = 0.95,
    seed: int = 1,
    scores_per_block: int = SCORES_PER_BLOCK,
) -> DataFrame:
    """Return the ``roc_auc`` result per group with confidence bounds ``auc_low`` and ``auc_high``."""
    counts_df = count_classes_by_score(df, group, score_col, label_col).withColumn(
        "scores", F.lit(1)
    )
    cumulative_df = with_running_totals(
        counts_df, group, ["score"], ["negatives", "scores"]
    )
    block = floor_divide(F.col("scores_so_far") - 1, scores_per_block).alias("block")
    resampled_df = _resample_blocks(
        cumulative_df.select(*group, block, "score", "positives", "negatives"),
        group,
        resamples,
        seed,
    )

    positives = F.col("positives").cast("double")
    concordant_pairs = F.col("won_inside") + positives * (
        F.col("negatives_so_far") - F.col("negatives")
    )
    tail_prob = (1 - confidence) / 2
    bounds_df = (
        with_running_totals(
            resampled_df, [*group, "resample"], ["block"], ["negatives"]
        )
        .groupBy(*group, "resample")
        .agg(
            F.try_divide(
                F.sum(concordant_pairs), F.sum(positives) * F.sum("negatives")
            ).alias("auc")
        )
        .groupBy(*group)
        .agg(
            F.percentile("auc", tail_prob).alias("auc_low"),
            F.percentile("auc", 1 - tail_prob).alias("auc_high"),
        )
    )
    return join_null_safe(
        cumulative_df.groupBy(*group).agg(*build_auc_aggregates()), bounds_df, group
    )
