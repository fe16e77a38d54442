"""Exact ROC curves and ROC-AUC.

Rows are first counted per distinct score, so ties add no cost, and the counts are accumulated over
range partitions, so large groups scale. AUC is the rank statistic of Hanley and McNeil (1982).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.operators.ordered import with_running_totals

CLASS_COUNT_COLUMNS = ("positives", "negatives")


def count_classes_by_score(
    df: DataFrame, group: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and score. Null scores count as neither."""
    has_score = F.col(score_col).isNotNull()
    return df.groupBy(*group, (F.col(score_col) + 0.0).alias("score")).agg(
        F.count_if(has_score & (F.col(label_col) == 1)).alias("positives"),
        F.count_if(has_score & (F.col(label_col) == 0)).alias("negatives"),
    )


def build_auc_aggregates() -> list[Column]:
    """Build AUC aggregates over score counts that have ``negatives_so_far`` by ascending score."""
    negatives_below = F.col("negatives_so_far") - F.col("negatives") / 2
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return [
        F.zeroifnull(F.sum("positives")).alias("n_positive"),
        F.zeroifnull(F.sum("negatives")).alias("n_negative"),
        F.try_divide(F.sum(F.col("positives") * negatives_below), n_pairs).alias("auc"),
    ]


def roc_auc(
    df: DataFrame,
    group: Sequence[str] = (),
    score_col: str = "score",
    label_col: str = "actual",
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and ``auc`` per group, ignoring null scores.

    ``auc`` is the fraction of (positive, negative) pairs in which the positive scores higher, with
    ties counting as half. It is null if either class is missing.
    """
    counts_df = count_classes_by_score(df, group, score_col, label_col)
    cumulative_df = with_running_totals(counts_df, group, ["score"], ["negatives"])
    return cumulative_df.groupBy(*group).agg(*build_auc_aggregates())


def compute_roc_points(
    df: DataFrame, score_col: str = "score", label_col: str = "actual"
) -> DataFrame:
    """Compute a ROC point per distinct score, classifying rows at or above it as positive."""
    counts_df = count_classes_by_score(
        df.filter(F.col(score_col).isNotNull()), (), score_col, label_col
    )
    true_positives = F.col("positives_so_far")
    false_positives = F.col("negatives_so_far")
    return with_running_totals(
        counts_df, (), [F.desc("score")], CLASS_COUNT_COLUMNS
    ).select(
        F.col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        F.try_divide(true_positives, "positives_total").alias("true_positive_rate"),
        F.try_divide(false_positives, "negatives_total").alias("false_positive_rate"),
        F.try_divide(true_positives, true_positives + false_positives).alias(
            "precision_rate"
        ),
    )
