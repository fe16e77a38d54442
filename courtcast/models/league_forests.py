"""Per-league random forests, trained together for all leagues.

Fitting a Spark ML model per league would run one job per league and tree level. Instead, rows are
shuffled by league and each task trains the forests for its leagues. Leagues too large for one task
are trained level by level: each level of all trees takes one aggregation (class counts by node,
feature and bin) and one join that routes rows to child nodes. Both strategies give the same trees.

Bootstrap counts and candidate features are derived from hashes of the seed and the row values, and
splits are chosen from integer counts. A league's scores are therefore independent of partitioning
and of other leagues.
"""

from dataclasses import asdict
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.execution import materialize, register_module_by_value
from courtcast.functions.literals import bigint
from courtcast.functions.metrics import MODEL_FEATURES
from courtcast.functions.numeric import poisson_draw
from courtcast.models.bins import compute_bin_edges
from courtcast.models.forest import ForestSettings
from courtcast.models.growth import (
    FEATURE_SUBSETS,
    TreeGrower,
    average_tree_probabilities,
)
from courtcast.operators.columns import union_by_name
from courtcast.operators.joins import broadcast_if_small
from courtcast.operators.ranking import first_row
from courtcast.operators.skew import (
    MAX_GROUP_ROWS,
    dispatch_by_group_size,
    repartition_deterministically,
    get_shuffle_partitions,
    spread_groups,
)
from courtcast.sources.parquet import store_for_reuse

register_module_by_value(__name__)

_NODE_KEYS = ["league_id", "tree", "node"]
_CLASSES = ("negative", "positive")
_ROW_IDENTITY_COLUMNS = ("copy_no", "actual", *MODEL_FEATURES)
_SCORE_SCHEMA = "league_id long, bins array<int>, predicted_probability double"
# Number of (row, tree) pairs that a task processes per batch.
_VISITS_PER_BATCH = 1 << 18


def _bin_features(examples: DataFrame, max_bins: int) -> DataFrame:
    """Add ``bins``, ``n_train`` and ``balance`` (the positive class weight) to the examples.

    The negative class has weight 1. ``balance`` is null for leagues that are missing a class.
    """
    df = repartition_deterministically(examples, get_shuffle_partitions(examples))
    bin_edges_df = compute_bin_edges(
        df.filter(~F.col("held_out")), ["league_id"], max_bins
    )
    bins = F.zip_with(
        F.array(*MODEL_FEATURES),
        "cuts",
        lambda value, edges: F.size(F.filter(edges, lambda edge: edge < value)),
    )
    pos_weight = F.try_divide(
        F.nullifzero(F.col("n_train") - F.col("n_positive")), "n_positive"
    )
    return df.join(bin_edges_df.hint("merge"), "league_id", "left").select(
        *df.columns,
        bins.alias("bins"),
        pos_weight.alias("balance"),
        F.zeroifnull("n_train").alias("n_train"),
    )


def _at_roots(rows: DataFrame, settings: ForestSettings) -> DataFrame:
    """Replicate each row per ``tree`` at the root ``node``. Node n has children 2n and 2n + 1."""
    tree_ids = F.explode(F.sequence(F.lit(1), F.lit(settings.num_trees)))
    return rows.withColumn("tree", tree_ids).withColumn("node", bigint(1))


def _draw_bootstrap_samples(train_df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Return the bootstrap count per tree and sampled row, in the column for the row's class."""
    draws = poisson_draw(F.lit(settings.seed), "tree", *_ROW_IDENTITY_COLUMNS)
    sampled_df = (
        _at_roots(train_df, settings)
        .withColumn("draws", draws)
        .filter(F.col("draws") > 0)
    )
    positive = F.col("draws") * F.col("actual")
    class_counts = [
        (F.col("draws") - positive).alias("negative"),
        positive.alias("positive"),
    ]
    return sampled_df.select(*_NODE_KEYS, "bins", "balance", *class_counts)


def _find_best_splits(samples_df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Find the split with the lowest Gini impurity for each impure node that can be split.

    Rows whose ``feature`` bin is above ``last_bin`` go right. ``left`` and ``right`` hold the
    weighted positive fraction of each child.
    """
    subsets = FEATURE_SUBSETS.tolist()
    subset_idx = F.pmod(
        F.hash(F.lit(settings.seed), "tree", "node"), F.lit(len(subsets))
    )
    histograms_df = (
        samples_df.withColumn("feature", F.explode(F.get(F.lit(subsets), subset_idx)))
        .groupBy(
            *_NODE_KEYS,
            "balance",
            "feature",
            F.get("bins", "feature").alias("last_bin"),
        )
        .agg(*(F.sum(name).alias(name) for name in _CLASSES))
    )
    cumulative_window = Window.partitionBy(*_NODE_KEYS, "feature").orderBy("last_bin")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = [F.sum(name).over(full_window) for name in _CLASSES]
    left = [F.sum(name).over(cumulative_window) for name in _CLASSES]
    right = [total - left_count for total, left_count in zip(totals, left)]

    def positive_fraction(negative: Column, positive: Column) -> Column:
        return F.try_divide(
            positive * F.col("balance"), negative + positive * F.col("balance")
        )

    is_valid_split = (F.least(*totals) > 0) & (
        F.least(sum(left), sum(right)) >= settings.min_leaf_rows
    )
    impurity = left[0] * positive_fraction(*left) + right[0] * positive_fraction(*right)
    splits_df = histograms_df.select(
        *_NODE_KEYS,
        "feature",
        "last_bin",
        positive_fraction(*left).alias("left"),
        positive_fraction(*right).alias("right"),
        F.when(is_valid_split, impurity).alias("impurity"),
    )
    order_by = ["impurity", "feature", "last_bin"]
    return first_row(splits_df.dropna(subset="impurity"), _NODE_KEYS, order_by).drop(
        "impurity"
    )


def _route_to_children(rows: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Route rows to child nodes, setting ``share`` to the child's probability. Drop leaf rows."""
    goes_right = F.get("bins", "feature") > F.col("last_bin")
    child_cols = {
        "node": 2 * F.col("node") + goes_right.cast("int"),
        "share": F.when(goes_right, F.col("right")).otherwise(F.col("left")),
    }
    return (
        rows.join(splits_df, _NODE_KEYS)
        .withColumns(child_cols)
        .drop("feature", "last_bin", "left", "right")
    )


def _grow_by_levels(rows: DataFrame, settings: ForestSettings) -> DataFrame:
    """Compute ``predicted_probability`` for each distinct league and ``bins`` in the held-out rows.

    Trees are trained level by level. Held-out rows have null class counts and are routed through
    the trees together with the bootstrap samples.
    """
    samples_df = _draw_bootstrap_samples(rows.filter(~F.col("held_out")), settings)
    test_df = _at_roots(
        rows.filter("held_out").select("league_id", "bins").distinct(), settings
    )
    weighted_positive = F.col("positive") * F.col("balance")
    root_prob = (
        F.sum(weighted_positive) / F.sum(weighted_positive + F.col("negative"))
    ).alias("share")
    # Force a sort-merge join: size estimates ignore the per-tree explode, so the planner could
    # otherwise broadcast all the replicated rows.
    test_levels = [
        test_df.hint("merge").join(
            samples_df.groupBy(*_NODE_KEYS).agg(root_prob), _NODE_KEYS
        )
    ]

    level_df = union_by_name([samples_df, test_df])
    is_test_row = F.col("positive").isNull()
    for _ in range(settings.max_depth):
        splits_df = store_for_reuse(
            _find_best_splits(level_df.filter(~is_test_row), settings)
        )
        n_splits = splits_df.count()
        if not n_splits:
            break
        routed_df = _route_to_children(
            level_df.hint("merge"), broadcast_if_small(splits_df, n_splits)
        )
        level_df = store_for_reuse(
            routed_df.filter(is_test_row | ~F.col("share").isin(0, 1))
        )
        test_levels.append(level_df.filter(is_test_row))
    return (
        union_by_name(test_levels)
        .groupBy("league_id", "bins", "tree")
        .agg(F.max_by("share", "node").alias("leaf_share"))
        .groupBy("league_id", "bins")
        .agg(F.avg("leaf_share").alias("predicted_probability"))
    )


def _grow_league_forest(grower: TreeGrower, league: pa.Table) -> pa.Table:
    is_held_out = league["held_out"].to_numpy()
    train_table = league.filter(~is_held_out)
    labels = train_table["actual"].to_numpy()
    pos_weight = league["balance"][0].as_py()
    row_keys = [train_table[name].to_numpy() for name in _ROW_IDENTITY_COLUMNS]
    bins = league["bins"].combine_chunks().flatten().to_numpy().reshape(len(league), -1)
    test_bins, first_idx = np.unique(bins[is_held_out], axis=0, return_index=True)
    bins = np.vstack([test_bins, bins[~is_held_out]])

    def fit_predict(tree_ids: tuple[int, ...]) -> np.ndarray:
        bootstrap_counts = np.pad(
            grower.draw(tree_ids, labels, *row_keys), [(0, 0), (len(test_bins), 0)]
        )
        return grower.leaf_shares(bins, bootstrap_counts, tree_ids, 1, pos_weight)[
            :, : len(test_bins)
        ]

    tree_batches = batched(
        range(1, grower.num_trees + 1), max(_VISITS_PER_BATCH // len(bins), 1)
    )
    test_table = (
        league.select(["league_id", "bins"]).filter(is_held_out).take(first_idx)
    )
    return test_table.append_column(
        "predicted_probability",
        average_tree_probabilities(map(fit_predict, tree_batches)),
    )


def _grow_in_tasks(rows: DataFrame, settings: ForestSettings) -> DataFrame:
    """Compute the same result as ``_grow_by_levels`` for leagues that each fit in a single task."""
    grower = TreeGrower(**asdict(settings))
    input_df = rows.select(
        "league_id", "held_out", "balance", "bins", *_ROW_IDENTITY_COLUMNS
    )
    by_league = spread_groups(input_df, ["league_id"]).groupBy("league_id")
    return by_league.applyInArrow(
        lambda league: _grow_league_forest(grower, league), _SCORE_SCHEMA
    )


def forecast_each_league(
    examples: DataFrame,
    settings: ForestSettings = ForestSettings(),
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Score ``held_out`` rows with a class-balanced forest trained on the rest of their league.

    ``predicted_probability`` is null for leagues whose ``n_train`` training rows lack a class.
    """
    id_cols = ["league_id", "team_id", "season"]
    input_df = examples.select(*id_cols, "actual", "held_out", *MODEL_FEATURES)
    binned_df = materialize(
        spread_groups(_bin_features(input_df, settings.max_bins), [*id_cols, "copy_no"])
    )
    strategies = (
        partial(grow, settings=settings) for grow in (_grow_in_tasks, _grow_by_levels)
    )
    scores_df = dispatch_by_group_size(
        binned_df.dropna(subset="balance"), ["league_id"], *strategies, max_group_rows
    )
    scored_df = binned_df.filter("held_out").join(
        scores_df.hint("merge"), ["league_id", "bins"], "left"
    )
    return scored_df.select(*id_cols, "n_train", "predicted_probability", "actual")
