"""Read a saved forest as a node table and explain its predictions from decision paths."""

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtcast.execution import register_module_by_value
from courtcast.functions.literals import array_literal
from courtcast.functions.metrics import MODEL_FEATURES
from courtcast.models.forest import Forest, feature_vector
from courtcast.operators.joins import broadcast_if_small
from courtcast.sources.folders import Folder

register_module_by_value(__name__)

_PATH_SCHEMA = "parent_no int, depth int, leaf_no int, root_probability double, shifts array<double>"


def _trace_paths(tree: pd.DataFrame) -> pd.DataFrame:
    """Add decision path columns to a tree. Spark numbers nodes from 0, parents before children."""
    tree = tree.sort_values("node_no", ignore_index=True)
    probability = tree["probability"].to_numpy()
    parent = np.full(len(tree), np.nan)
    depth = np.zeros(len(tree), "int32")
    contributions = np.zeros((len(tree), len(MODEL_FEATURES)))
    for split in tree[~tree["is_leaf"]].itertuples():
        feature_idx = MODEL_FEATURES.index(split.feature)
        for child in (int(split.left_no), int(split.right_no)):
            parent[child], depth[child] = split.node_no, depth[split.node_no] + 1
            contributions[child] = contributions[split.node_no]
            contributions[child, feature_idx] += probability[child] - split.probability
    return tree.assign(
        parent_no=parent,
        depth=depth,
        leaf_no=(tree["is_leaf"].cumsum() - 1).where(tree["is_leaf"]),
        root_probability=probability[0],
        shifts=list(contributions),
    )


def read_nodes(model_folder: Folder) -> DataFrame:
    """Read a saved deep-run forest as one row per node.

    Rows with ``feature`` at most ``threshold`` go to ``left_no``, and the rest to ``right_no``.
    ``probability`` is the weighted fraction of deep runs among the ``n_rows`` samples at the node.
    ``shifts`` holds each feature's cumulative contribution to it along the path from the root.
    """
    raw_df = model_folder.spark.read.parquet((model_folder / "data").path)
    is_split = F.col("leftChild") >= 0
    weighted_counts = F.col("impurityStats")
    feature = F.get(array_literal(MODEL_FEATURES), F.col("split.featureIndex"))
    nodes_df = raw_df.select("treeID", "nodeData.*").select(
        F.col("treeID").alias("tree_no"),
        F.col("id").alias("node_no"),
        (~is_split).alias("is_leaf"),
        F.when(is_split, feature).alias("feature"),
        F.when(is_split, F.get("split.leftCategoriesOrThreshold", 0)).alias(
            "threshold"
        ),
        F.when(is_split, F.col("leftChild")).alias("left_no"),
        F.when(is_split, F.col("rightChild")).alias("right_no"),
        F.col("rawCount").alias("n_rows"),
        "impurity",
        F.when(is_split, F.col("gain")).alias("gain"),
        F.try_divide(weighted_counts[1], weighted_counts[0] + weighted_counts[1]).alias(
            "probability"
        ),
    )
    output_schema = StructType([*nodes_df.schema, *StructType.fromDDL(_PATH_SCHEMA)])
    return nodes_df.groupBy("tree_no").applyInPandas(_trace_paths, output_schema)


def compute_feature_contributions(
    forest: Forest, nodes_df: DataFrame, df: DataFrame
) -> DataFrame:
    """Return one row per distinct input row and model ``feature``, with its ``contribution``.

    The probability change at each split on a row's decision path is attributed to the split's
    feature (Saabas, 2014). A row's contributions plus ``base_probability`` sum to its
    ``predicted_probability``. Path sums are precomputed, so each row only needs a leaf lookup.
    """
    leaves_df = nodes_df.where(
        F.col("is_leaf") & F.col("probability").isNotNull()
    ).select("tree_no", "leaf_no", "root_probability", "probability", "shifts")
    scored_df = forest.transform(
        df.select("*", feature_vector()), {forest.leafCol: "_leaves"}
    )
    leaf_assignments_df = scored_df.select(
        *df.columns,
        F.posexplode(vector_to_array("_leaves").cast("array<int>")).alias(
            "tree_no", "leaf_no"
        ),
    )
    contributions = (
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).alias("feature_value"),
            F.avg(F.col("shifts")[feature_idx]).alias("contribution"),
        )
        for feature_idx, name in enumerate(MODEL_FEATURES)
    )
    return (
        leaf_assignments_df.join(
            broadcast_if_small(leaves_df, forest.totalNumNodes), ["tree_no", "leaf_no"]
        )
        .groupBy(*df.columns)
        .agg(
            F.avg("root_probability").alias("base_probability"),
            F.avg("probability").alias("predicted_probability"),
            F.array(*contributions).alias("_shares"),
        )
        .select("*", F.inline("_shares"))
        .drop("_shares", *MODEL_FEATURES)
    )
