"""Class-balanced logistic regression with L2 regularization."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from courtcast.execution import materialize
from courtcast.functions.metrics import MODEL_FEATURES
from courtcast.models.forest import (
    balanced_class_weights,
    feature_vector,
    lookup_class_weight,
)
from courtcast.operators.distributions import standardize

INTERCEPT = "intercept"


def compute_odds_ratios(
    examples: DataFrame,
    class_counts: Mapping[int, int],
    features: Sequence[str] = MODEL_FEATURES,
    l2_penalty: float = 0.005,
) -> dict[str, float | None]:
    """Compute the odds ratio of label 1 for a one standard deviation increase in each feature.

    ``INTERCEPT`` maps to the odds at the feature means. ``l2_penalty`` multiplies the squared
    coefficients. All values are None if the examples contain fewer than two classes.
    """
    terms = [*features, INTERCEPT]
    if len(class_counts) < 2:
        return dict.fromkeys(terms)
    scaled_df = standardize(examples, features).fillna(0.0, list(features))
    weight = lookup_class_weight("actual", balanced_class_weights(class_counts)).alias(
        "weight"
    )
    estimator = LogisticRegression(
        labelCol="actual",
        weightCol="weight",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-10,
        maxIter=200,
    )
    model = estimator.fit(
        materialize(scaled_df.select(feature_vector(features), "actual", weight))
    )
    return dict(
        zip(terms, map(math.exp, [*model.coefficients.toArray(), model.intercept]))
    )
