"""Binary classifier shared by the predictive models."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.sources.scratch import cached

_REGULARISATION = 0.01


def fit_logistic_regression(
    examples: DataFrame, features: Mapping[str, Column], label: Column
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    If the examples do not contain both classes, no feature weights can be learned, so the smoothed
    positive rate is returned as a constant.
    """
    feature_cols = [feature.cast("double") for feature in features.values()]
    encoded = examples.select(
        F.array(*feature_cols).alias("features"), label.alias("outcome")
    )
    with cached(encoded):
        num_examples, num_positive = encoded.agg(
            F.count("*"), F.count_if("outcome")
        ).first()
        if num_positive in (0, num_examples):
            return F.lit((num_positive + 1) / (num_examples + 2))
        training_data = encoded.select(
            array_to_vector("features").alias("features"),
            F.col("outcome").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=_REGULARISATION, maxIter=50, tol=1e-5).fit(
            training_data
        )

    weights = model.coefficients.toArray().tolist()
    terms = [
        weight * feature for weight, feature in zip(weights, feature_cols, strict=True)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
