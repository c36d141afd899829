"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeperbook.session import materialize


def fit_probability(
    training_df: DataFrame,
    features: Sequence[Column],
    label_col: str,
    reg_param: float = 0.001,
) -> Column:
    """Fit a logistic regression and return the probability of the boolean ``label_col``.

    ``features`` must be non-null. The result can be selected from any DataFrame on which they
    resolve. If either class is missing from training, returns the smoothed base rate as a constant.
    """
    examples = materialize(
        training_df.select(
            array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
            F.col(label_col).cast("double").alias("label"),
        )
    )
    num_rows, num_positive = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positive in (0, num_rows):
        return F.lit((num_positive + 1) / (num_rows + 2))
    # Floor regularization at the weight of one example to stabilize fits on small samples.
    model = LogisticRegression(regParam=max(reg_param, 1 / num_rows)).fit(examples)
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (feature * weight for feature, weight in terms), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))
