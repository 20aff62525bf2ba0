"""Helper for fitting a linear MLlib model on named columns and applying it as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit


def fit_linear_score(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
) -> Column:
    """Fit the estimator and return its linear predictor (intercept plus weighted features) as a column.

    Unlike ``model.transform``, the expression builds no vectors and does not ship the model to every task.
    """
    assembled_df = train_df.select(
        array_to_vector(array(*feature_cols)).alias("features"), label.alias("label")
    )
    model = estimator.fit(assembled_df)
    terms = (
        float(weight) * col(name)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))
