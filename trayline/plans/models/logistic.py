"""Logistic regression on hashed features, with a convergence check."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

# Hashing into a fixed number of buckets bounds the model size without dropping any features.
NUM_HASH_BUCKETS = 1 << 18
MAX_STEPS = 1000


def hash_feature(*cols: Column) -> Column:
    """Return the hash bucket of the feature formed by the given columns."""
    return pmod(F.hash(*cols), lit(NUM_HASH_BUCKETS)).cast("string")


def fit_logistic(
    examples: DataFrame, reg_param: float, **options: str
) -> tuple[CountVectorizerModel, LogisticRegressionModel]:
    """Fit a logistic regression that predicts ``label`` from the hashed features in ``traits``.

    Only buckets present in the data get a weight. Returns the fitted vectorizer and model, or
    raises ``ArithmeticError`` if training does not converge.
    """
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=NUM_HASH_BUCKETS
    ).fit(examples)
    model = LogisticRegression(
        regParam=reg_param,
        standardization=False,
        maxIter=MAX_STEPS,
        tol=1e-4,
        **options,
    ).fit(vectorizer.transform(examples))
    if model.summary.totalIterations >= MAX_STEPS:
        raise ArithmeticError(f"The model has not converged in {MAX_STEPS} steps.")
    return vectorizer, model
