"""A local nutrition grader trained on the hosted model's logged replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_union,
    broadcast,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from trayline.functions.grades import FALLBACK_GRADE, GRADES
from trayline.functions.text import fold_accents, normalize_name
from trayline.operators.ranking import modal_value
from trayline.plans.models.logistic import fit_logistic, hash_feature
from trayline.plans.nutrition.log import GRADE_KEY, dedupe_calls
from trayline.sources.scratch import create_local_dataframe

MODEL_TABLE = "grade_model"

# Items whose name length is a multiple of this form the holdout set for measuring accuracy.
HOLDOUT_MODULUS = 5

# Constant term added to every item; its weights are the model's intercepts.
_INTERCEPT_TERM = "always:"
_MODEL_SCHEMA = "term string, weights array<double>"


def labelled_items(replies: DataFrame) -> DataFrame:
    """Return items with a valid reply, their modal grade as ``label`` and a ``held_out`` flag."""
    valid_calls = dedupe_calls(replies).filter("letter IS NOT NULL")
    labels = modal_value(valid_calls, GRADE_KEY, "letter", "label").drop("row_count")
    return labels.withColumn("held_out", length("item_name") % HOLDOUT_MODULUS == 0)


def train_grader(examples: DataFrame, l2_penalty: float = 0.1) -> DataFrame:
    """Fit a logistic regression on the name tokens and categories of labelled items.

    The model is a plain table of hashed terms, each with a weight per grade, so it is stored and
    versioned like any other table. ``l2_penalty`` is relative to the summed loss, so its effect
    decreases as the training set grows.
    """
    spark = examples.sparkSession
    example_count = examples.count()
    if not example_count:
        return create_local_dataframe(spark, [], _MODEL_SCHEMA)

    label_index = array_position(lit(list(GRADES)), col("label")) - 1
    train_df = examples.select(
        _hashed_terms().alias("traits"), label_index.alias("label")
    )
    vectorizer, model = fit_logistic(
        train_df, l2_penalty / example_count, family="multinomial"
    )
    weights = dict(
        zip(vectorizer.vocabulary, model.coefficientMatrix.toArray().T.tolist())
    )
    weights[_INTERCEPT_TERM] = model.interceptVector.toArray().tolist()
    return create_local_dataframe(spark, weights.items(), _MODEL_SCHEMA)


def predict_grades(items: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``predicted`` grade to distinct item rows, or the fallback if the model is empty."""
    # Round scores so floating-point error cannot break ties; ties go to the earlier letter.
    logits = (F.round(F.sum(get("weights", index)), 6) for index in range(len(GRADES)))
    scores = [
        struct(logit, lit(-index), lit(GRADES[index]).alias("grade"))
        for index, logit in enumerate(logits)
    ]
    prediction = when(count("weights") > 0, greatest(*scores)["grade"]).otherwise(
        FALLBACK_GRADE
    )
    terms = items.withColumn(
        "term", explode(array_append(_hashed_terms(), _INTERCEPT_TERM))
    )
    # Safe to broadcast: the model size is bounded by the number of hash buckets.
    weighted_terms = terms.join(broadcast(model), "term", "left")
    return weighted_terms.groupBy(*items.columns).agg(prediction.alias("predicted"))


def _hashed_terms() -> Column:
    tokens = regexp_extract_all(lower(fold_accents(col("item_name"))), lit("[a-z]+"), 0)
    category_terms = (
        concat(lit(f"{name}:"), normalize_name(col(name))) for name in GRADE_KEY[1:]
    )
    return transform(
        array_union(tokens, array(*category_terms)), lambda term: hash_feature(term)
    )
