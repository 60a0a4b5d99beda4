"""Fit and apply MLlib linear models on numeric and token features."""

import logging
from collections.abc import Callable, Mapping

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    isnull,
    lit,
    stddev_pop,
    when,
)

from threadlens.functions.numbers import signed_log
from threadlens.models.vocabulary import HASH_WIDTH, fit_vocabulary
from threadlens.operators.joins import lookup
from threadlens.sources.scratch import materialize, materialize_and_measure

logger = logging.getLogger(__name__)

AUTHOR_COUNTERS = ("reputation", "views", "up_votes", "down_votes")

# A token must appear in at least this many examples to get a weight.
_MIN_EXAMPLES = 5

# Training stops at convergence. The iteration limit is only a safeguard and logs a warning if hit.
_TOLERANCE = 1e-4
_MOST_ITERATIONS = 1000


def with_author(
    posts: DataFrame, users: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Left-join each post to its author's counters, which are null if the author is unknown."""
    authors = users.select("id", *AUTHOR_COUNTERS)
    return lookup(
        posts, authors, {"owner_user_id": "id"}, "left", sample_from=sample_from
    )


def author_features() -> dict[str, Column]:
    """Build author reputation features from the columns added by :func:`with_author`."""
    return {name: signed_log(name) for name in AUTHOR_COUNTERS} | {
        "gone": isnull("reputation")
    }


def with_features(
    rows: DataFrame, numbers: Mapping[str, Column], tokens: Column
) -> DataFrame:
    """Add the feature columns: a ``numbers`` vector (nulls filled with 0) and a ``tokens`` array."""
    filled = [
        coalesce(feature.cast("double"), lit(0.0)) for feature in numbers.values()
    ]
    feature_cols = {"numbers": array_to_vector(array(*filled)), "tokens": tokens}
    size_hint = VectorSizeHint(
        inputCol="numbers", size=len(filled), handleInvalid="optimistic"
    )
    return size_hint.transform(rows.withColumns(feature_cols))


def predict_probability(
    training: DataFrame, outcome: Column, rows: DataFrame, hash_width: int = HASH_WIDTH
) -> DataFrame:
    """Fit a logistic regression and add the outcome's probability to ``rows`` as ``estimate``."""
    predict, mean_label = _fit(LogisticRegression(), training, outcome, hash_width)
    if predict is None:
        return rows.withColumn(
            "estimate", lit(0.5 if mean_label is None else mean_label)
        )
    return predict(rows).withColumn("estimate", vector_to_array("probability")[1])


def predict_value(
    training: DataFrame, target: Column, rows: DataFrame, hash_width: int = HASH_WIDTH
) -> DataFrame:
    """Fit ``target`` by least squares and add its prediction to ``rows`` as ``estimate``."""
    predict, mean_label = _fit(
        LinearRegression(solver="l-bfgs"), training, target, hash_width
    )
    if predict is None:
        return rows.withColumn("estimate", lit(mean_label or 0.0))
    return predict(rows).withColumnRenamed("prediction", "estimate")


def _fit(
    estimator: Predictor, training: DataFrame, label: Column, hash_width: int
) -> tuple[Callable[[DataFrame], DataFrame] | None, float | None]:
    """Return a fitted prediction function (``None`` if the labels do not vary) and the mean label.

    The L1 (lasso) penalty keeps only features whose effect exceeds two standard errors.
    """
    examples, label_stats = materialize_and_measure(
        training.select("numbers", "tokens", label.cast("double").alias("label")),
        "examples",
        count=count("*"),
        mean=avg("label"),
        spread=when(F.min("label") < F.max("label"), stddev_pop("label")),
    )
    if not label_stats["spread"]:
        return None, label_stats["mean"]
    vocabulary = fit_vocabulary(
        examples, _MIN_EXAMPLES, label_stats["count"], hash_width
    )
    assembler = VectorAssembler(inputCols=["numbers", "present"], outputCol="features")

    def assemble_features(rows: DataFrame) -> DataFrame:
        return assembler.transform(vocabulary.mark(rows, "present"))

    l1_penalty = 2 * label_stats["spread"] / label_stats["count"] ** 0.5
    estimator.setParams(
        regParam=l1_penalty,
        elasticNetParam=1.0,
        maxIter=_MOST_ITERATIONS,
        tol=_TOLERANCE,
    )
    # Strip the column metadata so the vocabulary is not sent to every task in every iteration.
    train_df = (
        assemble_features(examples)
        .select("features", "label")
        .withMetadata("features", {})
    )
    model = estimator.fit(materialize(train_df, "features"))
    if model.summary.totalIterations >= _MOST_ITERATIONS:
        logger.warning(
            "the model has not converged after %d iterations", _MOST_ITERATIONS
        )
    return lambda rows: model.transform(assemble_features(rows)), label_stats["mean"]
