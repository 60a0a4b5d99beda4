"""Shared training utilities: labelled text selection and gradient-based optimization."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from threadlens.llm.tasks import stored, sanitize_text
from threadlens.operators.bloom import build_filter
from threadlens.operators.joins import lookup


def to_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Other values are dropped; conflicts resolve to 1."""
    typed = labels.select(col("doc_id").cast("long"), col("label").try_cast("int"))
    valid = typed.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return stored(valid.groupBy("doc_id").agg(F.max("label").alias("label")), "labels")


def get_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the full ``text`` and the ``label`` of every labelled document.

    Each label's texts are selected with a Bloom filter on its ids, and an id-only anti join finds
    the false positives. As long as those are few enough to broadcast, no text is shuffled.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").filter(isnotnull("doc_id"))

    def get_texts_for_label(label: int) -> DataFrame:
        label_rows = labels.filter(col("label") == label)
        candidates = build_filter(
            label_rows, ["doc_id"], label_rows.count()
        ).keep_likely(texts, ["doc_id"])
        false_positives = stored(
            candidates.select("doc_id").distinct().join(label_rows, "doc_id", "anti"),
            "strays",
        )
        matched = lookup(candidates, false_positives, ["doc_id"], "anti")
        return matched.select(sanitize_text(), lit(label).alias("label"))

    return get_texts_for_label(0).union(get_texts_for_label(1))


def sample_texts(docs: DataFrame, labels: DataFrame, size: int) -> pa.Table:
    """Sample up to ``size`` documents with full ``text`` and ``label``, roughly balanced by label.

    Documents are sampled by a hash of the id, so the result does not depend on partitioning.
    Empty texts are excluded. ``count`` is the total number of rows with that label.
    """
    valid_labels = labels.select(col("doc_id").cast("long"), "label").dropna()
    label_counts = stored(valid_labels.groupBy("label").count(), "label-counts")
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 1)
    # Pre-filter on each row's approximate rank within its label, so few rows need sorting.
    approx_rank = id_hash / 2.0**63 * col("count")
    candidates = lookup(valid_labels, label_counts, ["label"]).filter(
        approx_rank <= size
    )
    selected = stored(
        candidates.orderBy(approx_rank, "doc_id", "label").limit(size), "sample"
    )
    texts = docs.select(col("doc_id").cast("long"), "text").join(
        broadcast(selected), "doc_id"
    )
    deduplicated = (
        texts.filter("text <> ''")
        .groupBy(selected.columns)
        .agg(F.min("text").alias("text"))
    )
    sample = deduplicated.select(*selected.columns, sanitize_text()).toArrow()
    return sample.sort_by([("doc_id", "ascending"), ("label", "ascending")])


def optimize_with_adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Update weights in place with Adam (Kingma and Ba, 2015), decaying the learning rate to 0."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
