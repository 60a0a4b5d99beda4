"""Latent Dirichlet allocation by online variational Bayes, on texts given as sets of word ids.

Fits the same model as MLlib's ``LDA`` for the same seed. MLlib runs inference one text at a time,
which is mostly overhead on short texts; here each task vectorizes it over hundreds. Partial counts
are aggregated in Spark, so the driver collects one row per word regardless of the number of texts
and partitions.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.polynomial import Chebyshev, Polynomial
from pyspark import Broadcast
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    monotonically_increasing_id,
    spark_partition_id,
    unwrap_udt,
)

from threadlens.sources.scratch import checkpoint_partitions
from threadlens.workers import ship_library

Batches = Iterator[pa.RecordBatch]

# A text has converged once the mean absolute change in its topic weights is at most this.
_TOLERANCE = 1e-3
_INIT_GAMMA_SHAPE = 100
# Cells per block (texts x words x topics), sized so that a block fits in the CPU cache.
_BLOCK_CELLS = 2**18


def fit_and_label(rows: DataFrame, settings: LDA) -> tuple[np.ndarray, DataFrame]:
    """Fit LDA and return the word-topic weights and the rows with their dominant ``topic``.

    The sparse vector ``features`` marks a row's words; rows with no words get a null topic. The
    document-topic prior is the single ``docConcentration`` value in ``settings`` and is not learned.
    """
    spark = rows.sparkSession
    ship_library(spark)
    indexed = rows.withColumns(
        {
            "words": unwrap_udt("features")["indices"],
            "text": monotonically_increasing_id(),
        }
    )
    texts = checkpoint_partitions(indexed.drop("features"))
    initial_model = settings.fit(rows.limit(1), {settings.maxIter: 0})
    weights, (prior,) = (
        initial_model.topicsMatrix().toArray(),
        settings.getDocConcentration(),
    )
    sample_rate = settings.getSubsamplingRate()
    num_topics = settings.getK()
    seed_rng = spark._jvm.java.util.Random(settings.getSeed())
    # Skip the first seed, which was used to initialize the weights.
    seed_rng.nextLong()
    num_updates = 0
    for _ in range(settings.getMaxIter()):
        minibatch = texts.select("text", "words").sample(
            True, sample_rate, seed_rng.nextLong()
        )
        if minibatch.isEmpty():
            continue
        num_updates += 1
        counts = _expected_counts(minibatch, weights, prior, seed_rng.nextLong())
        step_size = (
            settings.getLearningOffset() + num_updates
        ) ** -settings.getLearningDecay()
        weights = (1 - step_size) * weights + step_size * (
            counts / sample_rate + 1 / num_topics
        )
    word_probs = spark.sparkContext.broadcast(_compute_word_probs(weights))
    initial_gamma = _initial_topic_weights(
        initial_model._java_obj.oldLocalModel().seed(), num_topics
    )

    def predict_topics(words: pa.Array) -> pa.Array:
        topic_ids = np.full(len(words), -1, np.int32)
        for text_idx, word_ids in _iter_padded_blocks(words, num_topics):
            topic_ids[text_idx] = _infer_topic_weights(
                word_probs.value.take(word_ids, axis=0), initial_gamma, prior
            ).argmax(axis=1)
        return pa.array(topic_ids, mask=topic_ids < 0)

    labelled = texts.withColumn("topic", arrow_udf(predict_topics, "int")("words"))
    return weights, labelled.drop("text", "words")


def _expected_counts(
    texts: DataFrame, weights: np.ndarray, prior: float, seed: int
) -> np.ndarray:
    """Compute the expected word-topic counts over all texts (the E-step)."""
    word_probs = texts.sparkSession.sparkContext.broadcast(_compute_word_probs(weights))
    topic_cols = [f"topic_{topic}" for topic in range(weights.shape[1])]
    partition_counts = texts.withColumn("partition", spark_partition_id()).mapInArrow(
        partial(_compute_partition_counts, word_probs, prior, seed, topic_cols),
        ", ".join(["word long", *(f"{name} double" for name in topic_cols)]),
    )
    word_ids, *sums = (
        partition_counts.groupBy("word").sum(*topic_cols).toArrow().columns
    )
    word_probs.destroy()
    counts = np.zeros(weights.shape)
    counts[word_ids.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return counts


def _compute_partition_counts(
    chances: Broadcast, prior: float, seed: int, names: list[str], batches: Batches
) -> Batches:
    counts = np.zeros(chances.value.shape[::-1])
    for batch in filter(len, batches):
        initial_gamma = _initial_topic_weights(
            seed + batch["partition"][0].as_py(), len(names)
        )
        # Texts are sampled with replacement, so deduplicate to run inference once per text.
        _, first_idx, sample_counts = np.unique(
            batch["text"].to_numpy(), return_index=True, return_counts=True
        )
        for text_idx, word_ids in _iter_padded_blocks(
            batch["words"].take(first_idx), len(names)
        ):
            block = chances.value.take(word_ids, axis=0)
            topic_factors = _exp_digamma(
                _infer_topic_weights(block, initial_gamma, prior)
            )
            scaled_counts = sample_counts[text_idx, None] / _compute_likelihoods(
                block, topic_factors
            )
            word_ids = word_ids.T.ravel()
            scaled_counts = scaled_counts.T.copy()
            for topic_counts, topic_factor in zip(counts, topic_factors.T.copy()):
                np.add.at(
                    topic_counts, word_ids, (scaled_counts * topic_factor).ravel()
                )
    counts *= chances.value.T
    observed_ids = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch([observed_ids, *counts[:, observed_ids]], ["word", *names])


def _compute_word_probs(weights: np.ndarray) -> np.ndarray:
    """Return each word's geometric mean probability per topic, plus a final zero row for padding."""
    word_probs = np.zeros((len(weights) + 1, weights.shape[1]))
    for topic, column in enumerate(weights.T):
        word_probs[:-1, topic] = _exp_digamma(column) / _exp_digamma(column.sum())
    return word_probs


def _iter_padded_blocks(
    words: pa.Array, topics: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices and word ids (padded with -1) for blocks of similar-length, non-empty texts."""
    lengths = words.value_lengths().to_numpy()
    word_ids = words.flatten().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    remaining = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(remaining):
        positions = np.arange(lengths[remaining[0]])
        text_idx, remaining = np.split(
            remaining, [max(_BLOCK_CELLS // (len(positions) * topics), 1)]
        )
        padded = word_ids.take(offsets[text_idx, None] + positions, mode="clip")
        yield text_idx, np.where(
            positions < lengths[text_idx, None], padded, -1
        ).astype(np.intp)


def _infer_topic_weights(
    block: np.ndarray, start: np.ndarray, prior: float
) -> np.ndarray:
    """Infer each text's topic weights (gamma) from word probabilities shaped (text, word, topic)."""
    gamma = np.tile(start, (len(block), 1))
    result, text_idx, is_active = (
        gamma.copy(),
        np.arange(len(block)),
        np.ones(len(block), bool),
    )
    averaging_weights = np.full(len(start), 1 / len(start))
    while len(text_idx):
        topic_factors = _exp_digamma(gamma)
        prev_gamma = gamma
        gamma = (
            topic_factors
            * ((1 / _compute_likelihoods(block, topic_factors))[:, None] @ block)[:, 0]
            + prior
        )
        exceeds_tolerance = np.abs(gamma - prev_gamma) @ averaging_weights > _TOLERANCE
        converged = np.flatnonzero(is_active & ~exceeds_tolerance)
        result[text_idx[converged]], is_active[converged] = gamma[converged], False
        # Copying the block costs about one iteration, so drop converged texts only occasionally.
        if np.count_nonzero(is_active) < 0.8 * len(text_idx):
            compacted = (
                x.compress(is_active, axis=0)
                for x in (block, gamma, text_idx, is_active)
            )
            block, gamma, text_idx, is_active = compacted
    return result


def _compute_likelihoods(block: np.ndarray, topic_factors: np.ndarray) -> np.ndarray:
    return (block @ topic_factors[:, :, None])[:, :, 0] + 1e-100


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to about eleven digits."""
    if x.min() < 1:
        return _exp_digamma_by_series(x)
    # This runs in the innermost loop, so use the polynomial, which is cheaper than the series.
    u = 1 / (x + 2)
    result = _EXP_DIGAMMA_RESIDUAL[-1] * u
    for coefficient in _EXP_DIGAMMA_RESIDUAL[-2:0:-1]:
        result += coefficient
        result *= u
    result += _EXP_DIGAMMA_RESIDUAL[0]
    result += x
    return result


def _exp_digamma_by_series(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))`` by the asymptotic series at ``x + 6`` and six recurrence steps."""
    shifted, product = x + 6, x * (x + 5)
    correction = (2 * x + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
    f = 1 / (shifted * shifted)
    series = f * (
        -1 / 12 + f * (1 / 120 + f * (-1 / 252 + f * (1 / 240 - f * (1 / 132))))
    )
    return shifted * np.exp(series - 0.5 / shifted - correction)


# For x >= 1, exp(digamma(x)) - x is closely approximated by a polynomial in 1 / (x + 2).
_EXP_DIGAMMA_RESIDUAL = (
    Chebyshev.interpolate(
        lambda u: _exp_digamma_by_series(1 / u - 2) - (1 / u - 2), 17, [0, 1 / 3]
    )
    .convert(kind=Polynomial)
    .coef
)


def _initial_topic_weights(seed: int, topics: int) -> np.ndarray:
    """Reproduce MLlib's seeded, gamma-distributed initial weights near 1 (Marsaglia and Tsang)."""
    rng = np.random.RandomState(list(divmod(seed % 2**64, 2**32)))

    def sample_uniform() -> float:
        high, low = rng.randint(2**32, size=2, dtype=np.uint32).tolist()
        return (high >> 6 << 26 | low >> 6) / 2**52

    samples = []
    normals = []
    d = _INIT_GAMMA_SHAPE - 1 / 3
    while len(samples) < topics:
        if not normals:
            angle = math.tau * sample_uniform()
            radius = math.sqrt(-2 * math.log(sample_uniform()))
            normals = [radius * math.sin(angle), radius * math.cos(angle)]
        x = normals.pop()
        v = (1 + x / math.sqrt(9 * d)) ** 3
        if math.log(sample_uniform()) < x * x / 2 + d * (1 - v + math.log(v)):
            samples.append(d * v / _INIT_GAMMA_SHAPE)
    return np.array(samples)
