"""Document quality scoring with a linear-chain conditional random field (CRF) over good/bad lines.

The CRF (Lafferty, McCallum and Pereira, 2001) scores each line from its own features and those of
the previous and next lines, and scores adjacent label pairs with a transition matrix.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadlens.llm.arrays import to_list_array, flatten_bytes, sigmoid
from threadlens.llm.line_features import (
    FEATURE_COUNT,
    LineFeatures,
    extract_line_features,
)
from threadlens.llm.tasks import slice_batches, score_texts
from threadlens.llm.training import to_binary_labels, optimize_with_adam, sample_texts

_PRIOR_VARIANCE = 1.5
_SPLICE_EVERY = 32


class LineChains:
    """Concatenated lines, where consecutive lines with the same id in ``numbers`` form a chain."""

    def __init__(self, numbers: np.ndarray) -> None:
        self.followers = np.flatnonzero(numbers[1:] == numbers[:-1]) + 1
        self._before = np.arange(len(numbers))
        self._after = np.arange(len(numbers))
        self._before[self.followers] -= 1
        self._after[self.followers - 1] += 1
        self._is_first = self._before == np.arange(len(numbers))

    def with_neighbours(self, features: np.ndarray) -> np.ndarray:
        """Stack each line's features with its neighbours', a first-line flag and a bias term.

        A line at either end of a chain uses its own features for the missing neighbour.
        """
        indicators = np.column_stack(
            [self._is_first, np.ones(len(features), features.dtype)]
        )
        return np.hstack(
            [features, features[self._before], features[self._after], indicators]
        )

    def odds(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute logits over :meth:`with_neighbours` without materializing that wide matrix."""
        current_scores, prev_scores, next_scores = (
            weights[:-2].reshape(3, -1) @ features.T
        )
        bias = weights[-2] * self._is_first + weights[-1]
        return (
            current_scores + prev_scores[self._before] + next_scores[self._after] + bias
        )

    def marginals(
        self, logits: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's probability of being good and the expected transition counts.

        Runs forward-backward on all chains at once; uniform transitions between chains keep them
        independent.
        """
        good_probs = sigmoid(logits.astype(np.float64))
        unary = np.stack([1 - good_probs, good_probs])
        pairwise = np.exp(transitions - transitions.max())[:, :, None]
        forward = unary * _compute_forward_messages(
            unary[:, None] * np.where(np.roll(self._is_first, -1), 1, pairwise)
        )
        backward_potentials = unary[:, None] * np.where(
            self._is_first, 1, pairwise.swapaxes(0, 1)
        )
        backward = _compute_forward_messages(backward_potentials[..., ::-1])[:, ::-1]
        edge_beliefs = forward[:, None, :-1] * pairwise * (unary * backward)[:, 1:]
        node_beliefs = forward * backward
        return node_beliefs[1] / node_beliefs.sum(axis=0), edge_beliefs @ (
            ~self._is_first[1:] / edge_beliefs.sum(axis=(0, 1))
        )


@dataclass(frozen=True)
class QualityModel:
    """Feature weights for :meth:`LineChains.with_neighbours` and label transition scores."""

    weights: np.ndarray
    transitions: np.ndarray
    has_seen_both_labels: bool = False


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 6000, steps: int = 250
) -> QualityModel:
    """Fit the CRF by maximum likelihood on all lines of at most ``sample_size`` documents.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and a ``label``, 1 for good and
    0 for bad, which every line of the document inherits. Some documents are chained to the next so
    that the CRF also sees label transitions. With no training examples, every line scores 0.5.
    """
    sample = sample_texts(docs, to_binary_labels(labels), sample_size)
    weights = np.zeros(3 * FEATURE_COUNT + 2, np.float32)
    transitions = np.zeros((2, 2))
    if not len(sample) or not len((lines := _extract_sample_features(sample)).text):
        return QualityModel(weights, transitions)
    chains = LineChains(lines.text - (lines.text % _SPLICE_EVERY == 1))
    features = chains.with_neighbours(lines.features)
    feature_means = np.append(features[:, :-1].mean(axis=0), np.float32(0))
    features -= feature_means
    line_labels = sample["label"].to_numpy()[lines.text]
    observed_counts = np.bincount(
        2 * line_labels[chains.followers - 1] + line_labels[chains.followers],
        minlength=4,
    )

    def compute_gradients() -> list[np.ndarray]:
        good_probs, expected_counts = chains.marginals(features @ weights, transitions)
        return [
            (good_probs - line_labels).astype(np.float32) @ features
            + weights / _PRIOR_VARIANCE,
            expected_counts
            - observed_counts.reshape(2, 2)
            + transitions / _PRIOR_VARIANCE,
        ]

    optimize_with_adam([weights, transitions], compute_gradients, steps, rate=0.3)
    weights[-1] -= feature_means @ weights
    weights[-2] += _sampling_odds_correction(sample)
    return QualityModel(
        weights, transitions, bool(line_labels.min() < line_labels.max())
    )


def score_quality(
    docs: DataFrame, model: QualityModel, with_rows: bool = False
) -> DataFrame:
    """Score the quality of each row's full ``text``, without a shuffle.

    Returns one row per input row, including duplicates: ``doc_id``, ``score`` and ``line_scores``,
    the probability that each non-blank line is good. The score is their mean, weighted by line
    length in bytes. A null, empty or blank text has no lines and scores 0. ``with_rows`` includes
    each input ``row`` as a struct, so that filtering needs no join.
    """
    schema = "score: double, line_scores: array<float>"
    return score_texts(docs, partial(_score_texts, model), schema, with_rows)


def _extract_sample_features(sample: pa.Table) -> LineFeatures:
    """Extract line features for all sampled texts, in batches to limit driver memory use."""
    batch_features, row_offset = [], 0
    for batch in slice_batches(sample.to_batches()):
        lines = extract_line_features(*flatten_bytes(batch["text"]))
        batch_features.append(lines._replace(text=lines.text + row_offset))
        row_offset += len(batch)
    return LineFeatures(*map(np.concatenate, zip(*batch_features)))


def _sampling_odds_correction(sample: pa.Table) -> float:
    """Return the log odds ratio of a good document among all labels versus the balanced sample."""
    labels = sample["label"].to_numpy()
    log_weights = np.log(sample["count"].to_numpy() / np.bincount(labels)[labels])
    return log_weights[labels.argmax()] - log_weights[labels.argmin()]


def _score_texts(model: QualityModel, texts: pa.Array) -> pa.RecordBatch:
    lines = extract_line_features(*flatten_bytes(texts))
    chains = LineChains(lines.text)
    good_probs, _ = chains.marginals(
        chains.odds(lines.features, model.weights), model.transitions
    )
    good_bytes = np.bincount(lines.text, good_probs * lines.length, len(texts))
    total_bytes = np.bincount(lines.text, lines.length, len(texts))
    line_offsets = np.searchsorted(lines.text, np.arange(len(texts) + 1))
    line_scores = to_list_array(good_probs.astype(np.float32), line_offsets)
    return pa.record_batch(
        {"score": good_bytes / np.maximum(total_bytes, 1), "line_scores": line_scores}
    )


def _compute_forward_messages(potentials: np.ndarray) -> np.ndarray:
    """Return each line's label probabilities given the preceding lines, indexed by label and line.

    ``potentials[a, b, i]`` is the weight of label ``a`` at line ``i`` followed by label ``b``.
    Multiplying adjacent potentials halves the chain, so a million lines take only twenty passes.
    """
    messages = np.full(potentials.shape[1:], 0.5)
    if potentials.shape[2] > 1:
        left = potentials[..., :-1:2]
        right = potentials[..., 1::2]
        products = potentials[..., ::2].copy()
        products[..., : right.shape[2]] = (
            left[:, :1] * right[0] + left[:, 1:] * right[1]
        )
        messages[:, ::2] = _compute_forward_messages(
            products / products.sum(axis=(0, 1))
        )
        propagated = (messages[:, None, :-1:2] * left).sum(axis=0)
        messages[:, 1::2] = propagated / propagated.sum(axis=0)
    return messages
