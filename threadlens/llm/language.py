"""Language identification with a byte-level bidirectional GRU."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    lit,
    map_from_arrays,
    when,
)

from threadlens.llm.arrays import flatten_bytes, matrix_to_list_array
from threadlens.llm.byte_gru import (
    PADDING,
    WINDOW_BYTES,
    WINDOW_BATCH_SIZE,
    ByteGru,
    Windows,
    extract_windows,
)
from threadlens.llm.tasks import score_texts
from threadlens.llm.training import optimize_with_adam, sample_texts

UNDETERMINED = "und"

# (stride in windows, convergence tolerance) used to compute each window's initial hidden state.
_SCORING, _TRAINING = (32, 1e-5), (1, 1e-2)
_SNIPPETS_PER_STEP = 64
# Small samples are repeated for more epochs until the step count or this byte limit is reached.
_MAX_RECOMPUTE_BYTES = 2**22
# Only ASCII letters and non-ASCII bytes get weight; digits, spaces and punctuation are masked out.
_VOTE_WEIGHTS = np.array(
    [code > 0x7F or chr(code).isalpha() for code in range(PADDING)] + [0], np.float32
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels."""

    languages: tuple[str, ...]
    network: ByteGru

    def pool(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over its unmasked positions.

        Each byte is classified using the full left and right context of its text.
        """
        windows = Windows.of(data, offsets)
        initial_states = self.network.entering_states(windows, *_SCORING)
        prob_sums = np.zeros((len(offsets) - 1, len(self.languages)))
        for batch in _window_batch_slices(len(windows.text)):
            symbols = windows.symbols[batch].T.copy()
            byte_probs = (
                self.network.probabilities(symbols, initial_states[:, batch])
                * _VOTE_WEIGHTS[symbols]
            )
            np.add.at(prob_sums, windows.text[batch], byte_probs.sum(axis=1).T)
        return prob_sums / np.maximum(prob_sums.sum(axis=1, keepdims=True), 1e-9)


def fit_language_model(
    docs: DataFrame,
    sample_size: int = 1200,
    hidden: int | None = None,
    steps: int = 150,
) -> LanguageModel:
    """Train a model on the full ``text`` and ``lang`` label of at most ``sample_size`` documents.

    The sample is roughly balanced across languages, and training uses every byte of it in at most
    ``steps`` steps. Rows with a null ``doc_id`` or ``lang``, or without text, are ignored; a model
    with no training examples predicts ``und``. ``hidden`` is the hidden state size per direction
    and defaults to two units per language, with a minimum of 8.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    return train_network(sample_texts(docs, labels, sample_size), hidden, steps)


def train_network(sample: pa.Table, hidden: int | None, steps: int) -> LanguageModel:
    """Fit a network to ``text`` and ``label`` using truncated backpropagation through time."""
    rng = np.random.default_rng(0)
    if not len(sample):
        return LanguageModel((UNDETERMINED,), ByteGru.random(1, 1, rng))
    languages, classes = np.unique(sample["label"].to_numpy(), return_inverse=True)
    network = ByteGru.random(hidden or max(8, 2 * len(languages)), len(languages), rng)
    texts = sample["text"].cast(pa.large_string()).combine_chunks()
    counts = np.bincount(classes)
    # Space each language's texts evenly so that every mini-batch is stratified by language.
    sort_keys = np.zeros(len(classes))
    for class_id, count in enumerate(counts):
        sort_keys[classes == class_id] = (rng.permutation(count) + 0.5) / count
    epochs = min(
        -(-steps * len(languages) // len(classes)), _MAX_RECOMPUTE_BYTES // texts.nbytes
    )
    order = np.tile(np.argsort(sort_keys, kind="stable"), max(epochs, 1))
    batches = np.array_split(order, min(steps, len(order) // len(languages)))
    gradients = (
        _compute_gradients(
            network, texts.take(batch), classes[batch], 1 / counts[classes[batch]], rng
        )
        for batch in batches
    )
    optimize_with_adam(
        network.weights, partial(next, gradients), len(batches), rate=0.1
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, with_rows: bool = False
) -> DataFrame:
    """Predict the language of each row's full ``text``, without a shuffle.

    Returns one row per input row, including duplicates: ``doc_id``, ``lang_pred``, its probability
    as ``score``, and ``probabilities`` by language. Ties go to the first language by name. A text
    that is null or has no letters gets ``und``, with score 0 and null probabilities. ``with_rows``
    includes each input ``row`` as a struct, so callers can filter without a join.
    """
    schema = "has_letter: boolean, shares: array<double>"
    pooled = score_texts(docs, partial(_pool_predictions, model), schema, with_rows)
    languages = lit(list(model.languages))
    max_prob = array_max("shares")
    prediction = element_at(languages, array_position("shares", max_prob).cast("int"))
    has_letter = col("has_letter")
    return pooled.select(
        *pooled.drop("has_letter", "shares").columns,
        when(has_letter, prediction).otherwise(UNDETERMINED).alias("lang_pred"),
        when(has_letter & (prediction != UNDETERMINED), max_prob)
        .otherwise(0.0)
        .alias("score"),
        when(has_letter, map_from_arrays(languages, "shares")).alias("probabilities"),
    )


def _pool_predictions(model: LanguageModel, texts: pa.Array) -> pa.RecordBatch:
    has_letter = pc.match_substring_regex(texts, r"\p{L}")
    probabilities = matrix_to_list_array(model.pool(*flatten_bytes(texts)))
    return pa.record_batch({"has_letter": has_letter, "shares": probabilities})


def _compute_gradients(
    network: ByteGru,
    texts: pa.Array,
    classes: np.ndarray,
    sample_weights: np.ndarray,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Compute gradients over the unmasked positions of a batch of full texts.

    Random snippets are added with the same weight as their source texts, so the model also learns
    to classify texts of only a word or two.
    """
    data, offsets = flatten_bytes(texts)
    windows = Windows.of(data, offsets)
    sampled_ids = np.arange(_SNIPPETS_PER_STEP) % len(texts)
    starts = rng.integers(offsets[sampled_ids], offsets[sampled_ids + 1])
    ends = np.minimum(
        starts + rng.integers(4, WINDOW_BYTES, len(sampled_ids)),
        offsets[sampled_ids + 1],
    )
    symbols = np.hstack(
        [windows.symbols.T, extract_windows(data, starts, ends, WINDOW_BYTES)]
    )
    window_states = network.entering_states(windows, *_TRAINING)
    initial_states = np.pad(window_states, [(0, 0), (0, len(sampled_ids)), (0, 0)])
    text_ids = np.append(windows.text, sampled_ids)
    group_ids = np.append(windows.text, sampled_ids + len(texts))
    unmasked_counts = np.maximum(
        np.bincount(group_ids, _VOTE_WEIGHTS[symbols].sum(axis=0)), 1
    )
    weights = _VOTE_WEIGHTS[symbols] * (
        sample_weights[text_ids] / unmasked_counts[group_ids]
    ).astype(np.float32)
    batch_gradients = [
        network.gradients(
            symbols[:, batch],
            classes[text_ids[batch]],
            weights[:, batch],
            initial_states[:, batch],
        )
        for batch in _window_batch_slices(len(text_ids))
    ]
    return [sum(param_gradients) for param_gradients in zip(*batch_gradients)]


def _window_batch_slices(num_windows: int) -> list[slice]:
    return [
        slice(start, start + WINDOW_BATCH_SIZE)
        for start in range(0, num_windows, WINDOW_BATCH_SIZE)
    ]
