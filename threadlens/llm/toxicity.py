"""Toxicity scoring by the likelihood ratio between a toxic and a non-toxic language model."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, count, exp, length, lit, md5, sqrt, unhex

from threadlens.functions.numbers import null_as_zero
from threadlens.llm.arrays import sigmoid
from threadlens.llm.kneser_ney import (
    CONTEXT_MASK,
    fit_word_model,
    extract_ngrams,
    tokenize_words,
)
from threadlens.llm.phrases import compute_bigram_keys, fit_phrase_terms
from threadlens.llm.tasks import map_batches, map_texts, stored, select_texts_to_score
from threadlens.llm.training import to_binary_labels, get_labelled_texts
from threadlens.operators.joins import lookup

# Scale of the asinh transform on per-byte log-ratios: roughly linear below, logarithmic above.
_RATIO_SCALE = 0.01
_L2_PENALTY = 1e-2


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    discount: float = 0.75,
    min_contrast: float = 5.0,
    min_evidence: float = 10.0,
    max_broadcast_terms: int = 2_000_000,
) -> DataFrame:
    """Train on all labelled documents, then score the full ``text`` of each row.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic, 0 for non-toxic); nulls and unknown ids
    are ignored. Returns one row per input row, including duplicates: ``doc_id``, ``log_ratio``
    (toxic minus non-toxic log-likelihood, per byte) and ``score``, the probability of label 1 from
    a logistic regression on the ratio and text length of the labelled documents. A text that is
    null or has no words gets ratio 0 and score 0. With no toxic examples, every text scores 0.
    """
    labels = to_binary_labels(labels)
    terms = fit_log_ratio_terms(
        get_labelled_texts(docs, labels), discount, min_contrast, min_evidence
    )
    ratios = stored(
        compute_mean_log_ratios(docs, terms, max_broadcast_terms), "toxicity"
    )
    score = _fit_calibration(ratios.dropna().join(labels, "doc_id")).alias("score")
    return ratios.select("doc_id", "log_ratio", score).fillna(
        0.0, ["log_ratio", "score"]
    )


def fit_log_ratio_terms(
    labelled: DataFrame, discount: float, min_contrast: float, min_evidence: float
) -> DataFrame:
    """Return the ``key`` and log-ratio ``term`` of each discriminative word or phrase feature."""
    word_model = fit_word_model(labelled, discount, min_contrast, min_evidence)
    phrase_terms = fit_phrase_terms(
        labelled, word_model, discount, min_contrast, min_evidence
    )
    return word_model.terms.union(stored(phrase_terms, "phrase-ratios"))


def compute_mean_log_ratios(
    docs: DataFrame, terms: DataFrame, max_broadcast_terms: int
) -> DataFrame:
    """Return each row's ``doc_id``, per-symbol ``log_ratio`` and ``length``.

    The ratio and length are null for texts with no words. A model with at most
    ``max_broadcast_terms`` terms (16 bytes each) is broadcast; a larger one is joined to the
    tokenized texts. Both strategies give the same results.
    """
    texts = select_texts_to_score(docs)
    if terms.count() > max_broadcast_terms:
        return _compute_ratios_by_join(texts, terms)
    terms_table = terms.toArrow()
    model = pd.Series(terms_table["term"].to_numpy(), terms_table["key"].to_numpy())
    score_batch = partial(
        _compute_ratios_batch, docs.sparkSession.sparkContext.broadcast(model)
    )
    return map_texts(texts, score_batch, "doc_id long, log_ratio double, length double")


def _compute_ratios_batch(model: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    words, text_idx, word_idx = tokenize_words(batch["text"])
    ngrams, ngram_word_idx = extract_ngrams(words)
    # Missing keys get index -1, which selects the 0 appended here.
    index_of = model.value.index.get_indexer
    terms = np.append(model.value, 0.0)
    word_ratios = np.bincount(
        ngram_word_idx, terms[index_of(ngrams)] + terms[index_of(ngrams & CONTEXT_MASK)]
    )
    token_ratios, (positions, bigram_keys) = word_ratios.astype(float)[
        word_idx
    ], compute_bigram_keys(words, text_idx, word_idx)
    token_ratios[positions] += terms[index_of(bigram_keys)]
    totals = np.bincount(text_idx, token_ratios, len(batch))
    lengths = np.bincount(text_idx, np.bincount(ngram_word_idx)[word_idx], len(batch))
    results = {"log_ratio": totals / np.maximum(lengths, 1), "length": lengths}
    columns = {
        name: pa.array(results[name], pa.float64(), mask=lengths == 0)
        for name in results
    }
    return pa.record_batch({"doc_id": batch["doc_id"], **columns})


def _compute_ratios_by_join(texts: DataFrame, terms: DataFrame) -> DataFrame:
    hashed = texts.withColumn("digest", unhex(md5("text")))
    tokens = stored(
        map_texts(hashed, _explode_words, "digest binary, word binary, key long"),
        "uses",
    )
    word_keys = map_batches(
        tokens.select("word").distinct(), _explode_keys, "word binary, key long"
    )
    word_ratios = (
        lookup(stored(word_keys, "word-keys"), terms, ["key"])
        .groupBy("word")
        .sum("term")
    )
    symbol_count = F.sum(length("word") + 1).alias("symbols")
    ratio = (
        F.sum(null_as_zero("sum(term)") + null_as_zero("term")) / symbol_count
    ).alias("log_ratio")
    with_bigram_terms = lookup(tokens, terms, ["key"], "left")
    token_ratios = lookup(
        with_bigram_terms, word_ratios, ["word"], "left", sample_from=tokens
    )
    text_ratios = token_ratios.groupBy("digest").agg(ratio, symbol_count)
    # The sums include every duplicate of a text, so the length must be divided by their count.
    with_counts = text_ratios.join(hashed.groupBy("digest").count(), "digest")
    scored = lookup(hashed.drop("text"), with_counts, ["digest"], "left")
    return scored.selectExpr("doc_id", "log_ratio", "symbols / count AS length")


def _explode_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, text_idx, word_idx = tokenize_words(batch["text"])
    (positions, bigram_keys), keys = compute_bigram_keys(
        words, text_idx, word_idx
    ), np.zeros(len(word_idx), np.int64)
    keys[positions] = bigram_keys
    columns = [
        batch["digest"].take(text_idx),
        words.take(word_idx),
        pa.array(keys, mask=keys == 0),
    ]
    return pa.record_batch(columns, ["digest", "word", "key"])


def _explode_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    ngrams, ngram_word_idx = extract_ngrams(batch["word"])
    keys = np.concatenate([ngrams, ngrams & CONTEXT_MASK])
    return pa.record_batch(
        {"word": batch["word"].take(np.tile(ngram_word_idx, 2)), "key": keys}
    )


def _fit_calibration(labelled: DataFrame) -> Column:
    """Fit a logistic calibration curve to a histogram of all rows using Newton's method.

    The features are the log-ratio and its sampling noise at the text's length. Both are log-scaled
    to a narrow range, which bounds the size of the histogram.
    """
    signal = asinh(col("log_ratio") / _RATIO_SCALE)
    noise = asinh(1 / (_RATIO_SCALE * sqrt("length")))
    binned = labelled.groupBy(F.round(signal, 2), F.round(noise, 1))
    bins = binned.agg(F.sum("label"), count("*")).collect()
    *bin_values, toxic_counts, totals = np.array(sorted(bins), float).reshape(-1, 4).T
    if not toxic_counts.any():
        return lit(0.0)
    features = np.stack([np.ones_like(toxic_counts), *bin_values])
    weights = np.zeros(3)

    def loss(candidate: np.ndarray) -> float:
        logits = candidate @ features
        return (
            totals @ np.logaddexp(0, logits)
            - toxic_counts @ logits
            + _L2_PENALTY / 2 * candidate @ candidate
        )

    step = np.ones(3)
    while np.abs(step).max() > 1e-6:
        probs = sigmoid(weights @ features)
        hessian = (
            features * totals * probs * (1 - probs)
        ) @ features.T + _L2_PENALTY * np.eye(3)
        step = np.linalg.solve(
            hessian, features @ (totals * probs - toxic_counts) + _L2_PENALTY * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    intercept, signal_coef, noise_coef = weights.tolist()
    return 1 / (1 + exp(-(intercept + signal_coef * signal + noise_coef * noise)))
