"""Byte-level Kneser-Ney models of the words in toxic and ordinary text, fitted with Spark.

Each model predicts a word's next byte from up to six preceding bytes (Kneser and Ney, 1995;
interpolated as in Chen and Goodman, 1999). The highest order uses per-class discounted counts. All
lower orders use continuation counts shared by both classes, so a rare expression gets its
probability from the whole corpus, and a new form of a known insult is recognised by its stem.

Most words in a toxic text are ordinary, and sampling noise in their per-class counts would outweigh
the signal from its few insults. A word is therefore counted per class only if it is discriminative,
meaning that it contains an n-gram that is, with statistical significance, several times as frequent
in one class. The counts of all other words are pooled across both classes.

An n-gram is packed into one integer with a byte per symbol and the last symbol in the lowest byte.
No symbol is 0, so the integer also encodes the length, and clearing the last symbol gives the
context key.
"""

from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    sort_array,
    struct,
    try_divide,
    when,
)

from threadlens.llm.arrays import (
    to_binary_array,
    find_word_spans,
    flatten_bytes,
    sizes_to_offsets,
    run_offsets,
    expand_segments,
)
from threadlens.llm.tasks import map_batches, map_texts, stored
from threadlens.operators.joins import lookup

ORDER = 7
CONTEXT_MASK = ~0xFF

CLASSES = ("ordinary", "toxic")
_WORD_COUNTS_SCHEMA = "word binary, ordinary long, toxic long"
_BOUNDARY_SYMBOL = 0x20
_BYTE_TO_SYMBOL = np.uint8(
    [
        code if code > 0x7F or chr(code).isalnum() else _BOUNDARY_SYMBOL
        for code in range(256)
    ]
)
_SUFFIX_MASKS = np.array([256**count - 1 for count in range(ORDER + 1)])


class WordModel(NamedTuple):
    """N-gram log-ratio ``terms``, non-discriminative word counts, and total words per class."""

    terms: DataFrame
    harmless: DataFrame
    sizes: dict[str, int]


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased vocabulary, and each token's text index and vocabulary index."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = _BYTE_TO_SYMBOL[data]
    starts, ends = find_word_spans(data, offsets)
    words = to_binary_array(
        data[data != _BOUNDARY_SYMBOL], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return words.dictionary, text_idx, words.indices.to_numpy()


def extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end-of-word boundary, and their word indices."""
    data, offsets = flatten_bytes(words)
    symbols = np.insert(data, offsets[1:], _BOUNDARY_SYMBOL)
    padded = np.concatenate([np.full(8, _BOUNDARY_SYMBOL, np.uint8), symbols])
    windows = np.ndarray(len(symbols), ">i8", padded, offset=1, strides=(1,))
    word_idx, positions = expand_segments(np.diff(offsets) + 1)
    return windows & _SUFFIX_MASKS[np.minimum(positions + 2, ORDER)], word_idx


def fit_word_model(
    labelled: DataFrame,
    discount: float,
    min_frequency_ratio: float,
    min_g_statistic: float,
) -> WordModel:
    """Fit both models on all ``text`` and ``label`` rows, producing one ``term`` per ``key``.

    An n-gram's toxic-to-ordinary log probability ratio is its own term plus the term of its
    context. The models agree outside the contexts of discriminative words, so those keys are
    omitted and default to 0. A word is discriminative if one of its n-grams has a G statistic of at
    least ``min_g_statistic``, under the null hypothesis that the n-gram is at most
    ``min_frequency_ratio`` times as frequent in one class as in the other.

    Words are counted once per document, so repetition within a document adds no weight.
    """
    class_sums = [F.sum(name).alias(name) for name in CLASSES]
    words = (
        map_texts(labelled, _count_words, _WORD_COUNTS_SCHEMA)
        .groupBy("word")
        .agg(*class_sums)
    )
    words = stored(words, "word-counts")
    sizes = {
        name: size or 1
        for name, size in words.agg(*class_sums).first().asDict().items()
    }
    counts = stored(
        _explode_ngrams(words).groupBy("gram").agg(*class_sums), "gram-counts"
    )

    max_g = greatest(
        *(
            g_statistic(*pair, sizes, min_frequency_ratio)
            for pair in permutations(sizes)
        )
    )
    significant_ngrams = stored(
        counts.filter(max_g >= min_g_statistic).select("gram"), "telling-grams"
    )
    discriminative = (
        lookup(_explode_ngrams(words), significant_ngrams, ["gram"], "semi")
        .drop("gram")
        .distinct()
    )
    discriminative = stored(discriminative, "telling-words")
    class_counts = (
        _explode_ngrams(discriminative)
        .groupBy("gram")
        .agg(struct(*class_sums).alias("own"))
    )
    probs = stored(
        _compute_discounted_probs(
            counts, stored(class_counts, "own-counts"), sizes, discount
        ),
        "class-models",
    )

    p_ordinary, p_toxic = (
        expr(f"{name}.kept + {name}.spare * backoff") for name in CLASSES
    )
    backoff_term = log(col("toxic.spare") / col("ordinary.spare"))
    smoothed = probs.join(_compute_shared_backoff(counts, probs, discount), "gram")
    ngram_terms = smoothed.select(
        "gram", log(p_toxic / p_ordinary) - backoff_term
    ).toDF("key", "term")
    terms = stored(
        ngram_terms.union(probs.groupBy("context").agg(F.max(backoff_term))),
        "log-ratios",
    )
    return WordModel(terms, words.join(discriminative, "word", "anti"), sizes)


def count_documents(
    labels: np.ndarray, text_idx: np.ndarray, item_idx: np.ndarray, n_items: int
) -> np.ndarray:
    """Compute each item's document frequency per label from its (text, item) occurrences."""
    pairs = np.sort(text_idx << 32 | item_idx)
    pairs = pairs[run_offsets(pairs)[:-1]]
    bins = labels[pairs >> 32] * n_items + (pairs & 0xFFFFFFFF)
    return np.bincount(bins, minlength=2 * n_items).reshape(2, n_items)


def _explode_ngrams(words: DataFrame) -> DataFrame:
    """Explode word counts to one row per ``gram`` of each word."""
    return map_batches(
        words, _extract_ngrams_batch, f"{_WORD_COUNTS_SCHEMA}, gram long"
    )


def _compute_discounted_probs(
    counts: DataFrame, class_counts: DataFrame, sizes: dict[str, int], discount: float
) -> DataFrame:
    """Compute each class's discounted n-gram probability (``kept``) and the context's backoff
    weight (``spare``), for the contexts that occur in discriminative words.
    """
    context = col("gram").bitwiseAND(CONTEXT_MASK).alias("context")
    matched = lookup(
        counts.select("*", context), class_counts.select(context), ["context"], "semi"
    )
    pooled = expr("ordinary + toxic - coalesce(own.ordinary + own.toxic, 0)")
    # A context has at most 255 continuations, which bounds the window partition size.
    context_window = Window.partitionBy("context")

    def build_class_probs(name: str) -> Column:
        scale = sum(sizes.values()) / sizes[name]
        count = pooled + scale * coalesce(f"own.{name}", lit(0))
        deduction = least(count, lit(discount))
        total = F.sum(count).over(context_window)
        discounted_prob = coalesce(try_divide(count - deduction, total), lit(0.0))
        backoff_weight = coalesce(
            try_divide(F.sum(deduction).over(context_window), total), lit(1.0)
        )
        return struct(
            discounted_prob.alias("kept"), backoff_weight.alias("spare")
        ).alias(name)

    return matched.join(class_counts, "gram", "left").select(
        "gram", "context", *map(build_class_probs, CLASSES)
    )


def _compute_shared_backoff(
    counts: DataFrame, ngrams: DataFrame, discount: float
) -> DataFrame:
    """Compute the probability of each ``gram``'s last symbol under the shared lower orders."""
    contexts = stored(
        _explode_suffixes(ngrams).select("context").distinct(), "backoff-contexts"
    )
    extensions = (
        lookup(_explode_suffixes(counts), contexts, ["context"], "semi")
        .drop("gram")
        .distinct()
    )
    context_window = Window.partitionBy("context")
    total = F.sum("count").over(context_window)
    continuations = extensions.groupBy("context", "suffix").count()
    suffix_probs = continuations.select(
        "suffix",
        ((col("count") - discount) / total).alias("own"),
        (discount * F.count("*").over(context_window) / total).alias("spare"),
    )
    shortest_first = sort_array(collect_list(struct("suffix", "own", "spare")))
    interpolated = aggregate(
        shortest_first, lit(1 / 256), lambda acc, x: x.own + x.spare * acc
    )
    backoff_chains = lookup(_explode_suffixes(ngrams), suffix_probs, ["suffix"])
    return backoff_chains.groupBy("gram").agg(interpolated.alias("backoff"))


def _explode_suffixes(ngrams: DataFrame) -> DataFrame:
    """Explode each ``gram`` into up to six proper suffixes and their one-symbol left extensions."""
    masked = ngrams.select("gram", explode(lit(_SUFFIX_MASKS[1:-1])).alias("mask"))
    return masked.filter("gram > mask").selectExpr(
        "gram",
        "gram & mask AS suffix",
        f"gram & mask & {CONTEXT_MASK} AS context",
        "gram & (mask * 256 + 255) AS longer",
    )


def g_statistic(
    target: str, baseline: str, sizes: dict[str, int], ratio: float
) -> Column:
    """Compute the one-sided G statistic for the null hypothesis that an n-gram is at most
    ``ratio`` times as frequent in the ``target`` class as in the ``baseline`` class.
    """
    expected_share = ratio * sizes[target] / (ratio * sizes[target] + sizes[baseline])
    total = col(target) + col(baseline)
    log_likelihood_ratio = sum(
        col(name) * log(greatest(name, lit(1)) / (share * total))
        for name, share in ((target, expected_share), (baseline, 1 - expected_share))
    )
    return when(
        col(target) > expected_share * total, 2 * log_likelihood_ratio
    ).otherwise(0.0)


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, text_idx, word_idx = tokenize_words(batch["text"])
    counts = count_documents(batch["label"].to_numpy(), text_idx, word_idx, len(words))
    return pa.record_batch([words, *counts], ["word", *CLASSES])


def _extract_ngrams_batch(words: pa.RecordBatch) -> pa.RecordBatch:
    ngrams, word_idx = extract_ngrams(words["word"])
    return words.take(word_idx).append_column("gram", pa.array(ngrams))
