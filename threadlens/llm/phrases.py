"""Word bigram component of the toxicity models: each word conditioned on the previous one.

An insult can consist of individually harmless words. Each class's discounted count of such a bigram
is smoothed with the second word's relative frequency in the whole corpus. As with unigrams, the
class models differ only on bigrams with significant evidence of being several times as frequent in
toxic texts, and agree on all others.

A bigram's key is a hash with the sign bit set, so it cannot collide with a within-word n-gram key.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, greatest, lit, log, struct

from threadlens.llm.arrays import GOLDEN_RATIO, flatten_bytes, hash_spans, mix
from threadlens.llm.kneser_ney import (
    CLASSES,
    WordModel,
    count_documents,
    g_statistic,
    tokenize_words,
)
from threadlens.llm.tasks import map_texts, stored
from threadlens.operators.joins import lookup

_SIGN_BIT = np.uint64(2**63)
_BITMAP_WORDS = 2**19


def compute_bigram_keys(
    words: pa.Array, text_idx: np.ndarray, word_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and key of each bigram in the output of ``tokenize_words``."""
    data, offsets = flatten_bytes(words)
    hashes = hash_spans(data, offsets[:-1], offsets[1:])[word_idx]
    positions = np.flatnonzero(text_idx[:-1] == text_idx[1:])
    keys = mix(hashes[positions] * GOLDEN_RATIO + hashes[positions + 1]) | _SIGN_BIT
    return positions, keys.view(np.int64)


def fit_phrase_terms(
    labelled: DataFrame,
    model: WordModel,
    discount: float,
    min_ratio: float,
    min_g_statistic: float,
) -> DataFrame:
    """Return the ``key`` and log-ratio ``term`` of each discriminative bigram of neutral words.

    A bigram counts once per document. It can only be discriminative if it is frequent enough in the
    toxic texts, so a 4 MB bitmap of those candidates filters out most other bigrams before counting
    over all the texts.
    """
    class_totals = [F.sum(class_name).alias(class_name) for class_name in CLASSES]
    is_discriminative = (
        g_statistic("toxic", "ordinary", model.sizes, min_ratio) >= min_g_statistic
    )
    schema = "key long, first binary, second binary, ordinary long, toxic long"
    toxic_counts = map_texts(
        labelled.filter("label = 1"), partial(_count_bigrams, None), schema
    )
    bitmap = _broadcast_bitmap(
        toxic_counts.groupBy("key").agg(*class_totals).filter(is_discriminative)
    )
    bigram_counts = map_texts(labelled, partial(_count_bigrams, bitmap), schema)
    bigrams = (
        bigram_counts.groupBy("key", "first", "second")
        .agg(*class_totals)
        .filter(is_discriminative)
    )
    for word_col in ("first", "second"):
        word_counts = model.harmless.select("word", struct(*CLASSES)).toDF(
            word_col, f"of_{word_col}"
        )
        bigrams = lookup(stored(bigrams, "telling-pairs"), word_counts, [word_col])

    backoff = expr("of_second.ordinary + of_second.toxic") / sum(model.sizes.values())

    def smoothed_probability(class_name: str) -> Column:
        discounted_count = greatest(col(class_name) - discount, lit(0))
        return (discounted_count + discount * backoff) / greatest(
            f"of_first.{class_name}", lit(discount)
        )

    return bigrams.select(
        "key",
        log(smoothed_probability("toxic") / smoothed_probability("ordinary")).alias(
            "term"
        ),
    )


def _broadcast_bitmap(bigrams: DataFrame) -> Broadcast:
    index_expr = f"shiftright(key, 6) & {_BITMAP_WORDS - 1}"
    mask_expr = "shiftleft(1L, int(key & 63))"
    indices, masks = (
        bigrams.groupBy(expr(index_expr)).agg(bit_or(expr(mask_expr))).toArrow().columns
    )
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[indices.to_numpy()] = masks.to_numpy()
    return bigrams.sparkSession.sparkContext.broadcast(bitmap)


def _count_bigrams(bitmap: Broadcast | None, batch: pa.RecordBatch) -> pa.RecordBatch:
    words, text_idx, word_idx = tokenize_words(batch["text"])
    positions, keys = compute_bigram_keys(words, text_idx, word_idx)
    if bitmap:
        is_candidate = (
            bitmap.value[(keys >> 6) % _BITMAP_WORDS] >> (keys & 63) & 1
        ).astype(bool)
        positions, keys = positions[is_candidate], keys[is_candidate]
    keys, first_idx, bigram_idx = np.unique(
        keys, return_index=True, return_inverse=True
    )
    counts = count_documents(
        batch["label"].to_numpy(), text_idx[positions], bigram_idx, len(keys)
    )
    bigram_words = [
        words.take(word_idx[positions[first_idx] + offset]) for offset in (0, 1)
    ]
    return pa.record_batch(
        [keys, *bigram_words, *counts], ["key", "first", "second", *CLASSES]
    )
