"""Encode texts to token ids with a ``tokenizers`` file, caching the ids of each distinct word."""

import json
import struct
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from threadlens.llm.arrays import to_binary_array, flatten_bytes

ID_BYTES = 4

_DELIMITERS = "\n!,.:;?"
_IS_DELIMITER = np.isin(np.arange(256), list(_DELIMITERS.encode()))
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
_MAX_CACHE_BYTES = 64 * 2**20
_ENCODE_BATCH_SIZE = 256
_ENCODED_SCHEMA = pa.schema({"piece": pa.binary(), "ids": pa.large_binary()})


class Encoder:
    """Caching encoder whose output matches the tokenizer's with ``add_special_tokens=False``.

    A byte-level tokenizer never merges across word boundaries, so texts are split at those
    boundaries and each worker caches up to 64 MB of encoded pieces. Other tokenizers encode whole
    texts without caching.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._splits_words = _splits_at_word_boundaries(json.loads(tokenizer_json))
        self._known: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat array of token ids and per-text offsets."""
        if not self._splits_words:
            ids, offsets = flatten_bytes(self._ids_of(texts))
            return ids.view("<u4"), offsets // ID_BYTES
        data, offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view("<u4"),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_BYTES,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces, encoding only the cache misses."""
        # Evict the newest batches first, since the oldest hold the most frequent words.
        while sum(batch.nbytes for batch in self._known) > _MAX_CACHE_BYTES:
            self._known.pop()
        cache = pa.Table.from_batches(self._known, _ENCODED_SCHEMA)
        hits = cache.filter(pc.is_in(cache["piece"], pieces))
        misses = pieces.filter(
            pc.invert(pc.is_in(pieces, hits["piece"].combine_chunks()))
        )
        self._known.append(
            pa.record_batch([misses, self._ids_of(misses)], _ENCODED_SCHEMA)
        )
        encoded = pa.concat_batches([*hits.to_batches(), self._known[-1]])
        return encoded["ids"].take(pc.index_in(pieces, encoded["piece"]))

    def _ids_of(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        strings = texts.cast(pa.large_string())
        packed = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = (
                strings.slice(start, _ENCODE_BATCH_SIZE)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encoding in encode(batch, add_special_tokens=False):
                packed.append(struct.pack(f"<{len(encoding)}I", *encoding.ids))
        return pa.array(packed, pa.large_binary())


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the pre-tokenizer regex splits regardless of wider context."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    # A space next to a visible ASCII character always starts or ends its whitespace run.
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[2:-1] |= (data[1:-1] == 0x0A) & is_visible[:-2] & is_visible[2:]
    is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_DELIMITER[data[1:]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _splits_at_word_boundaries(config: dict) -> bool:
    """Return True if no tokenizer component can operate across a word boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    crosses_boundary = any(
        set(token["content"]) & set(" " + _DELIMITERS)
        or token["lstrip"]
        or token["rstrip"]
        for token in config.get("added_tokens") or []
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or crosses_boundary
        )
    )
