"""Prune unmatched rows with a Bloom filter before a join shuffles them.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): a key hashes to one block and
sets one bit in each of its eight words. Each block is a row, so Spark builds the filter with an
aggregation and applies it with a broadcast join whose size is bounded regardless of the key count.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from threadlens.functions.base import quoted
from threadlens.operators.joins import normalize_join_keys, lookup, require_equal_types
from threadlens.operators.sizing import fits_broadcast
from threadlens.sources.scratch import materialize

MOST_BLOCKS = 2**20
_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
# The false positive rate is about 1 in 1,000 at the target load and 1 in 3 at the maximum.
_KEYS_PER_BLOCK = 32
_MAX_KEYS_PER_BLOCK = 128


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives."""

    blocks: DataFrame
    size: int

    def keep_likely(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key may be in the filter. Key types must match the filter's."""
        bit_checks = [
            col(word).bitwiseAND(mask) != 0
            for word, mask in zip(_WORD_COLUMNS, _bit_masks(keys))
        ]
        same_block = _block(keys, self.size) == col("_block")
        return rows.join(broadcast(self.blocks), [same_block, *bit_checks], "semi")


def fits_in_filter(count: int) -> bool:
    """Return True if the largest filter (64 MB) rejects most non-members with ``count`` keys."""
    return count <= MOST_BLOCKS * _MAX_KEYS_PER_BLOCK


def build_filter(df: DataFrame, keys: Sequence[str], count: int) -> BloomFilter:
    """Build and materialize a Bloom filter over the key columns, sized for ``count`` keys."""
    size = min(max(math.ceil(count / _KEYS_PER_BLOCK), 1), MOST_BLOCKS)
    words = (
        bit_or(mask).alias(word) for word, mask in zip(_WORD_COLUMNS, _bit_masks(keys))
    )
    blocks = df.groupBy(_block(keys, size).alias("_block")).agg(*words)
    return BloomFilter(materialize(blocks, "bloom-filter"), size)


def selective_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or semi :func:`~threadlens.operators.joins.lookup` in which few rows match.

    If neither side can be broadcast, ``rows`` is prefiltered with a Bloom filter of the table's
    keys. This evaluates ``table`` three times, so it should be materialized.
    """
    if how not in ("inner", "semi"):
        raise ValueError(f"how must be inner or semi, not {how!r}")
    key_map = normalize_join_keys(on)
    require_equal_types(rows, table, key_map)
    if not (fits_broadcast(table) or fits_broadcast(rows)) and fits_in_filter(
        count := table.count()
    ):
        rows = build_filter(table, list(key_map.values()), count).keep_likely(
            rows, list(key_map)
        )
    return lookup(rows, table, key_map, how)


def _hash(keys: Sequence[str], seed: int) -> str:
    return f"xxhash64({seed}, {', '.join(map(quoted, keys))})"


def _block(keys: Sequence[str], size: int) -> Column:
    return expr(f"pmod({_hash(keys, 1)}, {size})")


def _bit_masks(keys: Sequence[str]) -> list[Column]:
    bit_offsets = (
        f"int(shiftright({_hash(keys, 2)}, {6 * i}) & 63)"
        for i in range(len(_WORD_COLUMNS))
    )
    return [expr(f"shiftleft(1L, {offset})") for offset in bit_offsets]
