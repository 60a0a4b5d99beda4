"""Prefix signatures for set similarity joins: any two similar sets share at least one signature.

Implements partitioned k-wise prefix filtering (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016). A
rare token is a signature by itself. Frequent tokens are hashed into groups, and only pairs or
triples within a group form signatures, which yields far fewer false positives. Two sets can share
up to k - 1 tokens per group without sharing a signature, so the prefix is extended to compensate.
"""

import math
from fractions import Fraction

import numpy as np

from threadlens.llm.arrays import mix, run_offsets, expand_segments


def prefix_signatures(
    tokens: np.ndarray, classes: np.ndarray, size: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and the maximum match size for each.

    ``tokens`` is a suffix of the set's ``size`` tokens in global order; the others are unique to
    this set. ``classes`` gives each token's k and must be non-decreasing. The maximum match size is
    the size of the largest set that can still be similar if this is the first shared signature.
    """
    min_match_size = math.ceil(size * threshold)
    levels = range(
        _grouping_level(min_match_size, threshold), _grouping_level(size, threshold) + 1
    )
    per_level = [
        _combination_signatures(tokens, classes, size, threshold, 2**level // 4)
        for level in levels
    ]
    signatures, max_match_sizes = map(np.concatenate, zip(*per_level))
    descending_order = np.argsort(-max_match_sizes, kind="stable")
    signatures, first_idx = np.unique(signatures[descending_order], return_index=True)
    return signatures, max_match_sizes[descending_order[first_idx]]


def _grouping_level(size: int, threshold: Fraction) -> int:
    """Return the grouping level for a set size, giving 2**level / 4 groups per class.

    A pair of sets uses the smaller set's level. This keeps groups small for any text length, and
    keeps the overlap that pair and triple groups can miss below what similar sets must share.
    """
    return math.ceil(size * threshold).bit_length() - 1


def _combination_signatures(
    tokens: np.ndarray,
    classes: np.ndarray,
    size: int,
    threshold: Fraction,
    n_groups: int,
) -> tuple[np.ndarray, np.ndarray]:
    n_extra_tokens = classes - 1 if n_groups else np.zeros_like(classes)
    group_ids = np.where(
        n_extra_tokens > 0,
        n_extra_tokens * n_groups + tokens.view(np.int64) % max(n_groups, 1),
        0,
    )
    group_order = np.argsort(group_ids, kind="stable")
    _, rank_in_group = expand_segments(np.diff(run_offsets(group_ids[group_order])))
    tokens = tokens[group_order]
    n_extra_tokens = n_extra_tokens[group_order]

    # Until a signature matches, each token that ends a combination lowers the overlap bound by one.
    ends_combination = np.zeros(len(tokens), np.int64)
    ends_combination[group_order] = rank_in_group >= n_extra_tokens
    max_overlap = (len(tokens) - np.cumsum(ends_combination) + ends_combination)[
        group_order
    ]
    max_match_size = (
        max_overlap + max_overlap * threshold.denominator // threshold.numerator - size
    )
    last_idx = np.flatnonzero(max_match_size >= math.ceil(size * threshold))

    signatures, max_match_sizes = [], []
    first_idx, signature = last_idx, tokens[last_idx]
    for n_added in range(n_extra_tokens.max() + 1):
        is_complete = n_extra_tokens[last_idx] == n_added
        signatures.append(signature[is_complete])
        max_match_sizes.append(max_match_size[last_idx[is_complete]])
        parent_idx, lookback = expand_segments(rank_in_group[first_idx] * ~is_complete)
        first_idx = first_idx[parent_idx] - lookback - 1
        last_idx = last_idx[parent_idx]
        signature = mix(signature[parent_idx]) + tokens[first_idx]
    return np.concatenate(signatures), np.concatenate(max_match_sizes)
