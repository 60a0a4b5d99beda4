"""Minimizer anchors for matching identical byte windows without shuffling every window.

A window's anchor is the minimum hash of its substrings of a fixed shorter length (a minimizer;
Roberts et al., 2004). Identical windows share an anchor, and adjacent windows usually do too.
"""

from typing import NamedTuple

import numpy as np

from threadlens.llm.arrays import GOLDEN_RATIO, mix, run_offsets, expand_segments

# Hash this many windows at a time so the working set fits in the CPU cache.
_WINDOW_BATCH_SIZE = 2**15
_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    may_repeat_inside: np.ndarray


def anchor_windows(
    data: np.ndarray, offsets: np.ndarray, length: int, slack: int
) -> AnchorRuns:
    """Group each text's sliding windows of ``length`` bytes into runs that share an anchor.

    Anchors are ``slack`` bytes shorter than windows, and a run has at most ``slack + 1`` windows.
    """
    starts, anchors = _find_anchor_changes(data, length, slack)
    ends = offsets[1:] - length + 1
    boundaries = np.unique(np.concatenate([starts, offsets, ends[ends > offsets[:-1]]]))
    text_ids = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    valid_segments = np.flatnonzero(boundaries[:-1] < ends[text_ids])
    sizes = np.diff(boundaries)[valid_segments]
    segment_ids, chunk_ids = expand_segments(-(-sizes // (slack + 1)))
    run_starts = boundaries[valid_segments][segment_ids] + chunk_ids * (slack + 1)
    window_counts = np.minimum(sizes[segment_ids] - chunk_ids * (slack + 1), slack + 1)
    # All windows in a run overlap on some bytes. If two are identical, those bytes must recur.
    raw = data.tobytes()
    may_repeat = [
        raw.find(
            raw[pos + count - 1 : pos + length], pos + count, pos + count + length - 1
        )
        >= 0
        for pos, count in zip(run_starts.tolist(), window_counts.tolist())
    ]
    run_text_ids = text_ids[valid_segments][segment_ids]
    run_anchors = anchors[np.searchsorted(starts, run_starts, side="right") - 1]
    return AnchorRuns(
        run_text_ids,
        run_starts - offsets[run_text_ids],
        window_counts,
        run_anchors,
        np.array(may_repeat, bool),
    )


def _find_anchor_changes(
    data: np.ndarray, length: int, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes, and the new anchor at each."""
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    for batch_start in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        hashes = _BYTE_HASHES.take(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + length - 1]
        )
        for shift in _doubling_shifts(length - slack):
            mixed = hashes[:-shift] * GOLDEN_RATIO
            mixed ^= mixed >> 29
            hashes = np.add(mixed, hashes[shift:], out=mixed)
        min_hashes = hashes.view(np.int64)
        for shift in _doubling_shifts(slack + 1):
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        changes = run_offsets(min_hashes)[:-1]
        starts.append(batch_start + changes)
        anchors.append(min_hashes[changes])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    changes = run_offsets(anchors)[:-1]
    return starts[changes], anchors[changes]


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that grow a rolling aggregate from 1 to ``width`` positions by doubling."""
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]
