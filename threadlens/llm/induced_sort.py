"""External-memory induced suffix sorting (SA-IS), with longest common prefix (LCP) lengths.

A suffix is *S-type* if it is smaller than the next one and *L-type* otherwise; an *LMS* (leftmost
S-type) suffix is an S-type suffix that follows an L-type one. Given the sorted LMS suffixes, an
ascending pass induces every L-type suffix from its successor, and a descending pass every S-type
one. To sort the LMS suffixes, the substrings between them are named by rank and the reduced text of
those names, at most half as long, is sorted recursively (Nong, Zhang and Chan, 2009). The LCP of
two suffixes induced consecutively into a bucket is one more than the minimum LCP between their
successors (Fischer, 2011).

As in Bingmann, Fischer and Osipov (2013), the full suffix array is never held in memory. Each pass
drains a disk-backed priority queue of (position, LCP) tuples, each packed into one integer, and
pushes the tuples that they induce. Texts and per-symbol counters are memory-mapped. As in that
paper, LMS substrings are named by sorting them directly, with an extra induction as the fallback if
the distinct ones do not fit in memory. The recursion ends once the names are unique, or few enough
to sort in memory.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np

from threadlens.llm.arrays import run_offsets
from threadlens.llm.disk_queue import DiskQueue, SpillWorkspace

# A batch of consecutive sorted suffixes: their positions, and each one's LCP with the previous one.
Suffixes = tuple[np.ndarray, np.ndarray]

MAX_PREFIX_LENGTH = 2**16 - 2
_PREFIX_BITS = 16
# Up to this text length, two ranks and a position fit in one sort key.
_MAX_IN_MEMORY_LENGTH = 2**21 - 2
# Maximum number of single-symbol runs to induce in bulk, and of symbols to advance per iteration.
_FEW_RUNS_THRESHOLD = 128


def sort_suffixes(
    text: np.ndarray,
    alphabet_size: int,
    limit: int,
    workspace: SpillWorkspace,
    descending: bool = False,
) -> Iterator[Suffixes]:
    """Sort all suffixes by their first ``limit`` symbols, with LCPs capped at ``limit``.

    Symbols must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel. The
    final pass runs in descending order, so ``descending`` output needs no spill file to reverse it.
    """
    if not 0 < limit <= MAX_PREFIX_LENGTH:
        raise ValueError(
            f"common prefixes can be counted up to {MAX_PREFIX_LENGTH}, not {limit}"
        )
    if len(text) == 1:
        return iter([(np.zeros(1, np.int64), np.zeros(1, np.uint16))])
    level = _RecursionLevel(text, alphabet_size, workspace)
    suffixes = level.induce(level.sorted_valleys(limit), limit)
    return suffixes if descending else level.ascending(suffixes)


class _RecursionLevel:
    """The text at one recursion level, with its suffix types and bucket offsets.

    ``rises`` flags the S-type suffixes and ``valleys`` holds the LMS positions.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, workspace: SpillWorkspace):
        self.text = text
        self.alphabet = alphabet_size
        self.workspace = workspace
        self.rises = _find_s_type_suffixes(text, workspace)
        # For each symbol, the number of suffixes (all, L-type, LMS) that start with a smaller one.
        self.all_below, self.falling_below, self.valleys_below = bucket_offsets = [
            workspace.array(alphabet_size + 1, np.int64) for _ in range(3)
        ]
        lms_positions = workspace.array(len(text) // 2, np.int64)
        n_lms = 0
        for block in workspace.blocks(len(text)):
            positions = np.arange(block.start, block.stop)
            block_lms = positions[self._is_valley(positions)]
            lms_positions[n_lms : n_lms + len(block_lms)] = block_lms
            n_lms += len(block_lms)
            symbols_by_type = (
                text[block],
                text[block][~self.rises[block]],
                text[block_lms],
            )
            for counts, symbols in zip(bucket_offsets, symbols_by_type):
                np.add.at(counts[1:], symbols, 1)
        for counts in bucket_offsets:
            np.cumsum(counts, out=counts)
        self.valleys = lms_positions[:n_lms]

    def sorted_valleys(self, limit: int) -> Iterator[Suffixes]:
        """Yield the LMS suffixes in sorted order. Each name covers at least two symbols."""
        names, n_distinct = self._name_by_sorting(limit) or self._name_by_induction()
        reduced_limit = (limit + 1) // 2
        if len(names) <= min(self.workspace.items, _MAX_IN_MEMORY_LENGTH):
            reduced = [_sort_by_prefix_doubling(names, reduced_limit)]
        elif n_distinct < len(names):
            reduced = sort_suffixes(names, n_distinct, reduced_limit, self.workspace)
        else:
            reduced = _sort_unique_symbols(names, self.workspace)
        last_index = len(names) - 1
        for indices, reduced_lcp in reduced:
            prev_indices = np.append(last_index, indices[:-1])
            last_index = indices[-1]
            positions = self.valleys[indices]
            mismatches = self.valleys[indices + reduced_lcp]
            # Equal names imply equal LMS substrings, so compare only the first mismatched pair.
            lcp = mismatches - positions
            uncapped = np.flatnonzero(lcp < limit)
            prev_mismatches = self.valleys[(prev_indices + reduced_lcp)[uncapped]]
            lcp[uncapped] += _common_prefix_lengths(
                self.text, prev_mismatches, mismatches[uncapped], limit
            )
            yield positions, np.minimum(lcp, limit)

    def induce(
        self, lms_batches: Iterable[Suffixes], limit: int | None
    ) -> Iterator[Suffixes]:
        """Induce all suffixes in descending order from the LMS suffixes in ascending order.

        If ``limit`` is None, each suffix is compared only up to its next LMS position, and the LCP
        is replaced by a flag: 1 if that prefix equals the previous suffix's, otherwise 0.
        """
        ascending_queue = DiskQueue(
            int(self.falling_below[-1]) + len(self.valleys), self.workspace
        )
        n_seen = 0
        for positions, lcp in lms_batches:
            ranks = np.arange(n_seen, n_seen := n_seen + len(positions))
            l_type = self.falling_below[1:][self.text[positions]]
            ascending_queue.push(ranks + l_type, _pack(positions, lcp))

        size = len(self.text)
        descending_queue = DiskQueue(size, self.workspace)
        descending_queue.push(np.array([size - 1]), _pack(np.array([size - 1]), 0))
        n_seen = 0
        for positions, lcp in _shift_lcp_to_next(
            self._sweep(ascending_queue, False, limit)
        ):
            l_type = np.flatnonzero(~self.rises[positions])
            symbols = self.text[positions[l_type]]
            ranks = n_seen + l_type - self.valleys_below[symbols]
            # Reset each bucket's last L-type LCP: other S-type suffixes now precede its LMS neighbour.
            valid_lcp = lcp[l_type] * (ranks + 1 < self.falling_below[1:][symbols])
            ranks += self.all_below[symbols] - self.falling_below[symbols]
            descending_queue.push(size - 1 - ranks, _pack(positions[l_type], valid_lcp))
            n_seen += len(positions)
        yield from self._sweep(descending_queue, True, limit)

    def ascending(self, descending: Iterable[Suffixes]) -> Iterator[Suffixes]:
        """Reverse all suffixes from descending to ascending order."""
        remaining = len(self.text)
        tuples = self.workspace.array(remaining, np.int64)
        for positions, lcp in _shift_lcp_to_next(descending):
            tuples[remaining - len(positions) : remaining] = _pack(positions, lcp)[::-1]
            remaining -= len(positions)
        for block in self.workspace.blocks(len(tuples)):
            yield _unpack(tuples[block])

    def _sweep(
        self, queue: DiskQueue, descending: bool, limit: int | None
    ) -> Iterator[Suffixes]:
        """Drain the queue, pushing each suffix's predecessor if this pass induces its type."""
        induction = _InductionPass(self, queue, descending, limit)
        buffer = []
        n_buffered = 0
        for tuples in queue.drain():
            buffer.append(induction.take(*_unpack(tuples)))
            if (n_buffered := n_buffered + len(tuples)) >= self.workspace.items // 4:
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, n_buffered = [], 0
        if buffer:
            yield tuple(map(np.concatenate, zip(*buffer)))

    def _name_by_sorting(self, limit: int) -> tuple[np.ndarray, int] | None:
        """Return the rank of each LMS substring and the number of distinct substrings.

        Each block contributes one representative per distinct substring. Returns None if the
        representatives do not fit in memory.
        """

        def rank_substrings(indices: np.ndarray) -> np.ndarray:
            starts = self.valleys[indices]
            sizes = (
                np.minimum(self.valleys.take(indices + 1, mode="clip") - starts, limit)
                + 1
            )
            return _rank_lms_substrings(self.text, self.alphabet, starts, sizes)

        blocks = self.workspace.blocks(len(self.valleys))
        representatives = np.zeros(0, np.int64)
        names = self.workspace.array(
            len(self.valleys), np.min_scalar_type(self.workspace.items)
        )
        for block in blocks:
            ranks = rank_substrings(indices := np.arange(block.start, block.stop))
            block_representatives = np.empty(ranks.max() + 1, np.int64)
            if len(representatives) + len(block_representatives) > self.workspace.items:
                return None
            block_representatives[ranks], names[block] = (
                indices,
                len(representatives) + ranks,
            )
            representatives = np.concatenate([representatives, block_representatives])
        ranks = rank_substrings(representatives)
        for block in blocks:
            names[block] = ranks[names[block]]
        return names, int(ranks.max()) + 1

    def _name_by_induction(self) -> tuple[np.ndarray, int]:
        """Name LMS substrings like :meth:`_name_by_sorting`, with no cap on the distinct count."""
        names = self.workspace.array(
            len(self.text) // 2 + 1, np.min_scalar_type(len(self.text))
        )
        n_distinct = 0
        n_groups = 0
        lms_groups = np.array([-1])
        for positions, equals_prev in self.induce(self._valleys_by_symbol(), None):
            lms_indices = np.flatnonzero(self._is_valley(positions))
            group_ids = n_groups + np.cumsum(equals_prev == 0)
            n_groups = group_ids[-1]
            lms_groups = np.append(lms_groups[-1], group_ids[lms_indices])
            is_new = np.diff(lms_groups) > 0
            names[positions[lms_indices] // 2] = n_distinct + np.cumsum(is_new)
            n_distinct += int(is_new.sum())
        reduced = self.workspace.array(
            len(self.valleys), np.min_scalar_type(n_distinct)
        )
        for block in self.workspace.blocks(len(reduced)):
            reduced[block] = n_distinct - names[self.valleys[block] // 2]
        return reduced, n_distinct

    def _valleys_by_symbol(self) -> Iterator[Suffixes]:
        """Bucket-sort the LMS suffixes by first symbol, flagging repeats of that symbol with 1."""
        queue = DiskQueue(len(self.valleys), self.workspace)
        bucket_counts = self.workspace.array(self.alphabet, np.int64)
        for block in self.workspace.blocks(len(self.valleys)):
            positions = self.valleys[block]
            order, symbols = _sort_by_symbol(
                np.arange(len(positions)), self.text[positions]
            )
            offsets = run_offsets(symbols)
            starts, sizes = offsets[:-1], np.diff(offsets)
            slots = (bucket_counts[symbols[starts]] - starts).repeat(sizes) + np.arange(
                len(positions)
            )
            bucket_counts[symbols[starts]] += sizes
            queue.push(
                self.valleys_below[symbols] + slots, _pack(positions[order], slots > 0)
            )
        return map(_unpack, queue.drain())

    def _is_valley(self, positions: np.ndarray) -> np.ndarray:
        """Flag LMS positions. Position 0 wraps to the S-type sentinel, so is correctly excluded."""
        return self.rises.take(positions) & ~self.rises.take(positions - 1)


class _InductionPass:
    """One pass over a level's suffixes in sorted order, which induces their predecessors."""

    def __init__(
        self,
        level: _RecursionLevel,
        queue: DiskQueue,
        descending: bool,
        limit: int | None,
    ):
        self._text = level.text
        self._rises = level.rises
        self._items = level.workspace.items
        self._queue = queue
        self._down = descending
        self._limit = limit
        # For each bucket, the queue priority of its next suffix, and the number of suffixes that
        # had been drained at its last insertion.
        self._heads = level.workspace.array(level.alphabet, np.int64)
        self._served = level.workspace.array(level.alphabet, np.int64)
        if descending:
            np.subtract(len(level.text), level.all_below[1:], out=self._heads)
        else:
            np.add(level.falling_below[:-1], level.valleys_below[:-1], out=self._heads)
        self._minima = _RangeMinQuery()
        self._last = len(level.text) - 1
        self._full_bucket = -1

    def take(self, positions: np.ndarray, lcp: np.ndarray) -> Suffixes:
        """Induce from the next batch of suffixes, and return it with missing LCPs filled in."""
        if self._limit:
            # No LCP is induced at a bucket's L/S boundary, so compute it directly.
            boundaries = (lcp == 0).nonzero()[0]
            previous = np.where(boundaries > 0, positions[boundaries - 1], self._last)
            lcp[boundaries] = _common_prefix_lengths(
                self._text, previous, positions[boundaries], self._limit
            )
        self._last, n_drained = positions[-1], self._minima.extend(lcp)
        predecessors = positions - 1
        symbols = self._text.take(predecessors)
        # Only position 0, which has no predecessor, wraps around to the 0 sentinel.
        should_induce = (self._rises.take(predecessors) == self._down) & (symbols > 0)
        if len(
            sources := (should_induce & (symbols != self._full_bucket)).nonzero()[0]
        ):
            sources, symbols = _sort_by_symbol(sources, symbols[sources])
            bucket = self._text[self._last]
            is_single_bucket = self._text[positions[0]] == bucket
            is_at_head = is_single_bucket and self._heads[bucket] == self._minima.size
            induced_lcp = self._place(
                predecessors[sources], symbols, sources + (n_drained + 1)
            )
            if (
                is_at_head
                and 0
                < len(in_bucket := (symbols == bucket).nonzero()[0])
                <= _FEW_RUNS_THRESHOLD
            ):
                cycle_lcp = induced_lcp[in_bucket].astype(np.int64)
                cycle_lcp[0] = lcp[sources[in_bucket[-1]] + 1 :].min(
                    initial=cycle_lcp[0]
                )
                self._follow_runs(bucket, predecessors[sources[in_bucket]], cycle_lcp)
        return positions, lcp

    def _place(
        self, positions: np.ndarray, symbols: np.ndarray, range_ends: np.ndarray
    ) -> np.ndarray:
        """Push induced suffixes, grouped by symbol, and return their LCPs.

        ``range_ends`` holds the number of suffixes that had been drained when each was induced.
        """
        offsets = run_offsets(symbols)
        starts = offsets[:-1]
        sizes = offsets[1:] - offsets[:-1]
        buckets = symbols[starts]
        range_starts = np.empty_like(range_ends)
        range_starts[1:], range_starts[starts] = range_ends[:-1], self._served[buckets]
        self._served[buckets] = range_ends[offsets[1:] - 1]
        induced_lcp = self._minima.least(range_starts, range_ends)
        if self._limit:
            induced_lcp += (range_starts > 0) & (induced_lcp < self._limit)
        ranks = (self._heads[buckets] - starts).repeat(sizes) + np.arange(
            len(positions)
        )
        self._heads[buckets] += sizes
        self._queue.push(ranks, _pack(positions, induced_lcp))
        return induced_lcp

    def _follow_runs(
        self, symbol: int, starts: np.ndarray, cycle_lcp: np.ndarray
    ) -> None:
        """Bulk-fill a bucket that depends only on itself, to avoid one step per symbol of a run.

        The suffixes at ``starts`` recur in the same order, one symbol longer in each round.
        ``cycle_lcp`` holds each one's LCP with the previous one; for the first, it holds the LCP
        with the last one's successor.
        """
        lcp_step = 1 if self._limit else 0
        carried_lcp = self._limit or 1
        rounds_per_batch = min(self._items // len(starts) + 1, _FEW_RUNS_THRESHOLD)
        for round_offset in count(0, rounds_per_batch):
            rounds = round_offset + np.arange(1, rounds_per_batch + 1)[:, None]
            positions = starts - rounds
            in_run = np.logical_and.accumulate(
                self._text.take(positions, mode="wrap") == symbol
            )
            if not len(active := np.flatnonzero(in_run)):
                break
            adjacent_lcp = np.minimum(
                cycle_lcp + lcp_step * rounds, self._limit or 1
            ).ravel()
            adjacent_lcp[0] = min(adjacent_lcp[0], carried_lcp)
            lcp = np.minimum.reduceat(
                adjacent_lcp[: active[-1] + 1], np.append(0, active[:-1] + 1)
            )
            carried_lcp = adjacent_lcp[active[-1] + 1 :].min(initial=MAX_PREFIX_LENGTH)
            ranks = self._heads[symbol] + np.arange(len(active))
            self._heads[symbol] += len(active)
            self._queue.push(ranks, _pack(positions.ravel()[active], lcp))
            # Point finished runs at the 0 sentinel so that they stop immediately in the next batch.
            starts = np.where(in_run[-1], starts, rounds[-1])
        self._full_bucket = symbol


class _RangeMinQuery:
    """Range minimum queries over a growing sequence, for ranges that end in the latest batch.

    From earlier batches, only values smaller than all later ones are retained. These are distinct,
    so the LCP limit bounds their number.
    """

    def __init__(self) -> None:
        self.size = 0
        self._start = 0
        self._kept_at = np.zeros(0, np.int64)
        self._values = np.zeros(0, np.uint16)

    def extend(self, values: np.ndarray) -> int:
        """Append a batch and return its start offset in the sequence."""
        positions = np.concatenate([self._kept_at, np.arange(self._start, self.size)])
        suffix_min = np.minimum.accumulate(self._values[::-1])[::-1]
        retained = run_offsets(suffix_min)[1:] - 1
        self._kept_at, self._values = positions[retained], np.concatenate(
            [suffix_min[retained], values]
        )
        self._start, self.size = self.size, self.size + len(values)
        return self._start

    def least(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each range, using two overlapping sparse table entries."""
        n_values = len(self._values)
        table = np.empty((n_values.bit_length(), n_values), np.uint16)
        table[0] = self._values
        for power in range(1, len(table)):
            half = 1 << (power - 1)
            n_windows = n_values - (1 << power) + 1
            prev_row = table[power - 1]
            np.minimum(
                prev_row[:n_windows],
                prev_row[half : half + n_windows],
                out=table[power, :n_windows],
            )
        before_batch = (starts < self._start).nonzero()[0]
        low = starts - (self.size - n_values)
        high = ends - (self.size - n_values)
        low[before_batch] = self._kept_at.searchsorted(starts[before_batch])
        # Read floor(log2(length)) from the exponent bits of a double.
        powers = ((high - low).astype(np.float64).view(np.int64) >> 52) - 1023
        row_offsets = powers * n_values
        return np.minimum(
            table.take(row_offsets + low),
            table.take(row_offsets + high - (1 << powers)),
        )


def _find_s_type_suffixes(text: np.ndarray, workspace: SpillWorkspace) -> np.ndarray:
    """Flag suffixes smaller than the next. A run of one symbol has the type of its last suffix."""
    is_s_type = workspace.array(len(text), bool)
    is_s_type[-1] = True
    for block in reversed(workspace.blocks(len(text) - 1)):
        symbols = text[block]
        next_symbols = text[block.start + 1 : block.stop + 1]
        run_ends = np.flatnonzero(np.append(symbols != next_symbols, True))
        run_types = np.append(symbols < next_symbols, is_s_type[block.stop])[run_ends]
        is_s_type[block] = run_types.repeat(np.diff(run_ends, prepend=-1))[:-1]
    return is_s_type


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Compute the LCP of each suffix pair symbol by symbol. A suffix paired with itself gets 0."""
    lcp = np.zeros(len(left), np.int64)
    active = (left != right).nonzero()[0]
    for step in range(limit):
        shifted = text[step:]
        active = active.compress(
            shifted.take(left[active]) == shifted.take(right[active])
        )
        if not len(active):
            break
        lcp[active] = step + 1
    return lcp


def _rank_lms_substrings(
    text: np.ndarray, alphabet_size: int, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Dense-rank LMS substrings, breaking ties with as many symbols at a time as fit in an int64.

    A substring ends on an S-type suffix where a longer one with the same prefix has an L-type
    suffix, so the shorter one sorts later.
    """
    bits, depth = alphabet_size.bit_length(), 0
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    while len(tied):
        keys = np.zeros(len(tied), np.int64)
        start = starts[tied]
        size = sizes[tied]
        for step in range(depth, depth := depth + 63 // bits):
            keys <<= bits
            keys |= np.where(
                step < size,
                text.take(start + step, mode="clip"),
                np.int64(alphabet_size),
            )
        order = keys.argsort()
        order = order[ranks[tied[order]].argsort(kind="stable")]
        tied, keys, indices = tied[order], keys[order], np.arange(len(tied))
        was_first = np.diff(ranks[tied], prepend=-1) != 0
        is_first = was_first | (np.diff(keys, prepend=-1) != 0)
        new_starts, old_starts = (
            np.maximum.accumulate(indices * mask) for mask in (is_first, was_first)
        )
        ranks[tied] += new_starts - old_starts
        tied = tied[
            (size[order] >= depth) & ~(is_first & np.append(is_first[1:], True))
        ]
    return np.cumsum(np.bincount(ranks) > 0)[ranks] - 1


def _sort_by_prefix_doubling(text: np.ndarray, limit: int) -> Suffixes:
    """Sort suffixes in memory by prefix doubling (Manber and Myers, 1993)."""
    positions = np.arange(len(text))
    span = 1
    ranks = {1: text.astype(np.int32)}
    while True:
        keys = ranks[span] * np.int64(len(text))
        keys[:-span] += ranks[span][span:]
        (order, keys), span = _sort_by_symbol(positions, keys), 2 * span
        ranks[span] = np.empty(len(text), np.int32)
        ranks[span][order] = np.cumsum(
            np.diff(keys, prepend=keys[0]) > 0, dtype=np.int32
        )
        if span >= limit or ranks[span][order[-1]] == len(text) - 1:
            break
    lcp = np.zeros(len(text) - 1, np.int64)
    for span, rank in reversed(ranks.items()):
        lcp += span * (rank.take(order[1:] + lcp) == rank.take(order[:-1] + lcp))
    return order, np.append(0, np.minimum(lcp, limit))


def _sort_unique_symbols(
    text: np.ndarray, workspace: SpillWorkspace
) -> Iterator[Suffixes]:
    """Sort the suffixes of a text in which every symbol occurs exactly once."""
    queue = DiskQueue(len(text), workspace)
    for block in workspace.blocks(len(text)):
        queue.push(
            text[block].astype(np.int64), _pack(np.arange(block.start, block.stop), 0)
        )
    return map(_unpack, queue.drain())


def _shift_lcp_to_next(batches: Iterable[Suffixes]) -> Iterator[Suffixes]:
    """Yield the same suffixes, each with its LCP with the next suffix instead of the previous."""
    pending = np.zeros(0, np.int64)
    for positions, lcp in batches:
        yield np.concatenate([pending, positions[:-1]]), lcp[1 - len(pending) :]
        pending = positions[-1:]
    yield pending, np.zeros(1, np.uint16)


def _sort_by_symbol(
    indices: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort indices and their symbols by symbol. ``indices`` must be ascending."""
    bits = int(indices[-1]).bit_length()
    keys = symbols.astype(np.int64) << bits | indices
    keys.sort()
    return keys & ((1 << bits) - 1), keys >> bits


def _pack(positions: np.ndarray, lcp: np.ndarray | int) -> np.ndarray:
    return positions << _PREFIX_BITS | lcp


def _unpack(tuples: np.ndarray) -> Suffixes:
    return tuples >> _PREFIX_BITS, tuples.astype(np.uint16)
