"""Disk-backed arrays and a priority queue that limit a task's memory usage."""

import io
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

from threadlens.llm.arrays import runs

_EMPTY_SLOT = -1
_ENTRY_DTYPE = np.dtype([("slot", np.uint32), ("value", np.int64)])


@dataclass(frozen=True)
class SpillWorkspace:
    """A task's spill directory and the maximum ``items`` per sequence it holds in memory.

    Spill files are anonymous, so they are cleaned up however the task ends, and nothing else ever
    depends on them. Without a ``folder`` they are kept in memory.
    """

    folder: str | None
    items: int = 2**18

    def file(self) -> BinaryIO:
        """Create an empty temporary file."""
        return tempfile.TemporaryFile(dir=self.folder) if self.folder else io.BytesIO()

    def array(self, size: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zeroed array, memory-mapped if it exceeds ``items`` and ``folder`` is set."""
        if size <= self.items or not self.folder:
            return np.zeros(size, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def blocks(self, size: int) -> list[slice]:
        """Split a sequence of length ``size`` into slices that fit in memory."""
        return [
            slice(start, min(start + self.items, size))
            for start in range(0, size, self.items)
        ]


class DiskQueue:
    """A monotone priority queue of non-negative integers, one for each priority below ``size``.

    Priorities are divided into windows. Only the lowest unfinished window is in memory, as an
    array with a slot for each priority. Entries for later windows are buffered, then appended to
    their window's segment of a spill file. Each segment is read once when its window becomes active
    and then truncated, so the file uses disk space only for pending entries.
    """

    def __init__(self, size: int, workspace: SpillWorkspace):
        self._width = workspace.items
        self._windows = workspace.blocks(size)
        self._file = workspace.file() if len(self._windows) > 1 else io.BytesIO()
        self._spilled = [0] * len(self._windows)
        self._buffer: list[tuple[np.ndarray, np.ndarray]] = []
        self._buffered = 0
        self._start = 0
        self._slots = np.full(min(size, self._width), _EMPTY_SLOT)

    def push(self, priorities: np.ndarray, values: np.ndarray) -> None:
        """Enqueue values. Their priorities must not have been dequeued already."""
        slots = priorities - self._start
        is_deferred = slots >= len(self._slots)
        if len(deferred_idx := is_deferred.nonzero()[0]):
            self._buffer.append((priorities[deferred_idx], values[deferred_idx]))
            self._buffered += len(deferred_idx)
            if self._buffered >= self._width:
                self._spill()
            current_idx = (~is_deferred).nonzero()[0]
            slots = slots[current_idx]
            values = values[current_idx]
        self._slots[slots] = values

    def drain(self) -> Iterator[np.ndarray]:
        """Yield the values in priority order, in contiguous batches that stop at any empty slot.

        The caller may push while draining, and must fill the next gap before requesting more.
        """
        with self._file:
            for window_id in range(len(self._windows)):
                if window_id:
                    self._load(window_id)
                cursor, lookahead = 0, self._width
                while cursor < len(self._slots):
                    batch = self._slots[cursor : cursor + lookahead]
                    first_empty = int((batch == _EMPTY_SLOT).argmax())
                    num_ready = (
                        first_empty if batch[first_empty] == _EMPTY_SLOT else len(batch)
                    )
                    if not num_ready:
                        raise LookupError(
                            f"nothing was pushed with priority {self._start + cursor}"
                        )
                    yield batch[:num_ready]
                    cursor, lookahead = cursor + num_ready, 4 * num_ready + 1024

    def _spill(self) -> None:
        if not self._buffer:
            return
        priorities, values = map(np.concatenate, zip(*self._buffer))
        self._buffer, self._buffered = [], 0
        window_ids = (priorities // self._width).astype(
            np.min_scalar_type(len(self._windows))
        )
        order = np.argsort(window_ids, kind="stable")
        for start, end in runs(window_ids[order]):
            indices = order[start:end]
            entries = np.empty(end - start, _ENTRY_DTYPE)
            window_id = int(window_ids[indices[0]])
            entries["slot"], entries["value"] = (
                priorities[indices] - window_id * self._width,
                values[indices],
            )
            self._file.seek(
                self._offset(window_id)
                + _ENTRY_DTYPE.itemsize * self._spilled[window_id]
            )
            self._file.write(entries.tobytes())
            self._spilled[window_id] += len(entries)

    def _load(self, window_id: int) -> None:
        self._spill()
        self._file.seek(self._offset(window_id))
        entries = np.frombuffer(
            self._file.read(_ENTRY_DTYPE.itemsize * self._spilled[window_id]),
            _ENTRY_DTYPE,
        )
        self._file.truncate(self._offset(window_id))
        window = self._windows[window_id]
        self._start, self._slots = window.start, np.full(
            window.stop - window.start, _EMPTY_SLOT
        )
        self._slots[entries["slot"].astype(np.intp)] = entries["value"]

    def _offset(self, window_id: int) -> int:
        """Return the byte offset of a window's segment. Segments are in reverse read order."""
        return (
            _ENTRY_DTYPE.itemsize * self._width * (len(self._windows) - 1 - window_id)
        )
