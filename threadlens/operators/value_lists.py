"""Read-only sequences that let a task pass a function more values than fit in memory."""

import io
import pickle
import tempfile
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, repeat
from typing import Any, BinaryIO

RUNS_PER_PAGE = 2**16


class RunLengthList(Sequence):
    """A read-only, run-length encoded list."""

    def __init__(self, values: Sequence, counts: Sequence[int]):
        self._values = values
        self._counts = counts
        self._ends = list(accumulate(counts))

    def __len__(self) -> int:
        return self._ends[-1] if self._ends else 0

    def __iter__(self) -> Iterator:
        return chain.from_iterable(map(repeat, self._values, self._counts))

    def __getitem__(self, index: int | slice) -> Any:
        resolved_index = range(len(self))[index]
        if isinstance(resolved_index, range):
            return [self[i] for i in resolved_index]
        return self._values[bisect_right(self._ends, resolved_index)]

    def count(self, value: Any) -> int:
        return sum(
            count for item, count in zip(self._values, self._counts) if item == value
        )


class PagedValues(Sequence):
    """A run-length encoded sequence that keeps only the final and last-read pages in memory.

    Full pages spill to an anonymous temporary file in ``spill_dir``, which is removed even if the
    task fails. Without a spill directory, full pages stay in memory in serialized form.
    """

    def __init__(self, spill_dir: str | None, runs_per_page: int = RUNS_PER_PAGE):
        self._folder = spill_dir
        self._runs_per_page = runs_per_page
        self._file: BinaryIO | None = None
        self._values, self._counts, self._size = [], [], 0
        # Start index and file offset of each page. The final page is still being filled.
        self._starts, self._offsets = [0], [0]
        self._last_read: dict[int, RunLengthList] = {}

    def extend(self, values: Sequence, counts: Sequence[int]) -> None:
        """Append runs, spilling the current page once it is full."""
        self._values += values
        self._counts += counts
        self._size += sum(counts)
        self._last_read = {}
        if len(self._values) >= self._runs_per_page:
            self._turn_page()

    def close(self) -> None:
        """Close the spill file, if any."""
        if self._file:
            self._file.close()

    def __len__(self) -> int:
        return self._size

    def __iter__(self) -> Iterator:
        return chain.from_iterable(self._pages())

    def __getitem__(self, index: int | slice) -> Any:
        resolved_index = range(len(self))[index]
        if isinstance(resolved_index, range):
            return [self[i] for i in resolved_index]
        page_index = bisect_right(self._starts, resolved_index) - 1
        return self._page(page_index)[resolved_index - self._starts[page_index]]

    def count(self, value: Any) -> int:
        return sum(page.count(value) for page in self._pages())

    def _turn_page(self) -> None:
        if not self._file:
            self._file = (
                tempfile.TemporaryFile(dir=self._folder)
                if self._folder
                else io.BytesIO()
            )
        self._file.seek(self._offsets[-1])
        pickle.dump((self._values, self._counts), self._file)
        self._starts.append(self._size)
        self._offsets.append(self._file.tell())
        self._values, self._counts = [], []

    def _pages(self) -> Iterator[RunLengthList]:
        return map(self._page, range(len(self._starts)))

    def _page(self, page_index: int) -> RunLengthList:
        if page_index not in self._last_read:
            runs = self._values, self._counts
            if page_index < len(self._starts) - 1:
                self._file.seek(self._offsets[page_index])
                runs = pickle.load(self._file)
            self._last_read = {page_index: RunLengthList(*runs)}
        return self._last_read[page_index]
