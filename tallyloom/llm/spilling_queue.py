"""A bounded-memory priority queue that spills to disk, for use inside a task."""

from __future__ import annotations

import heapq
import pickle
import uuid
from collections.abc import Generator, Iterator
from itertools import chain, count, islice

from pyarrow.fs import FileSystem

PAGE_ENTRIES = 1024
MAX_RUNS = 64


class SpillingPriorityQueue:
    """A min-priority queue of tuples that spills a sorted run to ``spill_dir`` whenever ``capacity`` are in memory.

    Runs are read back one page at a time. Spill files have unique names, so a retried task cannot collide with an
    earlier attempt. Each file is deleted once it is fully read or the queue is closed.
    """

    def __init__(self, spill_dir: str, capacity: int):
        self.folder, self.capacity = spill_dir, capacity
        self.memory: list[tuple] = []
        # Heap of (next entry, run number, remaining entries) per run. The run number breaks ties.
        self.runs: list[tuple[tuple, int, Generator]] = []
        self.run_numbers = count()

    def push(self, entry: tuple) -> None:
        """Add an entry."""
        heapq.heappush(self.memory, entry)
        if len(self.memory) >= self.capacity:
            sources, self.memory = [sorted(self.memory)], []
            if len(self.runs) >= MAX_RUNS:
                sources += [chain([head], rest) for head, _, rest in self.runs]
                self.runs = []
            run = self._stored(heapq.merge(*sources))
            heapq.heappush(self.runs, (next(run), next(self.run_numbers), run))

    def peek(self) -> tuple | None:
        """Return the smallest entry without removing it, or None if the queue is empty."""
        if self._run_is_next():
            return self.runs[0][0]
        return self.memory[0] if self.memory else None

    def pop(self) -> tuple:
        """Remove and return the smallest entry."""
        if not self._run_is_next():
            return heapq.heappop(self.memory)
        head, run_number, rest = heapq.heappop(self.runs)
        if (next_entry := next(rest, None)) is not None:
            heapq.heappush(self.runs, (next_entry, run_number, rest))
        return head

    def close(self) -> None:
        """Close any runs that were not fully read, deleting their spill files."""
        while self.runs:
            self.runs.pop()[2].close()

    def _run_is_next(self) -> bool:
        return bool(self.runs) and (not self.memory or self.runs[0][0] < self.memory[0])

    def _stored(self, entries: Iterator[tuple]) -> Generator:
        """Write all ``entries`` to a new spill file, then stream them back from it."""
        fs, spill_dir = FileSystem.from_uri(self.folder)
        fs.create_dir(spill_dir)
        path = f"{spill_dir}/{uuid.uuid4().hex}.run"
        page_sizes = []
        with fs.open_output_stream(path) as stream:
            while page := list(islice(entries, PAGE_ENTRIES)):
                page_sizes.append(stream.write(pickle.dumps(page)))
        try:
            with fs.open_input_file(path) as stream:
                for size in page_sizes:
                    yield from pickle.loads(stream.read(size))
        finally:
            fs.delete_file(path)
