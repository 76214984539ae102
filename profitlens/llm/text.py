"""Whole texts of Arrow string columns as flat NumPy arrays of bytes, words and word hashes.

A word is a run of characters other than space and the controls tab to carriage return. Texts are
never cut: a batch is worked through in blocks of a few megabytes that end between words, so the
memory needed stays near the size of one batch however long its texts are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 21
SLICE_BYTES = 1 << 22

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                powers = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
                powers[0] = 1
                setattr(cls, name, np.cumprod(powers))
        return cls.up, cls.down


class Texts:
    """A block of whole texts: their bytes, and where each text begins and ends."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        self.data = data[bounds[0]: bounds[-1]] if len(column) else data[:0]
        self.bounds = bounds - bounds[0] if len(column) else np.zeros(1, np.int64)
        self.column = column

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def strings(self) -> list[str]:
        """The texts as Python strings, null as the empty string."""
        return self.column.cast(pa.large_string()).to_pylist()

    def total(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return totals(flags, self.bounds)

    def words(self, lookup: np.ndarray | None = None, hashes: bool = True) -> "Words":
        """Every word of every text. ``lookup`` maps bytes before hashing (to fold case)."""
        starts, ends, hashed = [], [], []
        n, at = len(self.data), 0
        values = _BYTE_VALUES if lookup is None else _BYTE_VALUES[lookup]
        firsts = np.zeros(n + 1, bool)
        firsts[self.bounds] = True
        while at < n:
            stop = self._word_end(min(n, at + BLOCK_BYTES))
            part = self.data[at:stop]
            solid = ~IS_SPACE[part]
            begins = solid.copy()
            begins[1:] &= ~solid[:-1] | firsts[at + 1: stop]
            closes = solid
            closes[:-1] &= ~solid[1:] | firsts[at + 1: stop]
            s, e = np.flatnonzero(begins), np.flatnonzero(closes) + 1
            if hashes:
                up, down = _Powers.of(len(part) + 1)
                sums = np.zeros(len(part) + 1, np.uint64)
                np.cumsum(values[part] * up[: len(part)], out=sums[1:])
                hashed.append(mix((sums[e] - sums[s]) * down[s]))
            starts.append(s + at)
            ends.append(e + at)
            at = stop
        join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
        s = join(starts, np.int64)
        return Words(s, join(ends, np.int64), join(hashed, np.uint64) if hashes else None,
                     np.searchsorted(s, self.bounds))

    def _word_end(self, stop: int) -> int:
        """The first position from ``stop`` on that doesn't cut a word."""
        while stop < len(self.data):
            ahead = np.flatnonzero(IS_SPACE[self.data[stop: stop + 4096]])
            if len(ahead):
                return stop + int(ahead[0])
            stop = min(len(self.data), stop + 4096)
        return stop


class Words:
    """Words in order: byte ranges, hashes, and ``bounds`` giving each text's range of words."""

    def __init__(self, starts, ends, hashes, bounds):
        self.starts, self.ends, self.hashes, self.bounds = starts, ends, hashes, bounds

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def windows(self, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """A hash of the ``size`` words from each word on, and whether they lie in one text."""
        n = len(self)
        whole = np.zeros(n, bool)
        total = np.zeros(n, np.uint64)
        if n >= size:
            whole[: n - size + 1] = True
            factors = mix(np.arange(1, size + 1, dtype=np.uint64) + np.uint64(seed << 20)) | np.uint64(1)
            for j in range(size):
                total[: n - size + 1] += self.hashes[j: n - size + 1 + j] * factors[j]
        for end in self.bounds[1:]:
            whole[max(0, end - size + 1): end] = False
        return mix(total), whole


def totals(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` over the ranges between successive ``bounds``."""
    sums = np.zeros(len(flags) + 1, np.int64 if flags.dtype.kind in "bui" else np.float64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in one of the ranges from ``starts`` to before ``ends``."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a few megabytes of text each; a longer text makes its own part."""
    if not batch.num_rows:
        return
    lengths = Texts(batch.column(text)).bounds
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(lengths, lengths[at] + SLICE_BYTES, "right")) - 1
        end = min(max(end, at + 1), batch.num_rows)
        yield batch.slice(at, end - at)
        at = end


def map_texts(docs: DataFrame, key: str, text: str, fields: list[T.StructField],
              make: Callable[[], Callable[[Texts], list]]) -> DataFrame:
    """One row per document: ``key`` and the columns that ``make()`` computes from whole texts.

    ``make`` runs once per task and returns a function from a block of texts to one array per
    field. Other columns of ``docs`` are ignored.
    """
    schema = T.StructType([docs.schema[key], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make()
        for batch in batches:
            for part in slices(batch, text):
                columns = [part.column(0), *score(Texts(part.column(1)))]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c)
                                                  for c in columns], schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


def filter_texts(docs: DataFrame, text: str,
                 make: Callable[[], Callable[[Texts], np.ndarray]]) -> DataFrame:
    """The documents, with all their columns, whose whole texts ``make()`` flags as wanted."""
    position = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = make()
        for batch in batches:
            for part in slices(batch, batch.schema.names[position]):
                yield part.filter(pa.array(wanted(Texts(part.column(position)))))

    return docs.mapInArrow(run, docs.schema)
