"""Words, lines and hashes of a text column, computed on Arrow buffers with numpy.

Separators are ASCII bytes (space and 0x09-0x0D), which never occur inside a
multi-byte UTF-8 character, so a column can be cut into words on its raw bytes.
Hashes are 64-bit polynomials over the bytes of a word or line, taken from one
running sum, then mixed. They are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER = _EXACT.copy()
_LOWER[65:91] = _EXACT[97:123]
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the odd base and of its inverse modulo 2**64, kept per process."""
    global _powers
    if len(_powers[0]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        tables = []
        for base in (_BASE, inverse):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tables[0], tables[1]
    return _powers


def forget_powers() -> None:
    """Free the power tables; they are as long as the longest piece so far."""
    global _powers
    _powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


class Text:
    """A text column as bytes: ``data``, row ``offsets``, and its words' ``starts``, ``ends`` and ``row``."""

    def __init__(self, texts: pa.Array, separators: np.ndarray = _SPACE):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        self.rows = len(texts)
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + self.rows + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        n = len(self.data)
        opens = np.zeros(n + 1, bool)
        opens[self.offsets] = True
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~separators[self.data]
        self.inside = inside[1:-1]
        self.starts = np.flatnonzero(self.inside & (~inside[:-2] | opens[:-1]))
        self.ends = np.flatnonzero(self.inside & (~inside[2:] | opens[1:])) + 1
        #: Word ``i`` of row ``r`` lies at ``bounds[r] + i``.
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.n_words = np.diff(self.bounds)
        self.row = np.repeat(np.arange(self.rows), self.n_words)
        self._sums: dict[bool, np.ndarray] = {}

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
        """Hash of each byte range; ``lower`` takes A-Z as a-z."""
        n = len(self.data)
        powers, inverses = _power_tables(n + 1)
        if lower not in self._sums:
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum((_LOWER if lower else _EXACT)[self.data] * powers[:n], out=sums[1:])
            self._sums[lower] = sums
        sums = self._sums[lower]
        return mix((sums[ends] - sums[starts]) * inverses[starts])

    def words(self, lower: bool = True) -> np.ndarray:
        return self.hashes(self.starts, self.ends, lower)

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """Count of set flags, one flag per byte, in each row."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.offsets])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, start and end of each newline-separated line that holds a word."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]))
        ends = np.sort(np.concatenate([breaks, self.offsets[1:]]))
        full = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        starts, ends = starts[full], ends[full]
        return np.searchsorted(self.offsets, starts, side="right") - 1, starts, ends


def shingles(words: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one row, and the index of each run's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(row[:n] == row[size - 1 :])
    run = np.zeros(len(first), np.uint64)
    for k in range(size):
        run = mix(run * _BASE + words[first + k])
    return run, first
