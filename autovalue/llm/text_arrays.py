"""Word and line tables over Arrow text columns, built with NumPy.

Operators that read whole texts inside Arrow tasks use these helpers instead
of per-word Python: a column of texts becomes one byte array, and words or
lines become start and end positions with a 64-bit hash each.  Null texts
count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
WHITE_SPACE = b"\t\n\x0b\x0c\r "

_rng = np.random.default_rng(20240229)
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_set(members: bytes) -> np.ndarray:
    """Lookup table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


IS_SPACE = byte_set(WHITE_SPACE)
IS_NEWLINE = byte_set(b"\n")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all output bits depend on all input bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def chunks(batches: Iterator[pa.RecordBatch], text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``limit`` bytes of text.

    A single longer text stays whole, in a piece with at most ``limit`` bytes
    of other texts.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


@dataclass
class Spans:
    """Runs of bytes in a text column: words or lines."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def __len__(self) -> int:
        return len(self.row)


class Texts:
    """A text column as one byte array with row offsets."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.data = data[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.rows = len(column)

    def count(self, members: np.ndarray) -> np.ndarray:
        """Bytes of each row that are in the given byte set."""
        return self.sums(members[self.data], self.offsets[:-1], self.offsets[1:])

    @staticmethod
    def sums(mask: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Number of true values in each span."""
        total = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=total[1:])
        return total[end] - total[start]

    def spans(self, separator: np.ndarray, data: np.ndarray | None = None) -> Spans:
        """Longest runs without separator bytes; none crosses a row's end.

        ``data`` hashes other bytes at the same positions, such as lower-cased
        ones.
        """
        data = self.data if data is None else data
        inside = ~separator[data]
        if not inside.any():
            none = np.zeros(0, np.int64)
            return Spans(none, none, none, none.astype(np.uint64))
        edge = np.zeros(len(data) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate([[False], inside[:-1]])
        start = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.concatenate([inside[1:], [False]])
        end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        length = end - start
        first = np.concatenate([[0], np.cumsum(length)[:-1]])
        place = np.arange(int(length.sum())) - np.repeat(first, length)
        power = np.full(int(length.max()), HASH_BASE)
        power[0] = 1
        value = BYTE_CODES[data[inside]] * np.multiply.accumulate(power)[place]
        row = np.searchsorted(self.offsets, start, side="right") - 1
        return Spans(row, start, end, mix(np.add.reduceat(value, first)))

    def words(self) -> Spans:
        """Runs of bytes that are not ASCII white space."""
        return self.spans(IS_SPACE)

    def lines(self) -> Spans:
        """Non-empty lines."""
        return self.spans(IS_NEWLINE)


def windows(spans: Spans, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` consecutive spans in one row, and its first span's index."""
    n = len(spans) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    code = np.zeros(n, np.uint64)
    for k in range(width):
        code = mix(code * HASH_BASE + spans.hash[k:k + n])
    at = np.flatnonzero(spans.row[:n] == spans.row[width - 1:])
    return code[at], at


def repeated(row: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashes with their rows: whether each occurs earlier, and whether it occurs more than once, in its row."""
    if not len(code):
        return np.zeros(0, bool), np.zeros(0, bool)
    order = np.argsort(mix(code + row.astype(np.uint64) * HASH_BASE), kind="stable")
    r, c = row[order], code[order]
    same = np.concatenate([[False], (r[1:] == r[:-1]) & (c[1:] == c[:-1])])
    twice = same | np.concatenate([same[1:], [False]])
    earlier, more = np.empty(len(code), bool), np.empty(len(code), bool)
    earlier[order], more[order] = same, twice
    return earlier, more
