"""Whole-batch word and line scans over UTF-8 text with numpy.

Texts arrive in Arrow batches whose strings already lie end to end in one
buffer, so words, lines and their hashes are found for a few megabytes of text
at a time without a Python loop over documents. Words are maximal runs of bytes
outside ASCII white space. Hashes are 64-bit, equal for equal byte strings in
any batch, so they can be compared and joined across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\v\f\r"

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept and grown per process."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        _powers[int(base)] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def byte_codes(lower: bool) -> np.ndarray:
    """One 64-bit code per byte value; with ``lower``, A-Z share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


EXACT_CODES = byte_codes(lower=False)
LOWER_CODES = byte_codes(lower=True)


def word_bytes(separators: bytes = WHITE_SPACE) -> np.ndarray:
    flags = np.ones(256, dtype=bool)
    flags[list(separators)] = False
    return flags


IS_WORD = word_bytes()


@dataclass
class Spans:
    """Byte ranges inside one ``Texts`` buffer, in order, with their document."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray  # spans of document i: bounds[i] .. bounds[i + 1]

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


@dataclass
class Texts:
    """The bytes of several documents, end to end; document i is bounds[i]..bounds[i + 1]."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_document(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each document holds."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(total[self.bounds])

    def spans(self, inside: np.ndarray = IS_WORD) -> Spans:
        """Maximal runs of bytes that ``inside`` marks, never crossing documents."""
        is_in = inside[self.data]
        first = np.zeros(len(self.data) + 1, dtype=bool)
        first[self.bounds] = True
        starts = is_in.copy()
        starts[1:] &= ~is_in[:-1] | first[1:-1]
        ends = is_in.copy()
        ends[:-1] &= ~is_in[1:] | first[1:-1]
        start = np.flatnonzero(starts)
        return Spans(start, np.flatnonzero(ends) + 1, np.searchsorted(start, self.bounds))

    def lines(self) -> Spans:
        """Every line of every document, split at newlines, empty ones included."""
        cut = np.flatnonzero(self.data == 10)
        start = np.sort(np.concatenate((self.bounds[:-1], cut + 1)), kind="stable")
        per = np.diff(np.searchsorted(cut, self.bounds)) + 1
        bounds = np.concatenate(([0], np.cumsum(per)))
        end = np.empty_like(start)
        end[:-1] = start[1:] - 1
        end[bounds[1:] - 1] = self.bounds[1:]
        return Spans(start, end, bounds)

    def hashes(self, spans: Spans, codes: np.ndarray = EXACT_CODES) -> np.ndarray:
        """A 64-bit hash of the bytes of each span."""
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(codes[self.data] * _power_table(_BASE, len(self.data)), out=total[1:])
        raw = (total[spans.end] - total[spans.start]) * _power_table(_BASE_INVERSE, len(self.data) + 1)[spans.start]
        return mix(raw ^ (spans.end - spans.start).astype(np.uint64))


def run_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each sequence hashes[start:end], the same wherever the sequence stands."""
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _power_table(_BASE, len(hashes)), out=total[1:])
    raw = (total[end] - total[start]) * _power_table(_BASE_INVERSE, len(hashes) + 1)[start]
    return mix(raw ^ (end - start).astype(np.uint64))


def windows(spans: Spans, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and document of every window of ``width`` words inside one document."""
    doc = spans.doc
    first = np.flatnonzero(doc[: len(doc) - width + 1] == doc[width - 1 :]) if len(doc) >= width else np.zeros(0, np.int64)
    return first, doc[first]


def texts_of(column: pa.Array) -> Texts:
    """The bytes of an Arrow string column; null counts as empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(raw[bounds[0] : bounds[-1]], bounds - bounds[0])


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches so that each piece holds about ``limit`` bytes of text.

    A document is never cut: one longer than the limit makes a piece of its own.
    """
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        part = (np.cumsum(sizes) - sizes // 2) // limit
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(sizes)]))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if b > a:
                piece = batch.slice(a, b - a)
                yield piece, texts_of(piece.column(column))


def arrays(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Arrow lists values[bounds[i]:bounds[i + 1]] of 64-bit integers."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element: does an equal one stand before it, and does any other equal one exist."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later = np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    any_other = later.copy()
    any_other[order[:-1]] |= same
    return later, any_other
