"""Words and word n-grams of whole Arrow text columns, as numpy arrays.

Operators that read every word of a corpus would spend most of their time
creating one Python string per word. Here a column's UTF-8 bytes are scanned
as one array: words are runs of bytes other than ASCII white space
(space, tab to carriage return), and each gets a 64-bit hash. N-gram hashes
combine word hashes, so equal word sequences have equal hashes anywhere.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # text scanned at once; a longer text is scanned alone

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MARK = _SPACE.copy()  # white space and every other ASCII byte that is neither letter nor digit
_MARK[[b for b in range(128) if not chr(b).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)  # a fixed random value per byte
_BASES = (np.uint64(0x9E3779B97F4A7C13), np.uint64(0xC2B2AE3D27D4EB4B))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_of(which: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` each."""
    have = _powers.get(which)
    if have is None or len(have[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        base = int(_BASES[which])
        pair = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            pair.append(np.cumprod(steps, dtype=np.uint64))
        if size > SLICE_BYTES + 1:  # an unusually long text: not kept for the next one
            return pair[0], pair[1]
        have = _powers[which] = (pair[0], pair[1])
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _sequence_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray, which: int) -> np.ndarray:
    power, inverse = _powers_of(which, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


class Words(NamedTuple):
    """The words of some consecutive texts."""
    data: np.ndarray     # the texts' bytes, one after the other
    offsets: np.ndarray  # where each text begins in data, and the end
    row: np.ndarray      # text number of each word
    start: np.ndarray    # byte position of each word
    end: np.ndarray
    hash: np.ndarray     # 64-bit hash of each word
    first: np.ndarray    # number of the first word of each text, and the total

    def sequences(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the word sequences [start, end)."""
        return _sequence_hash(self.hash, start, end, 1)

    def stems(self, length: int) -> np.ndarray:
        """Hashes of the first ``length`` bytes of each word."""
        return _sequence_hash(_BYTE[self.data], self.start, np.minimum(self.end, self.start + length), 0)

    def ngrams(self, n: int) -> np.ndarray:
        """Hashes of the n words from each word on, also across texts."""
        start = np.arange(max(0, len(self.hash) - n + 1))
        return self.sequences(start, start + n)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and offsets; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def split_words(column: pa.Array, lower: bool = False, marks: bool = True) -> Words:
    """Words of a text column.

    ``lower`` folds A to Z into lower case. Without ``marks``, ASCII
    punctuation separates words as white space does.
    """
    data, offsets = utf8(column)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~(_SPACE if marks else _MARK)[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = inside[1:-1][edge]
    ends[edge - 1] = inside[1:-1][edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    return Words(data, offsets, row, start, end, _sequence_hash(_BYTE[data], start, end, 0), first)


def slices(batches, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about SLICE_BYTES of text at most."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        _, offsets = utf8(column)
        at = 0
        while at < len(column):
            to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
            to = min(len(column), max(at + 1, to))
            yield batch.slice(at, to - at)
            at = to


def signed(h: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's long values."""
    return h.view(np.int64)
