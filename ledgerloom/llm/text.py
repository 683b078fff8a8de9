"""Vectorised hashing of words and byte strings inside Arrow tasks.

A batch of texts is handled as one array of UTF-8 bytes. A string's hash is a
polynomial over Z/2^64 of random byte values, read off prefix sums, so hashing
every word, or every fixed-length string, costs a few array operations. The
hashes depend only on the string, never on where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 1 << 64)
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts (null counts as empty) into runs of rows of about ``max_bytes``.

    Yields the first row's number, the run's UTF-8 bytes and the rows' offsets
    in them. A row that is longer than ``max_bytes`` makes a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


class StringHasher:
    """Hashes of any substrings of one byte array."""

    def __init__(self, data: np.ndarray):
        steps = np.full(len(data) + 1, BASE, np.uint64)
        steps[0] = 1
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * np.cumprod(steps)[:-1], out=self.sums[1:])
        steps[1:] = INVERSE_BASE
        self.inverse = np.cumprod(steps)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte (exclusive) of every word, a stretch without ASCII white space, in a run of texts."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~WHITE_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[:-1] & (first[:-1] | ~np.concatenate(([False], inside[:-2]))))
    ends = np.flatnonzero(inside[:-1] & (first[1:] | ~inside[1:])) + 1
    return starts, ends


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, with A-Z in lower case, of a run of texts.

    Returns the words' hashes and, per text, the offset of its first word.
    """
    starts, ends = word_bounds(data, offsets)
    return StringHasher(LOWER[data])(starts, ends), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` words; of the whole sequence, if it has fewer words."""
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total = total * np.uint64(BASE) + words[i: len(words) - n + 1 + i]
    return mix(total + np.uint64(n))


def _joined(batches: list[pa.RecordBatch]) -> pa.Table:
    """The ``batches`` as one table; the list is emptied, so that only the table holds their memory."""
    table = pa.Table.from_batches(batches)
    batches.clear()
    return table


def sorted_runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Rows with equal ``keys`` as one table each, from a partition sorted by them."""
    pending: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(c[a] for c in columns)
            if pending and key != last:
                yield _joined(pending)
            pending.append(batch.slice(a, b - a))
            last = key
    if pending:
        yield _joined(pending)
