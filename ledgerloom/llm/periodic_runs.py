"""Runs of repeating words, caught while a text is read word by word.

A run is a stretch of words that repeats with some period, at least twice and
over at least ``min_words`` words, and cannot be extended. Every run begins with a
square: the same words twice in a row.

Squares are caught by dyadic blocks. Once a block of ``2^k`` words is complete, it
is compared with the words that follow it at the distances that belong to its size
(about two to four times its length). Any square with such a distance as its
period holds a complete block in its first half, so none is missed. A block that
is found again starts a comparison of both places, which is extended to the left
at once and to the right as words are appended, until the first difference. What
it covers then is a run, if it is long enough. Comparisons with multiples of a
period cover the same words; the smallest period names the run.

Words arrive as 64-bit hashes in stretches of any size; the runs do not depend on
how they are cut. Short texts are read in one go, with a mark between them that
equals no word.

Defined cases: null and empty texts have no words and no runs; rows that repeat an
id are rows like others; white space is the space and the characters 9 to 13; words
compare with their case.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import BASE, INVERSE_BASE, WHITE_SPACE, StringHasher, chunks, mix, word_bounds

STRETCH = 1 << 17
COMPARED_AT_ONCE = 1 << 21
FOUND = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary"


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two stretches of equal length have in common at their beginning."""
    size, at = 16, 0
    while at < len(a):
        differ = a[at: at + size] != b[at: at + size]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, size * 4
    return len(a)


class RunCatcher:
    """Finds the runs of a growing sequence of words."""

    def __init__(self, min_words: int = 12):
        self.min_words = min_words
        self.words = np.zeros(0, np.uint64)
        # Comparisons by period and first word: those that still hold at the last word, and the runs that ended.
        self.open: set[tuple[int, int]] = set()
        self.ended: set[tuple[int, int, int]] = set()
        self.blocks = self._distances(min_words)

    @staticmethod
    @cache
    def _distances(min_words: int) -> list[tuple[int, int, int]]:
        """Block sizes with the smallest and largest period that they are compared at."""
        sizes: dict[int, list[int]] = {}
        # A run with period p repeats at least this many words, which hold a complete block.
        for p in range(1, 4 * min_words + 8):
            size = 1 << ((max(min_words - p, p) + 1) // 2).bit_length() - 1
            sizes.setdefault(size, []).append(p)
        found = sorted((size, min(p), max(p)) for size, p in sizes.items())[:-1]
        while found[-1][0] < 1 << 40:
            size, _, last = found[-1]
            found.append((2 * size, last + 1, 2 * last + 2))
        return found

    def append(self, words: np.ndarray) -> None:
        """Read on: extend the open comparisons and catch the squares that the new words complete."""
        old = len(self.words)
        self.words = np.concatenate((self.words, words))
        carried, self.open = self.open, set()
        for period, start in carried:
            self._extend(period, start, old)
        n = len(self.words)
        powers = np.full(n + 1, BASE, np.uint64)
        powers[0] = 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(mix(self.words + np.uint64(1)) * np.cumprod(powers)[:-1], out=sums[1:])
        powers[1:] = INVERSE_BASE
        inverse = np.cumprod(powers)
        for size, nearest, farthest in self.blocks:
            if nearest + size > n:
                break
            first = max(0, old - farthest - size + 1) // size * size
            hashes = (sums[first + size:] - sums[first: n - size + 1]) * inverse[first: n - size + 1]
            self._compare(hashes, first, old, size, nearest, farthest)

    def _compare(self, hashes: np.ndarray, first: int, old: int, size: int, nearest: int, farthest: int) -> None:
        """Look for the blocks from word ``first`` on among the stretches ``nearest`` to ``farthest`` words later."""
        own = np.arange(0, len(hashes) - nearest, size)
        starts, ends, periods = self._cover()
        # A block deep inside a run with a small period would only find that run again.
        reach = np.searchsorted(starts, own + first, "right")
        own = own[~((ends[reach] >= own + first + farthest + size) & (periods[reach] <= size))]
        ahead = sliding_window_view(np.append(hashes[nearest:], np.zeros(farthest - nearest, np.uint64)), farthest - nearest + 1)
        rows = max(1, COMPARED_AT_ONCE // (farthest - nearest + 1))
        for at in range(0, len(own), rows):
            part = own[at: at + rows]
            row, step = np.nonzero(ahead[part] == hashes[part, None])
            block, period = part[row], step + nearest
            now = (block + period < len(hashes)) & (block + period + first + size > old)
            block, period = block[now] + first, period[now]
            # Of neighbouring blocks with the same period, the first finds all that the others would.
            order = np.lexsort((block, period))
            block, period = block[order], period[order]
            again = np.append(False, (period[1:] == period[:-1]) & (block[1:] == block[:-1] + size))[: len(block)]
            starts, ends, periods = self._cover()
            reach = np.searchsorted(starts, block, "right")
            known = (ends[reach] >= block + period + size) & (period % periods[reach] == 0)
            for b, p in zip(block[~(again | known)].tolist(), period[~(again | known)].tolist()):
                left = equal_words(self.words[:b][::-1], self.words[p: b + p][::-1])
                self._extend(p, b - left, b + p + size)

    def _smallest(self) -> dict[tuple[int, int], int]:
        """The smallest period of every stretch that repeats, by its first word and its end."""
        smallest: dict[tuple[int, int], int] = {}
        for start, end, period in [*self.ended, *((s, len(self.words), p) for p, s in self.open)]:
            smallest[start, end] = min(period, smallest.get((start, end), period))
        return smallest

    def _cover(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of the known runs in order and, before and after each, the farthest end so far with its period."""
        known = sorted((s, e, p) for (s, e), p in self._smallest().items())
        starts, ends, periods = (np.array(c, np.int64) for c in zip(*known)) if known else (np.zeros(0, np.int64),) * 3
        ends, periods = np.append(-1, ends), np.append(1, periods)
        farthest = np.maximum.accumulate(ends)
        owner = np.maximum.accumulate(np.where(ends == farthest, np.arange(len(ends)), 0))
        return starts, farthest, periods[owner]

    def _extend(self, period: int, start: int, end: int) -> None:
        """Compare on from word ``end``; the words from ``start`` to there repeat with ``period``."""
        end += equal_words(self.words[end:], self.words[end - period: len(self.words) - period])
        if end == len(self.words):
            self.open.add((period, start))
        elif end - start >= max(self.min_words, 2 * period):
            self.ended.add((start, end, period))

    def runs(self) -> np.ndarray:
        """Start, end and smallest period of every run so far, by start and period."""
        found = [(s, p, e) for (s, e), p in self._smallest().items() if e - s >= max(self.min_words, 2 * p)]
        return np.array([(s, e, p) for s, p, e in sorted(found)], np.int64).reshape(-1, 3)


def runs_of_texts(words: np.ndarray, first: np.ndarray, min_words: int) -> np.ndarray:
    """Runs of a batch of texts, whose words begin at the offsets ``first``; counted without the marks between texts."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # Text i is followed by its mark, so its words move on by i places.
    marked = mix(np.arange(len(words) + len(first) - 1, dtype=np.uint64) + np.uint64(1 << 63))
    marked[np.arange(len(words)) + text] = words
    catcher = RunCatcher(min_words)
    for at in range(0, len(marked), STRETCH):
        catcher.append(marked[at: at + STRETCH])
    runs = catcher.runs()
    runs[:, :2] -= np.searchsorted(first[1:] + np.arange(1, len(first)), runs[:, :1], "right")
    return runs


def find_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """The runs of repeating words in every text of ``docs`` (``doc_id``, ``text``), and the text without the repeats.

    ``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words, by
    start) and ``collapsed``: the words joined by single spaces, of each run only
    the first period and what no other run repeats.
    """

    def run(batches):
        for batch in batches:
            for row, data, offsets in chunks(batch.column("text")):
                starts, ends = word_bounds(data, offsets)
                first = np.searchsorted(starts, offsets)
                runs = runs_of_texts(StringHasher(data)(starts, ends), first, min_words)
                change = np.zeros(len(starts) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 1], -1)
                kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                # Kept bytes: the words and, unless a text ends there, the one white-space byte after each.
                cuts = np.searchsorted(kept, first)
                follows = np.ones(len(kept), np.int64)
                follows[cuts[1:][cuts[1:] > cuts[:-1]] - 1] = 0
                inside = np.zeros(len(data) + 2, np.int64)
                inside[starts[kept]] = 1
                np.add.at(inside, ends[kept] + follows, -1)
                inside = np.cumsum(inside[: len(data)]) > 0
                bytes_before = np.append(0, np.cumsum(inside))[offsets]
                text = np.where(WHITE_SPACE[data], np.uint8(32), data)[inside]
                n, owner = len(offsets) - 1, np.searchsorted(runs[:, 0], first)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, n), pa.array(np.diff(first)),
                    pa.ListArray.from_arrays(pa.array(owner, pa.int32()), pa.StructArray.from_arrays(
                        [pa.array(runs[:, 0] - np.repeat(first[:-1], np.diff(owner))), pa.array(runs[:, 1] - runs[:, 0]),
                         pa.array(runs[:, 2])], ["start", "length", "period"])),
                    pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(bytes_before.astype(np.int32)), pa.py_buffer(text)]),
                ], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, FOUND)
