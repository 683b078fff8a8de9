"""Find passages of benchmark items in training documents, also edited ones.

The benchmark is the query set. It is taken in blocks of bounded size, each of
which meets all documents:

1. Pairs of neighbouring words are counted in all documents. A copy that reaches the
   limit, however it is edited, keeps so many of its item's pairs that it holds at least one
   of the ``words - limit + 1`` rarest. These are the item's seeds: each marks a place
   where the item may stand, and common pairs are hardly ever looked at.
2. The passages around these places are aligned with the item, word by word
   (Smith-Waterman: 1 for an equal word, -1 for a changed, added or missing one).
   Passages that hold too few of the item's words to reach the limit are skipped.
3. The best score, divided by the item's words, tells a leak from chance.

Defined cases: null or empty texts hold nothing; an item of a single word
cannot be told from ordinary text and is never found; equal items are
found separately; rows that repeat an id are judged on their own.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import chunks, hashed_words, shingles

WORDS = 2
BLOCK_BYTES = 4 << 20
LEAK = "doc_id bigint, text_hash bigint, item_id bigint, score double, first_word bigint, last_word bigint"


def word_runs(texts: pa.Array):
    """Per text its row, its words and the hashes of its pairs of words."""
    for row, data, offsets in chunks(texts):
        words, first = hashed_words(data, offsets)
        runs = shingles(words, WORDS) if len(words) >= WORDS else np.zeros(0, np.uint64)
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            yield row + i, words[a:b], runs[a: max(a, b - WORDS + 1)]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score, and how many words of ``passage`` precede its end."""
    step = np.arange(len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        here = np.maximum(above - 1, 0)
        here[1:] = np.maximum(here[1:], above[:-1] + np.where(passage == word, 1, -1))
        above = np.maximum.accumulate(here + step) - step
        if above.max() > best:
            best, end = int(above.max()), int(above.argmax())
    return best, end


def passages(places: list[int], size: int, n_words: int, slack: int) -> list[tuple[int, int]]:
    """Stretches of a document around the places where an item may begin, give or take ``slack`` words."""
    out = []
    for start in sorted(places):
        a, b = max(0, start - slack), min(n_words, start + size + slack)
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], b)
        else:
            out.append((a, b))
    return out


def _pair_counts(rows: DataFrame, pairs: np.ndarray) -> dict[int, int]:
    """How often each of the sorted ``pairs`` (hashes) stands in the texts of ``rows``."""

    def count(batches):
        total = np.zeros(len(pairs), np.int64)
        for batch in batches:
            for _, _, runs in word_runs(batch.column("text")):
                at = np.searchsorted(pairs, runs)
                total += np.bincount(at[pairs[np.minimum(at, len(pairs) - 1)] == runs], minlength=len(pairs))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "n"])

    counts = dict.fromkeys(pairs.tolist(), 0)
    if len(pairs):
        sums = rows.select("text").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n"))
        counts |= {int(pairs[pair]): n for pair, n in sums.collect()}
    return counts


def _leaks_of_block(docs: DataFrame, items: list[tuple[int, str]], min_score: float) -> DataFrame:
    ids, item_words, item_runs = [i for i, _ in items], [], []
    for _, words, runs in word_runs(pa.array([text for _, text in items], pa.string())):
        item_words.append(words)
        item_runs.append(runs)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    common = _pair_counts(rows, np.unique(np.concatenate([np.zeros(0, np.uint64), *item_runs])))
    seeds = []
    for words, runs in zip(item_words, item_runs):
        needed = len(words) - math.ceil(min_score * len(words) - 1e-9) + 1
        seeds.append(np.argsort([common[r] for r in runs.tolist()], kind="stable")[:needed].astype(np.int64))
    known = np.concatenate([np.zeros(0, np.uint64), *[r[s] for r, s in zip(item_runs, seeds)]])
    order = np.argsort(known, kind="stable")
    known, owner = known[order], np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])[order]
    place = np.concatenate([np.zeros(0, np.int64), *seeds])[order]

    def possible_starts(runs: np.ndarray) -> dict[int, list[int]]:
        """Per item the places in a document where it would begin, judged by each shared run."""
        starts = defaultdict(list)
        if len(known):
            shared = np.flatnonzero(known[np.minimum(np.searchsorted(known, runs), len(known) - 1)] == runs)
            low, high = (np.searchsorted(known, runs[shared], side) for side in ("left", "right"))
            for at, a, b in zip(shared.tolist(), low.tolist(), high.tolist()):
                for i, before in zip(owner[a:b].tolist(), place[a:b].tolist()):
                    starts[i].append(at - before)
        return starts

    def score(batches):
        for batch in batches:
            out = []
            for row, words, runs in word_runs(batch.column("text")):
                for i, places in possible_starts(runs).items():
                    item, best = item_words[i], (0, 0, 0)
                    # A leak has at most this many added words.
                    slack = max(0, int((1 - min_score) * len(item))) + 1
                    for a, b in passages(places, len(item), len(words), slack):
                        most = np.isin(item, words[a:b]).sum()
                        if most <= best[0] or most < min_score * len(item):
                            continue
                        points, end = align(item, words[a:b])
                        if points > best[0]:
                            best = points, a, a + end
                    points, a, end = best
                    if points and points >= min_score * len(item):
                        _, back = align(item[::-1], words[a:end][::-1])
                        out.append((batch["doc_id"][row].as_py(), batch["text_hash"][row].as_py(), ids[i],
                                    points / len(item), end - back, end - 1))
            if out:
                yield pa.RecordBatch.from_pydict(dict(zip(
                    [c.split()[0] for c in LEAK.split(", ")],
                    [pa.array(c, pa.float64() if i == 3 else pa.int64()) for i, c in enumerate(zip(*out))])))

    return rows.mapInArrow(score, LEAK)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.6) -> DataFrame:
    """One row per document of ``docs`` and item of ``benchmark`` (``item_id``, ``text``) that it holds.

    ``doc_id``, ``text_hash`` (tells apart rows that repeat an id), ``item_id``,
    ``score`` (1 for a word-for-word copy), ``first_word``, ``last_word``.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = None
    for block in range(blocks):
        items = [(r["item_id"], r["text"]) for r in benchmark.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()]
        leaks = _leaks_of_block(docs, items, min_score)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def without_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """``docs`` without the documents named in ``leaks``."""
    named = leaks.select(F.coalesce("doc_id", F.lit(0)).alias("_id"), F.col("text_hash").alias("_text")).distinct()
    return docs.join(named, (F.coalesce(docs["doc_id"], F.lit(0)) == named["_id"]) & (F.xxhash64(docs["text"]) == named["_text"]),
                     "left_anti")
