"""Removal of byte passages that already occur earlier in the corpus.

A window is a string of ``length`` bytes. Every byte that lies in a window which
also starts earlier (in a document with a smaller id, or further up in the same
document) is removed. Matches are exact and are judged on the whole input.

Two equal windows have the same lowest-hashed seed at the same place, so a
document is cut into runs of windows that share their lowest seed, and only runs
with a seed in common can hold equal windows:

1. Runs meet by seed. Of runs that are equal as strings the earliest stands for
   all, and the others are repeats through and through.
2. Different strings around a seed are joined into texts of about a megabyte,
   each with its Burrows-Wheeler transform. Suffix intervals are extended
   backwards breadth-first, which yields the common-prefix lengths between
   neighbouring suffixes in increasing order; the search stops at ``length``, and
   suffixes with no boundary between them start with the same window.
3. Each document gathers its repeated windows and drops the bytes they cover.

Around a seed with very many different surroundings every window is a run of its
own, with the whole window as its seed: equal ones still meet, and as they are equal
as strings none of their bytes are compared. Defined cases: null texts count as empty;
texts shorter than ``length`` are kept whole; a null id comes before all others;
rows that repeat an id are ordered by a hash of their text, and rows that are
equal throughout share one result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import saved
from ledgerloom.llm.text import StringHasher, chunks, mix

SEED = 32
PLACE_BITS = np.uint64((1 << 24) - 1)
SEGMENT = 1 << 23
CROWD = 4096
TEXT_BYTES = 1 << 20
TIE = 40


def segments(texts: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts as bytes; a huge text comes in overlapping parts, so that no window is lost."""
    for row, data, offsets in chunks(texts):
        if len(data) <= SEGMENT:
            yield row, 0, data, offsets
        else:
            for start in range(0, len(data) - length + 1, SEGMENT):
                part = data[start: start + SEGMENT + length - 1]
                yield row, start, part, np.array([0, len(part)])


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of windows with the same lowest seed: first and last start, seed hash, string hash."""
    hasher = StringHasher(data)
    places = np.arange(len(data) - SEED + 1)
    seeds = hasher(places, places + SEED)
    lowest, span, width = (seeds & ~PLACE_BITS) | places.astype(np.uint64), 1, length - SEED + 1
    while 2 * span <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    windows = len(data) - length + 1
    lowest = np.minimum(lowest[:windows], lowest[width - span:][:windows]) & PLACE_BITS
    whole = np.arange(windows) + length <= np.repeat(offsets[1:], np.diff(offsets))[:windows]
    new = np.ones(windows + 1, bool)
    new[1:-1] = (lowest[1:] != lowest[:-1]) | (whole[1:] != whole[:-1])
    first, last = np.flatnonzero(whole & new[:-1]), np.flatnonzero(whole & new[1:])
    return first, last, seeds[lowest[first].astype(np.intp)], hasher(first, last + length)


def in_groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by ``keys`` (the first weighs most), and where all but the last two change in it."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in keys[:-2]:
        new[1:] |= k[order][1:] != k[order][:-1]
    return order, new


def _table(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(
        v.view(np.int64) if v.dtype == np.uint64 else v) for k, v in columns.items()})


def runs_of_documents(docs: DataFrame, length: int) -> DataFrame:
    """``seed``, ``string``, ``id``, ``at``, ``size`` (in windows) and ``repeat`` of every run.

    Runs that repeat an earlier one of the same few documents are marked here
    and joined to their neighbours; their ``seed`` only spreads them.
    """

    def run(batches):
        for batch in batches:
            ids, ties = (batch.column(c).to_numpy() for c in ("id", "tie"))
            for row, start, data, offsets in segments(batch.column("text"), length):
                if len(data) < length:
                    continue
                first, last, seed, string = window_runs(data, offsets, length)
                if not len(first):
                    continue
                owner = np.searchsorted(offsets, first, "right") - 1
                id_, at = ids[row + owner], (ties[row + owner] << TIE) + start + first - offsets[owner]
                order, new = in_groups(string, id_, at)
                repeat = np.ones(len(first), bool)
                repeat[order[new]] = False
                joined = np.zeros(len(first), bool)
                joined[1:] = repeat[1:] & repeat[:-1] & (id_[1:] == id_[:-1]) & (at[1:] == at[:-1] + (last - first + 1)[:-1])
                head = np.flatnonzero(~joined)
                size = np.add.reduceat(last - first + 1, head)
                seed = np.where(repeat, mix(string + at.astype(np.uint64)), seed)
                yield _table(seed=seed[head], string=string[head], id=id_[head], at=at[head], size=size,
                             repeat=repeat[head])

    return docs.mapInArrow(run, "seed bigint, string bigint, id bigint, at bigint, size bigint, repeat boolean")


def _whole_keys(batches: Iterator[pa.RecordBatch], key: str, enough: int) -> Iterator[pa.Table]:
    """Tables of at least ``enough`` bytes that never part rows with equal ``key`` (sorted input)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut and batch.nbytes + sum(b.nbytes for b in held) >= enough:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        elif len(keys):
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def meet_by_seed(runs: DataFrame) -> DataFrame:
    """``id``, ``at``, ``size``, ``seed``, ``crowd``: repeats have no ``seed``; the others are
    strings to be compared with the ``crowd`` of different strings around the same seed."""

    def run(batches):
        for table in _whole_keys(batches, "seed", 1 << 22):
            c = {n: table.column(n).to_numpy() for n in ("seed", "string", "id", "at", "size", "repeat")}
            same = c["seed"][1:] == c["seed"][:-1]
            met = np.concatenate(([False], same)) | np.concatenate((same, [False]))
            known = c["repeat"]
            c = {n: np.concatenate((v[known], v[met & ~known])) for n, v in c.items()}
            known = int(known.sum())
            order, new = in_groups(*(c[n][known:] for n in ("seed", "string", "id", "at")))
            order += known
            seeds, inverse, crowd = np.unique(c["seed"][order[new]], return_inverse=True, return_counts=True)
            alone = crowd[inverse] == 1
            rest = np.concatenate((np.arange(known), order[~new]))
            open_, crowd = order[new][~alone], crowd[inverse][~alone]
            take = np.concatenate((rest, open_))
            none = np.arange(len(take)) < len(rest)
            yield _table(id=c["id"][take], at=c["at"][take], size=c["size"][take],
                         seed=pa.array(c["seed"][take], mask=none),
                         crowd=pa.array(np.concatenate((np.zeros(len(rest), np.int64), crowd)), mask=none))

    return (runs.repartition("seed").sortWithinPartitions("seed")
            .mapInArrow(run, "id bigint, at bigint, size bigint, seed bigint, crowd bigint"))


def strings_of(open_runs: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """The bytes of the runs to be compared: ``seed``, ``id``, ``at``, ``bytes``.

    Of crowded seeds each window has a row without bytes, whose ``seed`` is the hash of the window.
    """
    wanted = open_runs.groupBy("id").agg(F.collect_list(F.struct("at", "size", "seed", "crowd")).alias("runs"))

    def run(batches):
        for batch in batches:
            out, windows = [], []
            for id_, tie, text, runs in zip(*(batch.column(c).to_pylist() for c in ("id", "tie", "text", "runs"))):
                data, parts, places, held = text.encode(), [], [], 0
                for r in runs:
                    start = r["at"] - (tie << TIE)
                    if not 0 <= start < 1 << TIE:
                        continue
                    part = data[start: start + r["size"] + length - 1]
                    if r["crowd"] <= CROWD:
                        out.append((r["seed"], id_, r["at"], part))
                    else:
                        places.append((held, r["at"], r["size"]))
                        parts.append(part)
                        held += len(part)
                if parts:
                    first, at = (np.concatenate([np.arange(p[i], p[i] + p[2]) for p in places]) for i in (0, 1))
                    hasher = StringHasher(np.frombuffer(b"".join(parts), np.uint8))
                    windows.append((hasher(first, first + length).view(np.int64), np.full(len(at), id_), at))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                    zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["seed", "id", "at", "bytes"])
            if windows:
                seed, id_, at = map(np.concatenate, zip(*windows))
                yield _table(seed=seed, id=id_, at=at, bytes=pa.nulls(len(at), pa.binary()))

    return docs.join(wanted, "id").mapInArrow(run, "seed bigint, id bigint, at bigint, bytes binary")


def sorted_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``data`` ordered by their first ``depth`` bytes or more (prefix doubling)."""
    padded = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i: i + len(data)]
    known = 8
    while True:
        order = np.argsort(key)
        rank = np.empty(len(data), np.uint64)
        rank[order] = np.cumsum(np.concatenate(([1], key[order][1:] != key[order][:-1]))).astype(np.uint64)
        if known >= depth:
            return order
        key = rank << np.uint64(32)
        key[:-known] |= rank[known:]
        known *= 2


def equal_prefixes(data: np.ndarray, length: int) -> np.ndarray:
    """Per suffix the number of its group: suffixes with the same first ``length`` bytes.

    ``bound[p]`` means that the suffixes ranked p - 1 and p differ within the
    bytes read so far. One step of the loop extends all intervals of the last
    level by every byte that precedes them; an interval goes on only if it
    found a new boundary, so each boundary is found once, at its own level.
    """
    n = len(data)
    order = sorted_suffixes(data, length)
    transform = data[order - 1]
    by_byte = np.argsort(transform, kind="stable")
    step = np.empty(n, np.int64)
    step[by_byte] = np.arange(n)
    same = transform[by_byte][1:] == transform[by_byte][:-1]
    before, after = np.full(n, -1), np.full(n, n)
    before[by_byte[1:][same]] = by_byte[:-1][same]
    after[by_byte[:-1][same]] = by_byte[1:][same]
    bound = np.zeros(n + 1, bool)
    bound[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        size = high - low
        at = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        first = np.sort(step[at[before[at] < np.repeat(low, size)]])
        end = np.sort(step[at[after[at] >= np.repeat(high, size)]]) + 1
        new = ~bound[end]
        low, high = first[new], end[new]
        if not len(low):
            break
        bound[high] = True
    group = np.empty(n, np.int64)
    group[order] = np.cumsum(bound[:-1])
    return group


def compare_strings(strings: DataFrame, length: int) -> DataFrame:
    """``id``, ``at``, ``size`` of the windows in ``strings`` that also start earlier."""

    def run(batches):
        for table in _whole_keys(batches, "seed", TEXT_BYTES):
            crowded = table.filter(table.column("bytes").is_null())
            if crowded.num_rows:
                seed, id_, at = (crowded.column(c).to_numpy() for c in ("seed", "id", "at"))
                order, new = in_groups(seed, id_, at)
                late = order[~new]
                yield _table(id=id_[late], at=at[late], size=np.ones(len(late), np.int64))
                table = table.filter(table.column("bytes").is_valid())
            if not table.num_rows:
                continue
            _, data, offsets = next(chunks(table.column("bytes"), 1 << 62))
            row = np.repeat(np.arange(table.num_rows), np.diff(offsets))
            text = np.full(len(data) + table.num_rows, 255, np.uint8)  # never a byte of UTF-8
            text[np.arange(len(data)) + row] = data
            starts = np.flatnonzero(np.arange(len(data)) + length <= offsets[1:][row])
            row = row[starts]
            group = equal_prefixes(text, length)[starts + row]
            id_ = table.column("id").to_numpy()[row]
            at = table.column("at").to_numpy()[row] + starts - offsets[row]
            several = np.bincount(group)[group] > 1
            group, id_, at = group[several], id_[several], at[several]
            order, new = in_groups(group, id_, at)
            late = np.sort(order[~new])
            if len(late):
                id_, at = id_[late], at[late]
                head = np.flatnonzero(np.concatenate(([True], (id_[1:] != id_[:-1]) | (at[1:] != at[:-1] + 1))))
                yield _table(id=id_[head], at=at[head], size=np.diff(np.append(head, len(at))))

    return (strings.repartition("seed").sortWithinPartitions("seed")
            .mapInArrow(run, "id bigint, at bigint, size bigint"))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Drop from ``docs`` (``doc_id``, ``text``) all bytes in windows of ``length`` bytes that start earlier.

    Returns per row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (the remaining bytes, joined). ``length`` is more
    than 32.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    rows = rows.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), "doc_id", "text",
                       F.xxhash64("text").bitwiseAND(F.lit((1 << 22) - 1)).alias("tie"))
    met = saved(meet_by_seed(runs_of_documents(rows, length)), "repeated-windows")
    late = compare_strings(strings_of(met.filter("seed is not null"), rows, length), length)
    spans = (met.filter("seed is null").select("id", "at", "size").unionByName(late)
             .groupBy("id").agg(F.collect_list(F.struct("at", "size")).alias("spans")))

    def run(batches):
        for batch in batches:
            out = []
            for doc_id, tie, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tie", "text", "spans"))):
                data = np.frombuffer(text.encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                for s in spans or ():
                    start = s["at"] - (tie << TIE)
                    if 0 <= start < 1 << TIE:
                        edges[start] += 1
                        edges[start + s["size"] + length - 1] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((doc_id, len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out), (*[pa.int64()] * 4, pa.binary()))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(spans, "id", "left").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
