"""Nearest neighbours by cosine with multiprobe p-stable hashing.

On unit vectors the largest cosine is the smallest distance, so vectors are
scaled to length 1 and hashed by rounding a few Gaussian projections; close
vectors tend to share a bucket. A query visits, in every table, its own bucket
and then the buckets next to it in order of their chance of success: how near the
query lies to the borders it would have to cross. What the tables find is merged
and ranked by exact cosine.

Equal vectors are one class in the index and in the queries: of a class only its
``k + 1`` smallest ids can be among a query's nearest. Classes with equal cosines, such
as multiples of one vector, are ordered by their smallest ids. Large buckets are cut into
blocks of rows and of queries. A query that finds fewer than ``k`` vectors is
compared with all of them.

Defined cases: vectors that are null, zero, of another length than most, or that
hold null or non-finite numbers take no part; rows that are equal throughout
count once; a row never finds rows with its own id.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import saved
from ledgerloom.llm.text import BASE, mix, sorted_runs
from ledgerloom.operators.common import top_n_per_key

# Cosines that agree to so many digits tie, such as those of multiples of a vector.
DIGITS = 12
TABLES, PROJECTIONS, WIDTH, PROBES = 4, 8, 3.0, 64
ROW_BLOCK, QUERY_BLOCK = 8192, 1024
# Queries that are compared with all vectors meet them in so many parts.
PARTS = 64


def probing_order(below: np.ndarray, probes: int) -> list[np.ndarray]:
    """Steps of -1, 0 or 1 per projection, the likeliest first.

    ``below`` holds the distances to the lower borders, in widths. A set of
    crossed borders costs the sum of their squared distances.
    """
    n = len(below)
    cost = np.concatenate((below, 1 - below)) ** 2
    order = np.argsort(cost, kind="stable")
    cost, axis, sign = cost[order], order % n, np.where(order < n, -1, 1)
    steps, heap = [np.zeros(n, np.int64)], [(cost[0], (0,))]
    while heap and len(steps) < probes:
        total, crossed = heapq.heappop(heap)
        last = crossed[-1]
        if len(set(axis[list(crossed)])) == len(crossed):
            step = np.zeros(n, np.int64)
            step[axis[list(crossed)]] = sign[list(crossed)]
            steps.append(step)
        if last + 1 < 2 * n:
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], (*crossed[:-1], last + 1)))
            heapq.heappush(heap, (total + cost[last + 1], (*crossed, last + 1)))
    return steps


def bucket_keys(buckets: np.ndarray, table: int) -> np.ndarray:
    key = np.full(len(buckets), table + 1, np.uint64)
    for column in buckets.T:
        key = mix(key * np.uint64(BASE) + column.astype(np.int64).view(np.uint64))
    return key.view(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def in_buckets(classes: DataFrame, size: int, probes: int, seed: int) -> DataFrame:
    """``classes`` (``class``, ``lowest`` id, ``vector``) once per bucket: its own, or those it visits if ``probes`` > 1."""

    def run(batches):
        rng = np.random.default_rng(seed)
        tables = [(rng.normal(size=(size, PROJECTIONS)), rng.random(PROJECTIONS)) for _ in range(TABLES)]
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"))
            vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            for number, (directions, shift) in enumerate(tables):
                place = vectors @ directions / WIDTH + shift
                own, rows = np.floor(place).astype(np.int64), np.arange(len(place))
                if probes > 1:
                    visited = [b + np.array(probing_order(f, probes)) for b, f in zip(own, place - own)]
                    rows, own = np.repeat(rows, [len(v) for v in visited]), np.concatenate(visited)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket_keys(own, number)), *batch.take(pa.array(rows)).columns],
                    ["bucket", "class", "lowest", "vector"])

    return classes.select("class", "lowest", "vector").mapInArrow(
        run, "bucket bigint, class bigint, lowest bigint, vector array<double>")


def compared(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query``, ``class``, ``lowest``, ``score``: the ``k`` classes nearest to each query in each block of a bucket."""

    def run(batches):
        for table in sorted_runs(batches, "task"):
            asks = table.column("asks").to_numpy()
            classes, lowest, vectors = *(table.column(c).to_numpy() for c in ("class", "lowest")), _matrix(table.column("vector"))
            own, found = np.flatnonzero(~asks), []
            if not len(own) or len(own) == len(asks):
                continue
            own = own[np.lexsort((classes[own], lowest[own]))]
            length = np.linalg.norm(vectors, axis=1)
            units = vectors[own] / length[own, None]
            for q in np.flatnonzero(asks):
                near = units @ vectors[q]
                least = np.partition(near, -k)[-k] if len(near) > k else -np.inf
                best = own[near >= least - 10 ** (1 - DIGITS) * length[q]]
                score = (vectors[best] * vectors[q]).sum(axis=1) / (length[best] * length[q])
                first = np.argsort(-np.round(score, DIGITS), kind="stable")[:k]
                found.append((np.full(len(first), classes[q]), classes[best[first]], lowest[best[first]], score[first]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query", "class", "lowest", "score"])

    def blocks(side: DataFrame, name: str, most: int) -> DataFrame:
        return side.groupBy("bucket").agg(F.ceil(F.count("*") / most).cast("int").alias(name))

    # Merge joins: Spark cannot foresee how many buckets a query visits, and would send all visits through the driver.
    cut = blocks(rows, "row_blocks", ROW_BLOCK).join(blocks(queries, "query_blocks", QUERY_BLOCK).hint("merge"), "bucket").hint("merge")

    def placed(side: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        here, there = F.pmod(F.xxhash64("class"), own).cast("int"), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        pair = ("there", "here") if asks else ("here", "there")
        return (side.join(cut, "bucket").withColumn("here", here).withColumn("there", there)
                .select(F.xxhash64("bucket", *pair).alias("task"), F.lit(asks).alias("asks"), "class", "lowest", "vector"))

    both = placed(rows, "row_blocks", "query_blocks", False).unionByName(placed(queries, "query_blocks", "row_blocks", True))
    return (both.repartition("task").sortWithinPartitions("task")
            .mapInArrow(run, "query bigint, class bigint, lowest bigint, score double"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, probes: int = PROBES, seed: int = 0) -> DataFrame:
    """The ``k`` nearest found of ``vectors`` (``vec_id``, ``embedding``) for each row that ``is_query`` marks.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the cosine).
    """
    sound = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
            .filter(sound & F.exists("vector", lambda x: x != 0)))
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 1
    rows = saved(rows.filter(F.size("vector") == size).withColumn("class", F.xxhash64("vector")), "vectors")

    members = top_n_per_key(rows.select("class", "vec_id").distinct(), "class", [F.col("vec_id")], k + 1)
    # Null ids come first, as among the members.
    one = F.first("vector").alias("vector"), F.min(F.coalesce(F.col("vec_id").cast("bigint"), F.lit(-(1 << 63)))).alias("lowest")
    index, asked = rows.groupBy("class").agg(*one), rows.filter("asks").groupBy("class").agg(*one)
    found = saved(compared(in_buckets(index, size, 1, seed), in_buckets(asked, size, probes, seed), k + 1)
                  .groupBy("query", "class", "lowest").agg(F.max("score").alias("score")), "found-vectors")
    short = asked.join(found.groupBy("query").count().filter(F.col("count") > k), F.col("class") == F.col("query"), "left_anti")
    own, every = F.pmod("class", F.lit(PARTS)), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(PARTS - 1).cast("bigint")))
    everywhere = [side.select(part.alias("bucket"), "class", "lowest", "vector")
                  for side, part in ((index, own), (short, every))]
    found = found.unionByName(compared(*everywhere, k + 1)).groupBy("query", "class", "lowest").agg(F.max("score").alias("score"))
    nearest = F.round("score", DIGITS).desc()
    best = top_n_per_key(found, "query", [nearest, F.col("lowest"), F.col("class")], k + 1, "class_rank")
    pairs = (rows.filter("asks").select(F.col("vec_id").alias("query_id"), F.col("class").alias("query")).distinct()
             .join(best, "query").join(members.select("class", "vec_id"), "class")
             .filter(~F.col("vec_id").eqNullSafe(F.col("query_id"))))
    return (top_n_per_key(pairs, ["query_id", "query"], [nearest, F.col("vec_id")], k)
            .select("query_id", "rank", "vec_id", "score"))
