"""Shuffled shards by a two-pass external shuffle.

The first pass scatters the rows, by seeded hashes, over shards and over buckets
small enough for one task's memory. The second shuffles every bucket in memory
(Fisher-Yates, seeded by the bucket) and writes it. The buckets of a shard, one
after the other, are then a random order of the whole shard.

A row's shard depends only on its ``doc_id`` and the number of shards, and one
more shard takes rows only into itself: each shard bids a hash for the row, and
the highest bid gets it.

Defined cases: a null text counts no bytes; all null ids share a shard; rows that
repeat an id share a shard too. Columns of ``docs`` named like the added ones are
replaced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import saved, unused_name
from ledgerloom.llm.text import sorted_runs

BUCKET_BYTES = 32 << 20
BATCH_ROWS = 1_000


def shuffled(table: pa.Table, seed: list[int], place: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``table`` in random order, numbered in ``place``; beside one copy of them only a batch is held."""
    order = np.arange(table.num_rows)
    np.random.default_rng(seed).shuffle(order)
    for start in range(0, len(order), BATCH_ROWS):
        rows = order[start: start + BATCH_ROWS]
        yield from table.take(pa.array(rows)).append_column(place, pa.array(np.arange(start, start + len(rows)))).combine_chunks().to_batches()


def shard_of(doc_id: str, shards: int, seed: int = 0) -> Column:
    """The shard from 0 to ``shards - 1`` with the highest bid for the row."""
    bids = [F.struct(F.xxhash64(F.lit(seed), doc_id, F.lit(i)).alias("bid"), F.lit(i).alias("shard")) for i in range(shards)]
    return (F.greatest(*bids) if shards > 1 else bids[0])["shard"]


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Write ``docs`` in ``shards`` shuffled shards; return the written table.

    Adds ``shard``, ``bucket`` and ``slot``, the row's place in its shard,
    gapless from 0.
    """
    docs = docs.drop("shard", "bucket", "slot")
    place, start = unused_name(docs, "place"), unused_name(docs, "start")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(size / shards / BUCKET_BYTES))
    scattered = docs.withColumns({
        "shard": shard_of("doc_id", shards, seed),
        "bucket": F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "text"), F.lit(buckets)).cast("int")})

    def run(batches):
        for table in sorted_runs(batches, "shard", "bucket"):
            table = table.combine_chunks()
            yield from shuffled(table, [seed, table.column("shard")[0].as_py(), table.column("bucket")[0].as_py()], place)
            del table  # before the next bucket is gathered

    columns = ", ".join(f"`{c}` {t}" for c, t in scattered.dtypes)
    written = saved(scattered.repartition("shard", "bucket").sortWithinPartitions("shard", "bucket", "doc_id", "text")
                    .mapInArrow(run, f"{columns}, `{place}` bigint"), "shards")
    starts = (written.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
              .select("shard", "bucket", (F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")).alias(start)))
    return (written.join(F.broadcast(starts) if shards * buckets <= 100_000 else starts, ["shard", "bucket"])
            .withColumn("slot", F.col(start) + F.col(place)).drop(start, place))
