"""Building blocks shared by the ledger operators.

* ``legs`` turns each transfer into one row per party, so that "sent or
  received" questions become equi-joins and group-bys on one ``user_id``
  instead of OR-joins, which Spark can only plan as nested loops.
* ``top_n_per_key`` keeps the first n rows per key; Spark plans it with a
  partial ``WindowGroupLimit`` before the shuffle, so a very busy key sends at
  most n rows per input partition.
* ``number_rows`` numbers rows densely in a global order without a single-task
  window: they are sorted across the cluster, numbered inside each partition,
  and shifted by the rows before it (one small count per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from ledgerloom.session import checkpointed

# ``running_sum_within`` runs a small pandas step in the Python workers; ship
# this module by value so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SENT = "Sent"
RECEIVED = "Received"


def legs(transfers: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per party of each transfer.

    Columns: transfer_id, user_id, counterparty_user_id, direction ('Sent' or
    'Received'), amount (always positive), delta (negative for the sender),
    created_at, plus ``extra`` transfer columns. One scan, no union.
    """
    keep = ["transfer_id", "amount", "created_at", *extra]
    sent = F.struct(F.col("sender_user_id").alias("user_id"),
                    F.col("recipient_user_id").alias("counterparty_user_id"),
                    F.lit(SENT).alias("direction"),
                    (-F.col("amount")).alias("delta"))
    received = F.struct(F.col("recipient_user_id").alias("user_id"),
                        F.col("sender_user_id").alias("counterparty_user_id"),
                        F.lit(RECEIVED).alias("direction"),
                        F.col("amount").alias("delta"))
    return (transfers.select(*keep, F.inline(F.array(sent, received)))
            .withColumn("delta", F.col("delta").cast("decimal(18,2)")))


def top_n_per_key(df: DataFrame, key: Sequence[str] | str, order: Sequence[Column],
                  n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n per key in ``order``; ranks are dense 1-based ints."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def rank_per_key(df: DataFrame, key: Sequence[str] | str, order: Sequence[Column],
                 rank_col: str = "rank") -> DataFrame:
    """1-based position of each row within its key in ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def number_rows(df: DataFrame, order: str | Sequence[str], start: int, out_col: str) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ascending ``order``.

    ``order`` (one column or several) must be unique. The work is one
    distributed sort, see ``global_positions``.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    placed = global_positions(df, [F.col(c) for c in order_cols], out_col)
    return placed.withColumn(out_col, F.col(out_col) + F.lit(start).cast("bigint"))


def max_id(df: DataFrame, col: str) -> int:
    """Largest value of an id column, 0 for an empty table."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def users_with_zero(users: DataFrame, stats: DataFrame, money_cols: Sequence[str],
                    count_cols: Sequence[str] = ()) -> DataFrame:
    """Left-join per-user stats onto every user, filling missing money with 0.00."""
    joined = users.select("user_id").join(stats, "user_id", "left")
    for c in money_cols:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,2)"))
    for c in count_cols:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return joined


def global_positions(df: DataFrame, order: Sequence[Column], out_col: str,
                     partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total ``order`` over the whole table.

    The table is range-partitioned on ``order`` (Spark samples the bounds, so
    one heavy key value is spread like any other) and sorted inside each
    partition; the position is the row's place in its partition plus the
    number of rows in earlier partitions. The result is checkpointed, so both
    passes see the same sort, and the per-partition counts are one small
    number per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .transform(checkpointed))
    part = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = {r["p"]: r["c"] for r in sorted_df.groupBy(part.alias("p"))
              .agg(F.count(F.lit(1)).alias("c")).collect()}
    offsets, running = [], 0
    for p in range(max(counts) + 1 if counts else 1):
        offsets.append(running)
        running += counts.get(p, 0)
    offset_arr = F.array(*[F.lit(o).cast("bigint") for o in offsets])
    return (sorted_df.withColumn(out_col, F.element_at(offset_arr, part.cast("int") + 1) + local + 1)
            .drop("_mid"))


def rank_within(df: DataFrame, key: str, order: Sequence[Column], rank_col: str = "rank",
                extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """1-based rank of each row within ``key`` in ``order``, safe for very large keys.

    A window partitioned by ``key`` would put every row of the busiest key in one
    task. Instead every row gets its position in one distributed sort on
    (key, order) (see ``global_positions``); its rank is that position minus the
    key's first position plus one. The first position comes from a per-key
    aggregate that combines on the map side; ``extra_aggs`` are computed in the
    same aggregate and joined to every row (for example a per-key count).
    """
    placed = global_positions(df, [F.col(key), *order], "_gpos")
    starts = placed.groupBy(key).agg(F.min("_gpos").alias("_start"), *extra_aggs)
    return (placed.join(starts.withColumnRenamed(key, "_key"), F.col(key).eqNullSafe(F.col("_key")))
            .withColumn(rank_col, (F.col("_gpos") - F.col("_start") + 1).cast("int"))
            .drop("_gpos", "_start", "_key"))


def _partition_cumsum(value: str, out: str):
    def run(batches):
        total = 0
        for pdf in batches:
            c = pdf[value].to_numpy(dtype="int64").cumsum() + total
            if len(c):
                total = int(c[-1])
            pdf[out] = c
            yield pdf
    return run


def running_sum_within(df: DataFrame, key: str, order: Sequence[Column], value: str, out_col: str) -> DataFrame:
    """Sum of the whole-number ``value`` over the rows of the same ``key`` before
    each row in ``order`` (0 for a key's first row), safe for very large keys.

    The table is sorted once across the cluster (``global_positions``); each
    partition computes its running sums in one vectorised pass, partitions are
    shifted by the totals of the partitions before them (one number each), and
    every key subtracts the running total where it starts.
    """
    placed = global_positions(df, [F.col(key), *order], "_gpos")
    schema = T.StructType(placed.schema.fields + [T.StructField("_cum", T.LongType())])
    local = (placed.mapInPandas(_partition_cumsum(value, "_cum"), schema)
             .withColumn("_part", F.spark_partition_id())
             .transform(checkpointed))
    totals = {r["_part"]: r["t"] for r in local.groupBy("_part").agg(F.max_by("_cum", "_gpos").alias("t")).collect()}
    offsets, running = [], 0
    for p in range(max(totals) + 1 if totals else 1):
        offsets.append(running)
        running += totals.get(p, 0) or 0
    offset_arr = F.array(*[F.lit(o).cast("bigint") for o in offsets])
    glob = local.withColumn("_g", F.col("_cum") + F.element_at(offset_arr, F.col("_part") + 1))
    base = glob.groupBy(key).agg(F.min_by(F.col("_g") - F.col(value), "_gpos").alias("_base"))
    return (glob.join(base, key)
            .withColumn(out_col, F.col("_g") - F.col(value) - F.col("_base"))
            .drop("_gpos", "_cum", "_part", "_g", "_base"))
