"""The shared helpers agree with plain windows, also when one key holds a third of the rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators.common import number_rows, rank_within, running_sum_within


def _skewed(spark, n=3000):
    rows = [(0 if i % 3 == 0 else i % 97, i, (i * 37) % 1000 - 300) for i in range(n)]
    return spark.createDataFrame(rows, "k bigint, t bigint, v bigint")


def test_rank_within_matches_row_number(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        df = _skewed(spark)
        got = {(r["k"], r["t"]): r["rank"] for r in rank_within(df, "k", [F.col("t").desc()]).collect()}
        w = Window.partitionBy("k").orderBy(F.col("t").desc())
        want = {(r["k"], r["t"]): r["r"] for r in df.withColumn("r", F.row_number().over(w)).collect()}
        assert got == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_running_sum_within_matches_window(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        df = _skewed(spark)
        got = {(r["k"], r["t"]): r["s"] for r in running_sum_within(df, "k", [F.col("t")], "v", "s").collect()}
        w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
        want = {(r["k"], r["t"]): r["s"] for r in
                df.withColumn("s", F.coalesce(F.sum("v").over(w), F.lit(0))).collect()}
        assert got == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_number_rows_is_dense_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("seq"))
    out = number_rows(df, "seq", 100, "n").orderBy("seq").collect()
    assert [r["n"] for r in out] == list(range(101, 5101))


def test_append_rows_fills_defaults_and_numbers_in_order(spark):
    import datetime as dt
    from decimal import Decimal
    from ledgerloom import schemas
    from ledgerloom.sources.tables import append_rows
    existing = spark.createDataFrame([(7, 1, 2, Decimal("5.00"), None, "pending", dt.datetime(2024, 1, 1), None)],
                                     schemas.REQUESTS)
    new = spark.createDataFrame([(30, 2, 1, Decimal("3.00")), (10, 3, 1, Decimal("4.00"))],
                                "seq bigint, requester_user_id bigint, payer_user_id bigint, amount decimal(18,2)")
    out = {r["request_id"]: r for r in append_rows(existing, new.withColumn(
        "created_at", F.lit("2024-02-01 00:00:00").cast("timestamp_ntz")), "requests", "seq").collect()}
    assert set(out) == {7, 8, 9}
    assert out[8]["requester_user_id"] == 3 and out[9]["requester_user_id"] == 2
    assert out[8]["status"] == "pending" and out[8]["memo"] is None
