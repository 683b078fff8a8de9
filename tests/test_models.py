from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators import models
from ledgerloom.sources.tables import read_wallet


def test_tag_suggestion_beats_majority_on_hold_out(spark, sf001):
    wallet = read_wallet(spark, sf001, deduplicate=True)
    out, accuracy, model = models.tag_suggestion(wallet)
    tagged = wallet.transfers.filter(F.col("tag").isNotNull() & F.col("memo").isNotNull()
                                     & (F.col("transfer_id") % 10 != 0))
    top = tagged.groupBy(F.lower(F.rtrim("tag")).alias("k")).count().orderBy(F.desc("count")).first()["count"]
    baseline = top / tagged.count()
    assert accuracy >= 0.5 and accuracy >= baseline + 0.30
    assert out.filter((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    labels = set(model.stages[0].labelsArray[0])
    assert {r[0] for r in out.select("suggested_tag").distinct().collect()} <= labels
    expected = wallet.transfers.filter(F.col("memo").isNotNull() & (
        (F.col("tag").isNotNull() & (F.col("transfer_id") % 10 == 0)) | F.col("tag").isNull())).count()
    assert out.count() == expected


def test_memo_case_and_blanks_do_not_change_suggestion(spark, sf001):
    wallet = read_wallet(spark, sf001, deduplicate=True)
    out, _, _ = models.tag_suggestion(wallet)
    # The same transfers with memos shouted and padded (made-up variations).
    noisy = wallet.transfers.withColumn("memo", F.concat(F.lit("  "), F.upper("memo"), F.lit("\t ")))
    out2, _, _ = models.tag_suggestion(wallet.replace(transfers=noisy))
    a = {r["transfer_id"]: r["suggested_tag"] for r in out.collect()}
    b = {r["transfer_id"]: r["suggested_tag"] for r in out2.collect()}
    assert a == b


def test_forecast_backtest_beats_zero(spark, sf001):
    wallet = read_wallet(spark, sf001, deduplicate=True)
    f = models.spend_forecast(wallet, month="2024-12-01")
    actual = (wallet.transfers.filter((F.col("created_at") >= F.lit("2024-12-01").cast("timestamp_ntz"))
                                      & (F.col("created_at") < F.lit("2025-01-01").cast("timestamp_ntz")))
              .groupBy(F.col("sender_user_id").alias("user_id")).agg(F.sum("amount").alias("actual")))
    j = f.join(actual, "user_id", "left").withColumn("actual", F.coalesce("actual", F.lit(Decimal(0))))
    err = j.agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("e"),
                F.avg(F.abs(F.col("actual"))).alias("z")).first()
    assert err["e"] < err["z"]
    assert f.count() == wallet.users.count()


def test_unusual_scores_cover_every_transfer(spark, sf001):
    wallet = read_wallet(spark, sf001, deduplicate=True)
    s = models.unusual_transfer_scores(wallet)
    assert s.count() == wallet.transfers.count()
    assert s.filter(F.col("score") < 0).count() == 0
    big = s.filter(F.array_contains("reasons", "amount")).agg(F.min("score")).first()[0]
    assert big is None or big >= 1.0
