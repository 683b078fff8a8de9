"""Learned and statistical views: tag suggestions, spend forecasts, unusual transfers.

* ``tag_suggestion`` trains a Spark ML pipeline (tokenizer, count vectoriser,
  multinomial Naive Bayes) on tagged transfers' memos, evaluated on a fixed
  hold-out (transfer_id % 10 == 0) never used in training. Memos are trimmed
  and lower-cased first, so case and surrounding blanks cannot change a
  suggestion.
* ``spend_forecast`` projects next month's outgoing spending per user from
  the median of their monthly totals, lists the recurring payments scheduled
  in that month and compares the forecast with the overall budget.
* ``unusual_transfer_scores`` scores each transfer against its sender's own
  habits: a robust z-score of the log amount (median and median absolute
  deviation), whether the counterparty is new or rare for the sender, and how
  rare the hour of day is for the sender.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import sum_money
from ledgerloom.functions.text import tag_key
from ledgerloom.functions.timeutil import date_lit, ts_lit
from ledgerloom.operators import recurring as recurring_views
from ledgerloom.sources.tables import Wallet
from ledgerloom.session import checkpointed

HOLD_OUT_MODULUS = 10


def _memo_text(col: str = "memo"):
    return F.lower(F.trim(F.regexp_replace(F.col(col), r"[\s\p{Z}]+", " ")))


def tag_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label_tag", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="memo_text", outputCol="tokens", pattern=r"\s+", toLowercase=True),
        CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=(1 << 31) - 1),
        NaiveBayes(smoothing=1.0, modelType="multinomial"),
    ])


def tag_suggestion(wallet: Wallet, model_dir: str | None = None) -> tuple[DataFrame, float, PipelineModel]:
    """Suggested tag and confidence for hold-out rows and untagged transfers with a memo.

    Returns ``(suggestions, hold_out_accuracy, model)``; the model is saved to
    ``model_dir`` when given.
    """
    t = (wallet.transfers.filter(F.col("memo").isNotNull())
         .select("transfer_id", "tag", tag_key("tag").alias("label_tag"), _memo_text().alias("memo_text")))
    held = (F.col("transfer_id") % HOLD_OUT_MODULUS) == 0
    train = t.filter(F.col("tag").isNotNull() & ~held)
    model = tag_pipeline().fit(train)
    if model_dir:
        model.write().overwrite().save(model_dir)
    labels = model.stages[0].labelsArray[0]
    to_tag = IndexToString(inputCol="prediction", outputCol="suggested_tag", labels=list(labels))
    targets = t.filter((F.col("tag").isNotNull() & held) | F.col("tag").isNull())
    scored = to_tag.transform(model.stages[3].transform(model.stages[2].transform(model.stages[1].transform(targets))))
    out = scored.select("transfer_id", F.col("tag").isNotNull().alias("held_out"), "suggested_tag",
                        F.array_max(vector_to_array("probability")).alias("confidence"), "label_tag")
    out = out.transform(checkpointed)
    accuracy = (out.filter("held_out")
                .agg(F.avg((F.col("suggested_tag") == F.col("label_tag")).cast("double"))).first()[0]) or 0.0
    return out.drop("label_tag"), float(accuracy), model


def spend_forecast(wallet: Wallet, month: str = "2025-01-01", alpha: float = 0.5) -> DataFrame:
    """Next-month outgoing spending per user.

    A user's history starts with their first month of spending; later months
    without any count as 0.

    Columns: user_id, month, months_with_spend, last_month_spent, average_spent,
    weighted_average (the share ``alpha`` for the last month, then ``alpha`` of the
    rest for the month before it, and so on), history_forecast (the median month,
    which is robust to the rare very large transfer and minimises absolute
    error), scheduled_recurring (runs due in the month, shown beside the
    forecast: past recurring payments are already part of the history, and
    adding them again lowered back-test accuracy), forecast, overall_limit and
    forecast_percent_of_limit.
    """
    target = dt.date.fromisoformat(month).replace(day=1)
    monthly = (wallet.transfers.filter(F.col("created_at") < ts_lit(target))
               .groupBy(F.col("sender_user_id").alias("user_id"),
                        F.trunc(F.col("created_at").cast("date"), "month").alias("m"))
               .agg(sum_money("amount").alias("spent"))
               .withColumn("age", F.months_between(date_lit(target), "m").cast("int")))
    per_user = (monthly.groupBy("user_id")
                .agg(F.count_if(F.col("spent") > 0).alias("months_with_spend"), F.max("age").alias("_n"),
                     F.sum(F.when(F.col("age") == 1, F.col("spent"))).alias("last_month_spent"),
                     F.sum("spent").alias("_sum"),
                     F.sum(F.col("spent").cast("double") * F.pow(F.lit(1 - alpha), F.col("age") - 1)).alias("_weighted"),
                     # One number per month, however many transfers a user made.
                     F.sort_array(F.collect_list("spent")).alias("_months")))
    empty = F.col("_n") - F.size("_months")

    def month_at(place) -> Column:
        return F.coalesce(F.get("_months", F.floor(place).cast("int") - empty), F.lit(0)).cast("decimal(18,2)")

    def money(value) -> Column:
        return F.round(F.coalesce(value, F.lit(0)), 2).cast("decimal(18,2)")

    hist = (wallet.users.select("user_id").join(per_user, "user_id", "left")
            .select("user_id", F.coalesce("months_with_spend", F.lit(0)).cast("bigint").alias("months_with_spend"),
                    money(F.col("last_month_spent")).alias("last_month_spent"),
                    money(F.col("_sum") / F.col("_n")).alias("average_spent"),
                    money(F.col("_weighted") * alpha / (1 - F.pow(F.lit(1 - alpha), F.col("_n")))).alias("weighted_average"),
                    money((month_at((F.col("_n") - 1) / 2) + month_at(F.col("_n") / 2)) / 2).alias("history_forecast")))
    month_end = (dt.date(target.year + (target.month == 12), target.month % 12 + 1, 1) - dt.timedelta(days=1))
    runs = recurring_views.recurring_forecast(wallet, target, month_end)
    scheduled = runs.groupBy(F.col("sender_user_id").alias("user_id")).agg(sum_money("amount").alias("scheduled"))
    limits = (wallet.budgets.filter(F.col("tag").isNull()).groupBy("user_id")
              .agg(F.min("monthly_limit").alias("overall_limit")))
    out = (hist.join(scheduled, "user_id", "left").join(limits, "user_id", "left")
           .withColumn("scheduled_recurring", F.coalesce("scheduled", F.lit(0)).cast("decimal(18,2)"))
           .withColumn("forecast", F.col("history_forecast"))
           .withColumn("forecast_percent_of_limit",
                       F.when(F.col("overall_limit") > 0,
                              F.round(F.col("forecast") * 100 / F.col("overall_limit"), 1).cast("decimal(22,1)")))
           .withColumn("month", F.lit(target.isoformat()).cast("date")))
    return out.select("user_id", "month", "months_with_spend", "last_month_spent", "average_spent",
                      "weighted_average", "history_forecast", "scheduled_recurring", "forecast", "overall_limit",
                      "forecast_percent_of_limit")


def unusual_transfer_scores(wallet: Wallet) -> DataFrame:
    """Every transfer scored against its sender's habits (higher is more unusual).

    Columns: transfer_id, sender_user_id, recipient_user_id, amount,
    created_at, amount_z, counterparty_share, first_with_counterparty,
    hour_share, score, reasons.
    """
    t = wallet.transfers.withColumn("_log", F.log10(F.col("amount").cast("double") + 1.0)) \
        .withColumn("_hour", F.hour("created_at"))
    med = (t.groupBy("sender_user_id").agg(F.percentile_approx("_log", 0.5, 1000).alias("_med"), F.count(F.lit(1)).alias("_n"))
           .transform(checkpointed))
    dev = (t.join(med, "sender_user_id")
           .groupBy("sender_user_id").agg(F.percentile_approx(F.abs(F.col("_log") - F.col("_med")), 0.5, 1000)
                                          .alias("_mad")))
    hours = (t.groupBy("sender_user_id", "_hour").agg(F.count(F.lit(1)).alias("_hour_n")).groupBy("sender_user_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("_hour", "_hour_n"))).alias("_hours")))
    # All habits of a sender in one row: transfers meet them in a single join, which
    # Spark can split for a busy sender because the next join shuffles again.
    habits = med.join(dev, "sender_user_id").join(hours, "sender_user_id").transform(checkpointed)
    pair = t.groupBy("sender_user_id", "recipient_user_id").agg(F.count(F.lit(1)).alias("_pair_n"),
                                                                F.min(F.struct("created_at", "transfer_id"))
                                                                .alias("_first"))
    scored = (t.join(habits, "sender_user_id").join(pair, ["sender_user_id", "recipient_user_id"])
              .withColumn("_hour_n", F.col("_hours")[F.col("_hour")])
              .withColumn("amount_z", F.when(F.col("_n") >= 3,
                                             (F.col("_log") - F.col("_med")) / (1.4826 * F.greatest(F.col("_mad"),
                                                                                                      F.lit(0.05))))
                          .otherwise(F.lit(0.0)))
              .withColumn("counterparty_share", F.col("_pair_n") / F.col("_n"))
              .withColumn("first_with_counterparty", F.col("_first.transfer_id") == F.col("transfer_id"))
              .withColumn("hour_share", F.col("_hour_n") / F.col("_n")))
    rare_hour = F.when(F.col("_n") >= 5, 1.0 - F.col("hour_share")).otherwise(F.lit(0.0))
    new_party = F.when((F.col("_n") >= 5) & F.col("first_with_counterparty"), 1.0).otherwise(0.0)
    score = (F.least(F.abs(F.col("amount_z")) / 3.0, F.lit(3.0)) + new_party + rare_hour)
    reasons = F.filter(F.array(
        F.when(F.abs(F.col("amount_z")) > 3, F.lit("amount")),
        F.when(new_party > 0, F.lit("new_counterparty")),
        F.when((F.col("_n") >= 5) & (F.col("hour_share") < 0.05), F.lit("rare_hour"))), lambda x: x.isNotNull())
    return scored.select("transfer_id", "sender_user_id", "recipient_user_id", "amount", "created_at",
                         F.round("amount_z", 3).alias("amount_z"), "counterparty_share", "first_with_counterparty",
                         "hour_share", F.round(score, 4).alias("score"), reasons.alias("reasons"))
