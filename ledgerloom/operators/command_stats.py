"""Reports over the raw command log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def command_mix_daily(parsed: DataFrame) -> DataFrame:
    """Commands per day and kind, how many fail the client checks, distinct senders."""
    return (parsed.groupBy(F.to_date("ts").alias("day"), "kind")
            .agg(F.count(F.lit(1)).alias("commands"),
                 F.count_if(~F.col("valid")).alias("invalid"),
                 F.countDistinct("user_id").alias("distinct_users")))
