"""Settle transfer commands arriving as a stream.

Each micro-batch runs the batch transfer job on its commands, in ``seq``
order, starting from the balances and id counters left by the micro-batches
before it. Everything a micro-batch writes lives under its own ``batch=<id>``
folders (outcomes, transfers, audit rows, notifications, all balances that moved
so far and the id counters after it), so the next one reads a single snapshot. They are
written in overwrite mode: when Spark replays a
micro-batch after a restart it reads the same prior state and rewrites the
same files, so nothing is lost or posted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import transfer_commands
from ledgerloom.sources.commands import parse_commands
from ledgerloom.sources.tables import Wallet, path_exists
from ledgerloom.streaming.common import file_stream, run_until_drained

OUTPUTS = ("outcomes", "transfers", "audit_logs", "notifications")


class TransferSettlementStream:
    """Stateful settlement across micro-batches; see the module docstring."""

    def __init__(self, wallet: Wallet, out_dir: str):
        self.wallet = wallet
        self.out = out_dir.rstrip("/")
        self.initial = transfer_commands.id_bases(wallet)

    def _prior(self, spark: SparkSession, batch_id: int) -> tuple[DataFrame | None, dict[str, int]]:
        """Balances that moved since the start, and the id counters, as left by the micro-batches before ``batch_id``."""
        last = None
        if path_exists(spark, f"{self.out}/state/counters"):
            counters = spark.read.parquet(f"{self.out}/state/counters").filter(F.col("batch") < batch_id)
            last = counters.orderBy(F.col("batch").desc()).first()
        if last is None:
            return None, dict(self.initial)
        return (spark.read.schema("user_id bigint, balance decimal(18,2)").parquet(f"{self.out}/state/balances/batch={last['batch']}"),
                {name: last[name] for name in ("transfer", "audit", "notification")})

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, bases = self._prior(spark, batch_id)
        accounts = self.wallet.accounts
        if before is not None:
            accounts = (accounts.join(before.withColumnRenamed("balance", "_moved"), "user_id", "left")
                        .withColumn("balance", F.coalesce("_moved", "balance")).select(*accounts.columns))
        wallet = self.wallet.replace(accounts=accounts)
        result = transfer_commands.apply_transfers(wallet, parse_commands(batch), bases)
        for name, df in (("outcomes", result.outcomes), ("transfers", result.appends["transfers"]),
                         ("audit_logs", result.appends["audit_logs"]),
                         ("notifications", result.appends["notifications"])):
            df.write.mode("overwrite").parquet(f"{self.out}/{name}/batch={batch_id}")
        moved = (result.appends["audit_logs"].groupBy("account_id")
                 .agg(F.max_by("new_balance", "audit_id").alias("balance"))
                 .join(accounts.select("account_id", "user_id"), "account_id")
                 .select("user_id", "balance"))
        if before is not None:
            moved = moved.unionByName(before.join(moved, "user_id", "left_anti"))
        moved.write.mode("overwrite").parquet(f"{self.out}/state/balances/batch={batch_id}")
        written = spark.read.parquet(f"{self.out}/transfers/batch={batch_id}")
        n = written.count()
        after = {"transfer": bases["transfer"] + n, "audit": bases["audit"] + 2 * n,
                 "notification": bases["notification"] + 2 * n}
        (spark.createDataFrame([(after["transfer"], after["audit"], after["notification"])],
                               "transfer bigint, audit bigint, notification bigint")
         .write.mode("overwrite").parquet(f"{self.out}/state/counters/batch={batch_id}"))

    def run(self, spark: SparkSession, commands_root: str, checkpoint: str,
            max_files_per_trigger: int | None = None) -> None:
        stream = file_stream(spark, commands_root, "commands", max_files_per_trigger).filter(F.col("kind") == "transfer")
        run_until_drained(stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint))

    def read(self, spark: SparkSession, name: str = "outcomes") -> DataFrame:
        return spark.read.parquet(f"{self.out}/{name}").drop("batch")
