"""Stream sources and sinks shared by the streaming jobs.

* ``file_stream`` reads a table as a file stream with its declared schema.
* ``UpsertSink`` is a ``foreachBatch`` sink for aggregates in update mode:
  micro-batch ``b`` overwrites its own folder ``batch=b`` with the rows whose
  keys changed, so replaying a batch after a restart rewrites the same files;
  ``read`` returns, per key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.sources.tables import path_exists


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """File-stream path of a table: its folder, or a glob matching ``name.parquet``."""
    folder = f"{root.rstrip('/')}/{name}"
    if path_exists(spark, folder):
        return folder
    return f"{root.rstrip('/')}/{name}.parque[t]"


def file_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, root, name))


def run_until_drained(df_writer) -> None:
    """Start a writer with an available-now trigger and wait until it has drained."""
    query = df_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class UpsertSink:
    """Keyed upserts as per-batch folders; see the module docstring."""

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.parquet(self.path)
        latest = Window.partitionBy(*self.keys).orderBy(F.col("batch").desc())
        return rows.withColumn("_r", F.row_number().over(latest)).filter("_r = 1").drop("_r", "batch")
