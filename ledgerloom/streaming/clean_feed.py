"""One copy-free feed for all streams over a table that is delivered at least once.

``CleanFeed.refresh`` takes new deliveries in micro-batches and keeps the rows whose id
is new. Copies of a row are equal, so they carry the same time: a micro-batch looks its
ids up only in the months that it touches, within its own range of ids. No
stream keeps the ids that it has seen, and late rows of any age still count.

Each micro-batch becomes one folder ``batch=<id>`` with a folder per month. It is written
aside and then renamed, and a replayed micro-batch leaves a folder that is already
there alone. Streams that read the feed therefore see every row once, across restarts. The
folder rename must be atomic, as it is on HDFS and local file systems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import schemas
from ledgerloom.sources.tables import path_exists
from ledgerloom.streaming.common import file_stream, run_until_drained


class CleanFeed:
    """The rows of table ``name`` under ``path``, each id once; see the module docstring."""

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.spark, self.path, self.name = spark, path.rstrip("/"), name
        self.key, self.time = schemas.key_column(name), schemas.MONTH_PARTITIONED[name]
        self.rows = f"{self.path}/{name}"

    def _stored(self) -> DataFrame:
        folders = [T.StructField("batch", T.LongType()), T.StructField("month", T.StringType())]
        schema = T.StructType(schemas.TABLES[self.name].fields + folders)
        return self.spark.read.schema(schema).parquet(self.rows)

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        done, aside = f"{self.rows}/batch={batch_id}", f"{self.path}/incoming/{self.name}-{batch_id}"
        if path_exists(self.spark, done):
            return
        batch = batch.withColumn("month", F.coalesce(F.date_format(self.time, "yyyy-MM"), F.lit("none")))
        if path_exists(self.spark, self.rows):
            span = batch.agg(F.collect_set("month").alias("months"), F.min(self.key).alias("lo"), F.max(self.key).alias("hi")).first()
            earlier = (self._stored().filter((F.col("batch") < batch_id) & F.col("month").isin(span["months"])
                                             & F.col(self.key).between(span["lo"], span["hi"])))
            # Only ids that come again leave the stored months, so a small batch moves none of them.
            again = earlier.select(self.key).join(batch.select(self.key), self.key, "left_semi")
            batch = batch.join(again, self.key, "left_anti")
        # Copies share their time, so they meet in the ranges that the month folders are written from.
        once = batch.repartitionByRange(self.time, self.key).dropDuplicates([self.time, self.key])
        once.write.mode("overwrite").partitionBy("month").parquet(aside)
        self._rename(aside, done)

    def _rename(self, source: str, target: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = path(target).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdirs(path(target).getParent())
        if not files.rename(path(source), path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def refresh(self, source_root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
        """Take in what ``source_root`` holds beyond the last refresh."""
        stream = file_stream(self.spark, source_root, self.name, max_files_per_trigger)
        run_until_drained(stream.writeStream.foreachBatch(self._take).option("checkpointLocation", checkpoint))

    def read(self) -> DataFrame:
        """All rows taken in so far."""
        return self._stored().drop("batch", "month")

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The feed as a stream of rows that need no further removal of copies."""
        reader = self.spark.readStream.schema(schemas.TABLES[self.name]).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.rows)
