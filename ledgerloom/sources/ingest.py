"""Ingest the raw wallet tables into curated tables.

Each table is read with its declared schema; a file whose stored schema
differs fails the job before anything is written. The at-least-once fact
tables lose their twice-delivered copies. Transfers, audit rows and
notifications are written partitioned by calendar month; the write replaces
the target folder, so a rerun on the same input gives the same tables. A
marker folder (holding the load report) tells later jobs that the fact tables
hold each row once, so reports on curated tables skip the copy-removal
shuffle. The largest id of each table is stored beside it, where batches of commands
take the numbers of their new rows from. So are monthly sums of the transfers, which
reports on long histories read instead of them. A run that ended early must be repeated
before the tables are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators.monthly_sums import monthly_sums
from ledgerloom.sources.tables import (CURATED_MARKER, LAST_IDS, MONTHLY_SUMS, TABLE_NAMES, check_schema, read_table, table_path,
                                      write_table)


def ingest_wallet_tables(spark: SparkSession, raw_dir: str, curated_dir: str) -> DataFrame:
    """Write curated tables under ``curated_dir``; returns the load report."""
    for name in TABLE_NAMES:
        check_schema(spark.read.parquet(table_path(spark, raw_dir, name)), name)
    report, last_ids = [], []
    for name in TABLE_NAMES:
        raw = read_table(spark, raw_dir, name)
        curated = raw.dropDuplicates([schemas.key_column(name)]) if name in schemas.DELIVERED_TWICE else raw
        path = write_table(curated, curated_dir, name, mode="overwrite")
        rows_read = raw.count()
        rows_written, last_id = (spark.read.parquet(path)
                                 .agg(F.count("*"), F.coalesce(F.max(schemas.key_column(name)), F.lit(0))).first())
        report.append((name, rows_read, rows_written, rows_read - rows_written))
        last_ids.append((name, last_id))
    result = spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_written bigint, copies_dropped bigint")
    (spark.createDataFrame(last_ids, "table_name string, last_id bigint").coalesce(1)
     .write.mode("overwrite").parquet(f"{curated_dir.rstrip('/')}/{LAST_IDS}"))
    for name, sums in monthly_sums(read_table(spark, curated_dir, "transfers")).items():
        (sums.repartitionByRange("month", sums.columns[1]).write.mode("overwrite").partitionBy("month")
         .parquet(f"{curated_dir.rstrip('/')}/{MONTHLY_SUMS}/{name}"))
    # The marker tells readers that copies are gone, so reports skip removing them.
    result.coalesce(1).write.mode("overwrite").parquet(f"{curated_dir.rstrip('/')}/{CURATED_MARKER}")
    return result
