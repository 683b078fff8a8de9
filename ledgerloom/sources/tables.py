"""Typed scan and sink for the wallet tables.

``read_wallet`` reads every table with its declared schema (no inference) into a
``Wallet``. ``Wallet.deduplicated`` keeps one row per id of the two fact tables
that are delivered at least once, so every report counts a transfer or an audit
row once. ``write_wallet`` writes a wallet to a new folder, the fact tables in
folders per calendar month whose files each cover a short stretch of time, so
that time-bounded reports skip most of them by their statistics.
"""

from __future__ import annotations

import dataclasses
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import schemas
from ledgerloom.operators.common import max_id, number_rows

TABLE_NAMES = tuple(schemas.TABLES)


@dataclasses.dataclass(frozen=True)
class Wallet:
    """The eleven wallet tables as lazy DataFrames."""

    users: DataFrame
    accounts: DataFrame
    transfers: DataFrame
    audit_logs: DataFrame
    budgets: DataFrame
    notifications: DataFrame
    recurring: DataFrame
    requests: DataFrame
    split_bills: DataFrame
    participants: DataFrame
    commands: DataFrame | None = None
    # Largest id per table as stored with it; tables that were replaced since are not in it.
    last_ids: dict[str, int] = dataclasses.field(default_factory=dict)
    # Stored monthly sums of the transfers, none if the transfers were replaced since.
    sums: dict[str, DataFrame] = dataclasses.field(default_factory=dict)
    # Fact tables with the copies that ``deduplicated`` removed; the largest id needs no removal.
    delivered: dict[str, DataFrame] = dataclasses.field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Wallet":
        kept = {name: last for name, last in self.last_ids.items() if name not in tables}
        sums = {} if "transfers" in tables else self.sums
        delivered = {name: df for name, df in self.delivered.items() if name not in tables}
        return dataclasses.replace(self, **tables, last_ids=kept, sums=sums, delivered=delivered)

    def last_id(self, name: str) -> int:
        """Largest id of a table, 0 if it is empty: the stored counter, or else a pass over its id column."""
        if name in self.last_ids:
            return self.last_ids[name]
        return max_id(self.delivered.get(name, self.table(name)), schemas.key_column(name))

    def deduplicated(self) -> "Wallet":
        """Keep one row per id in the at-least-once fact tables.

        Copies are exact, so deduplicating on (id, time) keeps the same rows as
        on the id alone; with the time column in the key, a later time filter
        is a filter on a grouping key, which Catalyst pushes below the
        aggregate and into the Parquet scan. The shuffle is by id, never skewed.
        """
        once = self.replace(
            transfers=self.transfers.dropDuplicates(["transfer_id", "created_at"]),
            audit_logs=self.audit_logs.dropDuplicates(["audit_id", "action_date"]),
        )
        return dataclasses.replace(once, delivered={"transfers": self.transfers, "audit_logs": self.audit_logs})

    def of_users(self, user_ids: list[int]) -> "Wallet":
        """Keep only the facts that concern some users: their transfers, balance
        changes, budgets, notifications, schedules and requests.

        The filters reach the scans. People, accounts and split bills stay whole,
        because names and counts of other parties are looked up in them.
        """
        def either(df: DataFrame, *parties: str) -> DataFrame:
            return df.filter(reduce(Column.__or__, [F.col(p).isin(user_ids) for p in parties]))

        parties = {"by_tag": ("user_id",), "by_pair": ("sender_user_id", "recipient_user_id")}
        sums = {name: either(rows, *parties[name]) for name, rows in self.sums.items()}
        accounts = [r[0] for r in either(self.accounts, "user_id").select("account_id").collect()]
        mine = self.replace(
            transfers=either(self.transfers, "sender_user_id", "recipient_user_id"),
            audit_logs=self.audit_logs.filter(F.col("account_id").isin(accounts)),
            budgets=either(self.budgets, "user_id"), notifications=either(self.notifications, "user_id"),
            recurring=either(self.recurring, "sender_user_id", "recipient_user_id"),
            requests=either(self.requests, "requester_user_id", "payer_user_id"))
        return dataclasses.replace(mine, sums=sums)

    @property
    def spark(self) -> SparkSession:
        return self.users.sparkSession


CURATED_MARKER = "_ledgerloom_curated"
LAST_IDS = "_ledgerloom_last_ids"
MONTHLY_SUMS = "_ledgerloom_monthly_sums"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible storage."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def is_curated(spark: SparkSession, root: str) -> bool:
    """Whether ``root`` was written by the ingest job (each fact row once)."""
    return path_exists(spark, f"{root.rstrip('/')}/{CURATED_MARKER}")


def read_last_ids(spark: SparkSession, root: str) -> dict[str, int]:
    """The id counters that the ingest job stored beside its tables, none for other folders."""
    path = f"{root.rstrip('/')}/{LAST_IDS}"
    if not path_exists(spark, path):
        return {}
    return {row["table_name"]: row["last_id"] for row in spark.read.parquet(path).collect()}


def read_sums(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The monthly sums that the ingest job stored beside its tables, none for other folders."""
    path = f"{root.rstrip('/')}/{MONTHLY_SUMS}"
    if not path_exists(spark, path):
        return {}
    return {name: spark.read.schema(schema).parquet(f"{path}/{name}") for name, schema in schemas.MONTHLY_SUMS.items()}


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of a table stored either as ``name.parquet`` or as a folder ``name``."""
    single = f"{root.rstrip('/')}/{name}.parquet"
    return single if path_exists(spark, single) else f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str, months: tuple[str | None, str | None] | None = None) -> DataFrame:
    """Read one table with its declared schema; a mismatching file fails.

    ``months`` (first and last, ``yyyy-MM``, None for no bound) leaves out the folders of
    other months; it is only for tables that are stored by month.
    """
    schema = schemas.TABLES[name]
    if months is None:
        return spark.read.schema(schema).parquet(table_path(spark, root, name)).select(*schema.fieldNames())
    df = spark.read.schema(T.StructType([*schema.fields, T.StructField("month", T.StringType())])).parquet(table_path(spark, root, name))
    first, last = months
    if first is not None:
        df = df.filter(F.col("month") >= first)
    if last is not None:
        df = df.filter(F.col("month") <= last)
    return df.select(*schema.fieldNames())


def read_command_log(spark: SparkSession, root: str, log: str = "commands") -> DataFrame:
    """Read a log of client commands; ``log`` names its table."""
    return spark.read.schema(schemas.COMMANDS).parquet(table_path(spark, root, log)).select(*schemas.COMMANDS.fieldNames())


def read_wallet(spark: SparkSession, root: str, deduplicate: bool = False,
                with_commands: bool = True, months: tuple[str | None, str | None] | None = None) -> Wallet:
    """Read the wallet tables stored under ``root``; ``months`` bounds those stored by month."""
    tables = {name: read_table(spark, root, name, months if name in schemas.MONTH_PARTITIONED else None)
              for name in TABLE_NAMES if name != "commands"}
    commands = read_table(spark, root, "commands") if with_commands else None
    wallet = Wallet(commands=commands, last_ids=read_last_ids(spark, root), sums=read_sums(spark, root), **tables)
    return wallet.deduplicated() if deduplicate else wallet


def check_schema(df: DataFrame, name: str) -> None:
    """Fail when a file's stored schema differs from the declared one."""
    declared = schemas.TABLES[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = [f.name for f in declared.fields
                if f.name not in stored or stored[f.name] != f.dataType]
    if problems:
        raise ValueError(f"table {name}: stored schema differs in {problems}")


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> str:
    """Write one table; month-partitioned fact tables get a ``month`` column."""
    path = f"{root.rstrip('/')}/{name}"
    writer_df = df
    if name in schemas.MONTH_PARTITIONED:
        time_col = schemas.MONTH_PARTITIONED[name]
        writer_df = df.withColumn("month", F.date_format(time_col, "yyyy-MM"))
        # Range-partition on time: tasks get balanced, contiguous time slices, so
        # each writes into one or two month folders and no month is one task.
        (writer_df.repartitionByRange(time_col).write.mode(mode).partitionBy("month")
         .parquet(path))
    else:
        writer_df.write.mode(mode).parquet(path)
    return path


def write_wallet(wallet: Wallet, root: str, mode: str = "overwrite") -> dict[str, str]:
    """Write every table of ``wallet`` under ``root``; returns the paths."""
    paths = {}
    for name in TABLE_NAMES:
        df = wallet.table(name)
        if df is not None:
            paths[name] = write_table(df, root, name, mode)
    return paths


def read_curated(spark: SparkSession, root: str) -> Wallet:
    """Read a wallet written by ``write_wallet`` (month partitions included)."""
    tables = {}
    for name in TABLE_NAMES:
        df = spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}")
        tables[name] = df.select(*schemas.TABLES[name].fieldNames())
    return Wallet(**tables)


# Column defaults of the source schema, filled when appended rows leave them NULL.
DEFAULTS = {
    "accounts": {"currency_code": "USD"},
    "audit_logs": {"action_label": "BALANCE_UPDATED"},
    "notifications": {"is_read": False},
    "recurring": {"is_active": True},
    "requests": {"status": "pending"},
    "split_bills": {"split_method": "equal", "status": "open"},
    "participants": {"status": "pending"},
}


def append_rows(existing: DataFrame, new: DataFrame, name: str, order_by: str | list[str]) -> DataFrame:
    """Bulk insert: fill column defaults, number the new rows' ids densely from the
    largest existing id + 1 in ``order_by`` order, and append them.

    ``new`` has the table's columns except the id (missing columns become NULL
    or their default). Numbering runs in quantile buckets, not one task.
    """
    declared = schemas.TABLES[name]
    key = schemas.key_column(name)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    filled = new
    for field in declared.fields[1:]:
        if field.name not in filled.columns:
            filled = filled.withColumn(field.name, F.lit(None).cast(field.dataType))
        default = DEFAULTS.get(name, {}).get(field.name)
        if default is not None:
            filled = filled.withColumn(field.name, F.coalesce(F.col(field.name), F.lit(default)))
    numbered = number_rows(filled, order, max_id(existing, key), key)
    return existing.unionByName(numbered.select(*[F.col(f.name).cast(f.dataType) for f in declared.fields]))
