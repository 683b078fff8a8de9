"""Intermediate tables and binary files in the cluster's shared folder.

``saved`` cuts lineage with a Parquet table, so work behind it survives lost
executors and is done once. Binary files have names that no other task attempt
uses; readers only follow the names that a committed table lists, so a repeated
task can leave an unused file behind but never a wrong one.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from ledgerloom.session import new_output_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_file(folder: str, suffix: str):
    """A new binary file below ``folder`` (a URI or a path): its URI and an open stream."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(uri: str):
    """An existing binary file, open for random reads."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
