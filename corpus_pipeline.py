"""Turn raw documents into shuffled training shards, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the
stage before it kept; its result is written and read again before the next one.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, jobs, mixing, near_duplicates, quality, sharding
from ledgerloom.llm.storage import saved, unused_name


def beside_own(docs: DataFrame, added: Iterable[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Do ``work``, which adds some columns, and return those of ``docs``, also where they have the same names."""
    aside = {c: unused_name(docs, f"own_{c}") for c in docs.columns if c.lower() in added}
    return work(docs.withColumnsRenamed(aside)).drop(*added).withColumnsRenamed({own: c for c, own in aside.items()}).select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model does not reject; null and empty texts are judged as the model judges no words."""
    model = jobs.fitted_quality(spark, tables_dir)
    return beside_own(docs, ["score"], lambda rows: quality.score_quality(rows, model).filter(F.col("score") >= jobs.MIN_QUALITY))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates (five-word shingles, 80 percent); texts without words all stay."""
    return near_duplicates.without_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, as null and empty texts do not."""
    return decontamination.without_leaks(docs, saved(
        decontamination.find_leaks(docs, jobs.read(spark, tables_dir, "benchmark")), "leaks"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources flattened until the smallest repeats a quarter of its documents; none loses any."""
    return beside_own(docs, ["pass", "token_offset"], lambda rows: mixing.mix_sources(rows, max_repeats=1.25))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All uses of documents in 16 shuffled shards."""
    return sharding.shuffled_shards(docs, 16)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = jobs.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
