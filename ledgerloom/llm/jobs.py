"""Ready-to-run jobs over a folder of tables: ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (decontamination, mixing, near_duplicates, neighbours, quality, repeated_passages, sharding,
                            site_lines, token_records, web_archives, word_pieces)
from ledgerloom.session import new_output_dir

MIN_QUALITY = 0.3


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as compressed WARC archives and list the records read back from them."""
    files = web_archives.write_archives(read(spark, tables_dir, "pages"), new_output_dir(spark, "archives"))

    def page(urn: str):
        return F.regexp_extract(urn, r"(-?\d+)$", 1).try_cast("bigint")

    return web_archives.read_archives(files).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "target_uri")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return neighbours.nearest_neighbours(read(spark, tables_dir, "embeddings"), F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)))


def fitted_quality(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """The quality model of the labelled documents, without the held-out fifth."""
    labels = read(spark, tables_dir, "labels").filter(~quality.held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality.fit_quality(read(spark, tables_dir, "documents"), labels)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.score_quality(docs, fitted_quality(spark, tables_dir)).select(
        "doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def clean_site_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages as text, without the lines that their site repeats."""
    return site_lines.drop_site_boilerplate(read(spark, tables_dir, "pages"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records and describe them as read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_records.token_digests(read(spark, tables_dir, "documents"), tokenizer, end_id=2)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sources mixed so that none repeats more than one and a half times."""
    return (mixing.mix_sources(read(spark, tables_dir, "documents"), max_repeats=1.5)
            .select("doc_id", "source", "pass", "token_offset"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occurred earlier."""
    return repeated_passages.remove_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent."""
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"), words=3, percent=85, rows_per_band=5)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or edited."""
    return decontamination.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")).drop("text_hash")


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Every document's place in 16 shuffled shards, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffled_shards(read(spark, tables_dir, "documents").select("doc_id", "text"), shards).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", sharding.shard_of("doc_id", shards + 1).alias("grown_shard"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-piece ids of every document and the text that they give, as digests."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = word_pieces.encode_texts(read(spark, tables_dir, "documents"), tokenizer)
    return word_pieces.decode_ids(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
