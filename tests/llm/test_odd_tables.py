"""Tables with columns named like the operators' own, and tables without rows; all values are made up."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import (decontamination, mixing, near_duplicates, neighbours, quality, repeated_passages, sharding,
                            site_lines, token_records, web_archives)
from ledgerloom.session import new_output_dir

CLASHES = ["start", "before", "blocks", "all_tokens", "token_budget", "tokens", "block", "key", "place", "count", "n", "_id", "_text",
           "id", "text_hash", "set_key", "runs", "item_id", "label", "features", "source_1", "k"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"text number {i} of a few made up words", "ab"[i % 2]) for i in range(8)] + [(8, "text number 7 of a few made up words", None), (None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({c: F.lit(f"own {c}") for c in CLASHES})


def own_values(df):
    rows = df.select("doc_id", *CLASHES).collect()
    assert rows and all(r[c] == f"own {c}" for r in rows for c in CLASHES)
    return sorted(r.doc_id if r.doc_id is not None else -1 for r in rows)


def test_own_columns_survive(docs):
    everyone = [-1, *range(9)]
    assert sorted(set(own_values(mixing.mix_sources(docs, max_repeats=1.5)))) == everyone
    assert own_values(sharding.shuffled_shards(docs, 3)) == everyone
    assert own_values(near_duplicates.without_duplicates(docs)) == [-1, *range(8)]
    assert own_values(quality.score_quality(docs, quality.fit_quality(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))))) == everyone
    items = docs.filter("doc_id = 3").select(F.lit(1).cast("bigint").alias("item_id"), "text")
    assert own_values(decontamination.without_leaks(docs, decontamination.find_leaks(docs, items, min_score=1.0))) == [-1, 0, 1, 2, *range(4, 9)]
    assert repeated_passages.remove_repeats(docs).count() == 10


def test_tables_without_rows(spark, docs):
    none = docs.filter("doc_id < 0")
    items = none.select("item_id", "text").withColumn("item_id", F.lit(1).cast("bigint"))
    assert decontamination.find_leaks(docs, items).isEmpty() and decontamination.find_leaks(none, items).isEmpty()
    model = quality.fit_quality(none, none.select("doc_id", F.lit(1).alias("label")))
    assert {r.score for r in quality.score_quality(docs, model).collect()} == {0.5}
    assert near_duplicates.without_duplicates(none).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).isEmpty()
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert site_lines.drop_site_boilerplate(pages).isEmpty()
    assert web_archives.read_archives(web_archives.write_archives(pages, new_output_dir(spark, "archives"))).isEmpty()
    assert token_records.token_digests(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2).isEmpty()
