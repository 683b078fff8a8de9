"""What each stage of the corpus pipeline keeps; all texts are made up for the tests."""

import random

import pytest

import corpus_pipeline
from ledgerloom.session import new_output_dir

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def tables(spark):
    """A folder of tables: good texts are words, bad ones shouting; with copies, a benchmark leak, a null and an empty text."""
    rng = random.Random(4)

    def text(n=60):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))

    good = [text() for _ in range(80)]
    item = text(20)
    rows = [(i, t, "own") for i, t in enumerate(good)] + [(100 + i, text().upper().replace(" ", "!! "), "own") for i in range(80)]
    rows += [(200, good[0], "own"), (201, good[1] + " more", "own"), (202, f"{text(30)} {item} {text(5)}", "own"), (203, None, "own"), (204, "", "own")]
    rows = [(i, t, "ab"[i % 3 == 0], own, own, own) for i, t, own in rows]
    folder = new_output_dir(spark, "pipeline-tables")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score string, pass string, token_offset string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i, *_ in rows if i < 200], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, docs


def kept(spark, tables, name, docs):
    folder, _ = tables
    result = STAGES[name](spark, docs, folder)
    rows = result.collect()
    assert set(docs.columns) <= set(result.columns) and all(r["score"] == r["pass"] == r["token_offset"] == "own" for r in rows)
    return sorted(r.doc_id for r in rows)


def test_every_stage_keeps_what_it_should(spark, tables):
    _, docs = tables
    everyone = sorted(r.doc_id for r in docs.collect())
    good = set(kept(spark, tables, "quality classifier", docs))
    assert set(range(80)) | {200, 201, 202} <= good and not good & set(range(100, 180))
    assert kept(spark, tables, "near-duplicates", docs) == [i for i in everyone if i not in (200, 201)]
    assert kept(spark, tables, "benchmark decontamination", docs) == [i for i in everyone if i != 202]
    mixed = kept(spark, tables, "source mixing", docs)
    assert sorted(set(mixed)) == everyone and len(mixed) > len(everyone)
    assert kept(spark, tables, "sharding", docs) == everyone
