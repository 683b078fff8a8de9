"""Groups of near-duplicate documents by fast similarity sketching.

1. Every document becomes the set of its distinct word shingles and a sketch of
   that set: hashed elements are thrown into the sketch's bins in rounds, each
   round filling only bins still empty, and the last rounds aim at one bin each,
   so every bin is filled however small the set is. Two sketches agree in a
   bin with a probability equal to the sets' Jaccard similarity, concentrated
   around it.
2. Documents with equal sets are one class from here on. Classes whose sketches
   agree in a whole band of bins are candidates; joined bands make families.
3. Inside a family the intersections of all full shingle sets are counted
   exactly, so a link never rests on an estimate. A family that exceeds a block
   is cut into blocks that each meet the family's first block, which joins
   nearly all of it; only classes still outside the family's main group then
   meet the remaining blocks. No text leaves its task as a list of pairs: tasks
   return one row per class with the class that it hangs on.

Defined cases: texts that are null, empty or blank have no shingles and are
linked with nothing. A text of fewer words than a shingle is one shingle. Rows
that repeat a ``doc_id`` are judged by their own text; null ids take part, and
a group of only null ids has a null ``component_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.storage import saved, unused_name
from ledgerloom.llm.text import BASE, chunks, hashed_words, mix, shingles, sorted_runs

BINS = 120
BLOCK = 512
COLUMNS = 4096


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in chunks(texts):
        hashes, first = hashed_words(data, offsets)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(shingles(hashes[a:b], words))


def fast_similarity_sketch(elements: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One value per bin; ``elements`` are distinct 64-bit hashes, at least one."""
    sketch = np.zeros(bins, np.uint64)
    empty = np.ones(bins, bool)
    for i in range(2 * bins):
        thrown = mix(elements + np.uint64((i + 1) * BASE % (1 << 64)))
        if i < bins:
            lowest = np.full(bins, np.iinfo(np.uint64).max)
            np.minimum.at(lowest, (thrown % np.uint64(bins)).astype(np.intp), thrown)
            filled = empty & (lowest != np.iinfo(np.uint64).max)
            sketch[filled] = lowest[filled]
            empty &= ~filled
        elif empty[i - bins]:
            sketch[i - bins] = thrown.min()
            empty[i - bins] = False
        if not empty.any():
            break
    return sketch


def set_key(elements: np.ndarray) -> int:
    """A hash of a whole shingle set."""
    return int(mix(mix(elements).sum(keepdims=True)).view(np.int64)[0])


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``text_hash``, which tells apart rows that repeat an id or have none."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")


def sketch_documents(docs: DataFrame, words: int, rows_per_band: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``set_key``, ``bands``."""

    def run(batches):
        for batch in batches:
            counts, keys, bands = [], [], []
            for elements in shingle_sets(batch.column("text"), words):
                counts.append(len(elements))
                if not len(elements):
                    keys.append(None)
                    bands.append(None)
                    continue
                keys.append(set_key(elements))
                parts = fast_similarity_sketch(elements).reshape(-1, rows_per_band)
                band = np.arange(1, len(parts) + 1, dtype=np.uint64)
                for i in range(rows_per_band):
                    band = mix(band * np.uint64(BASE) + parts[:, i])
                bands.append(band.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(counts, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "text_hash", "n_shingles", "set_key", "bands"])

    return identified(docs).mapInArrow(
        run, "doc_id bigint, text_hash bigint, n_shingles bigint, set_key bigint, bands array<bigint>")


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of all intersections of a block of shingle sets."""
    hashes, column = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.bincount(column, minlength=len(hashes)) > 1
    place = np.cumsum(common) - 1
    rows, column = rows[common[column]], place[column[common[column]]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(common.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[rows[a:b], column[a:b] - start] = 1
        both += part @ part.T
    return both


def linked_classes(members: DataFrame, words: int, percent: int) -> DataFrame:
    """``a``, ``b``: a spanning forest of the true links inside each ``task`` of ``members``."""

    def run(batches):
        for table in sorted_runs(batches, "task"):
            found = {set_key(s): s for s in shingle_sets(table.column("text"), words) if len(s)}
            if len(found) < 2:
                continue
            keys, sets = list(found), list(found.values())
            both, sizes = shared_shingles(sets), np.array([len(s) for s in sets])
            linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
            open_, pairs = np.ones(len(keys), bool), []
            while open_.any():
                frontier = [int(np.argmax(open_))]
                open_[frontier] = False
                while frontier:
                    node = frontier.pop()
                    reached = np.flatnonzero(linked[node] & open_)
                    open_[reached] = False
                    pairs += [(keys[node], keys[r]) for r in reached]
                    frontier += reached.tolist()
            if pairs:
                a, b = zip(*pairs)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return (members.select("task", "text").repartition("task").sortWithinPartitions("task")
            .mapInArrow(run, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, rows_per_band: int = 4) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` that links lead to), ``kept`` (it is that document)
    and ``text_hash``. ``rows_per_band`` sets the bands of the 120 bins: with 4, two
    texts at 80 % are missed as candidates once in seven million cases.
    """
    sketches = saved(sketch_documents(docs, words, rows_per_band), "sketches")
    classes = (sketches.filter("set_key is not null").groupBy("set_key")
               .agg(F.min("doc_id").alias("first_doc"), F.first("bands").alias("bands"),
                    F.min(F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), "text_hash")).alias("holder")))
    bands = saved(classes.select("set_key", F.explode("bands").alias("band")), "bands")
    shared = bands.groupBy("band").agg(F.min("set_key").alias("a"), F.count("*").alias("n")).filter("n > 1")
    families = connected_components(bands.join(shared, "band").select("a", F.col("set_key").alias("b")))
    families = families.select("node", "component").unionByName(
        families.select(F.col("component").alias("node"), "component").distinct())
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = saved(families.join(sizes, "component").select(
        F.col("node").alias("set_key"), F.col("component").alias("family"), "blocks",
        F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")), "families")

    holders = members.join(classes.select("set_key", "holder.*"), "set_key")
    own = saved(holders.join(identified(docs).withColumn("id", F.coalesce("doc_id", F.lit(0))), ["id", "text_hash"])
                .select("set_key", "family", "blocks", "block", "text"), "family-texts")
    tasks = F.when(F.col("block") > 0, F.array("block")).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = own.select("family", "text", F.explode(tasks).alias("met")).withColumn("task", F.xxhash64("family", "met"))
    links = saved(linked_classes(first, words, percent), "links")
    groups = connected_components(links)

    large = (own.filter("blocks > 1").join(groups, own.set_key == groups.node, "left")
             .withColumn("component", F.coalesce("component", "set_key")))
    counted = large.groupBy("family", "component").count()
    main = counted.groupBy("family").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    outside = large.join(main, "family").filter("component != main").select("set_key", "text", "family", "blocks")
    parts = outside.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    outside = outside.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("set_key", F.lit(1)), "parts").cast("int"))
    met = (outside.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .unionByName(large.join(parts, "family").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                        .select("set_key", "text", "family", "blocks", "parts", "part", "block")))
    late = saved(linked_classes(met.withColumn("task", F.xxhash64("family", "block", "part")), words, percent), "links")
    if not late.isEmpty():
        groups = connected_components(links.unionByName(late))

    placed = (classes.select("set_key", "first_doc").join(groups, F.col("set_key") == F.col("node"), "left")
              .select("set_key", "first_doc", F.coalesce("component", "set_key").alias("component")))
    lowest = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    labels = placed.join(lowest, "component").select("set_key", "component_id")
    return (sketches.join(labels, "set_key", "left")
            .withColumn("component_id", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"), "text_hash"))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group; documents without words all stay.

    The one with the smallest ``doc_id`` is kept (a null id comes first, and among
    rows that repeat an id a hash of the text decides).
    """
    own_id, own_text = unused_name(docs, "_id"), unused_name(docs, "_text")
    groups = saved(near_duplicates(docs), "duplicate-groups")
    key = F.struct(F.col("doc_id").isNotNull().alias("named"), F.coalesce("doc_id", F.lit(0)).alias("id"), "text_hash")
    # Groups without any id are told apart by their text.
    group = [F.col("component_id"), F.when(F.col("component_id").isNull(), F.col("text_hash"))]
    stay = (groups.filter("n_shingles > 0").groupBy(*group).agg(F.min(key).alias("k"))
            .select(F.col("k.id").alias(own_id), F.col("k.text_hash").alias(own_text)))
    rows = docs.withColumns({own_id: F.coalesce("doc_id", F.lit(0)).cast("bigint"), own_text: F.xxhash64("text")})
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    once = rows.filter(worded).join(stay, [own_id, own_text]).dropDuplicates([own_id, own_text])
    return once.select(*docs.columns).unionByName(rows.filter(~worded).select(*docs.columns))
