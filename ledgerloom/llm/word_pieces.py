"""Token ids of texts by way of a table of distinct words, and texts of token ids by way of a table of pieces.

Tokenizers that drop white space encode every stretch between white space on its own.
Texts are taken in blocks of bounded size, in which every distinct word has a number:

1. The distinct words of all blocks are dealt over buckets by a hash. There each
   distinct word is encoded once, and its ids go back to the blocks that hold it.
2. The texts, as word numbers, meet the ids of their block and read them by position.

A word that stands in all texts is sent once per block, and no text is sent as text.
Words and numbers travel compressed, since they are most of what is shuffled.

Decoding joins the ids with the table of pieces, which has one row per id. The
vocabulary bounds that table, so it is sent to every task.

Defined cases: null and empty texts have no ids; rows that repeat an id are rows like
others; added tokens inside texts get their own ids; ids without a piece are skipped.
The texts are read twice; if they differ then, the job fails.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import sorted_runs

BLOCK_CHARACTERS = 4 << 20
TEXT_BYTES_PER_TASK, MOST_TASKS, BUCKETS_PER_TASK = 16 << 20, 1 << 12, 4
CACHED_WORDS = 1_000_000
TOKENS_PER_BATCH = 1 << 18
# Python also splits at these four control characters, tokenizers do not.
NOT_SPACE = re.compile(r"(?:[^\s]|[\x1c-\x1f])+")
SEPARATORS = re.compile(r"[\x1c-\x1f]")


def squeezed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def expanded(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def packed(values: np.ndarray) -> bytes:
    """Numbers from 0 on in as few bytes as the largest needs."""
    narrow = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    return squeezed(bytes([narrow.itemsize]) + narrow.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    data = expanded(data)
    return np.frombuffer(data, f"<u{data[0]}", offset=1)


class WordNumbers(dict):
    """Numbers words in the order in which they first occur."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def split_words(text: str) -> list[str]:
    return NOT_SPACE.findall(text) if SEPARATORS.search(text) else text.split()


def blocks_of_texts(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[tuple[int, list, list, np.ndarray, dict[int, list]]]:
    """Blocks of a partition: their key, the texts' ids, sizes and word numbers, and the distinct words by bucket.

    Words are numbered bucket by bucket. The key depends on all words, so that
    it differs if a repeated task reads other texts.
    """
    words, size, ids, numbers, made = WordNumbers(), 0, [], [], 0

    def finished():
        bucket = np.array([zlib.crc32(w.encode()) % buckets for w in words], np.int64)
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        every, dealt = list(words), {}
        for i, b in zip(order.tolist(), bucket[order].tolist()):
            dealt.setdefault(b, []).append(every[i])
        key = blake2b(f"{partition} {made} {len(ids)}\n".encode() + "\n".join(every).encode(), digest_size=8)
        own = place[np.concatenate([np.frombuffer(n, np.int32) for n in numbers])]
        return int.from_bytes(key.digest(), "little", signed=True), ids, [len(n) // 4 for n in numbers], own, dealt

    for batch in batches:
        for doc_id, text, partition in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("part").to_pylist()):
            text = text.as_py() or ""
            ids.append(doc_id)
            numbers.append(array("i", map(words.__getitem__, split_words(text))).tobytes())
            size += len(text) + 1
            if size >= BLOCK_CHARACTERS:
                yield finished()
                words, size, ids, numbers, made = WordNumbers(), 0, [], [], made + 1
    if ids:
        yield finished()


def encoded_words(words: DataFrame, tokenizer_file: str) -> DataFrame:
    """The ids of the words in each row of ``words`` (``block``, ``bucket``, ``data``), and how many each word has."""

    def run(batches):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[str, bytes] = {}
        for batch in batches:
            sizes, ids = [], []
            for data in batch.column("data"):
                own = expanded(data.as_py()).decode().split("\n")
                for word in own:
                    if word not in known:
                        known[word] = array("i", tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
                found = [known[w] for w in own]
                sizes.append(packed(np.array([len(f) // 4 for f in found])))
                ids.append(packed(np.frombuffer(b"".join(found), np.int32)))
                if len(known) > CACHED_WORDS:
                    known.clear()
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("bucket"), pa.array(sizes, pa.binary()),
                                              pa.array(ids, pa.binary())], ["block", "bucket", "sizes", "data"])

    return words.mapInArrow(run, "block bigint, bucket int, sizes binary, data binary")


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every text of ``docs`` (``doc_id``, ``text``), without the tokenizer's special tokens around it.

    ``tokenizer_file`` describes a tokenizer that drops white space; every executor
    must be able to read it.
    """
    # The partition's number in the table of texts, wherever a task reads it.
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.spark_partition_id().alias("part"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = min(MOST_TASKS, max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(size / TEXT_BYTES_PER_TASK)))
    buckets = tasks * BUCKETS_PER_TASK

    def words(batches):
        for block, _, _, _, dealt in blocks_of_texts(batches, buckets):
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block] * len(dealt), pa.int64()), "bucket": pa.array(list(dealt), pa.int32()),
                "data": pa.array([squeezed("\n".join(w).encode()) for w in dealt.values()], pa.binary())})

    def texts(batches):
        for block, ids, sizes, numbers, _ in blocks_of_texts(batches, buckets):
            yield pa.RecordBatch.from_pydict({
                "block": [block], "bucket": pa.array([-1], pa.int32()), "sizes": [packed(np.array(sizes))],
                "data": [packed(numbers)], "doc_ids": pa.array([ids], pa.list_(pa.int64()))})

    def run(batches):
        for table in sorted_runs(batches, "block"):
            sizes, data = ([unpacked(x.as_py()) for x in table.column(c)] for c in ("sizes", "data"))
            doc_ids, numbers = table.column("doc_ids")[0].values, data[0]
            lengths = np.concatenate([np.zeros(0, np.int64), *sizes[1:]]).astype(np.int64)
            if table.column("bucket")[0].as_py() != -1 or len(lengths) != int(numbers.max(initial=0)) + (len(numbers) > 0):
                raise ValueError("the texts changed while they were encoded")
            values = np.concatenate([np.zeros(0, np.int32), *data[1:]]).astype(np.int32)
            starts, first, row = np.cumsum(lengths) - lengths, np.append(0, np.cumsum(sizes[0], dtype=np.int64)), 0
            while row < len(doc_ids):
                end = max(row + 1, int(np.searchsorted(first, first[row] + TOKENS_PER_BATCH, "right")) - 1)
                own = numbers[first[row]: first[end]]
                before = np.append(0, np.cumsum(lengths[own]))
                ids = values[np.repeat(starts[own] - before[:-1], lengths[own]) + np.arange(before[-1])]
                offsets = before[first[row: end + 1] - first[row]].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    doc_ids.slice(row, end - row), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))], ["doc_id", "ids"])
                row = end

    dealt = docs.mapInArrow(words, "block bigint, bucket int, data binary").repartition(tasks, "bucket")
    rows = (encoded_words(dealt, tokenizer_file).withColumn("doc_ids", F.lit(None).cast("array<bigint>"))
            .unionByName(docs.mapInArrow(texts, "block bigint, bucket int, sizes binary, data binary, doc_ids array<bigint>")))
    return (rows.repartition("block").sortWithinPartitions("block", "bucket")
            .mapInArrow(run, "doc_id bigint, ids array<int>"))


def vocabulary(tokenizer_file: str) -> pa.Array:
    """The piece of every id, null where an id has none."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    if tokenizer.decoder is not None:
        raise ValueError("this tokenizer does not simply join its pieces with spaces")
    ids = tokenizer.get_vocab(with_added_tokens=True).values()
    return pa.array([tokenizer.id_to_token(i) for i in range(max(ids, default=-1) + 1)], pa.string())


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``text``, the pieces of its ``ids`` (array<int>) with a space between them; replaces such a column."""
    encoded, pieces = encoded.drop("text"), vocabulary(tokenizer_file)

    def decoded(ids: pa.ListArray) -> pa.Array:
        flat, owner = ids.flatten(), pc.list_parent_indices(ids).to_numpy()
        found = pieces.take(pc.if_else(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(pieces))), flat, None))
        known = found.is_valid().to_numpy(zero_copy_only=False)
        offsets = np.searchsorted(owner[known], np.arange(len(ids) + 1)).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), found.drop_null()), " ")

    def run(batches):
        for batch in batches:
            # Spark fills batches by rows, however many ids they have.
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy(), dtype=np.int64)
            row = 0
            while row < len(ends):
                end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + TOKENS_PER_BATCH, "right")))
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([*part.columns, decoded(part.column("ids"))], [*part.schema.names, "text"])
                row = end

    return encoded.mapInArrow(run, ", ".join(f"`{c}` {t}" for c, t in encoded.dtypes) + ", text string")
