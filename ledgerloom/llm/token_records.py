"""Token ids in length-delimited binary files, with a separate index of offsets.

A record is one document: the byte length (64 bits), its masked CRC-32C, the ids
(little-endian, 16 bits each where the vocabulary allows it, else 32) and their
masked CRC-32C. Documents stand in ascending ``doc_id`` order, and the index has
a row per record, so a training job can read any records in any order.

Encoding looks at every word, or run of signs, with the blanks before it on its
own: byte-level tokenizers cut texts there anyway (but for an apostrophe before a
letter), so the ids are those of the whole text. That makes repeated words cheap.
A text that holds one of the tokenizer's added tokens is encoded whole.

Defined cases: a null text is an empty one and yields only the end id; rows that
repeat a ``doc_id`` follow each other in the order of their texts; null ids come
first.
"""

from __future__ import annotations

import math
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.checksums import crc32c, masked
from ledgerloom.llm.storage import create_file, open_file, saved
from ledgerloom.llm.text import sorted_runs
from ledgerloom.session import new_output_dir

FILE_TEXT_BYTES = 64 << 20
CACHED_WORDS = 1_500_000
READ_BYTES = 8 << 20
# Blanks as the tokenizer sees them: not the four separator control characters.
BLANK, SIGN, WORD = r"[^\S\x1c-\x1f]", r"(?:[^\w\s]|[_\x1c-\x1f])", r"[^\W_]+(?:'[^\W_]+)*"
PIECES = re.compile(rf"{BLANK}*(?:{WORD}|{SIGN}+(?:(?<='){WORD})?)|{BLANK}+")
# Byte-level tokenizers write each byte as a printable character.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}


class EncodedWords(dict):
    """The ids, as bytes, of every stretch of text met so far."""

    def __init__(self, tokenizer, width: int):
        self.tokenizer, self.model, self.code = tokenizer, tokenizer.model, "H" if width == 2 else "I"

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if word.removeprefix(" ").isalpha():
            ids = [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(BYTE_LETTERS))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        ids = array(self.code, ids).tobytes()
        self[word] = ids
        return ids


def write_token_records(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into files below ``folder``; return the saved index.

    ``tokenizer_file`` is a byte-level BPE tokenizer whose path every executor
    can read. Index: ``doc_id``, ``part`` (files in ascending order of their
    documents), ``file``, ``offset``, ``bytes`` (of the ids), ``width`` (of one id).
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(size / FILE_TEXT_BYTES))

    def run(batches):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        width = 2 if max(tokenizer.get_vocab_size(), end_id) <= 1 << 16 else 4
        encoded = EncodedWords(tokenizer, width)
        added = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        holds_added = re.compile("|".join(added) or "(?!)").search
        split, end = PIECES.findall, np.array([end_id], f"<u{width}").tobytes()
        part, at, out, uri = TaskContext.get().partitionId(), 0, None, None

        def ids_of(text: str) -> bytes:
            if holds_added(text):
                return array(encoded.code, tokenizer.encode(text, add_special_tokens=False).ids).tobytes() + end
            return b"".join([*map(encoded.__getitem__, split(text)), end])

        for batch in batches:
            ids = [ids_of(t) for t in batch.column("text").to_pylist()]
            if not ids:
                continue
            if out is None:
                uri, out = create_file(folder, ".tokens")
            sizes = np.array([len(x) for x in ids])
            lengths = sizes.astype("<u8").view(np.uint8)
            of_length = masked(crc32c(lengths, np.arange(0, len(lengths) + 1, 8))).astype("<u4").tobytes()
            of_ids = masked(crc32c(np.frombuffer(b"".join(ids), np.uint8), np.append(0, np.cumsum(sizes)))).astype("<u4").tobytes()
            for i, x in enumerate(ids):
                out.write(b"".join((lengths[8 * i: 8 * i + 8].tobytes(), of_length[4 * i: 4 * i + 4], x, of_ids[4 * i: 4 * i + 4])))
            offsets = at + np.cumsum(sizes + 16) - sizes - 16
            at = int(offsets[-1] + sizes[-1] + 16)
            n = len(ids)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "part": pa.array([part] * n, pa.int32()), "file": [uri] * n,
                "offset": offsets, "bytes": sizes, "width": pa.array([width] * n, pa.int32())})
        if out is not None:
            out.close()

    return saved(rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        run, "doc_id bigint, part int, file string, offset bigint, bytes bigint, width int"), "token-index")


def read_token_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` names, checked against their lengths and checksums.

    Adds ``ids``: all ids of the document as little-endian 32-bit integers.
    """

    def run(batches):
        for table in sorted_runs(batches, "file"):
            with open_file(table.column("file")[0].as_py()) as file:
                sizes, offsets = table.column("bytes").to_numpy(), table.column("offset").to_numpy()
                width, row = table.column("width")[0].as_py(), 0
                while row < len(sizes):
                    stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + READ_BYTES)))
                    file.seek(int(offsets[row]))
                    data = np.frombuffer(file.read(int(offsets[stop - 1] + sizes[stop - 1] + 16 - offsets[row])), np.uint8)
                    own, at = sizes[row:stop], offsets[row:stop] - offsets[row]
                    heads = np.concatenate([data[a: a + 12] for a in at]).reshape(-1, 12)
                    bodies = [data[a + 12: a + 12 + n] for a, n in zip(at, own)]
                    tails = np.concatenate([data[a + 12 + n: a + 16 + n] for a, n in zip(at, own)])
                    lengths = np.ascontiguousarray(heads[:, :8])
                    if (np.any(lengths.view("<u8")[:, 0] != own)
                            or np.any(masked(crc32c(lengths.ravel(), np.arange(0, 8 * len(own) + 1, 8)))
                                      != np.ascontiguousarray(heads[:, 8:]).view("<u4")[:, 0])
                            or np.any(masked(crc32c(np.concatenate(bodies), np.append(0, np.cumsum(own)))) != tails.view("<u4"))):
                        raise ValueError(f"damaged record in {table.column('file')[0]}")
                    ids = pa.array([b.view(f"<u{width}").astype("<u4").tobytes() for b in bodies], pa.binary())
                    part = table.slice(row, stop - row).drop_columns(["ids"] if "ids" in table.column_names else [])
                    yield from part.append_column("ids", ids).to_batches()
                    row = stop

    columns = ", ".join(f"`{c}` {t}" for c, t in index.dtypes)
    return (index.repartition("file").sortWithinPartitions("file", "offset")
            .mapInArrow(run, f"{columns}, ids binary"))


def token_digests(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write ``docs`` as token records, read the files back and describe each document's ids.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (CRC-32 of the ids as little-endian 32-bit integers).
    """
    index = write_token_records(docs, tokenizer_file, end_id, new_output_dir(docs.sparkSession, "token-records"))
    read = saved(read_token_records(index).select(
        "doc_id", "part", "offset", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")), "token-digests")
    parts = (read.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("offset")) - F.col("n_tokens")
    return (read.withColumn("inside", inside).join(parts, "part")
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))
