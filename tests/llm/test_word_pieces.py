"""Word pieces against the tokenizer's own ids of whole texts; all texts are made up for the tests."""

import os
import random

import pytest

from ledgerloom.llm import word_pieces

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("block", [1, 300, 1 << 22])
def test_ids_and_texts_are_those_of_the_tokenizer(spark, monkeypatch, block):
    from tokenizers import Tokenizer
    monkeypatch.setattr(word_pieces, "BLOCK_CHARACTERS", block)
    monkeypatch.setattr(word_pieces, "TOKENS_PER_BATCH", 50)
    rng = random.Random(block)
    letters = ["a", "B", "é", "é", "J̌", "Σ", "İ", "ß", "1", "²", "'s", "'", "!!", "_", "<|endoftext|>", "漢", "😀", "​", "́",
               " ", "  ", "\n", "\t", "\x1c", "\x1f", "\x85", "\xa0", " ", "　", " "]
    texts = [None, "", " ", "Hello, WORLD's  best", "word " * 3000, "z" * 5000]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (0, None), (None, None)], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = word_pieces.decode_ids(word_pieces.encode_texts(docs, TOKENIZER), TOKENIZER).collect()
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in rows) == [-1, 0, *range(len(texts))]
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id or 0] or "", add_special_tokens=False).ids
        assert row.ids == ids, texts[row.doc_id or 0]
        assert row.text == tokenizer.decode(ids, skip_special_tokens=False)


def test_ids_that_stand_for_nothing(spark):
    encoded = spark.createDataFrame([(1, [320, -1, 1 << 30, 321], "own"), (2, None, "own")], "doc_id long, ids array<int>, text string")
    assert {r.doc_id: r.text for r in word_pieces.decode_ids(encoded, TOKENIZER).collect()} == {1: "a</w> b</w>", 2: ""}
    with pytest.raises(ValueError):
        word_pieces.decode_ids(encoded, os.path.join(os.path.dirname(TOKENIZER), "byte_bpe_50k.json"))


def test_no_documents(spark):
    assert word_pieces.encode_texts(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).isEmpty()
