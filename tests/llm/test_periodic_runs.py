"""Runs of repeating words against brute force; all texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from ledgerloom.llm import periodic_runs


def brute_force(words, min_words=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - period:
            end = i
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - i + period >= max(min_words, 2 * period):
                found.setdefault((i, end + period - i), period)
            i = max(end, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def words_with_a_period(rng, n, letters):
    words = [rng.choice(letters) for _ in range(n)]
    start, period = rng.randrange(n), rng.randint(1, max(1, n // 3))
    return [w if i < start or rng.random() < 0.01 else words[start + (i - start) % period] for i, w in enumerate(words)]


@pytest.mark.parametrize("min_words", [2, 5, 12, 20])
def test_runs_do_not_depend_on_how_words_arrive(min_words):
    rng = random.Random(min_words)
    for _ in range(150):
        words = words_with_a_period(rng, rng.randint(1, 90), range(rng.choice([1, 2, 3, 6])))
        catcher, at, step = periodic_runs.RunCatcher(min_words), 0, rng.choice([1, 3, 7, 1000])
        while at < len(words):
            catcher.append(np.array(words[at: at + step], np.uint64))
            at += step
        assert sorted((s, e - s, p) for s, e, p in catcher.runs().tolist()) == brute_force(words, min_words)


def test_texts_and_what_is_left_of_them(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "STRETCH", 500)
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "one", "a " * 40, "\ta b\n" * 7, "é ü é ü é ü é ü é ü é ü é", "x y " * 3000 + "end"]
    texts += [rng.choice([" ", "  ", "\n"]).join(words_with_a_period(rng, rng.randint(1, 200), ["ab", "AB", "c", "dé", "e f"])) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(5, "a " * 40), (None, "b")], "doc_id long, text string").coalesce(2)
    rows = periodic_runs.find_runs(docs).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = {None: "b"}.get(row.doc_id, texts[row.doc_id or 0]) or ""
        if row.doc_id == 5 and row.n_words == 40:
            text = "a " * 40
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = brute_force(words) if len(words) < 1000 else [(0, 6000, 2)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.n_words == len(words) and sorted(map(tuple, row.runs)) == runs
        assert bytes(row.collapsed).decode() == " ".join(w for i, w in enumerate(words) if i not in dropped)
