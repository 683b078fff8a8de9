"""The corpus operators against brute force on small rows; all texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import (checksums, decontamination, mixing, near_duplicates, neighbours, quality, repeated_passages,
                            sharding, site_lines, token_records, web_archives)
from ledgerloom.session import new_output_dir

DOCS = "doc_id long, text string, source string"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    base = [words(rng, 120) for _ in range(12)]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(base)]
    rows += [(20 + i, base[0].replace(" ", "  ", i), "s0") for i in range(4)]
    rows += [(30 + i, " ".join([*base[1].split()[:-i - 1], "changed"]), None) for i in range(4)]
    return rows + [(40, None, "s1"), (41, "", "s1"), (42, "  \n", "s2"), (43, "one two", "s2"), (44, "One TWO", "s2"),
                   (45, "z" * 500, "s2"), (None, base[2], "s0"), (7, base[7], "s1"), (7, base[3] + " more", "s1")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_near_duplicates(docs, rows):
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, 3, 85, 5).collect()}
    sets = []
    for doc_id, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append((doc_id, {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((d for (d, _), h in zip(sets, group) if h == g and d is not None), default=None) for g in group}
    assert got == {(d, len(s), lowest[g]) for (d, s), g in zip(sets, group)}


def test_repeated_passages(docs, rows):
    unique = [r for r in rows if r[0] not in (None, 7)]
    kept = {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeats(docs.filter("doc_id != 7")).collect()}
    seen = set()
    for doc_id, text, _ in sorted(unique):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        assert kept[doc_id] == bytes(b for b, g in zip(data, gone) if not g), doc_id


def test_passage_in_very_many_surroundings(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWD", 4)
    rng = random.Random(9)
    passage = words(rng, 40)[:110]
    # The passage ends some texts early, so runs of its windows differ in length.
    texts = [words(rng, 30) + "#" + passage[i % 6: 110 - i % 5] + "#" + words(rng, 30) for i in range(40)]
    # Small partitions would be merged, and all windows be compared whatever their keys.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = repeated_passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    kept, seen = {r.doc_id: bytes(r.kept).decode() for r in got}, set()
    for i, text in enumerate(texts):
        gone = set()
        for at in range(len(text) - 99):
            if text[at: at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(text[at: at + 100])
        assert kept[i] == "".join(c for at, c in enumerate(text) if at not in gone), i


def test_crowded_passages_are_not_sent_window_by_window(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWD", 4)
    rng = random.Random(9)
    passage = words(rng, 20)[:60]
    texts = spark.createDataFrame([(i, 0, words(rng, 30) + passage + words(rng, 30)) for i in range(40)], "id long, tie long, text string")
    met = repeated_passages.meet_by_seed(repeated_passages.runs_of_documents(texts, 100)).filter("seed is not null")
    sent = repeated_passages.strings_of(met, texts, 100).selectExpr("count(*) as n", "coalesce(sum(octet_length(bytes)), 0) as bytes").first()
    assert sent.n > 40 and sent.bytes <= texts.selectExpr("sum(octet_length(text))").first()[0]


def test_token_records_hold_the_ids_of_the_whole_texts(spark, docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, at = Tokenizer.from_file(path), 0
    got = sorted(((r.doc_id is not None, r.doc_id or 0, r.start), r.n_tokens, r.ids_crc32)
                 for r in token_records.token_digests(docs, path, 2).collect())
    for (key, n, crc), (_, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (key[2], n, crc) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_added_tokens_in_texts_get_their_own_ids(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["one <|endoftext|> two", "<|endoftext|><|endoftext|>", "no <|endoftext |> here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = [[*Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert ids[1] == [50256, 50256, 2]
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_records.token_digests(docs, path, 2).collect()}
    assert got == {i: (sum(map(len, ids[:i])), len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in enumerate(ids)}


def test_checksum_of_a_known_string():
    data = np.frombuffer(b"123456789" * 30, np.uint8)
    assert checksums.crc32c(data, np.array([0, 9, 9]))[:2].tolist() == [0xE3069283, 0]


def test_archives_round_trip(spark):
    page = "<html>" + "x" * 200
    pages = spark.createDataFrame([(3, "http://a/1", page), (1, "http://a/2", page), (2, None, "short"), (4, "u", "short"),
                                   (5, "u", None)], "page_id long, url string, html string")
    records = {r.record_id: r for r in web_archives.read_archives(
        web_archives.write_archives(pages, new_output_dir(spark, "archives"))).collect()}
    assert [records[f"urn:page:{i}"].record_type for i in range(1, 6)] == ["response"] * 2 + ["revisit"] + ["response"] * 2
    assert records["urn:page:3"].refers_to == "urn:page:1" and records["urn:page:3"].payload_bytes == 206
    assert records["urn:page:3"].payload_digest == hashlib.sha256(page.encode()).hexdigest()
    with pytest.raises(ValueError):
        web_archives.parse_record(b"WARC/1.1\r\nWARC-Type: response\r\n\r\n")


def test_shards_are_gapless_and_grow_into_the_new_one(spark, docs, rows):
    got = sharding.shuffled_shards(docs, 4).withColumn("grown", sharding.shard_of("doc_id", 5)).collect()
    assert sorted(r.text or "" for r in got) == sorted(t or "" for _, t, _ in rows)
    assert all(r.grown in (r.shard, 4) for r in got)
    for s in range(4):
        own = sorted(r.slot for r in got if r.shard == s)
        assert own == list(range(len(own)))


def test_shuffling_a_bucket_holds_one_copy_of_it():
    table = pa.table({"text": ["x" * 1000] * 20_000})
    before, places = pa.total_allocated_bytes(), 0
    for batch in sharding.shuffled(table, [0], "place"):
        assert pa.total_allocated_bytes() - before < table.nbytes / 4
        places += batch.num_rows
    assert places == 20_000


def test_mixture_keeps_every_document_and_its_repetition_limit(docs, rows):
    got = mixing.mix_sources(docs, max_repeats=1.5).collect()
    assert {(r.doc_id, r.text) for r in got} == {(d, t) for d, t, _ in rows}
    assert max(r["pass"] for r in got) <= 1


def test_edited_benchmark_item_is_found(spark):
    rng = random.Random(5)
    item = words(rng, 30).split()
    edited = [*item[:12], "other", *item[13:]]
    docs = spark.createDataFrame([(1, words(rng, 40) + " " + " ".join(edited) + " " + words(rng, 9)), (2, words(rng, 90)), (3, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(8, " ".join(item)), (9, "too short")], "item_id long, text string")
    leaks = decontamination.find_leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.last_word) for r in leaks] == [(1, 8, 40, 69)]
    assert {r.doc_id for r in decontamination.without_leaks(docs, decontamination.find_leaks(docs, items)).collect()} == {2, 3}


def test_edited_copy_is_found_beside_exact_ones(spark):
    rng = random.Random(8)
    item = words(rng, 50).split()
    changed = ["other" if i % 7 == 6 else w for i, w in enumerate(item)]
    added = [x for i, w in enumerate(item) for x in ([w, "more"] if i < 42 and i % 3 == 2 else [w])]
    docs = spark.createDataFrame([(i, " ".join([*words(rng, 20).split(), *text, *words(rng, 20).split()]))
                                  for i, text in enumerate([item, changed, item, added])], "doc_id long, text string")
    items = spark.createDataFrame([(8, " ".join(item))], "item_id long, text string")
    leaks = {r.doc_id: (r.score, r.first_word, r.last_word) for r in decontamination.find_leaks(docs, items).collect()}
    assert leaks == {0: (1.0, 20, 69), 1: (0.72, 20, 67), 2: (1.0, 20, 69), 3: (0.72, 20, 83)}


def test_quality_on_held_out_texts(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, 60) if i % 2 else words(rng, 60).upper().replace(" ", "!! "), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit_quality(docs, docs.filter("doc_id < 120").select("doc_id", "label"))
    scored = quality.score_quality(docs.filter("doc_id >= 120"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in scored]) > 0.95


def test_bucket_visits_are_not_broadcast(spark):
    rng = np.random.default_rng(1)
    classes = spark.createDataFrame([(i, i, v) for i, v in enumerate(rng.normal(size=(300, 8)).tolist())],
                                    "class long, lowest long, vector array<double>")
    found = neighbours.compared(neighbours.in_buckets(classes, 8, 1, 0), neighbours.in_buckets(classes.filter("class < 9"), 8, 64, 0), 3)
    assert {r["query"] for r in found.collect()} == set(range(9))
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, vectors[0].tolist()), (301, [0.0] * 8), (302, None), (303, [float("nan")] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(frame, frame.vec_id % 50 == 0).collect()
    units = np.vstack([vectors, vectors[:1]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    hits = sum(r.vec_id in np.argsort(-np.where(np.arange(301) == r.query_id, -9, units @ units[r.query_id]))[:5] for r in got)
    assert len(got) == 35 and hits >= 0.9 * 35
    few = neighbours.nearest_neighbours(frame.filter("vec_id < 3"), frame.vec_id == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]


def test_multiples_of_a_vector_are_ordered_by_id(spark):
    rng = np.random.default_rng(10)
    query, near = rng.normal(size=8), rng.normal(size=8)
    near = query + near / 10
    rows = [(0, query.tolist())] + [(i, (near * (1 + 7 * i % 20)).tolist()) for i in range(1, 21)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(frame, frame.vec_id == 0).collect()
    assert sorted((r["rank"], r.vec_id) for r in got) == [(i, i) for i in range(1, 6)]


def test_lines_of_most_pages_are_dropped(spark):
    pages = spark.createDataFrame([(i, "http://site/x", f"<p>menu</p><p>text {i}</p>") for i in range(12)] + [(99, None, None)],
                                  "page_id long, url string, html string")
    got = {r.page_id: (r.n_dropped, r.text) for r in site_lines.drop_site_boilerplate(pages).collect()}
    assert got == {**{i: (1, f"text {i}") for i in range(12)}, 99: (0, "")}


def test_small_sites_are_cleaned_too(spark):
    rows = [(100 * n + i, f"http://site{n}/{i}", f"<p>menu</p><p>text {i}</p>") for n in (1, 2, 3, 9) for i in range(n)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in site_lines.drop_site_boilerplate(pages).collect()}
    assert got == {100 * n + i: f"text {i}" if n >= 3 else f"menu\ntext {i}" for n in (1, 2, 3, 9) for i in range(n)}


def test_empty_tables(docs):
    none = docs.filter("doc_id = -5")
    assert near_duplicates.near_duplicates(none).isEmpty() and repeated_passages.remove_repeats(none).isEmpty()
    assert sharding.shuffled_shards(none, 4).isEmpty() and mixing.mix_sources(none, max_repeats=2.0).isEmpty()


def plain_alignment(item, text):
    """The best score of an alignment of two lists of words: 1 for an equal word, -1 for any edit."""
    best, above = 0, [0] * (len(text) + 1)
    for a in item:
        here = [0]
        for j, b in enumerate(text):
            here.append(max(0, above[j] + (1 if a == b else -1), above[j + 1] - 1, here[j] - 1))
        above, best = here, max(best, *here)
    return best


def test_leaks_equal_an_alignment_of_all_pairs(spark):
    rng, vocabulary = random.Random(11), [f"w{i}" for i in range(40)]
    items = [[rng.choice(vocabulary) for _ in range(n)] for n in (1, 2, 3, 4, 4, 7, 12, 25, 50, 50)]
    texts = [[rng.choice(vocabulary) for _ in range(rng.randint(0, 80))] for _ in range(30)]
    for item in items * 6:
        edited = []
        for i, w in enumerate(item):
            edit = rng.random() * rng.choice([1, 3, 30])
            edited += ["x"] if edit < 0.1 else [] if edit < 0.2 else [w, "y"] if edit < 0.4 else [w]
        texts.append([*rng.choices(vocabulary, k=9), *edited, *rng.choices(vocabulary, k=9)])
    texts += [items[8], [w if i % 5 else "z" for i, w in enumerate(items[8])], [x for w in items[9] for x in (w, "z")][:100]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(docs, frame).collect()}
    want = {(d, i): plain_alignment(item, text) / len(item) for i, item in enumerate(items) for d, text in enumerate(texts) if len(item) > 1}
    assert got == {pair: score for pair, score in want.items() if score >= 0.6 - 1e-9}


def test_scores_do_not_depend_on_the_other_texts(spark):
    rng = random.Random(12)
    rows = [(i, " ".join(rng.choice(["good", "fine", "same"] if i % 2 else ["bad", "poor", "same"]) for _ in range(rng.randint(1, 9))), i % 2)
            for i in range(120)] + [(120, None, None), (121, "", None), (122, "same same same", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit_quality(docs, docs.select("doc_id", "label"))
    one = {r.doc_id: r.score for r in quality.score_quality(docs.coalesce(1), model).collect()}
    assert one == {r.doc_id: r.score for r in quality.score_quality(docs.orderBy(docs.doc_id.desc()).repartition(7), model).collect()}
    assert one[120] == one[121] and np.mean([(one[i] >= 0.5) == i % 2 for i in range(120)]) > 0.9


def test_wanted_entropies_are_met_or_refused(spark):
    docs = spark.createDataFrame([(i, "one", "abc"[(i >= 80) + (i >= 95)]) for i in range(100)], "doc_id long, text string, source string")
    rows = docs.selectExpr("source", "1 as tokens")
    for entropy in (0.3, 0.6, 1.0):
        weights = np.array([r.weight for r in mixing.source_budgets(rows, entropy=entropy).collect()])
        assert abs(-(weights * np.log(weights)).sum() - entropy) < 1e-3
    for refused in ({"entropy": 1.5}, {"max_repeats": 2.0, "budget": 1000}):
        with pytest.raises(ValueError):
            mixing.source_budgets(rows, **refused)


def test_menus_between_tabs_are_dropped(spark):
    pages = spark.createDataFrame([(i, "http://site/x", f"<p>\t menu{' ' * i}\t</p>\n\t<p>text {i}\t</p>") for i in range(8)],
                                  "page_id long, url string, html string")
    assert {r.page_id: r.text for r in site_lines.drop_site_boilerplate(pages).collect()} == {i: f"text {i}" for i in range(8)}


def test_scores_are_exact_cosines(spark):
    vectors = np.random.default_rng(13).normal(size=(40, 8))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    for r in neighbours.nearest_neighbours(frame, frame.vec_id < 3).collect():
        a, b = vectors[r.query_id], vectors[r.vec_id]
        assert abs(r.score - a @ b / np.sqrt((a @ a) * (b @ b))) < 1e-15
