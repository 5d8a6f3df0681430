"""Mixture, archives, leak search and the pipeline."""

from __future__ import annotations

import gzip
import hashlib
import glob
import os
import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from forecourt.llm import decontamination, mixture, queries, warc


def filled(sizes, weights, share, max_epochs):
    """Targets by clamping and re-sharing in a loop."""
    left, open_, targets = share * sum(sizes.values()), set(sizes), {}
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > max_epochs * sizes[s]}
        for s in full or open_:
            targets[s] = max_epochs * sizes[s] if full else level * weights[s]
            left -= targets[s]
        open_ -= full or open_
    return targets


@pytest.mark.parametrize("seed", [1, 2])
def test_mixture_meets_its_targets(spark, folder, seed):
    rng = random.Random(seed)
    names = [None, "", "a", "B", "é", "zz"]
    rows = [(i, "w " * int(rng.paretovariate(1.2) * 9), rng.choices(names, [9, 1, 5, 2, 2, 30])[0])
            for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixture.mixed_sizes(df, folder).collect()
    sizes, taken, source = defaultdict(int), defaultdict(int), {r[0]: r[2] for r in rows}
    targets = {}
    for r in got:
        s = source[r["doc_id"]]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        targets[s] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    ordered = sorted((s for s in sizes if s is not None)) + [None]
    want = filled(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(ordered)}, 1.5, 2.0)
    for s in sizes:
        assert targets[s] == pytest.approx(want[s])
        assert taken[s] == pytest.approx(want[s], rel=0.01)
    again = mixture.mixed_sizes(df.repartition(5), folder + "x").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))
    mixed = mixture.mix(df, folder + "m").groupBy("doc_id").count().collect()
    size = {r["doc_id"]: r["size"] for r in got}
    copies = {r["doc_id"]: r["count"] * size[r["doc_id"]] for r in mixed}
    assert {r["doc_id"]: r["taken"] for r in got} == {i: copies.get(i, 0) for i in size}


def test_mixture_of_odd_rows(odd, odd_rows, nothing, folder):
    assert mixture.mixed_sizes(odd, folder).count() == len(odd_rows)
    assert mixture.mix(odd, folder + "m").columns == odd.columns
    assert mixture.mixed_sizes(nothing, folder + "n").count() == 0
    assert mixture.mix(nothing, folder + "o").count() == 0


PAGES = [(1, "http://www.b.example/x?q=1", "<p>" + "é" * 60), (2, "https://b.example:8443/", "short"),
         (3, "http://a.example/y", "<p>" + "é" * 60), (4, None, None), (5, "http://b.example/z", "short"),
         (6, "not a url \r\n x", "<p>" + "é" * 60), (None, "http://a.example/", "z" * 300_000),
         (7, "http://[bad", ""), (7, "http://a.example/y", "<p>" + "é" * 60)]


def test_archives_round_trip(spark, folder):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, length int")
    archives = warc.write_archives(pages.repartition(2), folder)
    index = warc.CaptureIndex.build(warc.read_archives(spark, archives), f"{folder}/i", lines_per_block=2)
    got = {(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"])
           for r in index.captures().collect()}
    want = set()
    for page, _, html in PAGES:
        data = (html or "").encode()
        first = 1 if html == PAGES[0][2] and page != 1 else None
        want.add((page, len(data), hashlib.sha256(data).hexdigest(),
                  "revisit" if first else "response", first))
    assert got == want
    captures = {c["page_id"]: c for c in index.lookup("http://a.example/y")}
    assert sorted(captures) == [3, 7] and index.read(captures[3]) == b""
    (one,) = index.lookup("http://www.b.example/x?q=1")
    assert index.read(one).decode() == PAGES[0][2]
    assert index.lookup("http://nowhere.example/") == []
    for path in glob.glob(f"{archives}/part-*"):  # valid for any gzip reader
        assert gzip.open(path).read().startswith(b"WARC/1.1\r\n") or not os.path.getsize(path)


def test_no_pages_give_an_empty_index(spark, folder):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archives = warc.write_archives(pages, folder)
    index = warc.CaptureIndex.build(warc.read_archives(spark, archives), f"{folder}/i")
    assert index.captures().count() == 0 and index.lookup("http://a.example/") == []


def plain_edits(item, text):
    """Least edits between item and any part of text, by the full table."""
    row = np.zeros(len(text) + 1, int)
    for i, c in enumerate(item):
        new = [i + 1]
        for j, d in enumerate(text):
            new.append(min(row[j] + (c != d), row[j + 1] + 1, new[j] + 1))
        row = np.array(new)
    return row.min()


def test_least_edits_match_the_full_table():
    rng = random.Random(6)
    for _ in range(300):
        item = bytes(rng.choices(b"abc ", k=rng.randint(1, 80)))
        text = bytes(rng.choices(b"abc ", k=rng.randint(0, 90)))
        if rng.random() < 0.5:
            text += decontamination.edited(item, 3, np.random.default_rng(rng.randint(0, 99)))
        assert decontamination.least_edits(item, text) == plain_edits(item, text)


def test_leaks_are_found_with_edits(spark, odd, odd_rows, nothing):
    rng, spread = random.Random(7), np.random.default_rng(7)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))
    items = [(i, prose(30).capitalize()) for i in range(40)] + [(90, None), (91, " "), (92, "Tiny item"), (93, "Tiny item")]
    rows, want = [], set()
    for i in range(200):
        text = prose(100)
        if i < 80:
            n = i % 40
            copy = decontamination.edited(items[n][1].encode(), (i // 40) * len(items[n][1]) // 12, spread)
            text, want = f"{text}\n{copy.decode()}  {prose(50)}", want | {(i, n)}
        rows.append((i, text))
    rows += [(500, "a tiny\n ITEM here"), (501, "tiny items")]
    want |= {(500, 92), (500, 93)}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (16_000_000, 3000):  # in one pass and in several
        got = {tuple(r)[:2] for r in decontamination.find_items(docs, benchmark, pass_bytes=size).collect()}
        assert got <= want and len(got) >= 0.95 * len(want)
        assert {(i, i) for i in range(40)} <= got  # unedited copies always
    assert decontamination.find_items(odd, benchmark).count() == 0
    assert decontamination.find_items(nothing, benchmark).count() == 0
    assert decontamination.find_items(odd, nothing.withColumnRenamed("doc_id", "item_id")).count() == 0
    own = odd.select("doc_id", "text").withColumnRenamed("doc_id", "item_id")
    found = {tuple(r)[:2] for r in decontamination.find_items(odd, own).collect()}
    assert {(r[0], r[0]) for r in odd_rows if (r[1] or "").split()} <= found


@pytest.mark.parametrize("sizes", [(24, 40), (40, 80), (80, 160), (160, 400)])
def test_leaks_are_found_at_the_edit_limit(sizes):
    """With all edits allowed, in every range of lengths; 0.9 leaves room for chance."""
    rng, spread = random.Random(8), np.random.default_rng(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    items = [" ".join(rng.choices(words, k=90))[:rng.randrange(*sizes)].strip().ljust(24, "x").encode()
             for _ in range(200)]
    texts = [b"some words " + decontamination.edited(t, len(t) // 5, spread) + b" and others" for t in items]
    found = {(text, item) for text, item, _ in decontamination.Search(items, 0.2, 0.95).matches(texts)}
    assert sum((i, i) in found for i in range(200)) >= 0.9 * 200


def test_items_that_walks_miss_are_found_by_their_parts():
    rng, spread = random.Random(10), np.random.default_rng(10)
    items = [b"ab" * 30, b"aab " * 12 + b"b", b"x" * 70, b"na na na hey " * 5]
    items += [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(12)).encode() for _ in range(8)]
    index = decontamination.build_index(items, most_walks=1)
    assert index.missed
    texts = [b"before " + decontamination.edited(t, len(t) // 5, spread) + b" after" for t in items for _ in range(10)]
    found = {(text, item) for text, item, _ in index.matches(texts)}
    for text, whole in enumerate(texts):
        for item in index.missed:
            assert ((text, item) in found) == (plain_edits(items[item], whole) <= len(items[item]) // 5)


def test_leaks_are_found_in_text_without_spaces(spark):
    rng = random.Random(9)

    def prose(n):
        return "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(n))
    items = [(i, prose(n)) for i, n in enumerate([5, 12, 40, 90])]
    docs = spark.createDataFrame([(i, prose(50) + text + prose(50)) for i, text in items], "doc_id long, text string")
    found = decontamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(i, i, 0) for i in range(4)}


COLUMNS = "doc_id", "text", "lang", "source", "n_chars"


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_stages_take_odd_and_empty_tables(spark, odd, nothing, folder, number):
    spark.createDataFrame([(1, "an item that no document has in it")], "item_id long, text string"
                          ).write.parquet(f"{folder}/benchmark.parquet")
    name, stage = corpus_pipeline.STAGES[number]
    kept = stage(spark, odd, folder)
    assert kept.columns == odd.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert ids and ids <= {r["doc_id"] for r in odd.select("doc_id").collect()}
    if name == "SimHash near-dedup":
        assert not {2, 5, 6} & ids and {1, 4, 7, 8} <= ids
    assert stage(spark, nothing, folder).count() == 0


def test_language_stage_without_labels_keeps_texts(spark):
    docs = spark.createDataFrame([(1, "the house", None), (2, "12 34", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.keep_identified_languages(spark, docs, "").collect()] == [1]


def test_stages_tell_rows_apart_without_ids(spark, folder):
    """Ids that repeat, are null or stand for two texts: one row a class stays, clean texts stay."""
    one, two, item = ("alpha beta gamma delta epsilon zeta eta theta", "red green blue white black brown pink grey",
                      "an item of the benchmark that no clean document has in it")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(3, one), (3, one), (None, one), (3, two), (2, two), (None, item), (None, item)],
                                 "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, one), (2, two), (None, item)], key=str)
    leaked = spark.createDataFrame([(1, item), (1, one), (None, item), (None, two)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, leaked, folder).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (None, two)], key=str)


def test_language_stage_keeps_short_texts(spark):
    """A single word is too short to call its language unclear."""
    long = [("the house and the garden of the town ", "en"), ("der Garten und das Haus der Stadt ", "de"),
            ("la maison et le jardin de la ville ", "fr")]
    short = ["Re.", "q", "zzz kk", "no", "Ereaea."]
    rows = ([(i, long[i % 3][0] * 6, long[i % 3][1], "s", 200) for i in range(30)]
            + [(100 + i, text, None, "s", 5) for i, text in enumerate(short)]
            + [(200, "12 34", None, "s", 5), (201, None, None, "s", 0)])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_identified_languages(spark, docs, "")
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in rows} - {200, 201}


def test_pipeline_and_queries_on_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    mixed = corpus_pipeline.run(spark, tables)
    assert mixed.columns == list(COLUMNS) and mixed.count() > 0
    documents = spark.read.parquet(f"{tables}/documents.parquet").count()
    for query in (queries.deduplicated_lines, queries.exact_duplicates, queries.document_secrets,
                  queries.near_duplicate_classes, queries.document_languages, queries.document_quality,
                  queries.text_likelihoods, queries.source_mixture):
        assert query(spark, tables).count() == documents
    assert queries.archived_pages(spark, tables).count() == spark.read.parquet(f"{tables}/pages.parquet").count()
    assert 0 < queries.benchmark_leaks(spark, tables).count() < documents
