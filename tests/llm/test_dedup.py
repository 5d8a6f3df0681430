"""Line, exact and near duplicates against brute force."""

from __future__ import annotations

import glob
import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from forecourt.llm import components, exact_dedup, line_dedup, simhash

SPACES = " \t\n\x0b\x0c\r"


def ascii_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def lines_left(rows, min_docs, min_key=1):
    """doc texts after dropping frequent lines, with their counts."""
    def key(line):
        return ascii_lower(line.strip(SPACES))
    counts = Counter()
    for text in rows:
        counts.update({k for k in map(key, (text or "").split("\n")) if len(k) >= min_key})
    out = []
    for text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if counts[key(x)] < min_docs]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("batches", [1, 9])  # nine batches merge runs twice
def test_lines_match_brute_force(spark, folder, batches):
    rng = random.Random(batches)
    pool = ["Menu", " menu ", "MENU\t", "Über uns", "über uns", "ÜBER uns", "", " ", "a", "Copyright 2020"]
    texts = ["\n".join(rng.choice(pool + [f"own {i} {k}"]) for k in range(rng.randint(1, 9)))
             for i in range(120)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = line_dedup.drop_frequent_lines(df, folder, min_docs=10, batches=batches).orderBy("doc_id")
    assert [tuple(r)[2:] + (r["text"],) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()
            ] == lines_left(texts, 10)


def test_lines_of_odd_rows(odd, odd_rows, nothing, folder):
    got = line_dedup.drop_frequent_lines(odd, folder, min_docs=3)
    assert got.columns == [c for c in odd.columns if c != "n_lines"] + ["n_lines", "n_dropped"]
    want = Counter(zip([r[0] for r in odd_rows], lines_left([r[1] for r in odd_rows], 3)))
    assert Counter((r["doc_id"], (r["n_lines"], r["n_dropped"], r["text"])) for r in got.collect()) == want
    assert line_dedup.drop_frequent_lines(nothing, folder + "x").count() == 0


def test_very_many_lines_take_time_in_proportion(spark, folder):
    """One text of 100,000 lines, half of them found elsewhere too."""
    shared, own = [f"Shared {i}" for i in range(50_000)], [f"own {i}" for i in range(50_000)]
    rows = [(1, "\n".join(x for pair in zip(shared, own) for x in pair)), (2, "\n".join(shared).upper())]
    start = time.monotonic()
    got = line_dedup.drop_frequent_lines(spark.createDataFrame(rows, "doc_id long, text string"), folder, min_docs=2)
    assert {tuple(r) for r in got.select("doc_id", "n_lines", "n_dropped", "text").collect()} == {
        (1, 100_000, 50_000, "\n".join(own)), (2, 50_000, 50_000, "")}
    assert time.monotonic() - start < 60


def test_runs_are_merged_by_level(spark, folder):
    index = line_dedup.LineIndex(spark, folder, min_docs=3, fanout=2)
    batch = spark.createDataFrame([(1, 1), (2, 2)], "h1 long, h2 long")
    for _ in range(5):
        index.add(batch)
    assert [len(level) for level in index.runs] == [1, 0, 1]
    resumed = line_dedup.LineIndex(spark, folder, 3, 2, index.runs, index.next_run)
    assert sorted(map(tuple, resumed.frequent().collect())) == [(1, 1), (2, 2)]


def exact_groups(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return {(doc_id, max(g), len(g)) for g in groups.values() for doc_id in g}


# A digest of one bit makes unequal texts meet, so that full texts decide.
@pytest.mark.parametrize("digest", [exact_dedup.sha256,
                                    lambda text: (F.char_length(text) % 2).cast("string")])
def test_exact_duplicates_match_brute_force(spark, folder, digest):
    rng = random.Random(3)
    rows = [(i, rng.choice(["", None, "a", "A", "a ", "bb", "b", "é", "é", "c" * 5000]))
            for i in range(80)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{folder}/t")
    got = exact_dedup.duplicates(spark, f"{folder}/t", f"{folder}/w", digest=digest).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in got} == exact_groups(rows)
    assert len(got) == len(rows)
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in got)


def test_exact_duplicates_of_odd_rows(spark, odd, odd_rows, nothing, folder):
    odd.write.parquet(f"{folder}/odd")
    got = exact_dedup.duplicates(spark, f"{folder}/odd", f"{folder}/w").collect()
    assert len(got) == len(odd_rows)
    assert sum(r["kept"] for r in got) == len({r[1] or "" for r in odd_rows})
    nothing.write.parquet(f"{folder}/none")
    assert exact_dedup.duplicates(spark, f"{folder}/none", f"{folder}/n").count() == 0


def test_state_continues_with_new_files(spark, folder):
    one = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    one.write.parquet(f"{folder}/t")
    exact_dedup.update_state(spark, f"{folder}/t", f"{folder}/c")
    spark.createDataFrame([(3, "a")], one.schema).write.mode("append").parquet(f"{folder}/t")
    state = exact_dedup.update_state(spark, f"{folder}/t", f"{folder}/c").collect()
    assert {(r["digest"], r["n"], r["keep_id"]) for r in state} == {
        (hashlib.sha256(b"a").hexdigest(), 2, 3), (hashlib.sha256(b"b").hexdigest(), 1, 2)}


def plain_fingerprint(text, shingle_words):
    words = ascii_lower(text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + shingle_words])
                for i in range(max(1, len(words) - shingle_words + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def classes(ids, prints, max_bits):
    """Smallest id reachable from each id, comparing all pairs."""
    label = list(range(len(ids)))
    changed = True
    while changed:
        changed = False
        for i in range(len(ids)):
            near = np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= max_bits)
            least = min(label[j] for j in near)
            for j in near:
                if label[j] != least:
                    label[j], changed = least, True
    least = {}
    for i, group in zip(ids, label):
        least[group] = min(i, least.get(group, i))
    return [least[group] for group in label]


def test_fingerprints_of_odd_rows(odd, odd_rows, nothing, folder):
    got = simhash.near_duplicates(odd, folder).collect()
    assert Counter((r["doc_id"], r["fingerprint"]) for r in got) == Counter(
        (r[0], f"{plain_fingerprint(r[1], 4):016x}") for r in odd_rows)
    empty = [r["component_id"] for r in got if r["fingerprint"] == "0" * 16]
    assert len(empty) == 3 and set(empty) == {4}
    assert simhash.near_duplicates(nothing, folder + "x").count() == 0


@pytest.mark.parametrize("spread", [1, 3])
def test_near_classes_match_all_pairs(spark, folder, spread):
    """Made-up fingerprints: chains, a dense ball of hundreds, and strangers."""
    rng = random.Random(spread)
    prints = {rng.getrandbits(64) for _ in range(300)}
    ball = rng.getrandbits(64)
    for _ in range(400):
        prints.add(ball ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, spread))))
    link = rng.getrandbits(64)
    for _ in range(40):
        link ^= sum(1 << b for b in rng.sample(range(64), 4))
        prints.add(link)
    prints = np.array(sorted(prints), np.uint64)
    df = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    links = simhash.links(df, 4)
    pairs = np.array([tuple(r) for r in links.collect()], np.int64).view(np.uint64)
    assert (np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= 4).all()
    roots = {r["node"]: r["root"] for r in components.component_roots(links, folder).collect()}
    signed = prints.view(np.int64).tolist()
    assert [roots.get(p, p) for p in signed] == classes(signed, prints, 4)


def test_components_of_a_long_path_and_a_star(spark, folder):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500 + i, 999) for i in range(50)] + [(7, 7)]
    roots = components.component_roots(spark.createDataFrame(edges, "a long, b long"), folder).collect()
    got = {r["node"]: r["root"] for r in roots}
    assert got == {**{i: 100 for i in range(101, 161)}, **{500 + i: 500 for i in range(1, 50)}, 999: 500}


def test_late_files_with_old_time_stamps_are_taken(spark, folder):
    path, state = f"{folder}/table", f"{folder}/state"
    for text, age in (("new", 0), ("old", 30 * 86400)):
        before = set(glob.glob(f"{path}/part-*"))
        spark.createDataFrame([(1, text)], "doc_id long, text string").coalesce(1).write.mode("append").parquet(path)
        for file in set(glob.glob(f"{path}/part-*")) - before:
            os.utime(file, (time.time() - age,) * 2)
        seen = exact_dedup.update_state(spark, path, state).count()
    assert seen == 2
