"""Ranked search, against scores of every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from forecourt.llm import lexical_search

from .conftest import SCHEMA

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def ranked_plainly(documents: list[tuple], queries: set[tuple], top: int) -> set[tuple]:
    held = [(doc_id, Counter(TERM.findall((text or "").translate(UPPER)))) for doc_id, text in documents]
    held = [(doc_id, words) for doc_id, words in held if words]
    size, total = len(held), sum(sum(words.values()) for _, words in held)
    holding = Counter(word for _, words in held for word in words)
    result = set()
    for item_id, text in queries:
        scores = []
        for doc_id, words in held:
            m = 100 - 75 + 75 * sum(words.values()) * size // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * holding[t] + 1)))
                        * (1000000000 * words[t] // (1000 * words[t] + 8 * m))
                        for t in TERM.findall((text or "").translate(UPPER)) if t in words)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        result |= {(item_id, rank + 1, doc_id, -score)
                   for rank, (score, _, _, doc_id) in enumerate(sorted(scores, key=lambda s: s[:3])[:top])}
    return result


@pytest.mark.parametrize(("bucket", "pass_bytes"), [(4096, 16_000_000), (16, 2_000)])
def test_best_documents_equal_those_of_a_full_comparison(spark, odd_rows, folder, monkeypatch, bucket, pass_bytes):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    rng = random.Random(7)
    words = [f"w{i}" for i in range(60)] + ["Ärger", "ÄRGER", "fox", "The", "b-c", "x_y"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.choice([1, 5, 30, 200]))) for _ in range(400)]
    texts += texts[:40] * 3  # equal scores
    rows = odd_rows + [(1000 - i, t, "en", "a", 1, 0.5, 7, "w", 3) for i, t in enumerate(texts)]
    queries = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 12, 40])))) for i in range(40)]
    queries += [(50, None), (51, ""), (52, "?!"), (None, "w1 w1 w2"), (53, "nowhere"), (0, queries[0][1]), (54, "the the lazy dog")]
    found = lexical_search.best_documents(
        spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(queries, "item_id int, text string"),
        folder, top=10, pass_bytes=pass_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(
        map(repr, ranked_plainly([row[:2] for row in rows], set(queries), 10)))


def test_empty_tables_have_no_ranks(spark, odd, nothing, folder):
    queries = spark.createDataFrame([(1, "fox")], "item_id int, text string")
    assert lexical_search.best_documents(nothing, queries, f"{folder}/a").count() == 0
    assert lexical_search.best_documents(odd, queries.limit(0), f"{folder}/b").count() == 0
