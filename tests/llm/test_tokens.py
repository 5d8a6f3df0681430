"""Packing and tokenizer alignment, against plain versions over whole texts."""

from __future__ import annotations

import os
import random
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from forecourt.llm import alignment, packing
from forecourt.llm.pieces import byte_alphabet

from .conftest import SCHEMA

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, BYTES, PIECES = (os.path.join(FOLDER, name) for name in
                        ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made up for the test: gaps, line ends and characters that tokenizers treat apart.
GAPS = ["a  b   c", " lead and trail  ", "x\r\n\r\ny;\r\n", "tab\t\tend\t", "no break  gap \n z", "\x01\x02 ctrl\x1c!",
        "<|endoftext|> <s> </s>", "▁ mark", "日本語 の テスト 한국어", "é ́x", "\x00nul", "　　wide 　 z", "\r", "\n \n",
        "word's don't'll é≠b a≠ b“###” x1y2 über'M É'S A×B c÷###"]


@pytest.fixture(scope="module")
def texts(spark, odd_rows):
    rng = random.Random(3)
    alphabet = ["a", "the", "Ü", " ", "  ", "\n", "\t", "\r", "'s", "12", ".", " ", "語", "🙂", "́", "_", "É", "×", "'", "“"]
    mixed = ["".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(300)]
    rows = odd_rows + [(100 + i, t, "en", "a", 1, 0.5, 7, "w", 3) for i, t in enumerate(GAPS + mixed)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_sequences_hold_every_token_once(texts, folder):
    rows, documents = texts
    tokenizer = Tokenizer.from_file(WORDS)
    expected = Counter((row[0], tuple(tokenizer.encode(row[1] or "", add_special_tokens=False).ids) + (2,))
                       for row in rows)
    pieces = packing.pack(documents, folder, vocabulary=WORDS, size=64)
    found = sorted(pieces.collect(), key=lambda p: (p.sequence_id, p.offset))
    rebuilt, current = Counter(), []
    for place, piece in enumerate(found):
        ids = array("I", piece.ids)
        assert len(ids) == piece.length and piece.start == len(current)
        before = found[place - 1] if place else None
        assert piece.offset == (before.offset + before.length if before and before.sequence_id == piece.sequence_id else 0)
        assert piece.offset == 0 or before.sequence_id == piece.sequence_id
        current += ids
        if len(current) == piece.doc_tokens:
            rebuilt[piece.doc_id, tuple(current)] += 1
            current = []
    assert rebuilt == expected and not current
    total = sum(len(ids) * n for (_, ids), n in expected.items())
    assert found[-1].sequence_id == (total - 1) // 64
    whole = packing.sequences(pieces, size=64, pad_id=9).orderBy("sequence_id").collect()
    flat = array("I", b"".join(s.ids for s in whole))
    assert all(len(s.ids) == 256 for s in whole) and list(flat[total:]) == [9] * (len(flat) - total)


def aligned_plainly(texts: list[str | None]) -> list[tuple]:
    """Every text aligned token by token, then all counts."""
    left, right = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    left.encode_special_tokens = True
    alphabet = byte_alphabet()
    rows, counts = [], Counter()
    for text in texts:
        sides = [], []
        if text:
            a = left.encode(" " + text, add_special_tokens=False).ids
            sides = ([(i, bytes(alphabet[c] for c in left.id_to_token(i))) for i in a],
                     [(i, bytes([int(p[3:-1], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode())
                      for i in right.encode(text) for p in [right.id_to_piece(i)]])
            if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
                sides = [], []
        spans = []
        for side in sides:
            at, found = 0, []
            for i, token in side:
                found.append((i, at, at + len(token)))
                at += len(token)
            spans.append(found)
        shared = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups, low = [], 0
        for high in shared:
            groups.append("|".join(",".join(str(i) for i, s, e in side if low < e <= high) for side in spans))
            low = high
        pairs, first = [], 0
        for i, s, e in spans[0]:
            while first < len(spans[1]) and spans[1][first][2] <= s:
                first += 1
            k = first
            while k < len(spans[1]) and spans[1][k][1] < e:
                pairs.append((i, spans[1][k][0]))
                k += 1
        counts.update(set(pairs))
        rows.append((len(spans[0]), len(spans[1]), len(groups), pairs, ";".join(groups)))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(n_a, n_b, n_groups, len(pairs), sum(counts[p] == best[p[0]] for p in pairs), sum(counts[p] for p in pairs),
             groups) for n_a, n_b, n_groups, pairs, groups in rows]


@pytest.mark.parametrize("pass_pairs", [8_000_000, 700])
def test_alignment_equals_a_plain_one(texts, folder, pass_pairs):
    rows, documents = texts
    small = [row for row in rows if len(row[1] or "") < 20_000]
    chosen = documents.where("coalesce(length(text), 0) < 20000")
    found = alignment.align(chosen, folder, byte_vocabulary=BYTES, piece_model=PIECES, pass_pairs=pass_pairs)
    expected = Counter((row[0], *one) for row, one in zip(small, aligned_plainly([row[1] for row in small])))
    assert Counter(tuple(row) for row in found.collect()) == expected


def test_very_long_texts_and_empty_tables_are_aligned(texts, nothing, folder):
    found = alignment.align(texts[1].where("length(text) >= 20000"), f"{folder}/long", byte_vocabulary=BYTES,
                            piece_model=PIECES).collect()
    assert len(found) == 2 and all(row.n_groups > 0 for row in found)
    assert alignment.align(nothing, f"{folder}/none", byte_vocabulary=BYTES, piece_model=PIECES).count() == 0
    assert packing.pack(nothing, f"{folder}/packed", vocabulary=WORDS).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 32, 50_000))
    numbers = alignment.PerfectHash(keys)(keys)
    assert sorted(numbers.tolist()) == list(range(len(keys)))
