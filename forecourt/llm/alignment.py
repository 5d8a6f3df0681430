"""Align two tokenizers' tokens, and count how often their ids meet.

Both tokenizers encode the same bytes.  Where a token of each ends at the
same byte, the text is cut into groups; two tokens are linked where their
bytes overlap.  Between two neighbouring token ends lies exactly one link,
so all links of many texts are found at once from the marked ends.

How many documents hold an id pair is counted in dense vectors.  The
distinct pairs get a minimal perfect hash, which numbers n keys from 0 to
n - 1 in a few bits a key.  Every task counts into a vector indexed by that
number, and the vectors are summed as a tree.  A further pass aligns the
documents again and looks the counts up; the keys are kept beside the
counts and compared.

The pairs are taken in passes of about ``pass_pairs``, all pairs of an id
in the same one, so that tables sent to tasks stay small however many
pairs a corpus has.

White space always begins a token in both vocabularies, and none joins a
Latin letter to a sign after it.  So a text is encoded word by word, and each
word once while it is remembered.  Texts in which that doesn't hold are
encoded whole.

Defined results: texts that are null or empty, or that a tokenizer doesn't
give back byte for byte, have no tokens; special tokens written in a text
are plain text; repeated rows count as documents of their own; extra
columns are ignored.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from forecourt.llm.pieces import ACCENTED, Memo, byte_alphabet, byte_level_ids, in_pieces, raw_bytes
from forecourt.llm.text import stored, whole_text

UNREADABLE = 0xFFFF  # stands for the tokens of a chunk that doesn't come back
# White space and the Latin letters after it, or all up to the next white
# space where a letter may be joined to what follows.  Pieces may hold a
# carriage return after a sign, so it doesn't start a chunk there.
CHUNK = re.compile(rb"\s*[A-Za-z]++(?:" + ACCENTED + rb"[A-Za-z]*+)*+(?![\x80-\xff'])|\s*\S+(?:\r\s*\S*)*|\s+")
# White space beyond ASCII, followed by more: the tokenizers see one run.
LONG_GAP = re.compile(rb"(?:\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)\s")
# Chunks that the byte-level vocabulary takes as one word.
PLAIN = re.compile(rb" ?[A-Za-z]++(?:" + ACCENTED + rb"[A-Za-z]*+)*+")
BLOCK = 1 << 15
FANOUT = 64


def chunks(text: bytes) -> list[bytes]:
    """Parts of a text that both tokenizers encode on their own; none for an empty text."""
    if not text:
        return []
    spaced = b" " + text
    return [spaced] if not text.isascii() and LONG_GAP.search(text) else CHUNK.findall(spaced)


@dataclass
class Side:
    """A tokenizer: the bytes of each id, and the ids of chunks."""

    tokens: list[bytes]
    encode: Callable[[list[bytes]], Iterator[list[int]]]

    def __post_init__(self) -> None:
        if len(self.tokens) > UNREADABLE:
            raise ValueError("vocabularies of more than 65,535 ids are not supported")
        self.sizes = np.array([len(t) for t in self.tokens], np.int64)
        self.memo = Memo(self._checked, most=150_000)

    def _checked(self, parts: list[bytes]) -> Iterator[bytes]:
        for part, ids in zip(parts, self.encode(parts)):
            back = b"".join(map(self.tokens.__getitem__, ids))
            yield array("H", ids if back == part else [UNREADABLE]).tobytes()


@lru_cache(maxsize=1)
def byte_level(vocabulary: str) -> Side:
    """A byte-level ``tokenizers`` vocabulary."""
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    alphabet = byte_alphabet()
    tokens = [bytes(alphabet[c] for c in tokenizer.id_to_token(i) or "" if c in alphabet)
              for i in range(tokenizer.get_vocab_size())]
    return Side(tokens, lambda parts: byte_level_ids(tokenizer, PLAIN, parts))


@lru_cache(maxsize=1)
def pieces_of(model: bytes) -> Side:
    """A ``sentencepiece`` model with byte fallback that puts a space before texts."""
    processor = SentencePieceProcessor(model_proto=model)

    def token(i: int) -> bytes:
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        return b"" if processor.is_control(i) or processor.is_unknown(i) else piece.replace("▁", " ").encode()

    # A line feed in front is never joined to what follows, and keeps the
    # model from putting a space before a chunk.
    lead = processor.encode("\n")

    def encode(parts: list[bytes]) -> Iterator[list[int]]:
        found = processor.encode(["\n" + p.decode(errors="replace") for p in parts], num_threads=1)
        return (ids[len(lead):] for ids in found)
    return Side([token(i) for i in range(processor.get_piece_size())], encode)


@dataclass
class Links:
    """All links of some texts: ids of both sides, whether a group ends, and each text's end."""

    left: np.ndarray
    right: np.ndarray
    closes: np.ndarray
    new_left: np.ndarray
    new_right: np.ndarray
    ends: np.ndarray


def links(a: list[bytes], b: list[bytes], sizes: tuple[np.ndarray, np.ndarray]) -> Links:
    """Links of texts given as their ids on each side."""
    ids = [np.frombuffer(b"".join(side), np.uint16) for side in (a, b)]
    at = [np.cumsum(size[i]) for size, i in zip(sizes, ids)]
    marks = np.zeros(int(at[0][-1]) + 1 if len(at[0]) else 1, np.uint8)
    marks[at[0]] = 1
    marks[at[1]] += 2
    ends = np.flatnonzero(marks)
    found = marks[ends]
    last = found & 1 != 0, found & 2 != 0  # the link is the last of its left, right token
    place = [np.cumsum(x) - x for x in last]
    tokens = np.cumsum([len(x) // 2 for x in a])
    texts = np.searchsorted(ends, np.concatenate([[0], at[0]])[tokens], "right")
    return Links(ids[0][place[0]].astype(np.int64), ids[1][place[1]].astype(np.int64), found == 3, *last, texts)


def group_texts(found: Links) -> list[str]:
    """Each text's groups, such as ``17,4|9;5|8,2``."""
    left, right = found.left[found.new_left], found.right[found.new_right]
    group = np.cumsum(found.closes) - found.closes
    upto = [np.concatenate([[0], np.cumsum(new)[found.closes]]) for new in (found.new_left, found.new_right)]
    codes = np.empty(len(left) + len(right), np.int64)
    # Left ids of a group stand after all ids of earlier groups, right ids after them.
    codes[np.arange(len(left)) + upto[1][group[found.new_left]]] = left * 4 + found.closes[found.new_left]
    codes[np.arange(len(right)) + upto[0][group[found.new_right] + 1]] = right * 4 + 2 + found.closes[found.new_right]
    written = _written()
    tokens = np.concatenate([[0], np.cumsum(found.new_left.astype(np.int64) + found.new_right)])
    bounds = tokens[np.concatenate([[0], found.ends])].tolist()
    return ["".join(map(written.__getitem__, codes[low:high].tolist()))[:-1] for low, high in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def _written() -> list[str]:
    return [f"{i}{sign}" for i in range(UNREADABLE) for sign in (",", "|", ",", ";")]


class PerfectHash:
    """Numbers distinct keys from 0 on without gaps.

    Each level hashes the keys left over to twice as many places.  Keys
    alone at their place stay there; the others go to the next level.  A
    key's number is how many places are taken before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        taken = 0
        while len(keys):
            size = 2 * len(keys) + 64
            place = self._place(keys, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            bits = np.packbits(np.pad(alone, (0, -size % 64)), bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits) + taken
            self.levels.append((size, bits, before.astype(np.int32)))
            taken += int(alone.sum())
            keys = keys[~alone[place]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; those of unknown keys mean nothing."""
        found, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.levels):
            place = self._place(keys[left], level, size)
            word, bit = bits[place >> 6], (place & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) != 0
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[here]] = (before[place >> 6] + np.bitwise_count(below))[here]
            left = left[~here]
        return found


@dataclass
class PairCounts:
    """Counts of id pairs, at the numbers of their perfect hash."""

    numbers: PerfectHash
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PairCounts:
        numbers = PerfectHash(keys)
        ordered = np.empty_like(keys)
        ordered[numbers(keys)] = keys
        return cls(numbers, ordered, np.zeros(len(keys), np.int64))

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the keys, and which of them are known."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        number = self.numbers(keys)
        return number, self.keys[number] == keys


def pair_keys(found: Links) -> np.ndarray:
    return found.left << 16 | found.right


def encoded(documents: DataFrame, left: str, right: bytes, doc_id: str, text: str) -> DataFrame:
    """Rows (doc_id, a, b, n_best, count_sum): both sides' ids as 16-bit numbers."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), whole_text(text).cast("binary").alias("text"))
    bad = array("H", [UNREADABLE]).tobytes()

    def readable(ids: bytes) -> bool:
        at = ids.find(bad)
        while at > 0 and at % 2:  # between two ids
            at = ids.find(bad, at + 1)
        return at < 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = byte_level(left), pieces_of(right)
        for piece in in_pieces(batches, "text", 4_000_000):
            parts = [chunks(t) for t in raw_bytes(piece.column("text"))]
            pairs = [pair if readable(pair[0]) and readable(pair[1]) else (b"", b"")
                     for pair in zip(*(side.memo.joined(parts) for side in sides))]
            zero = pa.array(np.zeros(len(pairs), np.int64))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), *(pa.array(side, pa.binary()) for side in zip(*pairs)), zero, zero],
                ["doc_id", "a", "b", "n_best", "count_sum"])

    return rows.mapInArrow(encode, f"doc_id {dict(rows.dtypes)['doc_id']}, a binary, b binary, "
                                   "n_best long, count_sum long")


def _linked(batches: Iterator[pa.RecordBatch], sizes: tuple[np.ndarray, np.ndarray]
            ) -> Iterator[tuple[pa.RecordBatch, list[bytes], list[bytes], Links]]:
    for piece in in_pieces(batches, "a", 1_500_000):
        a, b = raw_bytes(piece.column("a")), raw_bytes(piece.column("b"))
        yield piece, a, b, links(a, b, sizes)


def summed_as_tree(vectors: DataFrame) -> DataFrame:
    """Sum rows (block, node, counts) of each block, at most ``FANOUT`` in a group at first."""
    def total(rows: pa.Table) -> pa.Table:
        counts = np.zeros(BLOCK, np.int64)
        for one in rows.column("counts"):
            counts += np.frombuffer(one.as_buffer(), np.int64)
        return pa.table({"block": rows.column("block")[:1], "node": rows.column("node")[:1],
                         "counts": pa.array([counts.tobytes()], pa.binary())})

    for _ in range(3):
        parent = vectors.withColumn("node", F.expr(f"node div {FANOUT}"))
        vectors = parent.groupBy("block", "node").applyInArrow(total, vectors.schema)
    return vectors


def align(documents: DataFrame, folder: str, *, byte_vocabulary: str, piece_model: str,
          pass_pairs: int = 8_000_000, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups).

    ``byte_vocabulary`` is the path of a byte-level ``tokenizers`` file, the
    left side; ``piece_model`` that of a ``sentencepiece`` model, the right
    side.  A pair's count is how many documents link it.  ``n_best`` counts
    the links whose pair has the highest count of its left id, and
    ``count_sum`` adds up the counts of all links.
    """
    with open(byte_vocabulary, encoding="utf-8") as file, open(piece_model, "rb") as model:
        left, right = file.read(), model.read()
    sizes = byte_level(left).sizes, pieces_of(right).sizes
    rows = stored(encoded(documents, left, right, doc_id, text), folder, "tokens")

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, found in _linked(batches, sizes):
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(pair_keys(found)))], ["pair"])

    pairs = stored(rows.mapInArrow(distinct, "pair long").distinct(), folder, "pairs")
    passes = max(1, -(-pairs.count() // pass_pairs))
    for number in range(passes):
        own = pairs.where(F.expr(f"shiftright(pair, 16) % {passes} = {number}"))
        table = PairCounts.of(own.toArrow().column("pair").to_numpy())
        counted = summed_as_tree(_counted(rows, table, sizes)).select("block", "counts").toArrow().to_pylist()
        for row in counted:
            low = row["block"] * BLOCK
            part = table.counts[low:low + BLOCK]
            part += np.frombuffer(row["counts"], np.int64)[:len(part)]
        rows = _looked_up(rows, table, sizes, last=number == passes - 1)
        if number < passes - 1:
            rows = stored(rows, folder, f"pass-{number}")
    return rows


def _counted(rows: DataFrame, table: PairCounts, sizes: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Rows (block, node, counts): in how many documents of a task each pair is linked."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(-(-len(table.keys) // BLOCK) * BLOCK, np.int64)
        for _, _, _, found in _linked(batches, sizes):
            text = np.repeat(np.arange(len(found.ends)), np.diff(found.ends, prepend=0))
            once = np.unique(text << 32 | pair_keys(found)) & 0xFFFFFFFF
            place, known = table.places(once)
            np.add.at(counts, place[known], 1)
        part = TaskContext.get().partitionId()
        for block, values in enumerate(counts.reshape(-1, BLOCK)):
            if values.any():
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block], pa.int32()), "node": pa.array([part], pa.int64()),
                    "counts": pa.array([values.tobytes()], pa.binary())})
    return rows.mapInArrow(count, "block int, node long, counts binary")


def _looked_up(rows: DataFrame, table: PairCounts, sizes: tuple[np.ndarray, np.ndarray], last: bool) -> DataFrame:
    """Add the counts of this pass to each document; the last pass also describes its groups."""
    best = np.zeros(UNREADABLE, np.int64)
    np.maximum.at(best, table.keys >> 16, table.counts)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, a, b, found in _linked(batches, sizes):
            place, known = table.places(pair_keys(found))
            counts = np.where(known, table.counts[place], 0) if len(table.counts) else np.zeros(len(known), np.int64)

            def per_text(values: np.ndarray) -> np.ndarray:
                upto = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
                return np.diff(upto[found.ends], prepend=0)

            columns = {"n_best": piece.column("n_best").to_numpy() + per_text(known & (counts == best[found.left])),
                       "count_sum": piece.column("count_sum").to_numpy() + per_text(counts)}
            if last:
                described = {"n_a": [len(x) // 2 for x in a], "n_b": [len(x) // 2 for x in b],
                             "n_groups": per_text(found.closes), "n_links": np.diff(found.ends, prepend=0)}
                columns = described | columns | {"groups": group_texts(found)}
            else:
                columns = {"a": piece.column("a"), "b": piece.column("b")} | columns
            yield pa.RecordBatch.from_pydict({"doc_id": piece.column("doc_id"), **columns})

    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(look_up, f"doc_id {kind}, " + (
        "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string" if last
        else "a binary, b binary, n_best long, count_sum long"))
