"""Near-duplicate texts by SimHash and a Gray-order hierarchical index.

A text's fingerprint has 64 bits; each is the majority of that bit over the
XXH64 hashes of its word shingles.  Two texts are linked when their
fingerprints differ in at most ``max_bits`` bits, and the classes are the
connected components of those links.

The index finds all links without comparing all pairs:

- Upper nodes.  The 64 bits are cut into ``max_bits + 2`` blocks.  Two
  linked fingerprints differ in at most ``max_bits`` of them, so they agree
  on at least two blocks whole.  Every pair of blocks is a mask, and the
  fingerprints that share the bits under a mask form a group; Spark deals
  the groups to tasks.
- Lower nodes.  Within a group the fingerprints are sorted by Gray rank,
  where neighbours share long bit patterns, and cut into leaves.  A leaf
  keeps the bits all its members agree on.  A search adds up differences
  against those first and skips the whole leaf once they exceed the limit.

Copies are collapsed first: the index holds each distinct fingerprint once,
so a huge group of equal texts is one entry.  A group returns a spanning
forest of its links, at most one link per member, never all pairs.

Defined results: a text without words, null included, has fingerprint 0
and is linked like any other; a text of fewer words than a shingle is one
shingle; rows that repeat an id keep one fingerprint each and share the
component that the smallest id reaches.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.components import component_roots
from forecourt.llm.text import stored, whole_text

HASH_SEED = 42
LEAF = 64
SMALL_GROUP = 24


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text as an unsigned 64-bit number."""
    found = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not found:
        return 0
    joined = b" ".join(found)
    if len(found) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    stops = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = np.concatenate(([0], stops[:-1]))[:len(found) - shingle_words + 1]
    stops = stops[shingle_words - 1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts.tolist(), stops.tolist())], np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(documents: DataFrame, *, shingle_words: int = 4, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Rows (doc_id, print): the fingerprint's bits as a signed long."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(1)
            prints = np.fromiter((fingerprint(raw[i].as_buffer().to_pybytes(), shingle_words)
                                  for i in range(len(raw))), np.uint64, len(raw))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "print"])

    chosen = documents.select(F.col(doc_id).alias("doc_id"),
                              whole_text(text).cast("binary").alias("text"))
    kind = dict(chosen.dtypes)["doc_id"]
    return chosen.mapInArrow(scan, f"doc_id {kind}, print long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in the reflected Gray code."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _small_group_links(prints: np.ndarray, group: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links within groups of a few members each, all groups at once."""
    links = []
    for step in range(1, SMALL_GROUP):
        if step >= len(prints):
            break
        a, b = prints[:-step], prints[step:]
        near = (group[:-step] == group[step:]) & (np.bitwise_count(a ^ b) <= max_bits)
        links.append(np.stack([a[near], b[near]]))
    return links


def group_forest(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """A spanning forest of the links within one group of distinct fingerprints.

    Members are reached from one another breadth first.  Each is looked up
    once and leaves the index when found, so the work follows the members
    rather than their pairs.
    """
    prints = prints[np.argsort(gray_rank(prints))]
    n_leaves = -(-len(prints) // LEAF)
    padded = np.concatenate([prints, np.full(n_leaves * LEAF - len(prints), prints[-1])])
    leaves = padded.reshape(n_leaves, LEAF)
    ones, zeros = np.bitwise_and.reduce(leaves, axis=1), np.bitwise_or.reduce(leaves, axis=1)
    shared = ~(ones ^ zeros)
    waiting = np.zeros(leaves.shape, bool)
    waiting.reshape(-1)[:len(prints)] = True
    full = np.minimum(LEAF, len(prints) - np.arange(n_leaves) * LEAF)
    links: list[tuple[int, int]] = []
    for first in range(len(prints)):
        leaf, place = divmod(first, LEAF)
        if not waiting[leaf, place]:
            continue
        waiting[leaf, place] = False
        full[leaf] -= 1
        queue = [leaves[leaf, place]]
        while queue:
            sought = queue.pop()
            # Differences in the bits a leaf shares hold for all its members.
            open_leaves = np.flatnonzero(
                (np.bitwise_count((sought ^ ones) & shared) <= max_bits) & (full > 0))
            near = (np.bitwise_count(leaves[open_leaves] ^ sought) <= max_bits) & waiting[open_leaves]
            rows, places = np.nonzero(near)
            if len(rows):
                rows = open_leaves[rows]
                waiting[rows, places] = False
                np.subtract.at(full, rows, 1)
                found = leaves[rows, places]
                links += [(sought, other) for other in found]
                queue += list(found)
    return np.array(links, np.uint64).reshape(-1, 2).T


def _linked(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links of the groups in a partition sorted by mask and shared bits."""
    kept_mask = kept_bits = None
    kept: list[np.ndarray] = []  # members of the group still open at a batch's end

    def out(links: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if links and (both := np.concatenate(links, axis=1)).size:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(side).view(np.int64)) for side in both], ["a", "b"])

    def closed() -> Iterator[pa.RecordBatch]:
        members = np.concatenate(kept)
        if len(members) > 1:
            yield from out([group_forest(members, max_bits)])

    for batch in batches:
        if not batch.num_rows:
            continue
        mask, bits, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        prints = np.ascontiguousarray(prints).view(np.uint64)
        new = np.flatnonzero((mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])) + 1
        edges = np.concatenate([[0], new, [len(prints)]])
        head = 0
        if kept:
            if (mask[0], bits[0]) == (kept_mask, kept_bits):
                kept.append(prints[:edges[1]])
                head = 1
                if len(edges) == 2:
                    continue
            yield from closed()
        sizes = np.diff(edges)
        tail = len(sizes) - 1
        small = np.repeat((sizes > 1) & (sizes <= SMALL_GROUP)
                          & (np.arange(len(sizes)) >= head) & (np.arange(len(sizes)) < tail), sizes)
        group = np.repeat(np.arange(len(sizes)), sizes)
        yield from out(_small_group_links(prints[small], group[small], max_bits))
        for i in np.flatnonzero(sizes > SMALL_GROUP):
            if head <= i < tail:
                yield from out([group_forest(prints[edges[i]:edges[i + 1]], max_bits)])
        kept_mask, kept_bits, kept = mask[-1], bits[-1], [prints[edges[tail]:]]
    if kept:
        yield from closed()


def index_masks(max_bits: int) -> list[int]:
    """Bit masks of which linked fingerprints agree on at least one whole."""
    n_blocks = max_bits + 2
    cuts = [64 * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one distinct fingerprint per row in column ``print``.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in index_masks(max_bits)])
    grouped = (prints.select("print", F.posexplode(masks).alias("mask", "bits"))
               .select("mask", F.col("print").bitwiseAND(F.col("bits")).alias("bits"), "print"))
    dealt = grouped.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
    return dealt.mapInArrow(lambda batches: _linked(batches, max_bits), "a long, b long")


def near_duplicates(documents: DataFrame, folder: str, *, shingle_words: int = 4,
                    max_bits: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint in hex, and its component_id."""
    prints = stored(fingerprints(documents, shingle_words=shingle_words, doc_id=doc_id, text=text),
                    folder, "prints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("least_id")),
                      folder, "distinct")
    roots = component_roots(links(distinct.select("print"), max_bits), folder)
    # Roots are the smallest fingerprints; components are named by the smallest id.
    members = (distinct.join(roots, F.col("print") == F.col("node"), "left")
               .select("print", "least_id", F.coalesce("root", "print").alias("root")))
    named = members.groupBy(F.col("root").alias("r")).agg(F.min("least_id").alias("component_id"))
    classes = stored(members.join(named, F.col("root") == F.col("r"))
                     .select(F.col("print").alias("p"), "component_id"), folder, "classes")
    return (prints.join(classes, F.col("print") == F.col("p"))
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))
