"""Scoring texts with a probabilistic suffix tree over words.

The tree predicts a token, a word or the end of a text, from the tokens
before it.  A context of up to ``depth`` tokens is a state of the tree if it
occurs ``least_count`` times in training and its next-token distribution
diverges from that of the context one token shorter.  A distribution is
smoothed by the one of the next shorter context, down to the plain word
frequencies.  A token is scored by the longest suffix of its history that is
a state.  Both limits are fixed figures, so the tree grows with the corpus.

Neither the tree nor the vocabulary is ever in one place.  Texts are dealt
evenly to blocks of a given size.  Each block asks for the corpus-wide counts of
its distinct word sequences, then for the divergence of its contexts, and
scores its texts from the answers.  Questions are grouped by ranges of
hashed sequences, and a block asks about a sequence once, however often it
occurs there, so a very common one is a single entry for each block.  Answers
come back in the order of the questions and need no keys of their own.

The divergence of a context is the mean, over its occurrences in training,
of the log-ratio of both distributions at the token that followed.  Blocks
can therefore add it up in parts.

Words are told apart by 64-bit hashes.  Longer sequences use as many bits as
keep the share of those with equal hashes below one in a million.

Defined results: null text is a text without words, which still ends;
tokens are words and one end per text; without training text every token is
unknown and both scores are zero; repeated rows count each time; extra
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.text import ascii_lower, stored, whole_text

END = xxhash.xxh64_intdigest(b"\n")  # no word is a line feed
STEP = np.uint64(0x9E3779B97F4A7C15)  # an odd factor that tells positions apart
GRAIN = 1000  # divergences are added up as whole thousandths, in any order
QUESTION = "length int, bucket long, block long, keys binary, figures binary"
ANSWER = "length int, bucket long, block long, figures binary, present long, total long"


def tokenized(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed tokens of all texts in a row, and each text's number of tokens."""
    split = pc.ascii_split_whitespace(texts.combine_chunks())
    words, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
    real = pc.greater(pc.binary_length(words), 0)
    owner = owner[real.to_numpy(zero_copy_only=False)]
    coded = words.filter(real).dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    sizes = np.bincount(owner, minlength=len(texts)) + 1
    tokens = np.full(sizes.sum(), END, np.uint64)
    tokens[np.arange(len(owner)) + owner] = hashes[coded.indices.to_numpy()]
    return tokens, sizes


@dataclass
class Sequences:
    """The distinct token sequences of one length in a block, and where they end."""

    keys: np.ndarray
    ends: np.ndarray
    which: np.ndarray

    def at_ends(self, figures: np.ndarray, size: int) -> np.ndarray:
        """Figures of the sequences, put at the tokens that end them; zero elsewhere."""
        out = np.zeros(size, figures.dtype)
        out[self.ends] = figures[self.which]
        return out

    def summed(self, figures: np.ndarray) -> np.ndarray:
        """Whole figures given for each token, added up for each sequence."""
        return np.bincount(self.which, figures[self.ends], len(self.keys)).astype(np.int64)


@dataclass
class Block:
    """The tokens of some texts: where each text starts, and each token's place in its text."""

    starts: np.ndarray
    place: np.ndarray
    training: np.ndarray
    sequences: list[Sequences]

    @classmethod
    def read(cls, texts: pa.Table, longest: int) -> Block:
        tokens, sizes = tokenized(texts.column("text"))
        starts = np.cumsum(sizes) - sizes
        place = np.arange(len(tokens), dtype=np.int32) - np.repeat(starts.astype(np.int32), sizes)
        keys, sequences = tokens, []
        for length in range(1, longest + 1):
            ends = np.flatnonzero(place >= length - 1).astype(np.int32)
            distinct, which = np.unique(keys[ends], return_inverse=True)
            sequences.append(Sequences(distinct, ends, which.astype(np.int32)))
            keys = np.concatenate([keys[:1], keys[:-1] * STEP + tokens[1:]])
        return cls(starts, place, np.repeat(texts.column("training").to_numpy() > 0, sizes), sequences)

    def chances(self, counts: list[np.ndarray], n_all: int, n_kinds: int, add: float,
                smoothing: float) -> Iterator[np.ndarray]:
        """Each token's probability after no context, one token, two tokens and so on.

        Where the text offers no context so long, the last figure stands.
        """
        context = self.sequences[0].at_ends(counts[0], len(self.place))
        chance = (context + add) / (n_all + add * (n_kinds + 1))
        yield chance
        for s, n in zip(self.sequences[1:], counts[1:]):
            before, context = np.append(0, context[:-1]), s.at_ends(n, len(self.place))
            chance = np.where(context + before > 0, (context + smoothing * chance) / (before + smoothing), chance)
            yield chance


def packed(figures: np.ndarray) -> bytes:
    """Eight-byte whole numbers, compressed with all first bytes before all second ones.

    Signed ones carry their sign in the last bit, so that small ones have few bytes in use.
    They are compressed here, not only on disk, as a block's questions and answers
    wait in memory.  How many there are comes first.
    """
    if figures.dtype == np.int64:
        figures = figures << 1 ^ figures >> 63
    planes = figures.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(figures).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(raw: bytes, kind: type = np.int64) -> np.ndarray:
    planes = pa.decompress(memoryview(raw)[4:], 8 * int.from_bytes(raw[:4], "little"), "zstd")
    figures = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    if kind is np.int64:
        return (figures >> np.uint64(1)).view(np.int64) ^ -(figures & np.uint64(1)).view(np.int64)
    return figures


def questions(block: int, length: int, keys: np.ndarray, figures: np.ndarray, buckets: int,
              spare_bits: int = 0) -> list[tuple]:
    """One row for each range of keys that the block has some of, with its share of the figures.

    The last ``spare_bits`` of the keys are left out.
    """
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(keys)]
    keys = keys >> np.uint64(spare_bits)
    return [(length, int(bucket[a]), block, packed(np.diff(keys[a:b], prepend=np.uint64(0))),
             packed(figures[a:b])) for a, b in pairwise(cuts) if b > a]


def answers(asked: pa.Table) -> pa.Table:
    """Add up the figures of all blocks for each key, and give each block the sums it asked for."""
    keys = [np.cumsum(unpacked(k, np.uint64), dtype=np.uint64) for k in asked.column("keys").to_pylist()]
    figures = np.concatenate([unpacked(f) for f in asked.column("figures").to_pylist()])
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(which, figures, len(distinct)).astype(np.int64)
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    once = np.arange(len(keys)) == 0
    return pa.table({
        "length": asked.column("length"), "bucket": asked.column("bucket"), "block": asked.column("block"),
        "figures": pa.array([packed(s) for s in np.split(sums[which], cuts)], pa.binary()),
        "present": once * np.count_nonzero(sums > 0), "total": once * sums.sum()})


def answered(known: pa.Table, length: int) -> np.ndarray:
    """A block's answers for one length, in the order of its keys."""
    rows = known.filter(pc.equal(known.column("length"), length)).sort_by("bucket")
    return np.concatenate([np.empty(0, np.int64), *map(unpacked, rows.column("figures").to_pylist())])


def file_rows() -> Column:
    """A number for each row read from files, the same on every read."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of a write when it ends, not at some later clean-up."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def score(documents: DataFrame, folder: str, *, row: Column, training: Column, depth: int = 2,
          least_count: int = 2, min_divergence: float = 0.3, smoothing: float = 16.0, add: float = 0.1,
          block_bytes: int = 6 << 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, n_tokens, n_known, train_tokens, base_score, score).

    ``training`` marks the rows to learn from.  ``row`` numbers the rows,
    the same on every read; it deals them to blocks of about ``block_bytes``
    of text, which a task holds in memory.  ``base_score`` is that of a
    plain word-frequency model with ``add`` counts added to each word.
    ``smoothing`` is the weight, in occurrences, of the shorter context.
    """
    n_bytes = documents.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    blocks = 1 + n_bytes // block_bytes
    spare_bits = max(0, 64 - 20 - n_bytes.bit_length())
    rows = documents.select(F.col(doc_id).alias("doc_id"),
                            F.coalesce(F.pmod(row.cast("long"), F.lit(blocks)), F.lit(0)).cast("long").alias("block"),
                            ascii_lower(whole_text(text)).alias("text"), training.cast("long").alias("training"))
    texts = rows.groupBy("block")

    def ask_counts(texts: pa.Table) -> pa.Table:
        block, number = Block.read(texts, depth + 1), texts.column("block")[0].as_py()
        return as_table([row for length, s in enumerate(block.sequences, 1)
                         for row in questions(number, length, s.keys, s.summed(block.training), blocks,
                                          spare_bits if length > 1 else 0)])

    with brief_shuffles(documents.sparkSession):
        counted = stored(texts.applyInArrow(ask_counts, QUESTION).groupBy("length", "bucket")
                         .applyInArrow(answers, ANSWER), folder, "counts")
    n_all, n_kinds = counted.where("length = 1").agg(
        F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("present"), F.lit(0))).first()

    def ask_divergence(texts: pa.Table, known: pa.Table) -> pa.Table:
        block, number = Block.read(texts, depth + 1), texts.column("block")[0].as_py()
        counts = [answered(known, length) for length in range(1, depth + 2)]
        chances = block.chances(counts, n_all, n_kinds, add, smoothing)
        out = []
        for length, (shorter, longer) in enumerate(pairwise(chances), 1):
            gain = np.rint((np.log(longer / shorter) - min_divergence) * GRAIN) * block.training
            gain[block.place < length] = 0
            contexts, often = block.sequences[length - 1], counts[length - 1] >= least_count
            # The context ends one token before the token it predicts.
            sums = contexts.summed(np.append(gain[1:], 0))
            out += questions(number, -length, contexts.keys[often], sums[often], blocks, spare_bits)
        return as_table(out)

    with brief_shuffles(documents.sparkSession):
        diverging = stored(texts.cogroup(counted.groupBy("block")).applyInArrow(ask_divergence, QUESTION)
                           .groupBy("length", "bucket").applyInArrow(answers, ANSWER), folder, "divergence")

    def scored(texts: pa.Table, known: pa.Table) -> pa.Table:
        block = Block.read(texts, depth + 1)
        counts = [answered(known, length) for length in range(1, depth + 2)]
        chances = block.chances(counts, n_all, n_kinds, add, smoothing)
        base = best = next(chances)
        for length, chance in enumerate(chances, 1):
            contexts, state = block.sequences[length - 1], counts[length - 1] >= least_count
            state[state] = answered(known, -length) >= 0
            after = np.append(False, contexts.at_ends(state, len(base))[:-1]) & (block.place >= length)
            best = np.where(after, chance, best)
        seen = block.sequences[0].at_ends(counts[0] > 0, len(base)).astype(np.int64)
        return pa.table({"doc_id": texts.column("doc_id"),
                         "n_tokens": np.diff(block.starts, append=len(base)),
                         "n_known": np.add.reduceat(seen, block.starts),
                         "base_score": np.add.reduceat(np.log10(base), block.starts),
                         "score": np.add.reduceat(np.log10(best), block.starts)})

    kind = dict(rows.dtypes)["doc_id"]
    return (texts.cogroup(counted.unionByName(diverging).groupBy("block"))
            .applyInArrow(scored, f"doc_id {kind}, n_tokens long, n_known long, base_score double, "
                                  "score double")
            .withColumn("train_tokens", F.lit(n_all).cast("long")))


def as_table(rows: list[tuple]) -> pa.Table:
    """Questions as an Arrow table."""
    kinds = {"length": pa.int32(), "bucket": pa.int64(), "block": pa.int64(), "keys": pa.binary(),
             "figures": pa.binary()}
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), columns)})
