"""Drop lines that recur across documents, with a levelled index of line hashes.

The index is a set of runs: Parquet tables sorted by line hash, each
holding how many documents of some batches have the line.  A new batch is
merge-joined against the runs only to leave out lines already known to be
frequent (an anti-join); the rest of its counts are added as a run of
their own on level 0.  When a level has ``fanout`` runs, they are merged
into one run of the next level, so a batch never meets more than
``fanout`` runs a level, and each count is rewritten once a level.

Documents then lose every line whose count over all runs reaches
``min_docs``.  A line's key is the line stripped of ASCII white space with
A-Z lower-cased, held as two independent 64-bit hashes.

Defined results: a null or empty text is one empty line; lines whose key
is shorter than ``min_key`` code points are never dropped; a line repeated
within a document counts once; each row counts as a document, and rows
that share an id lose the same lines anyway, since dropping depends on
the line alone.  Other columns pass through untouched, but for any named
like one of the two counts added.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.text import SPACES, ascii_lower, stored, strip_spaces, whole_text

HASH = ("h1", "h2")


def key_hash(key: Column) -> Column:
    """128 bits of a line's key: two hashes with different seeds."""
    return F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_hashes(text: Column, min_key: int = 1) -> Column:
    """The distinct key hashes of a text's lines, short keys left out."""
    keys = F.filter(F.transform(lines_of(ascii_lower(text)), strip_spaces), lambda key: F.char_length(key) >= min_key)
    # Distinct as strings, for which Spark keeps a hash set; structs are compared with one another.
    return F.transform(F.array_distinct(keys), key_hash)


_SEED = 42  # of Spark's xxhash64
_SEED_AFTER_ONE = xxhash.xxh64_intdigest((1).to_bytes(4, "little"), _SEED)


def without_lines(text: str, dropped: set[tuple[int, int]]) -> list[str]:
    """The lines whose key has none of the hashes, given as unsigned numbers."""
    def keeps(line: str) -> bool:
        key = line.strip(SPACES).encode().lower()
        return (xxhash.xxh64_intdigest(key, _SEED), xxhash.xxh64_intdigest(key, _SEED_AFTER_ONE)) not in dropped
    return [line for line in text.split("\n") if keeps(line)]


def _cut(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    """Kept lines, joined and counted; null where the text is null."""
    kept = [None if text is None else without_lines(text, set(zip(*(h.view(np.uint64).tolist() for h in hashes))))
            for text, *hashes in zip(texts, first, second)]
    return pd.DataFrame({"text": [None if k is None else "\n".join(k) for k in kept],
                         "n": pd.array([None if k is None else len(k) for k in kept], "Int64")})


class LineIndex:
    """Levelled runs of (h1, h2, n_docs) in a shared folder.

    ``runs`` lists the run folders of each level; passing it to a new
    index over the same folder carries on where another left off.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int, fanout: int = 4,
                 runs: list[list[str]] | None = None, next_run: int = 0) -> None:
        self.spark, self.folder, self.min_docs, self.fanout = spark, folder, min_docs, fanout
        self.runs = runs or []
        self.next_run = next_run

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("h1 long, h2 long, n_docs long").parquet(*paths)

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}/run-{self.next_run}"
        counts.sortWithinPartitions(*HASH).write.parquet(path)
        self.next_run += 1
        while len(self.runs) <= level:
            self.runs.append([])
        self.runs[level].append(path)

    def add(self, hashes: DataFrame) -> None:
        """Count a batch: one (h1, h2) row per document and distinct line."""
        counts = hashes.groupBy(*HASH).agg(F.count(F.lit(1)).alias("n_docs"))
        known = [p for level in self.runs for p in level]
        if known:
            settled = self._read(known).where(F.col("n_docs") >= self.min_docs).select(*HASH)
            counts = counts.join(settled, list(HASH), "left_anti")
        self._write(counts, 0)
        level = 0
        while len(self.runs[level]) >= self.fanout:
            merged, self.runs[level] = self.runs[level], []
            self._write(self._summed(merged), level + 1)
            level += 1

    def _summed(self, paths: list[str]) -> DataFrame:
        return self._read(paths).groupBy(*HASH).agg(F.sum("n_docs").alias("n_docs"))

    def frequent(self) -> DataFrame:
        """Hashes of the lines found in at least ``min_docs`` documents."""
        known = [p for level in self.runs for p in level]
        return self._summed(known).where(F.col("n_docs") >= self.min_docs).select(*HASH)


def drop_frequent_lines(documents: DataFrame, folder: str, *, min_docs: int = 10,
                        min_key: int = 1, batches: int = 4, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """``documents`` with frequent lines cut from the text, plus n_lines and n_dropped.

    The hashes of all lines are written once, dealt into ``batches`` that
    the index takes in turn.
    """
    spark = documents.sparkSession
    whole = whole_text(text)
    hashes = (documents
              .select(F.col(doc_id).alias("__line_doc"), F.explode(line_hashes(whole, min_key)).alias("h"))
              .select("__line_doc", "h.h1", "h.h2",
                      F.pmod(F.hash("__line_doc"), F.lit(batches)).alias("batch")))
    path = f"{folder}/hashes"
    hashes.write.partitionBy("batch").parquet(path)
    hashes = spark.read.schema(hashes.schema).parquet(path)

    index = LineIndex(spark, f"{folder}/index", min_docs)
    for batch in range(batches):
        index.add(hashes.where(F.col("batch") == batch))

    # As a table of its own, so that a very common line's rows can be split or broadcast to.
    frequent = stored(index.frequent(), folder, "frequent")
    dropped = stored(hashes.join(frequent, list(HASH), "left_semi")
                     .groupBy("__line_doc")
                     .agg(F.collect_set(F.struct(*HASH)).alias("__line_drops")), folder, "dropped")

    # A short key may share its hash with no dropped line: those were never counted.
    # A merge join at every size: the texts are shuffled once, never broadcast to.
    # Only texts that lose lines are sent to Python.
    left = F.pandas_udf(_cut, "text string, n long")
    cut = (documents.join(dropped.hint("merge"), F.col(doc_id).eqNullSafe(F.col("__line_doc")), "left")
           .withColumn("__line_kept", left(F.when(F.col("__line_drops").isNotNull(), whole),
                                           F.col("__line_drops.h1"), F.col("__line_drops.h2"))))
    n_lines = F.size(lines_of(whole)).cast("long")
    return cut.select(
        *[F.coalesce("__line_kept.text", whole).alias(c) if c == text else documents[c]
          for c in documents.columns if c not in ("n_lines", "n_dropped")],
        n_lines.alias("n_lines"),
        F.coalesce(n_lines - F.col("__line_kept.n"), F.lit(0)).cast("long").alias("n_dropped"))
