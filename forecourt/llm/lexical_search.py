"""Rank documents for query texts by their shared terms, exactly.

A document scores the sum, over the query's terms, of the term's weight
(rarer terms weigh more) times its impact in the document (more occurrences
add less and less, and long documents count down).  That is an inner
product of two vectors, searched as follows:

- Every document becomes a vector over the terms that occur in queries.
  The vectors are stored in order of their length, longest first.
- They are searched in buckets of falling length.  A bucket can't hold
  anything for a query if its greatest length times the query's own length
  stays below the score of the query's ``top``-th best document so far
  (Cauchy-Schwarz).  Between the rounds that bound is a filter on the stored
  vectors, so whole files are skipped.
- Inside a bucket the query's heaviest terms are looked at first.  What
  they give, and the greatest that the rest of both vectors can add, bounds
  the score.
- Documents that pass are scored anew in 64-bit integers.

Bounds are rounded up, so no document that belongs in the result is lost.

Queries are taken in passes of about ``pass_bytes``, so any number of them
can be ranked; documents stay distributed.

Defined results: terms are runs of ASCII letters and digits and characters
beyond ASCII, A-Z lower-cased; null and blank texts have no terms and no
rank; equal scores are ordered by ascending id, null last; repeated
documents rank each; equal query rows count once; a query without a
scoring document has no rows; extra columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.pieces import in_pieces, raw_bytes
from forecourt.llm.text import stored, whole_text

# Bytes that separate terms become spaces, A-Z lower case.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
IMPACT = 1_000_000_000  # an impact is below a thousandth of this
LENGTH_SHARE = 75  # how much of the length correction follows the document's length, in percent
BUCKET = 4096
EDGES = (0.97, 0.8)  # shares of the vectors that are shorter than those of the first rounds
_SLACK = 1 + 1e-9


def terms(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


def postings(documents: DataFrame, vocabulary: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """Rows (doc_id, n, terms, counts) of all documents with a term.

    ``n`` counts all terms; ``terms`` lists only those of ``vocabulary``, by
    their numbers, which start at 1.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), whole_text(text).cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in in_pieces(batches, "text", 4_000_000):
            sizes, known = [], []
            for words in map(terms, raw_bytes(piece.column("text"))):
                sizes.append(len(words))
                known.append(list(filter(None, map(vocabulary.get, words))))
            owner = np.repeat(np.arange(len(known)), [len(k) for k in known])
            flat = np.fromiter(chain.from_iterable(known), np.int64, len(owner))
            keys, counts = np.unique(owner << 32 | flat, return_counts=True)
            ends = np.searchsorted(keys, np.arange(len(known) + 1) << 32).astype(np.int32)
            numbers = pa.array((keys & 0xFFFFFFFF).astype(np.int32))
            batch = pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, numbers),
                 pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int64)))],
                ["doc_id", "n", "terms", "counts"])
            yield batch.filter(pc.greater(batch.column("n"), 0))

    return rows.mapInArrow(count, f"doc_id {dict(rows.dtypes)['doc_id']}, n long, terms array<int>, "
                                  "counts array<long>")


@dataclass
class Collection:
    """What ranking needs to know of all documents: size, terms in all, weight of each term."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, counts: np.ndarray, n: np.ndarray) -> np.ndarray:
        correction = 100 - LENGTH_SHARE + LENGTH_SHARE * n * self.documents // self.terms
        return IMPACT * counts // (1000 * counts + 8 * correction)


def collection(rows: DataFrame, size: int) -> Collection:
    """Figures of the whole table; ``size`` bounds the numbers of terms."""
    documents, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(size, np.int64)
    found = rows.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[found.column("term").to_numpy()] = found.column("count").to_numpy()
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    return Collection(documents, max(total, 1), weights)


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column end to end, and where each list begins and ends."""
    ends = column.offsets.to_numpy()
    return column.values.to_numpy()[ends[0]:ends[-1]], ends - ends[0]


def vectors(rows: DataFrame, figures: Collection) -> DataFrame:
    """Rows (doc_id, length, terms, impacts) in order of falling length."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term, ends = _lists(batch.column("terms"))
            counts, _ = _lists(batch.column("counts"))
            impact = figures.impacts(counts, np.repeat(batch.column("n").to_numpy(), np.diff(ends)))
            squares = np.concatenate([[0], np.cumsum(figures.weights[term] * impact.astype(float) ** 2)])
            # Sums of neighbours may differ in their last digits; lengths are only compared with some slack.
            length = np.sqrt(np.maximum(np.diff(squares[ends]), 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(length), batch.column("terms"),
                 pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(impact))],
                ["doc_id", "length", "terms", "impacts"])

    kind = dict(rows.dtypes)["doc_id"]
    weighed = rows.where(F.size("terms") > 0).mapInArrow(
        weigh, f"doc_id {kind}, length double, terms array<int>, impacts array<long>")
    return (weighed.repartitionByRange(F.desc("length"), F.asc_nulls_last("doc_id"))
            .sortWithinPartitions(F.desc("length")))


class Bucket:
    """Some document vectors, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray) -> None:
        self.length = batch.column("length").to_numpy()
        self.term, self.ends = _lists(batch.column("terms"))
        self.impact, _ = _lists(batch.column("impacts"))
        order = np.argsort(self.term, kind="stable")
        self.by_term = np.searchsorted(self.term[order], np.arange(len(weights) + 1))
        self.owner = np.repeat(np.arange(len(self.length)), np.diff(self.ends))[order]
        self.value = (np.sqrt(weights[self.term]) * self.impact)[order]
        # Ties go to the smaller id.
        self.place = np.empty(len(self.length), np.int64)
        self.place[pc.array_sort_indices(batch.column("doc_id")).to_numpy()] = np.arange(len(self.length))

    def possible(self, query: Query, least: int) -> np.ndarray:
        """Documents that may score ``least`` by their coordinates at the query's heaviest terms."""
        spans = [slice(self.by_term[t], self.by_term[t + 1]) for t in query.focus]
        owner = np.concatenate([self.owner[s] for s in spans])
        value = np.concatenate([self.value[s] for s in spans])
        given = np.repeat(query.focus_values, [s.stop - s.start for s in spans])
        seen = np.bincount(owner, given * value, len(self.length))
        rest = self.length ** 2 * _SLACK - np.bincount(owner, value ** 2, len(self.length))
        bound = seen + query.rest * np.sqrt(np.maximum(rest, 0))
        return np.flatnonzero(bound * _SLACK + 1 >= least)

    def scores(self, query: Query, chosen: np.ndarray, scratch: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; each has a term."""
        scratch[query.terms] = query.factors
        sizes = np.diff(self.ends)[chosen]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.ends[chosen] - starts, sizes)
        found = np.add.reduceat(scratch[self.term[at]] * self.impact[at], starts)
        scratch[query.terms] = 0
        return found


class Query:
    """A query's terms with their integer factors, and its heaviest terms apart."""

    def __init__(self, counts: Counter[int], weights: np.ndarray) -> None:
        self.terms = np.fromiter(counts, np.int64, len(counts))
        times = np.fromiter(counts.values(), np.int64, len(counts))
        self.factors = times * weights[self.terms]
        values = times * np.sqrt(weights[self.terms])
        self.length = float(np.sqrt((values ** 2).sum()))
        heavy = np.argsort(-values, kind="stable")
        left = np.sqrt(np.maximum(self.length ** 2 - np.cumsum(values[heavy] ** 2), 0))
        n = int(np.argmax(left <= self.length / 2)) + 1
        self.focus, self.focus_values, self.rest = self.terms[heavy[:n]], values[heavy[:n]], float(left[n - 1])


def search(found: DataFrame, queries: list[Counter[int]], figures: Collection, least: np.ndarray,
           top: int) -> DataFrame:
    """Rows (query, doc_id, score) that may be among a query's best: at least ``least``, and above 0."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepared = [Query(q, figures.weights) for q in queries]
        best = np.repeat(least[:, None], top, axis=1)  # the highest scores met, the lowest of them first
        scratch = np.zeros(len(figures.weights), np.int64)
        reach = np.array([q.length for q in prepared])
        for batch in (whole.slice(at, BUCKET) for whole in batches for at in range(0, whole.num_rows, BUCKET)):
            bucket = Bucket(batch, figures.weights)
            numbers, rows, scores = [], [], []
            longest = bucket.length.max()
            for i in np.flatnonzero(reach * longest * _SLACK + 1 >= np.maximum(best[:, 0], 1)):
                chosen = bucket.possible(prepared[i], max(best[i, 0], 1))
                if not len(chosen):
                    continue
                score = bucket.scores(prepared[i], chosen, scratch)
                good = np.flatnonzero(score >= max(best[i, 0], 1))
                good = good[np.lexsort((bucket.place[chosen[good]], -score[good]))[:top]]
                best[i] = np.sort(np.concatenate([best[i], score[good]]))[-top:]
                numbers.append(np.full(len(good), i))
                rows.append(chosen[good])
                scores.append(score[good])
            if numbers:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(numbers), pa.int32()),
                     batch.column("doc_id").take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(scores))],
                    ["query", "doc_id", "score"])

    kind = dict(found.dtypes)["doc_id"]
    return found.mapInArrow(look, f"query int, doc_id {kind}, score long")


def _ranked(hits: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def best_documents(documents: DataFrame, queries: DataFrame, folder: str, *, top: int = 10,
                   pass_bytes: int = 16_000_000, doc_id: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the ``top`` documents of each query."""
    asked = queries.select(F.col(query_id).alias("item_id"),
                           whole_text(query_text).cast("binary").alias("text")).distinct()
    total = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-total // pass_bytes))
    result = None
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number)
        ranked = _one_pass(documents, part.orderBy("item_id", "text").toArrow(), f"{folder}/pass-{number}", top,
                           doc_id, text)
        result = ranked if result is None else result.unionByName(ranked)
    return result


def _one_pass(documents: DataFrame, asked: pa.Table, folder: str, top: int, doc_id: str, text: str) -> DataFrame:
    spark = documents.sparkSession
    words = [terms(t) for t in asked.column("text").to_pylist()]
    vocabulary = {word: i + 1 for i, word in enumerate(sorted(set(chain.from_iterable(words))))}
    queries = [Counter(map(vocabulary.__getitem__, w)) for w in words]
    rows = stored(postings(documents, vocabulary, doc_id, text), folder, "postings")
    figures = collection(rows, len(vocabulary) + 1)
    ordered = stored(vectors(rows, figures), folder, "vectors")

    kept = [i for i, q in enumerate(queries) if q]
    queries, least = [queries[i] for i in kept], np.zeros(len(kept), np.int64)
    reach = np.array([Query(q, figures.weights).length for q in queries])
    edges = [*ordered.approxQuantile("length", list(EDGES), 0.01), 0.0] if queries else [0.0]
    hits, above = None, float("inf")
    for round_, edge in enumerate(edges):
        # No query can find anything among vectors shorter than this.
        useful = float((np.maximum(least, 1) / np.maximum(reach, 1e-300)).min() / _SLACK - 1) if queries else 0.0
        bucket = ordered.where((F.col("length") >= max(edge, useful)) & (F.col("length") < above))
        new = stored(search(bucket, queries, figures, least, top), folder, f"round-{round_}")
        hits, above = new if hits is None else hits.unionByName(new), edge
        if edge:
            worst = _ranked(hits, top).where(F.col("rank") == top).select("query", "score").toArrow()
            least[worst.column("query").to_numpy()] = worst.column("score").to_numpy()
    names = spark.createDataFrame(pa.table({"query": pa.array(range(len(kept)), pa.int32()),
                                            "item_id": asked.column("item_id").take(pa.array(kept, pa.int64()))}))
    return (_ranked(hits, top).join(F.broadcast(names), "query")
            .select("item_id", "rank", "doc_id", "score"))
