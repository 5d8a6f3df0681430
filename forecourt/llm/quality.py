"""Text quality by a factorisation machine.

Features of a text are its words, hashed to a fixed number of buckets and
scaled to unit length, and a few figures: shares of capitals, digits,
marks and spaces, how far words repeat, their mean length, line length, and
the text's recorded length.  A factorisation machine gives every feature a
weight and a short vector; each pair of features interacts by the product
of their vectors.  With s = sum(v x) the sum over all pairs is
(|s|^2 - sum(|v x|^2)) / 2, so a text is scored in time linear in its words.

The machine is trained in numpy on at most ``sample_rows`` labelled rows,
drawn by a hash of their id.

Defined results: null and empty texts have no words and are scored by the
figures alone; a missing recorded length counts as the text's own; without
any labelled row every score is 0.5; repeated rows get the same score.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.text import whole_text

BUCKETS = 1 << 15
FACTORS = 8
FIGURES = 10
_MARKS = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])


def features(text: bytes, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text."""
    counts = Counter(text.lower().split())
    n_words = sum(counts.values())
    hashed = np.fromiter((zlib.crc32(w) & (BUCKETS - 1) for w in counts), np.int32, len(counts))
    values = np.fromiter(counts.values(), np.float32, len(counts))
    if n_words:
        values /= np.sqrt((values * values).sum())
    held = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(1, len(text))
    length = len(text.decode(errors="ignore")) if n_chars is None else max(0, n_chars)
    figures = np.array([
        1.0, held[65:91].sum() * 2, held[48:58].sum() * 4, held[_MARKS].sum() * 4,
        held[124] * 10, held[9:14].sum() * 10, len(counts) / max(1, n_words),
        max(counts.values(), default=0) / max(1, n_words),
        len(text) / max(1, n_words) / 10, np.log1p(length) / 10], np.float32)
    return (np.concatenate([hashed, np.arange(BUCKETS, BUCKETS + FIGURES, dtype=np.int32)]),
            np.concatenate([values, np.minimum(figures, 3)]))


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows laid end to end."""
        return 1 / (1 + np.exp(-np.clip(self._sums(index, value, starts)[0], -30, 30)))

    def _sums(self, index, value, starts):
        scaled = self.vectors[index] * value[:, None]
        total = np.add.reduceat(scaled, starts, axis=0)
        pairs = (total ** 2 - np.add.reduceat(scaled ** 2, starts, axis=0)).sum(axis=1) / 2
        return (self.bias + np.add.reduceat(self.weights[index] * value, starts) + pairs,
                total, scaled)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, *, epochs: int = 12,
          batch: int = 64, rate: float = 0.01, decay: float = 1e-4,
          seed: int = 9) -> FactorisationMachine:
    """Fit to labels of 0 and 1 by Adam on the logistic loss."""
    size = BUCKETS + FIGURES
    rng = np.random.default_rng(seed)
    machine = FactorisationMachine(0.0, np.zeros(size, np.float32),
                                   rng.normal(0, 0.02, (size, FACTORS)).astype(np.float32))
    held = np.concatenate([machine.weights[:, None], machine.vectors], axis=1)
    first, second = np.zeros_like(held), np.zeros_like(held)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            index = np.concatenate([rows[i][0] for i in chosen])
            value = np.concatenate([rows[i][1] for i in chosen])
            sizes = np.array([len(rows[i][0]) for i in chosen])
            starts = np.cumsum(sizes) - sizes
            machine.weights, machine.vectors = held[:, 0], held[:, 1:]
            raw, total, scaled = machine._sums(index, value, starts)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) / len(chosen)
            spread = np.repeat(error, sizes) * value
            own = np.repeat(total, sizes, axis=0) - scaled
            grad = np.stack([np.bincount(index, spread, size)]
                            + [np.bincount(index, spread * own[:, k], size) for k in range(FACTORS)], 1)
            grad += decay * held
            step += 1
            first += 0.1 * (grad - first)
            second += 0.001 * (grad * grad - second)
            held -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return FactorisationMachine(0.0, held[:, 0].copy(), held[:, 1:].copy())


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(t, n) for t, n in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([r[0] for r in rows], pa.list_(pa.int32())),
             pa.array([r[1] for r in rows], pa.list_(pa.float32()))], ["label", "index", "value"])


def learn(documents: DataFrame, labels: DataFrame, *, sample_rows: int = 6000,
          doc_id: str = "doc_id", text: str = "text", length: str = "n_chars",
          label: str = "quality") -> FactorisationMachine | None:
    """Train on a bounded sample of the labelled documents; None if there is none."""
    chosen = (labels.where(F.col(label).isNotNull())
              .select(F.col(doc_id).alias("__id"), F.col(label).cast("int").alias("__label"))
              .orderBy(F.xxhash64("__id"), "__id").limit(sample_rows))
    # Bounded by sample_rows, so it can be sent to every task.
    joined = (documents.join(F.broadcast(chosen), F.col(doc_id) == F.col("__id"))
              .select("__label", whole_text(text).cast("binary"), F.col(length).cast("long")))
    found = joined.mapInArrow(_featured, "label int, index array<int>, value array<float>").toArrow()
    if not found.num_rows:
        return None
    rows = [(np.array(i, np.int32), np.array(v, np.float32))
            for i, v in zip(found.column("index").to_pylist(), found.column("value").to_pylist())]
    truth = found.column("label").to_numpy()
    order = sorted(range(len(rows)), key=lambda i: (len(rows[i][0]), rows[i][0].tobytes(), truth[i]))
    return train([rows[i] for i in order], truth[order])


def score(documents: DataFrame, machine: FactorisationMachine | None, *, text: str = "text",
          length: str = "n_chars", name: str = "score") -> DataFrame:
    """``documents`` with the probability that a text is of good quality."""
    kept = documents.select([c for c in documents.columns if c != name])
    if machine is None:
        return kept.withColumn(name, F.lit(0.5))

    @F.pandas_udf("double")
    def quality(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, lengths in batches:
            out = []
            for at in range(0, len(texts), 256):
                rows = [features(t, None if n != n or n is None else int(n)) for t, n in
                        zip(texts.iloc[at:at + 256], lengths.iloc[at:at + 256])]
                sizes = np.array([len(r[0]) for r in rows])
                out.append(machine.scores(np.concatenate([r[0] for r in rows]),
                                          np.concatenate([r[1] for r in rows]),
                                          np.cumsum(sizes) - sizes))
            yield pd.Series(np.concatenate(out).astype(float) if out else [], dtype=float)

    return kept.withColumn(name, quality(whole_text(text).cast("binary"), F.col(length).cast("double")))
