"""Language identification with a small convolutional network over bytes.

The network reads fixed-length windows of a text's UTF-8 bytes.  Filters of
width 2, 3 and 4 slide over a window, the strongest response of each filter
is kept (max pooling), and a softmax layer turns those into languages.  A
text's languages are the mean over all of its windows, so any length is
read whole in bounded memory.

As the input of a filter is one byte of 256 at each place, a convolution is
a sum of table rows.  Scoring uses tables over byte pairs, which halves the
number of look-ups.

The network is trained in numpy on one window each of at most
``per_language`` different labelled texts a language, drawn by a hash of the
text.  Copies of a text count once.

Defined results: null text, and text without a letter, is ``und`` with
score 0, as is every text when nothing is labelled; rows without a label
are never learned from; repeated rows get the same answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.text import whole_text

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
UNDETERMINED = "und"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WINDOWS_AT_ONCE = 512
_RANKED = 4


@dataclass
class ByteNetwork:
    """Weights: per width (place, byte, filter), then the dense layer."""

    labels: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Responses to the first byte pair (all widths), third byte, second pair."""
        def pairs(table: np.ndarray) -> np.ndarray:
            return (table[0][:, None, :] + table[1][None, :, :]).reshape(65536, -1)
        two, three, four = self.filters
        return (np.ascontiguousarray(np.concatenate([pairs(two), pairs(three[:2]), pairs(four[:2])], 1)),
                np.ascontiguousarray(three[2]), pairs(four[2:]))


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def as_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, zero-padded, and the first window of each text."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    ends = np.cumsum(counts)
    flat = np.zeros(int(ends[-1]) * WINDOW, np.uint8)
    for start, t in zip(((ends - counts) * WINDOW).tolist(), texts):
        flat[start:start + len(t)] = np.frombuffer(t, np.uint8)
    return _LOWER[flat].reshape(-1, WINDOW), ends - counts


def train(windows: np.ndarray, labels: list[str], *, epochs: int = 8, batch: int = 64,
          rate: float = 0.01, least_steps: int = 200, seed: int = 5) -> ByteNetwork:
    """Fit the network to one label per window by Adam on the cross-entropy.

    A small sample is gone through more often, up to ``least_steps`` batches.
    """
    names = sorted(set(labels))
    target = np.array([names.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights += [np.zeros(len(WIDTHS) * FILTERS, np.float32),
                rng.normal(0, 0.2, (len(WIDTHS) * FILTERS, len(names))).astype(np.float32),
                np.zeros(len(names), np.float32)]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    step, places = 0, np.arange(FILTERS)
    for _ in range(max(epochs, -(-least_steps // -(-len(windows) // batch)))):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            x, n = windows[chosen], len(chosen)
            pooled, peaks = [], []
            for table, width in zip(weights, WIDTHS):
                span = WINDOW - width + 1
                response = sum(table[k][x[:, k:k + span]] for k in range(width))
                peak = response.argmax(axis=1)
                peaks.append(peak)
                pooled.append(np.take_along_axis(response, peak[:, None, :], 1)[:, 0])
            summed = np.concatenate(pooled, axis=1) + weights[3]
            hidden = np.maximum(summed, 0)
            error = _softmax(hidden @ weights[4] + weights[5])
            error[np.arange(n), target[chosen]] -= 1
            error /= n
            back = (error @ weights[4].T) * (summed > 0)
            grads = []
            for i, width in enumerate(WIDTHS):
                grad = np.zeros_like(weights[i])
                part = back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(width):
                    seen = x[np.arange(n)[:, None], peaks[i] + k]
                    np.add.at(grad[k], (seen, places[None, :]), part)
                grads.append(grad)
            grads += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for w, g, m, v in zip(weights, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return ByteNetwork(names, weights[:3], weights[3], weights[4], weights[5])


def window_languages(network: ByteNetwork, windows: np.ndarray,
                     tables: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Probability of each language for each window."""
    lead, third, rear = tables
    f, out = FILTERS, []
    for at in range(0, len(windows), _WINDOWS_AT_ONCE):
        x = windows[at:at + _WINDOWS_AT_ONCE]
        pair = (x[:, :-1].astype(np.int32) << 8) | x[:, 1:]
        response = lead.take(pair, axis=0)
        wide3 = response[:, :-1, f:2 * f] + third.take(x[:, 2:], axis=0)
        wide4 = response[:, :-2, 2 * f:] + rear.take(pair[:, 2:], axis=0)
        pooled = np.concatenate([response[:, :, :f].max(axis=1), wide3.max(axis=1),
                                 wide4.max(axis=1)], axis=1)
        out.append(_softmax(np.maximum(pooled + network.bias, 0) @ network.dense + network.dense_bias))
    return np.concatenate(out)


def labelled_windows(documents: DataFrame, *, per_language: int, text: str, lang: str) -> DataFrame:
    """At most ``per_language`` rows (lang, excerpt) of each language."""
    mixed = F.xxhash64(F.lit(3), F.col(text))
    start = F.pmod(mixed, F.greatest(F.char_length(text) - WINDOW, F.lit(0)) + 1) + 1
    labelled = documents.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    # One row a language, as many as the network has outputs.  Of a large
    # language, only the lowest hashes are ranked, some times the sample.
    sizes = labelled.groupBy(F.col(lang).alias("lang")).agg(F.approx_count_distinct(mixed).alias("texts")).collect()
    shares = [min(1.0, _RANKED * per_language / row["texts"]) for row in sizes]
    if not sizes:
        return documents.select(F.col(lang).alias("lang"), F.col(text).alias("excerpt")).limit(0)
    ranked = F.create_map(*[F.lit(x) for row, share in zip(sizes, shares) for x in (row["lang"], share)])
    low = (mixed.cast("double") / 2.0 ** 64 + 0.5) <= ranked[F.col(lang)]
    excerpts = (labelled.where(low)
                .select(F.col(lang).alias("lang"), mixed.alias("mixed"),
                        F.substr(F.col(text), start.cast("int"), F.lit(WINDOW)).alias("excerpt"))
                .distinct())
    by_language = Window.partitionBy("lang").orderBy("mixed", "excerpt")
    return (excerpts.withColumn("place", F.row_number().over(by_language))
            .where(F.col("place") <= per_language).select("lang", "excerpt"))


def learn(labelled: DataFrame, *, per_language: int = 1500, text: str = "text",
          lang: str = "lang") -> ByteNetwork | None:
    """Train on a bounded sample of ``labelled``; None if there is none."""
    rows = sorted(tuple(r) for r in labelled_windows(labelled, per_language=per_language,
                                                     text=text, lang=lang).collect())
    if not rows:
        return None
    windows, starts = as_windows([excerpt.encode() for _, excerpt in rows])
    return train(windows[starts], [name for name, _ in rows])


def predict(documents: DataFrame, network: ByteNetwork | None, *, text: str = "text",
            names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``documents`` with the predicted language and its mean probability."""
    kept = documents.select([c for c in documents.columns if c not in names])
    if network is None:
        return kept.select("*", F.lit(UNDETERMINED).alias(names[0]), F.lit(0.0).alias(names[1]))

    @F.pandas_udf("lang string, score double")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = network.pair_tables()
        labels = np.array(network.labels, object)
        for series in batches:
            best, score = [], []
            texts: list[bytes] = []
            size = 0

            def flush() -> None:
                windows, starts = as_windows(texts)
                sums = np.add.reduceat(window_languages(network, windows, tables), starts, axis=0)
                means = sums / sums.sum(axis=1, keepdims=True)
                best.append(labels[means.argmax(axis=1)])
                score.append(means.max(axis=1))

            for value in series:
                texts.append(value)
                size += len(value)
                if size > 4_000_000:
                    flush()
                    texts.clear()
                    size = 0
            if texts:
                flush()
            yield pd.DataFrame({"lang": np.concatenate(best) if best else [],
                                "score": np.concatenate(score).astype(float) if score else []})

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = kept.withColumn("__found", languages(whole_text(text).cast("binary")))
    return found.select(
        *kept.columns,
        F.when(has_letter, F.col("__found.lang")).otherwise(UNDETERMINED).alias(names[0]),
        F.when(has_letter, F.col("__found.score")).otherwise(0.0).alias(names[1]))
