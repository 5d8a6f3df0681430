"""Pack texts into token sequences of one length: concatenate and cut.

All documents stand end to end as one row of tokens, each closed by an end
token, and the row is cut every ``size`` tokens.  Only the last sequence
needs padding.

Where a document lies is found in two passes.  The first encodes the texts
and notes for each how many tokens its task had before it.  The totals of
the partitions are then summed up in order, one row a partition, which
gives every document its place in the whole row.  The second pass cuts the
documents at the sequence borders.  Each piece records its sequence and
offset there, so documents can be told apart inside a sequence.

The encoded texts are stored between the passes, so a lost executor can't
change the order.

The vocabulary reads text in lower case, drops white space and keeps
letters apart from signs.  So texts are encoded word by word, and each word
once while it is remembered.

Defined results: null and blank texts hold the end token alone; repeated
rows are packed each; a text of any length is cut into as many pieces as it
needs; an empty table gives no pieces; extra columns are ignored.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm.pieces import ACCENTED, Memo, byte_level_ids, in_pieces, raw_bytes
from forecourt.llm.text import stored, whole_text

ID_BYTES = 4  # ids are unsigned little-endian 32-bit numbers
# A run of Latin letters, or all up to the next white space where a letter may
# be joined to what follows: by an apostrophe or a combining mark.
WORD = re.compile(rb"[a-z]++(?:" + ACCENTED + rb"[a-z]*+)*+(?![\x80-\xff'])|\S+")
LOWER = re.compile(rb"[a-z]++(?:\xc3[\x9f-\xb6\xb8-\xbf][a-z]*+)*+")


@lru_cache(maxsize=1)
def _word_ids(vocabulary: str) -> Memo:
    tokenizer = Tokenizer.from_str(vocabulary)
    return Memo(lambda words: (array("I", ids).tobytes() for ids in byte_level_ids(tokenizer, LOWER, words)),
                most=400_000)


def encoded(documents: DataFrame, vocabulary: str, end_id: int, doc_id: str, text: str) -> DataFrame:
    """Rows (doc_id, ids, n, part, before): tokens, and how many its task had before."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), whole_text(text).cast("binary").alias("text"))
    end = array("I", [end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, total = _word_ids(vocabulary), TaskContext.get().partitionId(), 0
        for piece in in_pieces(batches, "text", 4_000_000):
            ids = [x + end for x in words.joined([WORD.findall(t.lower()) for t in raw_bytes(piece.column("text"))])]
            ends = list(accumulate((len(x) // ID_BYTES for x in ids), initial=total))
            total = ends[-1]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(ids, pa.binary()), pa.array(np.diff(ends), pa.int64()),
                 pa.array([part] * len(ids), pa.int32()), pa.array(ends[:-1], pa.int64())],
                ["doc_id", "ids", "n", "part", "before"])

    return rows.mapInArrow(encode, f"doc_id {dict(rows.dtypes)['doc_id']}, ids binary, n long, part int, before long")


def pack(documents: DataFrame, folder: str, *, vocabulary: str, size: int = 4096, end_id: int = 2,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, start, length, doc_tokens, sequence_id, offset, ids), one for each piece.

    ``vocabulary`` is the path of a ``tokenizers`` file.  ``ids`` holds the
    piece's tokens as little-endian unsigned 32-bit numbers.
    """
    with open(vocabulary, encoding="utf-8") as file:
        tokens = stored(encoded(documents, file.read(), end_id, doc_id, text), folder, "tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition of the texts.
    parts = (tokens.groupBy("part").agg(F.sum("n").alias("total"))
             .select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base")))
    placed = tokens.join(F.broadcast(parts), "part").withColumn("first", F.col("base") + F.col("before"))

    def piece(sequence):
        low = F.greatest(sequence * size, "first")
        length = F.least((sequence + 1) * size, F.col("first") + F.col("n")) - low
        start = low - F.col("first")
        return F.struct(start.alias("start"), length.alias("length"), sequence.alias("sequence_id"),
                        (low - sequence * size).alias("offset"),
                        F.substr("ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")).alias("ids"))

    touched = F.sequence(F.expr(f"first div {size}"), F.expr(f"(first + n - 1) div {size}"))
    return (placed.select("doc_id", F.col("n").alias("doc_tokens"),
                          F.explode(F.transform(touched, piece)).alias("piece"))
            .select("doc_id", "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset",
                    "piece.ids"))


def sequences(pieces: DataFrame, *, size: int = 4096, pad_id: int = 0) -> DataFrame:
    """Rows (sequence_id, ids): whole sequences of ``size`` tokens, the last one padded."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), size))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return (pieces.groupBy("sequence_id").agg(ordered.alias("parts"))
            .select("sequence_id", F.substring(F.concat(joined, padding), 1, size * ID_BYTES).alias("ids")))
