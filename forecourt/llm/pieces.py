"""Helpers for operators that work on Arrow batches of texts and their tokens inside tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer


ACCENTED = rb"\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]"  # an accented Latin-1 letter in UTF-8


def in_pieces(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows in order, cut so that ``column`` holds about ``most_bytes`` a piece."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(at, end - at)
            at = end


def raw_bytes(column: pa.Array) -> list[bytes]:
    """Values of a binary column, null as empty."""
    return [value or b"" for value in column.to_pylist()]


class Memo:
    """Remembers what ``encode`` gives for each chunk of text, within bounded memory.

    Chunks are kept while they recur: when ``most`` are held, those not met
    again before the next time are forgotten.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]], most: int) -> None:
        self.encode, self.most = encode, most
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def joined(self, texts: list[list[bytes]]) -> list[bytes]:
        """For each list of chunks, their values end to end."""
        wanted = set().union(*texts)
        missing = wanted.difference(self.known)
        if len(self.known) + len(missing) > self.most:
            self.older, self.known, missing = self.known, {}, wanted
        again = missing & self.older.keys()
        self.known.update((chunk, self.older[chunk]) for chunk in again)
        new = list(missing - again)
        self.known.update(zip(new, self.encode(new)))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in texts]


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes.

    Printable Latin-1 characters stand for themselves, the others for the
    code points from 256 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


_TO_ALPHABET = {b: c for c, b in byte_alphabet().items()}


def byte_level_ids(tokenizer: Tokenizer, plain: re.Pattern[bytes], chunks: list[bytes]) -> Iterator[list[int]]:
    """Ids of each chunk by a byte-level vocabulary, without special tokens.

    Chunks that match ``plain`` are one word that normalising leaves alone.
    They go straight to the model, which takes a third of the time.
    """
    model = tokenizer.model
    for chunk in chunks:
        if plain.fullmatch(chunk):
            yield [token.id for token in model.tokenize(chunk.decode("latin-1").translate(_TO_ALPHABET))]
        else:
            yield tokenizer.encode(chunk.decode(errors="replace"), add_special_tokens=False).ids
