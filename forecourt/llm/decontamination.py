"""Find benchmark items inside documents, small edits included.

Every word of a document starts a window as long as an item.  So does every
character of three or more UTF-8 bytes, as scripts written without spaces
have.  Windows and items are compared through the CGK embedding: a random
walk copies a string character by character and at each step, depending on
the character, moves on or stays.  Strings a few edits apart fall into step
again, so edit distance becomes Hamming distance.  A locality-sensitive hash samples
places of that walk; windows that agree with an item at all sampled places
are candidates.  Walks are repeated with new random choices until items
edited up to the limit are found with the target recall, which is measured
for short and long items apart, on copies of the items themselves with all
the edits allowed.  Where that takes too many walks, as with items that repeat
a few characters, the items that walks miss are searched without them: a copy
with k edits leaves one of k + 1 parts of an item as it was.

Items of few words offer few windows that can agree.  They are searched in
an index of their own, with shorter walks from every character.

Sampled places lie in the leading part of the walk, so most windows drop
out after a few steps; items are indexed from each of their words, so every
part of an item leads some window.

Each candidate is then verified: the least edit distance between the item
and any part of the document around the window must be within
``max_edits`` of the item's length.

Text is compared with A-Z lower-cased and runs of white space as one space.

Defined results: null and blank texts and items match nothing; items
shorter than 24 bytes are searched as exact words, or as exact text where
they begin or end in a script without spaces; equal items are each reported; repeated rows are each searched; extra columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.text import whole_text

STEPS = 36
DENSE_STEPS = 20
SAMPLED = 14
SHORT = 24
FEW_STARTS = 10
PIECES = 4
LENGTHS = (40, 80, 160)  # recall must hold between each two of these
_FILTER_BITS = 20
_GAP = bytes(STEPS + 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def normal(text: bytes) -> bytes:
    return b" ".join(text.lower().split())


def least_edits(item: bytes, text: bytes) -> int:
    """Least edit distance between ``item`` and any part of ``text``.

    Columns of the distance table are kept as bit vectors of their steps up
    and down, one bit for each character of the item.
    """
    if item in text:
        return 0
    width = len(item)
    full, top = (1 << width) - 1, 1 << (width - 1)
    where: dict[int, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, distance, least = full, 0, width, width
    for c in text:
        match = where.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise = down | (full & ~(diagonal | up))
        fall = up & diagonal
        distance += bool(rise & top) - bool(fall & top)
        least = min(least, distance)
        rise = rise << 1 & full
        fall = fall << 1 & full
        up = fall | (full & ~(diagonal | rise))
        down = rise & diagonal
    return least


def fewest_edits(pieces: np.ndarray, sizes: np.ndarray, flat: np.ndarray, begins: np.ndarray,
                 widths: np.ndarray) -> np.ndarray:
    """``least_edits`` of many pieces of up to 64 characters, each in its own part of ``flat``."""
    rows, one = np.arange(len(pieces)), np.uint64(1)
    where = np.zeros((len(pieces), 256), np.uint64)
    for i in range(pieces.shape[1]):
        there = rows[i < sizes]
        where[there, pieces[there, i]] |= one << np.uint64(i)
    top = (sizes - 1).astype(np.uint64)
    up, down = np.full(len(pieces), ~np.uint64(0)), np.zeros(len(pieces), np.uint64)
    distance, least = sizes.astype(np.int64), sizes.astype(np.int64)
    for at in range(int(widths.max(initial=0))):
        # Past its part a piece meets gaps or later text, which can only find more.
        match = where[rows, flat.take(begins + at, mode="clip")]
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(diagonal | up), up & diagonal
        distance += (rise >> top & one).astype(np.int64) - (fall >> top & one).astype(np.int64)
        np.minimum(least, distance, out=least)
        rise, fall = rise << one, fall << one
        up, down = fall | ~(diagonal | rise), rise & diagonal
    return least


class Walk:
    """One random walk with its sampled places."""

    def __init__(self, seed: int, steps: int = STEPS) -> None:
        rng = np.random.default_rng(seed)
        self.moves = rng.integers(0, 2, (steps, 256)).astype(np.int32)
        self.sampled = set(rng.choice(steps, SAMPLED, replace=False).tolist())

    def hashes(self, text: np.ndarray, starts: np.ndarray,
               filters: dict[int, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the window at each start; with filters, only of those that may match."""
        place, value = starts.astype(np.int32), np.zeros(len(starts), np.uint64)
        left, taken = np.arange(len(starts)), 0
        for step in range(len(self.moves)):
            symbol = text.take(place)
            if step in self.sampled:
                taken += 1
                value = (value ^ symbol) * _MIX
                value ^= value >> np.uint64(29)
                if filters and taken in filters:
                    alive = np.flatnonzero(filters[taken].take(value >> np.uint64(64 - _FILTER_BITS)))
                    place, value, left = place[alive], value[alive], left[alive]
                    symbol = symbol[alive]
            place += self.moves[step].take(symbol)
        return left, value

    def filters(self, text: np.ndarray, starts: np.ndarray) -> dict[int, np.ndarray]:
        """Which partial hashes the items have after 4 and 8 sampled places."""
        found: dict[int, np.ndarray] = {}
        place, value, taken = starts.astype(np.int32), np.zeros(len(starts), np.uint64), 0
        for step in range(len(self.moves)):
            symbol = text.take(place)
            if step in self.sampled:
                taken += 1
                value = (value ^ symbol) * _MIX
                value ^= value >> np.uint64(29)
                if taken in (4, 8):
                    found[taken] = np.zeros(1 << _FILTER_BITS, bool)
                    found[taken][value >> np.uint64(64 - _FILTER_BITS)] = True
            place += self.moves[step].take(symbol)
        return found


def _laid_out(texts: list[bytes], dense: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts end to end with gaps, where each begins, and where windows start."""
    flat = np.frombuffer(_GAP + b"".join(t + _GAP for t in texts), np.uint8)
    sizes = np.array([len(t) + len(_GAP) for t in texts], np.int64)
    heads = np.cumsum(sizes) - sizes + len(_GAP)
    word = flat > 32
    if dense:
        return flat, heads, np.flatnonzero(word)
    return flat, heads, np.flatnonzero(word[1:] & ~word[:-1] | (flat[1:] >= 0xE0)) + 1


def has_few_starts(item: bytes) -> bool:
    """Whether windows from its words alone would miss edited copies of an item."""
    return len(_laid_out([item])[2]) < max(FEW_STARTS, len(item) / 20)


def bounded(item: bytes) -> bytes:
    """The item with a space on each side where its script puts spaces between words."""
    ends = item.decode(errors="replace")
    return b" " * (ends[0] < "\u0800") + item + b" " * (ends[-1] < "\u0800")


@dataclass
class ItemIndex:
    """Hashes of all items from each of their windows, for every walk."""

    items: list[bytes]
    max_edits: float
    walks: list[Walk]
    dense: bool = False
    missed: dict[int, list[bytes]] = field(default_factory=dict)  # parts of the items that walks miss

    def __post_init__(self) -> None:
        flat, heads, starts = _laid_out(self.items, self.dense)
        owner = np.searchsorted(heads, starts, "right") - 1
        room = np.array([len(t) for t in self.items])[owner] - (starts - heads[owner]) >= (
            DENSE_STEPS * 3 // 4 if self.dense else SHORT)
        starts, owner = starts[room], owner[room]
        self.figures = np.array([(len(t), self.limit(t), self.step(t)) for t in self.items], np.int64)
        self.pieces = np.frombuffer(b"".join(t[:PIECES * 64].ljust(PIECES * 64) for t in self.items),
                                    np.uint8).reshape(-1, PIECES * 64)
        self.tables = []
        for walk in self.walks:
            _, value = walk.hashes(flat, starts)
            order = np.lexsort((owner, value))
            if self.dense:  # a run of one character is one entry
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(value[order]) != 0) | (np.diff(owner[order]) != 0)
                order = order[new]
            self.tables.append((walk.filters(flat, starts), value[order], owner[order],
                                (starts - heads[owner])[order]))

    def candidates(self, texts: list[bytes]) -> Counter[tuple[int, int, int]]:
        """Agreeing windows by (text, item, where the item would begin, in its steps)."""
        flat, heads, starts = _laid_out(texts, self.dense)
        found: Counter[tuple[int, int, int]] = Counter()
        steps = self.figures[:, 2]
        for walk, (filters, values, owner, offset) in zip(self.walks, self.tables):
            left, value = walk.hashes(flat, starts, filters)
            low, high = (np.searchsorted(values, value, side) for side in ("left", "right"))
            hit = np.flatnonzero(high > low)
            counts = (high - low)[hit]
            window = np.repeat(starts[left[hit]], counts)
            entry = np.repeat(low[hit], counts) + np.arange(counts.sum()) - np.repeat(
                np.cumsum(counts) - counts, counts)
            text = np.searchsorted(heads, window, "right") - 1
            item = owner[entry]
            begin = (window - heads[text] - offset[entry]) // steps[item]
            # One number for all three: begin may be negative, but is below 2^30.
            pair = (text * len(self.items) + item) << 31 | (begin + (1 << 30))
            for key, votes in zip(*(x.tolist() for x in np.unique(pair, return_counts=True))):
                found[*divmod(key >> 31, len(self.items)), (key & (1 << 31) - 1) - (1 << 30)] += votes
        return found

    def limit(self, item: bytes) -> int:
        return int(self.max_edits * len(item))

    def step(self, item: bytes) -> int:
        """How far apart beginnings are told: one look covers a whole step."""
        return max(16, self.limit(item) // 2)

    def possible(self, texts: list[bytes], found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Candidates without those whose first pieces alone need more edits than allowed."""
        flat, heads, _ = _laid_out(texts)
        kept = []
        for at in range(0, len(found), 2048):
            some = found[at:at + 2048]
            text, item, begin = np.array(some, np.int64).T
            sizes, limit, step = self.figures[item].T
            edits = np.zeros(len(some), np.int64)
            for first in range(0, PIECES * 64, 64):
                left = np.flatnonzero((edits <= limit) & (sizes > first))
                pieces = self.pieces[item[left], first:first + 64]
                low = np.maximum(0, begin[left] * step[left] - limit[left] + first)
                high = (begin[left] + 1) * step[left] + limit[left] + first + 64
                edits[left] += fewest_edits(pieces, np.minimum(sizes[left] - first, 64), flat,
                                            heads[text[left]] + low, high - low)
            kept += [some[i] for i in np.flatnonzero(edits <= limit)]
        return kept

    def matches(self, texts: list[bytes]) -> list[tuple[int, int, int]]:
        """Verified (text, item, edits), each pair where most windows agree first."""
        best: dict[tuple[int, int], int] = {}
        found = [key for key, _ in self.candidates(texts).most_common()] if texts else []
        for text, item, begin in self.possible(texts, found):
            sought = self.items[item]
            if (text, item) in best:
                continue
            limit, step = self.limit(sought), self.step(sought)
            near = texts[text][max(0, begin * step - limit):(begin + 1) * step + len(sought) + limit]
            edits = least_edits(sought, near)
            if edits <= limit:
                best[text, item] = edits
        for item, parts in self.missed.items():
            for text, whole in enumerate(texts):
                if (text, item) not in best and any(part in whole for part in parts):
                    edits = least_edits(self.items[item], whole)
                    if edits <= self.limit(self.items[item]):
                        best[text, item] = edits
        return [(text, item, edits) for (text, item), edits in best.items()]


def edited(item: bytes, edits: int, rng: np.random.Generator) -> bytes:
    """A copy with that many characters changed, dropped or followed by another."""
    out = [bytes([c]) for c in item]
    for at in rng.choice(len(item), min(edits, len(item)), replace=False):
        letter = bytes([int(rng.integers(97, 123))])
        out[at] = (letter, b"", out[at] + letter)[int(rng.integers(0, 3))]
    return b"".join(out)


def parts_of(item: bytes, edits: int) -> list[bytes]:
    """An item cut into one part more than it may have edits."""
    bounds = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return sorted({item[low:high] for low, high in zip(bounds, bounds[1:])})


def build_index(texts: list[bytes], *, dense: bool = False, max_edits: float = 0.2,
                target_recall: float = 0.95, most_walks: int = 200, trials: int = 4, seed: int = 1) -> ItemIndex:
    """Index normalised items with as many walks as the target recall needs.

    Recall is measured on about 200 copies of items of each range of lengths,
    with all the edits allowed; of a very long item, on its beginning.  In a
    range that ``most_walks`` leave below the target, every item is tried, and
    those with a copy not found in ``trials`` are searched by their parts.
    """
    rng = np.random.default_rng(seed)
    ranges = np.digitize([len(t) for t in texts], LENGTHS)
    tried = np.concatenate([np.resize(rng.permutation(np.flatnonzero(ranges == r)), 200)
                            for r in np.unique(ranges)]) if texts else np.array([], int)

    def copies(chosen: np.ndarray) -> list[bytes]:
        return [edited(part, int(max_edits * len(part)), rng) for part in (texts[i][:1000] for i in chosen)]

    def reached_by(index: ItemIndex, chosen: np.ndarray, found: list[bytes]) -> list[int]:
        return [copy for copy, item, _ in index.candidates(found) if item == chosen[copy]]

    sample, walks, reached = copies(tried), [], np.zeros(len(tried), bool)
    while short := [r for r in np.unique(ranges) if reached[ranges[tried] == r].mean() < target_recall]:
        if len(walks) == most_walks:
            break
        walks.append(Walk(seed + len(walks), DENSE_STEPS if dense else STEPS))
        reached[reached_by(ItemIndex(texts, max_edits, walks[-1:], dense), tried, sample)] = True
    index = ItemIndex(texts, max_edits, walks, dense)
    doubtful = np.repeat(np.flatnonzero(np.isin(ranges, short)), trials)
    if len(doubtful):
        found = np.zeros(len(doubtful), bool)
        found[reached_by(index, doubtful, copies(doubtful))] = True
        index.missed = {int(i): parts_of(texts[i], index.limit(texts[i])) for i in np.unique(doubtful[~found])}
    return index


class Search:
    """All items: the shortest as exact words, the others in an index for their kind."""

    def __init__(self, items: list[bytes], max_edits: float, target_recall: float) -> None:
        self.exact = [(i, bounded(t)) for i, t in enumerate(items) if len(t) < SHORT]
        self.indexes = []
        for dense in (False, True):
            own = [i for i, t in enumerate(items) if len(t) >= SHORT and has_few_starts(t) == dense]
            if own:
                self.indexes.append((own, build_index([items[i] for i in own], dense=dense, max_edits=max_edits,
                                                      target_recall=target_recall)))

    def matches(self, texts: list[bytes]) -> list[tuple[int, int, int]]:
        """Verified (text, item, edits)."""
        found = [(text, own[item], edits) for own, index in self.indexes
                 for text, item, edits in index.matches(texts)]
        return found + [(text, item, 0) for text, whole in enumerate(texts)
                        for item, sought in self.exact if sought in b" " + whole + b" "]


def find_items(documents: DataFrame, benchmark: DataFrame, *, max_edits: float = 0.2,
               target_recall: float = 0.95, pass_bytes: int = 16_000_000, doc_id: str = "doc_id",
               text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Rows (doc_id, item_id, edits) for every document that contains an item.

    Items are sent to the tasks in passes of about ``pass_bytes``, so a
    benchmark of any size can be searched for.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), whole_text(item_text).cast("binary").alias("item"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("item")), F.lit(0))).first()[0]
    passes = max(1, -(-total // pass_bytes))
    rows = documents.select(F.col(doc_id).alias("doc_id"), whole_text(text).cast("binary").alias("text"))
    kinds = dict(rows.dtypes)["doc_id"], dict(items.dtypes)["item_id"]

    def one_pass(number: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number)
        found = part.orderBy("item_id", "item").toArrow()
        texts = [normal(t) for t in found.column("item").to_pylist()]
        ids = found.column("item_id").combine_chunks().filter(pa.array([bool(t) for t in texts], pa.bool_()))
        index = Search([t for t in texts if t], max_edits, target_recall)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names, held, size, first = batch.column(0), [], 0, 0
                for i, raw in enumerate(batch.column(1)):
                    held.append(normal(raw.as_buffer().to_pybytes()))
                    size += len(held[-1])
                    if size > 2_000_000 or i == len(names) - 1:
                        found = index.matches(held)
                        if found:
                            yield pa.RecordBatch.from_arrays(
                                [names.take(pa.array([first + t for t, _, _ in found])),
                                 ids.take(pa.array([j for _, j, _ in found])),
                                 pa.array([e for _, _, e in found], pa.int32())],
                                ["doc_id", "item_id", "edits"])
                        held, size, first = [], 0, i + 1
        return rows.mapInArrow(search, f"doc_id {kinds[0]}, item_id {kinds[1]}, edits int")

    result = one_pass(0)
    for number in range(1, passes):
        result = result.unionByName(one_pass(number))
    return result
