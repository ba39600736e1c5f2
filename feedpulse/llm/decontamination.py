"""Finding passages of benchmark items in documents, with up to a few edits.

A document is contaminated by an item if it holds any stretch of ``PIECE`` bytes
of the item, or the whole of a shorter item, with an edit distance of at most
``EDITS`` of the stretch.  Items under ``SHORTEST`` bytes must occur unchanged and
as whole words, since parts of them and near forms occur by chance.

By the q-gram lemma, a region within ``e`` edits of a stretch of length ``n`` has
at least ``n + 1 - q * (e + 1)`` of the stretch's q-grams, on diagonals at most
``e`` apart.  Texts are scanned in three steps, each on what the last one left:

1. windows as long as a match, with enough q-grams of any item;
2. bands of diagonals, overlapping by half, with enough q-grams of a stretch;
3. alignment of the stretches within their band, those with most q-grams first.

Texts are compared as the bytes of their case-folded form, with every white-space
byte as a space.  Benchmarks are sent to the tasks in sets of at most ``SET_BYTES`` of
text; a larger one is worked off in several passes.

Null texts and null or blank items hold nothing.  Repeated documents and items are
each found.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.textblocks import blocks, load8, mixed, ragged, text_buffer

Q = 8
PIECE = 100
SHORTEST = 48
EDITS = 0.05
SET_BYTES = 8 << 20
_MAP_BITS = 22
_ALIGNED = 1 << 13
_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[9:14] = 32
_ALNUM = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz0123456789"))
#: First bytes of the letters of Latin, Greek, Cyrillic, Hebrew, Arabic and others with two bytes.
_LETTER = (np.arange(256) >= 0xC3) & (np.arange(256) <= 0xDF)


def _caseless(text: bytes) -> bytes:
    """The case-folded text; the Turkish dotted and dotless i count as i, since their capitals mix with those of i."""
    if text.isascii():
        return text.lower()
    chars = text.decode(errors="surrogateescape").replace("İ", "i").replace("ı", "i")
    return chars.casefold().encode(errors="surrogateescape")


def _folded(text: str) -> np.ndarray:
    return _SPACED[np.frombuffer(_caseless(text.encode()), np.uint8)]


def _folded_buffer(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The folded texts back to back and each text's bounds."""
    texts = [_caseless(data[a:b].tobytes()) for a, b in pairwise(bounds)]
    return _SPACED[np.frombuffer(b"".join(texts), np.uint8)], np.cumsum([0, *map(len, texts)])


def _unfolded(text: bytes, at: int) -> int:
    """The place in the text of byte ``at`` of its folded form, which may be longer or shorter."""
    if text.isascii():
        return at
    chars = text.decode(errors="surrogateescape")
    start = bisect_right(range(len(chars) + 1), at, key=lambda k: len(_caseless(chars[:k].encode(errors="surrogateescape")))) - 1
    return len(chars[:start].encode(errors="surrogateescape"))


def _cells(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _MAP_BITS)).astype(np.int64)


def _run_hashes(grams: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place, given the eight bytes from every place."""
    if size < Q:
        return grams[at] & np.uint64((1 << 8 * size) - 1)
    total = np.zeros(len(at), np.uint64)
    for k in [*range(0, size - Q, Q), size - Q]:
        total = mixed(total ^ grams[at + k])
    return total


class Phrases:
    """Short items, found where they occur unchanged and as whole words.

    Scripts with three bytes a letter are mostly written without spaces, so a word may end at each of their letters.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.by_size = {}
        for size in sorted({len(t) for _, t in items}):
            own = [(_run_hashes(load8(t), np.zeros(1, np.int64), size)[0], item) for item, t in items if len(t) == size]
            hashes = np.array([h for h, _ in own], np.uint64)
            order = np.argsort(hashes, kind="stable")
            self.by_size[size] = hashes[order], [own[k][1] for k in order]

    def find(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, item and place in the text of the first occurrence of each item in each text."""
        if not self.by_size:
            return
        letter = _LETTER[data]
        word = _ALNUM[data] | letter
        word[1:] |= letter[:-1]
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = ~(word[1:] & word[:-1])
        edge[bounds] = True
        grams = load8(data)
        for size, (hashes, items) in self.by_size.items():
            at = np.flatnonzero(edge[: max(len(edge) - size, 0)] & edge[size:])
            found = _run_hashes(grams, at, size)
            low, high = (np.searchsorted(hashes, found, side) for side in ("left", "right"))
            at, low, high = (x[high > low] for x in (at, low, high))
            text = np.searchsorted(bounds, at, "right") - 1
            inside = at + size <= bounds[text + 1]
            at, text, low, high = (x[inside] for x in (at, text, low, high))
            _, first = np.unique(text * len(items) + low, return_index=True)
            for k in first:
                for item in items[low[k] : high[k]]:
                    yield int(text[k]), item, int(at[k] - bounds[text[k]])


class Items:
    """The q-grams of all items: which occur, and at which places of which items."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = [(item, _folded(text or "")) for item, text in items]
        short = [(item, _folded((text or "").strip())) for (item, text), (_, t) in zip(items, texts, strict=True) if len(t) < SHORTEST]
        self.phrases = Phrases([(item, t) for item, t in short if len(t)])
        texts = [(item, t) for item, t in texts if len(t) >= SHORTEST]
        self.items = [item for item, _ in texts]
        self.lengths = np.array([len(t) for _, t in texts], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.concatenate([np.zeros(0, np.uint8), *(t for _, t in texts)])
        #: The length of the stretches that are searched, and the edits they may have.
        self.sizes = np.minimum(self.lengths, PIECE)
        self.edits = (EDITS * self.sizes).astype(np.int64)
        counts = self.lengths - Q + 1
        at, _ = ragged(self.starts, counts)
        grams = load8(self.data)[at]
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.item = np.repeat(np.arange(len(counts)), counts)[order]
        self.place = at[order] - self.starts[self.item]
        self.seen = np.zeros(1 << _MAP_BITS, bool)
        self.seen[_cells(self.grams)] = True


def distances_within(pieces: np.ndarray, data: np.ndarray, start: np.ndarray, low: np.ndarray, high: np.ndarray, edits: int) -> np.ndarray:
    """For each row of ``pieces``, its least edit distance to a part of ``data[low:high]`` that begins near ``start``.

    Only cells within ``2 * edits`` diagonals of the start are computed; a result is exact if its alignment stays there.
    """
    steps = np.arange(4 * edits + 1)
    diagonals, low, high = start[:, None] + steps - 2 * edits, low[:, None], high[:, None]
    row = np.where((diagonals >= low) & (diagonals <= high), 0, 1 << 20)
    down = np.full_like(row, 1 << 20)
    for i in range(pieces.shape[1]):
        at = diagonals + i
        inside = (at >= low) & (at < high)
        differs = data[np.clip(at, 0, len(data) - 1)] != pieces[:, i : i + 1]
        down[:, :-1] = row[:, 1:] + 1
        new = np.minimum(np.where(inside, row + differs, 1 << 20), down)
        row = np.minimum.accumulate(new - steps, axis=1) + steps
    return row.min(axis=1)


def _regions(hits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hits in any window that is as long as a match of one of these sizes and has as many hits as it must."""
    total = np.concatenate([[0], np.cumsum(hits, dtype=np.int32)])
    cover = np.zeros(len(hits) + 1, np.int32)
    allowed = (EDITS * sizes).astype(int)
    for edits in np.unique(allowed):
        own = sizes[allowed == edits]
        need = own.min() + 1 - Q * (edits + 1)
        span = min(own.max() + edits - Q + 1, len(hits))
        full = np.flatnonzero(total[span:] - total[:-span] >= need)
        np.add.at(cover, full, 1)
        np.add.at(cover, full + span, -1)
    return np.flatnonzero(hits & (np.cumsum(cover[:-1]) > 0))


def _stretches(items: Items, owner: np.ndarray, item: np.ndarray, place: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """Owner, item, place in the item, diagonal and shared q-grams of each stretch with enough q-grams in a band."""
    found = [np.zeros((5, 0), np.int64)]
    # Bands are twice the edits wide and overlap by half, so one holds every match.
    half = np.maximum(items.edits, 1)[item]
    for shift in (0, 1):
        band = (diagonal + shift * half) // (2 * half)
        order = np.lexsort((place, band, item, owner))
        key = np.stack([owner, item, band, place])[:, order]
        new = np.ones((2, len(order)), bool)
        new[0, 1:] = (key[:3, 1:] != key[:3, :-1]).any(axis=0)
        new[1, 1:] = new[0, 1:] | (key[3, 1:] != key[3, :-1])
        group = (np.cumsum(new[0]) - 1)[new[1]]
        order = order[new[1]]
        # All bands on one line, each with room for its whole item.
        room = int(items.lengths.max()) + PIECE
        line = group * room + place[order]
        size, edits = items.sizes[item[order]], items.edits[item[order]]
        enough = np.searchsorted(line, line + size - Q, "right") - np.arange(len(line)) >= size + 1 - Q * (edits + 1)
        groups, first = np.unique(group[enough], return_index=True)
        some = order[enough][first]
        counts = items.lengths[item[some]] - items.sizes[item[some]] + 1
        start, _ = ragged(np.zeros(len(some), np.int64), counts)
        some, begin = np.repeat(some, counts), np.repeat(groups * room, counts) + start
        size, edits = items.sizes[item[some]], items.edits[item[some]]
        low, high = np.searchsorted(line, begin), np.searchsorted(line, begin + size - Q, "right")
        kept = high - low >= size + 1 - Q * (edits + 1)
        some, start, low, high = some[kept], start[kept], low[kept], high[kept]
        found.append(np.stack([owner[some], item[some], start, diagonal[order[(low + high) // 2]], high - low]))
    return np.concatenate(found, axis=1)


def matches(data: np.ndarray, bounds: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """Text, item, place of the match in the text, and edits, for each item found in folded texts."""
    for text, item, place in items.phrases.find(data, bounds):
        yield text, item, place, 0
    if len(data) < Q or not len(items.grams):
        return
    grams = load8(data)[: len(data) - Q + 1]
    at = _regions(items.seen[_cells(grams)], items.sizes)
    low, high = (np.searchsorted(items.grams, grams[at], side) for side in ("left", "right"))
    index, _ = ragged(low, high - low)
    at = np.repeat(at, high - low)
    owner = np.searchsorted(bounds, at, "right") - 1
    owner, item, start, diagonal, shared = _stretches(items, owner, items.item[index], items.place[index], at - items.place[index])
    order = np.lexsort((start, -shared, item, owner))
    pair = (owner * len(items.items) + item)[order]
    best = np.ones(len(order), bool)
    best[1:] = pair[1:] != pair[:-1]
    found = np.zeros(0, np.int64)
    # The other stretches of an item are aligned only where the best one has too many edits.
    for turn in (best, ~best):
        chosen = order[turn & ~np.isin(pair, found)]
        for size in np.unique(items.sizes[item[chosen]]):
            own = chosen[items.sizes[item[chosen]] == size]
            edits = int(EDITS * size)
            for part in np.split(own, range(_ALIGNED, len(own), _ALIGNED)):
                text, which = owner[part], item[part]
                pieces = items.data[(items.starts[which] + start[part])[:, None] + np.arange(size)]
                least = distances_within(pieces, data, diagonal[part] + start[part], bounds[text], bounds[text + 1], edits)
                pairs = text * len(items.items) + which
                good = np.flatnonzero((least <= edits) & ~np.isin(pairs, found))
                good = good[np.unique(pairs[good], return_index=True)[1]]
                found = np.concatenate([found, pairs[good]])
                for k in good:
                    place = diagonal[part[k]] + start[part[k]] - bounds[text[k]]
                    yield int(text[k]), items.items[which[k]], int(max(place, 0)), int(least[k])


def _sets(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    held, size = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        held.append((row.item_id, row.text))
        size += len(row.text)
        if size > SET_BYTES:
            yield held
            held, size = [], 0
    yield held


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and item found in it: doc_id, item_id, at (bytes before the match), edits."""
    context, texts = documents.sparkSession.sparkContext, documents.select("doc_id", "text")
    schema = documents.select("doc_id").schema.add("item_id", benchmark.schema["item_id"].dataType).add("at", "long").add("edits", "integer")

    def scan(items: list[tuple[int, str]]) -> DataFrame:
        shared = context.broadcast(Items(items))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                data, bounds = text_buffer(block.column("text"))
                rows = list(matches(*_folded_buffer(data, bounds), shared.value))
                if rows:
                    text, item, at, edits = zip(*rows, strict=True)
                    at = [_unfolded(data[bounds[k] : bounds[k + 1]].tobytes(), a) for k, a in zip(text, at, strict=True)]
                    yield pa.record_batch({"doc_id": block.column("doc_id").take(pa.array(text)), "item_id": item, "at": at, "edits": pa.array(edits, pa.int32())})

        return texts.mapInArrow(find, schema)

    return reduce(DataFrame.union, map(scan, _sets(benchmark)))


def decontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that hold a benchmark passage, with all their columns.

    Each row is judged by its own text as it is read, whatever its id, and none is shuffled.
    """
    context, columns = documents.sparkSession.sparkContext, documents.schema

    def without(rows: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
        shared = context.broadcast(Items(items))

        def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                keep = np.ones(block.num_rows, bool)
                keep[[text for text, *_ in matches(*_folded_buffer(*text_buffer(block.column("text"))), shared.value)]] = False
                yield block.filter(pa.array(keep))

        return rows.mapInArrow(drop, columns)

    return reduce(without, _sets(benchmark), documents)
