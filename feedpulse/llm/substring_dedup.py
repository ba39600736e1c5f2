"""Removing word passages that an earlier document already holds.

A window is ``window`` consecutive words of one document; it is repeated if the
same words also start in a document with a smaller id.  The words of repeated
windows are removed.

Every window has an anchor: the smallest hash among its runs of ``ANCHOR``
words.  Equal windows have equal anchors, so the corpus is sharded by anchor and
a window is searched only in its own shard.

1. Anchors are counted over all documents.  Those in two or more documents are
   marked in a bitmap of fixed size (``FILTER_BITS``).  A corpus that outgrows
   the bitmap sends more windows to the shards; the result stays the same.
2. Neighbouring windows with the same marked anchor travel together as one
   segment of text.  A task sends each segment once, whatever the number of its
   copies; for further copies only their ids follow.  Windows of very frequent
   anchors travel one by one under a hash of the whole window, so a passage with
   many different continuations is spread over all shards.
3. Each shard sorts its segments, builds an FM-index over their words (a wavelet
   matrix of the Burrows-Wheeler transform) and streams the segments through it
   by backward search.  The matches of each window give its smallest document id.
   Neighbouring windows with the same one are answered as one run.
4. The answers are joined to the documents that hold the segment.  Documents with
   repeated windows are marked in a bitmap likewise, and only their texts are
   shuffled to be cut.

Words are compared by 64-bit hashes, which are one to one for words of up to eight
bytes, next to a 60-bit anchor and a 64-bit segment hash.  Different windows are
taken as equal with a chance that is negligible for any one corpus.

Null texts count as empty.  Rows without an id keep all their words and make no
others repeated.  Rows with one id don't make each other's words repeated, whether
their texts are equal or not; each keeps what is left of its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.textblocks import Words, blocks, mixed, ragged, run_hashes
from feedpulse.llm.wavelet import WaveletMatrix
from feedpulse.session import stored

WINDOW = 13
ANCHOR = 5
FILTER_BITS = 27
#: An anchor in more documents than this is split by whole windows.
FREQUENT = 10_000
#: Text in one FM-index.
INDEX_BYTES = 8 << 20
_PAGE_BITS = 16
_TIE = np.uint64(15)


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the first word of every window, and each window's anchor with its place in the low four bits."""
    h = words.hashes()
    grams = run_hashes(h, ANCHOR)
    least = (grams & ~_TIE) | (np.arange(len(grams), dtype=np.uint64) & _TIE)
    width, have = window - ANCHOR + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[: len(least) - step], least[step:]) if len(least) > step else least[:0]
        have += step
    owner = words.owners()
    at = np.flatnonzero(owner[: len(least)] == owner[window - 1 : window - 1 + len(least)])
    return h, at, least[at]


def _cells(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _count_anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """For each anchor of a block of documents, the number of documents that hold it."""
    for block in blocks(batches):
        words = Words(block.column("text"))
        _, at, anchors = _windows(words, window)
        keys, owner = anchors & ~_TIE, words.owners()[at]
        order = np.lexsort((owner, keys))
        keys, owner = keys[order], owner[order]
        new_key = np.ones(len(keys), bool)
        new_key[1:] = keys[1:] != keys[:-1]
        new_pair = new_key.copy()
        new_pair[1:] |= owner[1:] != owner[:-1]
        first = np.flatnonzero(new_key)
        documents = np.add.reduceat(new_pair, first, dtype=np.int64) if len(first) else first
        yield pa.record_batch({"anchor": keys[first].view(np.int64), "documents": documents})


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages of the bitmaps of repeated and of frequent anchors."""
    pages: dict[int, np.ndarray] = {}
    for batch in batches:
        cells = _cells(batch.column("anchor").to_numpy().view(np.uint64))
        frequent = batch.column("frequent").to_numpy(zero_copy_only=False)
        for page in np.unique(cells >> _PAGE_BITS):
            bits = pages.setdefault(int(page), np.zeros((2, 1 << _PAGE_BITS), bool))
            here = cells >> _PAGE_BITS == page
            low = cells[here] & ((1 << _PAGE_BITS) - 1)
            bits[0, low] = True
            bits[1, low[frequent[here]]] = True
    for page, bits in pages.items():
        yield pa.record_batch({"page": [page], "bits": [np.packbits(bits).tobytes()]})


class HashFilter:
    """Which hashes may be repeated, and which may be frequent; both bitmaps have a fixed size."""

    def __init__(self, pages: dict[int, bytes]):
        size = 1 << FILTER_BITS >> 3
        self.repeated, self.frequent = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        width = 1 << _PAGE_BITS >> 3
        for page, bits in pages.items():
            both = np.frombuffer(bits, np.uint8)
            self.repeated[page * width : (page + 1) * width] |= both[:width]
            self.frequent[page * width : (page + 1) * width] |= both[width:]

    @staticmethod
    def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
        cells = _cells(keys)
        return bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1 == 1


def hash_filter(hashes: DataFrame) -> HashFilter:
    """Mark stored or computed hashes: a long, and whether it is frequent."""
    marks = hashes.toDF("anchor", "frequent").withColumn("page", F.shiftrightunsigned("anchor", 64 - FILTER_BITS + _PAGE_BITS))
    pages = marks.repartition("page").drop("page").mapInArrow(_pages, "page long, bits binary")
    return HashFilter({row.page: bytes(row.bits) for row in pages.toLocalIterator()})


def anchor_filter(texts: DataFrame, window: int = WINDOW, frequent: int = FREQUENT) -> HashFilter:
    counted = (
        texts.select("text")
        .mapInArrow(lambda batches: _count_anchors(batches, window), "anchor long, documents long")
        .groupBy("anchor")
        .agg(F.sum("documents").alias("documents"))
        .where("documents > 1")
    )
    return hash_filter(counted.select("anchor", F.col("documents") > frequent))


def _segments(words: Words, window: int, marks: HashFilter):
    """Runs of windows that may be repeated: first word, number of windows, shard key, content hash, word hashes."""
    h, at, anchors = _windows(words, window)
    may = marks.marked(marks.repeated, anchors)
    at, anchors = at[may], anchors[may]
    frequent = marks.marked(marks.frequent, anchors)
    new = np.ones(len(at), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1) | frequent[1:]
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    start, size = at[first], count + window - 1
    index, bounds = ragged(start, size)
    place = np.arange(len(index)) - np.repeat(bounds[:-1], size)
    salted = mixed(h[index] ^ mixed((place + 1).astype(np.uint64)))
    content = np.add.reduceat(salted, bounds[:-1]) if len(first) else np.zeros(0, np.uint64)
    content = mixed(content ^ size.astype(np.uint64))
    key = np.where(frequent[first], content, anchors[first] & ~_TIE)
    return start, count, key, content, h, index, bounds


def _emit_segments(batches: Iterator[pa.RecordBatch], window: int, marks) -> Iterator[pa.RecordBatch]:
    """One row for each different segment of a block of documents, with its smallest and largest document id.

    The text comes with the first row of a segment only.
    """
    sent = np.zeros(0, np.uint64)
    for block in blocks(batches):
        words = Words(block.column("text"))
        start, count, key, content, *_ = _segments(words, window, marks.value)
        ids = block.column("doc_id").to_numpy()[words.owners()[start]]
        order = np.lexsort((ids, content))
        first = _changes(content[order])
        least, last = order[first], order[np.append(first[1:], len(order)) - 1]
        new = np.searchsorted(sent, content[least], "left") == np.searchsorted(sent, content[least], "right")
        sent = np.sort(np.concatenate([sent, content[least][new]]))
        low = words.starts[start[least]]
        size = np.where(new, words.ends[start[least] + count[least] + window - 2] - low, 0)
        index, cuts = ragged(low, size)
        text = pa.Array.from_buffers(
            pa.string(), len(least), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(words.data[index])]
        )
        columns = {"key": key[least].view(np.int64), "content": content[least].view(np.int64), "least": ids[least], "most": ids[last]}
        yield pa.record_batch({**columns, "words": text})


def _changes(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new)


def _ranks(*parts: np.ndarray) -> np.ndarray:
    """Dense ranks of the combined parts, each below 2 ** 31."""
    joined = parts[0] if len(parts) == 1 else parts[0] << 31 | parts[1]
    return np.unique(joined, return_inverse=True)[1]


class SegmentIndex:
    """An FM-index over segments of word codes.

    Suffixes are sorted by their first 16 words, which is enough to search for
    patterns of up to 16 words.
    """

    DEPTH = 16

    def __init__(self, codes: np.ndarray, bounds: np.ndarray, documents: np.ndarray):
        sizes = np.diff(bounds)
        self.starts = bounds[:-1] + np.arange(len(sizes))
        self.text = np.zeros(len(codes) + len(sizes), np.int64)
        self.text[np.arange(len(codes)) + np.repeat(np.arange(len(sizes)), sizes)] = _ranks(codes) + 1
        rank, self.ranks = self.text, {}
        for depth in (1, 2, 4, 8):
            self.ranks[depth] = rank
            ahead = np.concatenate([rank[depth:], np.zeros(min(depth, len(rank)), np.int64)])
            if depth < 8:
                rank = _ranks(rank, ahead)
        self.order = np.argsort(rank << 31 | ahead)
        last = self.text[self.order - 1]
        self.matrix = WaveletMatrix.build(last.astype(np.uint32), max(1, int(last.max()).bit_length()))
        before = np.concatenate([[0], np.cumsum(np.bincount(last))[:-1]])
        self.origins = before - self.matrix.places(np.arange(len(before)), np.zeros(len(before), np.int64))
        self.documents = np.repeat(documents, sizes + 1)[self.order]

    def prefix_blocks(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted suffixes that share their first ``length`` words form a block: each one's first suffix, and its number."""
        new, at = np.zeros(len(self.order), bool), self.order
        for depth in (8, 4, 2, 1):
            if length & depth:
                rank = self.ranks[depth][np.minimum(at, len(self.text) - 1)]
                new[1:] |= rank[1:] != rank[:-1]
                at = at + depth
        new[:1] = True
        first, block = np.flatnonzero(new), np.cumsum(new) - 1
        return first[block], block

    def extend(self, codes: np.ndarray, low: np.ndarray) -> np.ndarray:
        """One step of backward search: the first suffix with a word before each pattern.

        Every pattern is part of the text, so its first suffix is enough to tell its matches.
        """
        return self.origins[codes] + self.matrix.places(codes, low)

    def smallest_documents(self, windows: np.ndarray, window: int) -> np.ndarray:
        """The smallest document of every window of every segment, segment by segment.

        A segment is matched from its end.  The sorted suffixes tell where the
        last ``window - 1`` words match.  Each step takes the word before the
        pattern, which makes it a window, and then drops the last one.
        """
        shorter, whole = self.prefix_blocks(window - 1)[0], self.prefix_blocks(window)
        least = np.minimum.reduceat(self.documents, _changes(whole[1]))
        result, bounds = np.zeros(int(windows.sum()), np.int64), np.concatenate([[0], np.cumsum(windows)])
        sorted_at = np.empty(len(self.order), np.int64)
        sorted_at[self.order] = np.arange(len(self.order))
        at = self.starts + windows
        low = shorter[sorted_at[at]]
        some, left, at = np.arange(len(at)), windows, at - 1
        while len(some):
            low = self.extend(self.text[at], low)
            result[bounds[some] + left - 1] = least[whole[1][low]]
            more = left > 1
            some, at, left, low = some[more], at[more] - 1, left[more] - 1, shorter[low[more]]
        return result


def _merged(shard: pa.Table) -> pa.Table:
    """One row for each segment, with its text and its smallest and largest document id."""
    key, content, least, most = (shard.column(c).to_numpy() for c in ("key", "content", "least", "most"))
    size = pc.binary_length(shard.column("words")).to_numpy()
    order = np.lexsort((-size, content, key))
    first = _changes(content[order])
    merged = shard.take(pa.array(order[first]))
    for name, values, smallest in (("least", least, np.minimum), ("most", most, np.maximum)):
        merged = merged.set_column(merged.schema.get_field_index(name), name, pa.array(smallest.reduceat(values[order], first)))
    return merged


def _search(shard: pa.Table, window: int) -> pa.RecordBatch:
    """The smallest document of each window, for segments with a window that an earlier document holds."""
    shard = _merged(shard)
    content, least, most = (shard.column(c).to_numpy() for c in ("content", "least", "most"))
    words = Words(shard.column("words").combine_chunks())
    windows = np.diff(words.first) - window + 1
    found = SegmentIndex(words.hashes(), words.first, least).smallest_documents(windows, window)
    starts = np.concatenate([[0], np.cumsum(windows)])
    useful = np.flatnonzero(np.minimum.reduceat(found, starts[:-1]) < most)
    index, cuts = ragged(starts[useful], windows[useful])
    holders = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(found[index]))
    return pa.record_batch({"content": content[useful], "holders": holders})


def _search_shards(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by key; an index holds whole keys and about ``INDEX_BYTES`` of text.

    Copies of a segment are merged as they come, so a key with many of them needs
    no more memory than its different segments.
    """
    held: list[pa.Table] = []
    size, limit = 0, INDEX_BYTES
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        size += batch.nbytes
        if size < limit:
            continue
        table = pa.concat_tables(held)
        keys = table.column("key").to_numpy()
        whole = int(np.searchsorted(keys, keys[-1]))
        if whole:
            yield _search(table.slice(0, whole), window)
        table = _merged(table.slice(whole))
        held, size = [table], table.nbytes
        limit = max(INDEX_BYTES, 2 * size)
    if held:
        yield _search(pa.concat_tables(held), window)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring windows of a segment with the same smallest document, the holder, as one row.

    ``skip`` is the number of the segment's windows before them.
    """
    for batch in batches:
        holders, windows = batch.column("holders").flatten().to_numpy(), pc.list_value_length(batch.column("holders")).to_numpy()
        starts = np.cumsum(windows) - windows
        new = np.ones(len(holders), bool)
        new[1:] = holders[1:] != holders[:-1]
        new[starts] = True
        first, segment = np.flatnonzero(new), np.repeat(np.arange(len(windows)), windows)[new]
        size, skip = np.diff(np.append(first, len(holders))), first - starts[segment]
        content = batch.column("content").to_numpy()[segment]
        yield pa.record_batch({"content": content, "holder": holders[first], "skip": skip.astype(np.int32), "size": size.astype(np.int32)})


def _emit_places(batches: Iterator[pa.RecordBatch], window: int, marks) -> Iterator[pa.RecordBatch]:
    """Where each document holds which segment."""
    for block in blocks(batches):
        words = Words(block.column("text"))
        start, _, _, content, *_ = _segments(words, window, marks.value)
        owner = words.owners()[start]
        yield pa.record_batch(
            {
                "content": content.view(np.int64),
                "doc_id": block.column("doc_id").to_numpy()[owner],
                "text_hash": block.column("text_hash").to_numpy()[owner],
                "at": (start - words.first[owner]).astype(np.int32),
            }
        )


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("text_hash"))


def repeated_windows(documents: DataFrame, window: int = WINDOW, frequent: int = FREQUENT) -> DataFrame:
    """For each document with repeated windows: doc_id, text_hash, and ``windows``.

    These are runs of neighbouring windows: the first word of the first one (from 0), and their number.
    """
    if not ANCHOR < window <= SegmentIndex.DEPTH:
        raise ValueError(f"a window has {ANCHOR + 1} to {SegmentIndex.DEPTH} words")
    texts = _texts(documents).where("doc_id IS NOT NULL")
    marks = documents.sparkSession.sparkContext.broadcast(anchor_filter(texts, window, frequent))
    segments = texts.select("doc_id", "text").mapInArrow(
        lambda batches: _emit_segments(batches, window, marks), "key long, content long, least long, most long, words string"
    )
    answers = (
        segments.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _runs(_search_shards(batches, window)), "content long, holder long, skip int, size int")
    )
    places = texts.mapInArrow(lambda batches: _emit_places(batches, window, marks), "content long, doc_id long, text_hash long, at int")
    return (
        places.join(answers, "content")
        .where("holder < doc_id")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct((F.col("at") + F.col("skip")).alias("at"), "size")).alias("windows"))
    )


def _marked(batches: Iterator[pa.RecordBatch], marks, wanted: bool) -> Iterator[pa.RecordBatch]:
    """The rows that may have repeated windows, or the others."""
    for batch in batches:
        may = HashFilter.marked(marks.value.repeated, batch.column("text_hash").to_numpy().view(np.uint64))
        may &= batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
        yield batch.filter(pa.array(may == wanted))


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words of each text outside of its repeated windows; without a column of windows it has none."""
    for block in blocks(batches):
        words = Words(block.column("text"))
        n, keep = len(words.starts), np.ones(len(words.starts), bool)
        if "windows" in block.schema.names:
            repeated = block.column("windows")
            per_text = pc.fill_null(pc.list_value_length(repeated), 0).to_numpy()
            at, size = (column.to_numpy() for column in repeated.flatten().flatten())
            at = at + np.repeat(words.first[:-1], per_text)
            keep = np.cumsum(np.bincount(at, minlength=n + 1) - np.bincount(at + size + window - 1, minlength=n + 1))[:n] == 0
        kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
        text, bounds = _joined(words, np.flatnonzero(keep), kept)
        n_words, n_kept = np.diff(words.first), np.diff(kept)
        texts = pa.Array.from_buffers(pa.string(), block.num_rows, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(text)])
        yield pa.record_batch({"doc_id": block.column("doc_id"), "n_words": n_words, "n_removed": n_words - n_kept, "kept_text": texts})


def _joined(words: Words, kept: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each text joined by one space, back to back, and each text's bounds.

    ``first`` holds the place of each text's first word in ``kept``.
    """
    starts, ends = words.starts[kept], words.ends[kept]
    more = np.ones(len(kept), bool)
    more[first[1:][np.diff(first) > 0] - 1] = False
    data = words.data.copy()
    data[ends[more]] = ord(" ")
    ends = ends + more
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts] = 1
    edge[ends] -= 1
    return data[np.cumsum(edge[:-1], dtype=np.int8).view(bool)], np.concatenate([[0], np.cumsum(ends - starts)])[first]


def without_repeats(documents: DataFrame, window: int = WINDOW, frequent: int = FREQUENT) -> DataFrame:
    """Each document without its repeated words: doc_id, n_words, n_removed, kept_text (words joined by one space)."""
    texts = _texts(documents)
    found = stored(repeated_windows(documents, window, frequent), "repeats")
    marks = documents.sparkSession.sparkContext.broadcast(hash_filter(found.select("text_hash", F.lit(False))))
    some = texts.mapInArrow(lambda batches: _marked(batches, marks, True), texts.schema).join(found, ["doc_id", "text_hash"], "left")
    schema = "doc_id long, n_words long, n_removed long, kept_text string"
    rest = texts.mapInArrow(lambda batches: _cut(_marked(batches, marks, False), window), schema)
    return some.select("doc_id", "text", "windows").mapInArrow(lambda batches: _cut(batches, window), schema).unionByName(rest)


def digest(kept: DataFrame) -> DataFrame:
    """The same without the text: its SHA-256 in place of it."""
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
