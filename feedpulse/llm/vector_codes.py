"""Compressing vectors to short codes by product quantisation, in exact integers.

A component ``x`` becomes ``floor(256 * x)``.  Vectors are cut into equal parts, and
every part position has a codebook of ``ENTRIES`` entries, which starts as that part
of the vectors with the smallest ids.  Each round assigns every part to its nearest
entry (ties to the lower index) and moves the entries to the means of their parts,
rounded down.

1. Each task gathers up to ``SLAB`` vectors into a slab.  In a slab, the points of a
   part position are sorted along a Hilbert curve and cut into flat blocks of
   ``BLOCK`` neighbours.  A block stores the least and greatest value of each
   component and their sums.  Slabs are stored once and read in every round.
2. A round measures the codebook against the boxes.  An entry that is farther from the
   whole box than another one from its farthest corner can't be nearest to any point
   in it.  Blocks with one entry left add their stored sums; only the others compare
   their points with the entries on their list.
3. Tasks add up sums and counts for each entry, so the driver receives one row for
   each entry and part position, however many vectors there are.

Left out are vectors that are null or hold null or non-finite components, those with
a component of ``LIMIT`` or more (their squared distances don't fit 64 bits) and those
that differ in length from the vector with the smallest id.  Vectors whose length is
no multiple of the number of parts are filled up with zeros.  Of rows with equal ids all
are coded; the smallest vectors of them seed the codebook first.  Rows without an id
come last.  With fewer vectors than entries the codebook is as small as their number,
and without any there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.session import stored

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
LIMIT = 1 << 16
SLAB = 1 << 15
BLOCK = 32


def usable(vector: str = "embedding") -> Column:
    """Whether a vector can be coded."""
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of integer points (one row each) along a Hilbert curve through their bounding box."""
    n, dims = points.shape
    used = min(dims, 15)
    bits = max(1, min(8, 60 // used))
    low = points.min(axis=0)
    spread = np.maximum(points.max(axis=0) - low, 1)
    x = ((points - low)[:, :used] * ((1 << bits) - 1) // spread[:used]).T.copy()
    # Turn coordinates into the transposed index: undo the rotations and reflections of each level, then Gray-decode.
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for i in range(used):
            high = (x[i] & level) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, used):
        x[i] ^= x[i - 1]
    flip, level = np.zeros(n, np.int64), 1 << (bits - 1)
    while level > 1:
        flip ^= np.where(x[used - 1] & level, level - 1, 0)
        level >>= 1
    x ^= flip
    index = np.zeros(n, np.int64)
    for bit in reversed(range(bits)):
        for i in range(used):
            index = index << 1 | (x[i] >> bit & 1)
    return np.argsort(index, kind="stable")


def shortlists(boxes: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box (least and greatest corner), which entries may be nearest to a point in it."""
    least, most = np.zeros((2, len(boxes), len(entries)), np.int64)
    for d in range(entries.shape[1]):
        under, over = boxes[:, 0, d, None] - entries[:, d], entries[:, d] - boxes[:, 1, d, None]
        least += np.maximum(np.maximum(under, over), 0) ** 2
        most += np.maximum(np.abs(under), np.abs(over)) ** 2
    return least <= most.min(axis=1)[:, None]


def nearest(points: np.ndarray, lists: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of every point of each block, out of the block's list; ties go to the lower index.

    Blocks with lists of about the same length share one kernel.
    """
    sizes, chosen = lists.sum(axis=1), np.zeros(points.shape[:2], np.int64)
    ranked = np.argsort(~lists, axis=1, kind="stable")
    low = 0
    while low < lists.shape[1]:
        high = min(max(4, 2 * low), lists.shape[1])
        some = np.flatnonzero((sizes > low) & (sizes <= high))
        listed = ranked[some, :high]
        listed = np.where(np.arange(high) < sizes[some, None], listed, listed[:, :1])
        away = np.zeros((len(some), points.shape[1], high), np.int64)
        for d in range(points.shape[2]):
            away += (points[some, :, d, None] - entries[listed, d][:, None, :]) ** 2
        chosen[some] = np.take_along_axis(listed, away.argmin(axis=2), axis=1)
        low = high
    return chosen


class Part(NamedTuple):
    """One part position of a slab: sorted points, their places in the slab, and the blocks' boxes and sums."""

    points: np.ndarray
    order: np.ndarray
    boxes: np.ndarray
    sums: np.ndarray

    @classmethod
    def sort(cls, points: np.ndarray) -> Part:
        order = hilbert_order(points)
        points, starts = points[order], np.arange(0, len(points), BLOCK)
        boxes = np.stack([np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)], axis=1)
        return cls(points, order, boxes, np.add.reduceat(points, starts))

    def dump(self) -> dict:
        return {name: value.astype("<i8" if name == "sums" else "<i4").tobytes() for name, value in self._asdict().items()}

    @classmethod
    def load(cls, row: dict) -> Part:
        order = np.frombuffer(row["order"], "<i4")
        width = len(row["points"]) // len(row["order"])
        points, boxes = np.frombuffer(row["points"], "<i4"), np.frombuffer(row["boxes"], "<i4")
        sums = np.frombuffer(row["sums"], "<i8").reshape(-1, width)
        return cls(points.reshape(-1, width).astype(np.int64), order, boxes.reshape(-1, 2, width).astype(np.int64), sums)

    def blocks(self, some: np.ndarray) -> np.ndarray:
        """The points of some blocks; the last one is filled up with copies of its last point."""
        places = np.minimum(some[:, None] * BLOCK + np.arange(BLOCK), len(self.points) - 1)
        return self.points[places]

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many points are nearest to each entry, and their sums."""
        lists = shortlists(self.boxes, entries)
        sizes = np.diff(np.append(np.arange(0, len(self.points), BLOCK), len(self.points)))
        alone = lists.sum(axis=1) == 1
        mixed = np.flatnonzero(~alone)
        real = (np.arange(BLOCK) < sizes[mixed, None]).ravel()
        points = self.blocks(mixed)
        owner = np.concatenate([lists[alone].argmax(axis=1), nearest(points, lists[mixed], entries).ravel()[real]])
        counts = np.concatenate([sizes[alone], np.ones(real.sum(), np.int64)])
        sums = np.concatenate([self.sums[alone], points.reshape(-1, points.shape[2])[real]])
        number, total = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        np.add.at(number, owner, counts)
        np.add.at(total, owner, sums)
        return number, total

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each vector's part and its squared distance, in the order of the slab."""
        lists = shortlists(self.boxes, entries)
        chosen = nearest(self.blocks(np.arange(len(lists))), lists, entries).ravel()[: len(self.points)]
        code, away = np.zeros((2, len(chosen)), np.int64)
        code[self.order] = chosen
        away[self.order] = ((self.points - entries[chosen]) ** 2).sum(axis=1)
        return code, away


_PART = pa.struct([(name, pa.binary()) for name in Part._fields])


def _slabs(batches: Iterator[pa.RecordBatch], width: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Gather rows of id, label and vector into slabs."""

    def slab(table: pa.Table) -> pa.RecordBatch:
        values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
        points = np.zeros((table.num_rows, parts * width), np.int64)
        points[:, : values.shape[1]] = np.floor(values.astype(np.float64) * SCALE)
        sorted_parts = [Part.sort(points[:, p * width : (p + 1) * width]).dump() for p in range(parts)]
        one = pa.array([0, table.num_rows], pa.int32())
        columns = [pa.ListArray.from_arrays(one, table.column(c).combine_chunks()) for c in ("id", "label")]
        return pa.record_batch([*columns, pa.array([sorted_parts], pa.list_(_PART))], ["ids", "labels", "parts"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= SLAB:
            yield slab(pa.Table.from_batches(held))
            held = []
    if sum(b.num_rows for b in held):
        yield slab(pa.Table.from_batches(held))


def _totals(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
    for batch in batches:
        for row in batch.column("parts"):
            for p, part in enumerate(row.as_py()):
                found = Part.load(part).totals(codebooks[p])
                counts[p] += found[0]
                sums[p] += found[1]
    used = np.argwhere(counts)
    rows = {"part": used[:, 0], "entry": used[:, 1], "n": counts[counts > 0]}
    places = pa.array(np.arange(len(used) + 1) * codebooks.shape[2], pa.int32())
    yield pa.record_batch([*map(pa.array, rows.values()), pa.ListArray.from_arrays(places, pa.array(sums[counts > 0].ravel()))], [*rows, "sums"])


def train(slabs: DataFrame, codebooks: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Move the entries (by part, entry and component) to the means of their parts, ``rounds`` times."""
    for _ in range(rounds):
        shared = slabs.sparkSession.sparkContext.broadcast(codebooks)
        found = slabs.select("parts").mapInArrow(lambda batches, now=shared: _totals(batches, now.value), "part long, entry long, n long, sums array<long>")
        each = found.select("part", "entry", "n", F.posexplode("sums").alias("d", "total"))
        means = each.groupBy("part", "entry", "d").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
        codebooks = codebooks.copy()
        for row in means:
            codebooks[row.part, row.entry, row.d] = row.total // row.n
    return codebooks


def _codes(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k, row in enumerate(batch.column("parts")):
            found = [Part.load(part).codes(codebooks[p]) for p, part in enumerate(row.as_py())]
            text = np.stack([code for code, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            size = 2 * len(codebooks)
            codes = pa.array([text[a : a + size] for a in range(0, len(text), size)], pa.string())
            errors = pa.array(sum(away for _, away in found))
            yield pa.record_batch([batch.column("ids")[k].values, batch.column("labels")[k].values, codes, errors], ["id", "label", "code", "error"])


def compress(vectors: DataFrame, vector: str, id: str, label: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS):
    """The code of every vector, and the codebooks.

    Returns a stored DataFrame of id, label, code (two hex digits for each part) and
    error (the squared distance of the vector from what its code stands for), and the
    codebooks as integers by part, entry and component.
    """
    rows = vectors.where(usable(vector)).select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    order = [F.col("id").asc_nulls_last(), F.col("vector")]
    first = rows.orderBy(*order).first()
    length = len(first.vector) if first else parts
    width = -(-length // parts)
    rows = rows.where(F.size("vector") == length)
    seeds = rows.orderBy(*order).limit(entries).select("vector").collect()
    codebooks = np.zeros((len(seeds), parts * width), np.int64)
    for k, seed in enumerate(seeds):
        codebooks[k, :length] = np.floor(np.array(seed.vector, np.float64) * SCALE)
    codebooks = codebooks.reshape(len(seeds), parts, width).transpose(1, 0, 2)
    part = f"struct<{', '.join(f'{name}: binary' for name in Part._fields)}>"
    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("id", "label")}
    slabs = rows.mapInArrow(lambda batches: _slabs(batches, width, parts), f"ids array<{kinds['id']}>, labels array<{kinds['label']}>, parts array<{part}>")
    slabs = stored(slabs, "slabs")
    codebooks = train(slabs, codebooks, rounds)
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)
    coded = slabs.mapInArrow(lambda batches: _codes(batches, shared.value), f"id {kinds['id']}, label {kinds['label']}, code string, error long")
    return stored(coded, "codes"), codebooks


def expand(codes: Sequence[str], codebooks: np.ndarray) -> np.ndarray:
    """The vectors that codes stand for."""
    chosen = np.frombuffer(bytes.fromhex("".join(codes)), np.uint8).reshape(-1, len(codebooks))
    return np.concatenate([codebooks[p][chosen[:, p]] for p in range(len(codebooks))], axis=1) / SCALE
