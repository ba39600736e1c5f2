"""Near-duplicates by SimHash.

A document's fingerprint has 64 bits; each is 1 if it is set in over half of the
hashes of the text's word shingles.  Documents are linked if their fingerprints
differ in at most ``distance`` bits.

The links are found by the generalised pigeonhole principle.  The 64 bits are
grouped into parts, correlated bits together, and part ``i`` gets its own
threshold ``t_i``, with ``sum(t_i + 1) = distance + 1``.  Then any two
fingerprints within the distance differ in at most ``t_i`` bits of some part.
Dynamic programming chooses the thresholds with the lowest estimated number of
probes and candidates, for several numbers of parts.

Only distinct fingerprints take part in the search, whatever the number of
copies.  Fingerprints that meet in one value of a part are linked by a search
that compares each with those not yet reached, and gives a spanning forest
instead of all pairs.

Null and empty texts have the fingerprint 0.  Repeated rows are kept.  Rows
without an id get a component only through rows that have one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.textblocks import blocks
from feedpulse.operators.components import components
from feedpulse.session import materialize

SHINGLE = 3
DISTANCE = 3
SEED = 42
#: Time to write, sort and read one probe, as a multiple of one comparison.
PROBE_COST = 50
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    counts = np.zeros((8, 8), np.int64)
    for a in range(0, len(hashes), 255):  # a byte counts to 255
        for bit in range(8):
            lanes = ((hashes[a : a + 255] >> np.uint64(bit)) & _LANES).sum(dtype=np.uint64)
            counts[:, bit] += np.array([lanes], "<u8").view(np.uint8)
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and ``fingerprint`` as a signed 64-bit integer."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            prints = np.array([fingerprint(t, shingle) for t in block.column("text").to_pylist()], np.uint64)
            yield pa.record_batch({"doc_id": block.column("doc_id"), "fingerprint": prints.view(np.int64)})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(of, "doc_id long, fingerprint long")


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how often each two of their bits are both set, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((64, 64)), 0
        for batch in batches:
            prints = batch.column(0).to_numpy()
            rows += len(prints)
            for a in range(0, len(prints), 1 << 16):
                bits = _bits(prints[a : a + (1 << 16)]).astype(np.float32)
                total += bits.T @ bits
        yield pa.record_batch({"pair": np.arange(4097), "n": np.append(total.ravel(), rows)})

    sums = distinct.select("fingerprint").mapInArrow(count, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n"))
    both = np.zeros(4097)
    for row in sums.collect():
        both[row.pair] = row.n
    return int(both[-1]), both[:-1].reshape(64, 64)


def group_bits(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of nearly equal size, each grown by the bit most correlated with it."""
    share = both / max(rows, 1)
    mean = np.diag(share)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    related = np.abs((share - np.outer(mean, mean)) / np.outer(spread, spread))
    free, groups = list(range(64)), []
    for k in range(parts):
        group = [free.pop(0)]
        while len(group) < (64 + parts - 1 - k) // parts:
            group.append(free.pop(int(np.argmax(related[np.ix_(free, group)].sum(axis=1)))))
        groups.append(sorted(group))
    return groups


def plan_search(rows: int, both: np.ndarray, distance: int = DISTANCE) -> list[tuple[list[int], int]]:
    """Parts and thresholds with the lowest estimated cost; parts without a threshold are left out."""
    share = np.diag(both) / max(rows, 1)
    differ = 2 * share * (1 - share)
    best: tuple[float, list] = (np.inf, [])
    for parts in range(1, distance + 2):
        groups = group_bits(rows, both, parts)
        costs = []
        for group in groups:
            within = np.zeros(distance + 2)
            within[0] = 1
            for bit in group:
                within[1:] = within[1:] * (1 - differ[bit]) + within[:-1] * differ[bit]
                within[0] *= 1 - differ[bit]
            probes = np.cumsum([len(list(combinations(group, t))) if t < 3 else len(group) ** t / 6 for t in range(distance + 1)])
            costs.append([0.0, *(PROBE_COST * rows * probes + rows * rows * np.cumsum(within)[: distance + 1] * probes)])
        # chosen[s]: the lowest cost of the parts so far whose thresholds plus one add up to s
        chosen = {0: (0.0, [])}
        for group, cost in zip(groups, costs, strict=True):
            step: dict = {}
            for used, (total, way) in chosen.items():
                for spent in range(distance + 2 - used):
                    found = (total + cost[spent], way + [(group, spent - 1)] * (spent > 0))
                    if found[0] < step.get(used + spent, (np.inf,))[0]:
                        step[used + spent] = found
            chosen = step
        best = min(best, chosen[distance + 1], key=lambda x: x[0])
    return best[1]


def _probe(batches: Iterator[pa.RecordBatch], plan: list[tuple[list[int], int]]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint under every value within the threshold of each of its parts."""
    for batch in batches:
        for a in range(0, batch.num_rows, 4096):
            prints = batch.column(0).to_numpy()[a : a + 4096]
            for part, (group, threshold) in enumerate(plan):
                kept = prints & np.array([sum(1 << b for b in group)], np.uint64).view(np.int64)[0]
                for flips in (f for t in range(threshold + 1) for f in combinations(group, t)):
                    flip = np.array([sum(1 << b for b in flips)], np.uint64).view(np.int64)[0]
                    yield pa.record_batch({"part": np.full(len(prints), part, np.int32), "value": kept ^ flip, "fingerprint": prints})


def _forest(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints within the distance of each other, one fewer than each tree has nodes."""
    left = np.unique(prints)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = np.bitwise_count((left ^ one).view(np.uint64)) <= distance
            if near.any():
                yield from ((one, other) for other in left[near])
                queue.extend(left[near])
                left = left[~near]


def _verify(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints under each value; rows come sorted by part and value."""
    rest = np.zeros((3, 0), np.int64)
    for batch in chain(batches, [None]):
        rows = rest if batch is None else np.concatenate([rest, np.stack([batch.column(c).to_numpy().astype(np.int64) for c in range(3)])], axis=1)
        new = np.ones(rows.shape[1] + 1, bool)
        new[1:-1] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        cuts = np.flatnonzero(new)
        if batch is not None:
            rest = rows[:, cuts[-2] :] if len(cuts) > 1 else rows
            cuts = cuts[:-1]
        several = np.flatnonzero(np.diff(cuts) > 1)
        links = [link for k in several for link in _forest(rows[2, cuts[k] : cuts[k + 1]], distance)]
        if links:
            a, b = np.array(links, np.int64).T
            yield pa.record_batch({"a": a, "b": b})


def links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) between fingerprints that join exactly those which chains of close fingerprints join."""
    plan = plan_search(*bit_statistics(distinct), distance)
    return (
        distinct.select("fingerprint")
        .mapInArrow(lambda batches: _probe(batches, plan), "part int, value long, fingerprint long")
        .repartition("part", "value")
        .sortWithinPartitions("part", "value")
        .mapInArrow(lambda batches: _verify(batches, distance), "a long, b long")
    )


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id reachable by links."""
    prints = materialize(fingerprints(documents, shingle), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    reached = components(links(distinct, distance)).withColumnsRenamed({"node": "fingerprint", "component_id": "root"})
    rooted = distinct.join(reached, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(first, "root").select("fingerprint", "component_id")
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return prints.join(named, "fingerprint").select("doc_id", hexed, "component_id")
