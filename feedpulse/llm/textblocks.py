"""Words of many texts as flat arrays, for operators that run inside Arrow tasks.

A word is a maximal run of bytes other than space and ``\\t`` to ``\\r``, which
for UTF-8 text is the same as a run of characters outside that set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BREAKS = b" \t\n\x0b\x0c\r"
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(BREAKS)] = False
_P1, _P2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Masks that keep the first 0 to 8 bytes of an integer of :func:`load8`.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
BLOCK_BYTES = 4 << 20


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _P2
    return h ^ (h >> np.uint64(29))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts back to back and each text's bounds; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, bounds, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text, which bounds a task's memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // size
        cuts = np.flatnonzero(np.diff(block)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def load8(data: np.ndarray) -> np.ndarray:
    """For every byte position, the next eight bytes as one integer; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


class Words:
    """The words of a block of texts: byte bounds, 64-bit hashes, and each text's first word.

    ``inside`` tells for each byte whether it may be part of a word.
    """

    def __init__(self, texts: pa.Array, inside: np.ndarray = _IS_WORD):
        self.data, bounds = text_buffer(texts)
        word = inside[self.data]
        edge = np.zeros(len(word) + 1, bool)
        edge[bounds] = True
        before, after = np.zeros(len(word), bool), np.zeros(len(word), bool)
        before[1:], after[:-1] = word[:-1], word[1:]
        self.starts = np.flatnonzero(word & (~before | edge[:-1]))
        self.ends = np.flatnonzero(word & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        view, left = load8(self.data), self.ends - self.starts
        h = left.astype(np.uint64) * _P1
        h = mixed(h ^ ((view[self.starts] & _FIRST_BYTES[np.minimum(left, 8)]) * _P1))
        some = np.flatnonzero(left > 8)
        at, left = self.starts[some] + 8, left[some] - 8
        while len(some):
            h[some] = mixed(h[some] ^ ((view[at] & _FIRST_BYTES[np.minimum(left, 8)]) * _P1))
            more = left > 8
            some, at, left = some[more], at[more] + 8, left[more] - 8
        return h

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def run_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive items."""
    total = np.zeros(max(len(h) - n + 1, 0), np.uint64)
    for i in range(n):
        total = total * _P1 + h[i : i + len(total)]
    return mixed(total)


def ragged(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices ``start, start + 1, ...`` of each run, back to back, and where each run begins."""
    at = np.concatenate([[0], np.cumsum(sizes)])
    return np.repeat(starts - at[:-1], sizes) + np.arange(at[-1]), at
