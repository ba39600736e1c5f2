"""Token ids in compressed files with random access.

Documents are sorted by id and cut into shards.  Each shard is one file: the ids
of its documents, the place of each one's first token, and a wavelet matrix of
all tokens, whose bit-planes are compressed one by one.  :class:`TokenFile`
reads single tokens, counts an id up to any place and finds its occurrences from
that file alone.

Layout: ``WVM1``, the length of a JSON header as a little-endian 32-bit integer,
the header, then the sections that it lists, each compressed with Zstandard.

Null texts are empty and hold only the end token.  Repeated rows are written
each time, next to each other.  Rows without an id come first.  An empty table
gives no file.
"""

from __future__ import annotations

import json
import os
import posixpath
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.textblocks import blocks, ragged, text_buffer
from feedpulse.llm.wavelet import Bits, WaveletMatrix
from feedpulse.session import materialize, scratch_folder

MAGIC = b"WVM1"
VOCABULARY = "byte_bpe_50k.json"
END = 2
#: A shard is cut before a document once it holds this many tokens.
SHARD_TOKENS = 1 << 22
#: Pieces that go to the library in one call.
JOINED = 50_000
#: Pieces that an encoder remembers before it starts anew.
KNOWN = 1_000_000
#: Text encoded at a time; more text repeats more pieces.
BLOCK_BYTES = 8 << 20

# Kinds of bytes: a space, a line break, an ASCII letter, other printable ASCII but the apostrophe, any printable
# ASCII, and a byte that surely begins a visible character (the lead bytes left out begin white space too).
SPACE, BREAK, LETTER, MARK, ASCII, SEEN = (1 << k for k in range(6))
_KINDS = np.zeros(256, np.uint8)
_KINDS[0x20], _KINDS[0x0A] = SPACE, BREAK
_KINDS[0x21:0x7F] = ASCII | SEEN
for _byte in range(0x21, 0x7F):
    _KINDS[_byte] |= LETTER if chr(_byte).isalpha() else 0 if chr(_byte) in "'0123456789" else MARK
_KINDS[0xC3:] = SEEN
_KINDS[0xE1:0xE4] = 0


class Encoder:
    """Encodes texts with a byte-level vocabulary of the ``tokenizers`` library.

    Such a vocabulary first splits texts into words, numbers, marks and white
    space.  Texts are cut at such places, and each distinct piece is encoded once;
    up to ``KNOWN`` pieces are remembered.  Pieces go to the library joined by a special token, which
    separates them like the ends of a text and shows where each one ends.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        if not special:
            raise ValueError(f"{path} has no special token")
        self.mark, self.marker = next(iter(special.items()))
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces back to back, and the number of ids of each."""
        odd = np.flatnonzero(pc.match_substring(pieces, self.marker).to_numpy(zero_copy_only=False))
        found, sizes = [], []
        for a, b in zip([-1, *odd], [*odd, len(pieces)], strict=True):
            if a >= 0:  # it holds the marker itself
                own = self._ids(pieces[int(a)].as_py())
                found.append(np.array(own, np.uint32))
                sizes.append([len(own)])
            for c in range(a + 1, b, JOINED):
                some = pieces.slice(c, min(JOINED, b - c))
                joined = pc.binary_join(pa.ListArray.from_arrays([0, len(some)], some), pa.scalar(self.marker, some.type))[0].as_py()
                ids = np.array(self._ids(joined + self.marker), np.uint32)
                ends = np.flatnonzero(ids == self.mark)
                found.append(np.delete(ids, ends))
                sizes.append(np.diff(ends, prepend=-1) - 1)
        return np.concatenate(found), np.concatenate(sizes).astype(np.int64)

    def _lookup(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each piece stand in ``self.ids``, and how many there are; new pieces are added."""
        if len(self.known) > KNOWN:
            self._forget()
        new = pieces.filter(pc.invert(pc.is_in(pieces, value_set=self.known)))
        if len(new):
            ids, sizes = self._encode(new)
            self.known = pa.concat_arrays([self.known, new])
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        at = pc.index_in(pieces, value_set=self.known).to_numpy()
        return (np.cumsum(self.sizes) - self.sizes)[at], self.sizes[at]

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Places where the vocabulary's pattern always begins a new match, whatever stands around them."""
        padded = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(1, np.uint8)])
        kinds = _KINDS[padded]
        two, last, this, ahead = kinds[:-3], kinds[1:-2], kinds[2:-1], kinds[3:]
        cut = np.zeros(len(data) + 1, bool)
        cut[:-1] = (
            ((this & SPACE > 0) & (ahead & SEEN > 0))
            | ((last & LETTER > 0) & (this & MARK > 0))
            | ((last & ASCII > 0) & (this & BREAK > 0))
            | ((two & ASCII > 0) & (last & BREAK > 0) & (this & ASCII > 0))
        )
        text, marker = data.tobytes(), self.marker.encode()
        at = text.find(marker)
        while at >= 0:
            cut[at + 1 : at + len(marker)] = False
            at = text.find(marker, at + 1)
        cut[bounds] = True
        return np.flatnonzero(cut)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids back to back, and the number of ids of each text."""
        data, bounds = text_buffer(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        cuts = self._cuts(data, bounds)
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        starts, sizes = self._lookup(pieces.dictionary)
        which = pieces.indices.to_numpy()
        chosen, at = ragged(starts[which], sizes[which])
        return self.ids[chosen], np.diff(at[np.searchsorted(cuts, bounds)])


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker, which serves its tasks one after the other."""
    return Encoder(path)


def _with_end(ids: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
    return np.insert(ids, np.cumsum(sizes), end)


def write_file(folder: str, name: str, doc_ids: np.ndarray, sizes: np.ndarray, tokens: np.ndarray) -> None:
    """Write one shard under a temporary name and rename it, so that a repeated task replaces its file whole."""
    narrow = tokens.astype(np.uint16) if tokens.max(initial=0) < 1 << 16 else tokens
    matrix = WaveletMatrix.build(narrow, max(1, int(tokens.max(initial=0)).bit_length()))
    known = doc_ids if doc_ids.dtype == np.int64 else doc_ids.astype(np.int64)
    parts = [known.tobytes(), sizes.astype(np.int64).tobytes(), *(p.packed.tobytes() for p in matrix.planes)]
    packed = [pa.compress(part, "zstd", asbytes=True) for part in parts]
    header = {"tokens": len(tokens), "documents": len(sizes), "sections": [[len(p), len(q)] for p, q in zip(parts, packed, strict=True)]}
    header = json.dumps(header).encode()
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    draft = posixpath.join(root, f".{name}.{os.urandom(6).hex()}")
    with files.open_output_stream(draft) as out:
        out.write(MAGIC + struct.pack("<I", len(header)) + header)
        for part in packed:
            out.write(part)
    files.move(draft, posixpath.join(root, name))


class TokenFile:
    def __init__(self, folder: str, name: str):
        files, root = fs.FileSystem.from_uri(folder)
        with files.open_input_stream(posixpath.join(root, name)) as source:
            if source.read(4) != MAGIC:
                raise ValueError(f"{name} is not a token file")
            header = json.loads(source.read(struct.unpack("<I", source.read(4))[0]))
            parts = [pa.decompress(source.read(small), size, "zstd", asbytes=True) if size else b"" for size, small in header["sections"]]
        self.doc_ids = np.frombuffer(parts[0], np.int64)
        self.sizes = np.frombuffer(parts[1], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.matrix = WaveletMatrix([Bits(np.frombuffer(p, np.uint8), header["tokens"]) for p in parts[2:]], header["tokens"])

    def tokens(self) -> np.ndarray:
        """All token ids in order."""
        return self.matrix.decode(np.uint16 if len(self.matrix.planes) <= 16 else np.uint32)

    def token(self, at) -> np.ndarray:
        """The token ids at the given places."""
        return self.matrix.access(np.atleast_1d(at))

    def count(self, token: int, before: int | None = None) -> int:
        """How often a token id occurs before a place, or at all."""
        if token >> len(self.matrix.planes):
            return 0
        end = self.matrix.size if before is None else before
        return int(self.matrix.rank(np.array([token]), np.array([end]))[0])

    def find(self, token: int) -> np.ndarray:
        """The places of a token id."""
        return np.zeros(0, np.int64) if token >> len(self.matrix.planes) else self.matrix.occurrences(token)


def write_tokens(documents: DataFrame, folder: str, vocabulary: str, end: int = END) -> DataFrame:
    """Write the documents' tokens in ascending order of doc_id below ``folder``, a URI that all executors reach.

    Returns one row for each file, in order: part, shard, name, tokens, and ``start``, the tokens before it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held: list[tuple] = []
        shard = 0

        def close():
            name = f"tokens-{part:06d}-{shard:06d}.wvm"
            ids, sizes, tokens = (np.concatenate(x) for x in zip(*held, strict=True))
            write_file(folder, name, ids, sizes, tokens)
            held.clear()
            return pa.record_batch({"part": [part], "shard": [shard], "name": [name], "tokens": [len(tokens)]})

        for block in blocks(batches, size=BLOCK_BYTES):
            ids, sizes = encoder(vocabulary).encode(block.column("text"))
            tokens = _with_end(ids, sizes, end)
            held.append((block.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy(), sizes + 1, tokens))
            if sum(len(x[2]) for x in held) >= SHARD_TOKENS:
                yield close()
                shard += 1
        if held:
            yield close()

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = materialize(ordered.mapInArrow(write, "part long, shard long, name string, tokens long"), "token-files")
    return files.withColumn("start", F.expr("sum(tokens) OVER (ORDER BY part, shard) - tokens"))


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """One row for each document of the files: doc_id, start (tokens before it), n_tokens and the CRC-32 of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["name"])
                data = memoryview(file.tokens().astype("<u4")).cast("B")
                sums = [zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(file.starts.tolist(), file.sizes.tolist(), strict=True)]
                ids = pa.array(file.doc_ids, mask=file.doc_ids == np.iinfo(np.int64).min)
                yield pa.record_batch({"doc_id": ids, "start": file.starts + row["start"], "n_tokens": file.sizes, "ids_crc32": np.array(sums, np.int64)})

    spread = files.select("name", "start").repartition(max(1, files.sparkSession.sparkContext.defaultParallelism), "name")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_to_files(documents: DataFrame, vocabulary: str | None = None, folder: str | None = None) -> DataFrame:
    """Write token files and read them back: one row for each document.

    The vocabulary is a path on every executor, by default ``VOCABULARY`` in the
    folder that TOKENIZER_DIR names; the files go to a new folder below the
    shared checkpoint folder unless ``folder`` names another.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    folder = folder or scratch_folder(documents.sparkSession, "tokens")
    folder = folder if "://" in folder else f"file://{folder}" if not folder.startswith("file:") else folder.replace("file:", "file://", 1)
    return read_documents(write_tokens(documents, folder, vocabulary), folder)
