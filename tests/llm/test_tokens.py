"""Token files: an exact round trip, and access without decoding."""

import os
import zlib

import numpy as np

from corpora import documents, rng
from feedpulse.llm import token_files
from feedpulse.llm.wavelet import WaveletMatrix

__all__ = ["documents", "rng"]


def test_wavelet_matrix_answers_like_the_array():
    values = np.random.default_rng(3).integers(0, 50, 3000).astype(np.uint32)
    matrix = WaveletMatrix.build(values, 6)
    assert (matrix.decode() == values).all()
    at = np.array([0, 1, 63, 64, 65, 2999])
    assert (matrix.access(at) == values[at]).all()
    for value in (0, 7, 49, 63):
        assert (matrix.occurrences(value) == np.flatnonzero(values == value)).all()
        assert matrix.rank(np.array([value]), np.array([1000]))[0] == (values[:1000] == value).sum()


def test_files_hold_the_tokens_of_the_library(documents, rng):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    parts = [" ", "  ", " ", "\n", "\n\n", "\t", "a", "the", "'s", ".", ",x", "é", "12", "😀", "<|endoftext|>", "　", "\xa0", " x"]
    texts = {i: "".join(rng.choice(parts) for _ in range(rng.choice([0, 1, 5, 80]))) for i in range(300)} | {900: None, 901: ""}
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.encode_to_files(documents(texts, start=1)).collect()}
    start = 0
    for i, text in sorted(texts.items()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [token_files.END]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)


def test_a_file_finds_tokens(tmp_path):
    tokens = np.array([5, 2, 70000, 5, 2], np.uint32)
    token_files.write_file(f"file://{tmp_path}", "t.wvm", np.array([1, 2]), np.array([2, 3]), tokens)
    file = token_files.TokenFile(f"file://{tmp_path}", "t.wvm")
    assert file.tokens().tolist() == tokens.tolist() and file.token(2)[0] == 70000
    assert file.find(5).tolist() == [0, 3] and file.count(2) == 2 and file.count(2, 4) == 1 and file.count(1 << 20) == 0
