"""Token files against the tokenizer itself, and the wavelet matrix against the plain sequence."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.token_store import WaveletMatrix, encode_texts, find_token, read_tokens, token_checksums, write_tokens


def test_files_hold_what_the_tokenizer_says(spark, table, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(2)
    parts = ["word", " ", "  ", "\n", "\t ", " ", "　 ", "é", "😀", "don't", "123", "!?", "<|endoftext|>", "\0", "Über", "\x85", "\r\n", " 's"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))) for i in rng.sample(range(1000), 300)]
    rows += [(2000, None), (2001, ""), (2002, "long text " * 20_000)]
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected.append((doc_id, start, ids))
        start += len(ids)
    write_tokens(table(rows), f"{tmp_path}/tokens", path)
    assert sorted((r.doc_id, r.start, r.tokens) for r in read_tokens(spark, f"{tmp_path}/tokens").collect()) == expected
    sums = [(i, s, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, s, ids in expected]
    assert sorted(map(tuple, token_checksums(spark, f"{tmp_path}/tokens").collect())) == sums
    for token in (0, expected[0][2][0], 50_000):
        found = sorted(map(tuple, find_token(spark, f"{tmp_path}/tokens", token).collect()))
        assert found == [(i, place) for i, _, ids in expected for place, other in enumerate(ids) if other == token]
    write_tokens(table([]), f"{tmp_path}/none", path)
    assert token_checksums(spark, f"{tmp_path}/none").count() == 0
    write_tokens(table([(7, "again"), (7, "again"), (None, "no id")]), f"{tmp_path}/odd", path)
    assert [r.doc_id for r in token_checksums(spark, f"{tmp_path}/odd").orderBy("start").collect()] == [None, 7, 7]


def test_white_space_of_every_kind():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(5)
    parts = ["word", "a", " ", "  ", "\n", "\n\n", "\t ", " \n", "\r\n", "\u3000 ", "\x85", "é", "😀", "don't", " 's", "12", "!?", "<|endoftext|>", "\0"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 7))) for _ in range(20_000)]
    expected = [e.ids + [0] for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    for some in (slice(0, 0), slice(0, 1), slice(None)):
        ids, counts = encode_texts(pa.array(texts[some], pa.string()), path)
        assert ids.tolist() == [i for text in expected[some] for i in text] and counts.tolist() == list(map(len, expected[some]))
    assert encode_texts(pa.array(["", None]), path)[0].tolist() == [0, 0]


@pytest.mark.parametrize("n", [1, 63, 64, 65, 3000])
def test_wavelet_matrix(n):
    ids = np.random.default_rng(n).integers(0, 40, n).astype(np.uint16) * 1500
    matrix = WaveletMatrix.of(ids)
    assert matrix.decode().tolist() == ids.tolist() == [matrix[i] for i in range(n)]
    for value in {*ids.tolist()[:5], 1}:
        assert matrix.locate(value) == np.flatnonzero(ids == value).tolist()
        assert matrix.count(value, n // 3, n) == (ids[n // 3:] == value).sum()
