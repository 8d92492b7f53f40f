"""Token files against the tokenizer itself and plain lists. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import xxhash

from aulaspark.llm import tokenfiles

DOCS = "doc_id bigint, text string, start string"


@pytest.mark.parametrize("length, largest", [(0, 0), (1, 0), (1, 70_000), (511, 3), (512, 9), (5000, 50_000), (5000, 12)])
def test_wavelet_matrix(length, largest):
    ids = np.random.default_rng(length).integers(0, largest + 1, length).astype("<u4")
    matrix = tokenfiles.WaveletMatrix.of(ids)
    assert (matrix.ids() == ids).all()
    assert [matrix[i] for i in range(0, length, 7)] == ids[::7].tolist()
    for token in {*ids[:20].tolist(), 1, largest + 1, 1 << 20}:
        assert matrix.count(token) == (ids == token).sum()
        assert matrix.count(token, length // 3) == (ids[: length // 3] == token).sum()
        assert matrix.places(token).tolist() == np.flatnonzero(ids == token).tolist()


def _digest(text: str) -> int:
    return int.from_bytes(xxhash.xxh64(text.encode(), seed=42).digest(), "big", signed=True)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(tokenizer_file)
    found.encode_special_tokens = True
    return found


def test_pieces_give_the_same_ids(tokenizer_file, tokenizer, monkeypatch):
    monkeypatch.setattr(tokenfiles, "KEPT_PIECES", 400)
    with open(tokenizer_file, encoding="utf-8") as f:
        own = tokenfiles.PieceEncoder(f.read())
    rnd = random.Random(1)
    signs = "aeiñrst  \n\t'.é1\x1c\x85\xa0 ​中😀՘\U00010940"
    for _ in range(40):
        texts = ["".join(rnd.choices(signs[: rnd.choice([15, 30])], k=rnd.randint(0, 90))) for _ in range(50)]
        want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [i.tolist() for i in own.encode(texts)] == want
    assert len(own.known) <= 400


@pytest.mark.parametrize("size", [1 << 22, 300])
def test_documents_in_files(spark, tmp_path, tokenizer_file, tokenizer, monkeypatch, size):
    monkeypatch.setattr(tokenfiles, "FILE_IDS", size)
    rnd = random.Random(2)
    docs = [(i, " ".join(rnd.choices(["one", "two", "Three!", "x\ny"], k=rnd.randint(0, 60)))) for i in range(-20, 300, 3)]
    docs += [(7, None), (8, "<|endoftext|>"), (9, "long " * 5000), (9, "long " * 5000), (9, "a"), (None, "no id")]
    rnd.shuffle(docs)
    files = tokenfiles.write_token_files(spark.createDataFrame([(*d, "x") for d in docs], DOCS), tokenizer_file,
                                         f"{tmp_path}/files")
    want, start = [], 0
    for key, text in sorted(docs, key=lambda d: (d[0] is None, d[0], _digest(d[1] or ""))):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, tokenfiles.END]
        want.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, tokenfiles.read_documents(files).collect()), key=lambda r: r[1]) == want
    token = tokenizer.encode("one", add_special_tokens=False).ids[0]
    places = [(k, at) for k, text in docs for at, i in enumerate(tokenizer.encode(text or "").ids) if i == token]
    assert sorted(map(tuple, tokenfiles.find_token(files, token).collect()), key=str) == sorted(places, key=str)


def test_no_documents(spark, tmp_path, tokenizer_file):
    files = tokenfiles.write_token_files(spark.createDataFrame([], DOCS), tokenizer_file, f"{tmp_path}/files")
    assert not tokenfiles.read_documents(files).count() and not tokenfiles.find_token(files, 3).count()
