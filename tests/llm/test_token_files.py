"""Packed token files: exact round trip, random access, order of documents."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sheetwise.llm import token_files, tokens
from sheetwise.llm.token_files import TokenFile, pack, read_token_files, unpack, write_token_files


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 20, 32])
def test_pack(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003).astype(np.uint32)
    data = pack(ids, bits)
    assert len(data) == -(-1003 // 8) * bits and (unpack(data, bits, 1003) == ids).all()


def test_pieces_encode_like_the_whole():
    encoder = Tokenizer.from_file(tokens.tokenizer_path())
    text = "It's  a  test\n\nof 12 words , don't\tsplit \n here <|endoftext|> é漢 " * 40
    parts = list(tokens.pieces(text, 50))
    assert len(parts) > 20 and "".join(parts) == text
    assert sum((encoder.encode(p).ids for p in parts), []) == encoder.encode(text).ids


def test_round_trip(spark, odd_docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 512)
    encoder = Tokenizer.from_file(tokens.tokenizer_path())
    files = write_token_files(odd_docs, str(tmp_path / "out"))
    got = read_token_files(files).orderBy("start").collect()
    ids = {t: encoder.encode(t or "", add_special_tokens=False).ids + [0] for t in {r.text for r in odd_docs.collect()}}
    check = lambda t: (len(ids[t]), zlib.crc32(np.array(ids[t], "<u4").tobytes()))
    assert sorted((r.doc_id or 0, r.n_tokens, r.ids_crc32) for r in got) == sorted((r.doc_id or 0, *check(r.text)) for r in odd_docs.collect())
    assert [r.doc_id for r in got] == [None, 1, 1, 2, 3, 4, 5, 6, 6, 7]
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    row = next(r for r in got if r.doc_id == 5)
    file, base = TokenFile(row.path), next(f.start for f in files.collect() if f.path == row.path)
    long = ids[next(r.text for r in odd_docs.collect() if r.doc_id == 5)]
    assert file.ids(row.start - base + 700, 1500).tolist() == long[700:2200]
    assert os.path.getsize(row.path) < 2.2 * file.n_ids + 500  # 16 bits an id


def test_no_documents(no_docs, tmp_path):
    assert read_token_files(write_token_files(no_docs, str(tmp_path / "none"))).count() == 0


def test_words_encode_like_whole_texts():
    pick = random.Random(3)
    bits = ["word", "the", " ", " ", "  ", "\n", "\n\n", " b", "12", "'s", "!?", "é", "\t", "\x1c", "\xa0", "漢", "<|endoftext|>", ",", ".", ")'", "²", "́", "_"]
    for name in (tokens.TOKENIZER_FILE, "word_bpe_49k.json"):
        encoder, known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)), {}
        texts = ["".join(pick.choice(bits) for _ in range(pick.randint(0, 30))) for _ in range(2000)]
        got = [ids.tolist() for ids in tokens.encode(encoder, texts, known)]
        assert got == [encoder.encode(t, add_special_tokens=False).ids for t in texts]


def test_long_batches_are_cut_into_words_a_stretch_at_a_time(monkeypatch):
    encoder = Tokenizer.from_file(tokens.tokenizer_path())
    texts = [f"some words of text {i % 50} " * 100 for i in range(2000)]
    known = {}
    list(tokens.encode(encoder, texts[:50], known))
    tracemalloc.start()
    n = sum(len(ids) > 0 for ids in tokens.encode(encoder, texts, known))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n == 2000 and most < 6 * sum(map(len, texts))
    monkeypatch.setattr(tokens, "AT_ONCE", 50)
    odd = [None, "", "a" * 120, "b" * 30, None, "c" * 30, "é"]
    parts = list(tokens.stretches(pa.array(odd)))
    assert sum(parts, []) == odd and len(parts) > 2 and list(tokens.stretches(pa.array([], pa.string()))) in ([], [[]])
