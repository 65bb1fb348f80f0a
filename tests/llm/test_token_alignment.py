"""Aligned tokens against plain loops over both tokenizers' offsets."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sheetwise.llm import tokens
from sheetwise.llm.token_alignment import PIECE_FILE, align_tokenizers, common_ends, gallop, token_groups


def test_galloping_equals_binary_search():
    pick = np.random.default_rng(0)
    for top in (5, 200, 100_000):
        for _ in range(100):
            a, b = (np.unique(pick.integers(0, top, pick.integers(0, 300))) for _ in range(2))
            assert gallop(a, b).tolist() == np.searchsorted(b, a).tolist()
            in_a, in_b = common_ends(a, b)
            assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


def spelled(token: str) -> bytes:
    """Bytes of a byte-level token."""
    letters = {**{chr(i): i for i in [*range(33, 127), *range(161, 173), *range(174, 256)]}}
    letters |= {chr(256 + k): i for k, i in enumerate(i for i in range(256) if chr(i) not in letters)}
    return bytes(letters[c] for c in token)


class Loops:
    """The same by plain loops, one text at a time."""

    def __init__(self):
        self.first = Tokenizer.from_file(tokens.tokenizer_path())
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))

    def groups(self, text):
        if not text:
            return []
        a = [(i, spelled(self.first.id_to_token(i))) for i in self.first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, self.second.id_to_piece(i)) for i in self.second.encode(text)]
        b = [(i, bytes([int(t[3:5], 16)]) if self.second.is_byte(i) else t.replace("▁", " ").encode()) for i, t in b]
        if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == b" " + text.encode():
            return []
        out, group, at = [], ([], []), [0, 0]
        a, b = a[::-1], b[::-1]
        while a or b:
            side = 0 if at[0] <= at[1] else 1
            i, t = (a, b)[side].pop()
            group[side].append(i)
            at[side] += len(t)
            if at[0] == at[1]:
                out.append(group)
                group = ([], [])
        return out


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    bits = ["word", "Hetionon,", "the", " ", " ", " ", "  ", "\n", "\n\n", "12", "'s", "é", "\t", "漢字", "🙂", "▁", "<|endoftext|>", "<s>", "<0x0A>", "\x00", "ﬁ", "\xa0"]
    plain = [b for b in bits if b != "▁"]
    made = ["".join(pick.choice(plain if i % 4 else bits) for _ in range(pick.randint(0, 40))) for i in range(300)]
    return [None, "", " ", "\n", " a", *made, " ".join(made[1::4]) * 30]


def test_alignment_equals_loops(spark, texts, tmp_path):
    loops = Loops()
    want = {i: loops.groups(t) for i, t in enumerate(texts)}
    assert sum(not g for g in want.values()) < 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    count = collections.Counter((a[-1], b[-1]) for gs in want.values() for a, b in gs)
    best = collections.Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    got = {r.doc_id: r for r in align_tokenizers(docs, str(tmp_path)).collect()}
    assert got.keys() == want.keys()
    for i, gs in want.items():
        r, links = got[i], [(a[-1], b[-1]) for a, b in gs]
        assert (r.n_a, r.n_b) == tuple(sum(len(g[k]) for g in gs) for k in (0, 1))
        assert r.n_groups == r.n_links == len(gs)
        assert (r.n_best, r.count_sum) == (sum(count[k] == best[k[1]] for k in links), sum(count[k] for k in links))
        text = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in gs)
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if gs else "")
    for r in token_groups(docs).collect():
        cut = lambda ids, last: [ids[a:b] for a, b in zip([0, *(k + 1 for k in last)], [k + 1 for k in last])]
        assert list(zip(cut(r.a, r.a_last), cut(r.b, r.b_last))) == want[r.doc_id]


def test_odd_tables(odd_docs, no_docs, tmp_path):
    rows = align_tokenizers(odd_docs, str(tmp_path / "odd")).collect()
    assert len(rows) == 10 and sorted(r.n_a > 0 for r in rows) == [False] * 2 + [True] * 8
    assert align_tokenizers(no_docs, str(tmp_path / "none")).count() == 0
