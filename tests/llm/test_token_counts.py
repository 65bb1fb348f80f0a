"""Token counts through random edits against encoding the whole text again."""

import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheetwise.llm import tokens
from sheetwise.llm.token_counts import LEAF_CHARS, TokenTree, apply_edits, count_tokens, edit

BITS = ["word ", "the", "  ", "\n", "\n\n", "a", " b", "12", "'s", "!? ", "é", "\t", "Zz ", "  x"]


def test_edits_equal_whole_encoding():
    encoder = Tokenizer.from_file(tokens.tokenizer_path())
    count = lambda text: len(encoder.encode(text, add_special_tokens=False).ids)
    pick = random.Random(4)
    some = lambda n: "".join(pick.choice(BITS) for _ in range(n))
    known = {}
    for _ in range(60):
        text = some(pick.randint(0, 1500))
        parts = list(tokens.pieces(text, LEAF_CHARS))
        tree = TokenTree.over([len(p) for p in parts], [count(p) for p in parts])
        for _ in range(10):
            at, removed, added = pick.randint(0, len(text) + 2), pick.choice([0, 1, 3, 50, 900]), some(pick.choice([0, 1, 2, 300]))
            want = text[:at] + added + text[at + removed :]
            text, _ = edit(encoder, text, tree, at, removed, added, known)
            assert text == want and (tree.chars[1], tree.tokens[1]) == (len(text), count(text))


def test_small_edit_encodes_little(spark):
    text = "some words that go on and on, " * 2000
    docs = spark.createDataFrame([(1, text, [(30_000, 4, "new")])], "doc_id long, text string, edits array<struct<at: int, removed: int, added: string>>")
    row = apply_edits(count_tokens(docs)).first()
    assert row.text == text[:30_000] + "new" + text[30_004:] and 0 < row.encoded_chars < 3 * LEAF_CHARS


def test_odd_rows(odd_docs, no_docs):
    encoder = Tokenizer.from_file(tokens.tokenizer_path())
    change = F.when(F.col("lang").isNotNull(), F.expr("array(named_struct('at', 2, 'removed', 1, 'added', cast(null as string)), null)"))
    done = apply_edits(count_tokens(odd_docs.withColumn("edits", change)))
    rows = done.collect()
    assert len(rows) == 10 and set(odd_docs.columns) < set(done.columns)
    assert all(r.n_tokens == len(encoder.encode(r.text or "", add_special_tokens=False).ids) for r in rows)
    assert count_tokens(no_docs).count() == 0


def test_counting_and_editing_in_one_pass(odd_docs):
    change = F.expr("array(named_struct('at', 3, 'removed', 2, 'added', 'new words'))")
    docs = odd_docs.withColumn("edits", change)
    counted = count_tokens(docs)
    names = ["doc_id", "text", "n_tokens", "encoded_chars", "token_tree"]
    one, two = apply_edits(docs), apply_edits(counted)
    assert sorted(map(str, one.select(names).collect())) == sorted(map(str, two.select(names).collect()))
    assert sorted(r[0] for r in one.select("tokens_before").collect()) == sorted(r[0] for r in counted.select("n_tokens").collect())
