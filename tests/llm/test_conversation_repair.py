"""Repairs against a search of all edits. All turns here are made up for the tests."""

import functools
import hashlib
import random

import numpy as np
import pytest

from sheetwise.llm.conversation_repair import cheapest_edits, plan_repairs, repair_digests, repaired_turns

NAMES = "conv_id long, turn int, role string, text string, note string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def search(turns):
    """Cheapest edits of ``(initial, fault)`` turns by trying all, as cost and initials."""

    @functools.cache
    def rest(i, last, added):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if added < 3:
            cost, audit = rest(i, NEXT[last], added + 1)
            found.append((cost + 2, "I" + audit))
        if i < len(turns):
            role, fault = turns[i]
            cost, audit = rest(i + 1, last, 0)
            found.append((cost + 3, "D" + audit))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                if role == NEXT[last] or (role, last) == ("s", ""):
                    cost, audit = rest(i + 1, role, 0)
                    found.append((cost + more, "K" + audit))
                cost, audit = rest(i + 1, NEXT[last], 0)
                found.append((cost + 2 + more, "R" + audit))
        return min(found, default=(10**9, ""))

    return rest(0, "", 0)


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        plain = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not plain else "duplicate" if (role, text) in seen else "fine" if plain[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def test_edits_equal_search():
    pick, names = random.Random(2), ("fine", "blank", "duplicate", "truncated")
    for _ in range(1500):
        symbols = [pick.choice([0, 1, 2, 2, 1, 3, 4, 9, 10, 12, 13, 14, 15]) for _ in range(pick.randint(0, 13))]
        want = search(tuple(("sua?"[s % 4], names[s // 4]) for s in symbols))
        assert cheapest_edits(np.array(symbols, np.uint8)) == want


@pytest.fixture(scope="module")
def made():
    pick = random.Random(7)
    texts = ["Hello there.", "What is it?", "No idea", "  ", "", "Yes!\n", "Fine \x0b", "über…", "A line.\nAnd more."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    rows = []
    for conv in range(150):
        for turn in range(pick.choice([1, 3, 8, 8, 30])):
            if pick.random() > 0.1:
                rows.append((conv, None if pick.random() < 0.05 and turn == 0 else turn * pick.choice([1, 1, 1, 2]), pick.choice(roles), pick.choice(texts), "x"))
    keep = {(c, t): (c, t, r, x, n) for c, t, r, x, n in rows}
    return list(keep.values())


def expected(rows):
    """The same for one conversation's ``(turn, role, text)`` rows."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    kinds, initials = faults([r[1:] for r in rows]), [r[1][:1] if r[1][:1] in tuple("sua") else "?" for r in rows]
    cost, audit = search(tuple(zip(initials, kinds)))
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    out, last, left = [], "", iter(rows)
    full = {"u": "user", "a": "assistant"}
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            last = role[:1] if edit == "K" else NEXT[last]
            out.append(f"{role if edit == 'K' else full[last]}:{text}")
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return (gaps, *(kinds.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def test_repairs_equal_loops(spark, made):
    long = [(1000, i, ("user", "assistant")[i % 2 if i % 50 else 0], f"Turn {i % 700}.", "x") for i in range(3000)]
    rows = made + long
    got = {r[0]: tuple(r)[1:] for r in repair_digests(spark.createDataFrame(rows, NAMES).repartition(5)).collect()}
    want = {c: [r[1:4] for r in rows if r[0] == c] for c in {r[0] for r in rows} - {1000}}
    assert got.keys() == want.keys() | {1000}
    for conv, turns in want.items():
        assert got[conv] == expected(turns), (conv, turns)
    assert got[1000][2] == 3000 - len({r[2:4] for r in long})


def test_odd_rows(spark):
    # One turn twice with different texts, repeated rows, nulls everywhere, an id of null.
    rows = [(1, 0, "user", "Hi.", None), (1, 0, "user", "Hi.", None), (1, 0, "user", "Hey.", None), (2, None, None, None, None), (None, 1, "user", "Yes.", None)]
    turns = spark.createDataFrame(rows, NAMES)
    plans = plan_repairs(turns)
    assert sorted((r.conv_id or 0, r.duplicate, r.blank, r.audit) for r in plans.collect()) == [(0, 0, 0, "KI"), (1, 1, 0, plans.where("conv_id = 1").first().audit), (2, 0, 1, "D")]
    kept = repaired_turns(turns, plans).where("conv_id = 1").orderBy("place").collect()
    assert [r.role for r in kept] == ["user", "assistant"] and len({r.text for r in kept}) == 2
    assert repair_digests(turns).count() == 3
    assert repair_digests(turns.where("false")).count() == 0
