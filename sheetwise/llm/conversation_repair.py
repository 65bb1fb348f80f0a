"""Repair the turns of conversations with the cheapest edits.

A whole conversation is empty, or an optional system turn and then user and assistant turns
by turns. Turns are kept (free), given another role (2), deleted (3) or inserted without
text (2); blank and repeated turns must be deleted, and each turn kept that breaks off in
mid-sentence costs 1 more.

The cheapest edits follow from the costs of finishing the conversation from each point and
each of four states: before the first turn, and after a system, user or assistant turn.
These four costs, less their minimum, take few different values. A table tells for each of
them, and for each possible block of four turns, the costs before the block, so that a
conversation is gone through four turns a step, from its end. Each block is then opened from
the costs behind it, and its edits are read off from the first turn on: of equally cheap
ones, those whose initials come first.

Only one byte a turn is gathered for this. Texts stay in sorted partitions and get their
edits while they stream past.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.session import cut_lineage

REROLE, DELETE, INSERT, BROKEN = 2, 3, 2, 1
ROLES = "sua"  # system, user, assistant; other roles count as a fourth
FAULTS = ("fine", "blank", "duplicate", "truncated")
SYMBOLS = 4 * len(FAULTS)
BLOCK = 4
START, SYSTEM, USER, ASSISTANT = range(4)
# State after a kept turn of each role; -1 where it can't stand.
_AFTER = np.full((4, 4), -1)
_AFTER[START, :2] = SYSTEM, USER
_AFTER[SYSTEM, 1] = _AFTER[ASSISTANT, 1] = USER
_AFTER[USER, 2] = ASSISTANT
# State after the user or assistant turn that may come next.
_NEXT = np.array([USER, USER, ASSISTANT, USER])
_FAR = 1 << 20


def _insertions(costs: np.ndarray) -> np.ndarray:
    """``costs`` of the four states (last axis) where turns may be inserted before going on."""
    costs = costs.copy()
    for _ in range(3):
        costs = np.minimum(costs, costs[..., _NEXT] + INSERT)
    return costs


def _steps(symbol: int) -> list[tuple[str, int, np.ndarray]]:
    """Edits of a turn in the order of their initials: initial, cost, and the state after it
    from each state (-1 where it is impossible)."""
    fault, role = divmod(symbol, 4)
    stay = np.arange(4)
    if FAULTS[fault] in ("blank", "duplicate"):
        return [("D", DELETE, stay)]
    more = BROKEN if FAULTS[fault] == "truncated" else 0
    return [("D", DELETE, stay), ("K", more, _AFTER[:, role]), ("R", REROLE + more, _NEXT)]


def _before(symbol: int, after: np.ndarray) -> np.ndarray:
    """Costs before a turn from the costs after it, for many costs at once."""
    best = np.full(after.shape, _FAR)
    for _, cost, to in _steps(symbol):
        best = np.minimum(best, np.where(to >= 0, after[..., to] + cost, _FAR))
    return _insertions(best)


END = _insertions(np.array([0, _FAR, _FAR, 0]))


class Tables(NamedTuple):
    """Costs by number, and for number and block the number before it and what it adds."""

    costs: np.ndarray
    block: list[list[int]]
    added: list[list[int]]


@functools.cache
def tables() -> Tables:
    """Steps over single turns until no new costs appear, then over blocks of turns."""
    known, costs, step, added = {tuple(END - END.min()): 0}, [END - END.min()], [], []
    while len(step) < len(costs):
        row, plus = [], []
        for symbol in range(SYMBOLS):
            before = _before(symbol, costs[len(step)])
            least = int(before.min())
            key = tuple((before - least).tolist())
            if key not in known:
                known[key] = len(costs)
                costs.append(before - least)
            row.append(known[key])
            plus.append(least)
        step.append(row)
        added.append(plus)
    step, added = np.array(step), np.array(added)
    block, total = step, added
    for _ in range(BLOCK - 1):  # one more turn before the block
        total = (total[:, None, :] + added[block].transpose(0, 2, 1)).reshape(len(costs), -1)
        block = step[block].transpose(0, 2, 1).reshape(len(costs), -1)
    return Tables(np.array(costs), block.tolist(), total.tolist())


def cheapest_edits(symbols: np.ndarray) -> tuple[int, str]:
    """Cost and initials (Keep, Rerole, Delete, Insert) of the cheapest edits of the turns
    ``symbols``, each four times its fault's number and its role's; of equally cheap ones
    the first in alphabetical order."""
    costs, block, added = tables()
    rest = len(symbols) % BLOCK
    powers = SYMBOLS ** np.arange(BLOCK - 1, -1, -1)
    blocks = (symbols[rest:].reshape(-1, BLOCK).astype(np.int64) @ powers).tolist()
    at, total, behind = 0, int(END.min()), []
    for b in reversed(blocks):
        behind.append(at)
        total += added[at][b]
        at = block[at][b]
    head, state = _open(tuple(symbols[:rest].tolist()), at, START)
    first = costs[at]
    for s in symbols[:rest][::-1].tolist():
        first = _before(s, first)
    total += int(first[START])
    audit = [head]
    for b, end in zip(blocks, reversed(behind)):
        edits, state = _open_block(b, end, state)
        audit.append(edits)
    audit.append("I" * _missing(state))
    return total, "".join(audit)


def _missing(state: int) -> int:
    """Turns to insert at the end."""
    return {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}[state]


@functools.lru_cache(maxsize=1 << 18)
def _open_block(block: int, behind: int, state: int) -> tuple[str, int]:
    symbols = []
    for _ in range(BLOCK):
        block, s = divmod(block, SYMBOLS)
        symbols.append(s)
    return _open(tuple(symbols[::-1]), behind, state)


def _open(symbols: tuple[int, ...], behind: int, state: int) -> tuple[str, int]:
    """Edits of a block from ``state`` on, given the number of the costs behind it, and the
    state after them. Insertions stand before the turn that needs them."""
    after = [tables().costs[behind]]
    for s in reversed(symbols):
        after.append(_before(s, after[-1]))
    edits = []
    for i, s in enumerate(symbols):
        left, then = after[len(symbols) - i], after[len(symbols) - i - 1]
        while True:
            moves = [(name, to[state]) for name, cost, to in _steps(s) if to[state] >= 0 and then[to[state]] + cost == left[state]]
            if left[_NEXT[state]] + INSERT == left[state]:
                moves.append(("I", _NEXT[state]))
            name, state = min(moves)
            edits.append(name)
            if name != "I":
                break
    return "".join(edits), int(state)


_ASCII_SPACE = " \t\n\x0b\x0c\r"


def _marked(turns: DataFrame) -> DataFrame:
    """Each turn's place (turn number with nulls first, then a hash of role and text) and symbol."""
    role = F.coalesce(F.col("role"), F.lit(" "))
    text = F.coalesce(F.col("text"), F.lit(" "))
    return turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("hash"),
    )


def _symbol() -> F.Column:
    end = F.substring(F.rtrim(F.col("text"), F.lit(_ASCII_SPACE)), -1, 1)
    fault = F.when(end == "", FAULTS.index("blank")).when(~end.isin(".", "!", "?"), FAULTS.index("truncated")).otherwise(0)
    initial = F.instr(F.lit(ROLES), F.substring("role", 1, 1))
    role = F.when((initial == 0) | (F.col("role") == ""), 3).otherwise(initial - 1)
    return (4 * fault + role).cast("int")


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns as one row for each conversation and batch: its symbols and turn numbers' range."""
    part = 0
    for batch in batches:
        conv, turn = batch.column("conv_id"), batch.column("turn")
        symbol, n, fresh = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("symbol", "n", "fresh"))
        if not len(conv):
            continue
        codes = conv.dictionary_encode("encode").indices.to_numpy()
        edges = np.flatnonzero(np.diff(codes, prepend=-1, append=-1))
        has = turn.is_valid().to_numpy(zero_copy_only=False)
        turns = turn.fill_null(0).to_numpy()
        rows = []
        for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
            kept = symbol[lo:hi].astype(np.uint8)
            # All copies of a turn but its first occurrence are duplicates, unless blank.
            again = np.where(kept // 4 == FAULTS.index("blank"), kept, 4 * FAULTS.index("duplicate") + kept % 4).astype(np.uint8)
            line = np.repeat(again, n[lo:hi])
            first = np.cumsum(n[lo:hi]) - n[lo:hi]
            line[first[fresh[lo:hi]]] = kept[fresh[lo:hi]]
            known = turns[lo:hi][has[lo:hi]]
            different = int(np.count_nonzero(np.diff(known))) + 1 if len(known) else 0
            rows.append((part, line.tobytes(), different, int(known[0]) if different else None, int(known[-1]) if different else None))
            part += 1
        names = ["part", "symbols", "turns", "first_turn", "last_turn"]
        kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
        yield pa.RecordBatch.from_arrays([conv.take(pa.array(edges[:-1])), *columns], ["conv_id", *names])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation of ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``), whose rows follow each other by ``turn``, nulls first.

    Returns ``conv_id``; ``gaps``, numbers missing among its turns; how many turns are
    ``blank``, else ``duplicate`` (role and text seen before), else ``truncated`` (no end of a
    sentence); ``illegal``, neighbours whose roles can't follow each other; the ``cost`` of the
    repair and its edits' initials ``audit``. Null roles and texts count as a space. Rows of
    one turn stand in a fixed order of their own. Turns are told apart by 64-bit hashes.
    """
    same = ["conv_id", "turn", "hash"]
    counted = _marked(turns).groupBy(*same).agg(F.count("*").alias("n"), F.first(_symbol()).alias("symbol"))
    order = F.struct(F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0)))
    firsts = counted.groupBy("conv_id", "hash").agg(F.min_by("turn", order).alias("turn"))
    none = F.lit(0).cast("long")
    seen = counted.select(*same, "n", "symbol", F.lit(False).alias("fresh")).unionByName(
        firsts.select(*same, none.alias("n"), F.lit(None).cast("int").alias("symbol"), F.lit(True).alias("fresh"))
    )
    marked = seen.groupBy(*same).agg(F.sum("n").alias("n"), F.max("symbol").alias("symbol"), F.max("fresh").alias("fresh"))
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("hash")]
    kind = turns.schema["conv_id"].dataType.simpleString()
    pieces = marked.repartitionByRange(parts, *place).sortWithinPartitions(*place).mapInArrow(
        _sequences, f"conv_id {kind}, part long, symbols binary, turns long, first_turn long, last_turn long"
    )
    piece = F.struct(F.spark_partition_id().alias("task"), "part", "symbols", "turns", "first_turn", "last_turn")
    whole = pieces.select("conv_id", piece.alias("piece")).groupBy("conv_id").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    names = ["gaps", *FAULTS[1:], "illegal", "cost"]
    return whole.mapInArrow(_plan, f"conv_id {kind}, {', '.join(f'{n} long' for n in names)}, audit string")


_LEGAL = np.zeros((4, 4), bool)
_LEGAL[0, 1] = _LEGAL[1, 2] = _LEGAL[2, 1] = True


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for pieces in batch.column("pieces"):
            pieces = pieces.as_py()
            symbols = np.frombuffer(b"".join(p["symbols"] for p in pieces), np.uint8)
            numbered = [p for p in pieces if p["turns"]]
            gaps = 0
            if numbered:
                shared = sum(p["last_turn"] == q["first_turn"] for p, q in zip(numbered, numbered[1:]))
                gaps = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - sum(p["turns"] for p in numbered) + shared
            faults = np.bincount(symbols // 4, minlength=len(FAULTS))[1:].tolist()
            role = symbols % 4
            rows.append((gaps, *faults, int(np.count_nonzero(~_LEGAL[role[:-1], role[1:]])), *cheapest_edits(symbols)))
        if rows:
            names = ["gaps", *FAULTS[1:], "illegal", "cost", "audit"]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *map(pa.array, zip(*rows))], ["conv_id", *names])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Turns of each conversation after the edits of ``plans``: ``conv_id``, ``place`` (from 0),
    ``role``, ``text`` and ``edit`` (Keep, Rerole or Insert).

    Each conversation's rows stand together and in order, so that tasks can go on streaming
    them; a conversation is never held as a whole.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    none = lambda t, name: F.lit(None).cast(t).alias(name)
    rows = _marked(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "hash", "role", "text")
    audits = plans.select("conv_id", F.lit(0).alias("kind"), none("long", "turn"), none("long", "hash"), none("string", "role"), F.col("audit").alias("text"))
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("conv_id"), F.col("kind"), F.col("turn").asc_nulls_first(), F.col("hash")]
    return audits.unionByName(rows).repartition(parts, "conv_id").sortWithinPartitions(*order).mapInArrow(
        _apply, f"conv_id {kind}, place long, role string, text string, edit string"
    )


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = {USER: "user", ASSISTANT: "assistant"}
    audit, at, state, place = "", 0, START, 0
    for batch in batches:
        out = []

        def insert(conv):
            nonlocal at, state, place
            while audit[at : at + 1] == "I":
                state = int(_NEXT[state])
                out.append((conv, place, names[state], "", "I"))
                at, place = at + 1, place + 1

        for conv, kind, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "kind", "role", "text"))):
            if kind == 0:
                audit, at, state, place = text, 0, START, 0
                continue
            insert(conv)
            edit = audit[at]
            at += 1
            if edit == "R":
                state = int(_NEXT[state])
                role = names[state]
            elif edit == "K":
                state = int(_AFTER[state, ROLES.index(role[0])])
            if edit != "D":
                out.append((conv, place, role, text, edit))
                place += 1
            if set(audit[at:]) == {"I"}:
                insert(conv)
        columns = [list(c) for c in zip(*out)] or [[]] * 5
        kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "place", "role", "text", "edit"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None
    row = lambda kind: pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])
    kind = None
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for c, place, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "place", "role", "text"))):
            if place == 0:
                if digest is not None:
                    yield row(kind)
                conv, digest = c, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    if digest is not None:
        yield row(kind)


def repair_digests(turns: DataFrame) -> DataFrame:
    """``plan_repairs`` of ``turns`` with ``repaired_sha256``, the SHA-256 of the repaired
    ``role:text`` lines joined by line breaks, as lower-case hexadecimal digits."""
    plans = cut_lineage(plan_repairs(turns))
    kind = turns.schema["conv_id"].dataType.simpleString()
    digests = repaired_turns(turns, plans).mapInArrow(_digest, f"conv_id {kind}, repaired_sha256 string").withColumnRenamed("conv_id", "_conv")
    empty = F.sha2(F.lit("").cast("binary"), 256)
    found = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", empty))
