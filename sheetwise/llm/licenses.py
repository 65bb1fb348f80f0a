"""Find license texts and notices in documents, by conditional compression.

Stretches of a document that use the words of licenses are candidates. A candidate is
compressed alone and once with each known wording as a raw dictionary: the wording that
saves the most bytes is the one that the candidate shares most text with, whatever was
reflowed or left out. Starting with the best, the wordings are then compared with the
candidate word by word, one copy at a time, and a copy is confirmed if nearly all the
wording's words stand there in order.
"""

from __future__ import annotations

import difflib
import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from sheetwise.llm.benchmark_leaks import align
from sheetwise.llm.license_texts import TEMPLATES
from sheetwise.sources.tables import read_table

# Every known wording has one of these in each stretch of this many letters.
CUES = ("licen", "copyright", "all rights reserved", "warrant", "permission", "redistribut", "public domain", "free software", "liab", "damages", "mozilla.org", "conditions", "distribute")
REACH = 600
# Share of a wording's words that may differ, rounded down: none in a short notice.
DIFFERENT = 0.05
_CUE = re.compile("|".join(map(re.escape, CUES)), re.IGNORECASE)
_WORD = re.compile(r"[^\W_]+")


def _words(text: str) -> list[str]:
    return [w.casefold() for w in _WORD.findall(text)]


@functools.cache
def _compressors():
    """A compressor without dictionary, and one for each wording."""
    import zstandard as z

    plain = z.ZstdCompressor(level=3)
    return plain, [z.ZstdCompressor(level=3, dict_data=z.ZstdCompressionDict(text.casefold().encode(), dict_type=z.DICT_TYPE_RAWCONTENT)) for _, text in TEMPLATES]


@functools.cache
def _template_words() -> list[list[str]]:
    return [_words(text) for _, text in TEMPLATES]


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around cue words, as first letter and end; close ones are one stretch."""
    plain = text.lower()
    if not any(cue in plain for cue in CUES):
        return
    start = end = None
    for cue in _CUE.finditer(text):
        if start is None:
            start, end = cue.start(), cue.end()
        elif cue.start() - end <= REACH:
            end = cue.end()
        else:
            yield max(start - REACH, 0), min(end + REACH, len(text))
            start, end = cue.start(), cue.end()
    if start is not None:
        yield max(start - REACH, 0), min(end + REACH, len(text))


def savings(block: str) -> list[tuple[float, int]]:
    """Bytes that each wording saves when it is known before ``block``, and its number; the
    largest saving first, of equal ones the longer wording."""
    data = block.casefold().encode("utf-8", "replace")
    plain, with_template = _compressors()
    alone = len(plain.compress(data))
    return sorted(((alone - len(c.compress(data)), i) for i, c in enumerate(with_template)), key=lambda s: (-s[0], -len(TEMPLATES[s[1]][1]), s[1]))


def _confirm(found: list[str], wanted: list[str], allowed: int) -> tuple[int, int, list[str]] | None:
    """Where the words ``wanted`` stand in ``found``, first and end, and the differences."""
    match = difflib.SequenceMatcher(None, found, wanted, autojunk=False)
    same = [b for b in match.get_matching_blocks() if b.size > 1]
    if sum(b.size for b in same) < len(wanted) - allowed:
        return None
    first, end = same[0].a, same[-1].a + same[-1].size
    changes = difflib.SequenceMatcher(None, wanted, found[first:end], autojunk=False).get_opcodes()
    changed = [f"{' '.join(wanted[a:b])} > {' '.join(found[first:end][c:d])}" for op, a, b, c, d in changes if op != "equal"]
    more = sum(max(b - a, d - c) for op, a, b, c, d in changes if op != "equal")
    return (first, end, changed) if more <= 2 * allowed else None


def _copy_near(found: list[str], wanted: list[str], allowed: int) -> tuple[int, int, list[str]] | None:
    """The same for the best copy in ``found``, whatever parts of others stand beside it."""
    code = {word: i for i, word in enumerate(wanted)}
    _, first, last = align(np.array([code[w] for w in wanted]), np.array([code.get(w, -1) for w in found]))
    # Changes near its ends may have cut the copy short: add as many words as are missing.
    same = difflib.SequenceMatcher(None, found[first : last + 1], wanted, autojunk=False).get_matching_blocks()
    before, after = same[0].b, len(wanted) - same[-2].b - same[-2].size if len(same) > 1 else 0
    for start, end in ((max(first - before, 0), last + 1 + after), (first, last + 1)):
        if (hit := _confirm(found[start:end], wanted, allowed)) is not None:
            return start + hit[0], start + hit[1], hit[2]
    return None


def _copies(found: list[str], wanted: list[str]) -> Iterator[tuple[int, int, list[str]]]:
    """Each copy of the words ``wanted`` in ``found``: first and end, and the differences.
    Words that are blanked out in between aren't found again."""
    allowed = int(DIFFERENT * len(wanted))
    # A copy of so few differences has a run of this many words without any.
    run = -(-(len(wanted) - 2 * allowed) // (2 * allowed + 1))
    places: dict[tuple[str, ...], list[int]] = {}
    for i in range(len(wanted) - run + 1):
        places.setdefault(tuple(wanted[i : i + run]), []).append(i)
    tried = set()
    for i in range(len(found) - run + 1):
        for place in places.get(tuple(found[i : i + run]), ()):
            if allowed == 0:
                yield i, i + run, []
            elif i - place not in tried:
                tried.add(i - place)
                start = max(i - place - 2 * allowed, 0)
                hit = _copy_near(found[start : i - place + len(wanted) + 2 * allowed], wanted, allowed)
                if hit is not None:
                    yield start + hit[0], start + hit[1], hit[2]
                    break


def _notices(text: str, start: int, end: int) -> Iterator[tuple[int, float, int, int, int, list[str]]]:
    """Copies of wordings in a block of ``text``: words in common, bytes saved, number of the
    wording, first letter, end and differences. The same words may be copies of several."""
    block = text[start:end]
    places = [(m.start(), m.end()) for m in _WORD.finditer(block)]
    words = [block[a:b].casefold() for a, b in places]
    for saved, i in savings(block):
        found, size = list(words), len(_template_words()[i])
        for first, last, differences in _copies(found, _template_words()[i]):
            changed = sum(max(len(side.split()) for side in d.split(" > ")) for d in differences)
            yield size - changed, saved, i, start + places[first][0], start + places[last - 1][1], differences
            found[first:last] = [""] * (last - first)  # so that no copy is found twice


def find_licenses(text: str | None) -> Iterator[tuple[str, int, int, int, list[str]]]:
    """License, first letter, end, bytes saved and differences in wording of each notice.

    Stretches are compressed in blocks that overlap by more than the longest wording, since
    a dictionary saves little in a long text. Of wordings found at the same place the one
    with most words in common counts, then the one that saves most.
    """
    text, reach = text or "", int(1.5 * max(len(t) for _, t in TEMPLATES))
    hits = []
    for start, end in candidates(text):
        for at in range(start, max(end - reach, start + 1), 3 * reach):
            hits += _notices(text, at, min(at + 4 * reach, end))
    kept: list[tuple] = []
    for hit in sorted(hits, key=lambda h: (-h[0], -h[1], h[2:5])):
        if all(hit[4] <= k[3] or k[4] <= hit[3] for k in kept):
            kept.append(hit)
    for _, saved, i, first, end, differences in sorted(kept, key=lambda h: h[3]):
        yield TEMPLATES[i][0], first, end, saved, differences


def _scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["doc_id", "license", "first_char", "end_char", "saved_bytes", "differences", "notice"]
    for part in parts:
        rows = [(doc, name, a, b, saved, changed, text[a:b]) for doc, text in zip(part["doc_id"], part["text"]) for name, a, b, saved, changed in find_licenses(text)]
        yield pd.DataFrame(rows, columns=columns)


def license_notices(docs: DataFrame) -> DataFrame:
    """One row per license text or notice in ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``license``, ``first_char`` and ``end_char`` in the text, ``saved_bytes``, the
    ``differences`` in wording and the ``notice`` itself.

    Null and empty texts have none. Rows that repeat are searched one by one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, license string, first_char int, end_char int, saved_bytes int, differences array<string>, notice string"
    return docs.select("doc_id", "text").mapInPandas(_scan, schema)


def document_licenses(spark: SparkSession, table_dir: str) -> DataFrame:
    """License notices in all landed documents."""
    return license_notices(read_table(spark, table_dir, "documents"))
