"""Encoding of texts with a tokenizer file, a piece at a time."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_FILE = "byte_bpe_50k.json"
# Letters encoded at once; the encoder needs about 100 times as many bytes.
PIECE = 1 << 16

# A single space or line break between other characters. Byte-level and word-level
# tokenizers begin a new token there whatever comes before, so the parts on its two sides
# have the same tokens as the whole.
_CUT = re.compile(r"(?<=\S)[ \n](?=\S)")
_PARTS = re.compile(r"(?<=\S) (?=\S)|(?<=\S)(?=\n\S)")
_DOUBLE = ("  ", "\n\n", " \n", "\n ")
_OTHER_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
_OTHER_ASCII_SPACE = [c for c in _OTHER_SPACE if c.isascii()]

# Words remembered by a process, and the letters of the longest; together some 90 MB.
KNOWN_WORDS, WORD_CHARS = 1 << 19, 40
# Punctuation that makes no token with letters before it.
MARKS = ".,;:!?%#&*$)]}\""
# Words encoded as one text.
JOINED = 256
# Letters cut into words at once; the words need about 12 times as many bytes.
AT_ONCE = 16 * PIECE


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the usual tokenizer in the folder named by ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def share(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file's text for all executors, which need no copy of the file."""
    with open(tokenizer_path(path), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


@functools.lru_cache(maxsize=2)
def load(text: str):
    """The tokenizer described by ``text``, using one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(text)


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """Parts of ``text`` that are encoded like the whole, cut at the first chance after
    every ``size`` letters."""
    at = 0
    while (cut := _CUT.search(text, at + size)) is not None:
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


@functools.lru_cache(maxsize=2)
def known_words(text: str) -> dict[str, bytes]:
    """Ids of words met so far by this process with the tokenizer described by ``text``."""
    return {}


@functools.lru_cache(maxsize=4)
def _line_break(tokenizer) -> int | None:
    """Id of a line break between words, if the tokenizer has one."""
    ids = [tokenizer.encode(t, add_special_tokens=False).ids for t in ("a", "\n", "b", " b", "a\nb\n b")]
    return ids[1][0] if len(ids[1]) == 1 and ids[4] == ids[0] + ids[1] + ids[2] + ids[1] + ids[3] else None


def _encode_words(tokenizer, words: Sequence[str]) -> Iterator[bytes]:
    """Ids of each word as little-endian 32-bit integers. A word that doesn't begin with a
    line break has a space before it."""
    end = _line_break(tokenizer)
    for i in range(0, len(words), 16 * JOINED):
        some = words[i : i + 16 * JOINED]
        if end is None:
            for part in tokenizer.encode_batch_fast([w if w[0] == "\n" else " " + w for w in some], add_special_tokens=False):
                yield np.array(part.ids, "<u4").tobytes()
            continue
        # Joined by line breaks, words take half the time; their ids end where a break has its id.
        texts = ["\n".join([w[1:] if w[0] == "\n" else " " + w for w in some[j : j + JOINED]]) + "\n" for j in range(0, len(some), JOINED)]
        ids = np.concatenate([np.array(part.ids, "<u4") for part in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        raw, at, first = ids.tobytes(), 0, np.array([end], "<u4").tobytes()
        for w, stop in zip(some, (4 * np.flatnonzero(ids == end)).tolist(), strict=True):
            yield first + raw[at:stop] if w[0] == "\n" else raw[at:stop]
            at = stop + 4


def _long(tokenizer, text: str) -> bytes:
    if not text:
        return b""
    return b"".join(np.array(tokenizer.encode(p, add_special_tokens=False).ids, "<u4").tobytes() for p in pieces(text))


def stretches(texts: pa.Array) -> Iterator[list[str | None]]:
    """``texts`` in order, as lists of about ``AT_ONCE`` letters."""
    stretch = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(stretch)) + 1).tolist(), len(texts)]
    for at, end in zip(cuts, cuts[1:]):
        yield texts.slice(at, end - at).to_pylist()


def words(text: str) -> list[str]:
    """Parts of ``text`` that are encoded like the whole: cut at single spaces, which are
    left out, and before single line breaks. The first is empty if the text begins with a
    single space."""
    spaced = text[:1] == " " and text[1:2].strip() != ""
    text = text[1:] if spaced else text
    if (
        text[:1].isspace() or text[-1:].isspace() or any(s in text for s in _DOUBLE)
        or any(c in text for c in (_OTHER_ASCII_SPACE if text.isascii() else _OTHER_SPACE))
    ):
        parts = _PARTS.split(text)
    else:
        parts = text.replace("\n", " \n").split(" ")
    return ["", *parts] if spaced else parts


def _stem(word: str) -> str:
    """``word`` without the punctuation after its last letter or digit, where a new token begins."""
    stem = word.rstrip(MARKS)
    return stem if stem[-1:].isalnum() and len(word) <= WORD_CHARS else word


@functools.lru_cache(maxsize=1 << 16)
def _marks(tokenizer, marks: str) -> bytes:
    return _long(tokenizer, marks)


def encode(tokenizer, texts: Sequence[str | None], known: dict[str, bytes]) -> Iterator[np.ndarray]:
    """Ids of each text; a null text has none.

    Every different word is encoded once and then remembered in ``known``.
    """
    at = 0
    while at < len(texts):
        split, firsts, new, size = [], [], set(), 0
        while at < len(texts) and size < AT_ONCE:
            text = texts[at] or ""
            first, *parts = words(text)
            firsts.append(first)
            split.append(parts)
            new.update(parts)
            size += len(text)
            at += 1
        new = new.difference(known)
        stems = {w: _stem(w) for w in new}
        unknown = set(stems.values()).difference(known)
        plain = [w for w in unknown if len(w) <= WORD_CHARS and w.split() == [w.removeprefix("\n")]]
        odd = list(unknown.difference(plain))
        known.update(zip(plain, _encode_words(tokenizer, plain)))
        known.update((w, _long(tokenizer, w if w[0] == "\n" else " " + w)) for w in odd)
        marked = [w for w, stem in stems.items() if w != stem]
        known.update([(w, known[stems[w]] + _marks(tokenizer, w[len(stems[w]) :])) for w in marked])
        # Once enough words are remembered, and for odd ones, only these texts use them.
        passing = odd + (plain + marked)[max(KNOWN_WORDS - (len(known) - len(unknown) - len(marked)), 0) :]
        for first, parts in zip(firsts, split):
            yield np.frombuffer(_long(tokenizer, first) + b"".join(map(known.__getitem__, parts)), "<u4")
        for w in passing:
            del known[w]
