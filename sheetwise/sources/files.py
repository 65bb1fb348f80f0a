"""Landed files: inventory and encoding detection over many files at once.

Files are listed and read with Spark's ``binaryFile`` source, so the work spreads over
the cluster one file per task; only the first bytes of each file are examined.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Encodings the reader accepts; anything else is read as UTF-8.
SUPPORTED_ENCODINGS = ["ascii", "utf-8", "utf-16", "latin-1", "cp1252", "cp1258"]

# Spellings of the supported encodings as they appear in declarations.
ENCODING_ALIASES = {
    "ascii": "ascii", "us-ascii": "ascii",
    "utf-8": "utf-8", "utf8": "utf-8", "utf-8-sig": "utf-8",
    "utf-16": "utf-16", "utf16": "utf-16",
    "latin-1": "latin-1", "latin1": "latin-1", "iso-8859-1": "latin-1",
    "cp1252": "cp1252", "windows-1252": "cp1252",
    "cp1258": "cp1258", "windows-1258": "cp1258",
}

SAMPLE_BYTES = 50 * 1024

# Tone marks and the letters ă, đ, ơ, ư and their capitals in the Vietnamese code page; the
# western one has letters there that French and English hardly use.
WESTERN_BYTES = frozenset("éèëçûîïœäöüßñÉÈÇ".encode("cp1252"))
VIETNAMESE_BYTES = frozenset("\u0300\u0309\u0303\u0301\u0323ăđơưĂĐƠƯ₫".encode("cp1258"))


def normalise_encoding(c: Column) -> Column:
    """Supported encoding name for a declared spelling, or null when unsupported."""
    key = F.regexp_replace(F.lower(F.trim(c)), "_", "-")
    m = F.create_map(*[F.lit(x) for kv in ENCODING_ALIASES.items() for x in kv])
    return m[key]


def sniff_encoding(head: bytes | None) -> str:
    """Encoding of a file from its first bytes: byte-order marks, then strict UTF-8, then
    the Windows code page whose letters fit."""
    if head is None:
        return "utf-8"
    if head.startswith(b"\xef\xbb\xbf"):
        return "utf-8"
    if head.startswith((b"\xff\xfe", b"\xfe\xff")):
        return "utf-16"
    try:
        head.decode("ascii")
        return "ascii"
    except UnicodeDecodeError:
        pass
    try:
        head.decode("utf-8")
        return "utf-8"
    except UnicodeDecodeError as e:
        # A multi-byte character cut by the sample end is still UTF-8.
        if e.start >= len(head) - 3 and e.reason.startswith("unexpected end"):
            return "utf-8"
    high = [b for b in head if b >= 0x80]
    share = lambda letters: sum(b in letters for b in high) / len(high)
    return "cp1252" if share(VIETNAMESE_BYTES) < 0.1 and share(WESTERN_BYTES) >= 0.3 else "cp1258"


@F.pandas_udf(StringType())
def _sniff(heads: pd.Series) -> pd.Series:
    return heads.map(sniff_encoding)


def file_inventory(spark: SparkSession, path_glob: str) -> DataFrame:
    """Path, size and modification time of landed files (content is not read)."""
    return spark.read.format("binaryFile").load(path_glob).select("path", "length", "modificationTime")


def encoding_of(content: Column) -> Column:
    """Encoding of each file's ``content`` from its first 50 kB."""
    return _sniff(F.substring(content, 1, SAMPLE_BYTES))


def file_encodings(spark: SparkSession, path_glob: str) -> DataFrame:
    """(path, encoding) for every file matching ``path_glob`` from its first 50 kB."""
    files = spark.read.format("binaryFile").load(path_glob)
    return files.select("path", encoding_of(F.col("content")).alias("encoding"))
