"""Find secrets in every version of every file, scanning no text twice.

Texts are named by their SHA-256. A ledger remembers which rules have searched which text
and what they found. A scan looks up the texts at hand in it, searches only those that some
rule hasn't seen in its present version, and adds what it finds; findings are then joined
back to all files that hold the text.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.session import run_dir
from sheetwise.sources.fs import list_names
from sheetwise.sources.tables import read_table

LEDGER = "blob string, rules array<string>, spans array<struct<rule: string, start: int, end: int>>"
# Rows of a text that many files share are spread over so many tasks.
SALTS = 16


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` letters. A new
    ``version`` is searched for in all texts again."""

    name: str
    pattern: str
    least: int = 1
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}.{self.version}"

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """First letter and end of each match, leftmost first, none overlapping."""
        for m in _compiled(self.pattern).finditer(text):
            if m.end(self.group) - m.start(self.group) >= self.least:
                yield m.span()


@functools.cache
def _compiled(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.ASCII)


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", least=8, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Formats that name their issuer.
ISSUER_RULES = (
    Rule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abeoprs]-[0-9]+-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[0-9A-Za-z_-]{35}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
)
RULES = BASE_RULES + ISSUER_RULES


def _search(rules: tuple[Rule, ...]):
    """Search texts for the rules that their ``seen`` doesn't name."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, found = [], []
            for text, seen in zip(batch.column("text"), batch.column("seen").to_pylist()):
                text, new = text.as_py(), [r for r in rules if r.key not in (seen or ())]
                done.append([r.key for r in new])
                found.append([{"rule": r.name, "start": a, "end": b} for r in new for a, b in r.find(text)])
            spans = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(done, pa.list_(pa.string())), pa.array(found, spans)], ["blob", "rules", "spans"])

    return search


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    written = any(name.endswith(".parquet") for name in list_names(spark, folder))
    return spark.read.schema(LEDGER).parquet(folder) if written else spark.createDataFrame([], LEDGER)


def _seen(ledger: DataFrame) -> DataFrame:
    """Rules that have searched each text."""
    return ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))


def scan_unseen(files: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Search the texts of ``files`` (``text``) for ``rules`` that haven't seen them, and add
    the results to the folder ``ledger``. Each different text is searched once."""
    seen = _seen(_ledger(files.sparkSession, ledger))
    known = seen.where(F.size(F.array_except(F.array(*[F.lit(r.key) for r in rules]), "seen")) == 0)
    texts = files.where("text is not null").select(F.sha2("text", 256).alias("blob"), "text")
    unseen = texts.join(known, "blob", "left_anti").dropDuplicates(["blob"]).join(seen, "blob", "left")
    unseen.select("blob", "text", "seen").mapInArrow(_search(rules), LEDGER).write.mode("append").parquet(ledger)


def find_secrets(files: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``files`` (with ``text``) and a column ``secrets``: the spans found in the text, as an
    array of ``rule``, ``start`` and ``end`` in letters, by start and then in the rules' order.

    Only what the folder ``ledger`` doesn't hold yet is searched. It must be a folder that
    every executor can reach. A null text has no secrets; repeated rows all get theirs. A
    column ``secrets`` of ``files`` is replaced.
    """
    scan_unseen(files, ledger, rules)
    names = [r.name for r in rules]
    rank = F.create_map(*[F.lit(v) for i, r in enumerate(rules) for v in (r.name, i)])
    current = F.array(*[F.lit(r.key) for r in rules])
    # A span counts if the version that found it is a present one.
    found = (
        _ledger(files.sparkSession, ledger)
        .where(F.size("spans") > 0)
        .select("blob", F.explode("spans").alias("s"), "rules")
        .where(F.col("s.rule").isin(names) & F.exists("rules", lambda k: F.array_contains(current, k) & (F.substring_index(k, ".", 1) == F.col("s.rule"))))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set(F.struct("s.start", rank[F.col("s.rule")].alias("rank"), "s.end", "s.rule"))).alias("spans"))
        .select(F.col("blob").alias("_blob"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"), "spans")
    )
    spans = F.transform("_found.spans", lambda s: F.struct(s["rule"].alias("rule"), s["start"].alias("start"), s["end"].alias("end")))
    own = [F.col(f"_file.`{c}`") for c in files.columns if c != "secrets"]
    salt = F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int")
    rows = files.select(F.struct(*[F.col(f"`{c}`") for c in files.columns]).alias("_file"), F.sha2("text", 256).alias("_blob"), salt.alias("_salt"))
    joined = rows.join(found.select("_blob", "_salt", F.struct("spans").alias("_found")), ["_blob", "_salt"], "left")
    return joined.select(*own, F.coalesce(spans, F.array().cast("array<struct<rule: string, start: int, end: int>>")).alias("secrets"))


def listed(spans: F.Column) -> F.Column:
    """Spans as text: ``rule:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Secrets in all landed documents: how many of each general rule, a digest of those, and
    all spans."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, run_dir(spark, "secret-ledger"))
    base = F.filter("secrets", lambda s: s["rule"].isin([r.name for r in BASE_RULES]))
    count = lambda rule: F.size(F.filter("secrets", lambda s: s["rule"] == rule)).cast("long").alias(f"n_{rule}")
    return found.select("doc_id", *[count(r.name) for r in BASE_RULES], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
