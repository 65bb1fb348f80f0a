"""Remove runs of lines that have stood earlier in the corpus.

Every line of a document begins a suffix of it. Suffixes are told apart by prefix
doubling: the names of two neighbouring blocks of lines give the name of the block twice as
long, so the first 1, 2, 4, ... lines of every suffix get equal names exactly where they are
equal. From these blocks each suffix gets the name of its shortest beginning that is long
enough to count as a repeat. Suffixes that share it form an interval of the corpus' suffix
array with a common prefix of at least that length; the first one keeps its lines and the
others lose them. The short lines that end a repeated run begin none that is long enough, so
the same is done from the other side, with the shortest run that ends at each line. Together
these cover every repeated run from its first line to its last.

The doubling works on one document's lines at a time and stops at the length that decides;
only the names are shuffled, and counted where they are before that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.sources.tables import read_table

# Letters, with line ends, from which on a run of lines counts as a repeat.
RUN_CHARS = 40


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _name(*parts: Column) -> list[Column]:
    """A name of 96 bits for what ``parts`` hold."""
    return [F.xxhash64(*parts).alias("a"), F.hash(*parts).alias("b")]


def _joined(x: Column, y: Column) -> list[Column]:
    return [*_name(x["a"], x["b"], y["a"], y["b"]), (x["chars"] + y["chars"]).alias("chars")]


def _beginnings(lines: Column, run_chars: int) -> Column:
    """For each line, the name and number of lines of the shortest run from it that has
    ``run_chars`` letters; null where the text ends before."""
    steps = [1 << i for i in range(max(run_chars - 1, 1).bit_length())]

    def lengthen(runs: Column, block: Column, step: int) -> Column:
        return F.transform(runs, lambda run, i: _let(
            F.get(block, i + run["lines"]),
            lambda more: F.when(run["chars"] + more["chars"] < run_chars, F.struct(*_joined(run, more), (run["lines"] + step).alias("lines"))).otherwise(run),
        ))

    def double(blocks: list[Column]) -> Column:
        if len(blocks) < len(steps):
            last, step = blocks[-1], steps[len(blocks) - 1]
            pairs = F.zip_with(last, F.slice(last, step + 1, F.size(last)), lambda x, y: F.when(y.isNotNull(), F.struct(*_joined(x, y))))
            return _let(pairs, lambda longer: double([*blocks, longer]))
        # Lengthen each run by the largest blocks that leave it too short, then by one line.
        start = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).alias("b"), F.lit(0).alias("chars"), F.lit(0).alias("lines"))
        runs = F.transform(blocks[0], lambda _: start)
        for block, step in zip(reversed(blocks), reversed(steps)):
            runs = lengthen(runs, block, step)
        return F.transform(runs, lambda run, i: _let(
            F.get(blocks[0], i + run["lines"]),
            lambda more: F.when(more.isNotNull(), F.struct(i.alias("line"), (run["lines"] + 1).alias("lines"), *_name(run["a"], run["b"], more["a"], more["b"]))),
        ))

    return _let(F.transform(lines, lambda line: F.struct(*_name(line), (F.length(line) + 1).alias("chars"))), lambda first: double([first]))


def _runs(lines: Column, run_chars: int) -> Column:
    """The shortest runs of ``run_chars`` letters from each line and up to each line, each
    run once."""

    def both(ahead: Column) -> Column:
        back = F.transform(F.filter(_beginnings(F.reverse(lines), run_chars), lambda run: run.isNotNull()), lambda run: F.struct(
            (F.size(ahead) - run["line"] - run["lines"]).alias("line"), run["lines"].alias("lines"), *_name(F.lit("back"), run["a"], run["b"])
        ))
        return F.concat(F.filter(ahead, lambda run: run.isNotNull()), F.filter(back, lambda run: F.get(ahead, run["line"])["lines"] < run["lines"]))

    return _let(_beginnings(lines, run_chars), both)


def drop_repeated_lines(docs: DataFrame, run_chars: int = RUN_CHARS) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``) with ``text`` less the runs of lines that
    stood earlier, and two more columns: ``removed_lines``, their numbers from 0, and
    ``n_lines``, the number of lines before; they replace columns of these names.

    Earlier means in a document of smaller id, or further up in the same one. Rows that
    repeat an id and its text count as one document and keep the same lines; of different
    texts under one id, either may come first. A document all of whose lines go keeps an
    empty text. A null text stays null and has no lines. Other columns are passed through.
    """
    texts = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), F.split("text", "\n").alias("_lines")).where("_lines is not null")
    runs = texts.select("_id", "_hash", F.explode(_runs(F.col("_lines"), run_chars)).alias("run")).select("_id", "_hash", "run.*")
    place = F.struct("_id", "_hash", "line")
    shared = runs.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("a", "b", "first")
    later = runs.join(shared, ["a", "b"]).where(place != F.col("first"))
    gone = later.groupBy("_id", "_hash").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.sequence("line", F.col("line") + F.col("lines") - 1))))).alias("_gone"))

    named = docs.withColumn("_own", F.xxhash64("text"))
    out = named.join(gone, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_hash")), "left")
    kept = _let(F.split("text", "\n"), lambda lines: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone")), lambda i: F.get(lines, i)), "\n"
    ))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept).alias("text")
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    return out.select(
        *[text if c == "text" else F.col(c) for c in docs.columns if c not in ("removed_lines", "n_lines")],
        F.coalesce("_gone", F.array().cast("array<int>")).alias("removed_lines"),
        F.coalesce(breaks + 1, F.lit(0)).alias("n_lines"),
    )


def documents_without_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """All landed documents without the runs of lines that stood in earlier ones."""
    return drop_repeated_lines(read_table(spark, table_dir, "documents").select("doc_id", "text"))
