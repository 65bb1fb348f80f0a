"""One spelling for text values that differ only in case, outer white space or Unicode form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.functions.text import nfc, strip_ws


def spellings(df: DataFrame, column: str) -> DataFrame:
    """Each different value of ``column`` and its ``spelling``: the trimmed NFC form most
    frequent among the values like it, of equally frequent ones the first in binary order."""
    values = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    # A value is normalised once, however many rows hold it.
    formed = values.withColumn("form", strip_ws(nfc(F.col("value"))))
    formed = formed.withColumn("like", F.lower("form"))
    forms = formed.groupBy("like", "form").agg(F.sum("n").alias("n"))
    best = forms.groupBy("like").agg(F.min(F.struct(-F.col("n"), "form"))["form"].alias("spelling"))
    return formed.join(best, "like").select("value", "spelling")


def unify_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with one spelling for the values of each of ``columns`` that are alike; nulls stay."""
    tagged = lambda value: F.concat(F.lit("="), value)
    given = df
    for column in columns:
        table = spellings(given, column).select(F.col("value").alias("_value"), F.col("spelling").alias("_spelling"))
        # Rows without a value match nothing; a key of their own keeps them from meeting in one task.
        own = F.coalesce(tagged(F.col(column)), F.hex(F.xxhash64(*df.columns)))
        joined = df.join(table, own == tagged(F.col("_value")), "left")
        df = joined.select(*[F.col("_spelling").alias(c) if c == column else F.col(c) for c in df.columns])
    return df
