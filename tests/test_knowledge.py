"""Notes, index updates, language and intent tags on built rows."""

import datetime as dt
import hashlib
import os
import tempfile

from pyspark.sql import functions as F

from sheetwise.operators.tagging import language, tag
from sheetwise.plans import knowledge as K
from sheetwise.session import table_home

# A made-up knowledge note with well-formed and malformed entry headers.
NOTE = """# Notes

### [KB-001] First entry
Body one.

#### [KB-002] not an entry (four hashes)
  ### [KB-003] not an entry (indented)
### KB-7 not an entry (no brackets)
```
### [KB-010] inside a fence still counts
```
### [KB-11]   Spaced title  
last body
"""


def test_note_entries(spark):
    notes = spark.createDataFrame([("n1.md", NOTE), ("n2.md", "no entries here")], "note_path string, body string")
    got = [tuple(r) for r in K.note_entries(notes).orderBy("note_path", "position").collect()]
    assert [(g[1], g[2], g[3]) for g in got] == [(1, 1, "First entry"), (2, 10, "inside a fence still counts"), (3, 11, "Spaced title")]
    assert got[0][4].startswith("Body one.") and "#### [KB-002]" in got[0][4]
    assert got[1][4] == "```" and got[2][4] == "last body"


def test_index_update_is_idempotent(spark):
    t = dt.datetime(2025, 1, 1)
    # Made-up feed records for the test.
    feed = spark.createDataFrame(
        [
            (1, t, "arxiv", "x", "\n  A title\n  continued ", " abs\nline ", "l1", "2023-04-05T13:00:00Z"),
            (2, t + dt.timedelta(hours=1), "arxiv", "x", "A title\n  continued", "later copy", "l2", None),
            (3, t, "semantic_scholar", "y", "Known paper", None, "l3", "2020"),
            (4, t, "semantic_scholar", "y", "New paper", None, "l4", None),
        ],
        "entry_no long, fetched_at timestamp, source string, topic string, title string, abstract string, link string, published string",
    )
    known = hashlib.md5("Known paper".encode()).hexdigest()[:12]
    index = spark.createDataFrame([(known,)], "id string")
    path = os.path.join(tempfile.mkdtemp(prefix="index-"), "appended")
    first = {r["id"]: r for r in K.update_index(spark, feed, index, path).collect()}
    arxiv_id = hashlib.md5("A title\n  continued".encode()).hexdigest()[:12]
    assert set(first) == {arxiv_id, hashlib.md5("New paper".encode()).hexdigest()[:12]}
    a = first[arxiv_id]
    assert a["title"] == "A title   continued" and a["abstract"] == "abs line" and a["published"] == "2023-04-05" and a["link"] == "l1"
    again = K.update_index(spark, feed, index, path)
    assert again.count() == 0 and spark.read.parquet(path).count() == 2


def test_language_and_tags(spark):
    # Made-up questions for the test.
    rows = [
        (1, "doanh thu tháng này"), (2, "top 5 san pham ban chay"), (3, "what is the trend of sales"), (4, "cho toi"),
        (5, ""), (6, "lowest cost items by region"), (7, "Dự báo doanh thu quý tới"),
    ]
    df = spark.createDataFrame(rows, "id long, text string")
    langs = {r["id"]: r["l"] for r in df.select("id", language(F.col("text")).alias("l")).collect()}
    assert langs == {1: "vi", 2: "vi", 3: "en", 4: "vi", 5: "en", 6: "en", 7: "vi"}
    tags = {r["id"]: r["t"] for r in df.select("id", tag(F.col("text")).alias("t")).collect()}
    assert tags[2]["analysis_type"] == "ranking" and tags[2]["top_n"] == 5 and tags[2]["sort_order"] == "desc"
    assert tags[6]["analysis_type"] == "ranking" and tags[6]["sort_order"] == "asc" and tags[6]["dimensions"] == ["region"]
    assert tags[6]["metric"] == "cost"
    assert tags[3]["analysis_type"] == "trend" and tags[3]["metric"] == "revenue"
    assert tags[7]["analysis_type"] == "forecast" and tags[7]["time_filter"] == "all_time"  # the quarter is the horizon
    assert tags[5]["analysis_type"] == "summary" and tags[5]["confidence"] == 0.0


def test_tags_of_single_syllables_and_ratios(spark):
    # Made-up questions for the test.
    df = spark.createDataFrame([(1, "la toi se"), (2, "tỷ lệ lợi nhuận theo khu vực"), (3, "profit margin by category"), (4, "lợi nhuận năm nay"), (5, None)], "id long, text string")
    tags = {r["id"]: r["t"] for r in df.select("id", tag(F.col("text")).alias("t")).collect()}
    assert tags[1]["analysis_type"] == "summary" and tags[5]["analysis_type"] == "summary"
    assert [tags[i]["metric"] for i in (2, 3, 4)] == ["margin_pct", "margin_pct", "profit"]


def test_second_update_adds_nothing(spark, odd):
    first = sorted(r.id for r in K.knowledge_update(spark, odd).collect())
    appended = spark.read.parquet(os.path.join(table_home(spark, odd), "paper_index_appended"))
    assert sorted(r.id for r in appended.collect()) == first and len(set(first)) == len(first) > 0
    again = K.knowledge_update(spark, odd)
    assert sorted(r.id for r in again.collect()) == first
    assert spark.read.parquet(os.path.join(table_home(spark, odd), "paper_index_appended")).count() == len(first)
