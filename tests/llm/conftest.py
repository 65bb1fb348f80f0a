import pytest

NAMES = "doc_id long, text string, lang string, source string, n_chars long, label int, score string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls in every column, empty, blank and very long texts, a repeated row, a
    repeated id, and columns whose names operators might use themselves."""
    long = " ".join(f"w{i % 997}x{i % 31}" for i in range(60_000))
    rows = [
        (1, "one plain line of some words\nand a second one", "en", "a", 1, 5, "x"),
        (1, "one plain line of some words\nand a second one", "en", "a", 1, 5, "x"),
        (2, None, None, None, None, None, None),
        (3, "", "en", "a", 0, 1, "y"),
        (4, "  \n\t ", "en", None, 5, 1, "y"),
        (None, "a text without an id", "en", "b", 20, 1, "y"),
        (5, long, "en", "b", len(long), 1, "y"),
        (6, "word", "de", "b", 4, 1, "y"),
        (6, "another text of the same id", "de", "b", 4, 1, "y"),
        (7, "ünï\x00cödé 漢字 <|endoftext|>", "xx", "ü", 4, 1, "y"),
    ]
    return spark.createDataFrame(rows, NAMES)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], NAMES)
