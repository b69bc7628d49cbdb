"""Small invented documents that cover the odd cases every corpus operator must take."""

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, score string"


def rows_of(texts):
    """Documents 1, 2, ... with the given texts, and extra columns whose names clash with results."""
    return [(i, t, "xx", "s", None, 7, "old") for i, t in enumerate(texts, 1)]


@pytest.fixture(scope="session")
def documents(spark):
    return lambda rows: spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls in every column, empty, blank and very long texts, repeated rows and ties (all invented)."""
    long = " ".join(f"word{i % 997}" for i in range(60_000))
    same = (7, "One text that two rows share. It has two sentences.", "en", "a", 10, 1, "x")
    return [
        (None, None, None, None, None, None, None), (None, "A text without an id.", "en", None, 5, 1, "x"), (1, "", "en", "a", 0, 1, "x"),
        (2, " \n\t ", "en", "a", 3, 1, "x"), (3, None, "en", "b", None, 1, "x"), (4, long, "en", "b", 9, 1, "x"), same, same,
        (8, "!!! 123 ### 456", None, "c", 9, 1, "x"), (9, "ÄÖ é 漢字 😀 text", "de", "c", 9, 1, "x"),
    ]
