"""Documents invented for the tests: plain ones, and rows as careless loaders leave them."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, id string, text_hash int, epoch int"


def prose(n: int, seed: int = 0) -> str:
    """``n`` words that hardly repeat."""
    return " ".join(f"w{seed}x{i * 7919 % 99991}" for i in range(n))


def rows(*texts: tuple) -> list[tuple]:
    """Rows of (id, text) with columns whose names the operators use themselves."""
    return [(doc_id, text, "en", "a", "x", 1, 2) for doc_id, text in texts]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and repeated ids, null, empty and long texts, exact copies, and clashing column names."""
    long = prose(40_000, 3)
    data = rows(
        (1, prose(80)), (2, prose(80)), (2, prose(80)), (3, None), (4, ""), (5, " \n\t "), (None, prose(60, 1)),
        (None, None), (6, long), (7, prose(80, 5)), (7, prose(80, 6)), (8, "é ß ñ 漢字 🎂"),
    )
    data.append((9, prose(70, 9), None, None, None, None, None))
    return spark.createDataFrame(data, SCHEMA).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
