import pytest

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, kept STRING, size INT, place INT, shard STRING"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts or (doc_id, text, lang, source) tuples, with extra
    columns whose names the operators use themselves."""

    def make(rows):
        full = [r if isinstance(r, tuple) else (i, r, "en", "web") for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, "k", 1, 2, "s") for r in full], SCHEMA)

    return make


WORDS = "river stone market window garden silver thunder paper bridge candle forest mirror engine pocket ladder violin".split()


@pytest.fixture(scope="session")
def prose():
    """Made-up text of n words that repeats no longer passage."""

    def write(n, seed=0):
        return " ".join(f"{WORDS[(i * 7 + seed) % 16]}{i * (seed + 3) % 1009}" for i in range(n))

    return write


@pytest.fixture
def odd_docs(make_docs, prose):
    """NULLs in every column, empty, blank and very long texts, repeated rows."""
    return make_docs(
        [
            (None, None, None, None),
            (1, "", "en", None),
            (2, " \n\t ", "en", ""),
            (3, prose(30_000), None, "web"),
            (4, prose(60, 5), "en", "web"),
            (4, prose(60, 5), "en", "web"),
            (5, "x" * 100_000, "en", "web"),
            (None, prose(50, 9), "en", "web"),
        ]
    )
