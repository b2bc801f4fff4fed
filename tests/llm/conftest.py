import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, tokens string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a document table from (id, text) pairs, with columns whose names the operators use themselves."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", None, 0, "mine", "mine") for i, t in rows], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Null, empty, blank and very long texts, repeated rows, ties and a missing id; all made up for the tests."""
    long_text = " ".join(f"word{i % 977}x{i}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, long_text), (5, long_text), (5, long_text), (None, "no id here"), (6, "a" * 5_000)]
    return documents(rows)



