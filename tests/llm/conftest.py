import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from (doc_id, text) pairs, with the other columns filled in and
    one more whose name clashes with nothing that the operators may assume."""

    def build(rows, sources=None):
        schema = "doc_id long, text string, lang string, source string, n_chars long, `h1` string, `band` int"
        return spark.createDataFrame(
            [(i, t, None if n % 3 else "en", sources[n] if sources else None, len(t or ""), "x", 1) for n, (i, t) in enumerate(rows)], schema
        )

    return build
