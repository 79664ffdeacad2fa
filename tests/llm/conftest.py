"""Small tables for the operators' tests.  All texts are made up for the tests."""

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, row string"


@pytest.fixture(scope="session")
def table(spark):
    """A documents table from (doc_id, text, source) rows, with extra columns
    whose names the operators use themselves."""

    def make(rows):
        return spark.createDataFrame(
            [(i, t, "en", s, len(t or ""), -1, "x") for i, t, s in rows], DOCS).repartition(3)

    return make
