"""Fixtures for the corpus operator tests."""

import pytest

from tests.comparing import connect_duckdb


@pytest.fixture(scope="session")
def corpus(sample_data):
    """Return the sample corpus directory."""
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus):
    """Return the sample corpus texts, keyed by document ID."""
    return dict(
        connect_duckdb(corpus)
        .sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
        .fetchall()
    )


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as a string."""

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan
