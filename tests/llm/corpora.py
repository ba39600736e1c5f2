"""Fixtures of the corpus tests."""

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts by id, with clashing extra columns on request."""

    def make(texts: dict, **extra):
        rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in texts.items()]
        df = spark.createDataFrame(rows, COLUMNS)
        for name, value in extra.items():
            df = df.selectExpr("*", f"{value} AS {name}")
        return df

    return make


@pytest.fixture
def rng():
    return random.Random(11)
