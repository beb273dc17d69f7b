"""Small documents written for these tests; texts and labels are made up."""

import pytest

WORDS = [f"w{k}" for k in range(400)]


@pytest.fixture(scope="session")
def documents(spark):
    def make(texts, **columns):
        """One document per text, with ids from 0; further columns by name."""
        rows = [(k, t, *(c[k] for c in columns.values())) for k, t in enumerate(texts)]
        kinds = "".join(f", {name} {'int' if name == 'toxic' else 'string'}" for name in columns)
        return spark.createDataFrame(rows, f"doc_id long, text string{kinds}")

    return make
