"""One local session, and helpers, for the training-data tests."""

import pytest


@pytest.fixture
def documents(spark):
    """Makes a table of documents from texts; ids count from 1."""

    def make(texts, first=1):
        rows = [(i, text) for i, text in enumerate(texts, first)]
        return spark.createDataFrame(rows, "doc_id long, text string")

    return make
