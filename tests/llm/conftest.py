import pytest


@pytest.fixture
def documents(spark):
    """Make a small documents table from (doc_id, text) or longer rows."""

    def make(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema)

    return make
