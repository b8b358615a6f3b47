import pytest


@pytest.fixture
def docs(spark):
    """Build a documents table from texts; ids follow the order."""

    def build(texts, extra=None):
        rows = [(i, t, extra) for i, t in enumerate(texts)]
        table = spark.createDataFrame(rows, "doc_id long, text string, extra string")
        return table if extra else table.drop("extra")

    return build
