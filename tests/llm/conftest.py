import os

import pytest

# Spark's Python workers import the library too.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(x for x in (ROOT, os.environ.get("PYTHONPATH")) if x)


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from {doc_id: text}, dealt over a few partitions, with columns whose
    names clash with those that the operators add."""

    def make(texts, extra=()):
        rows = [(k, v, "n", 1, 2) for k, v in [*texts.items(), *extra]]
        return spark.createDataFrame(rows, "doc_id long, text string, name string, n int, start int").repartition(3)

    return make
