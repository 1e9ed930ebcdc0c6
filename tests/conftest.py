import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from custodia.session import DEFAULT_CONF

    scratch = tempfile.mkdtemp(prefix="custodia-tests-")
    builder = (SparkSession.builder.master("local[4]").appName("custodia-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", f"file://{scratch}/checkpoints"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    from custodia.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.path.dirname(data_root()), "odd") if not os.path.isdir(f"{data_root()}/odd") \
        else f"{data_root()}/odd"


@pytest.fixture
def build(spark):
    """Tables that hold the given rows (dicts; absent columns are null) and are empty otherwise."""
    from custodia.sources.schemas import TABLE_NAMES, schema_of
    from custodia.sources.tables import Tables

    def tables(**given):
        t = Tables(spark, "/nowhere")
        for name in TABLE_NAMES:
            schema = spark.createDataFrame([], schema_of(name)).schema
            rows = [tuple(row.get(f.name) for f in schema) for row in given.get(name, [])]
            t = t.with_table(name, spark.createDataFrame(rows, schema))
        return t

    return tables
