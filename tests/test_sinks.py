"""Publishing: readers keep the previous version until a new one is completely written."""

import pytest
from pyspark.sql import functions as F

from custodia.sinks.tables import fresh_path, publish, read_published, upsert


def test_failed_publish_keeps_previous_version(spark):
    root = fresh_path(spark, "publish-test")
    publish(spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string"), root)
    bad = spark.createDataFrame([(3, "0")], "id int, v string").select(
        "id", F.assert_true(F.col("id") < 0).cast("string").alias("v"))
    with pytest.raises(Exception):
        publish(bad, root)
    assert sorted(tuple(r) for r in read_published(spark, root).collect()) == [(1, "a"), (2, "b")]


def test_upsert_is_repeatable(spark):
    current = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    changes = spark.createDataFrame([(2, "B"), (3, "c")], "id int, v string")
    once = upsert(current, changes, ["id"])
    twice = upsert(once, changes, ["id"])
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect()) == \
        [(1, "a"), (2, "B"), (3, "c")]


def test_supervisor_snapshot_of_empty_source_is_empty(spark, small_dir):
    from custodia.plans.tasks import publish_supervisor_snapshot
    from custodia.sources.tables import Tables

    t = Tables(spark, small_dir)
    empty = t.with_table("reps", t["reps"].limit(0))
    root = fresh_path(spark, "snapshot-test")
    assert publish_supervisor_snapshot(t, root).count() == t["reps"].count()
    assert publish_supervisor_snapshot(empty, root).count() == 0
