"""Operators on small hand-built rows, checked against brute-force Python."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from custodia.operators.graph import connected_components, transitive_closure
from custodia.operators.relational import (assign_row_numbers, conform, exists_flag, join_point_in_time, one_per_key,
                                           union_branches, update_from_join)


def test_one_per_key_keeps_greatest_order_with_null_lowest(spark):
    rows = [(1, None, 5), (1, 2, 1), (1, 2, 3), (2, None, None), (3, 7, None), (3, 7, 0)]
    df = spark.createDataFrame(rows, "k int, t int, q int")
    got = {r.k: (r.t, r.q) for r in one_per_key(df, ["k"], ["t", "q"]).collect()}
    assert got == {1: (2, 3), 2: (None, None), 3: (7, 0)}


def test_one_per_key_on_a_hot_key(spark):
    # One key carries most rows; the result is still exactly one row per key.
    df = spark.range(20000).select((F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id"))).alias("k"),
                                   F.col("id").alias("v"))
    out = one_per_key(df, ["k"], ["v"])
    assert out.count() == df.select("k").distinct().count()
    assert out.filter(F.col("k") == 0).first().v == max(i for i in range(20000) if i % 10 < 8)


def test_assign_row_numbers_is_dense_and_ordered(spark):
    ids = random.Random(7).sample(range(1, 100000), 3000)
    df = spark.createDataFrame([(i,) for i in ids], "task_id long").repartition(7)
    out = assign_row_numbers(df, "task_id", start_after=10).orderBy("task_id").collect()
    assert [r.row_number for r in out] == list(range(11, 11 + len(ids)))
    assert [r.task_id for r in out] == sorted(ids)


def test_union_branches_fits_schema(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([(2,)], "id long")
    out = union_branches([a, b], "id bigint, s string, extra int")
    assert out.columns == ["id", "s", "extra"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x", None), (2, None, None)]


def test_exists_flag_never_repeats_rows(spark):
    left = spark.createDataFrame([(1,), (2,), (3,)], "a int")
    right = spark.createDataFrame([(1,), (1,), (3,)], "b int")
    out = exists_flag(left, right, [F.col("a")], ["b"], "hit")
    assert sorted(tuple(r) for r in out.collect()) == [(1, 1), (2, 0), (3, 1)]


def _closure_brute(edges):
    out = {}
    nodes = {a for a, _ in edges}
    for n in nodes:
        seen, frontier, depth = {}, {n}, 0
        while frontier:
            depth += 1
            nxt = {b for a, b in edges if a in frontier}
            for b in nxt:
                if b != n and b not in seen:
                    seen[b] = depth
            frontier = {b for b in nxt if seen.get(b) == depth}
        for b, d in seen.items():
            out[(n, b)] = d
    return out


def test_transitive_closure_with_cycle(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "b"), ("e", "e"), ("f", "g")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {(r.node, r.ancestor): r.depth for r in transitive_closure(df, "src", "dst").collect()}
    assert got == _closure_brute(edges)


def test_connected_components_matches_brute_force(spark):
    rng = random.Random(3)
    edges = [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(70)]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.label for r in connected_components(df, "a", "b").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = set(itertools.chain.from_iterable(edges))
    comp = {n: find(n) for n in nodes}
    want = {n: min(m for m in nodes if comp[m] == comp[n]) for n in nodes}
    assert got == want


def test_report_date_is_validated():
    from custodia.functions.columns import parse_date

    assert parse_date("2026-06-30") == dt.datetime(2026, 6, 30)
    with pytest.raises(ValueError):
        parse_date("30th of June")


def test_conform_fills_defaults_and_refuses_long_text(spark):
    df = spark.createDataFrame([(1, "abc", None), (2, None, 5)], "id int, code string, n int")
    fitted = conform(df, "code varchar(3), n long, state string, id long", {"n": 7, "state": "new"})
    assert [tuple(r) for r in fitted.orderBy("id").collect()] == [("abc", 7, "new", 1), (None, 5, "new", 2)]
    assert dict(fitted.dtypes) == {"code": "string", "n": "bigint", "state": "string", "id": "bigint"}
    with pytest.raises(Exception, match="text in code is longer than 2 characters"):
        conform(df, "code varchar(2)").collect()


def test_joined_update_changes_matched_rows_only(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "id int, name string, n int")
    source = spark.createDataFrame([(1, "A"), (2, None), (9, "Z")], "id int, new_name string")
    got = update_from_join(target, source, ["id"], {"name": F.col("new_name")})
    assert sorted(tuple(r) for r in got.filter("id <> 2").collect()) == [(1, "A", 10), (3, "c", 30)]
    assert tuple(got.filter("id = 2").first()) == (2, None, 20)


def test_point_in_time_join_keeps_every_version_valid_that_day(spark):
    rows = spark.createDataFrame([(1,), (2,)], "id int")
    history = spark.sql("""SELECT * FROM VALUES
        (1, 'old', timestamp_ntz'2020-01-01', timestamp_ntz'2021-12-31'), (1, 'now', timestamp_ntz'2022-01-01', NULL),
        (1, 'also', NULL, timestamp_ntz'2022-06-01'), (2, 'ended', NULL, timestamp_ntz'2022-05-31')
        AS t (id, version, start_date, end_date)""")
    got = join_point_in_time(rows, history, ["id"], F.lit("2022-06-01").cast("timestamp_ntz"))
    assert sorted((r.id, r.version or "") for r in got.collect()) == [(1, "also"), (1, "now"), (2, "")]
