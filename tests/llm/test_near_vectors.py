"""Vector links against the full matrix of cosines."""

import numpy as np

from custodia.llm import near_vectors


def plain(vectors, threshold):
    ids = [k for k, v in vectors.items() if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    x = np.array([vectors[k] for k in ids])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= threshold
    np.fill_diagonal(near, False)
    group = dict(zip(ids, np.array(ids)[near_vectors.forest(near)].tolist(), strict=True))
    links = dict(zip(ids, near.sum(axis=1).tolist(), strict=True))
    return {k: (links.get(k, 0), group.get(k, k), group.get(k, k) == k) for k in vectors}


def test_links_and_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 60)  # the group of copies below spans several blocks
    r = np.random.default_rng(1)
    base = r.normal(size=(400, 16))
    rows = [*base, *(base[r.integers(0, 60, 300)] + r.normal(size=(300, 16)) * 0.1), *(base[7] + r.normal(size=(150, 16)) * 0.05)]
    vectors = {i: [float(v) for v in x] for i, x in enumerate(rows)}
    vectors |= {2000: None, 2001: [], 2002: [0.0] * 16, 2003: [float("nan"), *[1.0] * 15], 2004: [None, *[1.0] * 15],
                2005: [float("inf"), *[1.0] * 15], 2006: [v * 1e200 for v in vectors[3]], 2007: list(vectors[3])}
    table = spark.createDataFrame([(k, v, 1, "r") for k, v in vectors.items()],
                                  "vec_id long, embedding array<double>, label int, root string").repartition(4)
    got = {x.vec_id: tuple(x)[1:] for x in near_vectors.near_vectors(table).collect()}
    vectors[2006] = vectors[3]
    want = plain(vectors, 0.95)
    assert got.keys() == want.keys()
    assert all(got[k][0] <= want[k][0] for k in want)  # nothing is linked that isn't near
    assert sum(x[0] for x in got.values()) >= 0.98 * sum(x[0] for x in want.values())
    assert sum(got[k][1] == want[k][1] for k in want) >= 0.98 * len(want)
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_equal_vectors_are_compared_once(spark, monkeypatch):
    # One vector holds most of the table; its copies must still count every other copy and neighbour.
    r = np.random.default_rng(2)
    base = r.normal(size=(60, 16))
    near = base[0] + r.normal(size=16) * 0.02
    rows = [*base, near, *[base[0]] * 400, *[near] * 5, *[base[1]] * 2]
    vectors = {i: [float(v) for v in x] for i, x in enumerate(rows)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").repartition(4)
    table = table.unionByName(table.filter("vec_id < 3"))  # delivered twice
    compared = []
    links_of = near_vectors._links_of
    monkeypatch.setattr(near_vectors, "_links_of", lambda units, *rest: compared.append(units.count()) or links_of(units, *rest))
    got = {x.vec_id: tuple(x)[1:] for x in near_vectors.near_vectors(table).collect()}
    assert compared == [61]
    assert got == plain(vectors, 0.95)


def test_near_pairs_share_pivots_in_tables_of_any_size():
    r = np.random.default_rng(3)

    def units(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    a = units(r.normal(size=(1000, 64)))
    aside = r.normal(size=a.shape)
    aside = units(aside - (aside * a).sum(axis=1, keepdims=True) * a)
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * aside
    for size in (10_000, 1_000_000, 50_000_000):
        pivots = units(r.normal(size=(int(near_vectors.PIVOT_FACTOR * size**0.5), 64)))
        own, other = (np.argsort(-(x @ pivots.T), axis=1)[:, :near_vectors.NEAREST] for x in (a, b))
        shared = (own[:, :, None] == other[:, None, :]).any(axis=2).sum(axis=1)
        assert (shared >= near_vectors.SHARED).mean() >= 0.998
