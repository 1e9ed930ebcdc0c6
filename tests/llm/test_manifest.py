"""Hash trees against a plain recursive version, on documents invented for the test."""

import hashlib
import itertools

import pytest

from custodia.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, root int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_hash(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(nodes):
    """Root of a list of digests, and for each node its siblings from its own level up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for path, i in zip(paths, at, strict=True):
            run = runs[i // 2]
            path.append((run[0] if i % 2 else "", run[1] if i % 2 == 0 and len(run) > 1 else ""))
        nodes, at = [sha(*run) for run in runs], [i // 2 for i in at]
    return nodes[0], paths


def plain_manifest(rows):
    rows = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, row_hash(r)))
    trees = [list(g) for _, g in itertools.groupby(rows, key=lambda r: r[2])]
    tops = [climb([row_hash(r) for r in tree]) for tree in trees]
    root, beyond = climb([top for top, _ in tops])
    return sorted((str(row[0]), row_hash(row), top, root, [*path, *further])
                  for tree, (top, paths), further in zip(trees, tops, beyond, strict=True)
                  for row, path in zip(tree, paths, strict=True))


def as_rows(rows):
    return [(*r, "t", 7) for r in rows]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2, None: 1}, {"en": 70, "de": 32, "é": 33, "z": 3, None: 5},
                                   {"en": 1100, "": 64}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(7 * i - 9, None if i % 5 == 0 else "web", lang, i or None, None if i % 7 == 0 else f"text é {i}")
            for lang, n in sizes.items() for i in range(n)]
    found = manifest.manifest(spark.createDataFrame(as_rows(rows), SCHEMA).repartition(5)).collect()
    assert sorted((str(f.doc_id), f.leaf, f.subroot, f.root, [tuple(s) for s in f.path]) for f in found) == plain_manifest(rows)
    assert all(f.folded_root == f.root for f in found)


def test_repeated_rows_and_null_ids_have_places_of_their_own(spark):
    rows = [(1, "a", "en", 3, "abc")] * 3 + [(None, None, None, None, None)] * 2 + [(1, "a", "en", 3, "other")]
    found = manifest.manifest(spark.createDataFrame(as_rows(rows), SCHEMA)).collect()
    assert sorted((str(f.doc_id), f.leaf, f.subroot, f.root, [tuple(s) for s in f.path]) for f in found) == plain_manifest(rows)


def test_only_changed_or_missing_documents_fail_the_check(spark):
    docs = spark.createDataFrame(as_rows((i, "web", "en" if i % 3 else "de", i, f"text {i}") for i in range(50)), SCHEMA)
    received = docs.filter("doc_id <> 9").selectExpr("doc_id", "source", "lang", "text",
                                                     "if(doc_id in (3, 4), n_chars + 1, n_chars) as n_chars")
    found = {f.doc_id: f for f in manifest.manifest(docs, received).collect()}
    assert {i for i, f in found.items() if f.folded_root != f.root} == {3, 4, 9}
    assert found[9].folded_root is None


def test_an_empty_dataset_has_no_proofs(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert manifest.manifest(docs, docs).collect() == []


def test_path_digest_joins_siblings_from_left_to_right(spark):
    path = "array(struct('a' as left, '' as right), struct('' as left, 'b' as right)) as path"
    assert spark.range(1).selectExpr(path).select(manifest.path_digest("path")).first()[0] == sha("ab")
