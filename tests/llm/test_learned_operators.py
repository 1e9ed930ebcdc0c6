"""Learned operators on held-out documents, and the pipeline from end to end. All texts are invented."""

import random
from collections import Counter

import numpy as np
import pytest

from custodia.llm import mixing, toxicity

BAD = ["grobble", "snarkwit", "vexomat"]


def invented(r, alphabet, n):
    return ["".join(r.choice(alphabet) for _ in range(r.randrange(3, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def labelled():
    r = random.Random(8)
    docs, toxic = {}, {}
    for i in range(400):
        words = invented(r, "abcdefghijé", r.randrange(5, 80))
        toxic[i] = int(i % 3 == 0)
        if toxic[i]:
            for _ in range(r.randrange(1, 3)):
                words.insert(r.randrange(len(words)), r.choice(BAD) + r.choice(["", "s", "ing", ",", "é"]))
        docs[i] = " ".join(words)
    return docs, toxic


def test_toxic_words_are_found_in_unseen_documents(spark, make_docs, labelled):
    docs, toxic = labelled
    labels = spark.createDataFrame([(k, v) for k, v in toxic.items() if k < 300] + [(5000, None), (5001, 1)],
                                   "doc_id long, toxic int")
    table = make_docs(docs | {1000: "", 1001: "Ab GROBBLED! cd snarkwit vexomats"}, [(1002, None)])
    field = toxicity.learn(table, labels)
    rows = {x.doc_id: x for x in toxicity.score(table, field, "name", "text").collect()}
    assert all((rows[k].score >= 0.5) == bool(v) for k, v in toxic.items() if k >= 300)
    assert rows[1000].score == rows[1002].score == 0 and rows[1002].spans == []
    assert [docs.get(1001, rows[1001].text)[s.start:s.stop] for s in rows[1001].spans] == ["GROBBLED", "snarkwit vexomats"]
    assert toxicity.score(table.limit(0), field).count() == 0


def test_length_alone_makes_no_text_toxic(spark, make_docs, labelled):
    docs, toxic = labelled
    table = make_docs(docs | {2000: " ".join(invented(random.Random(11), "klmnopqr", 60_000))})
    field = toxicity.learn(table, spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int"))
    assert toxicity.score(table.filter("doc_id = 2000"), field).first().score < 0.01


def test_without_toxic_labels_nothing_is_toxic(spark, make_docs):
    docs = make_docs({1: "some words", 2: "other words"})
    field = toxicity.learn(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert all(r.score < 0.5 for r in toxicity.score(docs, field).collect())


def test_marginals_match_all_taggings():
    r = np.random.default_rng(3)
    emission, chain, first = r.normal(size=9), 1.3, np.array([0, 4, 4, 9])
    together, both = np.zeros(9), np.zeros(9)
    for a, b in ((0, 4), (4, 9)):
        weights, tags = [], []
        for code in range(1 << (b - a)):
            y = np.array([code >> i & 1 for i in range(b - a)])
            weights.append(np.exp(y @ emission[a:b] + chain * (y[1:] @ y[:-1])))
            tags.append(y)
        share, tags = np.array(weights) / sum(weights), np.array(tags)
        together[a:b] = share @ tags
        both[a:b - 1] = share @ (tags[:, 1:] * tags[:, :-1])
    found = toxicity.marginals(emission, chain, first)
    assert np.allclose(found[0], together) and np.allclose(found[1], both)


def test_mixture_meets_its_targets(spark, make_docs):
    r = random.Random(9)
    letters = {"x": "abcde", "y": "vwxyz", "junk": "#$%!"}
    docs, domain = {}, {}
    for i in range(600):
        domain[i] = r.choice(["x", "x", "x", "y", "junk"])
        docs[i] = " ".join(invented(r, letters[domain[i]], r.randrange(20, 200)))
    docs |= {1000: "", 1002: docs[0]}
    table = make_docs(docs, [(1001, None)])
    labels = spark.createDataFrame([(k, v) for k, v in domain.items() if k % 2] + [(1000, None)], "doc_id long, domain string")
    domains = mixing.learn_domains(table, labels)
    rows = mixing.mixture(table, domains, {"x": 2, "y": 2, "junk": 0.5}).collect()
    assert len(rows) == len(docs) + 1 and all(x.rate >= 0 for x in rows)
    fitted = sum(x.rate * x.n_tokens * np.array(x.posteriors) for x in rows)
    wanted = np.array([{"x": 2, "y": 2, "junk": 0.5}[n] for n in domains.names]) / 4.5
    assert np.allclose(fitted / fitted.sum(), wanted, atol=0.001)
    kept = Counter(x.doc_id for x in mixing.thinned(table, domains, {"junk": 0.5}).collect())
    assert all(kept[k] == 1 for k, v in domain.items() if v != "junk")
    junk = [k for k, v in domain.items() if v == "junk"]
    assert 0.3 * len(junk) < sum(kept[k] for k in junk) < 0.7 * len(junk)


def test_copies_meet_small_targets_and_targets_near_the_present_share(spark, make_docs):
    r = random.Random(10)
    letters = {"x": "abcde", "y": "vwxyz", "junk": "#$%!"}
    domain = {i: "junk" if i % 10 < 4 else "y" if i % 10 == 4 else "x" for i in range(3000)}
    table = make_docs({i: " ".join(invented(r, letters[d], r.randrange(20, 40))) for i, d in domain.items()})
    labels = spark.createDataFrame([(k, v) for k, v in domain.items() if k % 3 == 0], "doc_id long, domain string")
    domains = mixing.learn_domains(table, labels)
    weights = {"x": 0.52, "y": 0.46, "junk": 0.02}
    rows = mixing.mixture(table, domains, weights).collect()
    used = sum(x.copies * x.n_tokens * np.array(x.posteriors) for x in rows)
    assert np.allclose(used / sum(x.n_tokens for x in rows), [weights[n] for n in domains.names], atol=0.01)


def test_pipeline_packs_what_every_stage_keeps(spark, small_dir):
    import corpus_pipeline

    rows = corpus_pipeline.run(spark, small_dir).collect()
    docs = {r.doc_id for r in corpus_pipeline.documents(spark, small_dir).select("doc_id").collect()}
    found = {r.doc_id for r in rows}
    assert found <= docs and len(found) > 0.6 * len(docs)
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
