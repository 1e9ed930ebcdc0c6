"""Single stages of the corpus pipeline. All texts are invented."""

import random

import corpus_pipeline


def invented(r, n):
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randrange(2, 9))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(k, t, "en", "web", len(t)) for k, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


def test_documents_delivered_twice_keep_their_text(spark):
    r = random.Random(1)
    twice, short, longer, once = (invented(r, n) for n in (300, 200, 250, 150))
    docs = table(spark, [(1, twice), (1, twice), (2, short), (2, longer), (3, once)])
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, "")
    assert sorted((x.doc_id, x.text) for x in docs.collect()) == [(1, twice), (2, longer), (3, once)]


def test_short_passages_of_over_50_words_are_cut(spark):
    r = random.Random(2)
    passage = " ".join(r.choice("abcdefghij") + r.choice("klmnop") for _ in range(51))
    own = [invented(r, 80) for _ in range(4)]
    docs = table(spark, [(1, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]} {passage} {own[3]}")])
    rows = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert {x.doc_id: x.text for x in rows} == {1: f"{own[0]}  {own[1]}", 2: f"{own[2]}  {own[3]}"}
