"""Quality scores on held-out rows and odd texts. All texts are made up for the tests."""

import random

import numpy as np

from basketflow.llm import quality


def text(rng, good):
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(rng.randint(5, 60))]
    return " ".join(words if good else [w + rng.choice(["%%%", "###"]) for w in words])


def test_unseen_junk_is_told_from_prose():
    rng = random.Random(1)
    labels = np.array([i % 4 > 0 for i in range(500)], dtype=int)
    texts = [text(rng, y) for y in labels]
    model = quality.fit_quality(texts[:300], labels[:300])
    found = quality.Scorer(model)(texts[300:]) >= quality.GOOD
    assert (found == labels[300:]).mean() > 0.97
    assert quality.Scorer(model)(["junk "] * 2)[0] == quality.Scorer(model, limit=0)(["junk "])[0]


def test_repeated_words_count_as_junk_whatever_the_word():
    rng = random.Random(2)
    labels = np.array([i % 2 for i in range(400)])
    texts = [text(rng, True) if y else " ".join([text(rng, True).split()[0]] * 30) for y in labels]
    model = quality.fit_quality(texts[:300], labels[:300])
    assert ((quality.Scorer(model)(texts[300:]) >= quality.GOOD) == labels[300:]).mean() > 0.95


def test_document_pieces_give_the_score_of_the_document():
    rng = random.Random(3)
    labels = np.array([i % 2 for i in range(60)])
    texts = [text(rng, y) for y in labels]
    model = quality.fit_quality(texts, labels)
    for t in [*texts, "one one two", "", None, "ü" * 500]:
        rows, weights = quality._document_pieces(t)
        z = weights @ model.embeddings[rows] @ model.weights + model.bias
        assert abs(z[1] - z[0] + model.shift - quality.Scorer(model).logits([t])[0]) < 1e-3


def test_odd_documents_are_scored(spark):
    rng = random.Random(5)
    schema = "doc_id long, text string, quality int, score double"
    rows = [(i, text(rng, i % 2), None, None) for i in range(60)]
    rows += [(60, None, None, None), (61, "", None, None), (62, "word " * 300_000, None, None), (62, "word " * 300_000, None, None), (None, None, None, None)]
    docs = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(60)] + [(None, 1, None), (3, None, 1), (5, 7, 1)], "doc_id long, quality int, toxic int")
    model = quality.train_on_labels(docs, labels)
    scores = docs.select("doc_id", quality.quality_score(model).alias("s")).collect()
    assert len(scores) == 65 and all(0 <= r["s"] <= 1 for r in scores)
    assert quality.train_on_labels(docs, labels.limit(0)) is None
    assert docs.limit(0).select(quality.quality_score(model)).count() == 0
