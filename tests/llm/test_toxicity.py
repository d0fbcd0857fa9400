"""The toxicity classifier: held-out accuracy on made-up texts, and odd rows."""

import random

import numpy as np
import pytest

from batchferry.llm import toxicity

WORDS = ["river", "table", "morning", "paper", "garden", "music", "window", "letter", "bridge", "summer"]


def made_up(n, seed):
    """Invented rows; 'grumblefudge' stands in for an insult."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(WORDS) for _ in range(rng.randint(5, 60))]
        toxic = int(rng.random() < 0.3)
        if toxic:
            words.insert(rng.randrange(len(words)), "grumblefudge")
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_up(400, 1)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i % 2], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.with_scores(docs, toxicity.train(docs, labels)).collect()}
    held = [(scores[i], x) for i, _, x in rows if i % 2 == 0]
    assert sum((s >= toxicity.THRESHOLD) == bool(x) for s, x in held) >= 0.97 * len(held)


def test_odd_rows_get_a_score(spark):
    rows = made_up(60, 2)
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(None, None, None), (900, "", 1.0), (901, "ab", 1.0), (902, "x y " * 100_000, 1.0), (902, "x y " * 100_000, 1.0)], "doc_id long, text string, label double")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(None, 1), (3, None), (12345, 1)], "doc_id long, toxic int")
    scored = toxicity.with_scores(docs, toxicity.train(docs, labels))
    assert scored.columns == ["doc_id", "text", "label", "score"]
    assert scored.count() == 65 and scored.where("score between 0 and 1").count() == 65


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a river and a table")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.with_scores(docs, toxicity.train(docs, labels)).first().score < 0.01
    assert toxicity.with_scores(docs.limit(0), toxicity.train(docs, labels)).count() == 0


def area(scores, toxic):
    """Share of pairs of a toxic and a clean text in which the toxic one scores higher."""
    scores, toxic = np.array(scores), np.array(toxic, bool)
    return float(np.mean(scores[toxic][:, None] > scores[~toxic][None, :]))


@pytest.mark.parametrize("folder,least,caught", [("sf0.01", 0.8, 8), ("sf0.1", 0.93, 80)])
def test_held_out_labels_are_told_apart(spark, data_root, folder, least, caught):
    data_dir = f"{data_root}/{folder}"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_dir}/labels.parquet").collect()}
    held = [(r.score, labels[r.doc_id]) for r in toxicity.score_documents(spark, data_dir).collect() if r.held_out and r.doc_id in labels]
    assert area(*zip(*held, strict=True)) >= least
    assert sum(s >= 0.3 and x == 1 for s, x in held) >= caught
    assert sum(s >= 0.3 and x == 0 for s, x in held) <= 0.03 * len(held)


def plain_fit(toxic, sets):
    """The same loss on a dense matrix, by Newton steps to its minimum."""
    vocabulary = sorted(g for g in set().union(*sets) if sum(g in s for s in sets) >= 3)
    n, n1 = len(toxic), sum(toxic)
    x = np.zeros((n, len(vocabulary)))
    for k, g in enumerate(vocabulary):
        holds = [g in s for s in sets]
        p = sum(h and t for h, t in zip(holds, toxic, strict=True))
        x[:, k] = np.array(holds) * (np.log((p + 0.5) / (n1 + 1)) - np.log((sum(holds) - p + 0.5) / (n - n1 + 1)))
    rows, w = np.column_stack((x, np.ones(n))), np.append(np.zeros(len(vocabulary)), np.log(n1 / (n - n1)))
    decay = np.append(np.full(len(vocabulary), 1e-4), 0.0)
    for _ in range(100):
        p = 1 / (1 + np.exp(-rows @ w))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows / n + np.diag(decay + 1e-12)
        w = w - np.linalg.solve(curve, rows.T @ (p - toxic) / n + decay * w)
    return rows @ w


def test_fit_equals_a_plain_one():
    rng = np.random.default_rng(1)
    toxic = (rng.random(80) < 0.4).astype(int)
    sets = [set(rng.choice(12, 4, replace=False).tolist()) | ({20} if t and rng.random() < 0.7 else set()) for t in toxic]
    model = toxicity.fit(toxic, [np.array(sorted(s), np.int32) for s in sets], steps=20_000)
    found = [model.bias + model.weights[list(s)].sum() for s in sets]
    assert np.allclose(found, plain_fit(toxic, sets), atol=0.02)
