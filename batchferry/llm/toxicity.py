"""Toxicity scores from a linear classifier over character n-grams.

Each text becomes the set of its hashed character n-grams.  A feature's value is
its naive Bayes log-count ratio: how much likelier the n-gram is in texts
labelled toxic than in the others.  Logistic regression then weighs these
values.  It takes steps along the plain slope, so that n-grams which tell little
keep small weights; steps of equal size for all would undo the scaling.

A fitted text scores further from the middle than a new one.  The scores are
therefore calibrated on texts of each fold by a classifier that never saw it.

The classifier is fitted on a bounded sample of the labelled texts; scoring
reads every text whole, in one pass without a shuffle.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchferry.llm.common import as_bytes, map_batches, table

#: Length of the n-grams in characters, and the size of the hashed feature space in bits.
ORDER, BITS = 5, 20
#: At most so many labelled texts are fitted, those whose id has the smallest hash.
MAX_LABELLED = 10_000
#: Parts of the sample that are left out in turn to calibrate the scores.
FOLDS = 4
#: An n-gram must stand in so many of the fitted texts.
MIN_TEXTS = 3
#: N-grams that the fit looks at together.
PART = 1 << 20
STEPS, MOMENTUM, DECAY = 40, 0.9, 1e-4
#: A text is rejected from this score on.
THRESHOLD = 0.3


@dataclass(frozen=True)
class Model:
    """weights: one for each hashed n-gram; bias: the score's log-odds without any."""

    weights: np.ndarray
    bias: float


def ngrams(text: bytes) -> np.ndarray:
    """Hashed character n-grams of a text, A-Z lower-cased, repeats included."""
    chars = np.frombuffer(b" ".join((b"", text.lower(), b"")).decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    n = len(chars) - ORDER + 1
    if n < 1:
        return np.empty(0, np.int64)
    hashed = np.zeros(n, np.uint32)
    for k in range(ORDER):
        hashed = hashed * np.uint32(0x9E3779B1) + chars[k : k + n]
    hashed ^= hashed >> np.uint32(15)
    hashed *= np.uint32(0x85EBCA6B)
    return (hashed >> np.uint32(32 - BITS)).astype(np.int64)


def fit(toxic: np.ndarray, texts: list[np.ndarray], steps: int = STEPS) -> Model:
    """The classifier for texts given as their distinct n-grams.  Without
    examples of both labels every score is the share of toxic examples."""
    size, share = 1 << BITS, float(np.mean(toxic)) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return Model(np.zeros(size, np.float32), 20.0 * (2 * share - 1))
    lengths, flat = np.array([len(t) for t in texts]), np.concatenate(texts).astype(np.int32, copy=False)
    n, n_toxic = len(toxic), int(toxic.sum())
    # The texts are worked through in parts, so that memory stays near the n-grams' own.
    ends = np.cumsum(lengths)
    parts, first = [], 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - lengths[first] + PART, "right")))
        parts.append((slice(first, last), slice(ends[first] - lengths[first], ends[last - 1])))
        first = last

    def sums(of_texts: np.ndarray, size: int) -> np.ndarray:
        """For each n-gram the sum over its texts."""
        out = np.zeros(size)
        for own, grams in parts:
            out += np.bincount(flat[grams], np.repeat(of_texts[own], lengths[own]), minlength=size)
        return out

    seen, positive = sums(np.ones(n), size), sums(toxic.astype(float), size)
    ratio = np.log((positive + 0.5) / (n_toxic + 1)) - np.log((seen - positive + 0.5) / (n - n_toxic + 1))
    ratio[seen < MIN_TEXTS] = 0
    # The n-grams that count are numbered anew, from 1; all others are 0.
    used = np.append(0, np.flatnonzero(ratio))
    number = np.zeros(size, np.int32)
    number[used[1:]] = np.arange(1, len(used))
    for _, grams in parts:
        flat[grams] = number[flat[grams]]
    ratio = np.append(0.0, ratio[used[1:]])

    def log_odds(weight: np.ndarray) -> np.ndarray:
        """For each text the sum over its n-grams."""
        scaled, out = weight * ratio, np.empty(n)
        for own, grams in parts:
            count = own.stop - own.start
            out[own] = np.bincount(np.repeat(np.arange(count), lengths[own]), scaled[flat[grams]], minlength=count)
        return out

    # The steepest curvature of the loss, by power iteration, bounds the step.
    direction, steepest = np.ones(n), 0.0
    for _ in range(8):
        direction = log_odds(sums(direction, len(used)) * ratio)
        steepest = float(np.linalg.norm(direction))
        direction /= steepest or 1.0
    rate = 4 * n / steepest if steepest else 0.0
    weight, bias = np.zeros(len(used)), float(np.log(share / (1 - share)))
    move, bias_move = np.zeros(len(used)), 0.0
    for _ in range(steps):
        miss = 1 / (1 + np.exp(-np.clip(log_odds(weight) + bias, -30, 30))) - toxic
        slope = sums(miss, len(used)) * ratio / n + DECAY * weight
        move, bias_move = MOMENTUM * move - rate * slope, MOMENTUM * bias_move - 0.4 * miss.mean()
        weight, bias = weight + move, bias + bias_move
    weights = np.zeros(size, np.float32)
    weights[used[1:]] = (weight * ratio)[1:]
    return Model(weights, float(bias))


def calibration(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn log-odds of texts that weren't fitted into
    those at which they prove toxic: logistic regression by Newton steps, with
    labels drawn in a little so that it ends even if the scores part them."""
    positive, negative = toxic.sum(), len(toxic) - toxic.sum()
    wanted = np.where(toxic == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    rows, found = np.column_stack((scores, np.ones(len(scores)))), np.array([0.0, np.log((positive + 1) / (negative + 1))])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-6 * np.eye(2)
        found -= np.linalg.solve(curve, rows.T @ (p - wanted))
    return float(found[0]), float(found[1])


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Fit on the texts of docs (doc_id, text) that labels (doc_id, toxic 0/1)
    cover.  Null ids and labels are left out; a null text counts as empty.  The
    whole sample and the sample without each fold are fitted in tasks of their own."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64("id"), "id", "label").limit(max_labelled)
    # The sample's ids are a bounded table of a few hundred kilobytes.
    rows = docs.select(F.col("doc_id").alias("id"), as_bytes("text").alias("text")).join(F.broadcast(sample), "id")

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [np.unique(ngrams(t)).astype(np.int32) for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("label"), pa.array([s.tobytes() for s in sets], pa.binary())], ["label", "grams"])

    def fitted(group: pd.DataFrame) -> pd.DataFrame:
        group, left_out = group.sort_values(["grams", "label"]), int(group["left_out"].iloc[0])
        toxic, texts = group["label"].to_numpy(), [np.frombuffer(g, np.int32) for g in group["grams"]]
        # Equal texts share a fold.
        held = np.array([zlib.crc32(g) % FOLDS == left_out for g in group["grams"]])
        model = fit(toxic[~held], [t for t, h in zip(texts, held, strict=True) if not h])
        scores = np.array([model.bias + model.weights[t].sum(dtype=np.float64) for t, h in zip(texts, held, strict=True) if h])
        weights = b"" if held.any() else model.weights.tobytes()
        return pd.DataFrame({"left_out": [left_out], "weights": [weights], "bias": [model.bias], "scores": [scores.tolist()], "toxic": [toxic[held].tolist()]})

    found = map_batches(rows.select("label", "text"), features, "label int, grams binary")
    turns = found.withColumn("left_out", F.explode(F.sequence(F.lit(0), F.lit(FOLDS))))
    models = turns.groupBy("left_out").applyInPandas(fitted, "left_out int, weights binary, bias double, scores array<double>, toxic array<int>").collect()
    if not models:
        return fit(np.empty(0), [])
    # No text is in fold FOLDS: that model has seen all.
    whole = next(m for m in models if m.left_out == FOLDS)
    weights = np.frombuffer(whole.weights, np.float32)
    if not weights.any():
        return Model(weights, whole.bias)
    slope, offset = calibration(*(np.concatenate([np.array(m[c], float) for m in models]) for c in ("scores", "toxic")))
    return Model(weights * np.float32(slope), whole.bias * slope + offset)


def with_scores(docs: DataFrame, model: Model, score: str = "score") -> DataFrame:
    """docs with the probability (0 to 1) that a text is toxic, for every row.
    A null or empty text gets the score of a text without n-grams; a column of
    that name is replaced."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        weights, bias = sent.value.weights, sent.value.bias
        last = np.zeros(len(weights), np.int32)
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            grams = ngrams(text)
            place = np.arange(len(grams), dtype=np.int32)
            last[grams] = place
            # Each distinct n-gram counts once, at its last place.
            out[i] = bias + weights[grams[last[grams] == place]].sum(dtype=np.float64)
        return pd.Series(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return docs.withColumn(score, probability(as_bytes("text")))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity by a classifier that never saw the held-out
    quarter of the labels: doc_id, held_out, score, predicted."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = train(docs, labels.where(~held_out()))
    scored = with_scores(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
