"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Nobody labels clean text in earnest, so the classifier never sees a negative
example. It learns by the non-negative risk for positive and unlabelled data.
With the share ``prior`` of toxic texts in the corpus, the loss that clean texts
would give is that of the unlabelled texts less ``prior`` times that of the
toxic ones taken for clean. This estimate can't be negative for a true model;
where it falls below zero the model has learned the unlabelled texts by heart,
and the step that follows undoes that part.

A text is the set of its words and their beginnings, hashed, so that an insult
is known with any ending. Features are chosen by how much more often confirmed
toxic texts hold them than the corpus does, counted over all documents. Then
several logistic models are trained side by side as Spark tasks, each on its own
sample of unlabelled texts, and their weights are averaged.

The models are fitted on at most ``POSITIVE_TEXTS`` confirmed texts and up to
``MEMBERS`` samples of about ``UNLABELLED_TEXTS`` texts. The frequencies that
choose the features are counted over every document, and scores cover every
document, always by whole texts.

A null text is an empty one. It has no feature and gets the score of a text
without any evidence. Rows that share an id are scored each by its own text.
Without any confirmed toxic text every score is the prior.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import ship_package, written

POSITIVE_TEXTS = 5000
UNLABELLED_TEXTS = 10_000
MEMBERS = 4
CANDIDATES = 20_000  # features of confirmed texts whose frequency is counted over the corpus
FEATURES = 1000  # at most; each is more frequent in confirmed texts by MIN_ERRORS standard errors
MIN_ERRORS = 3.0
BEGINNINGS = (4, 5, 6)
BLOCK_CHARS = 1_000_000
KEPT_WORDS = 300_000  # per worker, of at most 40 characters each
WORD = re.compile(r"\w+")


class Features(dict):
    """Maps a word to the hashes of itself and its beginnings, or to the places of those that are listed."""

    def __init__(self, listed: tuple[int, ...] | None = None):
        super().__init__()
        self.places = None if listed is None else {f: i for i, f in enumerate(listed)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        parts = {f"{word} ", *(word[:n] for n in BEGINNINGS if len(word) >= n)}
        found = {zlib.crc32(p.encode("utf-8", "replace")) for p in parts}
        if self.places is not None:
            found = {self.places[f] for f in found if f in self.places}
        found = tuple(found)
        if len(word) <= 40:
            if len(self) > KEPT_WORDS:
                self.clear()
            self[word] = found
        return found

    def of_text(self, text: str | None) -> list[int]:
        """The features of a whole text, in order. It is read in blocks that end at a blank."""
        text, words, at = (text or "").lower(), set(), 0
        while at < len(text):
            end = text.find(" ", at + BLOCK_CHARS)
            end = len(text) if end < 0 else end
            words.update(WORD.findall(text, at, end))
            at = end
        return sorted(set(chain.from_iterable(map(self.__getitem__, words))))


@dataclass(frozen=True)
class Model:
    """The chosen features with their weights, and the log odds of a text without any."""

    features: tuple[int, ...]
    weights: tuple[float, ...]
    intercept: float


def telling(toxic: np.ndarray, n_toxic: int, corpus: np.ndarray, n_corpus: int) -> np.ndarray:
    """How surely each feature is more frequent in toxic texts: the log ratio of rates over its standard error."""
    a, b = toxic + 0.5, corpus + 0.5
    return (np.log(a / (n_toxic + 1)) - np.log(b / (n_corpus + 1))) / np.sqrt(1 / a + 1 / b)


def fit_weights(rows: np.ndarray, cols: np.ndarray, positive: np.ndarray, n_features: int, prior: float,
                steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic weights by the non-negative positive-unlabelled risk, with Adam over all texts at once.

    ``rows`` and ``cols`` name the features that each text holds; ``positive`` says which texts are confirmed.
    """
    n_pos, n_un = positive.sum(), (~positive).sum()
    w, b = np.zeros(n_features), np.log(prior / (1 - prior))
    m, v = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        z = np.bincount(rows, w[cols], len(positive)) + b
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z)  # loss of calling a text clean; its slope is p
        clean_risk = as_clean[~positive].mean() - prior * as_clean[positive].mean()
        slope = np.where(positive, -prior * p / n_pos, p / n_un)
        if clean_risk >= 0:
            slope = slope + np.where(positive, prior * (p - 1) / n_pos, 0.0)
        else:
            slope = -slope
        grad = np.append(np.bincount(cols, slope[rows], n_features) + decay * w, slope.sum())
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
        move = rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w, float(b)


def _held(texts: DataFrame, listed: tuple[int, ...] | None, *others: str) -> DataFrame:
    """``features`` of the column ``text`` of every row, beside the columns ``others``."""
    ship_package(texts.sparkSession)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(listed)
        for batch in batches:
            found = pa.array([features.of_text(t.as_py()) for t in batch.column("text")], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), found], names=[*others, "features"])

    kept = [f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in others]
    return texts.select(*others, "text").mapInArrow(marked, ", ".join([*kept, "features array<long>"]))


def corpus_counts(texts: DataFrame, listed: tuple[int, ...]) -> np.ndarray:
    """How many rows of ``texts`` hold each listed feature. Tasks return one row for each feature that they met."""
    ship_package(texts.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, counts = Features(listed), np.zeros(len(listed), np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts[features.of_text(text.as_py())] += 1
        met = counts.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met])], names=["place", "n"])

    total = np.zeros(len(listed))
    for row in texts.select("text").mapInArrow(counted, "place long, n long").groupBy("place").agg(
            F.sum("n").alias("n")).collect():
        total[row.place] = row.n
    return total


def fit(docs: DataFrame, toxic_ids: DataFrame, prior: float, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Learn from the documents whose ids are in the first column of ``toxic_ids``, and from all others unlabelled.

    ``prior`` is the share of toxic texts to expect in ``docs``.
    """
    prior = min(max(prior, 1e-4), 0.9)
    blank = Model((), (), float(np.log(prior / (1 - prior))))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = toxic_ids.select(F.col(toxic_ids.columns[0]).alias("id")).dropna().distinct().orderBy(
        F.xxhash64("id"), "id").limit(POSITIVE_TEXTS)
    confirmed = written(texts.join(F.broadcast(known), "id", "left_semi").select("text"), "confirmed_texts")
    n_toxic = confirmed.count()
    if not n_toxic:
        return blank
    counts = _held(confirmed, None).select(F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("n")).filter("n > 1").orderBy(F.desc("n"), "feature").limit(CANDIDATES).collect()
    candidates = tuple(r.feature for r in counts)
    n_docs = docs.count()
    errors = telling(np.array([r.n for r in counts], float), n_toxic, corpus_counts(texts, candidates), n_docs)
    features = tuple(candidates[i] for i in np.argsort(-errors, kind="stable")[:FEATURES] if errors[i] > MIN_ERRORS)
    if not features:
        return blank

    members = min(max(n_docs // UNLABELLED_TEXTS, 1), MEMBERS)
    sampled = texts.sample(min(1.0, members * UNLABELLED_TEXTS / n_docs), seed=1).select(
        "text", F.lit(False).alias("toxic"), F.floor(F.rand(seed=2) * members).cast("int").alias("member"))
    every = F.explode(F.sequence(F.lit(0), F.lit(members - 1))).alias("member")
    toxic = _held(confirmed, features).limit(POSITIVE_TEXTS).select(F.lit(True).alias("toxic"), every, "features")
    rows = _held(sampled, features, "toxic", "member").unionByName(toxic)
    fitted = rows.groupBy("member").applyInPandas(_trained(len(features), prior), "weights array<double>").collect()
    weights = np.mean([r.weights for r in fitted], axis=0)
    return Model(features, tuple(weights[:-1].tolist()), float(weights[-1]))


def _trained(n_features: int, prior: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Fits one model on the rows of its sample; its intercept comes last."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        cols = np.concatenate([np.asarray(f, np.int64) for f in rows["features"]])
        places = np.repeat(np.arange(len(rows)), rows["features"].map(len))
        weights, intercept = fit_weights(places, cols, rows["toxic"].to_numpy(bool), n_features, prior)
        return pd.DataFrame({"weights": [[*weights, intercept]]})
    return run


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row, from 0 to 1; higher means that the text is more likely toxic."""
    ship_package(docs.sparkSession)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weights = Features(model.features), np.array(model.weights)
        for batch in batches:
            odds = np.array([weights[features.of_text(t.as_py())].sum() for t in batch.column(1)]) + model.intercept
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))],
                                             names=["id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scored, f"id {id_type}, score double").withColumnRenamed("id", id_col)
