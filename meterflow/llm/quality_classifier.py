"""Compression classifier: which of two dictionaries shortens a text more, the good one's or the bad one's.

One zstandard dictionary is trained on labelled good texts and one on bad ones.
Each text is compressed in blocks with either. The difference of the two sizes,
over the larger one, says which class the text resembles. Blocks keep a long
text from becoming its own dictionary. A logistic curve, fitted on labelled
texts that trained neither dictionary, turns the difference into a score from 0
to 1. It has a second input, the share that compression leaves of the text,
because text that repeats itself compresses well with any dictionary.

Only the fit uses labels, at most ``SAMPLE_TEXTS`` texts of each class, chosen by
a hash of the id. Scoring sees nothing but the text, and all of it.

A null text is an empty one and gets the score of a text without any evidence.
Rows with a null label, and labels without a document, are not used. Classes
weigh as much as they occur among all labels, however few of them are sampled.
Without two texts of either class there is nothing to tell apart, and every
score is the share of good labels (a half without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.text import small_or_shuffled
from meterflow.session import ship_package

SAMPLE_TEXTS = 3000
SAMPLE_BYTES = 20_000  # longer texts are left out of the sample, which keeps it below 120 MB
DICTIONARY_BYTES = 112_640
BLOCK_BYTES = 1024
LEVEL = 3


@dataclass(frozen=True)
class Model:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


class Compressors:
    """The two compressors of a model, kept by the worker."""

    def __init__(self, good: bytes, bad: bytes):
        import zstandard

        plain = {"level": LEVEL, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
        self.both = [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), **plain) for d in (good, bad)]

    def features(self, text: bytes) -> tuple[float, float]:
        """The normalised difference of sizes, and the share of the text that is left."""
        blocks = [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
        good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self.both)
        return ((bad - good) / max(good, bad), good / len(text)) if text else (0.0, 0.5)


def curve(features: np.ndarray) -> np.ndarray:
    """Inputs of the logistic curve for rows of features."""
    difference, left = np.clip(features[:, 0], -0.5, 0.5), np.clip(features[:, 1], 0, 1)
    return np.column_stack([np.ones(len(features)), difference, left, left * left, difference * left])


def fit_curve(features: np.ndarray, good: np.ndarray, share: float, rounds: int = 50) -> tuple[float, ...]:
    """Logistic regression by Newton's method; the good texts weigh ``share`` of all together."""
    x, w = curve(features), np.zeros(5)
    weight = np.where(good == 1, share / good.mean(), (1 - share) / (1 - good.mean()))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (good - p)) - 1e-2 * w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(5), slope)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> Model:
    """Train dictionaries and curve on a bounded sample of the labelled documents (label 1 is good, 0 bad)."""
    import zstandard

    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().distinct()
    # Twice as many ids as texts, for those that are too long or missing. The group limit is applied in every task first.
    chosen = known.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= 2 * SAMPLE_TEXTS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(
        F.octet_length("text").between(1, SAMPLE_BYTES)).join(small_or_shuffled(chosen), "id")
    rows = texts.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= SAMPLE_TEXTS).select(
        "label", "nth", F.encode("text", "UTF-8")).collect()
    by_class = [[bytes(t) for label, _, t in sorted(rows, key=lambda r: r[1]) if label == k] for k in (0, 1)]
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    n_bad, n_good = counts.get(0, 0), counts.get(1, 0)
    share = n_good / (n_good + n_bad) if n_good + n_bad else 0.5
    if min(map(len, by_class)) < 2:
        limit = min(max(share, 1e-3), 1 - 1e-3)
        return Model(b"", b"", (float(np.log(limit / (1 - limit))), 0.0, 0.0, 0.0, 0.0))
    bad, good = (dictionary(zstandard, texts[::2]) for texts in by_class)
    compressors = Compressors(good, bad)
    held = [(compressors.features(t), k) for k, texts in enumerate(by_class) for t in texts[1::2]]
    return Model(good, bad, fit_curve(np.array([f for f, _ in held]), np.array([k for _, k in held], float), share))


def dictionary(zstandard, texts: list[bytes]) -> bytes:
    """A dictionary trained on ``texts``; very few texts serve as one themselves."""
    blocks = [t[i:i + BLOCK_BYTES] for t in texts for i in range(0, len(t), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row; higher means that the text resembles the good ones more."""
    ship_package(docs.sparkSession)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors, weights = Compressors(model.good, model.bad), np.array(model.weights)
        for batch in batches:
            features = np.array([compressors.features(t.as_py() or b"") for t in batch.column(1)]).reshape(-1, 2)
            scores = 1 / (1 + np.exp(-np.clip(curve(features) @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.encode(text_col, "UTF-8").alias("text")).mapInArrow(
        scored, f"id {id_type}, score double").withColumnRenamed("id", id_col)
