import random

import numpy as np
import pytest

from meterflow.llm import toxicity as tx
from tests.llm.rows import SCHEMA, frame, odd_documents, prose

SLURS = ["dolt", "oaf", "knave"]  # made up to stand for insults; they occur with any ending


def made_up_documents(n: int, seed: int = 0) -> tuple[list[tuple], set[int]]:
    """Documents of which every eighth holds insults."""
    rng = random.Random(seed)
    toxic = {i for i in range(n) if i % 8 == 0}
    insults = lambda: " ".join(rng.choice(SLURS) + rng.choice(["", "s", "ish", "like"]) for _ in range(3))
    return [(i, prose(seed + i, 80) + (f" {insults()}. " if i in toxic else " ") + prose(i, 5)) for i in range(n)], toxic


def test_planted_insults_are_found_in_texts_that_taught_nothing(spark):
    rows, toxic = made_up_documents(1600)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    confirmed = spark.createDataFrame([(i,) for i in toxic if i < 800], "doc_id long")
    model = tx.fit(docs, confirmed, prior=1 / 8)
    found = {r.doc_id for r in tx.score(docs, model).collect() if r.score >= 0.7 and r.doc_id >= 800}
    held = {i for i in toxic if i >= 800}
    assert len(found & held) >= 0.95 * len(held) and len(found - held) <= 0.01 * 800


def test_risk_keeps_unlabelled_toxic_texts_from_counting_as_clean():
    """With half of the toxic texts unlabelled, the mean score of all texts stays near the prior's share."""
    rng = np.random.default_rng(3)
    toxic = rng.random(6000) < 0.2
    holds = np.where(toxic[:, None], rng.random((6000, 4)) < 0.7, rng.random((6000, 4)) < 0.1)
    confirmed = np.flatnonzero(toxic)[::2]
    x = np.vstack([holds[confirmed], holds])
    rows, cols = x.nonzero()
    w, b = tx.fit_weights(rows, cols, np.arange(len(x)) < len(confirmed), 4, prior=0.2)
    scores = 1 / (1 + np.exp(-(holds @ w + b)))
    assert (w > 1).all() and b < 0
    assert abs(scores.mean() - 0.2) < 0.03 and scores[toxic].mean() > 0.75


def test_features_of_long_texts_do_not_depend_on_blocks(monkeypatch):
    text = " ".join(prose(i, 50) for i in range(40)) + " " + "x" * 5000
    whole = tx.Features().of_text(text)
    monkeypatch.setattr(tx, "BLOCK_CHARS", 100)
    assert tx.Features().of_text(text) == whole and tx.Features().of_text(None) == []


@pytest.mark.parametrize("known", [[], [(None,)], [(5,), (12,)]])
def test_every_odd_row_gets_a_score(spark, known):
    df = frame(spark, odd_documents())
    model = tx.fit(df, spark.createDataFrame(known, "doc_id long"), prior=0.1)
    scores = tx.score(df, model).collect()
    assert len(scores) == df.count() and all(0 <= r.score <= 1 for r in scores)


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert tx.score(df, tx.fit(df, df.select("doc_id"), 0.1)).count() == 0
