"""Small made-up documents, odd ones among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, start string, version int, rank double"


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def odd_documents() -> list[tuple]:
    """Null, empty, blank, tiny, long, repeated and accented texts; other columns have names that operators use inside."""
    long = "\n".join(prose(i, 40) for i in range(300))
    texts = [None, "", " \n\t ", "one", "One two", prose(1, 60), prose(1, 60), prose(2, 60).upper(), long, long + " end",
             "a a a a a a a a", "É́ naïve ß\x1c x\x85y <|endoftext|> don't 12,5", "\n\n\n\n", None]
    rows = [(i, t, "x", None if i % 2 else i, None) for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[0], rows[8]]


def frame(spark, rows: list[tuple], schema: str = SCHEMA):
    return spark.createDataFrame(rows, schema)


def documents(spark, texts: list[str | None]):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
