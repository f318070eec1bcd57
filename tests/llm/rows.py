"""Small document tables for the tests, odd rows included.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, source string, lang string, score string, length string, `_gone` string, kept string"


def documents(spark, texts, ids=None):
    """Documents with the given texts and some columns whose names the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        [(i, text, f"s{k % 3}" if k % 7 else None, "en", "x", "x", "x", "x") for k, (i, text) in enumerate(zip(ids, texts))], SCHEMA)


def sentences(seed: int, count: int, words: int = 40) -> list[str]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    return [" ".join(rng.choices(vocabulary, k=words)) for _ in range(count)]


ODD = [None, "", " ", "\n\n", "Ärger über Öl 東京 🙂 é", "one", "a" * 5_000, "word " * 3_000, "a\x0b\x0cb\tc", "x\r\ny", "x y"]
