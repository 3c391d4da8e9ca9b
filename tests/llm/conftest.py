"""Small documents that are odd in every way the operators must bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, size string, shard string"


def prose(seed: int, words: int) -> str:
    """Invented text."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(("ba", "ko", "ri", "tu", "ne", "sa")) for _ in range(r.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Exact and near copies, a shared passage, nulls, empty and long texts, repeated rows."""
    base, passage = prose(1, 120), prose(2, 60)
    texts = {0: base, 1: base, 2: base + " changed end", 3: prose(3, 90), 4: None, 5: "", 6: " \n\t", 7: "two words",
             8: f"{prose(4, 50)} {passage}", 9: f"{passage} {prose(5, 70)}", 10: prose(6, 9000), 11: "Two  words",
             12: "é" * 40 + " " + passage.upper(), 13: "word " * 200}
    out = [(i, t, "en" if i % 3 else None, None if i == 3 else f"src{i % 2}", len(t or ""), "x", "y", "z") for i, t in texts.items()]
    return [*out, out[3], (None, prose(7, 80), None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
