"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, n_words string, row int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ta", "ro", "mi", "ne", "su"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Null, empty and blank texts, copies, a long text, one long word, several scripts."""
    long = prose(1, 20_000)
    return {1: None, 2: "", 3: " \t\n", 4: prose(4, 120), 5: prose(4, 120), 6: prose(4, 119) + " changed", 7: long,
            8: "x" * 50_000, 9: "é ß 中文 😀 \x00 \x1c İ", 10: "one", 11: "a a a a a a\na a a a a a\n\n", 12: long + " end"}


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts with extra columns whose names results use too, and one row twice."""
    rows = [(i, text, "own", i) for i, text in odd_texts.items()]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
