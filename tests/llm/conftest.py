"""Small made-up documents with odd rows, shared by the corpus tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, digest string, kept boolean"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(300)]
    found: dict[int, str | None] = {i: " ".join(rng.choices(vocabulary, k=rng.randint(1, 160))) for i in range(1, 90)}
    found[90], found[91], found[92], found[93] = None, "", "one", "\t \n"
    found[94] = found[1] + "  " + found[2]
    found[95] = found[1].replace(" ", "\n")
    found[96] = found[95]
    found[97] = " ".join(rng.choices(vocabulary, k=9000))
    found[98] = found[97] + " more"
    found[99] = " ".join(found[5].split() * 3)
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Extra columns carry names that the operators use inside."""
    rows = [(i, t, "en" if i % 2 else None, "big" if i % 3 else (None if i % 2 else f"s{i % 5}"), "x", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
