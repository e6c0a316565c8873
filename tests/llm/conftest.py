"""Small document tables with odd rows: all texts here are made up for the tests."""

import random

import pytest

COLUMNS = "doc_id long, text string, id long, row string, node string, label string, start string, slot string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ne", "ru", "sta", "é"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def odd_texts() -> list[tuple]:
    """(doc_id, text): nulls, empties, signs only, repeats of rows and texts, a long text."""
    base = prose(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    texts = [base, near, base, prose(2, 80), None, "", " \n\t", "?!", "one", "three little words", "one", prose(3, 30_000),
             prose(4, 40) + "\n" + base[100:400], "ñ" * 200, "Der Der Der Der Der Der Der", "a  b   c \n\n d   e"]
    rows = list(enumerate(texts))
    return rows + [rows[0], rows[3], (None, "without an id"), (None, None), (5000, base)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, 7, "r", "n", "l", "s", "x") for i, t in odd_texts()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
