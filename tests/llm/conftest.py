"""Small tables for the corpus jobs. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, token long, row string, key long"


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents with copies, edited copies, shared passages, odd rows, and columns named like the jobs' own."""
    random.seed(3)
    words = ["".join(random.choices("aeioulnrst", k=random.randint(2, 7))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(w + ("." if random.random() < 0.1 else "") for w in random.choices(words, k=n))

    passage, rows = prose(60), []
    for i in range(60):
        text = prose(random.randint(20, 160))
        rows.append((i, text if i % 5 else f"{text[:90]} {passage}\n{text[90:]}"))
    base = rows[7][1].split()
    for i in range(60, 100):
        copy = list(base)
        for _ in range(i % 4):
            copy[random.randrange(len(copy))] = "changed"
        rows.append((i, " ".join(copy)))
    rows += [(100, None), (101, ""), (102, " \n\t"), (103, "Two words"), (104, "two WORDS"), (105, "ß€" * 90)]
    rows += [(106, "ß€" * 90 + "x"), (107, "a" * 3000), (None, rows[3][1]), (None, "no id here"), rows[8], rows[8]]
    rows += [(9, "another text under an id that is taken"), (108, prose(30_000))]
    random.shuffle(rows)
    return spark.createDataFrame([(i, t, None, 1, "x", 2) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def texts(corpus):
    return [(r["doc_id"], r["text"]) for r in corpus.collect()]
