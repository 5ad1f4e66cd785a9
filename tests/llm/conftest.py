"""Small documents with the oddities that operators must bear. All texts are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, part string"


def words(seed: int, count: int) -> str:
    dice = random.Random(seed)
    return " ".join("".join(dice.choices("abdeinorst", k=dice.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    plain = {i: words(i, 30 + 7 * i) for i in range(40)}
    odd = {100: None, 101: "", 102: " \n\t ", 103: "one", 104: "Zwei  Wörter\n\n é ", 105: plain[3],
           106: plain[3].upper(), 107: plain[39] + " end", 108: words(7, 20_000), 109: "###\n" * 50,
           110: words(8, 9) + "\n" + words(8, 9) + "\n" + words(9, 20), 111: "x <|endoftext|> it's\u00a0 \n \n b"}
    return plain | odd


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The columns ``copies`` and ``part`` are there to clash with names that operators use."""
    rows = [(i, text, ("en", "de", None)[i % 3], (None, "b", "a", "c")[i % 4], None, 9, "p")
            for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
