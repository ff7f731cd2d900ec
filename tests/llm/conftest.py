"""Odd documents that every corpus operator has to take. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "score double, label string, node long, similarity double")


def prose(seed: int, n: int) -> str:
    """``n`` made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ra", "to", "mel", "in", "su", "ko", "an", "é"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(n))


def odd_rows() -> list[tuple]:
    texts = [
        (1, prose(1, 60)), (1, prose(1, 60)), (2, prose(1, 60)), (3, None), (4, ""), (5, " \n\t "), (None, prose(2, 40)),
        (None, None), (6, "word"), (7, "word"), (8, prose(3, 30_000)), (9, "日本語のテキスト。 " * 12), (10, "a" * 200_000),
        (11, "\x00 <|endoftext|> ok"), (3, prose(4, 50))]
    return [(i, t, None if i == 2 else "en", None if i in (1, None) else "web", None, 0.5, "x", 1, None)
            for i, t in texts]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    from vendorlens.llm.jobs import word_tokenizer

    return word_tokenizer()
