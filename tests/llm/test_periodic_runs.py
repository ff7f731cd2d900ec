from __future__ import annotations

import random

import numpy as np

from vendorlens.llm.periodic_runs import periodic_runs, runs_of


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run, by comparing all words at all distances."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(24, 3 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random, size: int) -> list[int]:
    """Words with repeated passages, some within others and some with a changed word."""
    words: list[int] = []
    while len(words) < size:
        unit = [rng.randrange(rng.choice([2, 3, 50])) for _ in range(rng.randint(1, rng.choice([4, 20, 60, size // 3])))]
        if rng.random() < 0.3:
            unit = unit * rng.randint(2, 9) + [rng.randrange(50)]
        own = (unit * rng.randint(1, 7))[:rng.randint(1, size)]
        if rng.random() < 0.3:
            own[rng.randrange(len(own))] = 99
        words += own
    return words[:size]


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    seen = 0
    for _ in range(400):
        words = repetitive(rng, rng.choice([24, 48, 100, 300, 700]))
        wanted = plain_runs(words)
        assert [tuple(r) for r in runs_of(np.array(words), len(words)).tolist()] == wanted
        seen += sum(p > 15 for _, _, p in wanted)
    assert seen > 100


def test_documents(spark, odd, empty):
    rng = random.Random(6)
    texts = [" ".join(f"w{i}" for i in repetitive(rng, 200)) for _ in range(40)]
    # The next text must not lengthen a run, and case tells words apart.
    texts += ["a b c " * 10, "a b c " * 10, "A a " * 12 + "a a", "é x\t\n" * 24, None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: r for r in periodic_runs(documents).collect()}
    for i, text in enumerate(texts):
        words = (text or "").replace("\t\n", " ").split(" ")
        words = [w for w in words if w]
        runs = plain_runs(words)
        assert found[i]["n_words"] == len(words) and [tuple(r) for r in found[i]["runs"]] == runs
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert [tuple(r) for r in found[42]["runs"]] == [(0, 24, 2)]
    assert periodic_runs(odd).count() == odd.count() and periodic_runs(empty).count() == 0
