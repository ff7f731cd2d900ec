from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from vendorlens.llm.vector_codes import (ENTRIES, PARTS, ROUNDS, codebooks_digest, nearest_entries, vector_codes,
                                         with_label_errors)

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error double"


def plain_codes(rows):
    """The same codes by comparing every part with every entry, in plain Python."""
    kept = sorted((i, [math.floor(4096 * np.float32(x).item()) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // PARTS
    books = [[v[p * width:(p + 1) * width] for _, v, _ in kept[:ENTRIES]] for p in range(PARTS)]

    def nearest(p, v):
        own = v[p * width:(p + 1) * width]
        return min((sum((a - b) ** 2 for a, b in zip(own, entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(ROUNDS):
        codes = [[nearest(p, v)[1] for p in range(PARTS)] for _, v, _ in kept]
        for p in range(PARTS):
            for k in range(len(books[p])):
                own = [v[p * width:(p + 1) * width] for (_, v, _), c in zip(kept, codes) if c[p] == k]
                if own:
                    books[p][k] = [sum(column) // len(own) for column in zip(*own)]
    out = {}
    for i, v, label in kept:
        found = [nearest(p, v) for p in range(PARTS)]
        out[i] = (bytes(k for _, k in found), sum(d for d, _ in found), label)
    return out, np.array(books).transpose(1, 0, 2)


@pytest.mark.parametrize("count", [5, 300])
def test_codes_equal_plain_python(spark, count):
    rng = random.Random(count)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(24)], rng.choice([1, 1, 1, 2, None]))
            for i in rng.sample(range(9999), count)]
    rows += [(10_000 + i, rows[i % count][1], 1) for i in range(40)]
    rows += [(-1, None, 1), (-2, [0.0] * 23 + [None], 1), (-3, [float("nan")] * 24, 2), (-4, [float("-inf")] * 24, 2)]
    embeddings = spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA).repartition(3)
    wanted, books = plain_codes(rows)
    sums = Counter()
    for _, error, label in wanted.values():
        sums[label] += error
    found = with_label_errors(vector_codes(embeddings)).collect()
    assert {r["vec_id"]: (bytes(r["code"]), r["error"], r["label"]) for r in found} == wanted
    assert len(found) == len(wanted) and all(r["label_error"] == sums[r["label"]] for r in found)
    assert {r["codebooks_sha256"] for r in found} == {codebooks_digest(books)}


def test_nearest_entry_with_ties_and_large_numbers():
    rng = np.random.default_rng(1)
    for scale in (2, 50, 1 << 26):
        rows, entries = rng.integers(-scale, scale, (500, 8)), rng.integers(-scale, scale, (16, 8))
        entries[9] = entries[3]
        rows[:100] = entries[rng.integers(0, 16, 100)]
        pivots = entries[:4]
        to_pivots = np.sqrt(((rows[:, None] - pivots) ** 2).sum(2)).astype(np.float32)
        code, best = nearest_entries(rows, to_pivots, entries, pivots)
        distances = ((rows[:, None] - entries) ** 2).sum(2)
        assert (code == distances.argmin(1)).all() and (best == distances.min(1)).all()


def test_odd_tables(spark):
    rows = [(1, [1.0] * 16, None), (1, [1.0] * 16, None), (None, [1e30, 2.0], 4), (2, [], 4), (3, None, 4)]
    found = with_label_errors(vector_codes(spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA))).collect()
    assert sorted((str(r["vec_id"]), r["error"]) for r in found) == [("1", 0), ("1", 0), ("2", 0), ("None", 0)]
    nothing = spark.createDataFrame([], SCHEMA)
    assert with_label_errors(vector_codes(nothing)).count() == 0
