"""Vendors linked in a long chain of renames form one group within few rounds."""

from __future__ import annotations

import random

from vendorlens.functions import ordering
from vendorlens.operators import identity


def chain(spark, numbers):
    """Each vendor number shares one name with the next."""
    rows = [(n, f"name {i}") for i, n in enumerate(numbers)] + [
        (n, f"name {i}") for i, n in enumerate(numbers[1:])]
    edges = spark.createDataFrame(rows, "num bigint, name string")
    return edges.select("num").distinct(), edges


def test_long_chains_need_few_rounds(spark, monkeypatch):
    shuffled = list(range(1, 42))
    random.Random(3).shuffle(shuffled)
    for numbers in (list(range(1, 42)), shuffled):
        calls = []
        monkeypatch.setattr(identity, "checkpointed",
                            lambda df: calls.append(1) or ordering.checkpointed(df))
        nodes, edges = chain(spark, numbers)
        alone = spark.createDataFrame([(99,)], "num bigint")
        found = identity.connected_vendor_groups(nodes.union(alone), edges).collect()
        # One checkpoint holds the edges, one the first labels, and one each round's.
        assert len(calls) - 2 < 10
        assert {(r.VendorNumber, r.group_id, r.group_size, r.name_count) for r in found} == {
            *((n, 1, 41, 41) for n in numbers), (99, 99, 1, 0)}
