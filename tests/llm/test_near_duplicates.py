from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from vendorlens.llm import near_duplicates as near_duplicates_module
from vendorlens.llm.components import connected_components
from vendorlens.llm.near_duplicates import consistent_samples, near_duplicates, without_near_duplicates


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_classes_equal_those_of_all_pairs(spark):
    rows = []
    for group in range(12):
        words = prose(100 + group, 150).split()
        for copy in range(group + 1):
            own = list(words)
            for edit in range(copy % 4):
                own[(copy * 31 + edit * 40) % 150] = f"edit{copy}x{edit}"
            rows.append((len(rows), " ".join(own)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(documents).collect()}
    parent = list(range(len(rows)))
    for a, text in rows:
        for b, other in rows[:a]:
            one, two = shingles(text), shingles(other)
            # Rarity moves the similarity a little; the made-up pairs keep clear of the threshold.
            if len(one & two) / len(one | two) >= 0.8:
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]
    assert found == {i: min(j for j, p in enumerate(parent) if p == parent[i]) for i, _ in rows}


def test_copies_among_many_pages_of_one_template(spark):
    # Made-up pages: two of a pair are copies, and all others share only the template with them.
    template = prose(1, 400)
    rows = [(i, f"{template} {prose(1000 + i // 2, 20)} {prose(2000 + i, 30)}") for i in range(240)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(documents).collect()}
    assert found == {i: i - i % 2 for i, _ in rows}


def test_samples_agree_with_the_weighted_jaccard_similarity():
    rng = np.random.default_rng(5)
    same = 0
    for _ in range(60):
        elements = rng.integers(0, 1 << 44, 100, dtype=np.uint64)
        a, b = rng.integers(1, 5, 100), rng.integers(1, 5, 100)
        same += np.mean(consistent_samples(elements, np.log(a).astype("f4"))
                        == consistent_samples(elements, np.log(b).astype("f4"))) - np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs(same / 60) < 0.03


def test_odd_documents(odd, empty):
    rows = near_duplicates(odd).collect()
    assert len(rows) == odd.count()
    by_id = {r["doc_id"]: r["class_id"] for r in rows if r["doc_id"] in (1, 2, 4, 5, 6, 7)}
    assert by_id == {1: 1, 2: 1, 4: 4, 5: 5, 6: 6, 7: 6}
    kept = without_near_duplicates(odd.withColumn("row_key", F.lit(1)).withColumn("__row_key", F.lit(2))).drop("row_key", "__row_key")
    assert kept.columns == odd.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(1) == 1 and 2 not in ids and 7 not in ids and {4, 5, 6, 8} <= set(ids)
    assert near_duplicates(empty).count() == 0 and without_near_duplicates(empty).count() == 0


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 50), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50}


def test_equal_rows_share_one_text(spark):
    texts = [prose(1, 80), f"{prose(1, 80)} end"]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] * 50, "doc_id long, text string")
    keyed = near_duplicates_module._with_keys(documents)
    nodes = keyed.selectExpr("row_key AS node", "true AS copied").distinct()
    assert near_duplicates_module._texts_of(keyed, nodes).count() == 2
    assert {r["class_id"] for r in near_duplicates(documents).collect()} == {0}
    assert without_near_duplicates(documents).count() == 1
