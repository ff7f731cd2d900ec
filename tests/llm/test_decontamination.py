from __future__ import annotations

import random

import pyarrow as pa

from tests.llm.conftest import prose
from vendorlens.llm.decontamination import Regions, _normal, aligned, contaminated_regions, without_contamination
from vendorlens.llm.text import slices


def test_items_are_found_with_edits_and_clean_documents_left(spark):
    item = prose(7, 40)
    words = item.split()
    edited = " ".join([*words[:9], "x", *words[10:25], *words[26:]])
    other = " ".join([*words[:12], *prose(8, 28).split()])
    texts = [f"{prose(9, 30)} {item} {prose(10, 30)}", f"{prose(11, 50)}\n{edited.upper()}. end", other, prose(12, 400), None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, ""), (8, "ab")], "item_id long, text string")
    found = {r["doc_id"]: r for r in contaminated_regions(documents, benchmark).collect()}
    assert set(found) == {0, 1}
    first = found[0]
    assert texts[0][first["start"]:first["start"] + first["length"]] == item and first["edits"] == 0
    assert found[1]["edits"] > 0
    assert sorted(r["doc_id"] for r in without_contamination(documents, benchmark).collect()) == [2, 3, 4]


def test_alignment_equals_the_edit_distance_to_all_substrings():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    for item, text in ((b"abcdefgh", b"xxabdefghyy"), (b"abcdefgh", b"abcxdefgh"), (b"aaaa", b"bbbb"), (b"abcd", b"zabxd")):
        best = min(distance(item, text[i:j]) for i in range(len(text) + 1) for j in range(i, len(text) + 1))
        found = aligned(item, text, 3)
        assert (found is None) == (best > 3)
        if found:
            assert found[2] == best == distance(item, text[found[0]:found[1]])


def test_counted_bands_miss_no_occurrence_within_the_edits():
    rng = random.Random(6)
    items = [prose(i, 12 + 6 * i) for i in range(8)]
    texts = [prose(99, 40)]
    for turn in range(80):
        own = list(rng.choice(items))
        for _ in range(turn % 12):
            at = rng.randrange(len(own))
            own[at:at + 1] = rng.choice(["", "x", own[at] + "y"])
        texts.append(f"{prose(turn, rng.randrange(30))} {''.join(own)} {prose(turn + 1, 9)}")
    regions = Regions(enumerate(items))
    data, _, bounds = _normal(next(slices(pa.array(texts))))
    counted = {(row, region) for row, region, _ in regions.candidates(data, bounds).tolist()}
    occurring = {(row, i) for row in range(len(texts)) for i, r in enumerate(regions.regions)
                 if aligned(r.text, data[bounds[row]:bounds[row + 1]].tobytes(), r.edits)}
    assert len(occurring) > 40 and occurring <= counted
    assert not any(row == 0 for row, _ in counted)


def test_odd_documents(spark, odd, empty):
    benchmark = spark.createDataFrame([(1, prose(4, 50))], "item_id long, text string")
    assert [r["doc_id"] for r in contaminated_regions(odd, benchmark).collect()] == [3]
    clean = without_contamination(odd, benchmark)
    assert clean.columns == odd.columns and clean.count() == odd.count() - 1
    assert contaminated_regions(empty, benchmark).count() == 0
    assert without_contamination(odd, benchmark.limit(0)).count() == odd.count()
