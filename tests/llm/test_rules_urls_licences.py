from __future__ import annotations

import random
import re
import textwrap
from collections import Counter

import pytest

from tests.llm.conftest import prose
from vendorlens.llm.licences import NOTICES, PHRASES, licence_notices
from vendorlens.llm.quality_rules import judged_by_source
from vendorlens.llm.url_filters import judged_urls, spread


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if line.split()]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_python(spark, odd, empty):
    texts = [f"{prose(1, 30)} {prose(1, 12)}\nx\nx\n\n", "a b " * 20, "# | $" * 9, f"{prose(2, 9)}\n" * 3, prose(5, 90)]
    documents = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    for r in judged_by_source(documents).collect():
        assert tuple(r)[1:6] == measures(texts[r["doc_id"]])
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
    assert judged_by_source(odd).count() == odd.count()
    assert judged_by_source(empty).count() == 0


def test_bad_sources_fail_as_a_whole(spark):
    rows = [(i, prose(i, 50) if i % 10 == 0 else "short", "bad") for i in range(300)]
    rows += [(i, prose(i, 50), f"good{i % 3}") for i in range(300, 600)] + [(600, "short", "tiny"), (601, prose(3, 50), "tiny")]
    found = {r["doc_id"]: r for r in judged_by_source(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not found[10]["kept"] and not found[10]["base_failed"]
    assert found[301]["kept"] and not found[600]["kept"]
    # One failure of two says less than 270 of 300.
    assert found[601]["source_rate"] < 0.5 < found[10]["source_rate"] or found[601]["kept"]


def test_urls(spark):
    urls = ["http://a.com/x", "https://WWW.Example.com/en/1", "https://m.example.com/en/1?q=://b", "https://example.com/fr/",
            "http://x.net/es/1", "http://x.net/other", "http://links.org/", "http://lone.org", None, "no scheme", "ftp://?a/b", "http://acom/x"]
    html = {6: '<a href="http://x.net/es/9">x</a>', 7: "<p>", 0: None}
    pages = spark.createDataFrame([(i, u, html.get(i, "")) for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r["page_id"]: tuple(r)[1:5] for r in judged_urls(pages).collect()}
    assert found[0] == ("a.com", "/x", "com/", "allow")
    assert found[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[2] == ("m.example.com", "/en/1", "example.com/en/", "block")
    assert found[3][2:] == ("com/", "allow") and found[4][2:] == ("net/es/", "block")
    # Distrust reaches the blocked host's other pages and the host that links there.
    assert found[5][2:] == (None, "block") and found[6][2:] == (None, "block") and found[7] == ("lone.org", "", None, "allow")
    assert found[8][:2] == found[9][:2] == found[10][:2] == ("", "") and found[11][2] is None
    assert judged_urls(pages.limit(0)).count() == 0


def test_distrust_passes_between_a_site_and_its_subdomains(spark):
    urls = ["http://www.site.org/ads/1", "http://site.org/", "http://blog.site.org/", "http://a.b.site.org/", "http://other.org/"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r["page_id"]: r["verdict"] for r in judged_urls(pages, [("block", "www.site.org", "/ads/")]).collect()}
    assert found == {0: "block", 1: "block", 2: "block", 3: "block", 4: "allow"}


def test_spread_equals_plain_python(spark):
    rng = random.Random(4)
    links = sorted({(f"h{rng.randrange(9)}", f"h{rng.randrange(12)}") for _ in range(30)})
    seeds = {"h0": 0.75, "h5": 0.25, "unlinked": 0.5}
    rank = seeds
    for _ in range(8):
        after = {host: 0.15 * score for host, score in seeds.items()}
        for a, b in links:
            after[b] = after.get(b, 0) + 0.85 * rank.get(a, 0) / sum(a == other for other, _ in links)
        rank = after
    found = dict(spread(spark.createDataFrame(links, "a string, b string"),
                        spark.createDataFrame(list(seeds.items()), "host string, score double")).collect())
    assert found == pytest.approx({host: score for host, score in rank.items() if score})


def test_licences(spark, odd, empty):
    texts = ["Released under the MIT License.", "so gnu\ngeneral public license, gnu general public license", None,
             "permission hereby granted free of charge to any person obtaining a copy of this software and associated files documentation is",
             "Licensed under CC BY-NC 4.0.", "the apache licence"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: tuple(r)[1:7] for r in licence_notices(documents).collect()}
    assert found[0] == (5, 1, 3, 3, "mit", "mit")
    assert found[1][:5] == (9, 2, 1, 5, "gpl")
    assert found[2] == (0, 0, None, None, "", "")
    assert found[3][1:] == (0, None, None, "", "mit")
    assert found[4][4:] == ("cc-by", "cc-by,cc-by-nc") and found[5][1] == 0
    assert licence_notices(odd).count() == odd.count() and licence_notices(empty).count() == 0


def test_notices_wrapped_over_lines(spark):
    wrapped = [f"{prose(1, 30)}\n" + "".join(f"{sign}{line}\n" for line in textwrap.wrap(notice, 40)) + prose(2, 30)
               for notice, _ in NOTICES for sign in ("", " * ", "# ")]
    # The same words far apart are no notice.
    apart = "\n".join(f"{word} {prose(i, 5)}" for i, word in enumerate(NOTICES[3][0].split()))
    documents = spark.createDataFrame(list(enumerate([*wrapped, apart])), "doc_id long, text string")
    found = {r["doc_id"]: (r["labels"].split(","), r["score"]) for r in licence_notices(documents).collect()}
    for i in range(len(wrapped)):
        assert NOTICES[i // 3][1] in found[i][0] and found[i][1] == 1
    assert found[len(wrapped)] == ([""], 0)


def test_licence_phrases_match_a_plain_search(spark):
    rng = random.Random(7)
    vocabulary = ["gnu", "GNU", "general", "public", "license", "apache", "cc", "by", "mit", "x"]
    texts = ["GNU General", "", "gnu", *(rng.choice([" ", "\n", "-"]).join(rng.choices(vocabulary, k=rng.randint(0, 40)))
                                        for _ in range(300))]

    def wanted(text):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(i, label) for phrase, label in PHRASES for i in range(len(own))
                  if own[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        return (len(own), len(places), min(starts, default=None), max(starts, default=None),
                ",".join(sorted({label for _, label in places})))

    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: tuple(r)[1:6] for r in licence_notices(documents).collect()}
    assert found == {i: wanted(text) for i, text in enumerate(texts)}
    # Alone and before a long text, two words are no phrase.
    for alone in (["GNU General"], ["gnu general", prose(1, 20_000)]):
        rows = licence_notices(spark.createDataFrame(list(enumerate(alone)), "doc_id long, text string").coalesce(1))
        assert [r["n_base"] for r in rows.collect()] == [0] * len(alone)


def test_words_of_a_notice_scattered_over_one_line_are_no_notice(spark):
    scattered = " ".join(f"{word} {prose(i, 5)}" for i, word in enumerate(NOTICES[-1][0].split()))
    row = licence_notices(spark.createDataFrame([(1, scattered)], "doc_id long, text string")).first()
    assert (row["labels"], row["score"]) == ("", 0)
