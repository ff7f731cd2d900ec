"""Rule-based quality of documents and of the sources they come from.

Every document is measured with built-in functions only.  Failed rules are
counted per source.  A small source's failure rate says little by itself,
so rates are drawn towards the rate of all sources, by a beta prior fitted
to how much sources differ; then each source gets a verdict that applies to
all its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.common import stored

WINDOW = 8
SPACE = r"[\x20\x09-\x0D]+"


def _windows(hashes: str) -> Column:
    """A hash of each WINDOW consecutive words; an empty array for shorter texts."""
    starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
    each = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(WINDOW)]))
    return F.when(F.size(hashes) >= WINDOW, each).otherwise(F.array().cast("array<bigint>"))


def document_measures(documents: DataFrame) -> DataFrame:
    """doc_id, source and the measures of each document's whole text; null texts have no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = documents.select("doc_id", F.col("source").cast("string").alias("source"),
                             F.array_remove(F.split(text, SPACE), "").alias("words"), lines.alias("lines"),
                             F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"))
    hashed = split.select(
        "doc_id", "source", "n_symbols", F.size("words").alias("n_words"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = hashed.withColumn("windows", _windows("hashes")).drop("hashes")
    # Only texts with a repeated window need the positions that repeats cover.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = windows.withColumn("placed", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))).drop("windows")
    twice = F.filter("placed", lambda p, i: (F.get("placed", i - 1)["w"].eqNullSafe(p["w"]))
                     | (F.get("placed", i + 1)["w"].eqNullSafe(p["w"])))
    found = placed.withColumn("found", F.sort_array(F.transform(twice, lambda p: p["i"]))).drop("placed")
    covered = F.transform("found", lambda p, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("found", i + 1) - p, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    return found.select(
        "doc_id", "source",
        *[F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")],
        F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


def judged_by_source(documents: DataFrame, most_failures: float = 0.5) -> DataFrame:
    """The measures of each document with base_failed, source_rate and kept.

    A document fails with fewer than 20 words or more than 30% of them in
    repeated windows.  Symbols for more than half of its words, or repeated
    lines for more than an eighth of them, count against its source as well.
    ``kept`` is false for failed documents and for all documents of
    sources whose shrunk failure rate exceeds ``most_failures``.  Documents
    without a source count as one source.  Repeated rows count each.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counted = failed | (10 * F.col("n_symbols") > F.col("n_words") * 5) | (8 * F.col("n_dup_lines") > F.col("n_words"))
    measures = stored(document_measures(documents).withColumns({
        "source": F.coalesce("source", F.lit("")), "base_failed": failed, "rule_failed": counted}), "measures")
    sources = measures.groupBy("source").agg(
        F.count("*").alias("n"), F.sum(F.col("rule_failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("n")
    stats = sources.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n"))).first()
    mean, spread, noise = (float(v or 0) for v in stats)
    mean = min(max(mean, 1e-6), 1 - 1e-6)
    # Sources differ by chance too; the prior's strength follows from what is left.
    real = max(spread - mean * (1 - mean) * noise, 1e-6)
    strength = max(mean * (1 - mean) / real - 1, 1.0)
    verdicts = sources.select("source", ((F.col("failures") + mean * strength) / (F.col("n") + strength))
                              .alias("source_rate"))
    return measures.join(verdicts, "source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("source_rate") <= most_failures)).alias("kept"), "source", "source_rate")
