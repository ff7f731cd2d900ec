"""Near-duplicate documents by weighted MinHash.

A document is a weighted set of shingles: five consecutive words each,
weighted by how often they occur in it and, mildly, by how rare they are in
the corpus.  Improved consistent weighted sampling (Ioffe, 2010) draws
samples from it that two documents share with the probability of their
weighted Jaccard similarity.  Documents that agree on a band of samples are
compared in full.

Large groups of copies stay cheap.  Equal texts count once.  In each bucket
every document is first compared with one hub, the document that lies in
the fullest buckets; only documents that are then still in different groups
are compared further.  What large buckets still hold apart after that is
joined on its rarest shingles, which finds every similar pair without
making all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.llm.common import stored, summed_vector, vector_rows, VECTOR_SCHEMA
from vendorlens.llm.components import connected_components
from vendorlens.llm.text import Texts, mixed, shingles, slices, words

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 10, 4
# Shingles fall into this many buckets for their document frequency.
FREQUENCY_BUCKETS = 1 << 18
# How strongly rarity counts: a shingle's weight is 1 plus this times log10(documents / frequency).
RARITY = 0.1

# Samples' lowest bits differ in a tenth of the places at a similarity of
# 0.8, which is 4 of 40; 13 or more have a chance below one in 20,000.
MOST_APART = 12
# Buckets of up to this many texts are compared pair by pair.
SMALL_BUCKET = 12
# Members of a large group that each text outside it is compared with in one turn.
PARTS = 8
# Up to this many keys (8 bytes each) are sent to all executors.
BROADCAST_KEYS = 1_000_000
# Bounds on sums of weights give way by this share, for rounding.
ROUNDING = 1e-6

_SAMPLES = BANDS * BAND_ROWS
_RNG = np.random.default_rng(41)
_FACTORS = _RNG.integers(0, 1 << 63, _SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_R = (-np.log(1 - _RNG.random(1 << 16)) - np.log(1 - _RNG.random(1 << 16))).astype(np.float32)
_INVERSE_R = 1 / _R
_LOG_C = np.log(-np.log(1 - _RNG.random(1 << 16)) - np.log(1 - _RNG.random(1 << 16))).astype(np.float32)
_ROW_BITS = 20


def _weighted_shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(element, count) of each text's distinct shingles, with bounds per text."""
    found = words(texts)
    values, bounds = shingles(found.hashes(), found.bounds, SHINGLE_WORDS)
    rows = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    keys = np.sort((values >> np.uint64(_ROW_BITS)) | rows << np.uint64(64 - _ROW_BITS))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    counts = np.diff(np.append(first, len(keys)))
    elements = keys[first]
    starts = np.searchsorted(elements, np.arange(len(texts) + 1, dtype=np.uint64)
                             << np.uint64(64 - _ROW_BITS))
    return elements & np.uint64((1 << (64 - _ROW_BITS)) - 1), counts, starts


def _bucket(elements: np.ndarray) -> np.ndarray:
    return (elements & np.uint64(FREQUENCY_BUCKETS - 1)).astype(np.int64)


def _document_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(FREQUENCY_BUCKETS + 1)
    for batch in batches:
        counts[-1] += len(batch.column(0))
        for texts in slices(batch.column(0)):
            counts[:-1] += np.bincount(_bucket(_weighted_shingles(texts)[0]),
                                       minlength=FREQUENCY_BUCKETS)
    yield vector_rows(counts, FREQUENCY_BUCKETS // 16, int(counts[:99].sum()) % 32)


def _frequencies(texts: DataFrame) -> np.ndarray:
    """The document frequency of each shingle bucket, and the number of documents."""
    return summed_vector(texts.select("text").mapInArrow(_document_frequencies, VECTOR_SCHEMA),
                         FREQUENCY_BUCKETS + 1, FREQUENCY_BUCKETS // 16)


def rarity_weights(texts: DataFrame) -> np.ndarray:
    """The weight of each shingle bucket, from its document frequency over all texts."""
    counts = _frequencies(texts)
    ratio = (counts[-1] + 1) / (np.minimum(counts[:-1], counts[-1]) + 1)
    return (1 + RARITY * np.log10(ratio)).astype(np.float32)


def consistent_samples(elements: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """One sample per hash function; equal with the probability of the weighted Jaccard similarity."""
    best = np.full(_SAMPLES, np.inf, np.float32)
    out = np.zeros(_SAMPLES, np.uint64)
    columns = np.arange(_SAMPLES)
    for at in range(0, len(elements), 1024):
        own = elements[at:at + 1024]
        h = own[:, None] * _FACTORS
        which = (h >> np.uint64(48)).view(np.int64)
        r = _R[which]
        beta = ((h >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.float32) * np.float32(2 ** -16)
        t = np.floor(log_weights[at:at + 1024, None] * _INVERSE_R[which] + beta)
        score = _LOG_C[((h >> np.uint64(32)) & np.uint64(0xFFFF)).view(np.int64)] - r * (t - beta + 1)
        least = score.argmin(0)
        value = score[least, columns]
        better = value < best
        best[better] = value[better]
        code = own[least] + t[least, columns].astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        out[better] = code[better]
    return mixed(out)


def _signatures(rarity: np.ndarray):
    band = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64), BAND_ROWS)
    spread = np.tile(_FACTORS[:BAND_ROWS], BANDS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys: list[np.ndarray | None] = []
            bits: list[int] = []
            for texts in slices(batch.column("text")):
                elements, counts, starts = _weighted_shingles(texts)
                logs = np.log(counts * rarity[_bucket(elements)]).astype(np.float32)
                for a, b in zip(starts[:-1], starts[1:]):
                    if a == b:
                        keys.append(None)
                        bits.append(0)
                        continue
                    codes = consistent_samples(elements[a:b], logs[a:b])
                    joined = mixed(codes + band) * spread
                    keys.append(mixed(joined.reshape(BANDS, BAND_ROWS).sum(1)).view(np.int64))
                    bits.append(int(((codes & np.uint64(1)) << np.arange(_SAMPLES, dtype=np.uint64)).sum()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "row_key", "text_key")),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.int64())],
                names=["doc_id", "row_key", "text_key", "bands", "bits"])
    return run


def _similarities(rarity: np.ndarray):
    def sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for texts in slices(column):
            elements, counts, starts = _weighted_shingles(texts)
            weights = counts * rarity[_bucket(elements)]
            for a, b in zip(starts[:-1], starts[1:]):
                yield elements[a:b], weights[a:b]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for (ea, wa), (eb, wb) in zip(sets(batch.column("text_a")), sets(batch.column("text_b"))):
                _, ia, ib = np.intersect1d(ea, eb, assume_unique=True, return_indices=True)
                shared = np.minimum(wa[ia], wb[ib]).sum()
                found.append(float(shared / max(wa.sum() + wb.sum() - shared, 1e-9)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(found, pa.float64())],
                names=["a", "b", "similarity"])
    return run


def _with_keys(documents: DataFrame) -> DataFrame:
    """The text with a key per row content and one per text."""
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"),
        F.concat(F.hex(F.xxhash64("text")), F.hex(F.xxhash64(F.lit(1), "text"))).alias("text_key"))


def near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, row_key, class_id, kept) for every row of ``documents``.

    Documents whose texts are equal, or linked by a chain of pairs with
    weighted Jaccard similarity of ``threshold`` or more, share a class; its
    id is their least doc_id.  ``kept`` marks the row to keep of each class:
    the one with the least doc_id, and one of several equal rows only by
    ``row_key``, which equal rows share.  A text with fewer than five words
    is one shingle.  Texts without words, null ones included, are compared
    with nothing: each is a class of its own.
    """
    keyed = _with_keys(documents)
    rarity = rarity_weights(keyed)
    rows = stored(keyed.select("doc_id", "row_key", "text_key", "text").mapInArrow(
        _signatures(rarity), "doc_id long, row_key long, text_key string, bands array<long>, bits long"),
        "signatures")
    texts = stored(rows.where("bands IS NOT NULL").groupBy("text_key").agg(
        F.min(F.struct("row_key", "bits", "bands")).alias("r"), (F.count("*") > 1).alias("copied")).select(
        "text_key", F.col("r.row_key").alias("node"), "r.bits", "r.bands", "copied"), "texts")
    members = texts.select("node", "bits", "copied", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(shared, "band"), "members")

    compared = stored(_texts_of(keyed, members.select("node", "copied").distinct()), "compared")
    grouped = _grouped(members.drop("copied"), compared, rarity, threshold)

    classes = texts.join(grouped, "node", "left").select(
        "text_key", F.coalesce("component", "node").alias("component"))
    # Per text and class first, so that no group of copies meets in one task.
    firsts = rows.where("bands IS NOT NULL").groupBy("text_key").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    classes = stored(classes.join(firsts, "text_key"), "classes")
    least = classes.groupBy("component").agg(F.min("first").alias("least"))
    verdicts = classes.join(least, "component").select("text_key", "least")
    out = rows.join(verdicts, "text_key", "left")
    return out.select(
        "doc_id", "row_key",
        F.when(F.col("least").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("class_id"),
        (F.col("least").isNull() | (F.col("least.row_key") == F.col("row_key"))).alias("kept"))


def _texts_of(keyed: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, text) of the given rows; few enough keys go to the texts, not the texts to the keys.

    Rows that are equal in id and text share a node, which keeps one text.
    Only texts with copies can have such rows, so only they are looked through.
    """
    nodes = stored(nodes, "nodes")
    if nodes.count() <= BROADCAST_KEYS:
        nodes = F.broadcast(nodes)
    found = keyed.select(F.col("row_key").alias("node"), "text").join(nodes, "node")
    return (found.where("NOT copied").unionByName(found.where("copied").dropDuplicates(["node"]))
            .select("node", "text"))


def _verified(pairs: DataFrame, compared: DataFrame, rarity: np.ndarray, threshold: float) -> DataFrame:
    """Of the pairs (a, b, group_a, group_b), the groups of those whose texts are similar enough."""
    both = (pairs.join(compared.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(compared.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
    return (both.select(F.col("group_a").alias("a"), F.col("group_b").alias("b"), "text_a", "text_b")
            .mapInArrow(_similarities(rarity), "a long, b long, similarity double")
            .where(F.col("similarity") >= threshold).select("a", "b").distinct())


def _rarest_shingles(rarity: np.ndarray, frequencies: np.ndarray, threshold: float):
    """Each text's shingles, rarest first, as long as they and the rest weigh ``threshold`` of the text.

    ``rest`` is the weight of a shingle and all more frequent ones.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                elements, counts, starts = _weighted_shingles(texts)
                row = np.repeat(np.arange(len(texts)), np.diff(starts))
                order = np.lexsort((elements, frequencies[_bucket(elements)], row))
                elements, weights = elements[order], (counts * rarity[_bucket(elements)])[order]
                sums = np.concatenate([[0], np.cumsum(weights)])
                rest = sums[starts[1:]][row] - sums[:-1]
                weight = np.diff(sums[starts])[row]
                first = np.flatnonzero(rest >= threshold * weight * (1 - ROUNDING))
                own = pa.array(texts.first + row[first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").take(own), batch.column("group").take(own),
                     pa.array(elements[first].view(np.int64)), pa.array(rest[first]), pa.array(weight[first])],
                    names=["node", "group", "shingle", "rest", "weight"])
    return run


def _similar_pairs(nodes: DataFrame, compared: DataFrame, rarity: np.ndarray, threshold: float) -> DataFrame:
    """Pairs (a, b, group_a, group_b) of ``nodes`` (node, group) from different groups that can be similar.

    No pair with a similarity of ``threshold`` is missing.  What two such
    texts share weighs at least ``threshold`` of each, so the rarest shingle
    they share is among the rarest of both; and it weighs no more than that
    shingle and all more frequent ones do in either text.
    """
    texts = stored(nodes.join(compared, "node"), "apart")
    rarest = stored(texts.select("node", "group", "text").mapInArrow(
        _rarest_shingles(rarity, _frequencies(texts), threshold),
        "node long, group long, shingle long, rest double, weight double"), "rarest")
    sizes = rarest.groupBy("shingle", "group").agg(F.count("*").alias("n"))
    largest = (sizes.groupBy("shingle").agg(F.max(F.struct("n", "group")).alias("top"), F.count("*").alias("groups"))
               .where("groups > 1").select("shingle", F.col("top.group").alias("largest")))
    rarest = rarest.join(largest, "shingle")
    others = rarest.select("shingle", F.struct("node", "group", "rest", "weight").alias("other"))
    # Of each pair from two groups, one text at least is outside the shingle's largest group.
    both = rarest.where(F.col("group") != F.col("largest")).join(others, "shingle")
    least = threshold / (1 + threshold) * (1 - ROUNDING)
    found = both.where((F.col("group") != F.col("other.group")) & (
        F.least("rest", "other.rest") >= (F.col("weight") + F.col("other.weight")) * least))
    ends = F.array_sort(F.array(F.struct("node", "group"), F.struct("other.node", "other.group")))
    return found.select(ends.alias("ends")).distinct().select(
        F.col("ends")[0]["node"].alias("a"), F.col("ends")[1]["node"].alias("b"),
        F.col("ends")[0]["group"].alias("group_a"), F.col("ends")[1]["group"].alias("group_b"))


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Send fewer rows to Python at once: pairs hold two texts each, often long ones."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "500")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _grouped(members: DataFrame, compared: DataFrame, rarity: np.ndarray, threshold: float) -> DataFrame:
    """(node, component) for the nodes that share a bucket with another.

    First every node is compared with its buckets' hubs.  Buckets that still
    hold several groups are then compared pair by pair if they are small.
    In large ones every node outside the largest group is compared with some
    of its members and with one of the other nodes, with others each time,
    until that links nothing more.  This only gathers large groups cheaply:
    all nodes still apart are then compared with every one that is similar.
    """
    apart = F.bit_count(F.col("bits").bitwiseXOR(F.col("other.bits")))
    pair = [F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")]
    swapped = F.col("node") > F.col("other.node")

    def pairs(candidates: DataFrame) -> DataFrame:
        found = candidates.where((F.col("group") != F.col("other.group")) & (apart <= MOST_APART))
        groups = [F.when(swapped, F.col("other.group")).otherwise(F.col("group")).alias("group_a"),
                  F.when(swapped, F.col("group")).otherwise(F.col("other.group")).alias("group_b")]
        return found.select(*pair, *groups).distinct()

    def merged(links: DataFrame) -> DataFrame:
        with _small_batches(members.sparkSession):
            links = stored(links, "links")
        found = connected_components(links).withColumnRenamed("node", "group")
        return stored(grouped.join(found, "group", "left").select(
            "band", "node", "bits", "size", "fullness", F.coalesce("component", "group").alias("group")), "grouped")

    me = F.struct("node", "bits", "group")
    fullness = members.groupBy("node").agg(F.sum("size").alias("fullness"))
    grouped = members.join(fullness, "node").withColumn("group", F.col("node"))
    hubs = (grouped.groupBy("band")
            .agg(F.max(F.struct("fullness", me.alias("other"))).alias("hub")).select("band", "hub.other"))
    grouped = merged(_verified(pairs(grouped.join(hubs, "band")), compared, rarity, threshold))

    mixed_bands = grouped.groupBy("band").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where(
        "lo != hi").select("band")
    small = grouped.where(F.col("size") <= SMALL_BUCKET).join(mixed_bands, "band")
    others = small.select("band", me.alias("other"))
    grouped = merged(_verified(pairs(small.join(others, "band").where(F.col("node") < F.col("other.node"))),
                               compared, rarity, threshold))

    turn = 0
    while True:
        large = grouped.where(F.col("size") > SMALL_BUCKET)
        sizes = large.groupBy("band", "group").agg(F.count("*").alias("n"))
        largest = (sizes.groupBy("band").agg(F.max(F.struct("n", "group")).alias("top"), F.count("*").alias("groups"))
                   .where("groups > 1").select("band", F.col("top.group").alias("largest")))
        large = large.join(largest, "band")
        outside = F.col("group") != F.col("largest")
        # Each part of the largest group sends one member, and so do the other nodes together:
        # first the one in the fullest buckets, then any.
        order = F.xxhash64("node", F.lit(turn)) if turn else -F.col("fullness")
        part = F.when(outside, -1).otherwise(F.pmod(F.xxhash64("node", F.lit(-turn - 1)), F.lit(PARTS)))
        hubs = large.groupBy("band", part.alias("part")).agg(
            F.min(F.struct(order.alias("order"), me.alias("other"))).alias("hub"))
        hubs = hubs.groupBy("band").agg(F.collect_list("hub.other").alias("others"))
        # A node meets the same hubs in several buckets: each counts once, before any pair is made.
        candidates = (large.where(outside).join(hubs, "band").groupBy("node", "bits", "group")
                      .agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others"))
                      .select("node", "bits", "group", F.explode("others").alias("other")))
        with _small_batches(members.sparkSession):
            links = stored(_verified(pairs(candidates), compared, rarity, threshold), "links")
        if links.isEmpty():
            break
        grouped = merged(links)
        turn += 1
    apart_still = large.select("node", "group").distinct()
    grouped = merged(_verified(_similar_pairs(apart_still, compared, rarity, threshold), compared, rarity, threshold))
    return grouped.select("node", F.col("group").alias("component")).distinct()


def without_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each class, with all columns; see ``near_duplicates``.

    Rows equal in doc_id and text count as copies of each other and leave
    one row, except those without words, which all stay.
    """
    kept = near_duplicates(documents, threshold).where("kept").select("row_key").distinct()
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    # A name that no column of the documents has.
    own = "row_key" + "_" * max((len(c) for c in documents.columns), default=0)
    rows = documents.withColumn(own, key).join(kept.withColumnRenamed("row_key", own), own, "left_semi")
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    single = rows.where(has_words).dropDuplicates([own])
    return single.unionByName(rows.where(~F.coalesce(has_words, F.lit(False)))).drop(own)
