"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The codebooks come from rounds of assigning every part of every vector to its
nearest entry and moving each entry to the mean of its parts.  All of it is
integer arithmetic, so results don't depend on how rows are spread over tasks.

Distances to a few fixed vectors, the pivots, are computed once per part and
stored with the vectors.  In each round only the entries' distances to the
pivots are new: a part is at least as far from an entry as their distances to
a pivot differ.  Entries are tried in order of this bound, and those whose
bound exceeds the best distance found so far are never compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.common import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
PIVOTS = 4
# Components are multiplied by this and rounded down.
SCALE = 4096

# Stored distances have 24 significant bits, so bounds are lowered by more than that loses.
_LOSS = 1e-6


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, vector): scaled components, rounded down, padded with zeros to equal parts.

    Rows whose vector is null, or has a null or non-finite component, are
    left out.  Squared distances have to fit 64 bits, so components are held
    to 2^30 divided by the root of their number.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = embeddings.where(x.isNotNull() & finite)
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    size = max(1, -(-longest // PARTS)) * PARTS
    most = float(int(2 ** 30 / size ** 0.5))
    scaled = F.transform(x, lambda v: F.floor(
        F.greatest(F.least(v.cast("double") * SCALE, F.lit(most)), F.lit(-most))).cast("int"))
    return kept.select("vec_id", "label", F.concat(
        scaled, F.array_repeat(F.lit(0), F.lit(size) - F.size(x))).alias("vector"))


def _parts(vectors: pa.Array) -> np.ndarray:
    """Integers by vector, part and place."""
    return vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), PARTS, -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every part in ``a`` (rows, parts, places) to the same part of every row in ``b``."""
    return np.stack([np.sqrt(((a - other) ** 2).sum(2).astype(float)) for other in b], 2)


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The vectors with the distances of their parts to the same parts of the pivots."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _distances(_parts(batch.column("vector")), pivots).astype(np.float32)
            ends = np.arange(len(batch) + 1, dtype=np.int32) * (PARTS * len(pivots))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(near.ravel()))],
                names=[*batch.schema.names, "to_pivots"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{schema}, to_pivots array<float>")


def nearest_entries(rows: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry to each row, and its squared distance; the lower number of equally near ones.

    Rows, entries and pivots are one part of the vectors.  ``to_pivots``
    holds the distance of each row to each pivot.
    """
    between = np.sqrt(((entries[:, None] - pivots) ** 2).sum(2).astype(float))
    far = to_pivots[:, None, :].astype(float)
    bounds = (np.abs(far - between) - _LOSS * (far + between)).max(2)
    order = bounds.argsort(1, kind="stable")
    code = np.full(len(rows), len(entries))
    best = np.full(len(rows), np.iinfo(np.int64).max)
    left = np.arange(len(rows))
    for turn in range(len(entries)):
        entry = order[left, turn]
        # Later entries have no lower bound, so a row is done with the first one that is too far.
        near = bounds[left, entry] <= np.sqrt(best[left].astype(float)) * (1 + 1e-9)
        left, entry = left[near], entry[near]
        if not len(left):
            break
        distance = ((rows[left] - entries[entry]) ** 2).sum(1)
        better = (distance < best[left]) | ((distance == best[left]) & (entry < code[left]))
        best[left[better]] = distance[better]
        code[left[better]] = entry[better]
    return code, best


def _assigned(batch: pa.RecordBatch, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, ...]:
    """The batch's parts, with the code and the squared distance of each."""
    parts = _parts(batch.column("vector"))
    near = batch.column("to_pivots").flatten().to_numpy().reshape(len(parts), PARTS, -1)
    found = [nearest_entries(parts[:, i], near[:, i], entries[:, i], pivots[:, i]) for i in range(PARTS)]
    return parts, np.stack([c for c, _ in found], 1), np.stack([d for _, d in found], 1)


def _next_entries(vectors: DataFrame, entries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each entry as the mean of the parts assigned to it, rounded down; unused ones stay.

    Every task adds up its own parts.  What reaches the driver is one number
    per place of the codebooks and one count per entry.
    """
    count, _, places = entries.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, PARTS, places + 1), np.int64)
        for batch in batches:
            parts, codes, _ = _assigned(batch, entries, pivots)
            for i in range(PARTS):
                order = np.argsort(codes[:, i], kind="stable")
                used, first = np.unique(codes[order, i], return_index=True)
                sums[used, i, :places] += np.add.reduceat(parts[order, i], first)
                sums[used, i, places] += np.diff([*first, len(order)])
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], names=["cell", "total"])

    totals = np.zeros((count, PARTS, places + 1), np.int64)
    summed = vectors.select("vector", "to_pivots").mapInArrow(run, "cell long, total long")
    for cell, total in summed.groupBy("cell").agg(F.sum("total")).collect():
        totals.flat[cell] = total
    members = totals[:, :, places:]
    return np.where(members > 0, totals[:, :, :places] // np.maximum(members, 1), entries)


def fit_codebooks(vectors: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """The stored vectors with their distances to the pivots, the codebooks, and the pivots.

    Codebooks are numbered by entry, part and place.  They start as the
    parts of the ``ENTRIES`` vectors of least vec_id, of which the first
    ``PIVOTS`` are the pivots.  With fewer vectors there are fewer entries.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").collect()
    if not first:
        return vectors.withColumn("to_pivots", F.array().cast("array<float>")), np.zeros((0, PARTS, 1), np.int64), \
            np.zeros((0, PARTS, 1), np.int64)
    entries = np.array([r["vector"] for r in first], np.int64).reshape(len(first), PARTS, -1)
    pivots = entries[:PIVOTS]
    vectors = stored(with_pivot_distances(vectors, pivots), "vectors")
    for _ in range(ROUNDS):
        entries = _next_entries(vectors, entries, pivots)
    return vectors, entries, pivots


def codebooks_digest(entries: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, entries.transpose(1, 0, 2).ravel().tolist())).encode()).hexdigest()


def vector_codes(embeddings: DataFrame) -> DataFrame:
    """The code of every vector, and how far it lies from what the code stands for.

    Columns: vec_id, label, code (one byte per part, the number of its
    nearest entry), error (squared distances summed over parts) and
    codebooks_sha256, which tells codes of different codebooks apart.
    Vectors that are null or hold a null or non-finite component have no
    row.  Shorter vectors count as filled up with zeros.  Repeated rows count
    each, and have a row each.
    """
    vectors, entries, pivots = fit_codebooks(integer_vectors(embeddings))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes, distances = _assigned(batch, entries, pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()), pa.array(distances.sum(1))],
                names=["vec_id", "label", "code", "error"])

    types = dict(vectors.dtypes)
    coded = vectors.mapInArrow(run, f"vec_id {types['vec_id']}, label {types['label']}, code binary, error long")
    return coded.withColumn("codebooks_sha256", F.lit(codebooks_digest(entries)))


def with_label_errors(codes: DataFrame) -> DataFrame:
    """The codes with ``label_error``: the errors of all vectors with the same label, nulls together.

    Errors are added up per label before the join, so a label that many
    vectors share is one row on that side.  The codes are stored first, as
    both sides need them.
    """
    codes = stored(codes, "codes")
    sums = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
