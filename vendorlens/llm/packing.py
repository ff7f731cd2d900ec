"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut into pieces that fit a sequence, and the pieces packed by
best fit, largest first, in many tasks at once.  Nearly full sequences are
done.  The others, each one item now, go on to the next round, where fewer
tasks pack what several left over, until a round no longer helps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.common import stored
from vendorlens.llm.tokens import encoder

SEQUENCE = 4096
END_ID = 1
# A sequence this full is done.
NEARLY_FULL = SEQUENCE - 4
# Items that one task packs.
ITEMS_PER_TASK = 100_000

_PIECE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids_crc32", pa.int64())])
_BINS = ("length int, pieces array<struct<doc_id: long, piece: int, start: long, length: long, "
         "ids_crc32: long>>")


def token_pieces(documents: DataFrame, tokenizer: str) -> DataFrame:
    """One row per piece: the document's ids and an end id, cut after every ``SEQUENCE`` ids."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   encoder(tokenizer).encode(batch.column("text"))):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4").tobytes()
                for piece, at in enumerate(range(0, len(ids), 4 * SEQUENCE)):
                    own = ids[at:at + 4 * SEQUENCE]
                    rows.append((len(own) // 4, [(doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own))]))
            lengths, pieces = zip(*rows) if rows else ([], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(lengths, pa.int32()), pa.array(pieces, pa.list_(_PIECE))],
                names=["length", "pieces"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _BINS)


def best_fit(lengths: np.ndarray, capacity: int = SEQUENCE) -> np.ndarray:
    """The bin of each item: largest first, each into the fullest bin that has room."""
    bins = np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by room left
    rooms = 0  # bit r is set if a bin has room r
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_id = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, bin_id, used = capacity, used, used + 1
        bins[i] = bin_id
        if room > length:
            open_bins[room - length].append(bin_id)
            rooms |= 1 << (room - length)
    return bins


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(list(batches)) if (batches := [*batches]) else None
    if table is None or not len(table):
        return
    lengths = table.column("length").to_numpy()
    bins = best_fit(lengths)
    order = np.argsort(bins, kind="stable")
    pieces = table.column("pieces").combine_chunks().take(pa.array(order))
    counts = np.bincount(bins)
    ends = np.concatenate([[0], np.cumsum(counts)])
    joined = pa.ListArray.from_arrays(
        pa.array(pieces.offsets.to_numpy()[ends] - pieces.offsets[0].as_py(), pa.int32()), pieces.flatten())
    out = pa.table([pa.array(np.bincount(bins, lengths).astype(np.int32)), joined],
                   names=["length", "pieces"])
    yield from out.to_batches(max_chunksize=10_000)


def packed(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Columns: doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32 (over little-endian 32-bit ids), sequence_id and
    offset.  ``tokenizer`` is a description from ``read_tokenizer``.  Null
    and empty texts are one end id.  Repeated rows are packed each on their
    own.
    """
    items = stored(token_pieces(documents, tokenizer), "pieces")
    done = items.where(F.col("length") >= NEARLY_FULL)
    items = items.where(F.col("length") < NEARLY_FULL)
    count = items.count()
    tasks = -(-count // ITEMS_PER_TASK)
    while count:
        bins = stored(items.repartition(tasks).mapInArrow(_pack, _BINS), "sequences")
        full = bins.where(F.col("length") >= NEARLY_FULL)
        items = bins.where(F.col("length") < NEARLY_FULL)
        left = items.count()
        # The last round: one task saw all that was left, or items no longer go together.
        if tasks == 1 or left > 0.99 * count:
            done = done.unionByName(bins)
            break
        done = done.unionByName(full)
        count, tasks = left, max(1, min(tasks // 2, -(-left // ITEMS_PER_TASK)))
    numbered = done.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
    # Places follow from the lengths of the pieces before, of which a sequence has few.
    before = F.transform("pieces", lambda p, i: F.aggregate(
        F.slice("pieces", 1, i), F.lit(0).cast("long"), lambda total, q: total + q["length"]))
    return (numbered.select("sequence_id", F.explode(F.arrays_zip(F.col("pieces").alias("p"), before.alias("o")))
                            .alias("r"))
            .select("r.p.*", "sequence_id", F.col("r.o").alias("offset")))
