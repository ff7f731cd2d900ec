"""Benchmark items that occur in documents, exactly or with a few edits.

Texts are compared by their letters and digits only, Latin ones lower-cased.
If an item of m bytes occurs with at most k edits, the two share at least
m - q + 1 - k * q substrings of q bytes (the q-gram lemma), all on nearly
the same diagonal: their distance from the start of the document less that
from the start of the item varies by k at most.  Shared q-grams are counted
in overlapping bands of diagonals, and only bands that reach the bound are
aligned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.common import rows_where
from vendorlens.llm.text import _VALUES, NON_ALNUM, Texts, _powers, mixed, slices

GRAM = 8
EDIT_SHARE = 0.1
# Longer items are looked for in parts of this many bytes, each overlapping the last by half.
REGION = 400
# Benchmarks are searched for in blocks of about this many bytes of text.
BLOCK_BYTES = 16 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FILTER_BITS = 22


def _normal(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters and digits of the texts, where each stood, and bounds per text."""
    at = np.flatnonzero(~NON_ALNUM[texts.data])
    data = _LOWER[texts.data[at]]
    # The capitals from U+00C0 to U+00DE, whose second byte is 32 below that of the small letter.
    data[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)] += 32
    return data, at, np.searchsorted(at, texts.offsets)


def _grams(data: np.ndarray) -> np.ndarray:
    """The hash of the GRAM bytes from each position on."""
    powers, inverse = _powers(1 << max(21, int(len(data) + 1).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * powers[:len(data)])])
    n = max(0, len(data) - GRAM + 1)
    return mixed((sums[GRAM:GRAM + n] - sums[:n]) * inverse[:n])


@dataclass
class Region:
    item_id: int | None
    text: bytes
    edits: int

    @property
    def needed(self) -> int:
        return len(self.text) - GRAM + 1 - self.edits * GRAM


class Regions:
    """Benchmark regions indexed by their q-grams."""

    def __init__(self, items: Iterable[tuple[int | None, str | None]]):
        self.regions: list[Region] = []
        for item_id, text in items:
            data = _normal(next(slices(pa.array([text or ""]))))[0].tobytes()
            stops = range(0, max(1, len(data) - REGION // 2), REGION // 2)
            for start in stops if len(data) > REGION else [0]:
                part = data[start:start + REGION]
                if len(part) >= GRAM:
                    edits = min(int(EDIT_SHARE * len(part)), (len(part) - GRAM) // GRAM)
                    self.regions.append(Region(item_id, part, edits))
        grams = [_grams(np.frombuffer(r.text, np.uint8)) for r in self.regions]
        every = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.grams, first, self.counts = np.unique(every[order], return_index=True, return_counts=True)
        self.first = first
        self.region = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, int)])[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[(self.grams >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
        self.width = np.array([r.edits + 1 for r in self.regions], np.int64)
        self.needed = np.array([r.needed for r in self.regions], np.int64)

    def candidates(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """(row, region, band) of the diagonal bands with enough shared q-grams."""
        if not len(self.grams):
            return np.zeros((0, 3), np.int64)
        grams = _grams(data)
        at = np.flatnonzero(self.filter[(grams >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[found] == grams[at]
        at, found = at[same], found[same]
        row = np.searchsorted(bounds, at, "right") - 1
        inside = at + GRAM <= bounds[row + 1]
        at, found, row = at[inside], found[inside], row[inside]
        counts = self.counts[found]
        entry = np.repeat(self.first[found] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        region, row = self.region[entry], np.repeat(row, counts)
        diagonal = np.repeat(at, counts) - bounds[row] - self.place[entry]
        band = diagonal // self.width[region]
        keys = np.stack([np.tile(row, 2), np.tile(region, 2), np.concatenate([band, band - 1])])
        order = np.lexsort(keys[::-1])
        keys = keys[:, order]
        new = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0)])[:keys.shape[1]])
        shared = np.diff(np.append(new, keys.shape[1]))
        return keys[:, new[shared >= self.needed[keys[1, new]]]].T


def aligned(item: bytes, text: bytes, edits: int) -> tuple[int, int, int] | None:
    """(start, end, edits) of the best occurrence of ``item`` in ``text`` within ``edits`` edits."""
    exact = text.find(item)
    if exact >= 0:
        return exact, exact + len(item), 0
    # Cost and start of the best alignment that ends at each place, in one number.
    one = 1 << 32
    columns = np.frombuffer(text, np.uint8)
    steps = np.arange(len(text) + 1, dtype=np.int64) * one
    best = np.arange(len(text) + 1, dtype=np.int64)
    for byte in item:
        after = best + one
        np.minimum(after[1:], best[:-1] + (columns != byte) * one, out=after[1:])
        best = np.minimum.accumulate(after - steps) + steps
        if best.min() >= (edits + 1) * one:
            return None
    end = int((best >> 32).argmin())
    return int(best[end] & (one - 1)), end, int(best[end] >> 32)


def _matches(regions: Regions, texts: Texts) -> Iterator[tuple[int, int | None, int, int, int]]:
    """(row, item, start, end, edits) with byte offsets in the text; overlapping repeats left out."""
    data, at, bounds = _normal(texts)
    ends: dict[tuple[int, int], int] = {}
    for row, region, band in regions.candidates(data, bounds):
        r = regions.regions[region]
        low = band * (r.edits + 1)
        first = max(0, low - r.edits)
        text = data[bounds[row]:bounds[row + 1]][first:low + 2 * (r.edits + 1) + len(r.text) + r.edits]
        found = aligned(r.text, text.tobytes(), r.edits)
        if found and found[0] < found[1] and first + found[0] >= ends.get((row, region), 0):
            ends[row, region] = first + found[1]
            start = at[bounds[row] + first + found[0]] - texts.offsets[row]
            end = at[bounds[row] + first + found[1] - 1] - texts.offsets[row] + 1
            yield int(row), r.item_id, int(start), int(end), found[2]


def _blocks(benchmark: DataFrame) -> Iterator[Regions]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield Regions(block)
            block, size = [], 0
    if block:
        yield Regions(block)


def contaminated_regions(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, length, edits): where benchmark items occur in documents.

    An occurrence may differ in one byte of ten.  ``start`` (from 0) and
    ``length`` count characters of the text.  Items with fewer than eight
    bytes of letters and digits are not looked for; null texts hold nothing.
    Repeated documents are reported each on their own.  The benchmark is
    taken in blocks of bounded size, so it can be of any size.
    """

    def search(regions: Regions):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for texts in slices(batch.column("text")):
                    # Bytes that begin a character.
                    for row, item, start, end, edits in _matches(regions, texts):
                        own = (texts.data[texts.offsets[row]:texts.offsets[row] + end] & 0xC0) != 0x80
                        rows.append((batch.column("doc_id")[texts.first + row].as_py(), item,
                                     int(own[:start].sum()), int(own[start:].sum()), edits))
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns],
                    names=["doc_id", "item_id", "start", "length", "edits"])
        return run

    schema = "doc_id long, item_id long, start long, length long, edits long"
    out = documents.sparkSession.createDataFrame([], schema)
    for regions in _blocks(benchmark):
        out = out.union(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                        .mapInArrow(search(regions), schema))
    return out


def without_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item occurs, with all columns; null texts stay."""

    def clean(regions: Regions):
        def accepted(column: pa.Array) -> np.ndarray:
            keep = np.ones(len(column), bool)
            for texts in slices(column):
                for row, *_ in _matches(regions, texts):
                    keep[texts.first + row] = False
            return keep
        return accepted

    for regions in _blocks(benchmark):
        documents = rows_where(documents, clean(regions))
    return documents
