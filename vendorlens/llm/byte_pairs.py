"""Byte-level BPE: token ids of whole texts, and the bytes behind token ids.

The vocabulary is a list of byte strings with ranks.  It becomes a
SentencePiece model as it stands, without any training: each byte is written
as one letter, each byte string as a piece of such letters, and a piece's
score is its negative rank, so that the piece of lowest rank is merged first.
The model changes nothing in a text.  Texts are split into words, numbers,
signs and spaces beforehand, and each part is encoded on its own.
"""

from __future__ import annotations

import base64
import struct
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.text import Texts, slices

# How the vocabulary's texts were split into parts.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes 0 to 255 as the letters from U+0100 on.
_LETTERS = {byte: chr(0x100 + byte) for byte in range(256)}
# Bytes that the parts kept by a worker may take, about.
KEPT = 80_000_000
_SLICE_BYTES = 2 << 20

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# What may follow the apostrophe of a contraction.
_ONE_LETTER = list(b"stmd")
_TWO_LETTERS = [int.from_bytes(letters) for letters in (b"re", b"ve", b"ll")]


def read_ranks(path: str) -> bytes:
    """A rank file (one base64 byte string and its rank a line), to be sent to the workers."""
    return Path(path).read_bytes()


def ranked_tokens(ranks: bytes) -> list[bytes]:
    """The byte strings in order of rank; ranks have to run from 0 without gaps."""
    pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, ranks.splitlines()))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError("ranks do not run from 0 without gaps")
    return [token for _, token in pairs]


def _letters(data: bytes) -> str:
    return data.decode("latin-1").translate(_LETTERS)


def _field(number: int, value: bytes | int) -> bytes:
    """One field of a serialised message: a number below 128, or a byte string with its length."""
    if isinstance(value, int):
        return bytes([number << 3, value])
    size, length = len(value), b""
    while size > 127:
        length += bytes([size & 127 | 128])
        size >>= 7
    return bytes([number << 3 | 2]) + length + bytes([size]) + value


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose piece ids are the tokens' ranks."""
    def piece(text: str, score: float, kind: int) -> bytes:
        return _field(1, _field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + _field(3, kind))

    normal, unknown, bpe = 1, 2, 2
    pieces = [piece(_letters(token), -float(rank), normal) for rank, token in enumerate(tokens)]
    pieces.append(piece("<unk>", 0.0, unknown))
    trainer = _field(3, bpe)
    # Neither a space put before texts, nor spaces removed, nor spaces replaced.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


def _kinds() -> np.ndarray:
    """The kind of every code point: letter, number, white space or other."""
    import regex

    kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    characters = "".join(map(chr, range(len(kinds))))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for found in regex.finditer(pattern, characters):
            kinds[found.start():found.end()] = kind
    return kinds


def _byte_kinds(data: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte of UTF-8 texts belongs to."""
    out = kinds[data]
    heads = np.flatnonzero(data >= 0xC0)
    head = data[heads].astype(np.int32)
    size = 2 + (head >= 0xE0) + (head >= 0xF0)
    points = head & (0xFF >> (size + 1))
    longer = [size > i for i in range(4)]
    for i in (1, 2, 3):
        points[longer[i]] = points[longer[i]] << 6 | data[heads[longer[i]] + i] & 0x3F
    for i in range(4):
        out[heads[longer[i]] + i] = kinds[points[longer[i]]]
    return out


def part_starts(texts: Texts, kinds: np.ndarray) -> np.ndarray:
    """Where the parts of all texts begin, as ``PARTS`` finds them; each ends where the next begins."""
    data, n = texts.data, len(texts.data)
    kind = _byte_kinds(data, kinds)
    edge = np.zeros(n + 1, bool)
    edge[texts.offsets] = True
    starts = edge.copy()
    starts[1:-1] |= kind[1:] != kind[:-1]
    # The last of several spaces before something else is a part of its own, or begins the next one.
    ends = np.flatnonzero((kind == _SPACE) & starts[1:] & ~edge[1:])
    last = ends.copy()
    for _ in range(2):
        last -= data[last] & 0xC0 == 0x80
    starts[last] = True
    starts[ends + 1] = data[ends] != ord(" ")
    # An apostrophe that begins a part takes the letters of a contraction with it, and no more.
    marks = np.flatnonzero((data == ord("'")) & starts[:-1] & ~edge[1:])
    one = data[marks + 1]
    two = one.astype(np.int32) << 8 | np.where(edge[marks + 2], 0, np.take(data, marks + 2, mode="clip"))
    size = np.where(np.isin(one, _ONE_LETTER), 2, np.where(np.isin(two, _TWO_LETTERS), 3, 0))
    marks, size = marks[size > 0], size[size > 0]
    starts[marks + 1] = False
    starts[marks + size] = True
    return np.flatnonzero(starts[:-1])


class PartEncoder:
    """Token ids of texts; ids of parts that occur again are kept."""

    def __init__(self, ranks: bytes):
        from sentencepiece import SentencePieceProcessor

        tokens = ranked_tokens(ranks)
        self.pieces = SentencePieceProcessor(model_proto=piece_model(tokens))
        self.kinds = _kinds()
        # Each part's ids, as the bytes of 32-bit integers.  A part that is a token has that one id.
        self.known = {token: np.int32(rank).tobytes() for rank, token in enumerate(tokens)}
        self.held = 0

    def _learn(self, new: list[bytes]) -> None:
        found = self.pieces.encode(list(map(_letters, new)), num_threads=1)
        data = np.fromiter(chain.from_iterable(found), np.int32).tobytes()
        ends = accumulate((4 * len(ids) for ids in found), initial=0)
        self.known.update(zip(new, (data[a:b] for a, b in pairwise(ends))))
        self.held += sum(map(len, new)) + len(data) + 150 * len(new)

    def _drop_late(self) -> None:
        """Keep the parts learned first, among which are the tokens and most of the frequent parts."""
        self.known = dict(islice(self.known.items(), max(len(self.known) // 2, self.pieces.get_piece_size() - 1)))
        self.held //= 2

    def encode_slice(self, texts: Texts) -> pa.ListArray:
        """The ids of each text."""
        if not len(texts.data):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        starts = part_starts(texts, self.kinds)
        places = np.append(starts, len(texts.data))
        parts = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                      [None, pa.py_buffer(places), pa.py_buffer(texts.data)]).dictionary_encode()
        different = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, different))
        if new := [part for part, i in zip(different, ids) if i is None]:
            self._learn(new)
            ids = list(map(self.known.get, different))
            if self.held > KEPT:
                self._drop_late()
        ends = np.cumsum([0, *map(len, ids)]) // 4
        found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        found = found.take(parts.indices)
        bounds = found.offsets.to_numpy()[np.searchsorted(starts, texts.offsets)]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found.values)

    def encode(self, text: str) -> list[int]:
        """The ids of one text."""
        return [i for texts in slices(pa.array([text])) for i in self.encode_slice(texts)[0].as_py()]


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> PartEncoder:
    """One encoder per worker process."""
    return PartEncoder(ranks)


def encoded(documents: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text.

    ``ranks`` comes from ``read_ranks``.  Names of special tokens are
    ordinary text.  Null and empty texts have no ids; repeated rows are
    encoded each on their own.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            for texts in slices(batch.column(1), _SLICE_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), encoder.encode_slice(texts)], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids array<int>")


def decoded(encodings: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids, data): the ids with the bytes they stand for; null ids stand for none."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(ranked_tokens(ranks), pa.large_binary())
        for batch in batches:
            ids = batch.column(1)
            # The bytes of all ids lie one after the other; a row's are those from its first id to its last.
            data = tokens.take(ids.flatten())
            places = np.frombuffer(data.buffers()[1], np.int64)
            ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])
            rows = pa.Array.from_buffers(pa.large_binary(), len(batch),
                                         [None, pa.py_buffer(places[ends]), data.buffers()[2]])
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, rows.cast(pa.binary())],
                                             names=["doc_id", "ids", "data"])

    return encodings.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, data binary")
