"""Token ids of whole texts, for tokenizers that lower-case and split at white space.

Such a tokenizer gives a text the ids of its words and punctuation, one
after the other.  Most words occur again and again, so each worker keeps
the ids of the words it has seen and encodes only new ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa

from vendorlens.llm.text import SPACES, Texts, slices, words

# Words whose ids a worker keeps; when there are more, those seen once are dropped.
KEPT_WORDS = 400_000

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
# ASCII punctuation but the apostrophe, which some tokenizers join with letters.
_MARK = np.zeros(256, bool)
_MARK[33:48] = _MARK[58:65] = _MARK[91:97] = _MARK[123:127] = True
_MARK[39] = False


def read_tokenizer(path: str) -> str:
    """The tokenizer's description, to be sent to the workers."""
    return Path(path).read_text(encoding="utf-8")


def _letters_meet_marks(data: np.ndarray) -> np.ndarray:
    """Places between a letter and punctuation, where tokens always end."""
    letter, mark = _LETTER[data], _MARK[data]
    ends = letter[:-1].copy()
    # The second byte of the accented letters from U+00C0 to U+00FF, which hold two other signs.
    ends[1:] |= ((data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7))
    return np.flatnonzero((ends & mark[1:]) | (mark[:-1] & letter[1:])) + 1


class WordEncoder:
    def __init__(self, description: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.known: dict[int, int] = {}
        self.first = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.seen = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, new: list[str]) -> None:
        found = self.tokenizer.encode(" ".join(new), add_special_tokens=False)
        begins = np.concatenate([[0], np.cumsum([len(w) + 1 for w in new])])
        places = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids))
        ends = np.searchsorted(places, begins)
        self.known.update(zip(hashes.tolist(), range(len(self.first), len(self.first) + len(new))))
        self.first = np.concatenate([self.first, ends[:-1] + len(self.ids)])
        self.size = np.concatenate([self.size, np.diff(ends)])
        self.seen = np.concatenate([self.seen, np.zeros(len(new), np.int64)])
        self.ids = np.concatenate([self.ids, np.array(found.ids, np.uint32)])

    def _drop_rare(self) -> None:
        keep = np.flatnonzero(self.seen > 1)
        keep = keep if len(keep) < KEPT_WORDS // 2 else keep[:0]
        hashes = np.fromiter(self.known, np.int64, len(self.known))
        at = np.fromiter(self.known.values(), np.int64, len(self.known))
        by_place = np.zeros(len(self.first), np.int64)
        by_place[at] = hashes
        self.ids = self.ids[_ranges(self.first[keep], self.size[keep])]
        self.size = self.size[keep]
        self.first = np.cumsum(self.size) - self.size
        self.seen = np.zeros(len(keep), np.int64)
        self.known = dict(zip(by_place[keep].tolist(), range(len(keep))))

    def encode_slice(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the bounds of each text's ids."""
        if not len(texts.data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        found = words(texts, SPACES, _letters_meet_marks(texts.data))
        hashes, first, which, counts = np.unique(found.hashes().view(np.int64), return_index=True,
                                                 return_inverse=True, return_counts=True)
        get = self.known.get
        places = np.fromiter((get(h, -1) for h in hashes.tolist()), np.int64, len(hashes))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            data = texts.data.tobytes()
            spans = zip(found.starts[first[missing]].tolist(), found.ends[first[missing]].tolist())
            places[missing] = np.arange(len(self.first), len(self.first) + len(missing))
            self._learn(hashes[missing], [data[a:b].decode() for a, b in spans])
        self.seen[places] += counts
        places = places[which]
        sizes = self.size[places]
        ids = self.ids[_ranges(self.first[places], sizes)]
        bounds = np.concatenate([[0], np.cumsum(sizes)])[found.bounds]
        if len(self.known) > KEPT_WORDS:
            self._drop_rare()
        return ids, bounds

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Each text's ids; null texts have none."""
        for texts in slices(column):
            ids, bounds = self.encode_slice(texts)
            special = b"<|" in texts.data.tobytes()
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                own = texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes() if special else b""
                if b"<|" in own:  # may hold a special token's name, which counts as one token
                    yield np.array(self.tokenizer.encode(own.decode(), add_special_tokens=False).ids,
                                   np.uint32)
                else:
                    yield ids[a:b]


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers first[i] to first[i] + size[i] - 1 for each i, one after the other."""
    ends = np.cumsum(size)
    return np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


@lru_cache(maxsize=1)
def encoder(description: str) -> WordEncoder:
    """One encoder per worker process."""
    return WordEncoder(description)
