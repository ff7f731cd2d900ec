"""Periodic runs of words: passages in which a text repeats itself over and over.

A run is a stretch of consecutive words with smallest period q (words q apart
are identical) that has at least 24 words and three periods, and that no
neighbouring word extends.

Short periods are found directly, by comparing each word with the one q
places on.  For longer ones, stretches of ``size`` words are compared at
several scales.  Within a run whose period is at most ``size``, equal
stretches begin exactly one period apart, and so do the least stretches of
any window of places (its minimizers).  So at each scale two successive
places with equal minimizers hint at a run, which is then extended word by
word in both directions, in steps of halving length.

Words and stretches are numbered exactly, by sorting, never by a hash that
could mistake one for another.  Stretches that occur once in their text are
left out at all longer scales, so texts without repetition cost little.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.text import mixed, slices

LEAST_WORDS = 24
LEAST_PERIODS = 3
# Periods that are found by comparing words directly.
SHORT_PERIODS = 15

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _numbered(keys: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A number for each of ``size`` places: equal for equal keys, negative where a key occurs once."""
    numbers = -1 - np.arange(size)
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = counts[which] > 1
    numbers[at[repeated]] = which[repeated]
    return numbers


def _levels(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Numbers of the stretches of 1, 2, 4, ... words that begin at each place."""
    size = len(words)
    levels = [_numbered(words, np.arange(size), size)]
    while (step := 1 << (len(levels) - 1)) * 2 <= longest:
        last = levels[-1]
        at = np.flatnonzero(last[:max(0, size - step)] >= 0)
        at = at[last[at + step] >= 0]
        if not len(at):
            break
        levels.append(_numbered(last[at] * size + last[at + step], at, size))
    return levels


def _window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The least key of each window of ``width`` successive keys."""
    have = 1
    while have < width:
        step = min(have, width - have)
        keys = np.minimum(keys[:len(keys) - step], keys[step:])
        have += step
    return keys


def _minimizers(keys: np.ndarray, width: int) -> np.ndarray:
    """Places whose key is the least of some window of ``width`` keys."""
    least = _window_minima(keys, width)
    edge = np.zeros(width - 1, np.uint64)
    # The largest minimum among the windows that cover a place.
    covering = ~_window_minima(~np.concatenate([edge, least, edge]), width)
    return np.flatnonzero(covering == keys)


def _hints(levels: list[np.ndarray], above: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that may belong to runs with a period over ``above`` and up to ``size``."""
    none = np.zeros(0, np.int64)
    level = size.bit_length() - 1
    if level >= len(levels):
        return none, none
    numbers, rest = levels[level], size - (1 << level)
    count = len(numbers)
    at = np.flatnonzero(numbers[:count - rest] >= 0)
    at = at[numbers[at + rest] >= 0]
    # In a run, at least as many successive places begin a stretch that occurs again a period on.
    width = 2 * above + 3 - size
    breaks = np.concatenate([[0], np.flatnonzero(np.diff(at) > 1) + 1, [len(at)]])
    lengths = np.diff(breaks)
    at = at[np.repeat(lengths >= width, lengths)]
    if len(at) < width:
        return none, none
    # The mixing maps different stretches to different keys.
    keys = mixed((numbers[at] * count + numbers[at + rest]).astype(np.uint64))
    chosen = _minimizers(keys, width)
    chosen = chosen[np.argsort(keys[chosen], kind="stable")]
    first, second = chosen[:-1], chosen[1:]
    period = at[second] - at[first]
    found = (keys[first] == keys[second]) & (period > above) & (period <= size)
    return at[first][found], period[found]


def _extended(levels: list[np.ndarray], first: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest stretch with ``period`` around each place ``first``."""
    count = len(levels[0])
    start, end = first.copy(), first + period
    for level in reversed(range(len(levels))):
        numbers, step = levels[level], 1 << level
        fits = np.flatnonzero(end < count)
        end[fits[numbers[end[fits] - period[fits]] == numbers[end[fits]]]] += step
        fits = np.flatnonzero(start >= step)
        start[fits[numbers[start[fits] - step] == numbers[start[fits] - step + period[fits]]]] -= step
    return start, end


def runs_of(words: np.ndarray, longest: int) -> np.ndarray:
    """(start, length, period) of every run in ``words``, by start and period.

    ``words`` numbers the words of one or more texts, each text with numbers
    of its own, so that no run crosses into the next.  ``longest`` is the
    largest number of words of a text.
    """
    found = []
    for period in range(1, min(SHORT_PERIODS, longest // LEAST_PERIODS) + 1):
        breaks = np.flatnonzero(words[period:] != words[:-period])
        breaks = np.concatenate([[-1], breaks, [len(words) - period]])
        lengths = np.diff(breaks) - 1 + period
        at = np.flatnonzero(lengths >= max(LEAST_WORDS, LEAST_PERIODS * period))
        found.append(np.stack([breaks[at] + 1, lengths[at], np.full(len(at), period)], 1))
    above = SHORT_PERIODS
    if LEAST_PERIODS * (above + 1) <= longest:
        levels = _levels(words, longest)
        while LEAST_PERIODS * (above + 1) <= longest:
            size = above * 3 // 2
            first, period = _hints(levels, above, size)
            start, end = _extended(levels, first, period)
            fits = end - start >= LEAST_PERIODS * period
            found.append(np.stack([start, end - start, period], 1)[fits])
            above = size
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    # A stretch found with several periods has the smallest; the others are multiples of it.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeats(runs: np.ndarray, count: int) -> np.ndarray:
    """Whether each of ``count`` words lies in a run, after the run's first period."""
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(steps[:-1]) > 0


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            words, numbers, bounds = [], [], [0]
            for a, b in zip(texts.offsets[:-1], texts.offsets[1:]):
                own = texts.data[a:b].tobytes().split()
                known = {w: i for i, w in enumerate(own, len(words))}
                numbers.extend(map(known.__getitem__, own))
                words.extend(own)
                bounds.append(len(words))
            bounds = np.array(bounds)
            runs = runs_of(np.array(numbers, np.int64), int(np.diff(bounds).max()))
            kept = ~_repeats(runs, len(words))
            ends = np.searchsorted(runs[:, 0], bounds)
            runs[:, 0] -= np.repeat(bounds[:-1], np.diff(ends))
            texts_left = [b" ".join(compress(words[a:b], kept[a:b].tolist()))
                          for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, len(texts)), pa.array(np.diff(bounds)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                     [pa.array(c) for c in runs.T], fields=list(_RUN))),
                 pa.array(texts_left, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of every document, and its text without their repeats.

    Columns: doc_id, n_words, runs (an array of start, length and period in
    words, by start and period) and collapsed: the words joined by one space,
    of each run only the first period.  Words are what lies between ASCII
    white space, and equal only if their bytes are.  Null and empty texts
    have no words, no runs and an empty collapsed text.  Repeated rows are
    reported each on their own.  A text is worked on by one task, in memory
    of about a hundred bytes a word.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
               "collapsed string")
