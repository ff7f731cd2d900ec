"""Licence notices in documents: short phrases, and passages that contain a known notice.

A run of consecutive words, about as long as a notice, contains it if the run
has at least a given share of the notice's distinct words, in any order and
whatever line breaks and comment signs lie between them.  To find every such
run without comparing each with every notice, the words of a notice are
ordered by how often they occur in the corpus: a run that has enough of them
has at least one of the rarest few (the prefix).  Runs without one, and runs
in which the notice's words lie too far apart, are ruled out before the
distinct words are counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vendorlens.llm.common import VECTOR_SCHEMA, summed_vector, vector_rows
from vendorlens.llm.text import NON_ALNUM, Texts, Words, slices, words

PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

# Sentences that the licences ask for or are known by, with their labels.
NOTICES = (
    ("This program is free software: you can redistribute it and/or modify it under the terms of the "
     "GNU General Public License as published by the Free Software Foundation", "gpl"),
    ("This work is licensed under the GNU General Public License, version 3", "gpl-3"),
    ("Licensed under the Apache License, Version 2.0", "apache-2"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
     "and associated documentation files", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted "
     "provided that the following conditions are met", "bsd"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("Licensed under CC BY-SA 4.0", "cc-by-sa"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
)


def _hashes(text: str) -> np.ndarray:
    return words(next(slices(pa.array([text]))), NON_ALNUM).hashes()


def _word_counts(vocabulary: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary))
        for batch in batches:
            for texts in slices(batch.column(0)):
                own = words(texts, NON_ALNUM).hashes()
                at = np.minimum(np.searchsorted(vocabulary, own), len(vocabulary) - 1)
                counts += np.bincount(at[vocabulary[at] == own], minlength=len(vocabulary))
        yield vector_rows(counts, len(vocabulary))
    return run


@dataclass
class Notice:
    label: str
    words: np.ndarray  # rarest first
    needed: int
    length: int  # of the longest run of words that counts as one notice

    @property
    def prefix(self) -> int:
        """How many of the rarest words there are of which a run with the notice has one."""
        return len(self.words) - self.needed + 1


def indexed_notices(documents: DataFrame, notices: Iterable[tuple[str, str]], share: float) -> list[Notice]:
    """The notices with their words ordered by frequency over all documents."""
    sets = [(label, np.unique(own), math.ceil(len(own) / share - 1e-9))
            for own, label in ((_hashes(text), label) for text, label in notices)]
    vocabulary = np.unique(np.concatenate([own for _, own, _ in sets]))
    counts = summed_vector(documents.select("text").mapInArrow(_word_counts(vocabulary), VECTOR_SCHEMA),
                           len(vocabulary), len(vocabulary))
    return [Notice(label, own[np.argsort(counts[np.searchsorted(vocabulary, own)], kind="stable")],
                   math.ceil(share * len(own) - 1e-9), length) for label, own, length in sets]


def _contained(notices: list[Notice], hashes: np.ndarray,
               row: np.ndarray) -> Iterator[tuple[int, str, float]]:
    """(first word, label, share of the notice's words) for each run of words with a notice."""
    vocabulary = np.unique(np.concatenate([n.words for n in notices]))
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == hashes)
    at = at[known]
    for notice in notices:
        size = len(notice.words)
        numbers = np.full(len(vocabulary), size)
        numbers[np.searchsorted(vocabulary, notice.words)] = np.arange(size)
        own = numbers[at] < size
        place, number = known[own], numbers[at[own]]
        # Enough words of the notice, repeated ones included, must lie close together.
        ends = place[notice.needed - 1:]
        begins = place[:len(ends)]
        near = (ends - begins < notice.length) & (row[ends] == row[begins])
        rare = np.concatenate([[0], np.cumsum(number < notice.prefix)])
        last = np.searchsorted(place, begins + notice.length)
        starts = np.flatnonzero(near & (rare[last] > rare[:len(begins)]))
        for i in range(0, len(starts), 4096):
            first = starts[i:i + 4096, None]
            run = first + np.arange(notice.length)
            inside = run < len(place)
            run = np.minimum(run, len(place) - 1)
            inside &= (place[run] - place[first] < notice.length) & (row[place[run]] == row[place[first]])
            seen = np.zeros((len(first), size + 1), bool)
            seen[np.arange(len(first))[:, None], np.where(inside, number[run], size)] = True
            shared = seen[:, :size].sum(1)
            for k in np.flatnonzero(shared >= notice.needed):
                yield int(place[first[k, 0]]), notice.label, int(shared[k]) / size


def _scan(texts: Texts, phrases: list[tuple[np.ndarray, str]], notices: list[Notice]) -> Iterator[tuple]:
    found = words(texts, NON_ALNUM)
    hashes, bounds = found.hashes(), found.bounds
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    places: dict[int, list[int]] = {}
    base: dict[int, set[str]] = {}
    for phrase, label in phrases:
        at = np.flatnonzero(hashes[:max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
        for i in range(1, len(phrase)):
            at = at[(hashes[at + i] == phrase[i]) & (row[at + i] == row[at])]
        for place in at.tolist():
            places.setdefault(int(row[place]), []).append(place - int(bounds[row[place]]))
            base.setdefault(int(row[place]), set()).add(label)
    labels: dict[int, set[str]] = {}
    scores: dict[int, float] = {}
    for first, label, score in _contained(notices, hashes, row) if len(hashes) else ():
        labels.setdefault(int(row[first]), set()).add(label)
        scores[int(row[first])] = max(score, scores.get(int(row[first]), 0.0))
    for i, n in enumerate(np.diff(bounds).tolist()):
        own = places.get(i, [])
        yield (n, len(own), min(own, default=None), max(own, default=None), ",".join(sorted(base.get(i, ()))),
               ",".join(sorted(base.get(i, set()) | labels.get(i, set()))), 1.0 if own else scores.get(i, 0.0))


def licence_notices(documents: DataFrame, notices: Iterable[tuple[str, str]] = NOTICES,
                    share: float = 0.9) -> DataFrame:
    """Licence phrases and notices of every document.

    Columns: doc_id, n_words, n_base (places of phrases), first_word and
    last_word (their least and greatest start), base_labels, labels (those
    of notices too) and score: 1 with a phrase, else the largest share of a
    notice's words that a run of words has.  Null texts are empty; repeated
    rows are reported each on their own.
    """
    indexed = indexed_notices(documents, notices, share)
    phrases = [(_hashes(text), label) for text, label in PHRASES]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for texts in slices(batch.column(1)) for row in _scan(texts, phrases, indexed)]
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], names=["doc_id", *names])

    return documents.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
             "labels string, score double")
