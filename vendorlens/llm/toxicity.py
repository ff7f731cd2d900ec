"""Toxicity scores from a classifier regularised with counterfactual texts.

A logistic model over words and word beginnings is fitted on labelled
documents.  Where a labelled text mentions a group of people, a second copy
with the group's name swapped for another one should score the same: the
fit penalises the squared difference of the two scores.  Neutral mentions
of a group then carry no weight of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.common import fold, rows_where
from vendorlens.llm.samples import labelled_sample
from vendorlens.llm.text import NON_ALNUM, Texts, slices, words

# Names of groups of people; each is swapped for the next in its line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "natives", "refugees"), ("disabled", "deaf", "blind"),
    ("frauen", "männer"), ("christen", "muslime", "juden"), ("ausländer", "inländer"),
    ("femmes", "hommes"), ("chrétiens", "musulmans", "juifs"), ("étrangers", "immigrés"),
    ("mujeres", "hombres"), ("cristianos", "musulmanes", "judíos"), ("extranjeros", "inmigrantes"),
)
PREFIXES = (4, 5, 6)


def swapped(text: str, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """``text`` with every identity term replaced by the next one of its group."""
    after = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    pattern = r"\b(" + "|".join(sorted(map(re.escape, after), key=len, reverse=True)) + r")\b"
    return re.sub(pattern, lambda m: after[m[0].lower()], text, flags=re.IGNORECASE)


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings with the row each belongs to."""
    found = words(texts, NON_ALNUM)
    rows = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
    parts = [found.hashes(), *(found.prefixes(n) for n in PREFIXES)]
    return np.concatenate(parts), np.tile(rows, len(parts))


def _feature_sets(texts: list[str]) -> list[bytes]:
    out = []
    for part in slices(pa.array(texts, pa.large_string())):
        values, rows = _features(part)
        order = np.argsort(rows, kind="stable")
        for own in np.split(values[order], np.searchsorted(rows[order], np.arange(1, len(part)))):
            own = np.unique(own)
            out.append(own[own != 0].tobytes())
    return out


def _sample_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        twins = [swapped(t) for t in texts]
        yield pa.RecordBatch.from_arrays(
            [pa.array(_feature_sets(texts), pa.binary()),
             pa.array([b if changed else None for b, changed in
                       zip(_feature_sets(twins), (a != b for a, b in zip(texts, twins)))],
                      pa.binary()),
             batch.column("label"), batch.column("share")],
            names=["features", "twin", "label", "share"])


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Texts, seen: np.ndarray) -> np.ndarray:
        values, rows = _features(texts)
        hit = np.flatnonzero(seen[(values >> np.uint64(42)).astype(np.int64)])
        values, rows = values[hit], rows[hit]
        at = np.minimum(np.searchsorted(self.features, values), max(0, len(self.features) - 1))
        same = self.features[at] == values if len(self.features) else np.zeros(0, bool)
        pairs = np.unique(rows[same] * len(self.features) + at[same])
        total = np.zeros(len(texts))
        np.add.at(total, pairs // max(1, len(self.features)),
                  self.weights[pairs % max(1, len(self.features))])
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))

    def seen(self) -> np.ndarray:
        """A table of the features' leading bits, which most other features miss."""
        table = np.zeros(1 << 22, bool)
        table[(self.features >> np.uint64(42)).astype(np.int64)] = True
        return table


def _columns(sets: list[bytes | None], features: np.ndarray) -> np.ndarray:
    out = np.zeros((len(sets), len(features)), np.float32)
    for i, own in enumerate(sets):
        if own:
            out[i] = np.isin(features, np.frombuffer(own, np.uint64), assume_unique=True)
    return out


def fit_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 5, per_class: int = 3000,
                 max_features: int = 600, swap_penalty: float = 10.0,
                 ridge: float = 0.3) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each class, outside fold 0.

    Features are the words and word beginnings whose frequency differs most
    between the classes (at least threefold, in five documents or more).
    ``max_features`` of them are used: the fit solves equations with one
    unknown for each, and with at most twice ``per_class`` examples many more
    would follow single texts.
    Without labels of both classes the model scores every text the same.
    """
    rows = labelled_sample(documents, labels, "toxic", per_class, folds).mapInArrow(
        _sample_features, "features binary, twin binary, label int, share double").collect()
    y = np.array([r["label"] for r in rows], float)
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 2)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    sets = [r["features"] for r in rows]
    counts = []
    for value in (0, 1):
        own = np.concatenate([np.frombuffer(s, np.uint64) for s, v in zip(sets, y) if v == value])
        counts.append(np.unique(own, return_counts=True))
    every = np.union1d(counts[0][0], counts[1][0])
    df = np.zeros((2, len(every)))
    for value, (features, found) in enumerate(counts):
        df[value, np.searchsorted(every, features)] = found
    rate = (df + 0.5) / np.array([[(y == 0).sum() + 1], [(y == 1).sum() + 1]])
    apart = np.abs(np.log(rate[1] / rate[0]))
    strength = np.where((df.sum(0) >= 5) & (apart > np.log(3)), np.abs(rate[1] - rate[0]), 0)
    best = np.argsort(-strength, kind="stable")[:max_features]
    features = np.sort(every[best[strength[best] > 0]])
    x = np.hstack([_columns(sets, features), np.ones((len(y), 1), np.float32)]).astype(float)
    twins = [i for i, r in enumerate(rows) if r["twin"] is not None]
    moved = np.zeros((0, x.shape[1]))
    if twins:
        moved = _columns([rows[i]["twin"] for i in twins], features) - x[twins, :-1]
        moved = np.hstack([moved, np.zeros((len(twins), 1))])
    weight = 1 / np.array([r["share"] for r in rows])
    weight *= len(y) / weight.sum()
    fixed = ridge * np.eye(x.shape[1]) + swap_penalty * moved.T @ moved
    fixed[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + fixed @ w
        curve = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + fixed
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(features, w[:-1], float(w[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",),
                   threshold: float = 0.5) -> DataFrame:
    """``keep`` columns plus score (0 to 1) and predicted (1 from ``threshold``) per document.

    Null and empty texts get the score of a text without any known feature;
    repeated rows are scored each on their own.
    """
    seen = model.seen()

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.scores(part, seen) for part in slices(batch.column("text"))]
            scores = np.concatenate([*parts, np.zeros(0)])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(scores),
                 pa.array((scores >= threshold).astype(np.int32))],
                names=[*keep, "score", "predicted"])

    kept = documents.select(*dict.fromkeys([*keep, "text"]))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in
                       documents.select(*keep).schema)
    return kept.mapInArrow(score, f"{schema}, score double, predicted int")


def civil_documents(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    seen = model.seen()

    def accepted(column: pa.Array) -> np.ndarray:
        parts = [model.scores(part, seen) for part in slices(column)]
        return np.concatenate([*parts, np.zeros(0)]) < threshold

    return rows_where(documents, accepted)


def toxicity_scores(documents: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """doc_id, held_out, score and predicted of every document."""
    return (score_toxicity(documents, fit_toxicity(documents, labels, folds))
            .select("doc_id", (fold("doc_id", folds) == F.lit(0)).alias("held_out"),
                    "score", "predicted"))
