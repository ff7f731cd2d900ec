"""Text quality from positive and unlabelled documents.

Documents known to be good are the only examples; everything else is
unlabelled web text, a mixture of good and bad.  The classifier minimises
the non-negative unbiased risk (Kiryo et al., 2017): the loss on unlabelled
text counted as bad, less the part that the good ones among it cause, never
below zero.  That part is known from the share of good text overall.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.common import fold, rows_where
from vendorlens.llm.samples import labelled_sample, random_texts
from vendorlens.llm.text import Texts, slices, words


def _class(*members: int | range) -> np.ndarray:
    table = np.zeros(256, np.int8)
    for m in members:
        table[m if isinstance(m, int) else list(m)] = 1
    return table


_UPPER, _LOWER = _class(range(65, 91)), _class(range(97, 123), range(128, 256))
_DIGIT, _LINE = _class(range(48, 58)), _class(10)
_SYMBOL = _class(*b"#*$%&|<>{}[]\\^~_=+@/")
_MARK = _class(*b".,;:!?'\"()-")
FEATURES = 10


def shape_features(texts: Texts) -> np.ndarray:
    """A row of shares and lengths for each text: its make-up, not its words."""
    found = words(texts)
    size = np.maximum(np.diff(texts.offsets), 1)

    def share(table: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(table[texts.data], dtype=np.int64)])
        return np.diff(total[texts.offsets])

    upper, lower = share(_UPPER), share(_LOWER)
    count = np.diff(found.bounds)
    n = np.maximum(count, 1)
    row = np.repeat(np.arange(len(texts)), count)
    hashes = found.hashes()
    again = np.bincount(row[1:][(hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])],
                        minlength=len(texts))
    own = np.sort((hashes >> np.uint64(24)) | (row.astype(np.uint64) << np.uint64(40)))
    first = np.ones(len(own), bool)
    first[1:] = own[1:] != own[:-1]
    distinct = np.bincount((own[first] >> np.uint64(40)).astype(np.int64), minlength=len(texts))
    length = np.bincount(row, found.ends - found.starts, minlength=len(texts))
    return np.column_stack([
        np.log1p(count), length / n, upper / np.maximum(upper + lower, 1), share(_DIGIT) / size,
        share(_SYMBOL) / size, share(_MARK) / size, share(_LINE) / size, again / n,
        np.log(np.maximum(distinct, 1) / n), (upper + lower) / size])


def _shapes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.vstack([*(shape_features(part) for part in slices(batch.column("text"))),
                          np.zeros((0, FEATURES))])
        yield pa.RecordBatch.from_arrays([pa.array(rows.tolist(), pa.list_(pa.float64()))],
                                         names=["features"])


def _collected(texts: DataFrame) -> np.ndarray:
    rows = texts.select("text").mapInArrow(_shapes, "features array<double>").collect()
    return np.array([r["features"] for r in rows]).reshape(-1, FEATURES)


@dataclass
class QualityModel:
    cuts: list[np.ndarray]
    weights: list[np.ndarray]
    bias: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.bias)
        for i, (cuts, weights) in enumerate(zip(self.cuts, self.weights)):
            total += weights[np.searchsorted(cuts, features[:, i])]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def non_negative_risk_fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                          steps: int = 1200, rate: float = 0.1, ridge: float = 1e-5) -> np.ndarray:
    """Weights of a linear model by Adam on the non-negative risk with logistic loss."""
    w = np.zeros(positive.shape[1])
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        fp, fu = np.clip(positive @ w, -30, 30), np.clip(unlabelled @ w, -30, 30)
        sp, su = 1 / (1 + np.exp(-fp)), 1 / (1 + np.exp(-fu))
        as_bad = np.log1p(np.exp(fu)).mean() - prior * np.log1p(np.exp(fp)).mean()
        bad_slope = unlabelled.T @ su / len(fu) - prior * positive.T @ sp / len(fp)
        good_slope = prior * positive.T @ (sp - 1) / len(fp)
        slope = (good_slope + bad_slope if as_bad >= 0 else -bad_slope) + ridge * w
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return w


def fit_quality(documents: DataFrame, labels: DataFrame, folds: int = 5, per_class: int = 6000,
                unlabelled: int = 12000, bins: int = 12, prior: float | None = None) -> QualityModel:
    """Fit on bounded samples: ``per_class`` good documents and ``unlabelled`` others.

    ``prior`` is the share of good text overall; by default it is estimated
    as the share of good ones among the labelled documents outside fold 0.
    Without a good example every text gets the same score.
    """
    good = _collected(labelled_sample(documents, labels.where(F.col("quality") == 1), "quality",
                                      per_class, folds))
    rest = _collected(random_texts(documents, unlabelled))
    if prior is None:
        counts = (labels.where(fold("doc_id", folds) != 0)
                  .agg(F.count("quality"), F.sum("quality")).first())
        prior = ((counts[1] or 0) + 1) / ((counts[0] or 0) + 2)
    if not len(good) or not len(rest):
        return QualityModel([np.zeros(0)] * FEATURES, [np.zeros(1)] * FEATURES, 0.0)
    cuts = [np.unique(np.quantile(rest[:, i], np.arange(1, bins) / bins)) for i in range(FEATURES)]
    # Bad text may be a small share, so the outer bins are split once more.
    cuts = [np.unique(np.concatenate([c, np.quantile(rest[:, i], [0.01, 0.03, 0.97, 0.99])]))
            for i, c in enumerate(cuts)]
    sizes = [len(c) + 1 for c in cuts]

    def columns(features: np.ndarray) -> np.ndarray:
        parts = [np.eye(n)[np.searchsorted(c, features[:, i])]
                 for i, (c, n) in enumerate(zip(cuts, sizes))]
        return np.hstack([*parts, np.ones((len(features), 1))])

    w = non_negative_risk_fit(columns(good), columns(rest), prior)
    return QualityModel(cuts, np.split(w[:-1], np.cumsum(sizes)[:-1]), float(w[-1]))


def score_quality(documents: DataFrame, model: QualityModel, keep: tuple[str, ...] = ("doc_id",),
                  threshold: float = 0.3) -> DataFrame:
    """``keep`` columns plus score (0 to 1) and predicted (1 from ``threshold``) per document.

    Null texts count as empty; repeated rows are scored each on their own.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.scores(shape_features(p)) for p in slices(batch.column("text"))]
            scores = np.concatenate([*parts, np.zeros(0)])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(scores),
                 pa.array((scores >= threshold).astype(np.int32))],
                names=[*keep, "score", "predicted"])

    kept = documents.select(*dict.fromkeys([*keep, "text"]))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in
                       documents.select(*keep).schema)
    return kept.mapInArrow(score, f"{schema}, score double, predicted int")


def good_documents(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns."""

    def accepted(column: pa.Array) -> np.ndarray:
        parts = [model.scores(shape_features(p)) for p in slices(column)]
        return np.concatenate([*parts, np.zeros(0)]) >= threshold

    return rows_where(documents, accepted)


def quality_scores(documents: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """doc_id, held_out, score and predicted of every document."""
    return (score_quality(documents, fit_quality(documents, labels, folds))
            .select("doc_id", (fold("doc_id", folds) == F.lit(0)).alias("held_out"),
                    "score", "predicted"))
