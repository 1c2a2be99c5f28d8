"""Tell good documents from bad ones with a regularised quadratic discriminant."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.llm.text_stats import STATS, text_stats
from ledgerlens.llm.word_table import text_parts

FEATURES = ("upper", "symbols", "marks", "bars", "stops", "repeats", "distinct", "words")


def features(stats: np.ndarray) -> np.ndarray:
    """Document statistics on scales where classes look bell-shaped: roots of shares, logs of sizes."""
    value = dict(zip(STATS, stats.T, strict=True))
    chars, words = value["chars"] + 20, value["words"] + 5
    roots = [np.sqrt(value[c] / chars) for c in ("upper", "symbols", "marks", "bars", "stops")]
    return np.stack(
        [*roots, np.sqrt(value["repeats"] / words), np.log((value["distinct"] + 5) / words), np.log(words)], axis=1
    )


@dataclass(frozen=True)
class Gaussian:
    """A class's density: mean, Cholesky factor of its covariance, log determinant's half."""

    mean: np.ndarray
    factor: np.ndarray
    half_log_det: float

    @classmethod
    def fit(cls, n: float, sums: np.ndarray, products: np.ndarray, shrinkage: float) -> Gaussian:
        """From the class's size, sums and sums of products; the covariance shrinks towards a sphere."""
        mean = sums / n
        covariance = products / n - np.outer(mean, mean)
        sphere = np.eye(len(mean)) * max(np.trace(covariance) / len(mean), 1e-6)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * sphere)
        return cls(mean, factor, float(np.log(np.diag(factor)).sum()))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        """Up to a constant: half the squared Mahalanobis distance and the determinant."""
        return -0.5 * (np.linalg.solve(self.factor, (x - self.mean).T) ** 2).sum(axis=0) - self.half_log_det


def _moments(rows: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Size, sums and sums of products of the features of each class, added up on the executors."""
    k = len(FEATURES)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    x = [F.col("x")[i] for i in range(k)]
    sums = [F.sum(c) for c in x] + [F.sum(x[i] * x[j]) for i, j in pairs]
    found = {}
    for row in rows.groupBy("label").agg(F.count("*").alias("n"), F.array(*sums).alias("sums")).collect():
        products = np.zeros((k, k))
        for (i, j), value in zip(pairs, row.sums[k:], strict=True):
            products[i, j] = products[j, i] = value
        found[row.label] = row.n, np.array(row.sums[:k]), products
    return found


def _calibrate(bins: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Slope and offset of the logistic curve from a log-density scale to the share of good documents."""
    at, bad, good = (np.array(c, float) for c in zip(*bins, strict=True))
    high, low = (good.sum() + 1) / (good.sum() + 2), 1 / (bad.sum() + 2)
    weight, slope, offset = np.array([bad.sum(), good.sum()]).max() / np.array([bad.sum(), good.sum()]), 0.0, 0.0
    n, hits = bad * weight[0] + good * weight[1], bad * weight[0] * low + good * weight[1] * high
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * at + offset, -30, 30)))
        w = n * p * (1 - p)
        gradient = np.array([((hits - n * p) * at).sum() - 1e-3 * slope, (hits - n * p).sum()])
        hessian = np.array([[(w * at * at).sum() + 1e-3, (w * at).sum()], [(w * at).sum(), w.sum() + 1e-9]])
        step = np.clip(np.linalg.solve(hessian, gradient), -2, 2)
        slope, offset = slope + step[0], offset + step[1]
        if np.abs(step).max() < 1e-6:
            break
    return float(slope), float(offset)


@dataclass(frozen=True)
class QualityModel:
    """Densities of bad and good documents, and the logistic curve over their difference.

    Without densities every document has the score ``share``.
    """

    share: float
    bad: Gaussian | None = None
    good: Gaussian | None = None
    curve: tuple[float, float] = (1.0, 0.0)

    def compare(self, x: np.ndarray) -> np.ndarray:
        """Log density of good documents less that of bad ones, drawn together at both ends."""
        return np.arcsinh(self.good.log_density(x) - self.bad.log_density(x))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score between 0 and 1 of every whole text; higher is likelier good."""
        if self.good is None:
            return np.full(len(texts), self.share)
        slope, offset = self.curve
        return 1 / (1 + np.exp(-(slope * self.compare(features(text_stats(texts))) + offset)))


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, *, shrinkage: float = 0.02) -> QualityModel:
    """Learn good and bad documents from all labelled rows of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad, null unknown); only
    rows where ``learn``, a condition on ``doc_id``, holds are learned from.
    Each class becomes a normal density over transformed statistics of the
    text, with a covariance shrunk towards a sphere; its Cholesky factor is
    kept. A logistic curve that weighs both classes alike maps the difference
    of the log densities, from Mahalanobis distances, to a score. If either
    class has fewer than two documents, every score is the smoothed share of
    good labels.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            x = features(text_stats(batch.column("text")))
            edges = pa.array(np.arange(0, x.size + 1, len(FEATURES), dtype=np.int32))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.ListArray.from_arrays(edges, pa.array(x.ravel()))], names=["doc_id", "x"]
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {doc_id}, x array<double>")
    labels = labels.where(F.col("label").isin(0, 1)).select("doc_id", "label")
    labels = labels if learn is None else labels.where(learn)
    measured = stored(measured.join(labels, "doc_id").select("label", "x"), "features")
    moments = _moments(measured)
    sizes = [moments.get(c, (0,))[0] for c in (0, 1)]
    share = (sizes[1] + 1) / (sum(sizes) + 2)
    if min(sizes) < 2:
        return QualityModel(share)
    model = QualityModel(share, *(Gaussian.fit(*moments[c], shrinkage) for c in (0, 1)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.record_batch([batch.column("label"), pa.array(model.compare(x))], names=["label", "ratio"])

    compared = measured.mapInArrow(compare, f"label {measured.schema['label'].dataType.simpleString()}, ratio double")
    bins = compared.groupBy(F.round("ratio", 1).alias("at"))
    bins = bins.agg(F.count_if(F.col("label") == 0).alias("bad"), F.count_if(F.col("label") == 1).alias("good"))
    return replace(model, curve=_calibrate([tuple(r) for r in bins.collect()]))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``. Null and empty texts count as texts without words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            columns = [batch.column("doc_id"), pa.array(model.scores(batch.column("text")))]
            yield pa.record_batch(columns, names=["doc_id", "score"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {doc_id}, score double")


def good_documents(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores ``least`` or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            yield batch.filter(pa.array(model.scores(batch.column("text")) >= least))

    return docs.mapInArrow(keep, docs.schema)
