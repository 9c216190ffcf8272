"""Quality classifier learnt from trusted good documents and unlabelled text.

Positive-unlabelled learning: only good documents carry a label that is used for
the loss; the rest of the corpus is a mixture in which a known share, the class
prior, is good as well. A linear model over text features minimises the
non-negative unbiased estimate of its risk.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.tasks import map_batches

#: Features: frequencies of byte values and of hashed byte pairs, then shape measures.
SINGLES, PAIRS, SHAPES = 256, 256, 6
FEATURES = SINGLES + PAIRS + SHAPES


class QualityModel(NamedTuple):
    """A linear model over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that a document is good, per row."""
        margin = (features - self.mean) / self.scale @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def features(text: str) -> np.ndarray:
    """Features of one whole text; zeros for an empty one."""
    row = np.zeros(FEATURES, np.float32)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    words = text.split()
    if not words:
        return row
    for a in range(0, len(data), 1 << 20):  # in steps, so that very long texts need no more memory
        part = data[a:a + (1 << 20) + 1]
        row[:SINGLES] += np.bincount(part[: 1 << 20], minlength=SINGLES)
        pairs = (part[:-1] * np.uint16(37) + part[1:]) % np.uint16(PAIRS)
        row[SINGLES:SINGLES + PAIRS] += np.bincount(pairs, minlength=PAIRS)
    row[:SINGLES + PAIRS] = np.sqrt(row[:SINGLES + PAIRS] / len(data))
    lines = [line for line in text.split("\n") if line.strip()]
    row[SINGLES + PAIRS:] = (
        np.log1p(len(words)), np.log1p(len(data) / len(words)), (len(set(words)) / len(words)) ** 0.5,
        len(set(words)) / len(words) ** 0.75, len(set(lines)) / max(1, len(lines)), np.log1p(len(words) / max(1, len(lines))))
    return row


def fit(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-3) -> QualityModel:
    """Minimise the non-negative risk of a linear model with the logistic loss.

    The risk of calling bad documents good is that of the mixture less the part
    that its good documents explain. An estimate below zero means that the model
    has begun to fit single documents; those steps only undo that.
    """
    mean, scale = mixed.mean(0), mixed.std(0) + 0.05 * mixed.std() + 1e-6
    p, u = (good - mean) / scale, (mixed - mean) / scale
    theta, moment, square = np.zeros(p.shape[1] + 1), 0.0, 0.0
    p, u = (np.hstack([x, np.ones((len(x), 1))]).astype(np.float32) for x in (p, u))
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, steps + 1):
        on_good, on_mixed = p @ theta, u @ theta
        as_good = -prior * (sigmoid(-on_good) @ p) / len(p)
        as_bad = (sigmoid(on_mixed) @ u) / len(u) - prior * (sigmoid(on_good) @ p) / len(p)
        risk = np.logaddexp(0, on_mixed).mean() - prior * np.logaddexp(0, on_good).mean()
        gradient = (as_good + as_bad if risk >= 0 else -as_bad) + decay * np.append(theta[:-1], 0)
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta = theta - rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(mean, scale, theta[:-1], float(theta[-1]), prior)


def _feature_rows(rows: DataFrame) -> np.ndarray:
    """Features of all texts of a bounded sample, on the driver."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = batch.column(1)
            packed = pa.array([features(t).tobytes() for t in batch.column(0).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([good, packed], ["good", "features"])

    found = map_batches(rows, extract, "good boolean, features binary").toArrow()
    matrix = np.frombuffer(b"".join(found["features"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return matrix, np.array(found["good"].to_pylist(), bool)


def train(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "quality", samples: int = 8000) -> QualityModel:
    """Fit the model on at most about ``samples`` good and ``samples`` unlabelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label``; only rows
    where ``learn`` (over ``doc_id``) holds are used from either. The class prior is
    the share of good documents among the labelled rows of that part whose document
    is in ``docs``, kept between 5% and 95%: labels of documents that were removed
    earlier say nothing about the mixture. Without good documents every document
    scores the prior.
    """
    known = labels.where(learn & F.col(label).isNotNull()).join(docs.select("doc_id"), "doc_id", "left_semi").select(
        "doc_id", F.col(label).cast("int").alias("label"))
    n, good = known.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
    prior = min(0.95, max(0.05, good / n)) if n else 0.5
    trusted = known.where("label = 1").sample(fraction=min(1.0, samples / max(1, good)), seed=1).select("doc_id").distinct()
    part = docs.where(learn).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    mixture = part.sample(fraction=min(1.0, samples / max(1, docs.count())), seed=2).select("text", F.lit(False).alias("good"))
    positive = part.join(F.broadcast(trusted), "doc_id").select("text", F.lit(True).alias("good"))
    rows, is_good = _feature_rows(positive.unionByName(mixture))
    if not is_good.any() or is_good.all():
        zero = np.zeros(FEATURES)
        return QualityModel(zero, zero + 1, zero, float(np.log(prior / (1 - prior))), prior)
    return fit(rows[is_good], rows[~is_good], prior)


def score_documents(docs: DataFrame, model: QualityModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Columns ``keep`` and ``score``, the chance that a whole text is good; NULL texts count as empty."""
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("_text"), *[F.col(f"`{c}`") for c in keep])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.array([features(t) for t in batch.column(0).to_pylist()], np.float32).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(model.score(matrix).astype(float))], [*keep, "score"])

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[1:])
    return map_batches(rows, score, kept + "score double")
