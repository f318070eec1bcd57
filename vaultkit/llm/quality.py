"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own features and those of the lines
next to it.  The probability that a line is good comes from the forward-backward
algorithm; a document's score is the mean over its lines, weighted by length and
calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.common import bounded_sample

THRESHOLD = 0.3
TRAINING_DOCUMENTS = 2_000
ROUNDS, STEPS = 2, 100
BATCH_LINES = 50_000

UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
SYMBOLS = b"#$%&*+/<=>@[\\]^_{|}~"
MARKS = b"!?"
BARS = b"|"
LINE_FEATURES = 10


def line_features(line: bytes) -> tuple[float, ...]:
    """Shares of character classes and repeated words, and the sizes of a line and its words, all scaled to about 1."""
    size = len(line) or 1
    words = line.split()
    count = len(words) or 1
    share = [10 * (len(line) - len(line.translate(None, kind))) / size for kind in (UPPER, DIGITS, SYMBOLS, MARKS, BARS)]
    return (1.0, *share, 5 * sum(map(bytes.__eq__, words, words[1:])) / count, len(set(words)) / count,
            min(len(line) / count, 30) / 10, np.log1p(len(line)) / 10)


def document_lines(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features of a document's lines with those of their neighbours, and the lines' weights."""
    lines = text.split(b"\n")
    own = np.array([line_features(line) for line in lines], np.float32)
    near = np.zeros((len(lines) + 2, LINE_FEATURES), np.float32)
    near[1:-1] = own
    return np.hstack([own, near[:-2], near[2:]]), np.array([len(line) + 1 for line in lines], np.float64)


def chain(scores: np.ndarray, present: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many documents at once.

    ``scores`` (documents x lines) is the log-odds of good from the features,
    ``present`` marks real lines, ``step`` (2 x 2) holds the scores of label
    pairs.  Returns each line's probability of good and the expected label pairs.
    """
    docs, lines = scores.shape
    odds = np.clip(scores, -30, 30)
    seen = np.stack([np.exp(-np.maximum(odds, 0)), np.exp(np.minimum(odds, 0))], axis=2)  # bad, good
    move = np.exp(step - step.max())
    ahead, back = np.empty((docs, lines, 2)), np.ones((docs, lines, 2))
    ahead[:, 0] = seen[:, 0] / seen[:, 0].sum(1, keepdims=True)
    for t in range(1, lines):
        now = (ahead[:, t - 1] @ move) * seen[:, t]
        ahead[:, t] = now / now.sum(1, keepdims=True)
    for t in range(lines - 2, -1, -1):
        now = (seen[:, t + 1] * back[:, t + 1]) @ move.T
        back[:, t] = np.where(present[:, t + 1, None], now / now.sum(1, keepdims=True), 1.0)
    both = ahead * back
    good = both[:, :, 1] / both.sum(2)
    pairs = ahead[:, :-1, :, None] * move * (seen * back)[:, 1:, None, :]
    pairs = pairs / pairs.sum((2, 3), keepdims=True) * present[:, 1:, None, None]
    return good, pairs.sum((0, 1))


def padded(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Documents of different lengths as one array, and which entries are real."""
    sizes = np.array([len(part) for part in parts])
    present = np.arange(sizes.max()) < sizes[:, None]
    out = np.zeros((*present.shape, *parts[0].shape[1:]), parts[0].dtype)
    out[present] = np.concatenate(parts)
    return out, present


@dataclass
class LineModel:
    """Weights of line features and label pairs, and the calibration of document scores."""

    weights: np.ndarray
    step: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def shares(self, docs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Length-weighted mean probability of good lines per document."""
        out, order, at = np.empty(len(docs)), np.argsort([-len(w) for _, w in docs], kind="stable"), 0
        while at < len(docs):
            size = max(1, BATCH_LINES // len(docs[order[at]][1]))
            some = order[at:at + size]
            scores, present = padded([docs[i][0] @ self.weights for i in some])
            weight, _ = padded([docs[i][1] for i in some])
            out[some] = (chain(scores, present, self.step)[0] * weight).sum(1) / weight.sum(1)
            at += size
        return out

    def score(self, docs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.shares(docs) + self.shift, -30, 30)))


def fit(docs: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray) -> LineModel:
    """Learn from documents labelled good (1) or bad (0).

    All lines start with their document's label.  In later rounds the lines of
    bad documents that the model takes for good count as good, except the worst
    line of each.  With labels of one kind or none, every score is that kind's
    share, or 1 without labels.
    """
    weights, step = np.zeros(3 * LINE_FEATURES), np.zeros((2, 2))
    if len(set(good.tolist())) < 2:
        return LineModel(weights, step, 0.0, -30.0 if len(good) and not good[0] else 30.0)
    sizes = np.array([len(weight) for _, weight in docs])
    doubling = np.frexp(sizes)[1]  # documents of similar length are padded together, to less than twice their lines
    alike = [np.flatnonzero(doubling == power) for power in np.unique(doubling)]
    batches = [(np.concatenate([docs[i][0] for i in some]), padded([docs[i][1] for i in some])[1], good[some, None]) for some in alike]
    labels = [np.where(present, kind, 0).astype(float) for _, present, kind in batches]
    for _ in range(ROUNDS):
        first, second = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
        found = sum(np.array([[(present[:, 1:] * (label[:, :-1] == a) * (label[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
                    for (_, present, _), label in zip(batches, labels))
        for n in range(1, STEPS + 1):  # Adam on the log-likelihood
            missed, pairs = np.zeros(len(weights)), np.zeros((2, 2))
            for (features, present, _), label in zip(batches, labels):
                scores = np.zeros(present.shape)
                scores[present] = features @ weights
                likely, linked = chain(scores, present, step)
                missed, pairs = missed + (label - likely)[present] @ features, pairs + linked
            slope = np.concatenate([missed / sizes.sum() - 1e-4 * weights, ((found - pairs) / sizes.sum() - 1e-4 * step).ravel()])
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
            change = 0.1 * (first / (1 - 0.9 ** n)) / (np.sqrt(second / (1 - 0.99 ** n)) + 1e-8)
            weights, step = weights + change[:-4], step + change[-4:].reshape(2, 2)
        for k, (features, present, kind) in enumerate(batches):
            alone = np.full(present.shape, np.inf)
            alone[present] = features @ weights
            worst = alone == alone.min(1, keepdims=True)
            labels[k] = np.where(present & ((kind == 1) | ((alone > 0) & ~worst)), 1.0, 0.0)
    model = LineModel(weights, step)
    share, slope, shift = model.shares(docs), 1.0, 0.0
    for _ in range(30):  # Newton steps of a logistic regression on the share of good lines
        p = 1 / (1 + np.exp(-np.clip(slope * share + shift, -30, 30)))
        w = p * (1 - p)
        hessian = np.array([[(w * share ** 2).sum() + 0.01, (w * share).sum()], [(w * share).sum(), w.sum() + 0.01]])
        gradient = np.array([((good - p) * share).sum() - 0.01 * slope, (good - p).sum() - 0.01 * shift])
        slope, shift = np.array([slope, shift]) + np.linalg.solve(hessian, gradient)
    return LineModel(weights, step, float(slope), float(shift))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", *,
          max_documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the model on at most ``max_documents`` labelled documents of any length."""
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("good")).where("good in (0, 1)")
    sample = bounded_sample(known, "doc_id", max_documents).dropDuplicates(["doc_id"])
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(
        F.broadcast(sample), "doc_id")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [document_lines(text.encode()) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype(str), "good": batch["good"],
                                "features": [lines.tobytes() for lines, _ in done],
                                "weight": [weight.tobytes() for _, weight in done]})

    found = rows.mapInPandas(features, "doc_id string, good int, features binary, weight binary").collect()
    found.sort(key=lambda r: (r["doc_id"], r["good"], bytes(r["features"])))
    return fit([(np.frombuffer(r["features"], np.float32).reshape(-1, 3 * LINE_FEATURES), np.frombuffer(r["weight"]))
                for r in found], np.array([r["good"] for r in found]))


def score(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row; a null text counts as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score([document_lines(text) for text in texts]) if len(texts) else [], dtype="float64")

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).alias("doc_id"), scored(text).alias("score"))


def drop_bad(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text",
             threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""

    @F.pandas_udf("boolean")
    def kept(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score([document_lines(text) for text in texts]) >= threshold if len(texts) else [], dtype="bool")

    return docs.where(kept(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))
