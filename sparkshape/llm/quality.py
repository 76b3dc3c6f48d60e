"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are features of the line and of
its two neighbours (shares of letters, capitals, digits and symbols, words that
repeat the one before, length), and what the line before it is. Weights are
trained on lines of a bounded sample of labelled documents
(``SAMPLE_PER_LABEL`` of each label), where each line takes its document's label.

A document's score is the average probability that its lines are good, from the
forward and backward passes, weighted by the length of the lines. Documents are
scored where they are read, without a shuffle.

Defined results: a text that is NULL or empty has one empty line. Without labels
of both kinds every document scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkshape.llm.sampling import fold, labelled_sample
from sparkshape.session import send_package
from sparkshape.sources.files import read_table

SAMPLE_PER_LABEL = 600
STEPS = 150
RATE = 0.1
PENALTY = 1e-3
BATCH_TEXTS = 500  # texts whose lines are scored together


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line that isn't blank, and the lengths of these lines."""
    lines = [x for x in (text or "").split("\n") if x.strip()] or [""]
    rows = []
    for line in lines:
        data = np.frombuffer(line.encode("utf-8", "replace"), np.uint8)
        size = max(1, len(data))
        words = line.split()
        kinds = np.bincount(KIND_OF_BYTE[data], minlength=6) / size
        repeats = sum(map(eq, words, words[1:]))
        rows.append((
            1.0, kinds[CAPITAL] / (kinds[CAPITAL] + kinds[SMALL] + 0.01), kinds[DIGIT], 5 * kinds[SYMBOL], 5 * kinds[MARK],
            repeats / max(1, len(words)), len(set(words)) / max(1, len(words)), len(words) < 4, np.log1p(size) / 10,
            min(2.0, size / max(1, len(words)) / 10),
        ))
    return np.array(rows, np.float64), np.array([max(1, len(x)) for x in lines], np.float64)


OTHER, SMALL, CAPITAL, DIGIT, SYMBOL, MARK = 0, 1, 2, 3, 4, 5
KIND_OF_BYTE = np.zeros(256, np.int64)
KIND_OF_BYTE[list(range(97, 123)) + list(range(128, 256))] = SMALL
KIND_OF_BYTE[65:91] = CAPITAL
KIND_OF_BYTE[48:58] = DIGIT
KIND_OF_BYTE[[ord(c) for c in "#*$%&|<>{}[]\\/=+_~^@"]] = SYMBOL
KIND_OF_BYTE[[ord(c) for c in "!?;:()\"'-"]] = MARK


class Lines:
    """The lines of several texts one after the other, the texts with most lines first."""

    def __init__(self, texts: Sequence[str | None]):
        found = [line_features(t) for t in texts]
        counts = np.array([len(lengths) for _, lengths in found])
        self.order = np.argsort(-counts, kind="stable")
        self.counts = counts[self.order]
        self.starts = np.cumsum(self.counts) - self.counts
        own = np.concatenate([found[i][0] for i in self.order])
        self.lengths = np.concatenate([found[i][1] for i in self.order])
        before, after = np.zeros_like(own), np.zeros_like(own)
        before[1:], after[:-1] = own[:-1], own[1:]
        before[self.starts] = 0
        after[self.starts + self.counts - 1] = 0
        self.features = np.hstack([own, before, after])
        # How many texts have a line at each position: always the first ones.
        self.active = np.searchsorted(-self.counts, -np.arange(self.counts[0]), side="left")

    def by_text(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text's lines, in the order in which the texts came."""
        out = np.empty(len(self.counts))
        out[self.order] = np.add.reduceat(values, self.starts)
        return out


@dataclass
class LineField:
    """Weights of the features for a good line, and of each step from line to line."""

    weights: np.ndarray
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """How likely each line is good, and how often each step is expected in all."""
        score = np.clip(lines.features @ self.weights, -30, 30)
        local = np.stack([np.ones_like(score), np.exp(score)], axis=1)
        step = np.exp(self.steps)
        forward, backward = np.empty_like(local), np.ones_like(local)
        for t, n in enumerate(lines.active):
            at = lines.starts[:n] + t
            here = local[at] * (forward[at - 1] @ step if t else 1)
            forward[at] = here / here.sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(len(lines.active) - 1, 0, -1):
            at = lines.starts[: lines.active[t]] + t
            coming = local[at] * backward[at]
            both = forward[at - 1][:, :, None] * step * coming[:, None, :]
            expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back = coming @ step.T
            backward[at - 1] = back / back.sum(axis=1, keepdims=True)
        good = forward * backward
        return good[:, 1] / good.sum(axis=1), expected

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """The quality of each text: its lines' chances of being good, weighted by length."""
        lines = Lines(texts)
        good, _ = self.marginals(lines)
        return lines.by_text(good * lines.lengths) / lines.by_text(lines.lengths)


def train(texts: Sequence[str | None], labels: Sequence[int]) -> LineField | None:
    """Fit by gradient steps of adapted size (Adam) on the likelihood of the lines' labels."""
    if len(set(labels)) < 2:
        return None
    lines = Lines(texts)
    label = np.repeat(np.array(labels, np.int64)[lines.order], lines.counts)
    inner = np.ones(len(label), bool)
    inner[lines.starts] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[:-1][inner[1:]], label[1:][inner[1:]]), 1)
    # Every document counts alike, however many lines it has, and so do both labels in all.
    documents = np.bincount(labels, minlength=2)
    share = np.repeat(1 / lines.counts, lines.counts) / documents[label] / 2
    model = LineField(np.zeros(lines.features.shape[1]))
    moments = [np.zeros(len(model.weights) + 4), np.zeros(len(model.weights) + 4)]
    for turn in range(1, STEPS + 1):
        good, expected = model.marginals(lines)
        slope = np.concatenate([
            lines.features.T @ ((label - good) * share) - PENALTY * model.weights,
            ((seen - expected) / len(label) - PENALTY * model.steps).ravel(),
        ])
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        move = RATE * moments[0] / (1 - 0.9**turn) / (np.sqrt(moments[1] / (1 - 0.99**turn)) + 1e-8)
        model.weights += move[:-4]
        model.steps += move[-4:].reshape(2, 2)
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality") -> LineField | None:
    """Train on a bounded sample of ``labels``; only the sampled documents come to the driver."""
    chosen = labelled_sample(labels.select(key, label), label, SAMPLE_PER_LABEL, key)
    if chosen.empty:
        return None
    chosen = documents.sparkSession.createDataFrame(chosen, labels.select(key, label).schema)
    rows = documents.select(key, "text").join(F.broadcast(chosen), key).toPandas().sort_values(key)
    return train(rows["text"].tolist(), rows[label].astype(int).tolist())


def score_quality(df: DataFrame, model: LineField | None, text: str = "text") -> DataFrame:
    """All columns of ``df``, with ``score`` (0 to 1) and ``predicted``."""
    send_package(df.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [texts[i : i + BATCH_TEXTS].tolist() for i in range(0, len(texts), BATCH_TEXTS)]
            yield pd.Series(np.concatenate([model.score(p) if model else np.full(len(p), 0.5) for p in parts] or [[]]))

    return df.withColumn("score", score(F.col(text))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


LEARNING_FOLDS, HELD_OUT_FOLD = 3, 1


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of two thirds of them."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), LEARNING_FOLDS) == HELD_OUT_FOLD
    model = fit_quality(documents, labels.where(~held_out))
    return score_quality(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
