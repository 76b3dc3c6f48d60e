"""Language identification by averaged embeddings of hashed subwords.

A text is the bag of its letter groups: one to three neighbouring letters, word
ends included, each hashed to one of ``BUCKETS`` rows of an embedding table. The
average of these embeddings goes through a linear softmax. Both tables are
trained together by stochastic gradient descent on a bounded sample of labelled
documents (``SAMPLE_PER_LANGUAGE`` of each language). Since averaging and the
linear layer commute, a trained model is one table with a score per bucket and
language, and a text costs one lookup per letter group.

A part of the sample that the training never sees calibrates the model: a
temperature makes the probabilities honest. A text is rejected if no language
reaches half of the probability that nearly all (``KEPT_SHARE``) of those documents
reach, or if too many of its letter groups are rare in the language found, more than
in nearly all of those documents. The second rule finds texts in languages that were
not learned: the softmax alone gives them to the most similar one, often without a doubt.

Defined results: a text that is NULL or has no letter is ``und`` with score 0
and is rejected. Without any labelled row every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkshape.llm.sampling import fold, labelled_sample
from sparkshape.llm.tokens import LETTER, char_kinds
from sparkshape.session import send_package
from sparkshape.sources.files import read_table

BUCKETS = 1 << 15
DIMENSIONS = 16
SAMPLE_PER_LANGUAGE = 400
EPOCHS = 8
STEP = 0.5
KEPT_SHARE = 0.998
FAMILIAR_SHARE = 0.08  # a letter group is rare in a language if fewer of its texts hold it
FAMILIAR_START = 50  # familiar groups added to every text, so that one odd word doesn't decide a short one
STRANGE_ROOM = 2  # how far a text may pass the share of rare groups that 99 in 100 documents keep to
ALWAYS_ALLOWED = 0.15  # share of rare groups that never counts against a text: small samples show too little of it
UNKNOWN = "und"


def subwords(text: str | None) -> np.ndarray:
    """The bucket of every group of one to three letters of a text, repeats included."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = char_kinds()[codes] == LETTER
    if not letter.any():
        return np.zeros(0, np.int64)
    # Everything between two words counts as one space.
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes = np.where(letter, codes, 32)[keep].astype(np.uint64)
    groups = [codes[codes != 32]]
    for size in (2, 3):
        mixed = codes[size - 1 :].copy()
        for back in range(1, size):
            mixed = mixed * np.uint64(0x9E3779B1) + codes[size - 1 - back : len(codes) - back]
        groups.append(mixed * np.uint64(2) + np.uint64(size & 1))
    every = np.concatenate(groups) * np.uint64(0x9E3779B97F4A7C15)
    return (every >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


@dataclass
class LanguageModel:
    """Languages, the score of every bucket for each of them, and the calibration."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0
    familiar: np.ndarray | None = None
    most_strange: float = 1.0

    def logits(self, buckets: np.ndarray) -> np.ndarray:
        return self.scores[buckets].mean(axis=0) + self.bias

    def strangeness(self, buckets: np.ndarray, language: int) -> float:
        """The share of a text's letter groups that are rare in a language."""
        return float((~self.familiar[language, buckets]).sum() / (len(buckets) + FAMILIAR_START))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether the model stands by it."""
        buckets = subwords(text)
        if not len(buckets) or not self.languages:
            return UNKNOWN, 0.0, False
        chances = softmax(self.logits(buckets) / self.temperature)
        best = int(chances.argmax())
        accepted = chances[best] >= self.least and self.strangeness(buckets, best) <= self.most_strange
        return self.languages[best], float(chances[best]), bool(accepted)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str | None], labels: list[str]) -> LanguageModel:
    """Fit the embeddings and the softmax, then calibrate on every fifth text."""
    languages = sorted(set(labels))
    known = [(b, languages.index(y)) for t, y in zip(texts, labels) if len(b := subwords(t))]
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    rng.shuffle(known)
    held, fitted = known[::5], [(*np.unique(b, return_counts=True), y) for i, (b, y) in enumerate(known) if i % 5]
    for epoch in range(EPOCHS):
        rate = STEP * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(fitted)):
            buckets, counts, y = fitted[i]
            share = counts / counts.sum()
            mean = share @ vectors[buckets]
            error = softmax(mean @ weights + bias)
            error[y] -= 1
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
            vectors[buckets] -= rate * np.outer(share * len(share) ** 0.5, back)
    texts_with, texts = np.zeros((len(languages), BUCKETS), np.int64), np.zeros((len(languages), 1))
    for buckets, _, y in fitted:
        texts_with[y, buckets] += 1
        texts[y] += 1
    familiar = texts_with >= np.maximum(1, FAMILIAR_SHARE * texts)
    model = LanguageModel(languages, (vectors @ weights).astype(np.float32), bias, familiar=familiar)
    if held:
        logits, ys = np.array([model.logits(b) for b, _ in held]), np.array([y for _, y in held])
        row = np.arange(len(ys))
        loss = {t: -np.log(softmax(logits / t)[row, ys] + 1e-12).mean() for t in np.geomspace(0.2, 5, 25)}
        model.temperature = float(min(loss, key=loss.get))
        chances = softmax(logits / model.temperature)
        right = chances.max(axis=1)[chances.argmax(axis=1) == ys]
        # Half of the level that nearly all right answers reach, so that clean texts stay clear of it.
        model.least = float(np.quantile(right, 1 - KEPT_SHARE) / 2) if len(right) else 0.0
        usual = np.quantile([model.strangeness(b, y) for b, y in held], 0.99)
        model.most_strange = max(ALWAYS_ALLOWED, float(STRANGE_ROOM * usual))
    return model


def fit_languages(df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Train on a bounded sample of the rows of ``df`` that have a language."""
    rows = df.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("y"))
    sample = labelled_sample(rows, "y", SAMPLE_PER_LANGUAGE, "k")
    return train(sample["t"].tolist(), sample["y"].tolist())


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """All columns of ``df``, with ``lang_pred``, ``score`` and ``accepted``."""
    send_package(df.sparkSession)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang_pred", "score", "accepted"])

    found = df.withColumn("__language", predict(F.col(text)))
    return found.select(*[F.col(f"`{c}`") for c in df.columns], "__language.*")


LEARNING_FOLDS, HELD_OUT_FOLD = 4, 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that learned from three quarters of them."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), LEARNING_FOLDS) == HELD_OUT_FOLD
    model = fit_languages(documents.where(~held_out))
    return identify(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def keep_identified(documents: DataFrame) -> DataFrame:
    """Only the documents whose language the model stands by, with their columns unchanged."""
    found = identify(documents, fit_languages(documents))
    return found.where("accepted").select(documents.columns)
