"""Toxicity scores by multiple-instance learning.

Only whole documents are labelled, yet toxicity sits in single sentences. Each
sentence gets a probability from its words, and a document is toxic unless
every sentence is harmless (noisy-or). Fitting the document labels through
that rule teaches the sentence scorer, which then points at the sentences.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from logframe.llm.common import remainder_of_four, short_batches

#: Labelled documents the model is fitted on at most.
MAX_TRAINING_DOCUMENTS = 8_000
#: Features the model keeps, those most associated with the labels.
MAX_FEATURES = 3_000
MIN_DOCUMENTS = 5
THRESHOLD = 0.3
#: From this probability on, a sentence is reported as an offending one.
SENTENCE_THRESHOLD = 0.3
EPOCHS = 400
#: Words whose weights a task remembers.
WORDS_KEPT = 100_000

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")
_STEMS = (4, 5, 6)
_RESULT = "struct<score: double, offending: array<struct<start: int, end: int, score: double>>>"


def _features(word: str) -> list[str]:
    """A word and its longer beginnings, which inflected forms share."""
    return [word, *(f"{word[:n]}*" for n in _STEMS if len(word) > n)]


def _instances(text: str) -> list[set[str]]:
    return [set(_WORD.findall(sentence)) for sentence in _SENTENCE.findall(text.lower())]


class _WordWeights(dict):
    """Weights of words, worked out from their features when first asked for."""

    def __init__(self, features: dict[str, float]):
        super().__init__()
        self.features = features

    def __missing__(self, word: str) -> float:
        if len(self) > WORDS_KEPT:
            self.clear()
        weight = self[word] = sum(self.features.get(f, 0.0) for f in _features(word))
        return weight


@dataclass
class ToxicityModel:
    """Feature weights, the sentence bias and the share of labels no sentence explains."""

    weights: dict[str, float]
    bias: float
    leak: float

    def __post_init__(self) -> None:
        self.words = _WordWeights(self.weights)

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's probability, and span and probability of offending sentences."""
        harmless, found, weight = 1 - self.leak, [], self.words.__getitem__
        for sentence in _SENTENCE.finditer(text or ""):
            total = self.bias + sum(map(weight, set(_WORD.findall(sentence[0].lower()))))
            p = 1 / (1 + math.exp(-max(min(total, 30.0), -30.0)))
            harmless *= 1 - p
            if p >= SENTENCE_THRESHOLD:
                found.append((sentence.start(), sentence.end(), p))
        return min(max(1 - harmless, 0.0), 1.0), found


def _association(present: Counter, positive: Counter, n: int, toxic: int) -> list[str]:
    """The features whose documents' labels differ most from the overall rate."""
    rate = toxic / n
    strength = {f: abs(positive[f] - k * rate) / np.sqrt(k * rate * (1 - rate)) for f, k in present.items() if k >= MIN_DOCUMENTS}
    return sorted(strength, key=lambda f: (-strength[f], f))[:MAX_FEATURES]


def fit(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Fit by gradient steps on the noisy-or likelihood; without both labels, a constant."""
    n, toxic = len(labels), sum(labels)
    if toxic in (0, n):
        return ToxicityModel({}, -30.0, toxic / n if n else 0.0)
    present, positive = Counter(), Counter()
    for text, label in zip(texts, labels, strict=True):
        found = {f for w in set(_WORD.findall(text.lower())) for f in _features(w)}
        present.update(found)
        if label:
            positive.update(found)
    names = _association(present, positive, n, toxic)
    at = {f: i for i, f in enumerate(names)}
    sentence, feature, owner = [], [], []
    for doc, text in enumerate(texts):
        for words in _instances(text):
            for f in sorted({at[x] for w in words for x in _features(w) if x in at}):
                sentence.append(len(owner))
                feature.append(f)
            owner.append(doc)
    sentence, feature, owner = (np.array(x, np.int64) for x in (sentence, feature, owner))
    y = np.array(labels, float)
    theta = np.concatenate([np.zeros(len(names)), [-6.0, -3.0]])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, EPOCHS + 1):
        score = np.bincount(sentence, theta[feature], len(owner)) + theta[-2]
        p, leak = 1 / (1 + np.exp(-np.clip(score, -30, 30))), 1 / (1 + np.exp(-theta[-1]))
        harmless = np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), n)) * (1 - leak)
        # d loss / d log(harmless), then the chain rule through each sentence.
        pull = np.where(y == 1, harmless / np.maximum(1 - harmless, 1e-6), -1.0)
        by_sentence = -pull[owner] * p
        grad = np.concatenate([np.bincount(feature, by_sentence[sentence], len(names)), [by_sentence.sum(), -(pull * leak).sum()]])
        grad[:-2] += 0.5 * theta[:-2]
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        theta -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    weights = {f: float(w) for f, w in zip(names, theta, strict=False) if abs(w) > 1e-3}
    return ToxicityModel(weights, float(theta[-2]), float(1 / (1 + np.exp(-theta[-1]))))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on the labelled documents that are not held out.

    At most ``max_documents`` of them are used, those with the smallest hash of
    their id. An id with several labels counts as toxic if one says so; null
    ids, labels and texts are left out.
    """
    usable = labels.where("toxic is not null and doc_id is not null").where(remainder_of_four(F.col("doc_id")) != 2)
    marked = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    there = docs.where("text is not null").select("doc_id", "text")
    chosen = marked.join(there.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = there.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text"), F.first("toxic")).orderBy("doc_id").collect()
    return fit([r[1] for r in rows], [int(r[2] > 0) for r in rows])


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Struct of a text's ``score`` and its ``offending`` sentences by start, end and score.

    The whole text is scored. Null and empty texts have no sentence and get the
    small score of a text without evidence.
    """
    short_batches(SparkSession.active())
    shared = SparkContext.getOrCreate().broadcast(model)

    @pandas_udf(_RESULT)
    def of_batch(texts: pd.Series) -> pd.DataFrame:
        scored = [shared.value.score(t) for t in texts]
        spans = [[{"start": a, "end": b, "score": p} for a, b, p in found] for _, found in scored]
        return pd.DataFrame({"score": np.array([s for s, _ in scored], float), "offending": pd.Series(spans, dtype=object)})

    return of_batch(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, with all their columns."""
    return docs.where(toxicity(train(docs, labels), F.col("text"))["score"] < threshold)
