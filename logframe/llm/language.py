"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit of the code a binary classifier
over character n-grams says which of two sets of languages a text belongs to;
the languages whose codewords come nearest to the predicted bits, weighted by
how reliable each classifier is, win. A narrow win is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import regex
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from logframe.llm.common import remainder_of_four, short_batches

UNDETERMINED = "und"
#: Labelled documents of each language the classifiers are fitted on, on average at most.
DOCUMENTS_PER_LANGUAGE = 400
#: Hash buckets of the n-grams of one to three characters.
BUCKETS = 1 << 12
#: Up to so many languages get every possible division into two sets as a bit.
EXHAUSTIVE = 6
#: A text is ambiguous if the best language is not this much likelier than the second.
AMBIGUOUS_MARGIN = 0.2
STEPS = 150
#: Characters counted at once, which bounds memory for very long texts.
CHARACTERS_AT_ONCE = 1 << 20

_LETTER = regex.compile(r"\p{L}")
_RESULT = "struct<lang: string, score: double, ambiguous: boolean>"


def codewords(n: int) -> np.ndarray:
    """A code of -1 and 1 for n classes: one row a class, one column a classifier."""
    if n <= EXHAUSTIVE:
        bits = np.array(list(product((-1, 1), repeat=n - 1))[:-1], np.int8).reshape(-1, n - 1)
        return np.hstack([np.ones((len(bits), 1), np.int8), bits]).T
    length, random = int(np.ceil(10 * np.log2(n))), np.random.default_rng(0)
    best, apart = None, -1
    for _ in range(200):
        code = random.choice(np.array([-1, 1], np.int8), (n, length))
        distance = (length - code.astype(int) @ code.T) // 2
        least = (distance + length * np.eye(n, dtype=int)).min()
        if least > apart and (np.abs(code.sum(axis=0)) < n).all():
            best, apart = code, least
    return best


def ngram_profile(text: str) -> np.ndarray:
    """Square-rooted shares of the text's hashed n-grams of one to three characters."""
    counts = np.zeros(BUCKETS)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    for start in range(0, len(codes), CHARACTERS_AT_ONCE):
        part = codes[start : start + CHARACTERS_AT_ONCE + 2]
        mixed = np.zeros(len(part), np.uint32)
        for length in range(1, 4):
            if len(part) < length:
                break
            mixed = mixed[: len(part) - length + 1] * np.uint32(0x01000193) + part[length - 1 :] + np.uint32(length)
            own = mixed[:CHARACTERS_AT_ONCE]
            counts += np.bincount((own * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1))


@dataclass
class LanguageModel:
    """Languages, their codewords and the linear classifier of each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability from 0 to 1, and whether another comes close."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        margins = ngram_profile(text) @ self.weights[:-1] + self.weights[-1]
        losses = np.log1p(np.exp(-np.clip(self.code * margins, -30, 30))) @ self.reliability
        likelihood = np.exp(losses.min() - losses)
        likelihood /= likelihood.sum()
        second, best = np.argsort(likelihood, kind="stable")[-2:]
        return self.languages[best], float(likelihood[best]), bool(likelihood[best] - likelihood[second] < AMBIGUOUS_MARGIN)


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fit one logistic classifier for each bit of the code."""
    names = sorted(set(languages))
    if len(names) < 2:
        return LanguageModel(names, np.ones((len(names), 0)), np.zeros((BUCKETS + 1, 0)), np.zeros(0))
    code = codewords(len(names))
    at = {name: i for i, name in enumerate(names)}
    wanted = code[[at[x] for x in languages]].astype(np.float32)
    x = np.ones((len(texts), BUCKETS + 1), np.float32)
    for i, text in enumerate(texts):
        x[i, :-1] = ngram_profile(text)
    share = np.bincount([at[x] for x in languages]) * len(names)
    each = (len(texts) / share)[[at[x] for x in languages]][:, None].astype(np.float32)
    weights = np.zeros((BUCKETS + 1, code.shape[1]), np.float32)
    speed = np.zeros_like(weights)
    for _ in range(STEPS):
        pull = each * wanted / (1 + np.exp(wanted * (x @ weights)))
        speed = 0.9 * speed + x.T @ pull / len(texts) - 1e-5 * weights
        weights += 2.0 * speed
    right = ((x @ weights) * wanted > 0).mean(axis=0)
    return LanguageModel(names, code, weights.astype(float), right / right.mean())


def train(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on documents with a known language that are not held out.

    Each language gives about ``per_language`` documents, or all it has: those
    whose hashed id falls under the language's sampling rate.
    """
    usable = docs.where("lang is not null and text is not null and doc_id is not null").where(remainder_of_four(F.col("doc_id")) != 2)
    counts = usable.groupBy("lang").count()
    rate = F.lit(float(per_language)) / F.col("count")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    chosen = usable.select("doc_id", "lang", "text").join(F.broadcast(counts), "lang").where(chance < rate)
    rows = chosen.select("lang", "text").orderBy("doc_id", "lang", "text").collect()
    return fit([r.text for r in rows], [r.lang for r in rows])


def language(model: LanguageModel, text: Column) -> Column:
    """Struct of a text's ``lang``, the ``score`` of that choice and ``ambiguous``.

    The whole text is read. A null text, or one without a letter, is ``und``
    with score 0; so is every text if no language could be learned.
    """
    short_batches(SparkSession.active())
    shared = SparkContext.getOrCreate().broadcast(model)

    @pandas_udf(_RESULT)
    def of_batch(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.predict(t) for t in texts]
        return pd.DataFrame(found, columns=["lang", "score", "ambiguous"]).astype({"score": float, "ambiguous": bool})

    return of_batch(text)
