"""Phrases and their scores against a plain count of all phrases."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from logframe.llm import collocations


def _plain(rows, least, top):
    counts, longest = {}, {}
    for text, lang in rows:
        n = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, n in counts.items():
        found = []
        for phrase, a in n.items():
            if len(phrase) == 1 or a < least:
                continue
            around = [m for other, m in n.items() if len(other) == 3 > len(phrase) and phrase in (other[:2], other[1:]) and m >= least]
            if any(100 * m >= 50 * a for m in around):
                continue
            score, k = min((10**6 * a * a // (n[phrase[:k]] * n[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), n[phrase[:k]], n[phrase[k:]]))
        total = sum(m for phrase, m in n.items() if len(phrase) == 1)
        longest[lang] = [(lang, i + 1, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(row for rows in longest.values() for row in rows)


def _rows(rng, n):
    words = ["the", "The", "of", "new", "york", "times", "a", "é", "İ", "\x1c", "don't", "|", "—", *"bcdefghij"]
    for _ in range(n):
        parts = [rng.choice(["new york times", "in spite of", rng.choice(words)]) + rng.choice([" ", "  ", "\t", " ", " ", ". ", ",", "\n", "\r\n"]) for _ in range(rng.randint(0, 60))]
        yield "".join(parts), rng.choice(["en", "de", None, "und"])


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    rows = [*_rows(random.Random(4), 400), (None, "en"), ("", None), (" ", "xx"), ("...", "xx"), ("the of " * 3000, "de")]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("word", F.lit("clash"))
    got = sorted(tuple(r) for r in collocations.collocations(docs, top=50).collect())
    assert got == _plain(rows, 10, 50) and len(got) > 100
    # The same when every word's stripe is dealt to several tasks or none is.
    for share in (0, 2):
        monkeypatch.setattr(collocations, "HOT_SHARE", share)
        assert sorted(tuple(r) for r in collocations.collocations(docs, top=50).collect()) == got


def test_no_phrases(spark):
    docs = spark.createDataFrame([("a b", "en")], "text string, lang string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_texts_within_a_larger_array():
    texts, langs = pa.array(["Ab é, c", "The new York", None, "of É x. The new"]), pa.array(["a", "b", None, "b"])
    apart = collocations.stripes_of(pa.array(texts[1:].to_pylist()), pa.array(langs[1:].to_pylist()), set())
    assert collocations.stripes_of(texts[1:], langs[1:], set()).equals(apart)
