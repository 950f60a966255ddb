"""Ranked search against a plain computation of every message's score."""

import math
from collections import Counter

from logframe.operators import search
from logframe.plans import text_jobs


def _cleaned(spark, texts, lexicon, stops):
    """Cleaned words by text, from the tested cleaning chain."""
    from logframe.operators.text import clean_tokens

    rows = clean_tokens(spark.createDataFrame([(t, t) for t in texts], "key string, text string"), "text", ["key"], lexicon, stops).collect()
    words = {}
    for r in rows:
        words.setdefault(r.key, []).append(r.token)
    return words


def test_best_messages_equal_plain_scores(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lexicon, stops, archive = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("lexicon", "stop_words", "log_archive"))
    phrases = ["payment failed", "disk write error", "connection refused", "the", "zebra xylophone"]
    got = {}
    for r in text_jobs.search_log_messages(spark, folder, phrases, top=15).collect():
        got.setdefault(r.phrase, []).append((r["rank"], r.log_message, round(r.score, 9)))

    docs = _cleaned(spark, {r.log_message for r in archive.collect() if r.log_message is not None}, lexicon, stops)
    asked = _cleaned(spark, phrases, lexicon, stops)
    average = sum(map(len, docs.values())) / len(docs)
    holding = Counter(w for words in docs.values() for w in set(words))
    due = {}
    for phrase, words in asked.items():
        scores = {}
        for message, held in docs.items():
            for w in set(words) & set(held):
                f, n = held.count(w), holding[w]
                part = math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(held) / average))
                scores[message] = scores.get(message, 0) + part
        best = sorted(scores, key=lambda m: (-round(scores[m], 9), m))[:15]
        if best:
            due[phrase] = [(i + 1, m, round(scores[m], 9)) for i, m in enumerate(best)]
    assert got.keys() == due.keys() and {"payment failed", "disk write error", "connection refused"} <= due.keys()
    for phrase, rows in due.items():
        assert [(i, m) for i, m, _ in got[phrase]] == [(i, m) for i, m, _ in rows]
        assert all(abs(a[2] - b[2]) < 1e-8 for a, b in zip(got[phrase], rows, strict=True))


def test_an_empty_index_answers_nothing(spark, scratch):
    lexicon, stops = spark.createDataFrame([], "form string, lemma string"), spark.createDataFrame([], "word string, lang string")
    messages = spark.createDataFrame([(None,), ("12 34",)], "log_message string")
    search.build_word_index(messages, lexicon, stops, f"{scratch}/index")
    assert search.search(spark, f"{scratch}/index", ["disk error"], lexicon, stops).count() == 0
