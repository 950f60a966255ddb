"""Word statistics on the odd tables compared with plain-Python counts over
the cleaned tokens of each archive entry (copies of an entry share keys)."""

from collections import Counter
from itertools import combinations

import pytest

from logframe.operators import words
from logframe.plans import text_jobs


@pytest.fixture(scope="module")
def entries(spark, data_dir):
    d = f"{data_dir}/odd"
    copies = Counter((r.file_id, r.line_no) for r in spark.read.parquet(f"{d}/log_archive.parquet").select("file_id", "line_no").collect())
    seqs = {}
    for r in text_jobs.clean_tokens(spark, d).distinct().collect():
        seqs.setdefault((r.file_id, r.line_no), {}).setdefault(r.sentence_idx, []).append((r.token_idx, r.token))
    return d, copies, seqs


def test_bigrams(spark, entries):
    d, copies, seqs = entries
    expected = Counter()
    for key, sents in seqs.items():
        for toks in sents.values():
            toks.sort()
            for (_, a), (_, b) in zip(toks, toks[1:]):
                expected[f"{a} {b}"] += copies[key]
    assert {r.bigram: r["count"] for r in text_jobs.bigram_counts(spark, d).collect()} == dict(expected)


def test_cooccurrence_and_document_frequency(spark, entries):
    d, copies, seqs = entries
    pairs, docs = Counter(), Counter()
    for sents in seqs.values():
        found = sorted({t for toks in sents.values() for _, t in toks})
        docs.update(found)
        pairs.update(combinations(found, 2))
    got = {(r.word_a, r.word_b): r.entries for r in text_jobs.word_cooccurrence(spark, d).collect()}
    assert got == dict(pairs)
    freq = {r.word: r.entries for r in text_jobs.word_document_frequency(spark, d).collect()}
    assert freq == dict(docs)


def test_only_pairs_of_shared_words_are_left_to_add_up(spark):
    sets = [(0, ["a", "b", "x"], 2), (1, ["a", "b", "c", "y"], 3), (2, ["p", "q"], 1)]
    complete, parts = words.pairs_of_sets(spark.createDataFrame(sets, "set LONG, words ARRAY<STRING>, weight LONG"))
    assert sorted(map(tuple, parts.collect())) == [("a", "b", 2), ("a", "b", 3)]
    expected = [("a", "c", 3), ("a", "x", 2), ("a", "y", 3), ("b", "c", 3), ("b", "x", 2), ("b", "y", 3), ("c", "y", 3), ("p", "q", 1)]
    assert sorted(map(tuple, complete.collect())) == expected
