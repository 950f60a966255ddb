"""Near duplicates by shingle sets against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from logframe.llm import odd_sketches

rng = random.Random(6)
WORDS = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(500)]


def _set(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ").split(" ")
    words = [w for part in words for w in part.replace("\t", "\n").replace("\r", "\n").split("\n") if w]
    return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())


def _edited(words, n):
    words = list(words)
    for at in rng.sample(range(len(words)), n):
        words[at] = rng.choice(WORDS)
    return " ".join(words)


def test_components_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(odd_sketches, "BLOCK", 20)
    families = [rng.choices(WORDS, k=n) for n in (30, 90, 150, 150, 400)]
    texts = [_edited(f, rng.randint(0, max(1, len(f) // 16))) for f in families for _ in range(70)]
    # A chain: each text is close to the next, the ends are far apart.
    chain = [" ".join(families[3])]
    for _ in range(25):
        chain.append(_edited(chain[-1].split(), 2))
    texts += [*chain, None, "", " \t\n", "one", "One", "one two", "one  TWO", "one two three", "É a b", "é a b", "a\xa0b c", *texts[:5]]
    docs = spark.createDataFrame([(3 * i + 1, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("bands", F.lit("clash"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in odd_sketches.near_duplicates(docs).collect()}

    sets = [_set(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    root = [*range(len(sets))]
    for _ in range(len(sets)):
        before = list(root)
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
        if before == root:
            break
    assert got == {3 * i + 1: (len(sets[i]), 3 * root[i] + 1) for i in range(len(sets))}
    assert 20 < len(set(root)) < len(sets) - 100


def test_sketches_never_rule_out_similar_sets():
    random_sets = np.random.default_rng(3)
    for n in (3, 20, 150, 600, 2000, 20_000):
        for _ in range(200):
            common = random_sets.integers(0, 2**64, n, np.uint64)
            extra = int(n * 15 / 85)
            cut = int(random_sets.integers(0, extra + 1))
            own = random_sets.integers(0, 2**64, extra, np.uint64)
            a, b = np.unique(np.append(common, own[:cut])), np.unique(np.append(common, own[cut:]))
            sketches = [np.frombuffer(odd_sketches.odd_sketch(s), np.uint64) for s in (a, b)]
            assert odd_sketches.may_be_similar(np.array([len(a)]), sketches[0], np.array([len(b)]), sketches[1], 0.85).all()


def test_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "a b c"), (None, None), (None, "x")], "doc_id long, text string")
    got = sorted(tuple(r)[:3] for r in odd_sketches.near_duplicates(docs).select(F.coalesce("doc_id", F.lit(-1)), "n_shingles", F.coalesce("component_id", F.lit(-1))).collect())
    assert got == [(-1, 0, -1), (-1, 1, -1), (-1, 1, 5), (5, 1, 5), (5, 1, 5)]
    assert odd_sketches.near_duplicates(docs.limit(0)).count() == 0


def test_texts_within_a_larger_array():
    texts = pa.array(["a b c d", "E f é h", None, "i J k l m"])
    apart = odd_sketches.shingle_sets(pa.array(texts[1:].to_pylist()), 3)
    assert [s.tolist() for s in odd_sketches.shingle_sets(texts[1:], 3)] == [s.tolist() for s in apart]
