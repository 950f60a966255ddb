"""Two tokenizers over the same texts, against a plain walk over their libraries' tokens."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logframe.llm import alignment
from logframe.llm.bpe import byte_symbols

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", None, " ", "  a", "a  b \n c", "it's ''s I'll", "x<|endoftext|> y", "日本語 😀", "a\x85b　c", "a" * 5000, "Ünï 12 ½", " end ", "a ", "a\n b", "a \nb", "x\x00y", "a▁b c", "<0x41> </s>", "\t x  \t y", "a\r\n b \x1cc"]


def _plain_groups(texts):
    """Each text's groups as lists of A ids and B ids, found by comparing joined bytes."""
    a_side, b_side = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    a_side.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(byte_symbols())}
    for text in texts:
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
            yield []
            continue
        a_ends = dict(zip(np.cumsum([*map(len, a_bytes)]).tolist(), range(1, len(a) + 1), strict=True))
        b_ends = dict(zip(np.cumsum([*map(len, b_bytes)]).tolist(), range(1, len(b) + 1), strict=True))
        cuts = [(0, 0), *((a_ends[e], b_ends[e]) for e in sorted(a_ends.keys() & b_ends.keys()))]
        yield [(a[i:k], b[j:m]) for (i, j), (k, m) in zip(cuts, cuts[1:], strict=False)]


def test_groups_links_and_counts_equal_a_plain_walk(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab \n\t.'1é😀 s,", k=rng.randint(0, 40))) for _ in range(400)]
    texts += [" ".join(rng.choices(["tokens", "Überall", "of", "the", "año", "x9"], k=3000)), *ODD[-4:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("links", F.lit("clash"))
    linked = docs.select("doc_id", alignment.align_links(F.col("text"), BYTE_LEVEL, PIECES).alias("x")).select("doc_id", "x.*")
    counts = alignment.link_counts(linked, "links")
    got = {r.doc_id: r for r in linked.select("*", alignment.link_strength(F.col("links"), counts).alias("s")).collect()}
    lists = {r.doc_id: r.x for r in docs.select("doc_id", alignment.align(F.col("text"), BYTE_LEVEL, PIECES).alias("x")).collect()}

    plain = list(_plain_groups(texts))
    pairs = Counter((a[-1], b[-1]) for groups in plain for a, b in groups)
    best = {b: max(n for (_, other), n in pairs.items() if other == b) for b in {b for _, b in pairs}}
    assert {(r.link >> 32, r.link & 0xFFFFFFFF): r.n for r in counts.collect()} == pairs
    for i, groups in enumerate(plain):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        links = [(a[-1], b[-1]) for a, b in groups]
        row = got[i]
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert [(x >> 32, x & 0xFFFFFFFF) for x in row.links] == links
        assert tuple(row.s) == (sum(pairs[x] == best[x[1]] for x in links), sum(pairs[x] for x in links))
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if groups else ""), texts[i]
        assert tuple(lists[i]) == ([x for a, _ in groups for x in a], [x for _, b in groups for x in b], [len(a) for a, _ in groups], [len(b) for _, b in groups])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    linked = docs.select(alignment.align_links(F.col("text"), BYTE_LEVEL, PIECES).alias("x")).select("x.*")
    assert linked.select(alignment.link_strength(F.col("links"), alignment.link_counts(linked, "links"))).count() == 0


def test_long_texts_are_walked_in_stretches():
    rng = np.random.default_rng(2)
    a_ends, b_ends = (np.union1d(rng.integers(1, 50_000, 12_000), [30_000, 50_000]) for _ in range(2))
    a_cut, b_cut = alignment.common_ends(a_ends, b_ends, np.array([30_000, 50_000]))
    assert (a_ends[a_cut] == np.intersect1d(a_ends, b_ends)).all() and (b_ends[b_cut] == a_ends[a_cut]).all()


def test_texts_within_a_larger_array():
    with open(BYTE_LEVEL, encoding="utf-8") as definition, open(PIECES, "rb") as model:
        pair = alignment.TokenizerPair(definition.read(), model.read())
    texts = pa.array(ODD)
    assert pair.align(texts[5:]).equals(pair.align(pa.array(ODD[5:])))
