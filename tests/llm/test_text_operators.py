"""Operators on texts against plain versions, with null, empty, repeated and long rows."""

import itertools
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logframe.llm import bpe, decontaminate, language, lines, personal_data, range_coder, simhash, token_files, toxicity

random.seed(3)
WORDS = ["".join(random.choices("abcdefghijklmnop", k=random.randint(2, 9))) for _ in range(400)]


def _text(n):
    return " ".join(random.choices(WORDS, k=n))


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# near copies


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_covering_masks_leave_out_every_pair_of_bits():
    masks = simhash.covering_masks()
    assert all(any(not (m >> a | m >> b) & 1 for m in masks) for a in range(64) for b in range(64))


def test_near_duplicates_equal_all_pairs_of_fingerprints(spark):
    base = [_text(300) for _ in range(12)]
    texts = [None, "", " \t", "one", "One two", *base, *base[:3]]
    texts += [t.replace(" ", "  ", 1) for t in base[:2]] + [f"{t} {w}" for t in base for w in random.sample(WORDS, 6)]
    found = simhash.near_duplicates(_docs(spark, texts).withColumn("fp", F.lit(1)), 3, 2).collect()
    prints = {i: _plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fp % 2**64 for r in found} == prints
    root = {i: i for i in prints}
    for _ in range(len(texts)):
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in found} == root
    kept = simhash.keep_one_per_group(_docs(spark, texts), 3, 2)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_near_duplicates_of_no_documents_and_of_repeated_rows(spark):
    assert simhash.near_duplicates(_docs(spark, ["x"]).limit(0), 3, 2).count() == 0
    twice = _docs(spark, ["a b c"]).union(_docs(spark, ["a b c"]))
    assert simhash.keep_one_per_group(twice, 3, 2).count() == 1


# repeated lines


def test_one_occurrence_of_each_group_of_lines_stays(spark):
    long = [_text(40) for _ in range(4)]
    near = long[0].replace(long[0].split()[5], long[0].split()[5] + "s", 1)
    while np.bitwise_count(np.bitwise_xor.reduce(lines.line_fingerprints([long[0], near]))) > 3:
        near = f"{long[0]} {random.choice(WORDS)}"
    texts = [f"{long[0]}\n{long[1]}\nshort line", f"{long[1].upper()}!\n{long[2]}\nshort line", near, None, "", f"{long[3]}\n{long[3]}"]
    got = lines.drop_repeated_lines(_docs(spark, texts).withColumn("line", F.lit("kept")), count_column="gone")
    rows = {r.doc_id: (r.text, r.gone, r.line) for r in got.collect()}
    wanted = [texts[0], long[2], "", None, "", long[3]]
    assert rows == {i: (t, g, "kept") for i, (t, g) in enumerate(zip(wanted, [0, 2, 1, 0, 0, 1], strict=True))}
    assert lines.drop_repeated_lines(_docs(spark, texts).limit(0)).count() == 0


def _edits(x, y):
    row = np.arange(len(y) + 1)
    codes, steps = np.array([*map(ord, y)]), np.arange(len(y) + 1)
    for i, c in enumerate(x, 1):
        new = np.append(i, np.minimum(row[:-1] + (codes != ord(c)), row[1:] + 1))
        row = np.minimum.accumulate(new - steps) + steps
    return row[-1]


def test_similar_lines_are_found_as_by_edit_distance(spark):
    rng, texts = random.Random(5), []
    for i in range(600):
        words = rng.choices(WORDS, k=5 + i % 36)
        near = list(words)
        for at in rng.sample(range(len(words)), rng.randint(1, max(1, len(words) // 5))):
            near[at] = rng.choice(["", rng.choice(WORDS), f"{near[at]} {rng.choice(WORDS)}", f"{near[at]}s"])
        texts += [" ".join(words), " ".join(" ".join(near).split())]
    due = {i + 1 for i in range(0, 1200, 2) if _edits(*texts[i : i + 2]) <= 0.2 * max(map(len, texts[i : i + 2])) and texts[i + 1].count(" ") >= 3}
    gone = {r.doc_id for r in lines.drop_repeated_lines(_docs(spark, texts)).where("text = ''").collect()}
    assert len(due) > 400 and gone <= due and len(gone) >= 0.98 * len(due)


def test_short_lines_go_where_they_are_equal(spark):
    texts = ["Contents\n\n12\n---\nread more", "contents:\n\n57\n---\nread mores", "Read  more\nContents\nnew"]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "\n57\n---\nread mores", 2: "new"}


def test_two_steps_of_pairing_connect_all_close_fingerprints(spark):
    rng = np.random.default_rng(3)
    flips = [sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 4), replace=False)) for _ in range(400)]
    base = [int(x) for x in rng.integers(0, 2**62, 4)]
    prints = np.array([base[i % 4] ^ flip for i, flip in enumerate(flips)] + [int(x) for x in rng.integers(0, 2**62, 50)])
    # Of five cuts of a fingerprint, two are equal if at most three bits differ.
    cuts = [sum(1 << b for b in range(13 * i, min(13 * i + 13, 63))) for i in range(5)]
    blocks = [[hash((n, int(fp) & (a | b))) for n, (a, b) in enumerate(itertools.combinations(cuts, 2))] for fp in prints]
    rows = spark.createDataFrame([(i, int(fp), b) for i, (fp, b) in enumerate(zip(prints, blocks, strict=True))], "line long, fp long, blocks array<long>")
    pairs, buckets = lines.first_close_lines(rows, 3)
    found = {tuple(r) for r in pairs.collect()}
    found |= {tuple(r) for r in lines.other_close_lines(buckets.withColumn("root", F.col("line")), 3).collect()}
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    every = {(int(a), int(b)) for a, b in np.argwhere(close) if a < b}
    assert found == every
    assert pairs.count() < len(every) / 2
    one_group = buckets.withColumn("root", F.lit(0).cast("long"))
    assert lines.other_close_lines(one_group, 3).count() == 0


def test_a_large_family_of_lines_gives_few_first_pairs(spark):
    rows = spark.createDataFrame([(i, i, [1, 2, 3]) for i in range(500)], "line long, fp long, blocks array<long>")
    pairs, _ = lines.first_close_lines(rows)
    assert {tuple(r) for r in pairs.collect()} == {(i, i + 1) for i in range(499)}


def test_lines_that_share_frequent_words_are_told_apart(spark):
    rng = random.Random(8)
    # Made-up lines: a few frequent words in each, the rest rare ones.
    made = [" ".join(["the", "of", "and", "to"] + ["".join(rng.choices("bdgklmnprst", k=7)) for _ in range(8)]) for _ in range(600)]
    made += [f"{line} more" for line in made[:20]]
    texts = spark.createDataFrame(list(enumerate(made)), "doc long, text string").withColumn("id_order", F.col("doc"))
    rows = texts.mapInArrow(lines._occurrences(4), lines._OCCURRENCE).cache()
    buckets = rows.select(F.explode("blocks").alias("bucket"), "line", "fp").withColumn("root", F.col("line"))
    close = lines.other_close_lines(buckets).count()
    told = {tuple(r) for r in lines.other_close_lines(buckets, details=rows).collect()}
    keys = {r.doc: r.line for r in rows.collect()}
    assert {tuple(sorted((keys[i], keys[600 + i]))) for i in range(20)} <= told
    assert len(told) < close / 5


# benchmark items


def test_contained_items_equal_brute_force(spark):
    items = [_text(n) for n in (6, 12, 30, 60, 61)] + ["too few words", None]
    texts = [_text(400) for _ in range(20)] + [None, "", items[0]]
    for i in range(12):
        words = items[i % 5].split()
        words[i % len(words)] = "changed"
        texts.append(f"{_text(200)} {' '.join(words)} {_text(50)}")
        texts.append(f"{_text(30)}, {items[i % 5].upper()}. {_text(2000)}")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id, round(r.containment, 9)) for r in decontaminate.contaminated_documents(_docs(spark, texts), benchmark).collect()}
    due = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            wanted, there = decontaminate.shingles_of(item), decontaminate.shingles_of(text)
            if wanted and len(wanted & there) / len(wanted) >= 0.8:
                due.add((d, i, round(len(wanted & there) / len(wanted), 9)))
    assert got == due and len(due) >= 12
    assert decontaminate.drop_contaminated(_docs(spark, texts), benchmark.limit(0)).count() == len(texts)


# toxicity and language: made-up words stand for insults and languages


def test_toxicity_of_held_out_documents_and_sentences(spark):
    texts = [f"{_text(20)}. {_text(5)} {'vilest' if i % 5 == 0 else 'kindest'} {_text(5)}. {_text(20)}" for i in range(600)] + ["", None]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    docs = _docs(spark, texts).withColumn("score", F.lit("clash"))
    model = toxicity.train(docs, labels)
    rows = docs.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("t")).collect()
    assert np.mean([(r.t.score >= 0.3) == (r.doc_id % 5 == 0) for r in rows if r.doc_id < 600]) > 0.97
    caught = [r for r in rows if r.doc_id < 600 and r.t.offending]
    assert all("vilest" in texts[r.doc_id][s.start : s.end] for r in caught for s in r.t.offending)
    assert all(0 <= r.t.score < 0.3 for r in rows if r.doc_id >= 600)
    score, offending = toxicity.train(docs, labels.limit(0)).score("x")
    assert score < 1e-6 and offending == []


def test_language_of_texts(spark):
    alphabets = {"aa": "abcde ", "bb": "cdefg ", "cc": "xyzuv ", "dd": "mnopq "}
    rows = [(i, "".join(random.choices(alphabets[k], k=200)), k) for i, k in enumerate(random.choices(list(alphabets), k=400))]
    rows += [(900, None, "aa"), (901, "12 34!", "bb"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs)
    got = {r.doc_id: r.x for r in docs.select("doc_id", language.language(model, F.col("text")).alias("x")).collect()}
    assert np.mean([got[i].lang == k for i, _, k in rows[:400]]) > 0.97
    assert [got[i].lang for i in (900, 901, 902)] == ["und"] * 3
    assert language.train(docs.limit(0)).predict("abc") == ("und", 0.0, False)


@pytest.mark.parametrize("n", [2, 4, 6, 20])
def test_codewords_differ(n):
    code = language.codewords(n).astype(int)
    assert len({tuple(row) for row in code}) == n and (np.abs(code.sum(axis=0)) < n).all()


# personal data: made-up addresses and numbers


def test_rule_based_spans(spark):
    texts = ["é a.b@c.example, 10.0.0.256 10.0.0.1", "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "+1 (555) 010-9999", None, "", "x@y 1.2.3", "7" * 30_000, "a" * 50_000]
    got = {r.doc_id: [tuple(s) for s in r.rule_spans] for r in personal_data.personal_data(_docs(spark, texts)).collect()}
    assert got == {0: [(2, 0, 15), (28, 1, 36)], 1: [(5, 2, 24)], 2: [(0, 3, 17)], 3: [], 4: [], 5: [], 6: [], 7: []}


def test_added_spans_stand_beside_the_rule_based_ones(spark):
    texts = [f"write to {w}@mail.example now" for w in WORDS[:60]] + ["write to bob(at)mail.example now", _text(9)]
    for r in personal_data.personal_data(_docs(spark, texts)).collect():
        assert set(r.rule_spans) <= set(r.spans) and len(r.spans) <= 1


def test_spans_that_the_rules_miss_are_added(spark):
    card = "4111 1111 1111 1111"
    texts = [f"write to {w}@mail.example now, call +1 555 010 {i + 1000} or use card {card} today" for i, w in enumerate(WORDS[:300])]
    texts += [f"part {i}-{i}-{i} of 1234567{i}" for i in range(100, 200)]
    texts += ["write to bob(at)mail.example now", "please call 1 555 010 9999 or", f"use card {card} {card} today", f"use card {card.replace(' ', '') * 2} today"]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.personal_data(_docs(spark, texts)).where("doc_id >= 400").collect()}
    assert got == {400: [(9, 0, 28)], 401: [(12, 3, 26)], 402: [(9, 2, 28), (29, 2, 48)], 403: [(9, 2, 25), (25, 2, 41)]}


def test_spans_are_learned_from_every_document(spark):
    texts = [f"write to {w}@mail.example or take part {i}-{i}-{i} of 1234567{i}" for i, w in enumerate(WORDS[:40])]
    few = _docs(spark, texts).select("text")
    many = few.union(spark.range(400_000).select(F.lit("nothing here").alias("text")))
    alone, among = personal_data.train(few), personal_data.train(many)
    assert among is not None and among.threshold == alone.threshold
    assert [(str(root), weight) for root, weight in among.trees] == [(str(root), weight) for root, weight in alone.trees]


# token ids


ODD_TEXTS = ["", None, " ", "  a", "a  b \n c", "it's ''s I'll", "x<|endoftext|> y", "日本語 😀", "a\x85b　c", "a" * 5000, "Ünï 12 ½", " end "]


def test_byte_pairs_equal_the_tokenizers_library(spark):
    texts = ODD_TEXTS + [_text(300) for _ in range(10)]
    library = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    rows = _docs(spark, texts).select("doc_id", bpe.encode_and_decode(F.col("text"), _tokenizer("byte_bpe_50k.json")).alias("c")).collect()
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.c.ids == ids and r.c.decoded == library.decode(ids, skip_special_tokens=False) == (texts[r.doc_id] or "")


def test_token_files_hold_all_ids_in_order(spark, scratch):
    texts = ODD_TEXTS + [_text(300) for _ in range(30)]
    library = Tokenizer.from_file(_tokenizer("word_bpe_49k.json"))
    token_files.write_token_files(_docs(spark, texts), f"{scratch}/ids", _tokenizer("word_bpe_49k.json"), end_id=2)
    start = 0
    for r in token_files.read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    token_files.write_token_files(_docs(spark, texts).limit(0), f"{scratch}/none", _tokenizer("word_bpe_49k.json"), end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_range_coder_round_trip_and_damage():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(0, int), np.array([7]), rng.integers(0, 500, 5000), np.tile([3, 1, 4], 2000), (500 * rng.random(9000) ** 4).astype(int)):
        blocks, sums = range_coder.encode_blocks(ids, 500)
        assert (range_coder.decode_blocks(blocks, sums, len(ids), 500) == ids).all()
    damaged = bytearray(blocks[1])
    damaged[40] ^= 1
    with pytest.raises(range_coder.DamagedBlock):
        range_coder.decode_blocks([blocks[0], bytes(damaged)], sums[:2], 4096, 500)
