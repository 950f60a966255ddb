"""Collocations: phrases of two or three words that stand together more often than their parts suggest.

Counts are gathered as stripes. Each word keys one associative array that holds,
for all places where the word stands, what follows it: nothing (the word by
itself), the next word, or the next two. Stripes of the same word are merged
element by element, and the merged ones hold everything the scores need: how
often a word and a phrase occur, and the longer phrases that contain a phrase.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logframe.llm.common import lowered, short_batches, text_slices
from logframe.operators.joins import spread
from logframe.sources.tables import materialize

#: Signs and line ends that no phrase crosses.
BREAKS = r"[.,;:!?\n-\r]"
#: What is joined to a text so that it ends with a break: the sign and no separator.
LAST_BREAK = (pa.scalar(".", pa.large_string()), pa.scalar("", pa.large_string()))
#: Text whose stripes are built at once, which bounds a task's memory.
BYTES_AT_ONCE = 4 << 20
#: A word with more than this share of all words has its stripe dealt to several tasks.
HOT_SHARE = 0.001
HOT_PARTS = 64


def _words(texts: pa.Array, langs: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array, np.ndarray]:
    """The distinct words and, for each place in the texts, the number of its
    word; the same for languages. A word "." stands wherever a phrase ends."""
    apart = pc.replace_substring_regex(pc.binary_join_element_wise(lowered(texts), *LAST_BREAK), BREAKS, " . ")
    cut = pc.ascii_split_whitespace(apart)
    lang = pc.fill_null(langs.cast(pa.large_string()), "und").dictionary_encode()
    lang_at = np.repeat(lang.indices.to_numpy(), np.diff(cut.offsets.to_numpy()))
    flat = cut.flatten()
    filled = pc.not_equal(flat, "")
    words = flat.filter(filled).dictionary_encode()
    return words.dictionary, words.indices.to_numpy().astype(np.int64), lang.dictionary, lang_at[filled.to_numpy(zero_copy_only=False)]


def word_totals(docs: DataFrame) -> tuple[DataFrame, set[tuple[str, str]]]:
    """``(lang, n)``, the number of words of each language, and the words above
    :data:`HOT_SHARE` with their language.

    Tasks report only words that have at least half that share among their own;
    a word above it in all texts together is so in enough of them to be seen.
    There are at most 2 / HOT_SHARE such words, however many texts there are.
    """

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in text_slices(batch.column("text"), BYTES_AT_ONCE):
                words, at, langs, lang_at = _words(texts, batch.column("lang")[start : start + len(texts)])
                start += len(texts)
                real = at != pc.index(words, ".").as_py()
                counts = np.bincount((lang_at * len(words) + at)[real], minlength=len(langs) * len(words))
                often = np.flatnonzero(counts > HOT_SHARE / 2 * real.sum())
                lang, word = np.divmod(often, len(words))
                totals = counts.reshape(len(langs), -1).sum(axis=1)
                columns = [
                    pa.concat_arrays([langs, langs.take(pa.array(lang))]).cast(pa.string()),
                    pa.concat_arrays([pa.nulls(len(langs), words.type), words.take(pa.array(word))]).cast(pa.string()),
                    pa.array(np.concatenate([totals, counts[often]])),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

    parts = docs.mapInArrow(reported, "lang string, word string, n bigint")
    counts = materialize(parts.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-totals")
    totals = counts.where("word is null").select("lang", "n")
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    hot = counts.where(F.col("word").isNotNull() & (F.col("n") > HOT_SHARE / 2 * n_words))
    return totals, {(r.lang, r.word) for r in hot.collect()}


def stripes_of(texts: pa.Array, langs: pa.Array, hot: set[tuple[str, str]]) -> pa.RecordBatch:
    """``(lang, word, part, followers, counts)``: one stripe for each word of the
    texts, its followers one to a line. Those of hot words are dealt to several
    parts by a hash."""
    words, at, lang_names, lang_at = _words(texts, langs)
    stop, size = pc.index(words, ".").as_py(), len(words)
    real = at != stop
    first = lang_at * size + at
    # One step longer at a time: the places of a phrase, numbered by their phrase.
    one = np.flatnonzero(real)
    two = one[real[one + 1]]
    three_at = two[real[two + 2]] if len(two) else two
    singles = np.bincount(first[one], minlength=len(lang_names) * size)
    single_keys = np.flatnonzero(singles)
    pairs, pair_of, pair_counts = np.unique(first[two] * size + at[two + 1], return_inverse=True, return_counts=True)
    number = np.zeros(len(at), np.int64)
    number[two] = pair_of
    triples, triple_counts = np.unique(number[three_at] * size + at[three_at + 2], return_counts=True)
    begun = pairs[triples // size]

    def named(codes: np.ndarray) -> pa.Array:
        return words.take(pa.array(codes))

    followers = pa.concat_arrays([
        pa.array(np.full(len(single_keys), ""), pa.large_string()),
        named(pairs % size),
        pc.binary_join_element_wise(named(begun % size), named(triples % size), pa.scalar(" ", pa.large_string())),
    ])
    keys = np.concatenate([single_keys, pairs // size, begun // size])
    counts = np.concatenate([singles[single_keys], pair_counts, triple_counts])
    parts = np.zeros(len(keys), np.int64)
    numbers = {lang: i for i, lang in enumerate(lang_names.to_pylist())}
    wanted = pc.index_in(pa.array([w for _, w in hot], pa.large_string()), words).to_pylist()
    hot_keys = [numbers[lang] * size + w for (lang, _), w in zip(hot, wanted, strict=True) if w is not None and lang in numbers]
    dealt = np.flatnonzero(np.isin(keys, hot_keys))
    parts[dealt] = [zlib.crc32(f.encode()) % HOT_PARTS for f in followers.take(pa.array(dealt)).to_pylist()]

    place = keys * HOT_PARTS + parts
    order = np.argsort(place, kind="stable")
    place = place[order]
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    offsets = pa.array(np.append(starts, len(place)), pa.int32())
    key, part = np.divmod(place[starts], HOT_PARTS)
    return pa.RecordBatch.from_arrays(
        [
            lang_names.take(pa.array(key // size)).cast(pa.string()),
            named(key % size).cast(pa.string()),
            pa.array(part, pa.int32()),
            pc.binary_join(pa.ListArray.from_arrays(offsets, followers.take(pa.array(order)).cast(pa.string())), "\n"),
            pa.ListArray.from_arrays(offsets, pa.array(counts[order], pa.int32())),
        ],
        ["lang", "word", "part", "followers", "counts"],
    )


def frequent_phrases(docs: DataFrame, hot: set[tuple[str, str]], least: int) -> DataFrame:
    """``(lang, phrase, n)`` of every phrase of one to three words that occurs ``least`` times."""

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in text_slices(batch.column("text"), BYTES_AT_ONCE):
                yield stripes_of(texts, batch.column("lang")[start : start + len(texts)], hot)
                start += len(texts)

    found = docs.mapInArrow(stripes, "lang string, word string, part int, followers string, counts array<int>")
    key = ("lang", "word", "part")
    # A stripe travels as one row; its elements are added up where all of a word's stripes meet.
    elements = spread(found, *key).select(*key, F.inline(F.arrays_zip(F.split("followers", "\n"), "counts")).alias("follower", "n"))
    merged = elements.groupBy(*key, "follower").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return merged.select("lang", F.rtrim(F.concat_ws(" ", "word", "follower")).alias("phrase"), "n")


def collocations(docs: DataFrame, least: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language, best first:
    ``(lang, rank, phrase, a, l, r, n, score)``.

    A-Z are lower-cased, words end at spaces and tabs, and no phrase crosses one
    of ``. , ; : ! ?`` or a line end. Phrases of two and three words count from
    ``least`` occurrences ``a`` on. A phrase is cut into two parts, which occur
    ``l`` and ``r`` times, where that gives the lowest score, the whole part of
    1,000,000 * a * a / (l * r); of equal cuts the first holds. A phrase goes
    if a longer one around it has at least ``covered_percent`` of its
    occurrences. Equal scores are ordered by a, descending, then by phrase. n
    is the number of words of the language.

    A null text is empty, a null language is ``und``, repeated rows count again,
    and an empty table gives no rows. Only text and lang are read.
    """
    short_batches(docs.sparkSession)
    docs = docs.select("text", "lang")
    totals, hot = word_totals(docs)
    phrases = materialize(frequent_phrases(docs, hot, least), "collocations")

    words = F.split("phrase", " ")
    longer = phrases.select("lang", "phrase", "n", words.alias("words")).where(F.size("words") > 1)

    def run(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    size, one, two = F.size("words"), F.lit(1), F.lit(2)
    cuts = F.transform(F.sequence(one, size - 1), lambda k: F.struct(k.alias("k"), run(one, k).alias("left"), run(k + 1, size - k).alias("right")))
    halves = longer.select("lang", "phrase", F.col("n").alias("a"), F.inline(cuts))
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    # Decimals hold all digits of these products for counts below 10^16.
    scored = halves.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    scored = scored.selectExpr("*", *(f"cast({c} as decimal(16, 0)) as {c}_exact" for c in "alr"))
    scored = scored.withColumn("score", F.expr("1000000 * a_exact * a_exact div (l_exact * r_exact)"))
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")

    triples = longer.where(size == 3)
    inside = triples.select("lang", F.explode(F.array(run(one, two), run(two, two))).alias("phrase"), "n")
    around = inside.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    own = best.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < covered_percent * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
