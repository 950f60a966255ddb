"""Removal of repeated and nearly repeated lines across a document collection.

Lines are normalised (case, digits, punctuation and spacing) and fingerprinted by
SimHash in blocks: a line's words are dealt by their hashes to blocks of about
three, and each block is the SimHash of its own words. A changed word alters only
the blocks it is dealt to, so of lines that differ in a few words some blocks stay
equal, wherever words were put in or left out. Lines are joined where they agree
on a block. Pairs whose whole fingerprints are not far apart and that have the
edit similarity asked for are linked, and one occurrence of each connected group
of lines stays.

A large family of variants of one line would give all its pairs. Each line is
therefore first paired with the next one of its bucket, which connects such a
family, and then with every line of the bucket that is not in its group yet.
Lines of one language agree on many blocks of its frequent words. In the second
step four times as many bits and the lengths of lines tell those apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from logframe.llm.common import partitions, row_key, short_batches, text_slices, unused_name
from logframe.llm.components import connected_components
from logframe.llm.edits import within_edits
from logframe.sources.tables import materialize

#: Blocks that each line's fingerprint has, at least where it has so many sets of words.
BLOCKS = 10
#: Words in a block, about. Blocks of fewer would be equal by chance, except in lines of under SHORT words.
BLOCK_WORDS = 3
SHORT = 12
#: Lines of more words share so much of a language's vocabulary that pairs of neighbouring words stand in for words.
LONG = 64
#: By how much the word counts of similar lines may differ and still give equally many blocks.
MARGIN = 0.1
#: Bits in which whole fingerprints of similar lines may differ; about 13 do where a fifth of the words does.
SIMILAR_BITS = 22
#: The same for the fingerprint with its further bits, 256 in all. Their number strays less, so the limit is closer to it.
SIMILAR_WIDE_BITS = 77
#: Further 64-bit parts of a fingerprint, and the odd numbers that make new hashes of the words for them.
WIDE = {"fp1": 0x9E3779B97F4A7C15, "fp2": 0xBF58476D1CE4E5B9, "fp3": 0x94D049BB133111EB}
MIN_SIMILARITY = 0.8
#: Shorter lines (headings, list marks) are alike by chance, so only equal ones are repeated.
MIN_WORDS = 4
#: Text whose lines are fingerprinted at once, and pairs compared at once; both bound a task's memory.
BYTES_AT_ONCE = 1 << 20
PAIRS_AT_ONCE = 1 << 20
#: Bytes of line pairs whose edits are counted together.
TEXT_COMPARED = 4 << 20

#: Into how many sets a line's words may be dealt: powers of two and the numbers midway between them.
_DEALS = np.array(sorted({base << i for base in (2, 3) for i in range(24)}))
_MARKS = re.compile(r"[^\w ]|_")
_DIGITS = re.compile(r"\d+")
#: ASCII letters in lower case, each digit as 0, all else as a space.
_ASCII = str.maketrans({c: "0" if c.isdigit() else c.lower() if c.isalnum() else " " for c in map(chr, range(128))})


def normalise_line(line: str) -> str:
    """The line in lower case, each number as 0, words set apart by one space."""
    if line.isascii():
        line = line.translate(_ASCII)
        while "00" in line:
            line = line.replace("00", "0")
    else:
        line = _MARKS.sub(" ", _DIGITS.sub("0", line.lower()))
    return " ".join(line.split())


def _words(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All words of normalised lines in turn: the line's number and the word's hash."""
    cut = pc.split_pattern(pa.array(lines, pa.large_string()), " ")
    words = cut.flatten().dictionary_encode()
    digests = np.fromiter(map(xxhash.xxh64_intdigest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    return np.repeat(np.arange(len(lines)), cut.value_lengths().to_numpy()), digests[words.indices.to_numpy()]


def _distinct(rows: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each hash once for each line, by line."""
    # 36 bits of a hash tell the words of one line apart.
    key = rows.astype(np.uint64) << np.uint64(36) | digests.view(np.uint64) >> np.uint64(28)
    order = np.argsort(key)
    first = order[np.diff(key[order], prepend=~key[order[:1]]) != 0]
    return rows[first], digests[first]


def _word_pairs(rows: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_words``, for each two neighbouring words of a line."""
    both = (digests[:-1] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(1)) ^ digests[1:]
    inside = rows[1:] == rows[:-1]
    return rows[1:][inside], both[inside]


def line_fingerprints(lines: list[str]) -> np.ndarray:
    """64-bit SimHash of each non-empty normalised line over its distinct words.

    Counted with repeats, one frequent word could decide every bit of a line.
    """
    rows, digests = _distinct(*_words(lines))
    return _simhash(np.bincount(rows, minlength=len(lines)), digests)


def _simhash(lengths: np.ndarray, digests: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(digests.view(np.uint8).reshape(-1, 8), axis=1)
    # Eight counts share a 64-bit number, so up to 255 words are added at once.
    parts = -(-lengths // 255)
    first = np.cumsum(parts) - parts
    starts = np.repeat(np.cumsum(lengths) - lengths - 255 * first, parts) + 255 * np.arange(parts.sum())
    sums = np.add.reduceat(bits.view(np.uint64), starts, axis=0).view(np.uint8)
    ones = np.add.reduceat(sums, first, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > lengths[:, None], axis=1).view(">i8").ravel().astype(np.int64)


def _wide_parts(lengths: np.ndarray, digests: np.ndarray) -> list[np.ndarray]:
    """The further parts of the fingerprints that ``_simhash`` begins."""
    mixed = ((digests ^ digests >> np.uint64(32)) * np.uint64(factor) for factor in WIDE.values())
    return [_simhash(lengths, m ^ m >> np.uint64(29)) for m in mixed]


def _line_blocks(rows: np.ndarray, digests: np.ndarray, lines: int) -> pa.Array:
    """The distinct fingerprint blocks of each line, from all its words in turn."""
    counts = np.bincount(rows, minlength=lines)
    few, many = (counts <= LONG * (1 + MARGIN))[rows], (counts > LONG * (1 - MARGIN))[rows]
    pair_rows, pairs = _word_pairs(rows[many], digests[many])
    # Pairs are dealt as if they were the words of further lines.
    rows, digests = _distinct(np.append(rows[few], pair_rows + lines), np.append(digests[few], pairs))
    lengths = np.bincount(rows, minlength=2 * lines)
    low, high = (np.searchsorted(_DEALS, np.maximum(lengths * f / BLOCK_WORDS, 2), side="right") - 1 for f in (1 - MARGIN, 1 + MARGIN))
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for level in np.unique(np.append(low, high)).tolist():
        sets, of_level = int(_DEALS[level]), ((low == level) | (high == level))[rows]
        line, words = rows[of_level], digests[of_level]
        # Few sets are dealt again by other hashes; of many, the first are enough.
        for deal in range(-(-BLOCKS // sets)):
            place = ((words * np.uint64(2 * (7919 * deal + sets) + 1) >> np.uint64(40)) % np.uint64(sets)).astype(np.int64)
            used = place < BLOCKS
            key = line[used] * BLOCKS + place[used]
            order = np.argsort(key, kind="stable")
            key, n = np.unique(key[order], return_counts=True)
            if len(key):
                full = n >= np.where(lengths[key // BLOCKS] < SHORT, BLOCK_WORDS - 1, BLOCK_WORDS)
                found.append((key[full] // BLOCKS, _simhash(n, words[used][order])[full]))
    line, block = map(np.concatenate, zip(*found, strict=True))
    line, block = _distinct(line % max(lines, 1), block)
    ends = np.searchsorted(line, np.arange(lines + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(block))


def _has_words(line: str, least: int) -> bool:
    """Whether a normalised line has so many words."""
    return bool(line) and line.count(" ") + 1 >= least


def _kept_lines(text: str | None, min_words: int) -> tuple[list[int], list[str]]:
    """Positions and normalised forms of a text's lines that can be repeated.

    Few numbers without a word are left out: any two are equal once normalised.
    """
    found = [(at, n) for at, line in enumerate((text or "").split("\n")) if (n := normalise_line(line)).strip("0 ") or _has_words(n, min_words)]
    return [at for at, _ in found], [n for _, n in found]


def _line_keys(lines: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines)).view(np.int64)


def _occurrences(min_words: int):
    """Per batch of documents, where each line stands, its key, and for all but short lines its fingerprint and blocks."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in text_slices(batch.column("text"), BYTES_AT_ONCE):
                places, found = zip(*(_kept_lines(text, min_words) for text in texts.to_pylist()), strict=True) if len(texts) else ((), ())
                rows = np.repeat(np.arange(start, start + len(texts)), [*map(len, places)])
                start += len(texts)
                if not len(rows):
                    continue
                lines = [*chain(*found)]
                keys = _line_keys(lines)
                # Only the first occurrence here of each line that is long enough has a fingerprint.
                first = np.sort(np.unique(keys, return_index=True)[1]).tolist()
                long = np.array([i for i in first if _has_words(lines[i], min_words)], np.int64)
                at = np.full(len(lines), -1)
                at[long] = np.arange(len(long))
                words = _words([lines[i] for i in long.tolist()])
                row_of, digests = _distinct(*words)
                counts = np.bincount(row_of)
                prints = [_simhash(counts, digests), *_wide_parts(counts, digests)] if len(long) else [[]] * (1 + len(WIDE))
                chars = pa.array([len(lines[i]) for i in long.tolist()], pa.int32())
                picked = pa.array(at, mask=at < 0)
                docs, order = (batch.column(name).take(pa.array(rows)) for name in ("doc", "id_order"))
                columns = [pa.array(keys), docs, pa.array([*chain(*places)], pa.int32()), _line_blocks(*words, len(long)).take(picked), order]
                columns += [chars.take(picked), *(pa.array(part, pa.int64()).take(picked) for part in prints)]
                yield pa.RecordBatch.from_arrays(columns, ["line", "doc", "at", "blocks", "id_order", "chars", "fp", *WIDE])

    return find


_OCCURRENCE = ", ".join(["line long, doc long, at int, blocks array<long>, id_order long, chars int, fp long", *(f"{part} long" for part in WIDE)])


def _line_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The normalised lines at the positions ``at`` of each text, under their keys ``lines``."""
    for batch in batches:
        found = []
        for text, places, keys in zip(batch["text"], batch["at"], batch["lines"], strict=True):
            lines = text.split("\n")
            found += [(key, normalise_line(lines[at])) for at, key in zip(places, keys, strict=True)]
        yield pd.DataFrame(found, columns=["line", "words"])


def _bucket_columns(batches: Iterator[pa.RecordBatch], *order: str) -> list[np.ndarray] | None:
    """The columns of a task's rows, sorted by the named ones; None without rows."""
    table = pa.Table.from_batches(found) if (found := [*batches]) else None
    if not table:
        return None
    return [column.to_numpy() for column in table.sort_by([(name, "ascending") for name in order]).columns]


def _close_pairs(line: np.ndarray, fp: np.ndarray, rows: np.ndarray, others: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """The pairs among ``rows`` and ``others`` whose fingerprints are close."""
    close = np.bitwise_count((fp[rows] ^ fp[others]).view(np.uint64)) <= max_bits
    a, b = line[rows[close]], line[others[close]]
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _first_pairs(max_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Close pairs of neighbours in a bucket, then the lines of buckets of three and
    more, whose other pairs are still to be looked at.

    Lines stand in the order of their fingerprints, which is the same in every
    bucket. Most lines of a large family thus have the same neighbours in all the
    buckets they share, and the family gives few more pairs than it has lines.
    """
    columns = _bucket_columns(batches, "bucket", "fp", "line")
    if columns is None:
        return
    bucket, line, fp = columns
    rows = np.flatnonzero(bucket[1:] == bucket[:-1])
    pairs = _close_pairs(line, fp, rows, rows + 1, max_bits)
    yield pa.RecordBatch.from_arrays([pa.nulls(len(pairs), pa.int64()), *pairs.columns], ["bucket", "a", "b"])
    ends = np.append(np.flatnonzero(np.diff(bucket)) + 1, len(bucket))
    sizes = np.diff(ends, prepend=0)
    large = np.repeat(sizes > 2, sizes)
    yield pa.RecordBatch.from_arrays([pa.array(column[large]) for column in columns], ["bucket", "a", "b"])


def _may_be_similar(chars: np.ndarray, prints: list[np.ndarray], rows: np.ndarray, others: np.ndarray, min_similarity: float) -> np.ndarray:
    """Which pairs neither their lengths nor their whole fingerprints rule out."""
    longest = np.maximum(chars[rows], chars[others])
    fit = np.abs(chars[rows] - chars[others]) <= longest * (1 - min_similarity) + 1e-9
    return fit & (sum(np.bitwise_count((part[rows] ^ part[others]).view(np.uint64)).astype(int) for part in prints) <= SIMILAR_WIDE_BITS)


def _pairs_between_groups(max_bits: int, min_similarity: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All close pairs of lines in one bucket that are in different groups."""
    columns = _bucket_columns(batches, "bucket", "root")
    if columns is None:
        return
    bucket, line, fp, root, *details = columns
    places = np.arange(len(bucket))
    changes = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(root) != 0)) + 1
    others = np.append(changes, len(bucket))[np.searchsorted(changes, places, side="right")]
    left = np.searchsorted(bucket, bucket, side="right") - others
    rows = np.flatnonzero(left)
    runs = np.cumsum(left[rows]) // PAIRS_AT_ONCE
    for part in np.split(rows, np.flatnonzero(np.diff(runs)) + 1):
        n = left[part]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        a, b = np.repeat(part, n), np.repeat(others[part], n) + within
        if details:
            near = np.bitwise_count((fp[a] ^ fp[b]).view(np.uint64)) <= max_bits
            a, b = a[near], b[near]
            near = _may_be_similar(details[0], [fp, *details[1:]], a, b, min_similarity)
            a, b = a[near], b[near]
        yield _close_pairs(line, fp, a, b, max_bits)


def first_close_lines(lines: DataFrame, max_bits: int = SIMILAR_BITS) -> tuple[DataFrame, DataFrame]:
    """Pairs and buckets of ``lines (line, fp, blocks)``.

    The pairs ``(a, b)`` agree on a block and are at most ``max_bits`` apart;
    they are enough to connect most groups. The buckets ``(bucket, line, fp)``
    are those that may hold further pairs.
    """
    dealt = lines.select(F.explode("blocks").alias("bucket"), "line", "fp").repartition(partitions(lines.sparkSession), "bucket")
    found = materialize(dealt.mapInArrow(partial(_first_pairs, max_bits), "bucket long, a long, b long"), "lines")
    pairs = found.where("bucket IS NULL").select("a", "b").distinct()
    return pairs, found.where("bucket IS NOT NULL").select("bucket", F.col("a").alias("line"), F.col("b").alias("fp"))


def other_close_lines(buckets: DataFrame, max_bits: int = SIMILAR_BITS, details: DataFrame | None = None, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """All pairs ``(a, b)`` of ``buckets (bucket, line, fp, root)`` in one bucket, at most ``max_bits`` apart and in different groups.

    With ``details (line, chars, fp1, fp2, fp3)``, each line's length and the
    further parts of its fingerprint, pairs that these rule out are left out.
    """
    mixed = buckets.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket")
    placed = buckets.select("bucket", "line", "fp", "root").join(mixed, "bucket", "left_semi")
    if details is not None:
        placed = placed.join(details.select("line", "chars", *WIDE), "line").select("bucket", "line", "fp", "root", "chars", *WIDE)
    dealt = placed.repartition(partitions(buckets.sparkSession), "bucket")
    return dealt.mapInArrow(partial(_pairs_between_groups, max_bits, min_similarity), "a long, b long").distinct()


def _similar_pairs(min_similarity: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs ``(a, b)`` whose lines ``(x, y)`` are similar. Short batches are compared together."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
        if held and (batch is None or sum(b.nbytes for b in held) > TEXT_COMPARED):
            a, b, x, y = (column.combine_chunks() for column in pa.Table.from_batches(held).columns)
            held = []
            longest = np.maximum(pc.utf8_length(x).to_numpy(), pc.utf8_length(y).to_numpy())
            near = pa.array(within_edits(x, y, np.floor(longest * (1 - min_similarity) + 1e-9).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([a.filter(near), b.filter(near)], ["a", "b"])


def _similar(pairs: DataFrame, words: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs whose normalised lines have the edit similarity asked for."""
    texts = words.withColumnRenamed("line", "a").withColumnRenamed("words", "x"), words.withColumnRenamed("line", "b").withColumnRenamed("words", "y")
    both = pairs.join(texts[0], "a").join(texts[1], "b").select("a", "b", "x", "y")
    return both.mapInArrow(partial(_similar_pairs, min_similarity), "a long, b long")


def repeated_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc, dropped)``: row keys of documents and the positions of their lines to drop.

    Of a group of equal or similar lines the one in the document with the
    smallest id stays, at its first position; null ids come last. Lines of
    under ``min_words`` words are compared for equality alone.
    """
    short_batches(docs.sparkSession)
    order = F.coalesce("doc_id", F.lit(2**63 - 1))
    keyed = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("doc"), order.alias("id_order"), "text")
    place = F.struct("id_order", "doc", "at")
    seen = materialize(keyed.mapInArrow(_occurrences(min_words), _OCCURRENCE), "lines")
    lines = seen.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    long_lines = seen.where("fp IS NOT NULL").select("line", "fp", "blocks").dropDuplicates(["line"])

    def links(close: DataFrame) -> DataFrame:
        """The similar ones of some pairs, whose lines are read again from the first documents that have them."""
        pairs = materialize(close, "lines")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
        first = seen.join(wanted, "line", "left_semi").groupBy("line").agg(F.min(place).alias("first"))
        owners = first.groupBy("first.doc").agg(F.collect_list(F.struct("first.at", "line")).alias("places"))
        reread = keyed.join(owners, "doc").select("text", F.col("places.at").alias("at"), F.col("places.line").alias("lines"))
        words = materialize(reread.mapInPandas(_line_texts, "line long, words string").dropDuplicates(["line"]), "lines")
        return _similar(pairs, words, min_similarity)

    pairs, buckets = first_close_lines(long_lines)
    groups = connected_components(links(pairs)).withColumnRenamed("node", "line")
    marked = buckets.join(groups, "line", "left").withColumn("root", F.coalesce("root", "line"))
    details = seen.where("fp IS NOT NULL").select("line", "chars", *WIDE).dropDuplicates(["line"])
    more = links(other_close_lines(marked, details=details, min_similarity=min_similarity))
    roots = connected_components(groups.select(F.col("line").alias("a"), F.col("root").alias("b")).union(more)).withColumnRenamed("node", "line")
    grouped = lines.join(roots, "line", "left").withColumn("root", F.coalesce("root", "line"))
    kept = grouped.groupBy("root").agg(F.min("first").alias("kept"), F.max("last").alias("end")).where("kept <> end")
    repeated = grouped.join(kept, "root").select("line", "kept")
    gone = seen.select("line", "doc", "at", "id_order").join(repeated, "line").where(place != F.col("kept"))
    return gone.groupBy("doc").agg(F.collect_set("at").alias("dropped"))


def _without(text: Column, dropped: Column) -> Column:
    @pandas_udf("string")
    def of_batch(texts: pd.Series, positions: pd.Series) -> pd.Series:
        out = []
        for value, gone in zip(texts, positions, strict=True):
            if gone is not None and value is not None:
                skip = set(gone.tolist())
                value = "\n".join(line for at, line in enumerate(value.split("\n")) if at not in skip)
            out.append(value)
        return pd.Series(out, dtype=object)

    return of_batch(text, dropped)


def drop_repeated_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY, min_words: int = MIN_WORDS, count_column: str | None = None) -> DataFrame:
    """``docs`` with every row and column, repeated lines taken out of ``text``.

    Lines end at a line feed. Lines are equal when their normalised forms are;
    they are similar when at most 1 - ``min_similarity`` of the longer one's
    characters must be edited. Similar lines are looked for among those that
    agree on a fingerprint block, so a few that differ in many words are missed.
    Lines of under ``min_words`` words go only where they are equal, and blank
    lines, rules and bare numbers stay. Of each connected group one occurrence stays in the collection.
    Rows equal in doc_id and text count as one document and all change alike.
    Null texts stay null, and a text may end up empty. ``count_column`` names
    a column to add with the number of lines taken out.
    """
    key, gone = unused_name(docs, "line_doc"), unused_name(docs, "line_dropped")
    dropped = repeated_lines(docs, min_similarity, min_words).select(F.col("doc").alias(key), F.col("dropped").alias(gone))
    joined = docs.withColumn(key, row_key(F.col("doc_id"), F.col("text"))).join(dropped, key, "left")
    changed = joined.withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col(gone))))
    if count_column:
        changed = changed.withColumn(count_column, F.coalesce(F.size(gone), F.lit(0)))
    return changed.drop(key, gone)
