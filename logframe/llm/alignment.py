"""Alignment of two tokenizers over the same texts.

A text is encoded by a byte-level vocabulary (A) and by a sentencepiece model
(B). Both cover the same bytes, so wherever an A token and a B token end at the
same byte, both sequences can be cut. All texts of a batch are walked in
lockstep: one pointer per text into the ends of its A tokens, one into those of
its B tokens, held in NumPy vectors that one step advances together.

Two tokens that end together are linked. The shorter one's bytes then are a
suffix of the longer one's, so the distinct linked pairs number at most the
bytes of both vocabularies taken together, however large the corpus is. That
bound lets their counts be shared with every task.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logframe.llm.bpe import byte_symbols, copied
from logframe.llm.common import short_batches, text_slices

#: A space at which neither tokenizer joins what stands before and after it.
CUT = regex.compile(r"(?<=[^ ]) (?=\S)")
#: Texts with a space at an end or before white space; Arrow's pattern syntax.
LOOSE_SPACE = r"^ | (?:[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]|$)"
#: Pieces that can't be joined to others without a change of their ids: empty
#: ones, those with white space at their ends, and those with sentencepiece's sign for a space.
ALONE = r"^$|^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]| $|▁"
#: Pieces encoded in one call.
PIECES_AT_ONCE = 20_000
#: Text aligned at once, which bounds a task's memory.
BYTES_AT_ONCE = 2 << 20
#: Texts handed to Python at once.
ROWS_AT_ONCE = 500
#: A longer text is walked by several pointers, each on a stretch of this many bytes.
STRETCH = 1024

ALIGNED = "struct<a_ids: array<int>, b_ids: array<int>, a_sizes: array<int>, b_sizes: array<int>>"
LINKED = "struct<n_a: bigint, n_b: bigint, links: array<bigint>, groups_sha256: string>"


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which A tokens and which B tokens end where one of the other side ends.

    All three arrays hold ascending byte positions over the texts laid end to
    end; a text's end is an end on both sides. Each step compares the tokens
    that all pointers stand at, marks the ends that agree and moves on the
    pointer that is behind. Stretches that are done leave the vectors.
    """
    a_cut, b_cut = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    total = int(text_ends[-1]) if len(text_ends) else 0
    stops = np.union1d(text_ends, np.arange(STRETCH, total, STRETCH))
    a_stop, b_stop = np.searchsorted(a_ends, stops, "right"), np.searchsorted(b_ends, stops, "right")
    a, b = np.append(0, a_stop)[:-1], np.append(0, b_stop)[:-1]
    while True:
        going = (a < a_stop) & (b < b_stop)
        if not going.all():
            a, b, a_stop, b_stop = a[going], b[going], a_stop[going], b_stop[going]
        if not len(a):
            return a_cut, b_cut
        a_end, b_end = a_ends[a], b_ends[b]
        same = a_end == b_end
        a_cut[a[same]] = b_cut[b[same]] = True
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)


class TokenTable:
    """The bytes of each token of a vocabulary, by id."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def text(self, ids: np.ndarray) -> bytes:
        return copied(self.bytes, self.starts[ids], self.lengths[ids]).tobytes()


class TokenizerPair:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        a, b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        a.no_truncation()
        a.no_padding()
        a.encode_special_tokens = True
        self.encoders = (
            lambda texts: [e.ids for e in a.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)],
            lambda texts: b.encode(texts, num_threads=1),
        )
        byte_of = {c: bytes([i]) for i, c in enumerate(byte_symbols())}
        vocabulary = json.loads(definition)["model"]["vocab"]
        a_tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            a_tokens[i] = b"".join([byte_of.get(c, b"") for c in token])
        b_tokens = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(b.id_to_piece, range(b.get_piece_size())))]
        self.tokens = (TokenTable(a_tokens), TokenTable(b_tokens))

    def _encode_apart(self, pieces: list[str]) -> tuple[list, np.ndarray]:
        """Ids of each piece on both sides, and which pieces a side does not give back."""
        sides = [[np.array(ids, np.int32) for ids in encode(pieces)] for encode in self.encoders]
        broken = [any(table.text(ids) != f" {piece}".encode() for table, ids in zip(self.tokens, both, strict=True)) for piece, *both in zip(pieces, *sides, strict=True)]
        return [(np.concatenate([*side, np.zeros(0, np.int32)]), np.fromiter(map(len, side), np.int64, len(side))) for side in sides], np.array(broken, bool)

    def _encode_together(self, pieces: list[str]) -> tuple[list, np.ndarray]:
        """The same for pieces that keep their ids when they are joined by spaces."""
        joined = " ".join(pieces)
        whole = f" {joined}".encode()
        piece_ends = np.cumsum(np.fromiter((len(p.encode()) + 1 for p in pieces), np.int64, len(pieces)))
        sides = []
        for encode, table in zip(self.encoders, self.tokens, strict=True):
            ids = np.array(encode([joined])[0], np.int32)
            if table.text(ids) != whole:
                return self._encode_apart(pieces)
            sides.append((ids, np.diff(np.searchsorted(np.cumsum(table.lengths[ids]), piece_ends, "right"), prepend=0)))
        return sides, np.zeros(len(pieces), bool)

    def encode(self, pieces: pa.Array) -> tuple[list, np.ndarray]:
        """Flat ids and their number per piece on both sides, and which pieces are broken."""
        alone = pc.match_substring_regex(pieces, ALONE).to_numpy(zero_copy_only=False)
        order = np.argsort(alone, kind="stable")
        texts = pieces.take(pa.array(order)).to_pylist()
        n = len(texts) - int(alone.sum())
        parts = [self._encode_together(texts[i : min(i + PIECES_AT_ONCE, n)]) for i in range(0, n, PIECES_AT_ONCE)]
        parts.append(self._encode_apart(texts[n:]))
        broken = np.empty(len(texts), bool)
        broken[order] = np.concatenate([b for _, b in parts])
        sides = []
        for side in range(2):
            ids, lengths = (np.concatenate([sides[side][i] for sides, _ in parts]) for i in range(2))
            placed = np.empty((2, len(texts)), np.int64)
            placed[:, order] = np.cumsum(lengths) - lengths, lengths
            sides.append((ids, *placed))
        return sides, broken

    def align(self, texts: pa.Array) -> pa.StructArray:
        """Ids of both sides and the number of tokens of each side in every group.

        Each distinct piece of the texts is encoded once and its ids copied to
        all its places.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        loose = pc.match_substring_regex(texts, LOOSE_SPACE)
        if pc.any(loose).as_py():
            cut = pa.array([CUT.split(t) if odd else t.split(" ") for t, odd in zip(texts.to_pylist(), loose.to_pylist(), strict=True)], pa.large_list(pa.large_string()))
        else:
            cut = pc.split_pattern(texts, " ")
        offsets = cut.offsets.to_numpy().astype(np.int64)
        pieces = cut.flatten().dictionary_encode()
        at = pieces.indices.to_numpy().astype(np.int64)
        sides, broken = self.encode(pieces.dictionary)
        # Empty texts and those that a tokenizer does not give back whole have no tokens.
        tokenless = (np.diff(np.append(0, np.cumsum(broken[at]))[offsets]) > 0) | (pc.binary_length(texts).to_numpy() == 0)
        kept = ~np.repeat(tokenless, np.diff(offsets))

        def laid_out(side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """All ids, where each text's begin, and where each token ends in bytes."""
            ids, starts, lengths = sides[side]
            n = np.where(kept, lengths[at], 0)
            flat = copied(ids, starts[at], n)
            return flat, np.append(0, np.cumsum(n))[offsets], np.cumsum(self.tokens[side].lengths[flat])

        a_ids, a_starts, a_ends = laid_out(0)
        b_ids, b_starts, b_ends = laid_out(1)
        text_ends = np.unique(np.append(0, a_ends)[a_starts[1:]])
        a_cut, b_cut = common_ends(a_ends, b_ends, text_ends[text_ends > 0])
        group_starts = np.append(0, np.cumsum(a_cut))[a_starts]
        sizes = [np.diff(np.flatnonzero(cut), prepend=-1) for cut in (a_cut, b_cut)]
        lists = zip((a_starts, b_starts, group_starts, group_starts), (a_ids, b_ids, *sizes), strict=True)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values.astype(np.int32))) for starts, values in lists],
            ["a_ids", "b_ids", "a_sizes", "b_sizes"],
        )


def align(text: Column, byte_level: str, pieces: str) -> Column:
    """Struct of a text's tokens on both sides and how they group.

    ``byte_level`` is the path of a byte-level vocabulary in the tokenizers JSON
    format, ``pieces`` that of a sentencepiece model that puts a space before a
    text; the same space is put before the text for the first. ``a_ids`` and
    ``b_ids`` are the ids, and the first ``a_sizes[i]`` A tokens and
    ``b_sizes[i]`` B tokens that follow earlier groups form group i: they cover
    the same bytes, and no smaller run of tokens does. Strings of special
    tokens are ordinary text. Null and empty texts, and texts that one side
    does not give back byte for byte, have four empty lists.
    """
    return _of_each_part(text, byte_level, pieces, ALIGNED, lambda: lambda aligned: aligned)


def _of_each_part(text: Column, byte_level: str, pieces: str, returns: str, finisher: Callable[[], Callable[[pa.StructArray], pa.StructArray]]) -> Column:
    """Align a text column part by part and pass each part on to a task's finisher."""
    short_batches(SparkSession.active(), ROWS_AT_ONCE)
    with open(byte_level, encoding="utf-8") as definition, open(pieces, "rb") as model:
        shared = SparkContext.getOrCreate().broadcast((definition.read(), model.read()))

    @arrow_udf(returns)
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair, finish = TokenizerPair(*shared.value), finisher()
        for texts in batches:
            yield pa.concat_arrays([finish(pair.align(part)) for part in text_slices(texts, BYTES_AT_ONCE)])

    return of_batches(text)


class Aligned(NamedTuple):
    """The columns of a batch of aligned texts as flat arrays with the starts of each text."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    a_starts: np.ndarray
    b_starts: np.ndarray
    group_starts: np.ndarray

    @classmethod
    def of(cls, batch: pa.StructArray) -> Aligned:
        lists = batch.flatten()
        starts = [np.append(0, np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64))) for column in lists]
        return cls(*(column.flatten().to_numpy(zero_copy_only=False) for column in lists), *starts[:3])

    def links(self) -> np.ndarray:
        """One number per link, made from its two ids: the last tokens of each group."""
        a, b = (ids[np.cumsum(sizes) - 1] for ids, sizes in ((self.a_ids, self.a_sizes), (self.b_ids, self.b_sizes)))
        return a.astype(np.int64) << 32 | b


class GroupWriter:
    """Writes groups as text, ``a1,a2|b1;a3|b2,b3``, for all texts of a batch at once."""

    def __init__(self):
        self.digits, self.lengths = np.zeros(0, np.uint8), np.zeros(0, np.int64)

    def _grow(self, size: int) -> None:
        if size > len(self.lengths):
            # Ten bytes hold any id; the byte after its digits is left for the sign that follows.
            width = 11
            names = np.arange(size).astype(f"S{width}")
            self.digits = names.view(np.uint8)
            self.lengths = np.char.str_len(names).astype(np.int64)
            self.width = width

    def texts(self, rows: Aligned) -> list[bytes]:
        n_groups = len(rows.a_sizes)
        sizes = np.empty(2 * n_groups, np.int64)
        sizes[::2], sizes[1::2] = rows.a_sizes, rows.b_sizes
        ends = np.cumsum(sizes)
        side = np.repeat(np.arange(2 * n_groups) % 2, sizes).astype(bool)
        ids = np.empty(len(side), np.int64)
        ids[~side], ids[side] = rows.a_ids, rows.b_ids
        self._grow(int(ids.max(initial=0)) + 1)
        lengths = self.lengths[ids] + 1
        flat = copied(self.digits, ids * self.width, lengths)
        after = np.cumsum(lengths)
        signs = np.full(len(ids), ord(","), np.uint8)
        signs[ends[::2] - 1], signs[ends[1::2] - 1] = ord("|"), ord(";")
        flat[after - 1] = signs
        cuts = np.append(0, after)[np.append(0, ends)[2 * rows.group_starts]].tolist()
        data = flat.tobytes()
        return [data[start : end - 1] if end > start else b"" for start, end in zip(cuts, cuts[1:], strict=False)]


def align_links(text: Column, byte_level: str, pieces: str) -> Column:
    """What :func:`align` finds, without the token lists: struct of the token
    counts ``n_a`` and ``n_b``, ``links`` with one number per group for its pair
    of last tokens, and a digest of all groups, empty for texts without tokens.
    """

    def finisher() -> Callable[[pa.StructArray], pa.StructArray]:
        writer = GroupWriter()

        def finish(aligned: pa.StructArray) -> pa.StructArray:
            rows = Aligned.of(aligned)
            digests = [hashlib.sha256(groups).hexdigest() if groups else "" for groups in writer.texts(rows)]
            links = pa.ListArray.from_arrays(pa.array(rows.group_starts, pa.int32()), pa.array(rows.links()))
            counts = [pa.array(np.diff(starts)) for starts in (rows.a_starts, rows.b_starts)]
            return pa.StructArray.from_arrays([*counts, links, pa.array(digests, pa.string())], ["n_a", "n_b", "links", "groups_sha256"])

        return finish

    return _of_each_part(text, byte_level, pieces, LINKED, finisher)


def link_counts(linked: DataFrame, column: str) -> DataFrame:
    """``(link, n)``: how often each pair of tokens is linked in all rows.

    Each task adds up its own links first, so the shuffle carries no more than
    the distinct pairs of a task.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            new, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            links, where = np.unique(np.concatenate([links, new]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([counts, n]), len(links)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "n"])

    return linked.select(column).mapInArrow(counted, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n"))


def link_strength(links: Column, counts: DataFrame) -> Column:
    """Struct of ``n_best``, the links whose pair is as frequent as any pair of
    their B token, and ``count_sum``, the frequencies of all links added up.

    ``counts`` is the result of :func:`link_counts`.
    """
    table = counts.toArrow().sort_by("link")  # bounded by the vocabularies, see the module's text
    pairs, n = (table.column(c).to_numpy() for c in ("link", "n"))
    b = pairs & 0xFFFFFFFF
    highest = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, b, n)
    shared = SparkContext.getOrCreate().broadcast((pairs, n, n == highest[b]))

    @arrow_udf("struct<n_best: bigint, count_sum: bigint>")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs, counts, best = shared.value
        for batch in batches:
            at = np.searchsorted(pairs, batch.flatten().to_numpy())
            ends = np.append(0, np.cumsum(pc.list_value_length(batch).to_numpy(), dtype=np.int64))
            sums = [pa.array(np.diff(np.append(0, np.cumsum(x[at], dtype=np.int64))[ends])) for x in (best, counts)]
            yield pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    return of_batches(links)
