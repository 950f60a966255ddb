"""Byte-pair encoding with an index of pair occurrences.

The distinct words of a batch of texts lie in one symbol array. An index maps
each mergeable pair to all places where it occurs, and pairs are applied in
ascending rank: one step merges a pair everywhere at once and updates the
occurrence lists of the pairs beside it. Texts are then put together from the
ids of their words, which each task remembers for its next batches.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from logframe.llm.common import short_batches, text_slices

#: The split pattern of byte-level vocabularies: contractions, then words,
#: numbers and signs with one space before them, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for ASCII text, where the standard library's patterns are quicker.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
SPACE_BEFORE_WORD = regex.compile(r"(?= \S)", regex.V1)
#: A space before more white space or the end; Arrow's pattern syntax.
LOOSE_SPACE = r" (?:[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]|$)"
#: Pieces of text whose ids a task remembers.
PIECES_KEPT = 400_000
#: Pieces merged together in one index.
PIECES_AT_ONCE = 200_000
#: Text encoded at once, which bounds a task's memory.
BYTES_AT_ONCE = 2 << 20
#: Occurrences from which on a pair is merged by array operations.
MANY = 24

def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BytePairCodec:
    """Encoder and decoder for a byte-level vocabulary in the tokenizers JSON format."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        vocabulary, symbols = data["model"]["vocab"], byte_symbols()
        byte_of = {c: b for b, c in enumerate(symbols)}
        self.byte_ids = np.array([vocabulary[c] for c in symbols], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        #: By rank: the ids of the pair's sides and of what they merge into.
        self.pairs = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self.ranks = {(left, right): rank for rank, (left, right, _) in enumerate(self.pairs)}
        self.size = max(vocabulary.values()) + 1
        keys = np.array([left * self.size + right for left, right, _ in self.pairs], np.int64)
        self.rank_order = np.argsort(keys)
        self.keys = keys[self.rank_order]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items() if token not in self.special}
        bytes_of |= {i: token.encode() for token, i in self.special.items()}
        tokens = [bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.special_pattern = regex.compile("|".join(names)) if names else None
        #: The ids of pieces of text, as the bytes of 32-bit integers.
        self.known: dict[str, bytes] = {}

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, -1 for pairs that never merge."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (right >= 0), self.rank_order[at], -1)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each non-empty word, as the bytes of 32-bit integers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        total = int(ends[-1])
        # Position -1, the end of the arrays, stands for "no symbol".
        ids = np.append(self.byte_ids[np.frombuffer(b"".join(words), np.uint8)], -1)
        after, before = np.arange(1, total + 2), np.arange(-1, total)
        after[ends - 1] = -1
        before[ends - lengths] = -1

        places: dict[int, list[int]] = {}
        active: list[int] = []

        def occurs(found: np.ndarray, positions: np.ndarray) -> None:
            """Add positions to the occurrence lists of the pairs found there."""
            for rank, at in zip(found[found >= 0].tolist(), positions[found >= 0].tolist(), strict=True):
                if rank in places:
                    places[rank].append(at)
                else:
                    places[rank] = [at]
                    heapq.heappush(active, rank)

        occurs(self._ranks_of(ids[:-1], ids[after[:-1]]), np.arange(total))
        # Views of the same memory, quicker for single symbols.
        one_id, one_after, one_before = map(memoryview, (ids, after, before))
        while active:
            rank = heapq.heappop(active)
            (left, right, merged), positions = self.pairs[rank], places.pop(rank)
            if len(positions) >= MANY and left != right:
                at = np.array(positions)
                following = after[at]
                # An entry is stale if an earlier merge has taken one of its symbols.
                there = (ids[at] == left) & (ids[following] == right)
                at, following = at[there], following[there]
                beyond = after[following]
                ids[at], ids[following], after[at], before[beyond] = merged, -1, beyond, at
                occurs(self._ranks_of(ids[at], ids[beyond]), at)
                previous = before[at]
                found = self._ranks_of(ids[previous], ids[at])
                occurs(np.where(previous >= 0, found, -1), previous)
                continue
            for at in sorted(positions):
                following = one_after[at]
                if one_id[at] != left or one_id[following] != right:
                    continue
                beyond, previous = one_after[following], one_before[at]
                one_id[at], one_id[following], one_after[at], one_before[beyond] = merged, -1, beyond, at
                for place, pair in ((at, (merged, one_id[beyond])), (previous, (one_id[previous], merged))):
                    if (new := self.ranks.get(pair)) is not None:
                        if new in places:
                            places[new].append(place)
                        else:
                            places[new] = [place]
                            heapq.heappush(active, new)
        kept = ids[:-1] >= 0
        cuts = (4 * np.cumsum(np.add.reduceat(kept, ends - lengths, dtype=np.int64))).tolist()
        flat = ids[:-1][kept].astype("<i4").tobytes()
        return [flat[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]

    def learn(self, pieces: Iterable[str]) -> None:
        """Work out the ids of the text pieces that are not known yet."""
        known = self.known
        if len(known) > PIECES_KEPT:
            known.clear()
        new = [piece for piece in pieces if piece not in known]
        for start in range(0, len(new), PIECES_AT_ONCE):
            part = new[start : start + PIECES_AT_ONCE]
            split = [(ASCII_WORDS if piece.isascii() else WORDS).findall(piece) for piece in part]
            words = [w for w in dict.fromkeys(chain.from_iterable(split)) if w not in known]
            if words:
                known.update(zip(words, self.merge_words([w.encode() for w in words]), strict=True))
            known.update((piece, b"".join([known[w] for w in words])) for piece, words in zip(part, split, strict=True))

    def _encode_loose(self, text: str) -> bytes:
        """Ids of a text that may hold special tokens or unusual white space."""
        parts, start = [], 0
        for token in self.special_pattern.finditer(text) if self.special_pattern else ():
            parts += [*SPACE_BEFORE_WORD.split(text[start : token.start()]), token[0]]
            start = token.end()
        parts += SPACE_BEFORE_WORD.split(text[start:])
        self.learn({p for p in parts if p not in self.special})
        special = {token: np.array([i], "<i4").tobytes() for token, i in self.special.items()}
        return b"".join([special.get(p) or self.known[p] for p in parts])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; strings of special tokens become their ids.

        Texts are cut at single spaces, before which a word always ends. Each
        distinct piece is looked up once and its ids copied to its places.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        loose = pc.match_substring_regex(texts, "|".join([LOOSE_SPACE, *map(re.escape, self.special)]))
        rows = np.flatnonzero(loose.to_numpy(zero_copy_only=False))
        odd = {row: self._encode_loose(texts[row].as_py()) for row in rows.tolist()}
        cut = pc.split_pattern(pc.if_else(loose, "", texts), " ")
        offsets = cut.offsets.to_numpy()
        pieces = cut.flatten().dictionary_encode()
        distinct, at = pieces.dictionary.to_pylist(), pieces.indices.to_numpy().astype(np.int64)
        # The first piece of a text has no space before it.
        firsts = [distinct[i] for i in at[offsets[:-1]].tolist()]
        spaced = [" " + piece for piece in distinct]
        self.learn(chain(spaced, set(firsts)))
        at[offsets[:-1]] = len(distinct) + np.arange(len(firsts))
        for row in rows.tolist():
            firsts[row] = None
        ids = [self.known[p] for p in spaced] + [odd[i] if p is None else self.known[p] for i, p in enumerate(firsts)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(lengths) - lengths
        flat = copied(np.frombuffer(b"".join(ids), "<i4"), starts[at], lengths[at])
        ends = np.concatenate([[0], np.cumsum(lengths[at])])[offsets]
        return pa.LargeListArray.from_arrays(pa.array(ends), pa.array(flat))

    def decode(self, encoded: pa.Array) -> pa.Array:
        """The text of each list of ids, special tokens included."""
        ids = encoded.flatten().to_numpy()
        lengths = self.token_lengths[ids]
        flat = copied(self.token_bytes, self.token_starts[ids], lengths)
        ends = np.concatenate([[0], np.cumsum(lengths)])[encoded.offsets.to_numpy()]
        return pa.Array.from_buffers(pa.large_string(), len(encoded), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(flat)])


def copied(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` with these starts and lengths, end to end."""
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    shift += np.arange(len(shift))
    return values[shift]


def encode_and_decode(text: Column, tokenizer: str) -> Column:
    """Struct of a text's token ``ids`` and the text ``decoded`` from them.

    ``tokenizer`` is the path of a byte-level vocabulary in the tokenizers JSON
    format. The whole text is encoded, without tokens added around it; a null
    text counts as an empty one.
    """
    short_batches(SparkSession.active())
    with open(tokenizer, encoding="utf-8") as file:
        shared = SparkContext.getOrCreate().broadcast(file.read())

    @arrow_udf("struct<ids: array<int>, decoded: string>")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BytePairCodec(shared.value)
        for texts in batches:
            done = []
            for part in text_slices(texts, BYTES_AT_ONCE):
                ids = codec.encode(part)
                done.append(pa.StructArray.from_arrays([ids.cast(pa.list_(pa.int32())), codec.decode(ids).cast(pa.string())], ["ids", "decoded"]))
            yield pa.concat_arrays(done)

    return of_batches(text)
