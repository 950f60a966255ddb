"""Adaptive context-mixing range coder for token ids.

Ids are coded in blocks that start afresh and can be decoded alone. Three
models predict the next id of a block from what it has shown so far: order 2
and order 1 remember what followed the last two ids and the last id, order 0
how often each range of ids occurs. The predictions are mixed, each weighted
by how often it was right, into one distribution that drives a range coder.
All blocks of a call advance together, one id a step, so each step is a few
array operations over the blocks.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
#: Buckets of ids that order 0 counts; ids of one bucket are equally likely.
BUCKETS = 64
#: Ids between two updates of the order-0 distribution.
REFRESH = 64
#: Weight of all ids in order 0.
ORDER_0 = 1 << 20
#: Contexts each higher order remembers in a block.
CONTEXTS = 2048
#: The longest streak of right predictions that is told apart, and the weights of streaks.
STREAK = 15
#: Weights of a prediction by its streak, as odds against order 0.
ODDS = np.array([0, 0.15, 0.6, 1.5, 3, 5, 7, 10, 13, 16, 20, 24, 28, 32, 36, 40])
WEIGHTS = (ODDS * ORDER_0).astype(np.int64)

# Coded words have 32 bits; a range of under _BOTTOM would be too coarse for the next id.
_TOP, _BOTTOM, _WORD = np.uint64(1 << 32), np.uint64(1 << 31), np.uint64(32)


class DamagedBlock(ValueError):
    """A block's checksum does not fit its contents."""


class _Mix:
    """The state of the three models for several blocks that advance together."""

    def __init__(self, blocks: int, vocabulary: int):
        self.edges = np.unique((vocabulary * (np.arange(BUCKETS + 1) / BUCKETS) ** 2.5).astype(np.int64))
        self.edges[-1] = vocabulary
        self.width = np.diff(self.edges)
        self.bucket_of = np.repeat(np.arange(len(self.width)), self.width)
        self.row = np.arange(blocks)
        self.counts = np.ones((blocks, len(self.width)), np.int64)
        self.memory = [np.zeros(blocks * CONTEXTS, np.int32) for _ in range(2)]
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)
        self.steps = 0

    def predict(self) -> None:
        """Look up what each order expects next."""
        if self.steps % REFRESH == 0:
            share = self.counts * ORDER_0 // self.counts.sum(axis=1, keepdims=True)
            self.unit = share // self.width + 1
            ends = np.cumsum(self.unit * self.width, axis=1)
            self.start, self.whole = ends - self.unit * self.width, ends[:, -1]
        contexts = self.last * 40503, (self.last * 40503 + self.before) * 2654435761
        self.at = [self.row * CONTEXTS + ((c >> 5 ^ c >> 17) & CONTEXTS - 1) for c in contexts]
        entries = [memory[at] for memory, at in zip(self.memory, self.at, strict=True)]
        self.expected = [(e >> 4).astype(np.int64) for e in entries]
        self.streak = [e & STREAK for e in entries]
        self.weight = [WEIGHTS[s] for s in self.streak]
        self.total = self.whole + self.weight[0] + self.weight[1]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each id's share of the mixed distribution starts, and its size."""
        bucket = self.bucket_of[ids]
        size = self.unit[self.row, bucket]
        start = self.start[self.row, bucket] + (ids - self.edges[bucket]) * size
        for expected, weight in zip(self.expected, self.weight, strict=True):
            start = start + weight * (expected < ids)
            size = size + weight * (expected == ids)
        return start, size

    def find(self, value: np.ndarray) -> np.ndarray:
        """The ids whose shares hold the values."""
        rest, hits = value.copy(), []
        for expected, weight in zip(self.expected, self.weight, strict=True):
            start, size = self.interval(expected)
            hits.append((start <= value) & (value < start + size))
            rest -= weight * (value >= start + size)
        rest = np.clip(rest, 0, self.whole - 1)
        bucket = (self.start <= rest[:, None]).sum(axis=1) - 1
        ids = self.edges[bucket] + np.minimum((rest - self.start[self.row, bucket]) // self.unit[self.row, bucket], self.width[bucket] - 1)
        return np.where(hits[0], self.expected[0], np.where(hits[1], self.expected[1], ids))

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids that came."""
        self.counts[self.row, self.bucket_of[ids]] += 8
        for memory, at, expected, streak in zip(self.memory, self.at, self.expected, self.streak, strict=True):
            right = expected == ids
            kept = right | (streak > 1)
            run = np.where(right, np.minimum(streak + 1, STREAK), np.where(kept, streak >> 1, 1))
            memory[at] = np.where(kept, expected, ids) << 4 | run
        self.before, self.last = self.last, ids
        self.steps += 1


def _shifts(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Blocks whose leading word is settled; where the range got too small it is cut to settle them."""
    settled = (low ^ (low + size)) < _TOP
    small = ~settled & (size < _BOTTOM)
    if small.any():
        size[small] = (~low[small] + np.uint64(1)) & (_BOTTOM - np.uint64(1))
    return np.flatnonzero(settled | small)


def encode_blocks(ids: np.ndarray, vocabulary: int) -> tuple[list[bytes], list[int]]:
    """Coded blocks of ``BLOCK`` ids each, and the CRC-32 of each block's ids.

    Every id must be under ``vocabulary``. The last block is filled up with
    zeros, which the reader drops.
    """
    blocks = -(-len(ids) // BLOCK)
    table = np.zeros(blocks * BLOCK, "<u4")
    table[: len(ids)] = ids
    table = table.reshape(blocks, BLOCK)
    sums = [zlib.crc32(row.tobytes()) for row in table]
    mix = _Mix(blocks, vocabulary)
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    words, used = np.zeros((blocks, BLOCK + 2), "<u4"), np.zeros(blocks, np.int64)
    for column in np.ascontiguousarray(table.T):
        column = column.astype(np.int64)
        mix.predict()
        start, share = mix.interval(column)
        size //= mix.total.astype(np.uint64)
        low += size * start.astype(np.uint64)
        size *= share.astype(np.uint64)
        out = _shifts(low, size)
        words[out, used[out]] = low[out] >> _WORD
        used[out] += 1
        low[out] <<= _WORD
        size[out] <<= _WORD
        mix.learn(column)
    for _ in range(2):
        words[mix.row, used] = low >> _WORD
        used += 1
        low <<= _WORD
    return [row[:n].tobytes() for row, n in zip(words, used.tolist(), strict=True)], sums


def decode_blocks(coded: list[bytes], sums: list[int], n_ids: int, vocabulary: int) -> np.ndarray:
    """The ids of blocks coded by :func:`encode_blocks`; raises :class:`DamagedBlock` if a checksum fails."""
    blocks = len(coded)
    words = np.zeros((blocks, max(map(len, coded), default=0) // 4 + 2), "<u4")
    for row, block in zip(words, coded, strict=True):
        row[: len(block) // 4] = np.frombuffer(block[: len(block) // 4 * 4], "<u4")
    mix = _Mix(blocks, vocabulary)
    low, size, code = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64), np.zeros(blocks, np.uint64)
    used = np.full(blocks, 2)
    for i in range(2):
        code = code << _WORD | words[:, i]
    table = np.zeros((BLOCK, blocks), "<u4")
    for row in table:
        mix.predict()
        size //= mix.total.astype(np.uint64)
        value = np.minimum((code - low) // size, (mix.total - 1).astype(np.uint64)).astype(np.int64)
        row[:] = column = mix.find(value)
        start, share = mix.interval(column)
        low += size * start.astype(np.uint64)
        size *= share.astype(np.uint64)
        out = _shifts(low, size)
        code[out] = code[out] << _WORD | words[out, np.minimum(used[out], words.shape[1] - 1)]
        used[out] += 1
        low[out] <<= _WORD
        size[out] <<= _WORD
        mix.learn(column)
    ids = np.ascontiguousarray(table.T)
    for number, (row, wanted) in enumerate(zip(ids, sums, strict=True)):
        if zlib.crc32(row.tobytes()) != wanted:
            raise DamagedBlock(f"block {number} of {blocks}")
    return ids.ravel()[:n_ids]
