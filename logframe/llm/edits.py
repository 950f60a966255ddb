"""Edit distances of many pairs of texts at once.

Equal starts and ends are cut off first. What is left is compared by Myers' bit
vectors: a column of the distance table is held as differences, one bit a
character, and all pairs of about the same length advance together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Entries of the table that says where each pair has each character; bounds its memory.
TABLE = 1 << 21
#: Pairs for each 64 characters from which on array steps are quicker than whole numbers.
MANY = 8

_ONE, _TOP, _WORD = np.uint64(1), np.uint64(63), 64


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All code points of some texts in turn, where each text starts, and how many it has."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    return np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), "<u4"), np.cumsum(lengths) - lengths, lengths


def _equal_run(x: np.ndarray, x_at: np.ndarray, y: np.ndarray, y_at: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many characters from ``x_at`` and ``y_at`` on are equal, going by ``step``, up to ``most``."""
    run, open_rows, width = np.zeros(len(most), np.int64), np.flatnonzero(most > 0), 16
    while len(open_rows):
        offsets = run[open_rows, None] + np.arange(width)
        inside = offsets < most[open_rows, None]
        offsets = np.where(inside, offsets, 0) * step
        same = inside & (x[x_at[open_rows, None] + offsets] == y[y_at[open_rows, None] + offsets])
        run[open_rows] += np.where(same.all(axis=1), width, same.argmin(axis=1))
        open_rows = open_rows[same.all(axis=1)]
    return run


def _one_distance(short: np.ndarray, long: np.ndarray) -> int:
    """The edit distance of two texts, with bit vectors as whole numbers."""
    places: dict[int, int] = {}
    for at, char in enumerate(short.tolist()):
        places[char] = places.get(char, 0) | 1 << at
    full, last, distance = (1 << len(short)) - 1, len(short) - 1, len(short)
    up, down = full, 0
    for char in long.tolist():
        equal = places.get(char, 0)
        across = (((equal & up) + up) ^ up) | equal
        rises, falls = down | (full & ~(across | up)), up & across
        distance += (rises >> last) - (falls >> last)
        rises, falls = (rises << 1 | 1) & full, falls << 1 & full
        vertical = equal | down
        up, down = falls | (full & ~(vertical | rises)), rises & vertical
    return distance


def _distances(codes: np.ndarray, letters: int, short: tuple[np.ndarray, np.ndarray], long: tuple[np.ndarray, np.ndarray], words: int) -> np.ndarray:
    """Edit distances of pairs whose shorter texts fit ``words`` 64-bit numbers, the longest longer text first."""
    (short_at, m), (long_at, n) = short, long
    pairs = len(m)
    row = np.repeat(np.arange(pairs), m)
    place = np.arange(len(row)) - np.repeat(np.cumsum(m) - m, m)
    table = np.zeros(pairs * letters * words, np.uint64)
    entry = (row * letters + codes[short_at[row] + place]) * words + place // _WORD
    np.add.at(table, entry, _ONE << (place % _WORD).astype(np.uint64))
    first, last = np.arange(pairs) * letters, ((m - 1) % _WORD).astype(np.uint64)
    up, down = np.full((words, pairs), ~np.uint64(0)), np.zeros((words, pairs), np.uint64)
    distance = m.astype(np.uint64)
    active = np.searchsorted(-n, -np.arange(n[0]), side="left")
    for column, k in enumerate(active.tolist()):
        at = (first[:k] + codes[long_at[:k] + column]) * words
        risen, fallen = _ONE, np.uint64(0)
        for word in range(words):
            equal, p, d = table[at + word], up[word, :k], down[word, :k]
            vertical = equal | d
            equal |= fallen
            across = (((equal & p) + p) ^ p) | equal
            rises, falls = d | ~(across | p), p & across
            if word == words - 1:
                distance[:k] += (rises >> last[:k] & _ONE) - (falls >> last[:k] & _ONE)
            above = risen, fallen
            risen, fallen = rises >> _TOP, falls >> _TOP
            rises, falls = rises << _ONE | above[0], falls << _ONE | above[1]
            up[word, :k] = falls | ~(vertical | rises)
            down[word, :k] = rises & vertical
    return distance.astype(np.int64)


def within_edits(a: pa.Array, b: pa.Array, most: np.ndarray) -> np.ndarray:
    """Whether each text of ``a`` turns into that of ``b`` by at most so many single-character edits."""
    (x, x_at, x_size), (y, y_at, y_size) = _characters(a), _characters(b)
    shorter = np.minimum(x_size, y_size)
    start = _equal_run(x, x_at, y, y_at, shorter, 1)
    end = _equal_run(x, x_at + x_size - 1, y, y_at + y_size - 1, shorter - start, -1)
    x_left, y_left = x_size - start - end, y_size - start - end
    # Replacing all that is left takes as many edits as the longer rest has characters.
    within = np.maximum(x_left, y_left) <= most
    rows = np.flatnonzero(~within & (np.abs(x_left - y_left) <= most) & (np.minimum(x_left, y_left) > 0))
    if not len(rows):
        return within
    chars = np.append(x, y)
    code = np.zeros(int(chars.max()) + 1, np.int32)
    code[chars] = 1
    letters = int(code.sum())
    code[code > 0] = np.arange(letters)
    codes = code[chars]
    x_at, y_at = (x_at + start)[rows], (y_at + start + len(x))[rows]
    swapped = (x_left > y_left)[rows]
    short_at, long_at = np.where(swapped, y_at, x_at), np.where(swapped, x_at, y_at)
    m, n = np.minimum(x_left, y_left)[rows], np.maximum(x_left, y_left)[rows]
    words = -(-m // _WORD)
    order = np.lexsort((-n, words))
    for group in np.split(order, np.flatnonzero(np.diff(words[order])) + 1):
        size = int(words[group[0]])
        if len(group) < MANY * size:
            found = [_one_distance(codes[short_at[i] : short_at[i] + m[i]], codes[long_at[i] : long_at[i] + n[i]]) for i in group.tolist()]
            within[rows[group]] = found <= most[rows[group]]
            continue
        for part in np.array_split(group, -(-len(group) * letters * size // TABLE)):
            if len(part):
                found = _distances(codes, letters, (short_at[part], m[part]), (long_at[part], n[part]), size)
                within[rows[part]] = found <= most[rows[part]]
    return within
