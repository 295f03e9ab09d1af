"""Byte-level byte-pair encoding and decoding with a published vocabulary."""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Splits a text into the pieces that are encoded one by one, as published with the 50k vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded pieces each Python worker remembers; when full, it starts afresh.
REMEMBERED_PIECES = 500_000


FAN = 16  # children of each node of the segment tree


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the neighbouring pair of lowest rank, the leftmost first, is merged until none is left.

    A segment tree over the byte positions holds, at each live token's first byte, the rank of
    the pair it begins, and above that the leftmost smallest one of each stretch. A merge changes
    three leaves, so a piece of n bytes takes O(n log n) steps, however long it is.
    """
    n, get = len(piece), ranks.get
    end = list(range(1, n + 1))  # by a token's first byte: where it ends
    before = list(range(-1, n - 1))  # and where the token before it begins
    none = len(ranks) * n + n  # ranks are held as rank * n + position
    leaves = [none if (rank := get(piece[i : i + 2])) is None else rank * n + i for i in range(n - 1)] + [none]
    tree = [leaves]
    while len(tree[-1]) > FAN:
        below = tree[-1]
        tree.append([min(below[i : i + FAN]) for i in range(0, len(below), FAN)])
    top = tree[-1]
    while (best := min(top)) != none:
        i = best % n
        j = end[i]
        k = end[i] = end[j]
        leaves[i] = leaves[j] = none
        if k < n:
            before[k] = i
            if (rank := get(piece[i : end[k]])) is not None:
                leaves[i] = rank * n + i
        h = before[i]
        if h >= 0:
            leaves[h] = none if (rank := get(piece[h:k])) is None else rank * n + h
        if top is not leaves:
            for at in (i, j, h) if h >= 0 else (i, j):
                for below, above in zip(tree, tree[1:]):
                    at //= FAN
                    least = min(below[at * FAN : at * FAN + FAN])
                    if above[at] == least:
                        break
                    above[at] = least
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class Vocabulary:
    """Ranks of a vocabulary file, one ``base64(token) rank`` a line, and the pattern that splits texts."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        tokens = sorted(self.ranks, key=self.ranks.get)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.length = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.length[[self.ranks[t] for t in tokens]] = [len(t) for t in tokens]
        self.start = np.cumsum(self.length) - self.length
        self.split = regex.compile(pattern).findall
        self.known = _Pieces(self.ranks)

    def encode(self, text: str | None) -> bytes:
        """The ids as 32-bit integers, one after another."""
        known = self.known
        return b"".join([known[piece] for piece in self.split(text)]) if text else b""

    def decode(self, ids: np.ndarray) -> bytes:
        length = self.length[ids]
        ends = np.cumsum(length)
        return self.bytes[np.repeat(self.start[ids] - ends + length, length) + np.arange(ends[-1] if len(ids) else 0)].tobytes()


class _Pieces(dict):
    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        rank = self.ranks.get(raw)
        ids = array("i", [rank] if rank is not None else merge(raw, self.ranks)).tobytes()
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        if len(raw) <= 64:
            self[piece] = ids
        return ids


@lru_cache(2)
def vocabulary(ranks: bytes, pattern: str) -> Vocabulary:
    """Each Python worker reads a vocabulary once and keeps it from task to task."""
    return Vocabulary(ranks, pattern)


def read_ranks(path: str) -> bytes:
    """A vocabulary file, read where the query is written; its tasks get the content."""
    with open(path, "rb") as f:
        return f.read()


def encode(text: Column | str, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of whole texts, special tokens counted as ordinary text. Null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        own = vocabulary(ranks, pattern)
        encoded = [own.encode(text.as_py()) for text in texts]
        values = pa.Array.from_buffers(pa.int32(), sum(map(len, encoded)) // 4, [None, pa.py_buffer(b"".join(encoded))])
        return pa.ListArray.from_arrays(pa.array(accumulate((len(e) // 4 for e in encoded), initial=0), pa.int32()), values)

    return ids(text)


def decode(ids: Column | str, ranks: bytes) -> Column:
    """The bytes that token ids stand for. They are valid UTF-8 if the ids are those of a whole text; null ids give none."""

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        own = vocabulary(ranks, SPLIT_PATTERN)
        return pa.array([own.decode(ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int32)) for ids in lists], pa.binary())

    return decoded(ids)
