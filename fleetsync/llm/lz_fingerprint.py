"""Fingerprints of texts from the phrases a Lempel-Ziv parse finds in them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VALUES = 64  # smallest hashes kept, of 16 bits each
_random = np.random.default_rng(64)
FACTORS = _random.integers(1, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
MASKS = _random.integers(1, 1 << 63, VALUES, np.uint64)


def phrases(data: bytes) -> set[int]:
    """Hashes of the dictionary that a parse builds: each phrase is the shortest stretch that isn't in it yet.

    A phrase's hash follows from its bytes one by one, so the parse needs no copies of them. A last
    stretch that is already in the dictionary adds nothing.
    """
    known, phrase = set(), 0
    add = known.add
    for byte in data:
        phrase = (phrase * 0x2F0B4C47 + byte + 1) & 0xFFFFFFFFFFFFFFF
        if phrase not in known:
            add(phrase)
            phrase = 0
    return known


def fingerprint_of(text: str | None) -> str:
    """``VALUES`` groups of four hexadecimal digits; those of the empty text are all zero."""
    known = phrases(text.encode()) if text else ()
    if not known:
        return "0000" * VALUES
    hashes = np.fromiter(known, np.uint64, len(known))
    least = np.full(VALUES, np.iinfo(np.uint64).max)
    for i in range(0, len(hashes), 1 << 14):
        mixed = (hashes[i : i + (1 << 14), None] ^ MASKS) * FACTORS
        least = np.minimum(least, ((mixed ^ mixed >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)).min(0))
    return (least * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).astype(">u2").tobytes().hex()


def fingerprint(text: Column | str) -> Column:
    """Fingerprints of whole texts. Equal texts have equal ones; null counts as the empty text."""

    @F.arrow_udf("string")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(text.as_py()) for text in texts], pa.string())

    return found(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """The share of equal values of two fingerprints, which estimates the share of phrases that two texts have in common."""
    left, right = (F.col(c) if isinstance(c, str) else c for c in (left, right))
    equal = [(F.substring(left, 4 * i + 1, 4) == F.substring(right, 4 * i + 1, 4)).cast("int") for i in range(VALUES)]
    return sum(equal[1:], equal[0]) / F.lit(float(VALUES))
