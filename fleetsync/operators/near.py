"""Joining texts that differ by one character."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(text: Column, whole: int, shortened: int) -> Column:
    """Hashes of a text and of every text with one character left out.

    Two texts that differ in one character are equal once it is left out at the same place in both. If one has a
    character more, it equals the other once that is left out; ``whole`` and ``shortened`` mark the two roles.
    """
    left_out = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    cut = F.transform(places, lambda i: F.struct(i.alias("place"), left_out(i).alias("text")))
    return F.array_distinct(F.concat(
        F.array(F.xxhash64(F.lit(whole), text)),
        F.transform(cut, lambda c: F.xxhash64(c["place"], c["text"])),
        F.transform(cut, lambda c: F.xxhash64(F.lit(shortened), c["text"])),
    ))


def one_character_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """``value, near`` for every value of the one-column tables ``left`` and ``right`` that differ by one character.

    That is one character replaced, removed or inserted. Values are compared once however often they occur, and each pair
    is returned once. A value of n characters has about 2 n keys, which are joined by their hashes and then verified.
    """
    sides = [
        df.select(F.col(df.columns[0]).alias(name)).dropna().distinct().select(name, F.explode(_keys(F.col(name), *marks)).alias("key"))
        for df, name, marks in ((left, "value", (-1, -2)), (right, "near", (-2, -1)))
    ]
    return sides[0].join(sides[1], "key").where(F.levenshtein("value", "near", 1) == 1).select("value", "near").distinct()
