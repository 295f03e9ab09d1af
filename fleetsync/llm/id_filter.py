"""Leaving out most of the rows that a join would drop, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAPS = 1024  # of 4 KB each, so the filter never takes more than 4 MB


def _marked(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``_marked``: whether the bit of their ``column`` is set in the filter of ``ids``."""
    number = F.pmod(F.xxhash64(column), F.lit(BITMAPS * 32768)) + 1
    bits = ids.select(number.alias("number")).groupBy(F.bitmap_bucket_number("number").alias("_bitmap")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("_bits"))
    at = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    joined = rows.withColumn("_bitmap", F.bitmap_bucket_number(number)).join(F.broadcast(bits), "_bitmap", "left")
    return joined.withColumn("_marked", F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1).drop("_bitmap", "_bits")


def maybe_among(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is in ``ids``, and some others.

    One bit of a filter of fixed size stands for the hash of each id. Few others pass while
    ``ids`` are below some millions; beyond that the filter fills up, and more and more rows
    pass, so what follows must not rely on it.
    """
    return _marked(rows, ids, column).where("_marked").drop("_marked")


def surely_not_among(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows that ``maybe_among`` leaves out."""
    return _marked(rows, ids, column).where("NOT coalesce(_marked, false)").drop("_marked")
