"""Record versions in keyless stored tables.

A keyless merge keeps the old row of a record changed before a refresh window
next to its new row, so a stored table may hold several versions of one
record. The *current* version of a record is its row (or rows, when tied) with
the latest watermark; a record whose watermarks are all null has only null-
watermark rows, and those are its current version. Exact repeats count once.
Rows without a record key cannot be versioned and are all current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BITMAPS = 1024  # of 32,768 bits each


def maybe_repeated(df: DataFrame, key: str, name: str) -> DataFrame:
    """Adds ``name``: true for rows whose ``key`` is null or has other rows, and for some that stand alone; false for the rest.

    Only keys are shuffled. Those with several rows are marked in a filter of at most 4 MB, which goes to every
    task. It fills up beyond some millions of them, and then marks more and more of the others too.
    """
    number = F.pmod(F.xxhash64(key), F.lit(BITMAPS * 32_768)) + 1
    several = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("__n")).where("__n > 1").select(number.alias("__number"))
    bits = several.groupBy(F.bitmap_bucket_number("__number").alias("__bitmap")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("__number")).alias("__bits"))
    at = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1, F.lit(False))
    rows = df.withColumn("__bitmap", F.bitmap_bucket_number(number)).join(F.broadcast(bits), "__bitmap", "left")
    return rows.select(*df.columns, (F.col(key).isNull() | marked).alias(name))


def current_versions(df: DataFrame, key: str, watermark: str = "last_change_date", repeats: bool = False) -> DataFrame:
    """Distinct rows carrying the latest watermark of their key.

    The latest watermark per key is a partial aggregate over two columns, joined
    back on the key, which adaptive execution broadcasts when small and splits
    when skewed; no key's rows are gathered into one window partition. A row that is
    alone with its key is current as it is, so only the others are joined and compared
    for exact repeats. Reports that repeats can't change pass ``repeats=True``, and then
    read no more columns than they use.
    """
    if not repeats:
        rows = maybe_repeated(df, key, "__repeated")
        alone, others = rows.where("NOT __repeated").drop("__repeated"), rows.where("__repeated").drop("__repeated")
        return alone.unionByName(current_versions(others, key, watermark, repeats=True).dropDuplicates())
    latest = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(watermark).alias("__latest"))
    keyed = df.where(F.col(key).isNotNull()).join(latest, key).where(
        F.col("__latest").isNull() | (F.col(watermark) == F.col("__latest"))
    )
    return keyed.select(*df.columns).unionByName(df.where(F.col(key).isNull()))


def version_counts(df: DataFrame, key: str, watermark: str = "last_change_date") -> DataFrame:
    """Per non-null key: distinct rows, oldest and newest non-null watermark."""
    return (
        df.where(F.col(key).isNotNull())
        .dropDuplicates()
        .groupBy(key)
        .agg(
            F.count("*").alias("versions"),
            F.min(watermark).alias("oldest_watermark"),
            F.max(watermark).alias("newest_watermark"),
        )
    )
