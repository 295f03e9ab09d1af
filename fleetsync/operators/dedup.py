"""Exact-duplicate removal and its counts, and digests that tell whether tables hold the same rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_rows(df: DataFrame, columns: list[str] | None = None, place: Column | None = None) -> DataFrame:
    """Drop rows equal in every listed column (all columns by default; nulls equal).

    With ``place``, a column of that name says where the first of equal rows stood.

    Implemented as a hash aggregate with map-side partial aggregation, so a
    value repeated millions of times collapses before the shuffle.
    """
    columns = columns or df.columns
    if place is not None:
        return df.groupBy(*columns).agg(F.min(place).alias("place"))
    return df.select(*columns).dropDuplicates()


def dedup_stats(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``input_rows, output_rows, removed_rows, duplicate_rate`` (percent, 0 on empty input)."""
    columns = columns or df.columns
    groups = df.groupBy(*columns).agg(F.count("*").alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.count("*").cast("bigint").alias("output_rows"),
    ).select(
        "input_rows",
        "output_rows",
        (F.col("input_rows") - F.col("output_rows")).alias("removed_rows"),
        F.when(F.col("input_rows") == 0, F.lit(0.0))
        .otherwise(100.0 * (F.col("input_rows") - F.col("output_rows")) / F.col("input_rows"))
        .alias("duplicate_rate"),
    )


def table_digest(df: DataFrame) -> DataFrame:
    """One row, ``rows, forward, backward``, which is equal for tables that hold the same rows equally often, in any order.

    The last two add up a 64-bit hash of each row, taken over its columns from both ends, so that other tables
    agree in both by a chance of about 2^-128. Columns are of plain types, and a null differs from every value.
    """
    columns = [F.col(c) for c in df.columns]
    values = [*columns, *[c.isNull() for c in columns]]
    total = lambda hashed: F.sum(F.xxhash64(*hashed).cast("decimal(20,0)"))
    return df.agg(F.count(F.lit(1)).alias("rows"), total(values).alias("forward"), total(values[::-1]).alias("backward"))
