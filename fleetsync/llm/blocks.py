"""Comparing all members of a group in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1_000  # rows on either side that are compared in one task


def paired_blocks(rows: DataFrame, group: str, key: str, kind: str | None = None, allowed: str = "true") -> DataFrame:
    """Deals the rows of each group out to tasks so that any two of them meet in one.

    A group is split into blocks of about ``BLOCK`` rows by the hash of ``key``, and every two
    blocks make a task. Rows return once for each task, with ``task`` and whether they belong to
    its ``left`` and its ``right`` block; within one block they belong to both. Rows of a
    different ``kind`` lie in different blocks, and ``allowed`` may rule out tasks by their
    kinds ``a.kind`` and ``b.kind``. A block of one row isn't paired with itself.
    """
    rows = rows.withColumn("kind", F.col(kind) if kind else F.lit(0))
    parts = rows.groupBy(group, "kind").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), (F.count("*") == 1).alias("alone"))
    blocks = parts.select(group, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "kind", "alone").select(
        group, F.struct("kind", "part", "alone").alias("block")
    )
    tasks = blocks.withColumnRenamed("block", "a").join(blocks.withColumnRenamed("block", "b"), group).where(f"(a < b OR a = b AND NOT a.alone) AND ({allowed})")
    tasks = tasks.withColumn("block", F.explode(F.array_distinct(F.array("a", "b"))))
    placed = rows.join(parts, [group, "kind"]).withColumn("block", F.struct("kind", F.pmod(F.xxhash64(key), F.col("parts")).cast("int").alias("part"), "alone"))
    return (
        placed.join(tasks, [group, "block"])
        .withColumn("task", F.xxhash64(group, "a", "b"))
        .withColumn("left", F.col("block") == F.col("a"))
        .withColumn("right", F.col("block") == F.col("b"))
        .drop("a", "b", "block", "kind", "parts", "alone")
    )
