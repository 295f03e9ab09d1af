"""Session settings the engine relies on, and table loading."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    # Timestamps are UTC instants; zone-less wire values are read as UTC.
    "spark.sql.session.timeZone": "UTC",
    # Parquet timestamps are written as microseconds, not INT96.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A JSON object with a repeated key keeps the last value, as JSON readers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Runtime re-planning: size-checked broadcast joins, skew splitting,
    # partition coalescing.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job assumes. Safe to call repeatedly."""
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate data.

    This is ``spark.checkpoint.dir``; where that is unset, a folder beside the warehouse's
    tables takes its place, since every executor reaches those too.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(named or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work")
    return sc.getCheckpointDir()


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` once to the shared folder and go on from the written copy.

    Cuts the lineage where one expensive intermediate feeds several consumers, and survives
    the loss of executors. Rows are laid out in one folder per value of ``partition_by``.
    """
    folder = work_folder(df.sparkSession, "intermediate")
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def fence(df: DataFrame) -> DataFrame:
    """Keep later filters from being pushed into ``df``'s projections.

    Catalyst pushes a filter below a projection by inlining the projected
    expressions, so a filter on a parsed field would parse the JSON again for
    every reference. Passing the rows through a one-element ``inline``
    generator keeps such filters above the expensive projection; the cost is a
    row copy.
    """
    from pyspark.sql import functions as F

    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's output or state."""
    return f"{checkpoint_dir(spark).rstrip('/')}/fleetsync-work/{name}-{uuid.uuid4().hex[:12]}"
