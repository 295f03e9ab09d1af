"""Structured Streaming jobs over stored tables and landed pages.

Each job reads its input folder as a file stream, keeps its state in Spark's
state store under a checkpoint folder, and writes what each micro-batch changed.
``availableNow`` processes everything present and stops, so a call always
terminates; rerunning with the same checkpoint resumes from the files already seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..resources import get_spec
from ..session import configure, work_folder

LANDED_SCHEMA = "pull_id string, page_number bigint, landed_at timestamp, body string"


def stream_table(spark: SparkSession, path: str, schema, files_per_batch: int = 1_000) -> DataFrame:
    """Read a Parquet table as a file stream.

    A folder is streamed as it is; a single file is streamed through its
    parent folder with a file-name filter, since file streams list folders.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def _run(stream: DataFrame, mode: str, work: str, folder: Callable[[int], str]) -> None:
    """Runs a stream to the end of its input and writes each batch's rows to its ``folder``; a repeated batch replaces its own."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(folder(batch_id))

    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_updates(stream: DataFrame, key: list[str], work: str) -> DataFrame:
    """Runs a stream whose batches bring new rows for some keys; returns the latest row of every key.

    Each batch writes the keys that it changed and nothing else.
    """
    _run(stream, "update", work, lambda batch_id: f"{work}/changes/batch={batch_id}")
    changes = stream.sparkSession.read.schema(f"{_ddl(stream)}, batch bigint").parquet(f"{work}/changes")
    values = [c for c in stream.columns if c not in key]
    return changes.groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("latest")).select(*key, "latest.*").select(*stream.columns)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def run_complete(agg: DataFrame, work: str) -> DataFrame:
    """Runs an aggregation whose groups may merge, such as sessions; every batch replaces the whole result."""
    _run(agg, "complete", work, lambda _: f"{work}/result")
    return agg.sparkSession.read.parquet(f"{work}/result")


def hourly_change_counts(lines: DataFrame) -> DataFrame:
    """Tumbling one-hour windows of line changes by watermark time, with cost."""
    return (
        lines.where(F.col("last_change_date").isNotNull())
        .groupBy(F.window("last_change_date", "1 hour"))
        .agg(F.count("*").alias("changes"), F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "changes", "cost")
    )


def stream_change_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly purchase-order line changes, computed by reading the stored lines as a stream."""
    configure(spark)
    spec = get_spec("maintenance_purchase_orders")
    src = stream_table(spark, f"{base}/maintenance_purchase_orders.parquet", spec.schema)
    return run_updates(hourly_change_counts(src), ["window_start"], work_folder(spark, "stream_change_counts_hourly"))


def latest_readings(readings: DataFrame) -> DataFrame:
    """Per vehicle id, the latest reading (date, then history id, then odometer; nulls lowest)."""
    best = F.max(F.struct("odometer_date", "odometer_history_id", "odometer"))
    return (
        readings.where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(best.alias("best"), F.count("*").alias("readings"))
        .select(
            "vehicle_id",
            F.col("best.odometer").alias("odometer"),
            F.col("best.odometer_date").alias("odometer_date"),
            F.col("best.odometer_history_id").alias("odometer_history_id"),
            "readings",
        )
    )


def stream_latest_odometer(spark: SparkSession, base: str) -> DataFrame:
    """Latest odometer reading per vehicle, kept up to date as readings stream in."""
    configure(spark)
    spec = get_spec("odometer")
    src = stream_table(spark, f"{base}/odometer.parquet", spec.schema)
    return run_updates(latest_readings(src), ["vehicle_id"], work_folder(spark, "stream_latest_odometer"))


def pull_sessions(pages: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Session windows of landed pages per pull; a gap longer than ``gap`` opens a new session."""
    return (
        pages.groupBy("pull_id", F.session_window("landed_at", gap))
        .agg(F.count("*").alias("pages"))
        .select("pull_id", F.col("session_window.start").alias("session_start"), F.col("session_window.end").alias("session_end"), "pages")
    )


def stream_pull_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Landing sessions of each pull's pages, by arrival time."""
    configure(spark)
    src = stream_table(spark, f"{base}/landed_pages.parquet", LANDED_SCHEMA)
    return run_complete(pull_sessions(src), work_folder(spark, "stream_pull_sessions"))
