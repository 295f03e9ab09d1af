"""Reports over the stored typed tables: versions, watermarks, schemas, activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import EMPTY_FILTERS_HASH
from ..operators.dedup import table_digest
from ..operators.incremental import window_start_column
from ..operators.versions import current_versions, version_counts
from ..resources import RESOURCES, get_spec
from ..session import configure, read_table, work_folder
from ..sources.tables import ENGINE_VERSION, TableError, save_parquet


def stored(spark: SparkSession, base: str, resource: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, resource)


def current_vehicles(vehicles: DataFrame, repeats: bool = False) -> DataFrame:
    """Latest version of each vehicle (ties kept, exact repeats once unless ``repeats``)."""
    return current_versions(vehicles, "lessor_vehicle_number", repeats=repeats)


def current_maintenance_lines(lines: DataFrame, repeats: bool = False) -> DataFrame:
    """Latest version of each purchase-order line (ties kept, exact repeats once unless ``repeats``)."""
    return current_versions(lines, "po_details_id", repeats=repeats)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def high_watermark_profile(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        spec = get_spec(name)
        hw = F.max("last_change_date") if spec.incremental else F.lit(None).cast("timestamp")
        parts.append(
            df.agg(
                F.count("*").alias("rows"),
                F.count_if(F.col("last_change_date").isNull()).alias("null_watermarks"),
                hw.alias("high_watermark"),
            ).select(F.lit(name).alias("resource"), "*")
        )
    return _union(parts)


def high_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Rows, rows without a watermark and the high watermark of each stored table."""
    return high_watermark_profile({r: stored(spark, base, r) for r in RESOURCES})


def high_watermark_by_lessee(spark: SparkSession, base: str) -> DataFrame:
    """High watermark and rows per lessee in the vehicle and purchase-order tables."""
    parts = [
        stored(spark, base, r)
        .groupBy("lessee_code")
        .agg(F.count("*").alias("rows"), F.max("last_change_date").alias("high_watermark"))
        .select(F.lit(r).alias("resource"), "lessee_code", "rows", "high_watermark")
        for r in ("vehicles", "maintenance_purchase_orders")
    ]
    return _union(parts)


def change_activity_daily(spark: SparkSession, base: str) -> DataFrame:
    """Stored changes per table and UTC day of their watermark."""
    parts = [
        stored(spark, base, r)
        .where(F.col("last_change_date").isNotNull())
        .groupBy(F.date_trunc("day", "last_change_date").alias("day"))
        .agg(F.count("*").alias("changes"))
        .select(F.lit(r).alias("resource"), "day", "changes")
        for r in RESOURCES
    ]
    return _union(parts)


def stale_versions_frame(vehicles: DataFrame, lines: DataFrame) -> DataFrame:
    v = version_counts(vehicles, "lessor_vehicle_number").select(
        F.lit("vehicles").alias("resource"), F.col("lessor_vehicle_number").alias("record_key"), "*"
    ).drop("lessor_vehicle_number")
    m = version_counts(lines.withColumn("po_details_id", F.col("po_details_id").cast("string")), "po_details_id").select(
        F.lit("maintenance_purchase_orders").alias("resource"), F.col("po_details_id").alias("record_key"), "*"
    ).drop("po_details_id")
    return v.unionByName(m).where(F.col("versions") >= 2)


def stale_versions(spark: SparkSession, base: str) -> DataFrame:
    """Records stored in more than one version, left behind by the keyless merge."""
    return stale_versions_frame(stored(spark, base, "vehicles"), stored(spark, base, "maintenance_purchase_orders"))


def refresh_window_frame(tables: dict[str, DataFrame], lookback_days=7, earliest_date: dt.date | None = None, cursor=None) -> DataFrame:
    parts = []
    floor = (
        F.lit(dt.datetime(earliest_date.year, earliest_date.month, earliest_date.day, tzinfo=dt.timezone.utc))
        if earliest_date
        else F.lit(None).cast("timestamp")
    )
    cur = F.lit(cursor) if cursor is not None else F.lit(None).cast("timestamp")
    for name, df in tables.items():
        prior = df.agg(F.max("last_change_date").alias("prior"))
        cols = window_start_column(F.col("prior"), lookback_days, floor, cur)
        parts.append(prior.select(F.lit(name).alias("resource"), *[c.alias(k) for k, c in cols.items()]))
    return _union(parts)


def refresh_window(spark: SparkSession, base: str) -> DataFrame:
    """Where each incremental table's next refresh window starts, with audit flags.

    Uses a 7-day lookback, a floor of 2026-02-24 and no cursor.
    """
    tables = {r: stored(spark, base, r) for r in RESOURCES if get_spec(r).incremental}
    return refresh_window_frame(tables, 7, dt.date(2026, 2, 24), None)


def stored_schema_check(spark: SparkSession, base: str) -> DataFrame:
    """Stored columns and types against the declared schemas."""
    rows = []
    for name, spec in RESOURCES.items():
        df = stored(spark, base, name)
        have = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        want = {f.name: f.dataType.simpleString() for f in spec.schema.fields}
        for col in list(want) + [c for c in have if c not in want]:
            d, s = want.get(col), have.get(col)
            status = "ok" if d == s else "missing" if s is None else "unexpected" if d is None else "type_mismatch"
            rows.append((name, col, d, s, status))
    return spark.createDataFrame(
        rows, "resource string, column_name string, declared_type string, stored_type string, status string"
    )


def table_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Each stored table described as the refresh sidecar describes it."""
    started = dt.datetime.now(dt.timezone.utc)
    stats = high_watermark(spark, base).collect()
    completed = dt.datetime.now(dt.timezone.utc)
    rows = [
        (
            r.resource,
            ENGINE_VERSION,
            started,
            completed,
            r.high_watermark,
            r.rows,
            "parquet",
            "snappy",
            EMPTY_FILTERS_HASH,
        )
        for r in stats
    ]
    return spark.createDataFrame(
        rows,
        "endpoint string, engine_version string, run_started_utc timestamp, run_completed_utc timestamp,"
        " most_recent_record_utc timestamp, record_count bigint, output_format string, compression string,"
        " filters_hash string",
    )


def parquet_roundtrip(df: DataFrame, folder: str, codecs=("snappy", "gzip", "zstd", "lz4", "none")) -> DataFrame:
    """Writes ``df`` with each Parquet codec, reads all copies back and compares them as multisets.

    Every value of the original and of each copy is read and goes into the table's digest; no rows are shuffled.
    """
    spark, copies = df.sparkSession, []
    if df.isEmpty():
        raise TableError("refusing to write an empty table")
    for codec in codecs:
        save_parquet(df, f"{folder}/{codec}", codec)
        copies.append(spark.read.parquet(f"{folder}/{codec}"))
    digests = [table_digest(table.select(*df.columns)).select(F.lit(i).alias("copy"), "*") for i, table in enumerate([df, *copies])]
    original, *found = [tuple(row)[1:] for row in _union(digests).orderBy("copy").collect()]
    report = [(codec, digest[0], copy.dtypes == df.dtypes and digest == original) for codec, copy, digest in zip(codecs, copies, found)]
    return spark.createDataFrame(report, "codec string, record_count bigint, identical boolean")


def parquet_roundtrip_codecs(spark: SparkSession, base: str) -> DataFrame:
    """The stored purchase-order lines written with every supported codec and read back."""
    return parquet_roundtrip(stored(spark, base, "maintenance_purchase_orders"), work_folder(spark, "parquet_roundtrip"))
