"""Each lessee's own data, written so that it can be handed over."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..resources import get_spec
from ..session import configure, read_table, work_folder
from ..sources.tables import parquet_scan, publish
from .stored import _union, current_maintenance_lines, current_vehicles


def deliver(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Writes the rows of each table for their lessees, and returns what each delivery holds.

    A delivery is the folder ``<root>/<table>/parquet/run-<n>/delivery=lessee-<code>`` of Parquet files with all
    columns. Rows without a lessee code are set aside in ``delivery=unassigned``. The manifest of
    the latest run names the deliveries that hold; those of earlier runs are replaced by it.
    """
    reports = []
    for name, df in tables.items():
        spec, started = get_spec(name), dt.datetime.now(dt.timezone.utc)
        delivery = F.coalesce(F.concat(F.lit("lessee-"), F.col("lessee_code")), F.lit("unassigned"))
        manifest = {"endpoint": name, "run_mode": "delivery", "run_started_utc": started.isoformat()}
        publish(df.select(*spec.columns), f"{root}/{name}", manifest=manifest, watermark=None, by=("delivery", delivery), allow_empty=True)
        latest = F.max(spec.watermark) if spec.watermark else F.lit(None).cast("timestamp")
        written = parquet_scan(df.sparkSession, f"{root}/{name}", spec.schema)
        reports.append(written.groupBy("lessee_code").agg(F.count("*").alias("record_count"), latest.alias("most_recent_record_utc")).select(F.lit(name).alias("resource"), "*"))
    return _union(reports)


def deliver_by_lessee(spark: SparkSession, base: str) -> DataFrame:
    """Current vehicles, maintenance lines and readings, one delivery for each lessee."""
    configure(spark)
    tables = {name: read_table(spark, base, name) for name in ("vehicles", "maintenance_purchase_orders", "odometer", "engine_hours")}
    tables["vehicles"] = current_vehicles(tables["vehicles"])
    tables["maintenance_purchase_orders"] = current_maintenance_lines(tables["maintenance_purchase_orders"])
    for name in ("odometer", "engine_hours"):
        tables[name] = tables[name].dropDuplicates()
    return deliver(tables, work_folder(spark, "deliveries"))
