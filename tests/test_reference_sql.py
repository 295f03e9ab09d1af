"""Reports compared with their reference SQL run by DuckDB over the same tables."""

import math
import os

import duckdb
import pandas as pd
import pytest

from fleetsync.plans import fleet, maintenance, readings, stored
from fleetsync.plans.reference_sql import REFERENCE_SQL

TABLES = ("vehicles", "maintenance_purchase_orders", "contacts", "odometer", "engine_hours", "pulls", "landed_pages")
JOBS = {
    "po_order_totals": maintenance.po_order_totals,
    "maintenance_cost_by_vehicle_month": maintenance.maintenance_cost_by_vehicle_month,
    "lines_without_vehicle": maintenance.lines_without_vehicle,
    "lines_with_vehicle": maintenance.lines_with_vehicle,
    "latest_odometer": readings.latest_odometer,
    "engine_hours_repeats": readings.engine_hours_repeats,
    "fleet_status_counts": fleet.fleet_status_counts,
    "ata_cost_rollup": maintenance.ata_cost_rollup,
    "vendor_spend_top10": maintenance.vendor_spend_top10,
    "lease_expiring_vehicles": fleet.lease_expiring_vehicles,
    "sold_vehicle_results": fleet.sold_vehicle_results,
    "telematics_coverage": fleet.telematics_coverage,
    "repair_odometer_regressions": maintenance.repair_odometer_regressions,
    "change_activity_daily": stored.change_activity_daily,
    "high_watermark": stored.high_watermark,
    "high_watermark_by_lessee": stored.high_watermark_by_lessee,
    "stale_versions": stored.stale_versions,
}


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


@pytest.fixture(scope="module")
def duck(data_dir):
    base = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con, base


@pytest.mark.parametrize("name", sorted(JOBS))
def test_report_matches_reference_sql(spark, duck, name):
    con, base = duck
    got = JOBS[name](spark, base)
    want = con.execute(REFERENCE_SQL[name]).fetchdf()
    assert list(want.columns) == got.columns
    spark_rows = [tuple(r) for r in got.toPandas().astype(object).itertuples(index=False)]
    duck_rows = [tuple(r) for r in want.astype(object).itertuples(index=False)]
    left, right = _rows(spark_rows), _rows(duck_rows)
    assert len(left) == len(right)
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), (a, b)
