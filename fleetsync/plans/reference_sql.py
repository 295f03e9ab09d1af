"""Reference SQL (DuckDB dialect) stating what several reports return.

Each constant reads the stored tables registered as views under their own
names and is used by the test suite to check the Spark plan of the report of
the same name. Timestamps are converted to UTC wall time before truncation so
the result does not depend on the DuckDB session zone.
"""

# Latest version per record: the rows carrying the record's largest
# watermark (all rows when every watermark is null), exact repeats once;
# rows without a record key are all kept.
_CURRENT = """
{name} AS (
  SELECT d.* FROM (SELECT DISTINCT * FROM {table}) d
  JOIN (SELECT {key} AS k, max(last_change_date) AS m FROM {table} WHERE {key} IS NOT NULL GROUP BY 1) l
    ON d.{key} = l.k AND (l.m IS NULL OR d.last_change_date = l.m)
  UNION ALL
  SELECT * FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NULL
)"""

CURRENT_VEHICLES_CTE = _CURRENT.format(name="current_vehicles", table="vehicles", key="lessor_vehicle_number")
CURRENT_LINES_CTE = _CURRENT.format(name="current_lines", table="maintenance_purchase_orders", key="po_details_id")

PO_ORDER_TOTALS_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT po_number, min(lessee_code) AS lessee_code, min(lessor_vehicle_number) AS lessor_vehicle_number,
       count(*) AS lines, coalesce(sum(cost), 0) AS total_cost, coalesce(sum(quantity), 0) AS total_quantity,
       min(repair_date) AS first_repair_date, bool_and(bill_paid_date IS NOT NULL) AS paid
FROM current_lines WHERE po_number IS NOT NULL GROUP BY po_number"""

MAINTENANCE_COST_BY_VEHICLE_MONTH_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT lessor_vehicle_number, date_trunc('month', repair_date AT TIME ZONE 'UTC') AS month,
       count(*) AS lines, count(DISTINCT po_number) AS orders, coalesce(sum(cost), 0) AS cost
FROM current_lines WHERE repair_date IS NOT NULL GROUP BY 1, 2"""

LINES_WITHOUT_VEHICLE_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT po_details_id, po_number, lessor_vehicle_number, lessee_code, cost FROM current_lines l
WHERE lessor_vehicle_number IS NULL
   OR NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.lessor_vehicle_number = l.lessor_vehicle_number)"""

LINES_WITH_VEHICLE_SQL = f"""WITH {CURRENT_LINES_CTE}, {CURRENT_VEHICLES_CTE}
SELECT l.po_details_id, l.po_number, l.lessor_vehicle_number, l.lessee_code AS line_lessee_code,
       v.lessee_code AS vehicle_lessee_code, v.make_vin, v.model_vin, v.model_year, l.cost, l.repair_date
FROM current_lines l JOIN current_vehicles v ON l.lessor_vehicle_number = v.lessor_vehicle_number"""

LATEST_ODOMETER_SQL = """
SELECT vehicle_id, odometer, odometer_date, odometer_history_id, readings FROM (
  SELECT *, count(*) OVER (PARTITION BY vehicle_id) AS readings,
         row_number() OVER (PARTITION BY vehicle_id ORDER BY odometer_date DESC NULLS LAST,
                            odometer_history_id DESC NULLS LAST, odometer DESC NULLS LAST) AS rn
  FROM odometer WHERE vehicle_id IS NOT NULL) WHERE rn = 1"""

ENGINE_HOURS_REPEATS_SQL = """
SELECT vehicle_id, count(*) AS readings, min(hour_meter) AS min_hour_meter, max(hour_meter) AS max_hour_meter,
       max(hour_meter_date) AS latest_reading_date
FROM (SELECT DISTINCT * FROM engine_hours WHERE vehicle_id IS NOT NULL) GROUP BY vehicle_id HAVING count(*) >= 2"""

FLEET_STATUS_COUNTS_SQL = f"""WITH {CURRENT_VEHICLES_CTE}
SELECT CASE grouping(lessee_code, status_code) WHEN 0 THEN 'lessee_status' WHEN 1 THEN 'lessee' ELSE 'all' END AS level,
       lessee_code, status_code, count(DISTINCT lessor_vehicle_number) AS vehicles
FROM current_vehicles GROUP BY ROLLUP (lessee_code, status_code)"""

ATA_COST_ROLLUP_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT CASE grouping(lessee_code, ata_code) WHEN 0 THEN 'lessee_ata' WHEN 1 THEN 'lessee' ELSE 'all' END AS level,
       lessee_code, ata_code, count(*) AS lines, coalesce(sum(cost), 0) AS cost, avg(cost) AS average_cost
FROM current_lines GROUP BY ROLLUP (lessee_code, ata_code)"""

VENDOR_SPEND_TOP10_SQL = f"""WITH {CURRENT_LINES_CTE},
spend AS (SELECT lessee_code, vendor_id, min(vendor_name) AS vendor_name, count(*) AS lines, coalesce(sum(cost), 0) AS spend
          FROM current_lines WHERE vendor_id IS NOT NULL GROUP BY 1, 2)
SELECT lessee_code, rank, vendor_id, vendor_name, lines, spend FROM (
  SELECT *, row_number() OVER (PARTITION BY lessee_code ORDER BY spend DESC, vendor_id) AS rank FROM spend)
WHERE rank <= 10"""

LEASE_EXPIRING_VEHICLES_SQL = f"""WITH {CURRENT_VEHICLES_CTE}
SELECT lessor_vehicle_number, lessee_code, lease_end_date,
       CAST(floor(epoch_us(lease_end_date) - epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00')) // 86400000000 AS BIGINT) AS days_left
FROM current_vehicles
WHERE status_code IN (0, 1, 2) AND lease_end_date >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
  AND lease_end_date < TIMESTAMPTZ '2026-06-01 00:00:00+00'"""

SOLD_VEHICLE_RESULTS_SQL = f"""WITH {CURRENT_VEHICLES_CTE}
SELECT lessee_code, count(*) AS sold, count(sold_amount) AS with_amount, coalesce(sum(sold_amount), 0) AS total_sold,
       coalesce(sum(CASE WHEN sold_amount IS NOT NULL AND remaining_book_value IS NOT NULL THEN remaining_book_value END), 0) AS total_book,
       coalesce(sum(CASE WHEN sold_amount IS NOT NULL AND remaining_book_value IS NOT NULL THEN sold_amount - remaining_book_value END), 0) AS gain
FROM current_vehicles WHERE status_code IN (3, 4) GROUP BY lessee_code"""

TELEMATICS_COVERAGE_SQL = f"""WITH {CURRENT_VEHICLES_CTE}
SELECT lessee_code, count(DISTINCT lessor_vehicle_number) AS vehicles,
       count(DISTINCT CASE WHEN telematics_device_id IS NOT NULL THEN lessor_vehicle_number END) AS with_device,
       count(DISTINCT CASE WHEN telematics_device_id IS NOT NULL THEN lessor_vehicle_number END)
         / nullif(count(DISTINCT lessor_vehicle_number), 0) AS share
FROM current_vehicles GROUP BY lessee_code"""

REPAIR_ODOMETER_REGRESSIONS_SQL = f"""WITH {CURRENT_LINES_CTE},
orders AS (SELECT lessor_vehicle_number, po_number, min(repair_date) AS repair_date, max(odometer) AS odometer
           FROM current_lines WHERE po_number IS NOT NULL AND lessor_vehicle_number IS NOT NULL GROUP BY 1, 2),
seq AS (SELECT *, lag(po_number) OVER w AS previous_po_number, lag(odometer) OVER w AS previous_odometer
        FROM orders WHERE repair_date IS NOT NULL AND odometer IS NOT NULL
        WINDOW w AS (PARTITION BY lessor_vehicle_number ORDER BY repair_date, po_number))
SELECT lessor_vehicle_number, po_number, repair_date, odometer, previous_po_number, previous_odometer
FROM seq WHERE odometer < previous_odometer"""

CHANGE_ACTIVITY_DAILY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS resource, date_trunc('day', last_change_date AT TIME ZONE 'UTC') AS day, count(*) AS changes "
    f"FROM {t} WHERE last_change_date IS NOT NULL GROUP BY 2"
    for t in ("vehicles", "maintenance_purchase_orders", "contacts", "odometer", "engine_hours")
)

HIGH_WATERMARK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS resource, count(*) AS rows, count(*) - count(last_change_date) AS null_watermarks, "
    + ("max(last_change_date)" if t not in ("odometer", "engine_hours") else "CAST(NULL AS TIMESTAMPTZ)")
    + f" AS high_watermark FROM {t}"
    for t in ("vehicles", "maintenance_purchase_orders", "contacts", "odometer", "engine_hours")
)

HIGH_WATERMARK_BY_LESSEE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS resource, lessee_code, count(*) AS rows, max(last_change_date) AS high_watermark FROM {t} GROUP BY 2"
    for t in ("vehicles", "maintenance_purchase_orders")
)

STALE_VERSIONS_SQL = """
SELECT 'vehicles' AS resource, lessor_vehicle_number AS record_key, count(*) AS versions,
       min(last_change_date) AS oldest_watermark, max(last_change_date) AS newest_watermark
FROM (SELECT DISTINCT * FROM vehicles WHERE lessor_vehicle_number IS NOT NULL) GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'maintenance_purchase_orders', CAST(po_details_id AS VARCHAR), count(*), min(last_change_date), max(last_change_date)
FROM (SELECT DISTINCT * FROM maintenance_purchase_orders WHERE po_details_id IS NOT NULL) GROUP BY 2 HAVING count(*) >= 2"""

REFERENCE_SQL = {
    "po_order_totals": PO_ORDER_TOTALS_SQL,
    "maintenance_cost_by_vehicle_month": MAINTENANCE_COST_BY_VEHICLE_MONTH_SQL,
    "lines_without_vehicle": LINES_WITHOUT_VEHICLE_SQL,
    "lines_with_vehicle": LINES_WITH_VEHICLE_SQL,
    "latest_odometer": LATEST_ODOMETER_SQL,
    "engine_hours_repeats": ENGINE_HOURS_REPEATS_SQL,
    "fleet_status_counts": FLEET_STATUS_COUNTS_SQL,
    "ata_cost_rollup": ATA_COST_ROLLUP_SQL,
    "vendor_spend_top10": VENDOR_SPEND_TOP10_SQL,
    "lease_expiring_vehicles": LEASE_EXPIRING_VEHICLES_SQL,
    "sold_vehicle_results": SOLD_VEHICLE_RESULTS_SQL,
    "telematics_coverage": TELEMATICS_COVERAGE_SQL,
    "repair_odometer_regressions": REPAIR_ODOMETER_REGRESSIONS_SQL,
    "change_activity_daily": CHANGE_ACTIVITY_DAILY_SQL,
    "high_watermark": HIGH_WATERMARK_SQL,
    "high_watermark_by_lessee": HIGH_WATERMARK_BY_LESSEE_SQL,
    "stale_versions": STALE_VERSIONS_SQL,
}
