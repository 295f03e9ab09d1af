import datetime as dt

from fleetsync.plans.maintenance import approx_distinct_vehicles_frame, maintenance_cost_forecast_frame


def test_every_unsold_vehicle_has_a_forecast_whatever_one_wrong_date_says(spark):
    day = lambda y, m: dt.datetime(y, m, 15)
    lines = [("steady", 100.0, day(2025, m), day(2025, 12)) for m in range(1, 13)]
    lines += [("old", 50.0, day(2021, 3), day(2021, 4)), ("sold", 80.0, day(2025, 11), day(2025, 12))]
    schema = "lessor_vehicle_number string, cost double, repair_date timestamp, last_change_date timestamp"
    vehicles = spark.createDataFrame(
        [("steady", "AAAA", 2020, None, 1), ("old", "AAAA", 2012, None, 1), ("sold", "AAAA", 2019, day(2025, 12), 3)],
        "lessor_vehicle_number string, lessee_code string, model_year long, sold_date timestamp, status_code long",
    )
    for more in ([], [("steady", 9.0, day(2099, 1), day(2025, 12))]):
        found = {r[0]: r.forecast_next_quarter for r in maintenance_cost_forecast_frame(spark.createDataFrame(lines + more, schema), vehicles).collect()}
        assert set(found) == {"steady", "old"} and found["old"] == 0.0 and abs(found["steady"] - 300) < 1e-6


def test_distinct_vehicles_are_counted_by_one_method(spark):
    rows = [("A", f"v{i % 150}") for i in range(400)] + [("B", f"v{i}") for i in range(5000)] + [("C", None)]
    found = {r[0]: r[1] for r in approx_distinct_vehicles_frame(spark.createDataFrame(rows, "lessee_code string, lessor_vehicle_number string")).collect()}
    assert found["A"] == 150 and abs(found["B"] - 5000) < 150 and found["C"] == 0
