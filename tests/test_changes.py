"""Reports on changes, drivers, repeated repairs and model costs over small tables."""

import datetime as dt

from fleetsync.operators.versions import current_versions, maybe_repeated
from fleetsync.plans.changes import rows_past_id, snapshot_diff
from fleetsync.plans.fleet import vehicle_driver_status_frame
from fleetsync.plans.maintenance import model_cost_per_distance_frame, repeat_repairs_frame

DAY = dt.datetime(2026, 1, 1)


def day(n, hours=0):
    return DAY + dt.timedelta(days=n, hours=hours)


def test_snapshot_diff_names_added_removed_and_changed(spark):
    schema = "number string, lessee_code string, color string, odometer bigint"
    landed = spark.createDataFrame([
        ("same", "AAAA", None, 1), ("same", "AAAA", None, 1), ("new", "AAAA", "red", 1),
        ("moved", "AAAA", None, 5), ("tied", "AAAA", "red", 1), (None, "AAAA", "red", 1),
    ], schema)
    stored = spark.createDataFrame([
        ("same", "AAAA", None, 1), ("gone", "AAAA", "red", 1), ("elsewhere", "BBBB", "red", 1), ("unscoped", None, "red", 1),
        ("moved", "BBBB", "red", 5), ("tied", "AAAA", "red", 1), ("tied", "AAAA", "blue", 1), (None, "AAAA", "blue", 1),
    ], schema)
    scope = spark.createDataFrame([("AAAA",), ("AAAA",)], "lessee_code string")
    got = {r.number: (r.change, r.changed_columns) for r in snapshot_diff(landed, stored, scope, "number", ["odometer", "lessee_code", "color"]).collect()}
    assert got == {
        "new": ("added", None), "gone": ("removed", None),
        "moved": ("changed", ["color", "lessee_code"]), "tied": ("changed", ["color"]),
    }


def test_rows_past_id_skip_rows_without_one(spark):
    rows = spark.createDataFrame([(1,), (5,), (None,)], "last_change_record_id bigint")
    assert [r[0] for r in rows_past_id(rows, 1).collect()] == [5]
    assert sorted(r[0] for r in rows_past_id(rows, None).collect()) == [1, 5]


def test_driver_status_follows_the_latest_contact_rows(spark):
    # Made-up addresses.
    vehicles = spark.createDataFrame(
        [("1", "AAAA", "Ann@x.test", 1), ("2", "AAAA", "bob@x.test", 1), ("3", "AAAA", "new@x.test", 1), ("4", "AAAA", None, 1),
         ("5", "AAAA", "cat@x.test", 1), ("6", "AAAA", "bob@x.test", 2), ("2", "AAAA", "BOB@x.test", 1)],
        "lessor_vehicle_number string, lessee_code string, email string, status_code bigint",
    )
    contacts = spark.createDataFrame(
        [("ann@X.test", "DEACTIVATED", day(1), day(0)), ("ann@x.test", "ACTIVE", day(2), None),
         ("bob@x.test", "ACTIVE", None, None), ("bob@x.test", "DEACTIVATED", day(3), day(2)), ("BOB@x.test", "DEACTIVATED", day(3), None),
         ("cat@x.test", "DEACTIVATED", None, None), ("cat@x.test", None, None, day(1))],
        "email string, status string, last_change_date timestamp, deactivation_date timestamp",
    )
    rows = vehicle_driver_status_frame(vehicles, contacts).collect()
    got = {r.lessor_vehicle_number: (r.email, r.driver, r.deactivated_at) for r in rows}
    assert len(rows) == 5 and got == {
        "1": ("ann@x.test", "current", None), "2": ("bob@x.test", "departed", day(2)), "3": ("new@x.test", "unknown", None),
        "4": (None, "none", None), "5": ("cat@x.test", "current", None),
    }


def test_repeat_repairs_compare_with_the_direct_predecessor(spark):
    lines = spark.createDataFrame(
        [("v", "01", 1, day(0), 5.0, "b"), ("v", "01", 1, day(1), None, "a"), ("v", "01", 2, day(30), 7.0, None),
         ("v", "01", 3, day(60, 1), 1.0, "c"), ("v", "02", 4, day(1), 1.0, "c"), ("v", None, 5, day(1), 1.0, "c")],
        "lessor_vehicle_number string, ata_code string, po_number bigint, repair_date timestamp, cost double, vendor_id string",
    )
    got = [tuple(r) for r in repeat_repairs_frame(lines).collect()]
    assert got == [("v", "01", 2, day(30), 7.0, 1, day(0), "a")]


def test_model_cost_counts_a_tied_vehicle_once_per_model(spark):
    lines = spark.createDataFrame(
        [("a", 10, 5.0), ("a", 110, None), ("b", 50, 3.0), ("b", 250, 3.0), ("c", 7, 9.0), ("d", None, 9.0), ("e", 1, 1.0), ("e", 2, 1.0)],
        "lessor_vehicle_number string, odometer bigint, cost double",
    )
    vehicles = spark.createDataFrame(
        [("a", "M", None, 2020), ("a", "M", None, 2020), ("b", "M", None, 2020), ("b", "M", "X", 2020), ("c", "M", "X", 2020)],
        "lessor_vehicle_number string, make_vin string, model_vin string, model_year bigint",
    )
    got = {tuple(r) for r in model_cost_per_distance_frame(lines, vehicles).collect()}
    assert got == {("M", None, 2020, 2, 300, 11.0, 11.0 / 300), ("M", "X", 2020, 1, 200, 6.0, 0.03)}


def test_current_versions_keep_ties_and_rows_without_key_or_date(spark):
    rows = [("a", day(1), 1), ("a", day(2), 2), ("a", day(2), 2), ("a", day(2), 3), ("a", None, 4), ("b", None, 5), (None, day(1), 6), (None, day(2), 7)]
    df = spark.createDataFrame(rows, "k string, last_change_date timestamp, n int")
    assert sorted(r.n for r in current_versions(df, "k").collect()) == [2, 3, 5, 6, 7]
    assert sorted(r.n for r in current_versions(df, "k", repeats=True).collect()) == [2, 2, 3, 5, 6, 7]


def test_current_versions_shuffle_whole_only_rows_of_repeated_keys(spark, tmp_path):
    # Key 1 has two versions, key 2 a repeated row; all other keys have one row, which never meets others.
    rows = [(1, dt.datetime(2026, 1, 1), 0), (1, dt.datetime(2026, 1, 2), 1), (2, None, 2), (2, None, 2), (None, None, 3), (None, None, 3)]
    rows += [(k, dt.datetime(2026, 1, 1), k) for k in range(10, 2_000)]
    spark.createDataFrame(rows, "k int, last_change_date timestamp, n int").write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    marked = maybe_repeated(df, "k", "several")
    assert {r.n for r in marked.where("several").collect()} >= {0, 1, 2, 3} and marked.where("several").count() < 20
    assert sorted(r.n for r in current_versions(df, "k").collect()) == [1, 2, 3, *range(10, 2_000)]
