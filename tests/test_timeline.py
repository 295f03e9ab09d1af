"""Operations in order of time against brute force, on rows that are made up for the tests."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from fleetsync.operators.timeline import asof_join, last_before, numbered, with_neighbours
from fleetsync.plans.leases import leased_vehicles_daily_frame, overlapping_leases_frame
from fleetsync.plans.maintenance import driver_maintenance_cost_frame

START = dt.datetime(2025, 1, 1)
RNG = random.Random(11)


def day(n):
    return None if n is None else START + dt.timedelta(days=n)


def test_lines_get_the_version_valid_at_their_time(spark):
    # Most rows belong to one key.
    keys = ["hot"] * 8 + ["a", "b", None]
    versions = {(RNG.choice(keys), RNG.choice([None, *range(0, 900, 7)])) for _ in range(120)}
    rows = [(i, RNG.choice(keys), RNG.choice([None, *range(900)])) for i in range(500)]
    table = spark.createDataFrame([(k, day(d), d) for k, d in versions], "key string, since timestamp, d int")
    found = asof_join(spark.createDataFrame([(i, k, day(d), "x") for i, k, d in rows], "id int, key string, at timestamp, version_of string"), table, "key", "at", "since").collect()
    want = {i: max((v for key, v in versions if key is not None and key == k and v is not None and d is not None and v <= d), default=None) for i, k, d in rows}
    assert {r.id: r.version and r.version.d for r in found} == want and len(found) == 500


def test_neighbours_and_last_values_across_stretches(spark):
    rows = [(RNG.choice(["hot", "hot", "hot", "a", None]), RNG.randrange(400), i, RNG.choice([None, i])) for i in range(300)]
    df = spark.createDataFrame([(k, day(d), i, v) for k, d, i, v in rows], "key string, at timestamp, i int, v int")
    df = numbered(df, ["key"], "at", ["i"])
    df = with_neighbours(df, ["key"], {"two_before": ("i", -2), "after": ("i", 1)}, size=10)
    got = {r.i: r for r in last_before(df, ["key"], "stretch", ["place"], F.col("v"), "last_v").collect()}
    assert len(got) == 300
    for key in ("hot", "a", None):
        ordered = sorted((d, i, v) for k, d, i, v in [(k, d, i, -1 if v is None else v) for k, d, i, v in rows] if k == key)
        for n, (_, i, _) in enumerate(ordered):
            seen = [v for _, _, v in ordered[:n] if v >= 0]
            after = ordered[n + 1][1] if n + 1 < len(ordered) else None
            assert (got[i].place, got[i].two_before, got[i].after, got[i].last_v) == (n, ordered[n - 2][1] if n >= 2 else None, after, seen[-1] if seen else None)


def leases():
    out = []
    for i in range(220):
        first, length = RNG.choice([None, *range(0, 1200, 5)]), RNG.choice([None, -3, 0, 1, 5, 90, 400])
        end = None if length is None or first is None else first + length
        out.append((RNG.choice(["L", "L", "L", "M", None]), RNG.choice([None, *"abcdefghijklmnop"]), first, end, RNG.choice([None, "v1", "v2", "V2"]), RNG.choice([None, "X@y", "x@Y", "z"])))
    return out


def lease_frame(spark, rows):
    shape = "lessee_code string, lessor_vehicle_number string, lease_start_date timestamp, lease_end_date timestamp, vin string, email string"
    return spark.createDataFrame([(lessee, n, day(a), day(b), vin, email) for lessee, n, a, b, vin, email in rows], shape)


def test_vehicles_on_lease_every_day(spark):
    rows = leases()
    got = {}
    for r in leased_vehicles_daily_frame(lease_frame(spark, rows)).collect():
        got.setdefault(r.lessee_code, {})[(r.day.replace(tzinfo=None) - START).days] = r.vehicles
    for lessee in ("L", "M", None):
        count, changes = 0, {}
        for d in range(2000):
            now = len({n for le, n, a, b, _, _ in rows if le == lessee and n and a is not None and a <= d and (b is None or d < b)})
            if now != count:
                changes[d] = count = now
        assert got[lessee] == changes


def test_leases_that_overlap(spark):
    rows = leases()
    want = set()
    for a in rows:
        for b in rows:
            if None in (a[1], b[1], a[2], b[2]) or a[1] >= b[1] or any(r[3] is not None and r[3] <= r[2] for r in (a, b)):
                continue
            start, end = max(a[2], b[2]), min((e for e in (a[3], b[3]) if e is not None), default=None)
            if end is None or start < end:
                want |= {("vin", a[4], a[1], b[1], start, end)} if a[4] and a[4] == b[4] else set()
                want |= {("driver", a[5].lower(), a[1], b[1], start, end)} if a[5] and b[5] and a[5].lower() == b[5].lower() else set()
    found = overlapping_leases_frame(lease_frame(spark, rows)).collect()
    got = {(r[0], r[1], r[2], r[3], *[t and (t.replace(tzinfo=None) - START).days for t in r[4:]]) for r in found}
    assert got == want and len(found) == len(want) > 100


def test_cost_goes_to_the_driver_at_the_time(spark):
    vehicles = [("v", day(0), 1, "Old@x"), ("v", day(10), 2, "b@x"), ("v", day(10), 3, "C@x"), ("v", day(10), 3, "a@x"), ("v", day(10), 3, None), ("v", day(10), None, "0@x"), ("v", None, 9, "never@x"), ("w", day(5), 1, None)]
    lines = [("v", day(5), 1.0), ("v", day(10), 2.0), ("v", day(99), None), ("w", day(7), 8.0), ("u", day(7), 16.0), (None, day(7), 32.0), ("v", None, 64.0)]
    got = driver_maintenance_cost_frame(
        spark.createDataFrame(lines, "lessor_vehicle_number string, repair_date timestamp, cost double"),
        spark.createDataFrame(vehicles, "lessor_vehicle_number string, last_change_date timestamp, last_change_record_id bigint, email string"),
    )
    assert {tuple(r) for r in got.collect()} == {("old@x", 1, 1, 1.0), ("a@x", 2, 1, 2.0), (None, 3, 2, 56.0)}


def test_counts_of_rows_stay(spark):
    rows = [("k", day(0), 1)] * 5
    df = numbered(spark.createDataFrame(rows, "key string, at timestamp, i int"), ["key"], "at", ["i"])
    assert Counter(r.place for r in df.collect()) == Counter(range(5))
