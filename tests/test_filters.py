import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetsync.functions.hashing import EMPTY_FILTERS_HASH, filter_set, filters_hash, filters_hash_column
from fleetsync.operators.filters import (
    ScopeError,
    changed_since,
    normalize_lessee_codes,
    normalized_scope,
    status_filter,
)


def test_lessee_codes_are_normalized():
    assert normalize_lessee_codes(["k7qx", "B2MN", "k7qx"]) == ["B2MN", "K7QX"]
    assert normalize_lessee_codes([" b2mn　"], organization_id=1234) == ["1234", "B2MN"]
    with pytest.raises(ScopeError):
        normalize_lessee_codes([])
    with pytest.raises(ScopeError):
        normalize_lessee_codes(["B2M"])


def test_scope_column_matches_driver_rule(spark):
    df = spark.createDataFrame([(["k7qx", " B2MN", "k7qx"],), ([],), (None,), (["ab"],)], "codes array<string>")
    codes, valid = normalized_scope(F.col("codes"))
    got = [(r.c, r.v) for r in df.select(codes.alias("c"), valid.alias("v")).collect()]
    assert got == [(["B2MN", "K7QX"], True), (None, False), (None, False), (None, False)]


def test_status_filter_sold_matches_prior_year(spark):
    df = spark.createDataFrame([(c,) for c in range(5)], "status_code bigint")
    assert sorted(r.status_code for r in status_filter(df, [1, 3]).collect()) == [1, 3, 4]
    with pytest.raises(ValueError):
        status_filter(df, [7])
    with pytest.raises(ValueError):
        status_filter(df, [])


def test_changed_since_is_inclusive_and_drops_nulls(spark):
    since = dt.datetime(2026, 2, 1, 0, 0, 0, 123456, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(dt.datetime(2026, 2, 1, 0, 0, 0, 123000, tzinfo=dt.timezone.utc),), (None,), (dt.datetime(2026, 1, 31, tzinfo=dt.timezone.utc),)],
        "w timestamp",
    )
    assert changed_since(df, "w", since).count() == 1
    with pytest.raises(ValueError):
        changed_since(df, "w", dt.datetime(2026, 2, 1))


def test_empty_filter_hash():
    assert filters_hash({}) == EMPTY_FILTERS_HASH


def test_filter_hash_column_matches_driver_rule(spark):
    c = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)
    c2 = dt.datetime(2026, 2, 15, 1, 2, 3, 450000, tzinfo=dt.timezone.utc)
    rows = [("vehicles", None, [0, 1, 2, 3]), ("vehicles", c, None), ("vehicles", None, [3, 1]), ("contacts", c2, None),
            ("odometer", None, None), ("maintenance_purchase_orders", None, None)]
    df = spark.createDataFrame(rows, "resource string, changed_since timestamp, status_codes array<bigint>")
    got = [r.h for r in df.select(filters_hash_column().alias("h")).collect()]
    want = [filters_hash(filter_set(r, cs, sc)) for r, cs, sc in rows]
    assert got == want
    assert got[4] == EMPTY_FILTERS_HASH
    assert filters_hash(filter_set("vehicles", None, [1, 3])) != filters_hash(filter_set("vehicles", None, [3, 1]))
