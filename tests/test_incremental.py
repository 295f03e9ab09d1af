import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetsync.operators.dedup import dedup_rows, dedup_stats
from fleetsync.operators.incremental import MergeError, replace_window, resolve_window, window_start_column

UTC = dt.timezone.utc
WS = dt.datetime(2026, 2, 1, tzinfo=UTC)
SCHEMA = "id bigint, label string, updated_at timestamp"


def ts(day, month=1):
    return dt.datetime(2026, month, day, tzinfo=UTC)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def merged(spark, stored, new):
    out = replace_window(frame(spark, stored), frame(spark, new), "updated_at", WS)
    return sorted((r.id, r.label) for r in out.collect())


def test_all_inside_gives_new_only(spark):
    assert merged(spark, [(1, "a", ts(5, 2))], [(2, "b", ts(6, 2))]) == [(2, "b")]


def test_all_before_keeps_both(spark):
    assert merged(spark, [(1, "a", ts(5))], [(2, "b", ts(6, 2))]) == [(1, "a"), (2, "b")]


def test_correction_replaces_and_missing_row_is_deleted(spark):
    stored = [(1, "a", ts(3, 2)), (2, "b", ts(4, 2))]
    assert merged(spark, stored, [(1, "a2", ts(7, 2))]) == [(1, "a2")]


def test_empty_new_empties_window(spark):
    assert merged(spark, [(1, "a", ts(5)), (2, "b", ts(5, 2))], []) == [(1, "a")]
    assert merged(spark, [], []) == []


def test_null_watermark_survives_and_bound_is_replaced(spark):
    stored = [(1, "null", None), (2, "at-bound", WS), (3, "before", WS - dt.timedelta(microseconds=1))]
    assert merged(spark, stored, []) == [(1, "null"), (3, "before")]


def test_record_changed_before_window_keeps_old_row(spark):
    # The merge has no key: an old version before the window stays next to the new one.
    assert merged(spark, [(1, "old", ts(10))], [(1, "new", ts(3, 2))]) == [(1, "new"), (1, "old")]


def test_extra_column_is_refused(spark):
    stored = frame(spark, [(1, "a", ts(5))])
    new = frame(spark, [(2, "b", ts(6, 2))]).withColumn("extra", F.lit(1))
    with pytest.raises(MergeError, match="extra"):
        replace_window(stored, new, "updated_at", WS)


def test_uncastable_kept_value_fails(spark):
    stored = spark.createDataFrame([("x1", "a", ts(5))], "id string, label string, updated_at timestamp")
    new = frame(spark, [(2, "b", ts(6, 2))])
    with pytest.raises(Exception):
        replace_window(stored, new, "updated_at", WS).collect()


def test_naive_window_start_is_refused(spark):
    with pytest.raises(ValueError):
        replace_window(frame(spark, []), frame(spark, []), "updated_at", dt.datetime(2026, 2, 1))


def test_stored_rows_come_first_among_equal_watermarks(spark):
    new = frame(spark, [(3, "b", ts(2, 2))]).withColumn("place", F.lit(7))
    out = replace_window(frame(spark, [(1, "n", None), (2, "a", ts(3))]), new, "updated_at", WS, "place")
    assert sorted((r.id, r.place) for r in out.collect()) == [(1, None), (2, None), (3, 7)]


DAYS = [None, dt.datetime(2025, 8, 3, tzinfo=UTC), dt.datetime(2025, 8, 9, 17, 5, 1, 250_000, tzinfo=UTC), dt.datetime(2025, 8, 19, tzinfo=UTC)]


FLOORS = [None, dt.date(2025, 8, 1), dt.date(2025, 8, 11)]


def expected_window(prior, cursor, floor):
    """The latest bound, and whether the floor is later than the lookback from what is stored."""
    lookback = prior and prior - dt.timedelta(days=7)
    first = floor and dt.datetime(floor.year, floor.month, floor.day, tzinfo=UTC)
    return max((x for x in (lookback, first, cursor) if x), default=None), bool(lookback and first and first > lookback)


@pytest.mark.parametrize("floor", FLOORS)
def test_window_starts_at_the_latest_bound(spark, floor):
    cases = [(prior, cursor) for prior in DAYS for cursor in DAYS]
    first = floor and dt.datetime(floor.year, floor.month, floor.day, tzinfo=UTC)
    df = spark.createDataFrame([(n, p, c, first) for n, (p, c) in enumerate(cases)], "n int, p timestamp, c timestamp, f timestamp")
    cols = window_start_column(F.col("p"), 7, F.col("f"), F.col("c"))
    rows = {r.n: r for r in df.select("n", *[c.alias(k) for k, c in cols.items()]).collect()}
    for n, (prior, cursor) in enumerate(cases):
        start, warning = expected_window(prior, cursor, floor)
        w = resolve_window(prior, 7, floor, cursor)
        assert (w["window_start"], w["floor_warning"]) == (start, warning)
        got = rows[n].window_start
        assert (got and got.replace(tzinfo=UTC), rows[n].floor_warning) == (start, warning)


def test_window_start_truncated_to_millis():
    w = resolve_window(dt.datetime(2026, 1, 21, 23, 53, 8, 782999, tzinfo=UTC), 7)
    assert w["window_start"].microsecond == 782000


def test_dedup_and_stats(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, None), (None, None)], "a bigint, b string")
    assert sorted(dedup_rows(df).collect(), key=str) == sorted([(1, "a"), (2, "b"), (None, None)], key=str)
    s = dedup_stats(df).collect()[0]
    assert (s.input_rows, s.output_rows, s.removed_rows, s.duplicate_rate) == (5, 3, 2, 40.0)
    empty = dedup_stats(df.limit(0)).collect()[0]
    assert (empty.input_rows, empty.output_rows, empty.duplicate_rate) == (0, 0, 0.0)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["x", "y", None])), max_size=12))
def test_dedup_is_idempotent_and_partition_independent(spark, rows):
    df = spark.createDataFrame(rows, "a bigint, b string")
    once = sorted(dedup_rows(df).collect(), key=str)
    assert once == sorted(dedup_rows(dedup_rows(df)).collect(), key=str)
    assert once == sorted(dedup_rows(df.repartition(3)).collect(), key=str)
    assert once == sorted(set(rows), key=str)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(1, 60)), max_size=10))
def test_replaying_an_in_window_pull_changes_nothing(spark, rows):
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    stored = [(i, "v", base + dt.timedelta(days=day)) for i, day in rows]
    new = [r for r in stored if r[2] >= WS]
    once = replace_window(frame(spark, stored), frame(spark, new), "updated_at", WS)
    twice = replace_window(once, frame(spark, new), "updated_at", WS)
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
