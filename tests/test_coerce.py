import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetsync.operators.decode import decode_records, violations
from fleetsync.spec import FLAG, QUOTED_DOUBLE, QUOTED_INT, build_spec

SPEC = build_spec(
    "sample",
    "name string, code string, weight bigint, year bigint, count bigint, cap double, cost double,"
    " texts boolean, seen timestamp",
    kinds={"weight": QUOTED_INT, "year": QUOTED_INT, "cap": QUOTED_DOUBLE, "texts": FLAG},
)


def decode(spark, *records):
    rows = [("p", 1, i, r) for i, r in enumerate(records)]
    items = spark.createDataFrame(rows, "pull_id string, page_number bigint, item_pos bigint, j string").select(
        "pull_id", "page_number", "item_pos", F.parse_json("j").alias("item")
    )
    return decode_records(items, SPEC)


def one(spark, record):
    row = decode(spark, record).collect()[0]
    return row.asDict(), [(v.column_name, v.reason) for v in row.violations]


def test_strings_are_stripped_and_blank_is_null(spark):
    # Padding uses tab, no-break and ideographic spaces.
    values, bad = one(spark, '{"name": "\\t Fleet\\u00a0One \\u3000", "code": "05"}')
    assert values["name"] == "Fleet One"
    assert values["code"] == "05"
    assert bad == []
    values, bad = one(spark, '{"name": "   ", "code": ""}')
    assert values["name"] is None and values["code"] is None and bad == []


def test_number_for_a_string_is_refused(spark):
    _, bad = one(spark, '{"name": 12}')
    assert bad == [("name", "not_string")]


def test_quoted_integers(spark):
    values, bad = one(spark, '{"weight": "000000", "year": " 003300 "}')
    assert (values["weight"], values["year"], bad) == (0, 3300, [])
    values, bad = one(spark, '{"weight": "", "year": null}')
    assert (values["weight"], values["year"], bad) == (None, None, [])
    for raw in ['"12X"', "1.5", "true", '"1_000"', '{"a": 1}']:
        values, bad = one(spark, '{"weight": %s}' % raw)
        assert values["weight"] is None and bad == [("weight", "not_integer")], raw


def test_plain_integers_refuse_blank(spark):
    values, bad = one(spark, '{"count": "42"}')
    assert values["count"] == 42 and bad == []
    _, bad = one(spark, '{"count": ""}')
    assert bad == [("count", "not_integer")]
    values, bad = one(spark, '{"count": 7.0}')
    assert values["count"] == 7 and bad == []


def test_doubles(spark):
    values, bad = one(spark, '{"cost": 0, "cap": "28415.70"}')
    assert (values["cost"], values["cap"], bad) == (0.0, 28415.70, [])
    values, _ = one(spark, '{"cost": 336.09, "cap": ""}')
    assert values["cost"] == 336.09 and values["cap"] is None
    for raw in ['"abc"', '"1,250.00"', "false"]:
        _, bad = one(spark, '{"cost": %s}' % raw)
        assert bad == [("cost", "not_number")], raw


@pytest.mark.parametrize(
    "raw,expected,reason",
    [('"Y"', True, None), ('"N"', False, None), ('" Y "', True, None), ("true", True, None),
     ('""', None, None), ("null", None, None), ('"X"', None, "not_flag"), ('"y"', None, "not_flag"),
     ("1", None, "not_flag")],
)
def test_flags(spark, raw, expected, reason):
    values, bad = one(spark, '{"texts": %s}' % raw)
    assert values["texts"] == expected
    assert bad == ([] if reason is None else [("texts", reason)])


@pytest.mark.parametrize(
    "raw,expected",
    [
        ('"2026-02-28T16:52:28.300470+01:00"', dt.datetime(2026, 2, 28, 15, 52, 28, 300470)),
        ('"2017-10-16T19:00:00-05:00"', dt.datetime(2017, 10, 17, 0, 0)),
        ('"2023-04-12T00:00:00"', dt.datetime(2023, 4, 12)),
        ('"2019-04-22T00:00:00Z"', dt.datetime(2019, 4, 22)),
        ('"2017-11-02"', dt.datetime(2017, 11, 2)),
    ],
)
def test_timestamps(spark, raw, expected):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    values, bad = one(spark, '{"seen": %s}' % raw)
    assert bad == []
    assert values["seen"].replace(tzinfo=None) == expected


@pytest.mark.parametrize("raw", ['"2026-13-45T00:00:00Z"', '"yesterday"', "12.5", '""', '"2026"'])
def test_bad_timestamps(spark, raw):
    _, bad = one(spark, '{"seen": %s}' % raw)
    assert bad == [("seen", "not_timestamp")]


def test_unknown_keys_dropped_and_column_name_accepted(spark):
    values, bad = one(spark, '{"legacyCode": "x", "name": "a"}')
    assert values["name"] == "a" and bad == []


def test_alias_wins_even_when_null():
    spec = build_spec("s", "lessee_code string")
    assert spec.fields[0].wire_key == "lesseeCode"


def test_alias_present_as_null_hides_column_name(spark):
    spec = build_spec("s", "lessee_code string")
    items = spark.createDataFrame(
        [("p", 1, 0, '{"lesseeCode": null, "lessee_code": "ABCD"}'), ("p", 1, 1, '{"lessee_code": " ABCD "}')],
        "pull_id string, page_number bigint, item_pos bigint, j string",
    ).select("pull_id", "page_number", "item_pos", F.parse_json("j").alias("item"))
    got = [r.lessee_code for r in decode_records(items, spec).orderBy("item_pos").collect()]
    assert got == [None, "ABCD"]


def test_not_object_and_violation_rows(spark):
    df = decode(spark, "[1, 2]", '{"weight": "12X"}')
    rows = sorted((r.item_pos, r.column_name, r.reason, r.raw_value) for r in violations(df).collect())
    assert rows == [(0, None, "not_object", "[1,2]"), (1, "weight", "not_integer", '"12X"')]


def test_no_python_udf_in_plan(spark):
    plan = decode(spark, '{"name": "a"}')._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_times_without_seconds_and_with_long_fractions(spark):
    from fleetsync.functions.coerce import utc_timestamp

    texts = {"2026-02-28T10:00Z": "10:00:00", "2026-02-28T10:00": "10:00:00", "2026-02-28 12:30+02:30": "10:00:00", "2026-02-28T10:00:01.123456789Z": "10:00:01.123456", "2026-02-28t11:00:00z": "11:00:00", "2026-02-28T10Z": None, "2026-02-30T10:00Z": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.expr(utc_timestamp("t")).cast("string").alias("v")).collect()
    assert {r.t: r.v for r in rows} == {t: v and f"2026-02-28 {v}" for t, v in texts.items()}
