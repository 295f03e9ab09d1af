import json

from pyspark.sql import functions as F

from fleetsync.plans.landing import LandedPulls
from fleetsync.sources.pages import envelope_errors

PULLS = "pull_id string, request_id string, resource string, requested_at timestamp, lessee_codes array<string>, status_codes array<bigint>, changed_since timestamp, page_size bigint"
LANDED = "pull_id string, page_number bigint, landed_at timestamp, body string"


def page(n, items, total_pages=None, info=True, total=None):
    body = {"statusCode": 200, "totalCount": total if total is not None else 10}
    if info:
        body["pageInfo"] = {"pageNumber": n, "pageSize": 2, "totalPages": total_pages}
    if items is not None:
        body["items"] = [{"lesseeCode": "ABCD", "odometer": i} for i in items]
    return json.dumps(body)


def status(spark, pages, pull="p1"):
    import datetime as dt

    t = dt.datetime(2026, 3, 8)
    pulls = spark.createDataFrame([(pull, "r1", "odometer", t, ["abcd"], None, None, 2)], PULLS)
    landed = spark.createDataFrame([(pull, n, t + dt.timedelta(seconds=i), b) for i, (n, b) in enumerate(pages)], LANDED)
    lp = LandedPulls(pulls, landed, ["odometer"])
    row = lp.status().collect()[0]
    return row.state, row.stop_reason, row.pages_kept, row.items_kept, lp


def test_several_pages_to_last_page(spark):
    got = status(spark, [(1, page(1, [1, 2], 2)), (2, page(2, [3], 2))])
    assert got[:4] == ("valid", "last_page", 2, 3)
    items = got[4].items.orderBy("page_number", "item_pos").collect()
    assert [(r.page_number, r.item_pos) for r in items] == [(1, 0), (1, 1), (2, 0)]


def test_empty_first_page_without_page_info(spark):
    assert status(spark, [(1, page(1, [], info=False))])[:4] == ("valid", "empty_page", 0, 0)


def test_empty_page_before_total_pages_stops_before_it(spark):
    got = status(spark, [(1, page(1, [1, 2], 3)), (2, page(2, [], 3)), (3, page(3, [5], 3))])
    assert got[:4] == ("valid", "empty_page", 1, 2)


def test_items_without_page_info_are_kept_then_stop(spark):
    got = status(spark, [(1, page(1, [1, 2], 5)), (2, page(2, [3], info=False)), (3, page(3, [4], 5))])
    assert got[:4] == ("valid", "no_page_info", 2, 3)


def test_missing_page_is_a_hole(spark):
    assert status(spark, [(1, page(1, [1], 3)), (3, page(3, [2], 3))])[0] == "hole"
    assert status(spark, [(1, page(1, [1], 3)), (2, page(2, [2], 3))])[0] == "hole"


def test_malformed_body(spark):
    # Made-up truncated body, as a cut-off transfer would land it.
    assert status(spark, [(1, page(1, [1, 2], 2)), (2, page(2, [3], 2)[:20])])[0] == "malformed"


def test_repeat_landing_equal_counts_once_unequal_is_malformed(spark):
    same = page(1, [1, 2], 1)
    assert status(spark, [(1, same), (1, same)])[:4] == ("valid", "last_page", 1, 2)
    assert status(spark, [(1, same), (1, page(1, [9], 1))])[0] == "malformed"


def test_refused_value_marks_invalid_values(spark):
    body = json.dumps({"statusCode": 200, "totalCount": 1, "pageInfo": {"pageNumber": 1, "pageSize": 2, "totalPages": 1},
                       "items": [{"odometer": "12X"}]})
    assert status(spark, [(1, body)])[0] == "invalid_values"


def test_envelope_reasons(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 8)
    bodies = {
        "<html>oops</html>": "not_json",
        '{"totalCount": 1}': "bad_status_code",
        '{"statusCode": 200.0, "totalCount": 1}': "bad_status_code",
        '{"statusCode": 200, "totalCount": -1}': "bad_total_count",
        '{"statusCode": 200, "totalCount": 1, "pageInfo": {"pageNumber": 0, "pageSize": 1, "totalPages": 1}}': "bad_page_info",
        '{"statusCode": 200, "totalCount": 1, "items": null}': "bad_items",
        '{"statusCode": 200, "totalCount": 1, "items": {}}': "bad_items",
        ' {"statusCode": 200, "totalCount": 0, "message": "OK"}': None,
        '{"statusCode": 200, "totalCount": 1, "pageInfo": null}': "bad_page_info",
        '{"statusCode": 200, "totalCount": 1, "items": []}\n': None,
        # Made-up bodies with text after the object, as a mixed-up transfer would leave it.
        '{"statusCode": 200, "totalCount": 0} xyz': "not_json",
        '{"statusCode": 200, "totalCount": 0}{"statusCode": 200, "totalCount": 0}': "not_json",
        '{"statusCode": 200, "totalCount": 0}, {"statusCode": 200, "totalCount": 0}': "not_json",
        '{"statusCode": 200, "totalCount": 0}]': "not_json",
        '{"statusCode": 200, "totalCount": 0}], [{}': "not_json",
        '[{"statusCode": 200, "totalCount": 0}]': "not_json",
        "null": "not_json",
        "": "not_json",
    }
    landed = spark.createDataFrame([("p", i + 1, t, b) for i, b in enumerate(bodies)], LANDED)
    got = {r.page_number: r.reason for r in envelope_errors(landed).collect()}
    want = {i + 1: r for i, r in enumerate(bodies.values()) if r is not None}
    assert got == want


def test_page_of_twenty_megabytes_is_read(spark):
    record = {"lesseeCode": "ABCD", "odometer": 5, "note": "x" * 1_000}
    body = {"statusCode": 200, "totalCount": 20_000, "items": [record] * 20_000}
    text = json.dumps(body)
    assert len(text) > 20_000_000
    assert status(spark, [(1, text)])[:4] == ("valid", "no_page_info", 1, 20_000)


def test_pages_of_other_resources_are_not_parsed(spark):
    lp = status(spark, [(1, page(1, [1], 1))])[4]
    other = LandedPulls(lp.pulls, lp.landed, ["contacts"])
    assert other.pages.count() == 0 and other.status().count() == 0


def test_records_of_one_pull_are_shared_by_all_tasks(spark):
    # One pull whose pages all lie in one file.
    lp = status(spark, [(n, page(n, [n] * 50, 200)) for n in range(1, 201)])[4]
    lp.pages = spark.read.parquet(*lp.pages.inputFiles()).coalesce(1).withColumn("resource", F.lit("odometer"))
    setting = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few records would all go to one task
    try:
        shares = [r["count"] for r in lp.items.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", setting)
    assert sum(shares) == 10_000 and len(shares) == 4 and max(shares) < 5_000
