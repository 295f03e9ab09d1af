"""Pull states told while pages land, against the walk over all pages. The pages are made up for the tests."""

import datetime as dt
import json
import random

from fleetsync.sources.pages import page_headers, parsed_pages, pull_walk
from fleetsync.streaming.completion import pull_completion
from fleetsync.streaming.jobs import LANDED_SCHEMA, stream_table

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def made_up_pages(rng):
    rows = []
    for p in range(60):
        total = rng.randrange(1, 7)
        for n in range(0, total + rng.randrange(3)):
            if rng.random() < 0.07:
                continue
            body = {"statusCode": 200, "totalCount": 9, "items": [{"a": p}] * (0 if rng.random() < 0.08 else 2)}
            if rng.random() > 0.05:
                body["pageInfo"] = {"pageNumber": max(n, 1), "pageSize": 2, "totalPages": total}
            text = json.dumps(body) if rng.random() > 0.04 else "<html>"
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                again = text if rng.random() > 0.03 else text + " "
                rows.append((f"p{p}", n, START + dt.timedelta(seconds=rng.randrange(10_000)), again))
    return rows


def test_states_equal_the_walk_for_any_order_and_after_a_restart(spark, tmp_path):
    rng = random.Random(12)
    rows = made_up_pages(rng)
    landed = spark.createDataFrame(rows, LANDED_SCHEMA)
    pulls = landed.selectExpr("pull_id", "pull_id AS request_id", "'r' AS resource", "timestamp'2026-01-01' AS requested_at").distinct()
    path = str(tmp_path / "parsed")
    parsed_pages(landed, pulls).write.parquet(path)
    walk = {r.pull_id: (r.walk_state, r.stop_reason, r.pages_kept) for r in pull_walk(page_headers(spark.read.parquet(path)), pulls).collect()}
    rng.shuffle(rows)
    source = str(tmp_path / "landing")
    for part, end in ((0, 2), (2, 5)):
        for i in range(part, end):
            spark.createDataFrame(rows[i::5], LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        told = pull_completion(stream_table(spark, source, LANDED_SCHEMA), str(tmp_path / "work")).collect()
    assert {r.pull_id: (r.state, r.stop_reason, r.pages_kept) for r in told} == walk and len(told) == len(walk)
    assert {s for s, _, _ in walk.values()} == {"finished", "hole", "malformed"} and {"empty_page", "last_page", "no_page_info"} <= {s for _, s, _ in walk.values()}
    for r in told:
        if r.state != "finished":
            assert r.completed_at is None
            continue
        needed = range(1, r.pages_kept + 1 + (r.stop_reason == "empty_page"))
        want = max(min(at for p, n, at, _ in rows if (p, n) == (r.pull_id, page)) for page in needed)
        assert r.completed_at.replace(tzinfo=dt.timezone.utc) == want
