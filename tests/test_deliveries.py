"""Deliveries hold each row once, for the lessee that it names."""

import json
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetsync.plans.deliveries import deliver
from fleetsync.resources import get_spec


def odometer(spark, codes):
    spec = get_spec("odometer")
    df = spark.createDataFrame([(c, i) for i, c in enumerate(codes)], "lessee_code string, odometer bigint")
    return df.select(*[c if c in df.columns else F.lit(None).cast(spec.field(c).data_type).alias(c) for c in spec.columns])


def test_deliveries_of_a_second_run_replace_the_first(spark, tmp_path):
    # Made-up codes: one with many rows, one that needs escaping in a path, and none.
    deliver({"odometer": odometer(spark, ["GONE", "AAAA"])}, str(tmp_path))
    codes = ["AAAA"] * 50 + ["B/=C", "unas", None, None, "aaaa", ""]
    report = deliver({"odometer": odometer(spark, codes)}, str(tmp_path)).collect()
    assert {(r.resource, r.lessee_code, r.record_count, r.most_recent_record_utc) for r in report} == {("odometer", c, codes.count(c), None) for c in codes}
    table = tmp_path / "odometer" / "parquet"
    manifest = json.loads((table / "run-2" / "_manifest.json").read_text())
    held = {}
    for folder in manifest["folders"]:
        rows = [r for f in Path(table, folder).glob("*.parquet") for r in pq.ParquetFile(f).read().to_pylist()]
        assert len({r["lessee_code"] for r in rows}) == 1 and list(rows[0]) == get_spec("odometer").columns
        held[folder.rpartition("=")[2]] = [r["odometer"] for r in rows]
    assert sorted(n for rows in held.values() for n in rows) == list(range(len(codes))) and sorted(held["unassigned"]) == [52, 53]


def test_nothing_to_deliver(spark, tmp_path):
    assert deliver({"odometer": odometer(spark, ["AAAA"]).limit(0)}, str(tmp_path)).count() == 0
