import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetsync.operators.dedup import table_digest
from fleetsync.plans.stored import parquet_roundtrip
from fleetsync.sources.tables import TableError, csv_scan, parquet_scan, publish, read_folders, read_manifest, split_folders

SCHEMA = "odometer bigint, cost double, complaint string, cell_accepts_text boolean, last_change_date timestamp"
ROWS = [
    (1, 1.5, "a, \"quoted\"\nline", True, dt.datetime(2026, 1, 2, 3, 4, 5, 123456, tzinfo=dt.timezone.utc)),
    (None, None, None, None, None),
    (3, -0.25, "  05 ", False, dt.datetime(2024, 2, 29, tzinfo=dt.timezone.utc)),
]


def manifest():
    return {"endpoint": "sample", "run_mode": "full_refresh", "run_started_utc": dt.datetime.now(dt.timezone.utc).isoformat()}


@pytest.mark.parametrize("fmt,codec", [("parquet", "snappy"), ("parquet", "zstd"), ("parquet", "lz4"), ("parquet", "none"), ("csv", None)])
def test_round_trip_is_exact(spark, tmp_path, fmt, codec):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "t")
    rec = publish(df, path, fmt=fmt, compression=codec, manifest=manifest(), watermark="last_change_date")
    back = parquet_scan(spark, path, df.schema) if fmt == "parquet" else csv_scan(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert rec["record_count"] == 3
    assert read_manifest(spark, path, fmt)["most_recent_record_utc"].startswith("2026-01-02T03:04:05.123456")


def test_second_run_replaces_first(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame(ROWS, SCHEMA)
    publish(df, path, manifest=manifest(), watermark="last_change_date")
    publish(df.limit(1), path, manifest=manifest(), watermark="last_change_date")
    assert parquet_scan(spark, path).count() == 1


def test_empty_frame_and_brotli_are_refused(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame(ROWS, SCHEMA)
    with pytest.raises(TableError):
        publish(df.limit(0), path, manifest=manifest(), watermark="last_change_date")
    with pytest.raises(TableError):
        publish(df, path, compression="brotli", manifest=manifest(), watermark="last_change_date")
    with pytest.raises(TableError):
        publish(df, path, fmt="csv", compression="gzip", manifest=manifest(), watermark="last_change_date")
    # The refused empty run left nothing readable behind.
    with pytest.raises(TableError):
        parquet_scan(spark, path)


def test_failed_write_leaves_previous_table_readable(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame(ROWS, SCHEMA)
    publish(df, path, manifest=manifest(), watermark="last_change_date")
    with pytest.raises(TableError):
        publish(df.limit(0), path, manifest=manifest(), watermark="last_change_date")
    assert parquet_scan(spark, path).count() == 3


def test_all_null_watermark_is_refused(spark, tmp_path):
    df = spark.createDataFrame([(1, None)], "a bigint, w timestamp")
    with pytest.raises(TableError):
        publish(df, str(tmp_path / "t"), manifest=manifest(), watermark="w")


def test_a_run_takes_over_folders_it_does_not_write(spark, tmp_path):
    path, day = str(tmp_path / "t"), lambda m, d: dt.datetime(2026, m, d, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(1, day(1, 5)), (2, day(2, 5)), (3, day(3, 5)), (4, None)], "a bigint, w timestamp")
    first = publish(rows, path, manifest=manifest(), watermark="w")
    before, touched = split_folders(first["folders"], day(2, 20))
    assert before == ["run-1/w_month=202601", "run-1/w_month=__HIVE_DEFAULT_PARTITION__"]
    kept = read_folders(spark, path, touched, rows.schema).where("a = 2")
    second = publish(kept, path, manifest=manifest(), watermark="w", taken_over=before, rows_taken_over=2)
    assert (second["record_count"], second["most_recent_record_utc"]) == (3, "2026-02-05T00:00:00+00:00")
    assert [p.name for p in Path(path, "parquet/run-2").iterdir() if p.is_dir()] == ["w_month=202602"]
    assert sorted(r.a for r in parquet_scan(spark, path).collect()) == [1, 2, 4]
    assert sorted(r.a for r in read_folders(spark, path, first["folders"], rows.schema).collect()) == [1, 2, 3, 4]
    # Nothing dated is written: the watermark goes back to the latest month that was taken over.
    third = publish(rows.limit(0), path, manifest=manifest(), watermark="w", taken_over=before, rows_taken_over=2)
    assert (third["record_count"], third["most_recent_record_utc"]) == (2, "2026-01-05T00:00:00+00:00")


def test_rows_are_stored_in_order(spark, tmp_path):
    start = dt.datetime(2026, 1, 30, tzinfo=dt.timezone.utc)
    rows = [(i, None if i % 7 == 0 else start + dt.timedelta(hours=i * 37 % 50), None if i % 3 else i) for i in range(400)]
    df = spark.createDataFrame(rows, "a bigint, w timestamp, place int").repartition(5)
    folders = publish(df, str(tmp_path / "t"), manifest=manifest(), watermark="w", place="place")["folders"]
    files = [f for folder in folders for f in sorted(Path(tmp_path, "t/parquet", folder).glob("*.parquet"))]
    stored = [r["a"] for f in files for r in pq.ParquetFile(f).read().to_pylist()]
    key = {a: (w is None, w or start, place is not None, place or 0) for a, w, place in rows}
    assert [key[a] for a in stored] == sorted(key.values()) and sorted(stored) == list(range(400))


def test_copies_are_compared_without_a_shuffle_of_rows(spark, tmp_path, capsys):
    df = spark.createDataFrame([*ROWS, ROWS[0]], SCHEMA)
    report = parquet_roundtrip(df, str(tmp_path / "copies"), ("gzip", "none")).collect()
    assert [tuple(r) for r in report] == [("gzip", 4, True), ("none", 4, True)]
    capsys.readouterr()
    table_digest(df).explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "SinglePartition" in exchanges[0]


def test_digests_tell_tables_apart(spark):
    digest = lambda rows: tuple(table_digest(spark.createDataFrame(rows, "a string, b string, n int").repartition(3)).first())
    rows = [("x", None, 1), ("x", None, 1), ("y", "z", 2)]
    assert digest(rows) == digest(rows[::-1])
    for other in ([("x", None, 1), ("y", "z", 2), ("y", "z", 2)], [(None, "x", 1), ("x", None, 1), rows[2]], [*rows[:2], ("z", "y", 2)], [*rows[:2], ("y", "z", None)], rows[1:]):
        assert digest(other) != digest(rows)
