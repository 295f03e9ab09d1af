"""Wrong odometer readings are found among right ones."""

import datetime as dt

from pyspark.sql import functions as F

from fleetsync.plans.readings import odometer_reading_anomalies, odometer_reading_anomalies_frame
from fleetsync.resources import get_spec


def test_a_false_reading_is_flagged_and_its_neighbours_are_not(spark):
    start = dt.datetime(2026, 1, 1)
    histories = {
        # Made-up histories, one reading a week.
        "right": [1000, 1200, 1400, 1600, 1800, 2000],
        "high": [1000, 1200, 91400, 1600, 1800, 2000],
        "low": [1000, 1200, 1400, 16, 1800, 2000],
        "last": [1000, 1200, 1400, 1600, 1800, 99000],
        "single": [1000],
    }
    readings = [(v, start + dt.timedelta(weeks=i), x) for v, xs in histories.items() for i, x in enumerate(xs)]
    readings += [("instant", start, 1000), ("instant", start, 80000), (None, start, 5), ("single", None, 5)]
    odometer = spark.createDataFrame(readings, "lessor_vehicle_number string, odometer_date timestamp, odometer bigint")
    lines = spark.createDataFrame([], "lessor_vehicle_number string, repair_date timestamp, odometer bigint")
    got = {(r.lessor_vehicle_number, r.odometer, r.anomaly) for r in odometer_reading_anomalies_frame(odometer, lines).collect()}
    assert got == {("high", 91400, "jump"), ("low", 16, "drop"), ("last", 99000, "jump"), ("instant", 80000, "jump")}


def test_anomalies_read_only_the_columns_they_use(spark, tmp_path, capsys):
    for name in ("odometer", "maintenance_purchase_orders"):
        spec = get_spec(name)
        spark.range(2).select(*[F.lit(None).cast(spec.field(c).data_type).alias(c) for c in spec.columns]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = odometer_reading_anomalies(spark, str(tmp_path))
    capsys.readouterr()
    found.explain("formatted")
    read = {line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema") and "po_details_id" in line}
    assert read and all(line.count(":") <= 6 for line in read)
    assert found.count() == 0
