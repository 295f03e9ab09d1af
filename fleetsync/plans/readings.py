"""Odometer and engine-hour reading reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.timeline import last_before, numbered, with_neighbours
from ..session import configure, read_table
from .stored import current_maintenance_lines, current_vehicles

# A vehicle is not expected to cover more than this many miles per day.
MAX_DAILY_MILES = 1_000
# A reading further than this many median absolute deviations from the
# vehicle's median daily rate is an outlier.
OUTLIER_MADS = 10.0


def latest_reading(readings: DataFrame, key: str) -> DataFrame:
    """Per non-null key: the reading with the latest date, then greatest history id,
    then greatest odometer (nulls lowest), and the number of readings.

    ``max`` over a struct orders field by field with null lowest, so the pick
    is a map-side partial aggregate; a key holding a third of all rows still
    reduces to one struct per partition before the shuffle.
    """
    best = F.max(F.struct("odometer_date", "odometer_history_id", "odometer"))
    return (
        readings.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best.alias("__best"), F.count("*").alias("readings"))
        .select(
            key,
            F.col("__best.odometer").alias("odometer"),
            F.col("__best.odometer_date").alias("odometer_date"),
            F.col("__best.odometer_history_id").alias("odometer_history_id"),
            "readings",
        )
    )


def latest_odometer(spark: SparkSession, base: str) -> DataFrame:
    """Latest odometer reading per numeric vehicle id, with the vehicle's reading count."""
    configure(spark)
    return latest_reading(read_table(spark, base, "odometer"), "vehicle_id")


def odometer_disagreement_frame(odometer: DataFrame, vehicles: DataFrame, tolerance: int = 1000) -> DataFrame:
    latest = latest_reading(odometer, "lessor_vehicle_number")
    v = vehicles.where(F.col("lessor_vehicle_number").isNotNull()).select(
        "lessor_vehicle_number", F.col("odometer").alias("vehicle_odometer")
    )
    return (
        latest.join(v, "lessor_vehicle_number")
        .where(F.col("odometer").isNotNull() & F.col("vehicle_odometer").isNotNull())
        .select(
            "lessor_vehicle_number",
            "vehicle_odometer",
            F.col("odometer").alias("reading_odometer"),
            (F.col("odometer") - F.col("vehicle_odometer")).alias("difference"),
            F.col("odometer_date").alias("reading_date"),
        )
        .where(F.abs(F.col("difference")) > tolerance)
    )


def odometer_disagreement(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles whose record odometer differs by more than 1,000 from their latest reading."""
    configure(spark)
    return odometer_disagreement_frame(read_table(spark, base, "odometer"), current_vehicles(read_table(spark, base, "vehicles")))


def engine_hours_repeats_frame(engine_hours: DataFrame) -> DataFrame:
    return (
        engine_hours.where(F.col("vehicle_id").isNotNull())
        .dropDuplicates()
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("readings"),
            F.min("hour_meter").alias("min_hour_meter"),
            F.max("hour_meter").alias("max_hour_meter"),
            F.max("hour_meter_date").alias("latest_reading_date"),
        )
        .where(F.col("readings") >= 2)
    )


def engine_hours_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles with more than one distinct stored engine-hour reading."""
    configure(spark)
    return engine_hours_repeats_frame(read_table(spark, base, "engine_hours"))


def odometer_reading_anomalies_frame(odometer: DataFrame, lines: DataFrame) -> DataFrame:
    """Readings that drop, jump or stray from the vehicle's own history.

    The history of a vehicle merges its odometer readings with the odometer
    recorded on its repair orders. A reading out of order with two or more of its
    four neighbours in time is wrong itself: ``drop`` if it is below earlier ones, else
    ``jump``. The others are compared with the last reading before them that is in
    order: ``drop`` when lower, ``jump`` when the daily distance exceeds
    ``MAX_DAILY_MILES`` (less than a day counts as one), ``outlier`` when it is more than
    ``OUTLIER_MADS`` median absolute deviations from the vehicle's median.
    Medians are approximate percentiles per vehicle.
    """
    readings = odometer.select(
        "lessor_vehicle_number", F.col("odometer_date").alias("reading_date"), "odometer", F.lit("odometer").alias("source")
    ).unionByName(
        lines.select(
            "lessor_vehicle_number", F.col("repair_date").alias("reading_date"), "odometer", F.lit("repair_order").alias("source")
        )
    ).where(F.col("lessor_vehicle_number").isNotNull() & F.col("reading_date").isNotNull() & F.col("odometer").isNotNull())
    readings = readings.dropDuplicates(["lessor_vehicle_number", "reading_date", "odometer", "source"])
    vehicle = ["lessor_vehicle_number"]
    readings = numbered(readings, vehicle, "reading_date", ["odometer", "source"])
    steps = {"one_before": -1, "two_before": -2, "one_after": 1, "two_after": 2}
    readings = with_neighbours(readings, vehicle, {name: ("odometer", n) for name, n in steps.items()})
    off = lambda wrong: F.coalesce(wrong.cast("int"), F.lit(0))
    value = F.col("odometer")
    readings = readings.withColumns({
        "lower": off(F.col("one_before") > value) + off(F.col("two_before") > value),
        "higher": off(F.col("one_after") < value) + off(F.col("two_after") < value),
    })
    in_order = F.when(F.col("lower") + F.col("higher") < 2, F.struct("reading_date", "odometer"))
    readings = last_before(readings, vehicle, "stretch", ["place"], in_order, "before")
    paired = readings.withColumn("wrong", in_order.isNull()).select(
        "*", F.col("before.reading_date").alias("previous_date"), F.col("before.odometer").alias("previous_odometer")
    )
    days = (F.unix_micros("reading_date") - F.unix_micros("previous_date")) / F.lit(86_400_000_000)
    paired = paired.withColumn("daily_rate", (value - F.col("previous_odometer")) / F.greatest(days, F.lit(1.0)))
    stats = paired.groupBy("lessor_vehicle_number").agg(F.percentile_approx("daily_rate", 0.5, 1000).alias("median_rate"))
    paired = paired.join(stats, "lessor_vehicle_number")
    dev = F.abs(F.col("daily_rate") - F.col("median_rate"))
    mad = paired.groupBy("lessor_vehicle_number").agg(F.percentile_approx(dev, 0.5, 1000).alias("mad"))
    paired = paired.join(mad, "lessor_vehicle_number")
    anomaly = (
        F.when(F.col("wrong"), F.when(F.col("lower") > 0, F.lit("drop")).otherwise(F.lit("jump")))
        .when(F.col("odometer") < F.col("previous_odometer"), F.lit("drop"))
        .when(F.col("daily_rate") > MAX_DAILY_MILES, F.lit("jump"))
        .when((F.col("mad") > 0) & (dev > F.lit(OUTLIER_MADS) * F.col("mad")), F.lit("outlier"))
    )
    return paired.select(
        "lessor_vehicle_number",
        "source",
        "reading_date",
        "odometer",
        "previous_date",
        "previous_odometer",
        F.round("daily_rate", 3).alias("daily_rate"),
        anomaly.alias("anomaly"),
    ).where(F.col("anomaly").isNotNull())


def odometer_reading_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Odometer readings that look wrong against the vehicle's own reading history."""
    configure(spark)
    lines = current_maintenance_lines(read_table(spark, base, "maintenance_purchase_orders"), repeats=True)  # equal readings count once anyway
    return odometer_reading_anomalies_frame(read_table(spark, base, "odometer"), lines)
