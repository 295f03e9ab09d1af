"""Leases over time: vehicles on lease each day, and leases that run twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.timeline import overlapping_pairs, running_total
from ..session import configure, read_table
from .stored import current_vehicles


def leased_vehicles_daily_frame(vehicles: DataFrame) -> DataFrame:
    """A lease covers the UTC days from its start up to, not including, the day it ends; without an end, all later ones.

    Leases of one vehicle that touch or overlap count as one. Every day on which a lessee's number changes has a row.
    """
    day = lambda c: F.date_trunc("day", c)
    vehicle = ["lessee_code", "lessor_vehicle_number"]
    leases = (
        vehicles.dropna(subset=["lessor_vehicle_number", "lease_start_date"])
        .select(*vehicle, day("lease_start_date").alias("first"), day("lease_end_date").alias("end"))
        .where("end IS NULL OR end > first")
        .distinct()
    )
    # A lease without an end is the last to end.
    before = Window.partitionBy(*vehicle).orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(F.struct(F.col("end").isNull().alias("open"), "end")).over(before)
    leases = leases.withColumn("reached", reached).withColumn("apart", F.col("reached").isNull() | (~F.col("reached.open") & (F.col("reached.end") < F.col("first"))))
    leases = leases.withColumn("run", F.count_if("apart").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    runs = leases.groupBy(*vehicle, "run").agg(F.min("first").alias("first"), F.max(F.struct(F.col("end").isNull(), "end"))["end"].alias("end"))
    change = lambda at, by: F.struct(F.col(at).alias("day"), F.lit(by).cast("long").alias("vehicles"))
    changes = runs.select("lessee_code", F.inline(F.array(change("first", 1), change("end", -1))))
    changes = changes.where("day IS NOT NULL").groupBy("lessee_code", "day").agg(F.sum("vehicles").alias("vehicles")).where("vehicles != 0")
    totals = running_total(changes.withColumn("year", F.year("day")), ["lessee_code"], "year", ["day"], "vehicles")
    return totals.select("lessee_code", "day", "vehicles")


def leased_vehicles_daily(spark: SparkSession, base: str) -> DataFrame:
    """How many vehicles each lessee has on lease, with a row for each day on which that changes."""
    configure(spark)
    return leased_vehicles_daily_frame(current_vehicles(read_table(spark, base, "vehicles"), repeats=True))


def overlapping_leases_frame(vehicles: DataFrame) -> DataFrame:
    by = lambda kind, identifier: F.struct(F.lit(kind).alias("kind"), identifier.alias("identifier"))
    leases = vehicles.select("lessor_vehicle_number", "lease_start_date", "lease_end_date", F.inline(F.array(by("vin", F.col("vin")), by("driver", F.lower("email"))))).distinct()
    pairs = overlapping_pairs(leases, ["kind", "identifier"], "lease_start_date", "lease_end_date", "lessor_vehicle_number")
    numbers = "first.lessor_vehicle_number", "second.lessor_vehicle_number"
    return pairs.select(
        "kind", "identifier", F.least(*numbers).alias("vehicle_a"), F.greatest(*numbers).alias("vehicle_b"),
        F.col("second.lease_start_date").alias("overlap_start"), F.least("first.lease_end_date", "second.lease_end_date").alias("overlap_end"),
    ).distinct()


def overlapping_leases(spark: SparkSession, base: str) -> DataFrame:
    """Two vehicle numbers with the same VIN or driver whose leases run at the same time."""
    configure(spark)
    return overlapping_leases_frame(current_vehicles(read_table(spark, base, "vehicles"), repeats=True))
