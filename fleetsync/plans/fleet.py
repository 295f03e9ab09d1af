"""Vehicle reports over the current version of each stored vehicle."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.near import one_character_apart
from ..session import configure, materialize, read_table
from .stored import current_vehicles

LEASE_REFERENCE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
LEASE_HORIZON_END = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
_MICROS_PER_DAY = 86_400_000_000


def _vehicles(spark: SparkSession, base: str, repeats: bool = False) -> DataFrame:
    configure(spark)
    return current_vehicles(read_table(spark, base, "vehicles"), repeats)


def _level(g: str, names: dict[int, str]):
    expr = None
    for gid, label in names.items():
        expr = F.when(F.col(g) == gid, F.lit(label)) if expr is None else expr.when(F.col(g) == gid, F.lit(label))
    return expr


def fleet_status_counts_frame(vehicles: DataFrame) -> DataFrame:
    agg = vehicles.rollup("lessee_code", "status_code").agg(
        F.grouping_id().alias("__g"), F.countDistinct("lessor_vehicle_number").alias("vehicles")
    )
    return agg.select(
        _level("__g", {0: "lessee_status", 1: "lessee", 3: "all"}).alias("level"),
        "lessee_code",
        "status_code",
        "vehicles",
    )


def fleet_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Current vehicles per lessee and status, with lessee subtotals and a grand total."""
    return fleet_status_counts_frame(_vehicles(spark, base, repeats=True))


def lease_expiring_vehicles_frame(vehicles: DataFrame) -> DataFrame:
    ref = F.lit(LEASE_REFERENCE)
    return vehicles.where(
        F.col("status_code").isin(0, 1, 2)
        & (F.col("lease_end_date") >= ref)
        & (F.col("lease_end_date") < F.lit(LEASE_HORIZON_END))
    ).select(
        "lessor_vehicle_number",
        "lessee_code",
        "lease_end_date",
        F.floor((F.unix_micros("lease_end_date") - F.unix_micros(ref)) / F.lit(_MICROS_PER_DAY)).cast("bigint").alias("days_left"),
    )


def lease_expiring_vehicles(spark: SparkSession, base: str) -> DataFrame:
    """Current unsold vehicles whose lease ends within three months of 1 March 2026."""
    return lease_expiring_vehicles_frame(_vehicles(spark, base))


def sold_vehicle_results_frame(vehicles: DataFrame) -> DataFrame:
    both = F.col("sold_amount").isNotNull() & F.col("remaining_book_value").isNotNull()
    return (
        vehicles.where(F.col("status_code").isin(3, 4))
        .groupBy("lessee_code")
        .agg(
            F.count("*").alias("sold"),
            F.count("sold_amount").alias("with_amount"),
            F.coalesce(F.sum("sold_amount"), F.lit(0.0)).alias("total_sold"),
            F.coalesce(F.sum(F.when(both, F.col("remaining_book_value"))), F.lit(0.0)).alias("total_book"),
            F.coalesce(F.sum(F.when(both, F.col("sold_amount") - F.col("remaining_book_value"))), F.lit(0.0)).alias("gain"),
        )
    )


def sold_vehicle_results(spark: SparkSession, base: str) -> DataFrame:
    """Per lessee, sale proceeds of sold vehicles against remaining book value."""
    return sold_vehicle_results_frame(_vehicles(spark, base))


def vin_conflicts_frame(vehicles: DataFrame) -> DataFrame:
    pairs = vehicles.where(F.col("vin").isNotNull() & F.col("lessor_vehicle_number").isNotNull()).select(
        "vin", "lessor_vehicle_number"
    ).distinct()
    return (
        pairs.groupBy("vin")
        .agg(
            F.count("*").alias("vehicle_count"),
            F.array_sort(F.collect_list("lessor_vehicle_number")).alias("vehicle_numbers"),
        )
        .where(F.col("vehicle_count") >= 2)
    )


def vin_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """VINs carried by more than one vehicle number among current vehicles."""
    return vin_conflicts_frame(_vehicles(spark, base, repeats=True))


def telematics_coverage_frame(vehicles: DataFrame) -> DataFrame:
    agg = vehicles.groupBy("lessee_code").agg(
        F.countDistinct("lessor_vehicle_number").alias("vehicles"),
        F.countDistinct(F.when(F.col("telematics_device_id").isNotNull(), F.col("lessor_vehicle_number"))).alias("with_device"),
    )
    return agg.withColumn("share", F.try_divide(F.col("with_device").cast("double"), F.col("vehicles")))


def telematics_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of each lessee's current vehicles that carry a telematics device."""
    return telematics_coverage_frame(_vehicles(spark, base, repeats=True))


def unmatched_vins_frame(records: list[DataFrame], vehicles: DataFrame) -> DataFrame:
    vins = reduce(DataFrame.union, [df.select(F.upper("vin").alias("vin")) for df in records]).where(F.col("vin").isNotNull())
    known = vehicles.select(F.upper("vin").alias("vin")).dropna().distinct()
    unmatched = materialize(vins.groupBy("vin").agg(F.count("*").alias("records")).join(known, "vin", "left_anti"))
    near = one_character_apart(unmatched.select("vin"), known).groupBy(F.col("value").alias("vin")).agg(F.array_sort(F.collect_set("near")).alias("suggestions"))
    return unmatched.join(near, "vin", "left").select("vin", "records", F.coalesce("suggestions", F.array().cast("array<string>")).alias("suggestions"))


def unmatched_vins(spark: SparkSession, base: str) -> DataFrame:
    """VINs of readings and purchase-order lines that no vehicle has, with those of vehicles that are one typing error away."""
    configure(spark)
    records = [read_table(spark, base, t) for t in ("odometer", "engine_hours", "maintenance_purchase_orders")]
    return unmatched_vins_frame(records, read_table(spark, base, "vehicles"))


def vehicle_driver_status_frame(vehicles: DataFrame, contacts: DataFrame) -> DataFrame:
    """Drivers are found by email in any case; an email's latest contact rows decide on its driver."""
    email = F.lower("email").alias("email")
    assigned = vehicles.where((F.col("status_code") == 1) & F.col("lessor_vehicle_number").isNotNull()).select(
        "lessor_vehicle_number", "lessee_code", email
    ).distinct()
    left = F.min(F.coalesce(F.col("status") == "DEACTIVATED", F.lit(False)))
    drivers = (
        contacts.where(F.col("email").isNotNull())
        .groupBy(email, "last_change_date")
        .agg(left.alias("departed"), F.max("deactivation_date").alias("deactivated_at"))
        .groupBy("email")
        .agg(F.max(F.struct("last_change_date", "departed", "deactivated_at")).alias("latest"))
    )
    driver = (
        F.when(F.col("email").isNull(), F.lit("none"))
        .when(F.col("latest").isNull(), F.lit("unknown"))
        .when(F.col("latest.departed"), F.lit("departed"))
        .otherwise(F.lit("current"))
    )
    return assigned.join(drivers, "email", "left").select(
        "lessor_vehicle_number",
        "lessee_code",
        "email",
        driver.alias("driver"),
        F.when(F.col("latest.departed"), F.col("latest.deactivated_at")).alias("deactivated_at"),
    )


def vehicle_driver_status(spark: SparkSession, base: str) -> DataFrame:
    """Whether the driver of each active vehicle is a current, departed or unknown contact."""
    return vehicle_driver_status_frame(_vehicles(spark, base, repeats=True), read_table(spark, base, "contacts"))


# Kinds of vehicle identifier linked into components.
IDENTIFIER_KINDS = ("lessor_vehicle_number", "vin", "vehicle_id")


def identity_edges(tables: list[DataFrame]) -> DataFrame:
    """Links between identifiers that share a row."""
    rows = None
    for df in tables:
        ids = [F.col(k).cast("string") if k in df.columns else F.lit(None).cast("string") for k in IDENTIFIER_KINDS]
        part = df.select(*[i.alias(k) for i, k in zip(ids, IDENTIFIER_KINDS)]).distinct()
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.distinct()
    node = lambda k: F.when(F.col(k).isNotNull(), F.struct(F.lit(k).alias("kind"), F.col(k).alias("identifier")))
    nodes = rows.select(F.array_compact(F.array(*[node(k) for k in IDENTIFIER_KINDS])).alias("ns")).where(F.size("ns") > 0)
    # A star from the first identifier of a row to the others links them all.
    first = nodes.select(F.col("ns")[0].alias("src"), F.explode("ns").alias("dst"))
    return first.distinct()


def _ranked(node):
    """Identifiers in the order in which a component is named: vehicle numbers first, then the smallest."""
    return F.struct((node["kind"] != "lessor_vehicle_number").alias("rank"), node["identifier"].alias("identifier"), node["kind"].alias("kind"))


def vehicle_identity_components_frame(tables: list[DataFrame]) -> DataFrame:
    edges = identity_edges(tables).select(_ranked(F.col("src")).alias("src"), _ranked(F.col("dst")).alias("dst"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node.kind").alias("kind"),
        F.col("node.identifier").alias("identifier"),
        F.col("component.identifier").alias("component"),
        "component_size",
    )


def vehicle_identity_components(spark: SparkSession, base: str) -> DataFrame:
    """Identifiers that refer to one physical vehicle, grouped across tables."""
    configure(spark)
    tables = [read_table(spark, base, t) for t in ("vehicles", "maintenance_purchase_orders", "odometer", "engine_hours")]
    return vehicle_identity_components_frame(tables)
