"""Maintenance reports over the current version of each stored purchase-order line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.timeline import asof_join, last_before
from ..session import configure, read_table
from .fleet import _level
from .stored import current_maintenance_lines, current_vehicles

# percentile_approx accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# approx_count_distinct relative standard deviation.
DISTINCT_SKETCH = 14  # binary logarithm of the sketch's registers


def _lines(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return current_maintenance_lines(read_table(spark, base, "maintenance_purchase_orders"))


def _sum0(col: str):
    return F.coalesce(F.sum(col), F.lit(0.0))


def po_order_totals_frame(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("po_number").isNotNull())
        .groupBy("po_number")
        .agg(
            F.min("lessee_code").alias("lessee_code"),
            F.min("lessor_vehicle_number").alias("lessor_vehicle_number"),
            F.count("*").alias("lines"),
            _sum0("cost").alias("total_cost"),
            _sum0("quantity").alias("total_quantity"),
            F.min("repair_date").alias("first_repair_date"),
            F.min(F.col("bill_paid_date").isNotNull()).alias("paid"),
        )
    )


def po_order_totals(spark: SparkSession, base: str) -> DataFrame:
    """Purchase-order lines rolled up to orders."""
    return po_order_totals_frame(_lines(spark, base))


def maintenance_cost_by_vehicle_month_frame(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("repair_date").isNotNull())
        .groupBy("lessor_vehicle_number", F.date_trunc("month", "repair_date").alias("month"))
        .agg(F.count("*").alias("lines"), F.countDistinct("po_number").alias("orders"), _sum0("cost").alias("cost"))
    )


def maintenance_cost_by_vehicle_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly maintenance spend per vehicle."""
    return maintenance_cost_by_vehicle_month_frame(_lines(spark, base))


def lines_with_vehicle_frame(lines: DataFrame, vehicles: DataFrame) -> DataFrame:
    v = vehicles.where(F.col("lessor_vehicle_number").isNotNull()).select(
        "lessor_vehicle_number",
        F.col("lessee_code").alias("vehicle_lessee_code"),
        "make_vin",
        "model_vin",
        "model_year",
    )
    return lines.where(F.col("lessor_vehicle_number").isNotNull()).join(v, "lessor_vehicle_number").select(
        "po_details_id",
        "po_number",
        "lessor_vehicle_number",
        F.col("lessee_code").alias("line_lessee_code"),
        "vehicle_lessee_code",
        "make_vin",
        "model_vin",
        "model_year",
        "cost",
        "repair_date",
    )


def lines_with_vehicle(spark: SparkSession, base: str) -> DataFrame:
    """Current purchase-order lines with make, model and year of their current vehicle."""
    configure(spark)
    return lines_with_vehicle_frame(_lines(spark, base), current_vehicles(read_table(spark, base, "vehicles")))


def lines_without_vehicle_frame(lines: DataFrame, vehicles: DataFrame) -> DataFrame:
    known = vehicles.where(F.col("lessor_vehicle_number").isNotNull()).select("lessor_vehicle_number").distinct()
    return lines.join(known, "lessor_vehicle_number", "left_anti").select(
        "po_details_id", "po_number", "lessor_vehicle_number", "lessee_code", "cost"
    )


def lines_without_vehicle(spark: SparkSession, base: str) -> DataFrame:
    """Current purchase-order lines whose vehicle number matches no stored vehicle."""
    configure(spark)
    return lines_without_vehicle_frame(_lines(spark, base), read_table(spark, base, "vehicles"))


def ata_cost_rollup_frame(lines: DataFrame) -> DataFrame:
    agg = lines.rollup("lessee_code", "ata_code").agg(
        F.grouping_id().alias("__g"),
        F.count("*").alias("lines"),
        _sum0("cost").alias("cost"),
        F.avg("cost").alias("average_cost"),
    )
    return agg.select(
        _level("__g", {0: "lessee_ata", 1: "lessee", 3: "all"}).alias("level"),
        "lessee_code",
        "ata_code",
        "lines",
        "cost",
        "average_cost",
    )


def ata_cost_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Maintenance cost by lessee and repair code, with lessee subtotals and a grand total."""
    return ata_cost_rollup_frame(_lines(spark, base))


def vendor_spend_top10_frame(lines: DataFrame, k: int = 10) -> DataFrame:
    spend = (
        lines.where(F.col("vendor_id").isNotNull())
        .groupBy("lessee_code", "vendor_id")
        .agg(F.min("vendor_name").alias("vendor_name"), F.count("*").alias("lines"), _sum0("cost").alias("spend"))
    )
    w = Window.partitionBy("lessee_code").orderBy(F.col("spend").desc(), F.col("vendor_id").asc())
    return (
        spend.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("lessee_code", "rank", "vendor_id", "vendor_name", "lines", "spend")
    )


def vendor_spend_top10(spark: SparkSession, base: str) -> DataFrame:
    """The ten repair vendors with the highest spend for each lessee."""
    return vendor_spend_top10_frame(_lines(spark, base))


def repair_odometer_regressions_frame(lines: DataFrame) -> DataFrame:
    orders = (
        lines.where(F.col("po_number").isNotNull() & F.col("lessor_vehicle_number").isNotNull())
        .groupBy("lessor_vehicle_number", "po_number")
        .agg(F.min("repair_date").alias("repair_date"), F.max("odometer").alias("odometer"))
        .where(F.col("repair_date").isNotNull() & F.col("odometer").isNotNull())
    )
    orders = orders.withColumn("month", F.date_trunc("month", "repair_date"))
    previous = F.struct("po_number", "odometer")
    return (
        last_before(orders, ["lessor_vehicle_number"], "month", ["repair_date", "po_number"], previous, "previous")
        .where(F.col("odometer") < F.col("previous.odometer"))
        .select(
            "lessor_vehicle_number", "po_number", "repair_date", "odometer",
            F.col("previous.po_number").alias("previous_po_number"), F.col("previous.odometer").alias("previous_odometer"),
        )
    )


def repair_odometer_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Repair orders whose odometer is below the same vehicle's previous order."""
    return repair_odometer_regressions_frame(_lines(spark, base))


def driver_maintenance_cost_frame(lines: DataFrame, vehicles: DataFrame) -> DataFrame:
    """A line belongs to the driver named by its vehicle's latest version at the repair date.

    Of versions with the same change time, the one with the greatest record id counts, then the one with the smallest email.
    """
    number, email = "lessor_vehicle_number", F.lower("email")
    first = F.min(F.struct(F.col("last_change_record_id").isNull(), -F.col("last_change_record_id"), email.isNull(), email.alias("email")))
    versions = vehicles.dropna(subset=[number, "last_change_date"]).groupBy(number, "last_change_date").agg(first["email"].alias("email"))
    repairs = lines.where(F.col("repair_date").isNotNull()).select(number, "repair_date", "cost")
    charged = asof_join(repairs, versions, number, "repair_date", "last_change_date")
    return charged.groupBy(F.col("version.email").alias("email")).agg(
        F.count("*").alias("lines"), F.countDistinct(number).alias("vehicles"), _sum0("cost").alias("cost")
    )


def driver_maintenance_cost(spark: SparkSession, base: str) -> DataFrame:
    """Maintenance lines and cost by the driver who held the vehicle when it was repaired."""
    return driver_maintenance_cost_frame(_lines(spark, base), read_table(spark, base, "vehicles"))


def repeat_repairs_frame(lines: DataFrame, within_days: int = 30) -> DataFrame:
    """Repairs whose predecessor on the same vehicle with the same code is at most ``within_days`` older."""
    identifiers = ["lessor_vehicle_number", "ata_code", "po_number"]
    repairs = lines.dropna(subset=[*identifiers, "repair_date"]).groupBy(*identifiers).agg(
        F.min("repair_date").alias("repaired_at"), _sum0("cost").alias("cost"), F.min("vendor_id").alias("vendor_id")
    )
    w = Window.partitionBy("lessor_vehicle_number", "ata_code").orderBy("repaired_at", "po_number")
    previous = {f"previous_{c}": F.lag(c).over(w) for c in ("po_number", "repaired_at", "vendor_id")}
    return (
        repairs.withColumns(previous)
        .where(F.col("repaired_at") <= F.col("previous_repaired_at") + F.expr(f"INTERVAL {24 * within_days} HOURS"))
        .select(*identifiers, "repaired_at", "cost", *previous)
    )


def repeat_repairs(spark: SparkSession, base: str) -> DataFrame:
    """Repairs done again on a vehicle within 30 days, with the earlier order and vendor."""
    return repeat_repairs_frame(_lines(spark, base))


def model_cost_per_distance_frame(lines: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Vehicles without two different odometer values are left out, since their distance isn't known."""
    driven = (
        lines.where(F.col("lessor_vehicle_number").isNotNull())
        .groupBy("lessor_vehicle_number")
        .agg(_sum0("cost").alias("cost"), (F.max("odometer") - F.min("odometer")).alias("distance"))
        .where(F.col("distance") > 0)
    )
    model = ["make_vin", "model_vin", "model_year"]
    models = vehicles.select("lessor_vehicle_number", *model).distinct()
    totals = driven.join(models, "lessor_vehicle_number").groupBy(*model).agg(
        F.count("*").alias("vehicles"), F.sum("distance").alias("distance"), F.sum("cost").alias("cost")
    )
    return totals.withColumn("cost_per_distance", F.col("cost") / F.col("distance"))


def model_cost_per_distance(spark: SparkSession, base: str) -> DataFrame:
    """Maintenance cost per distance driven, by make, model and model year."""
    vehicles = current_vehicles(read_table(spark, base, "vehicles"), repeats=True)
    return model_cost_per_distance_frame(_lines(spark, base), vehicles)


def approx_distinct_vehicles_frame(lines: DataFrame) -> DataFrame:
    """An estimate per lessee from a sketch of fixed size, with a standard error below 1 %.

    Sketches are built before the shuffle, so a large lessee costs one small sketch per partition.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("lessor_vehicle_number", DISTINCT_SKETCH))
    return lines.groupBy("lessee_code").agg(F.coalesce(sketch, F.lit(0)).cast("double").alias("approx_vehicles"))


def approx_distinct_vehicles_by_lessee(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct vehicles with maintenance per lessee (all stored rows)."""
    configure(spark)
    return approx_distinct_vehicles_frame(read_table(spark, base, "maintenance_purchase_orders"))


def approx_cost_quantiles_frame(lines: DataFrame) -> DataFrame:
    q = F.percentile_approx("cost", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        lines.where(F.col("cost").isNotNull())
        .groupBy("ata_code")
        .agg(F.count("*").alias("lines"), q.alias("q"))
        .select("ata_code", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_cost_quantiles_by_ata(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line cost per repair code."""
    return approx_cost_quantiles_frame(_lines(spark, base))


def maintenance_cost_forecast_frame(lines: DataFrame, vehicles: DataFrame, history_months: int = 12, horizon_months: int = 3) -> DataFrame:
    """Next-quarter spend per vehicle from a least-squares trend over monthly spend.

    Monthly totals over the ``history_months`` up to the last change of any line (months without
    repairs counting as zero) are fit with ``cost = a + b * month``; the forecast sums the fitted
    line over the next ``horizon_months``, floored at zero. Repairs dated after the last change are
    wrong and left out. Every vehicle with an earlier repair has a row, unless it has been sold.
    """
    lines = lines.where(F.col("repair_date").isNotNull() & F.col("lessor_vehicle_number").isNotNull())
    # One scalar, read on the driver and used as a literal.
    now = lines.agg(F.coalesce(F.max("last_change_date"), F.max("repair_date"))).first()[0]
    monthly = (
        lines.where(F.col("repair_date") <= F.lit(now))
        .groupBy("lessor_vehicle_number", F.date_trunc("month", "repair_date").alias("month"))
        .agg(_sum0("cost").alias("cost"))
    )
    age = F.months_between(F.date_trunc("month", F.lit(now).cast("timestamp")), F.col("month")).cast("int")
    inside = F.col("age") < history_months
    n = float(history_months)
    # Zero months contribute nothing to the sums, so the fit uses all n months.
    t = F.lit(n - 1) - F.col("age")
    recent = F.when(inside, F.col("cost")).otherwise(0.0)
    fit = monthly.withColumn("age", age).groupBy("lessor_vehicle_number").agg(
        F.count(F.when(inside, 1)).alias("active_months"),
        F.sum(recent).alias("sum_y"),
        F.sum(t * recent).alias("sum_ty"),
        F.max("month").alias("last_repair_month"),
    )
    mean_t = (n - 1) / 2.0
    var_t = sum((i - mean_t) ** 2 for i in range(history_months))
    slope = (F.col("sum_ty") - F.lit(mean_t) * F.col("sum_y")) / F.lit(var_t)
    intercept = F.col("sum_y") / F.lit(n) - slope * F.lit(mean_t)
    future = sum(range(history_months, history_months + horizon_months))
    forecast = F.greatest(F.lit(0.0), intercept * F.lit(float(horizon_months)) + slope * F.lit(float(future)))
    v = vehicles.where(F.col("lessor_vehicle_number").isNotNull()).groupBy("lessor_vehicle_number").agg(
        F.min("lessee_code").alias("lessee_code"), F.max("model_year").alias("model_year"),
        F.max(F.col("sold_date").isNotNull() | F.coalesce(F.col("status_code").isin(3, 4), F.lit(False))).alias("sold"),
    )
    return fit.join(v, "lessor_vehicle_number", "left").where("NOT coalesce(sold, false)").select(
        "lessor_vehicle_number",
        "lessee_code",
        "model_year",
        "active_months",
        (F.col("sum_y") / F.lit(n)).alias("average_monthly_cost"),
        slope.alias("monthly_trend"),
        forecast.alias("forecast_next_quarter"),
        "last_repair_month",
    )


def maintenance_cost_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Forecast next-quarter maintenance spend per vehicle from its past lines."""
    configure(spark)
    return maintenance_cost_forecast_frame(_lines(spark, base), current_vehicles(read_table(spark, base, "vehicles")))
