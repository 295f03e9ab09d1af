"""What landed pulls change against the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import dedup_rows
from ..resources import RESOURCES, get_spec
from ..session import read_table
from .landing import LandedPulls, counted_rows, fetch_frame, normalized_scopes_frame
from .stored import current_vehicles

BOOKKEEPING = ("last_change_date", "last_change_record_id")


def rows_past_id(landed: DataFrame, last_id: int | None) -> DataFrame:
    """Rows with a change id above ``last_id``; every row with an id if nothing is stored yet."""
    record_id = F.col("last_change_record_id")
    return landed.where(record_id.isNotNull() if last_id is None else record_id > last_id)


def changes_after_record_id(spark: SparkSession, base: str) -> DataFrame:
    """Landed changes past the greatest record id already stored, for each table with a change feed."""
    feeds = [name for name, spec in RESOURCES.items() if spec.incremental]
    lp = LandedPulls.load(spark, base, feeds)
    out = None
    for name in feeds:
        last_id = read_table(spark, base, name).agg(F.max("last_change_record_id")).first()[0]
        landed = rows_past_id(counted_rows(lp, name, delta=True), last_id)
        part = dedup_rows(landed, get_spec(name).columns).select(F.lit(name).alias("resource"), "last_change_record_id", "last_change_date")
        out = part if out is None else out.unionByName(part)
    return out


def snapshot_diff(landed: DataFrame, stored: DataFrame, scope: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per ``key`` that a full pull adds, removes or changes, with the names of changed columns.

    A column counts as changed if its distinct values over the key's rows differ, null being a
    value. Only keys with a stored ``lessee_code`` in ``scope`` can be removed, since the pull
    says nothing about others.
    """
    columns = sorted(columns)
    covered = scope.select("lessee_code", F.lit(True).alias("covered")).distinct()
    stored = stored.join(covered, "lessee_code", "left").withColumn("side", F.lit("stored"))
    both = landed.withColumns({"side": F.lit("landed"), "covered": F.lit(None).cast("boolean")}).unionByName(stored)
    row = F.struct(*columns)
    sides = both.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.collect_set(F.when(F.col("side") == "landed", row)).alias("landed"),
        F.collect_set(F.when(F.col("side") == "stored", row)).alias("stored"),
        F.coalesce(F.max("covered"), F.lit(False)).alias("covered"),
    )
    values = lambda side, c: F.array_sort(F.array_distinct(F.col(f"{side}.{c}")))
    changed = F.array_compact(F.array(*[F.when(values("landed", c) != values("stored", c), F.lit(c)) for c in columns]))
    change = (
        F.when(F.size("stored") == 0, F.lit("added"))
        .when(F.size("landed") > 0, F.lit("changed"))
        .when(F.col("covered"), F.lit("removed"))
    )
    found = sides.select(key, change.alias("change"), F.when(change == "changed", changed).alias("changed_columns"))
    return found.where(F.col("change").isNotNull() & (F.col("changed_columns").isNull() | (F.size("changed_columns") > 0)))


def vehicle_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles that the full pulls add, remove or change against the stored table."""
    lp = LandedPulls.load(spark, base, ["vehicles"])
    columns = get_spec("vehicles").columns
    used = lp.pulls.where(F.col("changed_since").isNull()).join(lp.counted_pulls().select("pull_id"), "pull_id", "left_semi")
    scope = normalized_scopes_frame(used).select(F.explode("lessee_codes").alias("lessee_code"))
    stored = current_vehicles(read_table(spark, base, "vehicles"), repeats=True).select(*columns)
    compared = [c for c in columns if c not in BOOKKEEPING]
    return snapshot_diff(fetch_frame(lp, "vehicles"), stored, scope, "lessor_vehicle_number", compared)
