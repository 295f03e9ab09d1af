"""Rows of one key in order of time: what came before, as-of joins, running totals and overlaps.

A key's rows are never gathered in one task. They are cut into stretches, such as months; each stretch is worked on by
itself, and what it passes on to later ones is one row, carried forward over the list of the key's stretches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 10_000  # rows of a key that are compared with their neighbours in one task


def _carried(rows: DataFrame, key: list[str], stretch: str, value: Column, total: Column) -> DataFrame:
    """``carried`` for every stretch of a key: ``total`` over the ``value`` of each stretch before it."""
    earlier = Window.partitionBy(*key).orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy(*key, stretch).agg(value.alias("value")).select(*key, stretch, total.over(earlier).alias("carried"))


def _with_carried(rows: DataFrame, carried: DataFrame, key: list[str], stretch: str) -> DataFrame:
    """Joins what is carried into each stretch; keys and stretches may be null."""
    names = [*key, stretch]
    right = carried.select(*[F.col(c).alias(f"__{c}") for c in names], "carried")
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in names]
    return rows.join(right, same, "left").drop(*[f"__{c}" for c in names])


def last_before(rows: DataFrame, key: list[str], stretch: str, order: list[str], value: Column, name: str, own: bool = False) -> DataFrame:
    """Adds ``name``: the latest ``value`` that isn't null among the rows before each row of its key, or up to it with ``own``.

    ``order`` names columns that put a key's rows in order, also across stretches, which it must not mix.
    """
    rows = rows.withColumn("__value", value)
    inside = Window.partitionBy(*key, stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    ends = F.max_by("__value", F.when(F.col("__value").isNotNull(), F.struct(*order)))
    carried = _carried(rows, key, stretch, ends, F.last("value", ignorenulls=True))
    rows = rows.withColumn("__inside", F.last("__value", ignorenulls=True).over(inside))
    return _with_carried(rows, carried, key, stretch).withColumn(name, F.coalesce("__inside", "carried")).drop("__value", "__inside", "carried")


def running_total(rows: DataFrame, key: list[str], stretch: str, order: list[str], value: str) -> DataFrame:
    """Replaces ``value`` by its sum over the rows of the key up to each row."""
    inside = Window.partitionBy(*key, stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    carried = _carried(rows, key, stretch, F.sum(value), F.sum("value"))
    rows = rows.withColumn(value, F.sum(value).over(inside))
    return _with_carried(rows, carried, key, stretch).withColumn(value, F.col(value) + F.coalesce("carried", F.lit(0))).drop("carried")


def asof_join(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, period: str = "month") -> DataFrame:
    """Adds ``version`` to every row: of the versions with its ``key``, the one with the latest ``since`` at or before ``at``.

    ``version`` is a struct of the other columns of ``versions``, null where there is none, and also for rows
    whose key or time is null. Both sides are merged in order of time, within each ``period`` of a key.
    A key has one version at most for each ``since``; settle ties before.
    """
    dated = F.col(key).isNotNull() & F.col(at).isNotNull()
    version = F.struct(*[c for c in versions.columns if c != key])
    row = F.struct(*rows.columns)
    sides = [
        versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(F.col(key).alias("key"), F.col(since).alias("time"), F.lit(0).alias("side"), version.alias("own")),
        rows.where(dated).select(F.col(key).alias("key"), F.col(at).alias("time"), F.lit(1).alias("side"), row.alias("row")),
    ]
    merged = sides[0].unionByName(sides[1], allowMissingColumns=True).withColumn("period", F.date_trunc(period, "time"))
    found = last_before(merged, ["key"], "period", ["time", "side"], F.col("own"), "version", own=True)
    return found.where("side = 1").select("row.*", "version").unionByName(rows.where(~dated), allowMissingColumns=True)


def numbered(rows: DataFrame, key: list[str], time: str, order: list[str], period: str = "month") -> DataFrame:
    """Adds ``place``, the number of rows of the key that come before each row by ``time`` and then ``order``."""
    rows = rows.withColumns({"place": F.lit(1).cast("long"), "__period": F.date_trunc(period, time)})
    return running_total(rows, key, "__period", [time, *order], "place").withColumn("place", F.col("place") - 1).drop("__period")


def with_neighbours(rows: DataFrame, key: list[str], columns: dict[str, tuple[str, int]], size: int = STRETCH) -> DataFrame:
    """Adds columns of neighbours to ``numbered`` rows: ``name: (column, steps)``, where negative steps lead back.

    A key's rows are compared in stretches of ``size`` rows, each with the few rows beside it as guests. Leaves ``stretch``.
    """
    reach = max(abs(steps) for _, steps in columns.values())
    near = F.col("place") % size
    rows = rows.withColumn("stretch", F.floor(F.col("place") / size))
    homes = F.array_compact(F.array("stretch", F.when(near < reach, F.col("stretch") - 1), F.when(near >= size - reach, F.col("stretch") + 1)))
    order = Window.partitionBy(*key, "__home").orderBy("place")
    found = {name: F.lag(column, -steps).over(order) for name, (column, steps) in columns.items()}
    return rows.withColumn("__home", F.explode(homes)).withColumns(found).where("__home = stretch").drop("__home")


def overlapping_pairs(rows: DataFrame, key: list[str], start: str, end: str, different: str, bin_days: int = 90) -> DataFrame:
    """``key, first, second`` for every two rows of a key whose periods overlap, each pair once.

    A period runs from ``start`` until just before ``end``, a null end being open; ``first`` is the row that starts
    earlier and both are structs of all columns. Rows that are equal in ``different`` aren't paired. Each row is looked for in the time bins that it
    covers, up to the last start of all, and met there by the rows that start in the bin. Rows with a null key, or an end that isn't after the start, have no partner.
    """
    rows = rows.dropna(subset=[*key, start, different]).where(F.col(end).isNull() | (F.col(end) > F.col(start)))
    number = lambda time: F.floor(F.unix_seconds(time) / (bin_days * 86_400))
    last = rows.agg(F.max(number(F.col(start)))).first()[0]
    row = F.struct(*rows.columns)
    covered = F.sequence(number(F.col(start)), F.least(number(F.col(end)), F.lit(last).cast("long")))
    first = rows.select(*key, F.explode(covered).alias("bin"), row.alias("first"))
    second = rows.select(*key, number(F.col(start)).alias("bin"), row.alias("second"))
    a, b = F.col("first"), F.col("second")
    earlier = F.struct(a[start], a[different]) < F.struct(b[start], b[different])
    return first.join(second, [*key, "bin"]).where(earlier & (a[different] != b[different]) & (a[end].isNull() | (b[start] < a[end]))).drop("bin")
