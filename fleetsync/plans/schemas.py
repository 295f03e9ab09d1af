"""Column types for feeds whose records have no declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.coerce import raw_text, utc_timestamp
from ..spec import ResourceSpec, build_spec
from .landing import LandedPulls

TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T|$)"


def proposed_types(items: DataFrame) -> DataFrame:
    """``resource, wire_key, records, proposed_type`` for every key of the records in column ``item``.

    Only values that are neither null nor blank count. Their type is the narrowest that holds them
    all: boolean, bigint, double, timestamp or string; ``nested`` if one is an object or an array, and null if there is none.
    Quoted numbers are strings, since codes keep their leading zeros.
    """
    values = items.select("resource", F.explode(F.try_variant_get("item", "$", "map<string,variant>")).alias("wire_key", "value"))
    values = values.selectExpr("resource", "wire_key", "schema_of_variant(value) AS kind", f"{raw_text('value')} AS text").selectExpr(
        "resource", "wire_key", "kind",
        f"kind = 'STRING' AND text RLIKE r'{TIME_TEXT}' AND {utc_timestamp('text')} IS NOT NULL AS is_time",
        "NOT coalesce(kind = 'VOID' OR kind = 'STRING' AND text = '', true) AS there",
    )
    kind = F.when(F.col("there"), F.col("kind"))
    number = F.col("kind").isin("BIGINT", "DOUBLE", "FLOAT") | F.col("kind").startswith("DECIMAL")
    every = lambda test: F.min(F.when(F.col("there"), test))
    return values.groupBy("resource", "wire_key").agg(
        F.count(kind).alias("records"),
        F.when(F.max(F.when(F.col("there"), F.col("kind").startswith("OBJECT") | F.col("kind").startswith("ARRAY"))), "nested")
        .when(every(F.col("kind") == "BOOLEAN"), "boolean")
        .when(every(F.col("kind") == "BIGINT"), "bigint")
        .when(every(number), "double")
        .when(every(F.col("is_time")), "timestamp")
        .when(F.count(kind) > 0, "string")
        .alias("proposed_type"),
    )


def proposed_spec(types: DataFrame, resource: str, names: dict[str, str] | None = None) -> ResourceSpec:
    """A schema for one resource of ``proposed_types``, by which its records can be decoded.

    Columns are named as their keys, or as ``names`` says, and come in that order. Of two keys for one column the more frequent one counts; the
    other is still read if it is the column's name. Keys without any value become strings, and nested ones are left out.
    Only the list of keys reaches the driver.
    """
    keys = types.where((F.col("resource") == resource) & ~F.col("proposed_type").eqNullSafe("nested")).orderBy("records", "wire_key").collect()
    columns = dict(sorted({(names or {}).get(r.wire_key, r.wire_key): r for r in keys}.items()))
    return build_spec(resource, ", ".join(f"{c} {r.proposed_type or 'string'}" for c, r in columns.items()), keys={c: r.wire_key for c, r in columns.items()}, has_lessee=False)


def proposed_schemas(spark: SparkSession, base: str) -> DataFrame:
    """A column type for every key that landed records carry."""
    lp = LandedPulls.load(spark, base)
    return proposed_types(lp.items.join(lp.counted_pulls().select("pull_id"), "pull_id", "left_semi"))
