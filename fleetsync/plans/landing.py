"""Jobs over landed pulls: page checks, pull states, records, decoded tables, fetch.

``LandedPulls`` holds what these jobs share for a set of resources: the parsed
pages, the page walk of each pull, the kept records and, per resource, the
decoded records with their refused values. Pages of other resources are dropped
before any JSON is parsed, and each remaining page is parsed once.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import filters_hash_column
from ..operators.decode import PROVENANCE, decode_records, violations
from ..operators.dedup import dedup_rows, dedup_stats
from ..operators.filters import normalized_scope
from ..resources import RESOURCES, get_spec
from ..session import configure, materialize, read_table
from ..sources.pages import envelope_errors, kept_items, page_headers, parsed_pages, pull_walk


class PullError(RuntimeError):
    """A pull set that a job may not use: a request without a valid pull, or a bad scope."""


class LandedPulls:
    """``pulls`` and ``landed_pages`` of the given resources; pages are read when a result needs them."""

    def __init__(self, pulls: DataFrame, landed: DataFrame, resources: Iterable[str] | None = None):
        names = list(resources) if resources is not None else list(RESOURCES)
        self.specs = [get_spec(n) for n in names]
        self.pulls = pulls.where(F.col("resource").isin(names))
        self.landed = landed
        self._decoded: dict[str, DataFrame] = {}
        self._status: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, base: str, resources: Iterable[str] | None = None) -> "LandedPulls":
        configure(spark)
        return cls(read_table(spark, base, "pulls"), read_table(spark, base, "landed_pages"), resources)

    @cached_property
    def pages(self) -> DataFrame:
        """Parsed pages, in one folder per resource."""
        return materialize(parsed_pages(self.landed, self.pulls), "resource")

    @cached_property
    def walk(self) -> DataFrame:
        """How far each pull's pages reach, whatever the values of its records."""
        return materialize(pull_walk(page_headers(self.pages), self.pulls))

    @property
    def items(self) -> DataFrame:
        """Records of the kept pages of finished pulls."""
        return kept_items(self.pages, page_headers(self.pages), self.walk)

    def decoded(self, resource: str) -> DataFrame:
        """Decoded records of one resource's finished pulls, with ``violations``."""
        if resource not in self._decoded:
            spec = get_spec(resource)
            items = self.items.where(F.col("resource") == resource)
            # Decoding is the costly step and feeds both pull states and outputs.
            self._decoded[resource] = materialize(decode_records(items, spec))
        return self._decoded[resource]

    def status(self) -> DataFrame:
        """One row per pull: state, stop reason, kept pages and items, counted flag."""
        if self._status is None:
            bad = [
                self.decoded(s.name).select("pull_id", (F.size("violations") > 0).alias("bad"))
                for s in self.specs
            ]
            flagged = bad[0]
            for more in bad[1:]:
                flagged = flagged.unionByName(more)
            per_pull = flagged.groupBy("pull_id").agg(F.max("bad").alias("bad"))
            walked = self.walk.join(per_pull, "pull_id", "left")
            state = F.when(F.col("walk_state") != "finished", F.col("walk_state")).when(
                F.coalesce(F.col("bad"), F.lit(False)), F.lit("invalid_values")
            ).otherwise(F.lit("valid"))
            walked = walked.withColumn("state", state)
            latest = (
                walked.where(F.col("state") == "valid")
                .groupBy("request_id")
                .agg(F.max(F.struct("requested_at", "pull_id")).alias("__pick"))
                .select(F.col("__pick.pull_id").alias("pull_id"), F.lit(True).alias("__counted"))
            )
            self._status = walked.join(latest, "pull_id", "left").select(
                "pull_id",
                "request_id",
                "resource",
                "state",
                "stop_reason",
                "pages_kept",
                "items_kept",
                F.coalesce(F.col("__counted"), F.lit(False)).alias("counted"),
                "total_count",
                "requested_at",
            )
            self._status = materialize(self._status)
        return self._status

    def counted_pulls(self) -> DataFrame:
        return self.status().where("counted")


def pull_status(spark: SparkSession, base: str) -> DataFrame:
    """Pull states of every landed pull; non-valid pulls are the quarantine list."""
    lp = LandedPulls.load(spark, base)
    return lp.status().drop("total_count", "requested_at")


def page_envelope_errors(spark: SparkSession, base: str) -> DataFrame:
    """Every landed page row whose body breaks the envelope rules."""
    configure(spark)
    return envelope_errors(read_table(spark, base, "landed_pages"))


def landed_items(spark: SparkSession, base: str) -> DataFrame:
    """Records of kept pages of finished pulls, one row each, as JSON text."""
    lp = LandedPulls.load(spark, base)
    return lp.items.select(
        "pull_id", "resource", "page_number", "item_pos", F.to_json("item").alias("item")
    )


def record_violations(spark: SparkSession, base: str) -> DataFrame:
    """Each record value its declared type refuses, across all resources."""
    lp = LandedPulls.load(spark, base)
    parts = [violations(lp.decoded(s.name)) for s in lp.specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pull_count_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Announced ``totalCount`` against records kept, for every finished pull."""
    lp = LandedPulls.load(spark, base)
    return (
        lp.walk.where(F.col("walk_state") == "finished")
        .select(
            "pull_id",
            "resource",
            "stop_reason",
            "total_count",
            "items_kept",
            (F.col("total_count") - F.col("items_kept")).alias("missing"),
        )
    )


def decoded_table(lp: LandedPulls, resource: str) -> DataFrame:
    """Typed records of the counted pulls of one resource, with provenance."""
    spec = get_spec(resource)
    counted = lp.counted_pulls().select("pull_id")
    return lp.decoded(resource).join(counted, "pull_id").select(*PROVENANCE, *spec.columns)


def decoded_job(resource: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return decoded_table(LandedPulls.load(spark, base, [resource]), resource)

    job.__name__ = f"decoded_{resource}"
    job.__doc__ = f"Typed {resource} records decoded from the counted pulls, one per landed record."
    return job


decoded_vehicles = decoded_job("vehicles")
decoded_maintenance_purchase_orders = decoded_job("maintenance_purchase_orders")
decoded_contacts = decoded_job("contacts")
decoded_odometer = decoded_job("odometer")
decoded_engine_hours = decoded_job("engine_hours")


def normalized_scopes_frame(pulls: DataFrame) -> DataFrame:
    codes, valid = normalized_scope(F.col("lessee_codes"))
    return pulls.select("pull_id", codes.alias("lessee_codes"), valid.alias("scope_valid"))


def normalized_scopes(spark: SparkSession, base: str) -> DataFrame:
    """Each pull's configured lessee scope in canonical form, with a validity flag."""
    configure(spark)
    return normalized_scopes_frame(read_table(spark, base, "pulls"))


def filters_hash_frame(pulls: DataFrame) -> DataFrame:
    return pulls.select("pull_id", "resource", filters_hash_column().alias("filters_hash"))


def filters_hash(spark: SparkSession, base: str) -> DataFrame:
    """SHA-256 fingerprint of each pull's configured filter set."""
    configure(spark)
    return filters_hash_frame(read_table(spark, base, "pulls"))


def of_kind(delta: bool | None) -> Column:
    """Pulls with a cursor (delta), without one (full), or both when None."""
    return F.lit(True) if delta is None else F.col("changed_since").isNotNull() == F.lit(delta)


def used_rows(lp: LandedPulls, resource: str, delta: bool | None) -> DataFrame:
    """Decoded rows of counted pulls of one kind (full, delta, or both when None), in scope.

    Fails when a request of the selected pulls has no valid pull or a used
    scope is invalid. These checks aggregate to at most one row per request
    before anything reaches the driver.
    """
    status = lp.status()
    selected = lp.pulls.where(of_kind(delta)).select("pull_id", "changed_since", "lessee_codes")
    chosen = status.join(selected.select("pull_id"), "pull_id")
    unserved = (
        chosen.groupBy("request_id")
        .agg(F.max(F.col("state") == "valid").alias("ok"))
        .where(~F.col("ok"))
        .limit(5)
        .collect()
    )
    if unserved:
        raise PullError(f"{resource}: requests without a valid pull: {[r.request_id for r in unserved]}")
    counted = chosen.where("counted").join(normalized_scopes_frame(selected), "pull_id")
    bad_scope = counted.where(~F.col("scope_valid")).select("pull_id").limit(5).collect()
    if bad_scope:
        raise PullError(f"{resource}: invalid lessee scope in pulls {[r.pull_id for r in bad_scope]}")
    return counted_rows(lp, resource, delta)


def counted_rows(lp: LandedPulls, resource: str, delta: bool | None) -> DataFrame:
    """Decoded rows of counted pulls of one kind, in the scope of their pull, with its ``changed_since``."""
    spec = get_spec(resource)
    selected = lp.pulls.where(of_kind(delta)).join(lp.counted_pulls().select("pull_id"), "pull_id", "left_semi")
    scopes = normalized_scopes_frame(selected).select("pull_id", "lessee_codes")
    rows = lp.decoded(resource).join(selected.select("pull_id", "changed_since").join(scopes, "pull_id"), "pull_id")
    if spec.has_lessee:
        rows = rows.where(F.array_contains(F.col("lessee_codes"), F.col("lessee_code")))
    return rows


def fetch_frame(lp: LandedPulls, resource: str) -> DataFrame:
    """Scan, type, scope and dedup the full pulls of one resource; nothing is written."""
    spec = get_spec(resource)
    return dedup_rows(used_rows(lp, resource, delta=False), spec.columns)


def fetch_job(resource: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return fetch_frame(LandedPulls.load(spark, base, [resource]), resource)

    job.__name__ = f"fetch_{resource}"
    job.__doc__ = f"One-call fetch of {resource}: typed, scoped, deduplicated rows of its full pulls."
    return job


fetch_vehicles = fetch_job("vehicles")
fetch_maintenance_purchase_orders = fetch_job("maintenance_purchase_orders")
fetch_contacts = fetch_job("contacts")
fetch_odometer = fetch_job("odometer")
fetch_engine_hours = fetch_job("engine_hours")


def dedup_stats_by_resource(spark: SparkSession, base: str) -> DataFrame:
    """How many decoded rows of the counted pulls dedup removes, per resource."""
    lp = LandedPulls.load(spark, base)
    out = None
    for spec in lp.specs:
        stats = dedup_stats(decoded_table(lp, spec.name).select(*spec.columns)).select(
            F.lit(spec.name).alias("resource"), "*"
        )
        out = stats if out is None else out.unionByName(stats)
    return out


def unknown_wire_keys(spark: SparkSession, base: str) -> DataFrame:
    """Record keys no declared column reads, per resource."""
    lp = LandedPulls.load(spark, base)
    known = lp.items.sparkSession.createDataFrame(
        [(s.name, k) for s in lp.specs for k in sorted(s.known_keys())], "resource string, wire_key string"
    )
    keys = lp.items.select(
        "pull_id",
        "resource",
        "page_number",
        "item_pos",
        F.explode(F.map_keys(F.try_variant_get("item", "$", "map<string,variant>"))).alias("wire_key"),
    )
    unknown = keys.join(F.broadcast(known), ["resource", "wire_key"], "left_anti")
    return unknown.groupBy("resource", "wire_key").agg(
        F.count("*").alias("items"), F.countDistinct("pull_id").alias("pulls")
    )
