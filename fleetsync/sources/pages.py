"""Landed API pages: envelope checks, the page walk of each pull, and items.

A pull is every page of one request attempt. Landed pages arrive as
``(pull_id, page_number, landed_at, body)`` where ``page_number`` is the page
that was requested and ``body`` the JSON envelope as received.

The walk of a pull goes from page 1 upwards and stops at the first page that
is missing (state ``hole``), malformed (``malformed``), has no items (stop
before it, ``empty_page``), lacks ``pageInfo`` (stop after it,
``no_page_info``) or whose number reaches ``totalPages`` (``last_page``).

Everything here is expressed as partial aggregations over small page-header
rows plus joins that adaptive execution can broadcast once it has measured
them, so no pull, however large, is gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fence

# Records stay apart, so the size of a page isn't bound by the limit on one VARIANT value.
ENVELOPE = "statusCode variant, totalCount variant, pageInfo variant, items array<variant>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _long(v: Column) -> Column:
    """A JSON number without fraction or exponent, else null."""
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def _at_least(v: Column, low: int) -> Column:
    return F.coalesce(_long(v) >= low, F.lit(False))


def parse_envelope(df: DataFrame, body: str = "body") -> DataFrame:
    """Replace the JSON page text in column ``body`` by the columns of its envelope.

    Adds ``reason`` (null for a well-formed page, else the first broken rule:
    ``not_json``, ``bad_status_code``, ``bad_total_count``, ``bad_page_info``,
    ``bad_items``), ``total_count``, ``has_page_info``, ``total_pages`` and
    ``items`` (array of VARIANT records).

    The body is read as the first of two array elements. Text after its closing
    brace breaks the array or changes its length, so such a body is ``not_json``.
    """
    cols = [c for c in df.columns if c != body]
    pair = F.from_json(F.concat(F.lit("["), F.col(body), F.lit(",null]")), f"array<struct<{ENVELOPE}>>", STRICT_JSON)
    parsed = df.select(*cols, body, pair.alias("__pair"))
    page = F.when(F.size("__pair") == 2, F.col("__pair")[0])
    fields = parsed.select(*cols, body, page.alias("__page")).select(
        *cols,
        F.col("__page").isNull().alias("__not_json"),
        F.col("__page.statusCode").alias("__status"),
        F.col("__page.totalCount").alias("__total"),
        F.col("__page.pageInfo").alias("__info"),
        F.col("__page.items").alias("items"),
        # An array is never null here; other values of the key are told from its absence.
        F.when(F.col("__page.items").isNull(), F.array_contains(F.json_object_keys(body), "items")).alias("__bad_items"),
    )
    info = {k: F.try_variant_get("__info", f"$.{k}", "variant") for k in ("pageNumber", "pageSize", "totalPages")}
    good_info = _at_least(info["pageNumber"], 1) & _at_least(info["pageSize"], 1) & _at_least(info["totalPages"], 0)
    reason = (
        F.when(F.col("__not_json"), F.lit("not_json"))
        .when(_long(F.col("__status")).isNull(), F.lit("bad_status_code"))
        .when(~_at_least(F.col("__total"), 0), F.lit("bad_total_count"))
        .when(F.col("__info").isNotNull() & ~good_info, F.lit("bad_page_info"))
        .when(F.col("__bad_items"), F.lit("bad_items"))
    )
    return fields.select(
        *cols,
        reason.alias("reason"),
        _long(F.col("__total")).alias("total_count"),
        F.col("__info").isNotNull().alias("has_page_info"),
        _long(info["totalPages"]).alias("total_pages"),
        "items",
    )


def envelope_errors(landed: DataFrame) -> DataFrame:
    """Every landed row whose body breaks the envelope rules, with the first rule broken."""
    pages = parse_envelope(landed.select("pull_id", "page_number", "landed_at", "body"))
    return fence(pages.select("pull_id", "page_number", "landed_at", "reason")).where(F.col("reason").isNotNull())


def parsed_pages(landed: DataFrame, pulls: DataFrame) -> DataFrame:
    """Every landing of a page of the given pulls, parsed; write it once, then read it as often as needed.

    ``page_id`` tells landings apart, also exact repeats, once the result is written.
    """
    known = landed.where(F.col("page_number") >= 1).join(pulls.select("pull_id", "resource"), "pull_id")
    hashed = known.select(
        "pull_id", "resource", "page_number", "landed_at", "body",
        F.coalesce(F.sha2("body", 256), F.lit("")).alias("body_hash"),
    )
    return parse_envelope(hashed).withColumns(
        {"page_id": F.monotonically_increasing_id(), "n_items": F.coalesce(F.size("items"), F.lit(0))}
    )


def walk_stop(malformed: Column) -> Column:
    """Why a walk ends at a page, from the columns of its header; null if it goes on."""
    return (
        F.when(malformed, F.lit("malformed"))
        .when(F.col("n_items") == 0, F.lit("empty_page"))
        .when(~F.col("has_page_info"), F.lit("no_page_info"))
        .when(F.col("page_number") >= F.col("total_pages"), F.lit("last_page"))
    )


def page_headers(pages: DataFrame) -> DataFrame:
    """One row per ``(pull_id, page_number)`` without its records, and the walk decision it forces.

    Of repeat landings the first stands for the page, by its ``page_id``. Landings
    with different bodies make the page malformed.
    """
    landing = F.struct("landed_at", "body_hash", "page_id", "reason", "total_count", "has_page_info", "total_pages", "n_items")
    first = pages.groupBy("pull_id", "page_number").agg(
        F.min(landing).alias("first"), (F.min("body_hash") == F.max("body_hash")).alias("consistent")
    )
    page = first.select("pull_id", "page_number", "consistent", "first.*")
    malformed = F.col("reason").isNotNull() | ~F.col("consistent")
    return page.select(
        "pull_id",
        "page_number",
        "page_id",
        F.when(~malformed, F.col("total_count")).alias("total_count"),
        F.when(malformed, F.lit(0)).otherwise(F.col("n_items")).alias("n_items"),
        walk_stop(malformed).alias("stop"),
    )


def pull_walk(headers: DataFrame, pulls: DataFrame) -> DataFrame:
    """Walk state of every pull, before record values are judged.

    Columns: pull_id, request_id, resource, requested_at, walk_state ('hole',
    'malformed' or 'finished'), stop_reason, pages_kept, items_kept, total_count
    (of page 1).
    """
    first_stop = headers.groupBy("pull_id").agg(
        F.min(F.when(F.col("stop").isNotNull(), F.struct("page_number", "stop"))).alias("t")
    )
    bounded = headers.join(first_stop, "pull_id").where(
        F.col("t").isNotNull() & (F.col("page_number") <= F.col("t.page_number"))
    )
    walk = bounded.groupBy("pull_id").agg(
        F.first("t.page_number").alias("stop_page"),
        F.first("t.stop").alias("stop_kind"),
        F.count("*").alias("present"),
        F.sum(
            F.when(
                (F.col("page_number") < F.col("t.page_number"))
                | (F.col("t.stop").isin("no_page_info", "last_page")),
                F.col("n_items"),
            )
        ).alias("items_upto_stop"),
        F.max(F.when(F.col("page_number") == 1, F.col("total_count"))).alias("total_count"),
    )
    complete = F.col("present") == F.col("stop_page")
    state = (
        F.when(F.col("stop_page").isNull() | ~complete, F.lit("hole"))
        .when(F.col("stop_kind") == "malformed", F.lit("malformed"))
        .otherwise(F.lit("finished"))
    )
    finished = state == "finished"
    pages_kept = F.when(
        F.col("stop_kind") == "empty_page", F.col("stop_page") - 1
    ).otherwise(F.col("stop_page"))
    return pulls.join(walk, "pull_id", "left").select(
        "pull_id",
        "request_id",
        "resource",
        "requested_at",
        state.alias("walk_state"),
        F.when(finished, F.col("stop_kind")).alias("stop_reason"),
        F.when(finished, pages_kept).cast("bigint").alias("pages_kept"),
        F.when(finished, F.coalesce(F.col("items_upto_stop"), F.lit(0))).cast("bigint").alias("items_kept"),
        F.when(finished, F.col("total_count")).alias("total_count"),
    )


def kept_items(pages: DataFrame, headers: DataFrame, walk: DataFrame) -> DataFrame:
    """One row per record of a kept page of a finished pull, with its 0-based position.

    Kept pages are dealt out evenly, so that all tasks share what is done with their
    records, however the parsed pages lie in files and however many of them a pull has.
    """
    finished = walk.where(F.col("walk_state") == "finished").select("pull_id", "pages_kept")
    kept = headers.join(finished, "pull_id").where(F.col("page_number") <= F.col("pages_kept")).select("page_id")
    return (
        pages.join(kept, "page_id", "left_semi")
        .repartition("pull_id", "page_number")
        .select("pull_id", "resource", "page_number", F.posexplode("items").alias("item_pos", "item"))
        .withColumn("item_pos", F.col("item_pos").cast("bigint"))
    )
