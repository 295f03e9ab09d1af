"""When each pull is complete, told while its pages land."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..session import configure, work_folder
from ..sources.pages import parse_envelope, walk_stop
from .jobs import LANDED_SCHEMA, run_updates, stream_table

HEADERS = "numbers array<bigint>, landed array<bigint>, bodies array<bigint>, stops array<string>"
RESULT = "pull_id string, state string, stop_reason string, pages_kept bigint, completed_at timestamp"


def streamed_headers(landed: DataFrame) -> DataFrame:
    """What the walk needs of each landed page: number, time, a hash of its body, and why the walk ends there."""
    hashed = landed.select("pull_id", "page_number", "landed_at", "body", F.xxhash64("body").alias("body_hash"))
    pages = parse_envelope(hashed).withColumn("n_items", F.coalesce(F.size("items"), F.lit(0)))
    return pages.select("pull_id", "page_number", F.unix_micros("landed_at").alias("landed"), "body_hash", walk_stop(F.col("reason").isNotNull()).alias("stop"))


def walked(pages: dict[int, tuple[int, int, str | None]]) -> tuple[str, str | None, int | None, int | None]:
    """State, stop reason, pages kept and completion time of a pull, from ``number: (landed, body, stop)``."""
    number, latest = 1, None
    while number in pages:
        landed, _, stop = pages[number]
        latest = landed if latest is None else max(latest, landed)
        if stop == "malformed":
            return "malformed", None, None, None
        if stop:
            return "finished", stop, number - (stop == "empty_page"), latest
        number += 1
    return "hole", None, None, None


def advance(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds landed pages to what is known of a pull, and tells its state if that is new."""
    pages = {n: (at, body, stop) for n, at, body, stop in zip(*state.get)} if state.exists else {}
    before = walked(pages) if state.exists else None
    for frame in frames:
        for number, at, body, stop in zip(*(frame[c].tolist() for c in ("page_number", "landed", "body_hash", "stop"))):
            if number in pages:
                # Landings that differ make the page malformed, whichever came first.
                first, own, known = pages[number]
                at, stop = min(at, first), known if own == body else "malformed"
                body = own
            pages[number] = at, body, stop
    state.update(tuple(map(list, zip(*[(n, *page) for n, page in pages.items()]))))
    if (now := walked(pages)) != before:
        name, reason, kept, at = now
        yield pd.DataFrame({"pull_id": [key[0]], "state": [name], "stop_reason": [reason], "pages_kept": pd.array([kept], "Int64"), "completed_at": [pd.Timestamp(at, unit="us", tz="UTC") if at is not None else pd.NaT]})


def pull_completion(landed: DataFrame, work: str) -> DataFrame:
    """Follows a stream of landed pages to the end of what is there; returns the latest state of every pull.

    Each batch writes the pulls whose state changed to ``<work>/changes``, so a refresh can start with those that are finished. A call
    with the same ``work`` goes on from the pages that it has seen. Batch borders and the order of arrival don't matter.

    The headers of a pull's pages are kept for good, some 40 bytes each, since a late page may still complete it or contradict another one.
    """
    told = streamed_headers(landed).groupBy("pull_id").applyInPandasWithState(advance, RESULT, HEADERS, "update", GroupStateTimeout.NoTimeout)
    return run_updates(told, ["pull_id"], work)


def stream_pull_completion(spark: SparkSession, base: str) -> DataFrame:
    """Whether and when the pages of each pull were complete, from the landed pages read as a stream."""
    configure(spark)
    return pull_completion(stream_table(spark, f"{base}/landed_pages.parquet", LANDED_SCHEMA), work_folder(spark, "stream_pull_completion"))
