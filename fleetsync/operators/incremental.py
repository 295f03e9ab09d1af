"""Watermarks, the refresh window and the window-replacing merge.

The merge is keyless on purpose: stored rows whose watermark is null or before
the window start are kept untouched, everything inside the window is replaced
by the newly pulled rows. Rows deleted upstream inside the window disappear;
an older version of a record changed before the window stays next to its new
version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .filters import require_utc, truncate_millis


class MergeError(ValueError):
    """The stored and new frames cannot be merged."""


def window_start_column(
    prior: Column, lookback_days: int, floor_start: Column, cursor: Column
) -> dict[str, Column]:
    """The refresh window, as columns.

    ``window_start`` is the latest non-null of ``prior - lookback_days``,
    ``floor_start`` and ``cursor``, truncated to milliseconds; null when all are
    null. ``floor_warning`` is true when the floor is after the lookback anchor;
    ``has_gap`` is true when the window starts after the prior watermark.
    """
    if int(lookback_days) < 1:
        raise ValueError("lookback_days must be at least 1")
    anchor = prior - F.make_dt_interval(F.lit(int(lookback_days)))
    start = F.date_trunc("millisecond", F.greatest(anchor, floor_start, cursor))
    return {
        "prior_watermark": prior,
        "lookback_anchor": anchor,
        "floor_start": floor_start,
        "window_start": start,
        "floor_warning": F.coalesce(floor_start > anchor, F.lit(False)),
        "has_gap": F.coalesce(start > prior, F.lit(False)),
    }


def resolve_window(
    prior: dt.datetime | None,
    lookback_days: int = 7,
    earliest_date: dt.date | None = None,
    cursor: dt.datetime | None = None,
) -> dict:
    """Driver-side form of :func:`window_start_column` for one table."""
    if int(lookback_days) < 1:
        raise ValueError("lookback_days must be at least 1")
    anchor = prior - dt.timedelta(days=int(lookback_days)) if prior is not None else None
    floor = (
        dt.datetime(earliest_date.year, earliest_date.month, earliest_date.day, tzinfo=dt.timezone.utc)
        if earliest_date is not None
        else None
    )
    if cursor is not None:
        cursor = require_utc(cursor, "cursor")
    candidates = [c for c in (anchor, floor, cursor) if c is not None]
    start = truncate_millis(max(candidates)) if candidates else None
    return {
        "prior_watermark": prior,
        "lookback_anchor": anchor,
        "floor_start": floor,
        "window_start": start,
        "floor_warning": bool(prior is not None and floor is not None and floor > anchor),
        "has_gap": bool(start is not None and prior is not None and start > prior),
    }


def replace_window(
    existing: DataFrame,
    new: DataFrame,
    watermark: str,
    window_start: dt.datetime,
    place: str | None = None,
) -> DataFrame:
    """Stored rows before the window (or without a watermark) plus all of ``new``.

    The stored side is a narrow scan and filter (``wm IS NULL OR wm < ws``
    reaches the Parquet reader as a pushed filter); kept values are cast to
    ``new``'s types with ANSI casts, so an uncastable value fails the job.
    ``place`` names a column that ``new`` alone has, saying where its rows stand among equal watermarks; it
    is null for stored rows, so that these come first where the result is sorted by it.
    """
    ws = require_utc(window_start, "window_start")
    for name, frame in (("existing", existing), ("new", new)):
        if watermark not in frame.columns:
            raise MergeError(f"{name} frame lacks the watermark column {watermark!r}")
    old_cols, new_cols = set(existing.columns), set(new.columns) - {place}
    if old_cols != new_cols:
        raise MergeError(
            "column sets differ: only stored "
            f"{sorted(old_cols - new_cols)}, only new {sorted(new_cols - old_cols)}"
        )
    types = dict(new.dtypes)
    value = lambda c: F.lit(None) if c == place else F.col(c)
    kept = existing.where(F.col(watermark).isNull() | (F.col(watermark) < F.lit(ws))).select(
        *[value(c).cast(types[c]).alias(c) for c in new.columns]
    )
    return kept.unionByName(new)
