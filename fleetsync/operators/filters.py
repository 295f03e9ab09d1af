"""Scope, status and change filters, each a predicate combined with AND.

These are the filters an API request carries as parameters; here they are
evaluated by Spark, so they reach the Parquet scan as pushed filters when the
input is a stored table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE, strip_string

# Vehicle status codes a status filter may ask for: ordered, active,
# out of service, sold.
STATUS_CODES = {0: "ordered", 1: "active", 2: "out_of_service", 3: "sold"}
SOLD = 3
# Code 4 ("sold prior year") is also a sold asset; asking for sold matches it.
SOLD_ALIASES = (3, 4)
# Sale-date code sent with the sold status: any sale date.
SOLD_DATE_ANY = 5


class ScopeError(ValueError):
    """An empty or malformed lessee scope."""


def normalize_lessee_codes(codes: Iterable[str] | None, organization_id=None) -> list[str]:
    """Strip, upper-case, de-duplicate and sort lessee codes; each must have 4 characters.

    ``organization_id`` (string or integer; blank ignored) joins the list.
    """
    raw = list(codes or [])
    if organization_id is not None and str(organization_id).strip(WHITESPACE):
        raw.append(str(organization_id))
    cleaned = sorted({str(c).strip(WHITESPACE).upper() for c in raw})
    if not cleaned:
        raise ScopeError("the lessee scope is empty")
    bad = [c for c in cleaned if len(c) != 4]
    if bad:
        raise ScopeError(f"lessee codes must have 4 characters: {bad}")
    return cleaned


def normalized_scope(codes: Column) -> tuple[Column, Column]:
    """Column form of :func:`normalize_lessee_codes`: ``(codes, valid)``.

    Invalid scopes (null, empty, or a cleaned code not 4 characters long) give
    null codes and ``valid`` false.
    """
    cleaned = F.array_sort(F.array_distinct(F.transform(codes, lambda c: F.upper(strip_string(c)))))
    valid = (
        codes.isNotNull()
        & (F.size(cleaned) > 0)
        & F.forall(cleaned, lambda c: F.coalesce(F.length(c) == 4, F.lit(False)))
    )
    return F.when(valid, cleaned), F.coalesce(valid, F.lit(False))


def scope_filter(df: DataFrame, lessee_codes: Iterable[str], organization_id=None) -> DataFrame:
    """Keep rows whose ``lessee_code`` is in the normalized scope."""
    codes = normalize_lessee_codes(lessee_codes, organization_id)
    return df.where(F.col("lessee_code").isin(codes))


def validate_status_codes(status_codes: Iterable[int]) -> list[int]:
    codes = list(status_codes)
    if not codes:
        raise ValueError("status_codes may not be empty")
    bad = [c for c in codes if c not in STATUS_CODES]
    if bad:
        raise ValueError(f"unknown vehicle status codes {bad}; expected {sorted(STATUS_CODES)}")
    return codes


def status_filter(df: DataFrame, status_codes: Iterable[int]) -> DataFrame:
    """Keep vehicles in the given status codes; asking for sold also matches code 4."""
    codes = set(validate_status_codes(status_codes))
    if SOLD in codes:
        codes.update(SOLD_ALIASES)
    return df.where(F.col("status_code").isin(sorted(codes)))


def truncate_millis(ts: dt.datetime) -> dt.datetime:
    return ts.replace(microsecond=ts.microsecond // 1000 * 1000)


def require_utc(ts: dt.datetime, what: str) -> dt.datetime:
    if ts.tzinfo is None or ts.utcoffset() is None:
        raise ValueError(f"{what} must be timezone-aware")
    return ts.astimezone(dt.timezone.utc)


def changed_since(df: DataFrame, watermark: str, since: dt.datetime | Column) -> DataFrame:
    """Rows changed at or after ``since``, cut to milliseconds: a time with a zone, or a column.

    Null watermarks never match.
    """
    if isinstance(since, dt.datetime):
        since = F.lit(require_utc(since, "since"))
    return df.where(F.col(watermark) >= F.date_trunc("millisecond", since))
