"""Fingerprints of configured filter sets.

The fingerprint is the lowercase hex SHA-256 of the filter set as compact JSON
with sorted keys. An incremental merge is refused when it differs from the one
recorded by the previous run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# SHA-256 of '{}', the fingerprint of an empty filter set.
EMPTY_FILTERS_HASH = "44136fa355b3678a1146ad16f7e8649e94fb4fc21fe77e8310c060f61caaff8a"

_SOLD = 3
_SOLD_DATE_ANY = 5


def format_cursor(ts: dt.datetime | None) -> str | None:
    """``YYYY-MM-DDTHH:MM:SSZ``, with ``.ffffff`` when microseconds are non-zero."""
    if ts is None:
        return None
    ts = ts.astimezone(dt.timezone.utc)
    text = ts.strftime("%Y-%m-%dT%H:%M:%S")
    if ts.microsecond:
        text += f".{ts.microsecond:06d}"
    return text + "Z"


def filter_set(resource: str, changed_since: dt.datetime | None = None, status_codes=None) -> dict:
    """The configured filter set of one resource, as hashed."""
    if resource == "vehicles":
        codes = list(status_codes) if status_codes is not None else None
        return {
            "last_change_date": format_cursor(changed_since),
            "sold_date_code": _SOLD_DATE_ANY if codes is not None and _SOLD in codes else None,
            "status_codes": codes,
        }
    if resource in ("maintenance_purchase_orders", "contacts"):
        return {"last_change_date": format_cursor(changed_since)}
    return {}


def filters_hash(filters: dict) -> str:
    text = json.dumps(filters, sort_keys=True, separators=(",", ":"))
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def _json_cursor(ts: Column) -> Column:
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    text = F.concat(base, F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit("")), F.lit("Z"))
    return F.when(ts.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), text, F.lit('"')))


def filters_hash_column(
    resource: Column | None = None, changed_since: Column | None = None, status_codes: Column | None = None
) -> Column:
    """Per-row fingerprint of a pull's filter set (same rules as :func:`filter_set`).

    Needs a UTC session time zone for the cursor text.
    """
    resource = F.col("resource") if resource is None else resource
    changed_since = F.col("changed_since") if changed_since is None else changed_since
    status_codes = F.col("status_codes") if status_codes is None else status_codes
    cursor = _json_cursor(changed_since)
    codes = F.when(status_codes.isNull(), F.lit("null")).otherwise(F.to_json(status_codes))
    sold = F.when(F.coalesce(F.array_contains(status_codes, F.lit(_SOLD)), F.lit(False)), F.lit(str(_SOLD_DATE_ANY))).otherwise(
        F.lit("null")
    )
    text = (
        F.when(
            resource == "vehicles",
            F.concat(
                F.lit('{"last_change_date":'), cursor, F.lit(',"sold_date_code":'), sold, F.lit(',"status_codes":'), codes, F.lit("}")
            ),
        )
        .when(resource.isin("maintenance_purchase_orders", "contacts"), F.concat(F.lit('{"last_change_date":'), cursor, F.lit("}")))
        .otherwise(F.lit("{}"))
    )
    return F.sha2(text, 256)
