"""Typed reading of raw JSON values held as VARIANT.

:func:`typed_value` gives the typed result (null when the input is absent, JSON
null or refused) and :func:`refusal` the code that record validation reports for
a refused input. All rules are native Spark expressions, written as SQL text: a wide
record has hundreds of them, which Spark parses far faster than Python builds columns.
"""

from __future__ import annotations

from .. import spec as S
from .text import WHITESPACE

INTEGER_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# ISO 8601 date, or date and time with optional fraction and zone.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?([Zz]|[+-][0-9]{2}:?[0-9]{2})?$"
HAS_ZONE = r"([Zz]|[+-][0-9]{2}:?[0-9]{2})$"

REASONS = {
    S.STRING: "not_string",
    S.INT: "not_integer",
    S.QUOTED_INT: "not_integer",
    S.DOUBLE: "not_number",
    S.QUOTED_DOUBLE: "not_number",
    S.FLAG: "not_flag",
    S.TIMESTAMP: "not_timestamp",
}


def json_type(raw: str) -> str:
    """Type name of a scalar VARIANT: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID."""
    return f"schema_of_variant({raw})"


def raw_text(raw: str) -> str:
    """The value as text, stripped of surrounding white space."""
    return f"btrim(variant_get({raw}, '$', 'string'), '{WHITESPACE}')"


def utc_timestamp(text: str) -> str:
    """ISO 8601 text to a UTC instant; values without a zone are taken as UTC.

    The zone is made explicit before the cast so the result does not depend on
    the session time zone. A time without seconds is at the full minute, and a fraction is cut
    to microseconds. Anything not ISO shaped, or an impossible date, is null.
    """
    minute = f"regexp_replace(upper({text}), r'^(.{{10}}[T ][0-9]{{2}}:[0-9]{{2}})(?!:)', '$1:00')"
    full = f"regexp_replace({minute}, r'(\\.[0-9]{{6}})[0-9]+', '$1')"
    return (
        f"try_cast(CASE WHEN {text} RLIKE r'{ISO_DATE}' THEN concat({text}, 'T00:00:00Z')"
        f" WHEN NOT {text} RLIKE r'{ISO_DATETIME}' THEN NULL"
        f" WHEN {text} RLIKE r'{HAS_ZONE}' THEN {full} ELSE concat({full}, 'Z') END AS timestamp)"
    )


def typed_value(kind: str, t: str, txt: str) -> str:
    """The typed value of one field, null when absent or refused.

    ``t`` is :func:`json_type` of the raw value and ``txt`` its
    :func:`raw_text` (for numbers and booleans, their JSON text). Callers
    compute both once in an earlier projection, so raw VARIANT values are
    never carried between stages.
    """
    is_str = f"{t} = 'STRING'"
    if kind == S.STRING:
        return f"CASE WHEN {is_str} THEN nullif({txt}, '') END"
    if kind in (S.INT, S.QUOTED_INT):
        # A whole JSON number written with a fraction (1.0) is still an integer.
        whole = f" OR {t} RLIKE r'^DECIMAL\\([0-9]+,0\\)$'" if kind == S.INT else ""
        return f"CASE WHEN {t} = 'BIGINT' OR {is_str} AND {txt} RLIKE r'{INTEGER_TEXT}'{whole} THEN try_cast({txt} AS bigint) END"
    if kind in (S.DOUBLE, S.QUOTED_DOUBLE):
        numeric = f"{t} IN ('BIGINT', 'DOUBLE') OR startswith({t}, 'DECIMAL')"
        return f"CASE WHEN {numeric} OR {is_str} AND {txt} RLIKE r'{NUMBER_TEXT}' THEN try_cast({txt} AS double) END"
    if kind == S.FLAG:
        return f"CASE WHEN {t} = 'BOOLEAN' THEN {txt} = 'true' WHEN {is_str} AND {txt} IN ('Y', 'N') THEN {txt} = 'Y' END"
    if kind == S.TIMESTAMP:
        return f"CASE WHEN {is_str} THEN {utc_timestamp(txt)} END"
    raise ValueError(f"unknown kind {kind!r}")


def is_absent(kind: str, t: str, txt: str) -> str:
    """True when the field counts as missing: no key, JSON null, or '' where '' means null."""
    absent = f"{t} IS NULL OR {t} = 'VOID'"
    if kind in (S.STRING, S.QUOTED_INT, S.QUOTED_DOUBLE, S.FLAG):
        absent += f" OR {t} = 'STRING' AND {txt} = ''"
    return f"({absent})"


def refused(absent: str, value: str) -> str:
    """True when a present value could not be read; ``REASONS`` has the code for its kind."""
    return f"NOT {absent} AND {value} IS NULL"
