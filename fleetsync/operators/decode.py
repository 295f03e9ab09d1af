"""Typed frames from raw records, and the list of values a declared type refuses.

Input rows carry ``item``, one record as VARIANT. For each declared field the
value is taken from its wire key (or from the column name when the wire key
is absent), then stripped, coerced and blank-to-null converted in one
projection of native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.coerce import REASONS, is_absent, json_type, raw_text, refused, typed_value
from ..session import fence
from ..spec import ResourceSpec

PROVENANCE = ["pull_id", "page_number", "item_pos"]


def known_values(item: Column, keys: list[str]) -> Column:
    """The values of ``keys`` as a struct of VARIANTs named by position; null unless ``item`` is an object."""
    found = F.try_variant_get(item, "$", "struct<" + ", ".join(f"`{k}` variant" for k in keys) + ">")
    return found.cast("struct<" + ", ".join(f"k{i} variant" for i in range(len(keys))) + ">")


def decode_records(items: DataFrame, spec: ResourceSpec, keep: list[str] | None = None) -> DataFrame:
    """Typed columns of ``spec`` plus ``violations``, an array of refused values.

    ``keep`` lists input columns carried through (provenance by default). Each
    violation is ``struct(column_name, raw_value, reason)``; an item that is not
    a JSON object yields a single ``not_object`` violation.

    All keys of a record are looked up in one pass. The rest of the work is split
    into staged projections (JSON type and text,
    typed value, refusal) so each field's expression stays small and
    generated code stays within the compiler's limits even for wide resources.
    """
    keep = PROVENANCE if keep is None else keep
    fields = list(enumerate(spec.fields))
    keys = sorted(spec.known_keys())
    place = {k: f"__known.k{i}" for i, k in enumerate(keys)}
    picks = [f"coalesce({place[f.wire_key]}, {place[f.name]})" for f in spec.fields]
    found = items.select(*keep, F.col("item").alias("__item"), known_values(F.col("item"), keys).alias("__known"))
    read = found.selectExpr(
        *keep, "__item", "__known", *[f"{json_type(picks[i])} AS __t{i}" for i, _ in fields], *[f"{raw_text(picks[i])} AS __x{i}" for i, _ in fields]
    )
    typed = read.selectExpr(
        *keep,
        "__item",
        "__known",
        *[f"{typed_value(f.kind, f'__t{i}', f'__x{i}')} AS __v{i}" for i, f in fields],
        *[f"{is_absent(f.kind, f'__t{i}', f'__x{i}')} AS __x{i}" for i, f in fields],
    )
    problem = lambda name, raw, reason: f"named_struct('column_name', {name}, 'raw_value', to_json({raw}), 'reason', '{reason}')"
    problems = [f"CASE WHEN {refused(f'__x{i}', f'__v{i}')} THEN {problem(repr(f.name), picks[i], REASONS[f.kind])} END" for i, f in fields]
    not_object = problem("CAST(NULL AS string)", "__item", "not_object")
    return fence(
        typed.selectExpr(
            *keep,
            *[f"__v{i} AS `{f.name}`" for i, f in fields],
            f"CASE WHEN __known IS NULL THEN array({not_object}) ELSE array_compact(array({', '.join(problems)})) END AS violations",
        )
    )


def violations(decoded: DataFrame) -> DataFrame:
    """One row per refused value: provenance, column_name, raw_value, reason."""
    return decoded.select(*PROVENANCE, F.inline("violations"))
