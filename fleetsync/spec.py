"""Declared record schemas.

A ``ResourceSpec`` ties a resource name to its ordered fields, the wire key
each field is read from, the scalar kind that decides how a raw JSON value is
coerced, and the watermark column used by incremental refreshes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Coercion kinds. ``quoted_int`` and ``quoted_double`` also accept '' as null
# and refuse booleans and (for quoted_int) JSON floats; ``flag`` reads Y/N.
STRING = "string"
INT = "int"
QUOTED_INT = "quoted_int"
DOUBLE = "double"
QUOTED_DOUBLE = "quoted_double"
FLAG = "flag"
TIMESTAMP = "timestamp"

_SPARK_TYPES: dict[str, DataType] = {
    STRING: StringType(),
    INT: LongType(),
    QUOTED_INT: LongType(),
    DOUBLE: DoubleType(),
    QUOTED_DOUBLE: DoubleType(),
    FLAG: BooleanType(),
    TIMESTAMP: TimestampType(),
}

_SHORT_KINDS = {
    "string": STRING,
    "bigint": INT,
    "double": DOUBLE,
    "boolean": FLAG,
    "timestamp": TIMESTAMP,
}


def camel_case(name: str) -> str:
    """``aux_data_1`` -> ``auxData1``; a trailing underscore is dropped."""
    parts = name.rstrip("_").split("_")
    return parts[0] + "".join(p[:1].upper() + p[1:] for p in parts[1:])


@dataclass(frozen=True)
class FieldSpec:
    name: str
    kind: str
    wire_key: str

    @property
    def data_type(self) -> DataType:
        return _SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class ResourceSpec:
    """One dataset: ordered fields plus its refresh capabilities."""

    name: str
    fields: tuple[FieldSpec, ...]
    watermark: str | None = None
    has_lessee: bool = True
    status_filter: bool = False
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self):
        names = [f.name for f in self.fields]
        if len(set(names)) != len(names):
            raise ValueError(f"{self.name}: duplicate field names")
        if self.watermark is not None and self.watermark not in names:
            raise ValueError(f"{self.name}: watermark {self.watermark} is not a field")

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(f.name, f.data_type, True) for f in self.fields])

    @property
    def incremental(self) -> bool:
        return self.watermark is not None

    def field(self, name: str) -> FieldSpec:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def known_keys(self) -> set[str]:
        """Keys a record may carry: every wire key and every column name."""
        return {f.wire_key for f in self.fields} | {f.name for f in self.fields}


def build_spec(
    name: str,
    columns: str,
    *,
    kinds: dict[str, str] | None = None,
    keys: dict[str, str] | None = None,
    key_rule=camel_case,
    watermark: str | None = None,
    has_lessee: bool = True,
    status_filter: bool = False,
) -> ResourceSpec:
    """Build a spec from ``"name type, name type, ..."`` in declared order.

    ``kinds`` overrides the coercion kind of single columns, ``keys`` their wire
    key; other wire keys follow ``key_rule``.
    """
    kinds = kinds or {}
    keys = keys or {}
    fields = []
    for item in columns.split(","):
        col, typ = item.split()
        kind = kinds.get(col, _SHORT_KINDS[typ])
        fields.append(FieldSpec(col, kind, keys.get(col, key_rule(col))))
    return ResourceSpec(
        name,
        tuple(fields),
        watermark=watermark,
        has_lessee=has_lessee,
        status_filter=status_filter,
    )
