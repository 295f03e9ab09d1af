"""Types proposed for records without a schema."""

import os

from pyspark.sql import functions as F

from fleetsync.operators.decode import decode_records
from fleetsync.plans.landing import LandedPulls
from fleetsync.plans.schemas import proposed_spec, proposed_types
from fleetsync.resources import get_spec


def test_types_hold_every_value(spark):
    # Made-up values of one key each.
    values = {
        "flags": ["true", "false", "null", '" "'], "whole": ["1", "-9223372036854775808"], "large": ["9223372036854775808", "1"], "number": ["1.0", "2", "1e3"],
        "times": ['"2026-02-28"', '"\\t2026-02-28T10:00:00Z"', '"2026-02-28T10:00"'], "noday": ['"2026-02-30"'], "space": ['"2026-02-28 10:00"'],
        "code": ['"05"', '"7"'], "mixed": ["1", '"1"'], "part": ["{}", "1"], "list": ["[]"], "none": ["null", '""'], "Flags": ["0"],
    }
    texts = [f'{{"{key}": {value}}}' for key, items in values.items() for value in items] + ["[1]", "3"]
    items = spark.createDataFrame([(t,) for t in texts], "j string").select(F.lit("r").alias("resource"), F.parse_json("j").alias("item"))
    types = proposed_types(items)
    assert {r.wire_key: (r.records, r.proposed_type) for r in types.collect()} == {
        "flags": (2, "boolean"), "whole": (2, "bigint"), "large": (2, "double"), "number": (3, "double"), "times": (3, "timestamp"), "noday": (1, "string"),
        "space": (1, "string"), "code": (2, "string"), "mixed": (2, "string"), "part": (2, "nested"), "list": (1, "nested"), "none": (0, None), "Flags": (1, "bigint"),
    }


def test_declared_types_are_recovered(spark, data_dir):
    for name in ("odometer", "engine_hours"):
        lp = LandedPulls.load(spark, os.path.join(data_dir, "sf0.01"), [name])
        items = lp.items.join(lp.counted_pulls().select("pull_id"), "pull_id", "left_semi")
        declared = get_spec(name)
        found = proposed_spec(proposed_types(items), name, {f.wire_key: f.name for f in declared.fields})
        types = dict(items.sparkSession.createDataFrame([], found.schema).dtypes)
        assert {f.name: types[f.name] for f in declared.fields} == {f.name: f.data_type.simpleString() for f in declared.fields}
        columns = declared.columns
        ours, theirs = decode_records(items, found).select(*columns), decode_records(items, declared).select(*columns)
        assert ours.exceptAll(theirs).count() == 0 and ours.count() == theirs.count() > 0
