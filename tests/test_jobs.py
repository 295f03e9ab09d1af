"""Jobs without reference SQL, checked against brute-force or batch equivalents."""

import os

import pyarrow.parquet as pq
import pytest

from fleetsync.plans import fleet, readings
from fleetsync.streaming import jobs as streaming


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_stream_latest_odometer_equals_batch(spark, base):
    batch = readings.latest_odometer(spark, base)
    streamed = streaming.stream_latest_odometer(spark, base)
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0
    assert batch.count() == streamed.count()


def _union_find(base):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for table in ("vehicles", "maintenance_purchase_orders", "odometer", "engine_hours"):
        cols = [c for c in ("lessor_vehicle_number", "vin", "vehicle_id") if c in pq.read_schema(f"{base}/{table}.parquet").names]
        for row in pq.read_table(f"{base}/{table}.parquet", columns=cols).to_pylist():
            nodes = [(k, str(row[k])) for k in cols if row[k] is not None]
            for n in nodes:
                find(n)
            for n in nodes[1:]:
                a, b = find(nodes[0]), find(n)
                if a != b:
                    parent[a] = b
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        lvns = sorted(i for k, i in members if k == "lessor_vehicle_number")
        name = lvns[0] if lvns else min(i for _, i in members)
        for k, i in members:
            out[(k, i)] = (name, len(members))
    return out


def test_identity_components_match_union_find(spark, base):
    got = {(r.kind, r.identifier): (r.component, r.component_size) for r in fleet.vehicle_identity_components(spark, base).collect()}
    assert got == _union_find(base)
