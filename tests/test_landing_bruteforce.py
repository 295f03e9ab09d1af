"""Pull states, kept records and refused values checked against a plain-Python walk of the raw pages."""

import datetime as dt
import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fleetsync.plans import landing
from fleetsync.resources import RESOURCES
from fleetsync.spec import DOUBLE, FLAG, INT, QUOTED_DOUBLE, QUOTED_INT, STRING, TIMESTAMP

WS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def envelope_ok(text):
    try:
        body = json.loads(text)
    except ValueError:
        return None
    if not isinstance(body, dict):
        return None
    if not is_int(body.get("statusCode")) or not is_int(body.get("totalCount")) or body["totalCount"] < 0:
        return None
    if "pageInfo" in body:
        pi = body["pageInfo"]
        if not isinstance(pi, dict):
            return None
        for k, low in (("pageNumber", 1), ("pageSize", 1), ("totalPages", 0)):
            if not is_int(pi.get(k)) or pi[k] < low:
                return None
    if "items" in body and not isinstance(body["items"], list):
        return None
    return body


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?([Zz]|[+-]\d{2}:?\d{2})?)?$")


def refused(kind, value):
    if value is None:
        return False
    text = value.strip(WS) if isinstance(value, str) else None
    if kind == STRING:
        return text is None
    if kind in (QUOTED_INT, QUOTED_DOUBLE, FLAG) and text == "":
        return False
    if kind in (INT, QUOTED_INT):
        if isinstance(value, bool):
            return True
        if is_int(value):
            return False
        if isinstance(value, float):
            return kind == QUOTED_INT or not value.is_integer()
        return not (text is not None and re.fullmatch(r"[+-]?\d+", text))
    if kind in (DOUBLE, QUOTED_DOUBLE):
        if isinstance(value, bool):
            return True
        if isinstance(value, (int, float)):
            return False
        return not (text is not None and re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", text))
    if kind == FLAG:
        return not (isinstance(value, bool) or text in ("Y", "N"))
    if kind == TIMESTAMP:
        if text is None or not ISO.match(text):
            return True
        try:
            dt.date.fromisoformat(text[:10])
        except ValueError:
            return True
        return False
    raise AssertionError(kind)


def pick(item, f):
    if f.wire_key in item:
        return item[f.wire_key]
    return item.get(f.name)


def brute_force(base):
    pulls = pq.read_table(f"{base}/pulls.parquet").to_pylist()
    pages = {}
    for r in pq.read_table(f"{base}/landed_pages.parquet").to_pylist():
        pages.setdefault((r["pull_id"], r["page_number"]), []).append(r)
    states, items_kept, bad_values, records = {}, {}, set(), {}
    for p in pulls:
        spec = RESOURCES[p["resource"]]
        n, kept, state, reason = 1, [], None, None
        while True:
            landings = pages.get((p["pull_id"], n))
            if not landings:
                state = "hole"
                break
            bodies = {r["body"] for r in landings}
            body = envelope_ok(next(iter(bodies))) if len(bodies) == 1 else None
            if body is None:
                state = "malformed"
                break
            items = body.get("items") or []
            if not items:
                reason = "empty_page"
                break
            kept.append((n, items))
            if "pageInfo" not in body:
                reason = "no_page_info"
                break
            if n >= body["pageInfo"]["totalPages"]:
                reason = "last_page"
                break
            n += 1
        if state is None:
            bad = False
            for page_number, items in kept:
                for pos, item in enumerate(items):
                    if not isinstance(item, dict):
                        bad = True
                        bad_values.add((p["pull_id"], page_number, pos, None))
                        continue
                    for f in spec.fields:
                        if refused(f.kind, pick(item, f)):
                            bad = True
                            bad_values.add((p["pull_id"], page_number, pos, f.name))
            state = "invalid_values" if bad else "valid"
            items_kept[p["pull_id"]] = sum(len(i) for _, i in kept)
            records[p["pull_id"]] = [(n, pos, item) for n, items in kept for pos, item in enumerate(items)]
        states[p["pull_id"]] = (state, reason if state in ("valid", "invalid_values") else None)
    return states, items_kept, bad_values, records


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pull_states_match_plain_walk(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        pytest.skip(f"{base} not present")
    states, items_kept, bad_values, _ = brute_force(base)
    lp = landing.LandedPulls.load(spark, base)
    got = {r.pull_id: (r.state, r.stop_reason, r.items_kept) for r in lp.status().collect()}
    want = {k: (s, reason, items_kept.get(k)) for k, (s, reason) in states.items()}
    assert got == want
    violations = {(r.pull_id, r.page_number, r.item_pos, r.column_name) for r in landing.record_violations(spark, base).collect()}
    assert violations == bad_values


def typed(kind, value):
    """The value that a column of this kind holds for a valid JSON value."""
    if isinstance(value, str):
        value = value.strip(WS) or None
    if value is None or kind == STRING:
        return value
    if kind in (INT, QUOTED_INT):
        return int(value)
    if kind in (DOUBLE, QUOTED_DOUBLE):
        return float(value)
    if kind == FLAG:
        return value is True or value == "Y"
    time = dt.datetime.fromisoformat(value.upper())
    return (time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)).astimezone(dt.timezone.utc).replace(tzinfo=None)


def plain(row):
    return tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row)


def test_records_match_plain_python(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    states, items_kept, _, records = brute_force(base)
    pulls = {p["pull_id"]: p for p in pq.read_table(f"{base}/pulls.parquet").to_pylist()}
    latest = {}
    for p in sorted(pulls.values(), key=lambda p: (p["requested_at"], p["pull_id"])):
        if states[p["pull_id"]][0] == "valid":
            latest[p["request_id"]] = p["pull_id"]
    lp = landing.LandedPulls.load(spark, base)
    for name, spec in RESOURCES.items():
        rows = [(pull, n, pos, *[typed(f.kind, pick(item, f)) for f in spec.fields]) for pull in latest.values() if pulls[pull]["resource"] == name for n, pos, item in records[pull]]
        assert Counter(map(plain, landing.decoded_table(lp, name).collect())) == Counter(rows) and rows
        scope = {p: {c.strip(WS).upper() for c in pulls[p]["lessee_codes"]} for p in latest.values()}
        at = spec.columns.index("lessee_code") + 3 if spec.has_lessee else None
        full = {r[3:] for r in rows if pulls[r[0]]["changed_since"] is None and (at is None or r[at] in scope[r[0]])}
        assert Counter(map(plain, landing.fetch_frame(lp, name).collect())) == Counter(full)
    items = {(r.pull_id, r.resource, r.page_number, r.item_pos): json.loads(r.item) for r in landing.landed_items(spark, base).collect()}
    assert items == {(pull, pulls[pull]["resource"], n, pos): item for pull, kept in records.items() for n, pos, item in kept}
    unknown = {}
    for (pull, resource, _, _), item in items.items():
        for key in set(item) - RESOURCES[resource].known_keys():
            unknown.setdefault((resource, key), []).append(pull)
    assert {(r.resource, r.wire_key): (r["items"], r.pulls) for r in landing.unknown_wire_keys(spark, base).collect()} == {k: (len(v), len(set(v))) for k, v in unknown.items()}
    for r in landing.pull_count_reconciliation(spark, base).collect():
        assert (r.items_kept, r.missing, r.stop_reason) == (items_kept[r.pull_id], r.total_count - items_kept[r.pull_id], states[r.pull_id][1])
