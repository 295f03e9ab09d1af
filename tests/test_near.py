"""VINs one character apart, against brute force. All values are made up for the tests."""

import random

from fleetsync.plans.fleet import unmatched_vins_frame


def apart(a, b):
    """Whether one character was replaced, removed or inserted."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def test_unmatched_vins(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("ABé") for _ in range(rng.randrange(6)))
    known = [word() for _ in range(40)] + [None, "abb"]
    carried = [word() for _ in range(150)] + ["AAABBB"] * 300 + [None] * 5 + ["aaabbb"]
    frame = lambda values: spark.createDataFrame([(v, 1) for v in values], "vin string, value int")
    found = unmatched_vins_frame([frame(carried[:100]), frame(carried[100:])], frame(known)).collect()
    known = {v.upper() for v in known if v is not None}
    upper = [v.upper() for v in carried if v is not None]
    want = {v: (upper.count(v), sorted(k for k in known if apart(v, k))) for v in upper if v not in known}
    assert {r.vin: (r.records, r.suggestions) for r in found} == want and len(found) == len(want)
    assert want["AAABBB"][0] == 301 and sum(len(s) for _, s in want.values()) > 20
