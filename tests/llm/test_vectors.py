"""Vector codes, clusters and formatted conversations against plain Python. All rows are made up for the tests."""

import hashlib
import random
from itertools import product
from math import floor

import numpy as np
import pytest

from fleetsync.llm import centroids, chat, vector_codes

ODD = [(-1, None, 1), (-2, [], 1), (-3, [1.0] * 5, 1), (-4, [None] + [0.5] * 7, 1), (-5, [float("nan")] + [0.5] * 7, 1), (-6, [float("inf")] + [0.5] * 7, None)]


def vector_rows(seed, n, near=0.05):
    rng = random.Random(seed)
    middles = [[rng.uniform(-2, 2) for _ in range(8)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, near) for x in rng.choice(middles)], rng.choice([1, 2, None])) for i in range(n)]
    return rows + [(n + i, rows[0][1], 2) for i in range(n // 3)]  # one very common vector


def on_grid(v):
    return [floor(1024 * x) for x in v]


def nearest(point, entries):
    return min((sum((a - b) ** 2 for a, b in zip(point, c)), i) for i, c in enumerate(entries))


def means(points, entries):
    of = {}
    for p in points:
        of.setdefault(nearest(p, entries)[1], []).append(p)
    return [[sum(x) // len(of[i]) for x in zip(*of[i])] if i in of else c for i, c in enumerate(entries)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 0) for r in rows], "vec_id long, embedding array<double>, label int, point string, position int")


def test_clusters(spark):
    rows = vector_rows(1, 90)
    points = {i: on_grid(v) for i, v, _ in rows}
    first = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:5]
    expected = [points[i] for i in first]
    for _ in range(4):
        expected = means(points.values(), expected)
    want = {i: nearest(p, expected) for i, p in points.items()}
    found = centroids.cluster(frame(spark, rows + ODD), 5, 4, width=8).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == want and len(found) == len(want)
    for r in found:
        assert r.cluster_inertia == sum(d for d, c in want.values() if c == r.cluster) and r.inertia == sum(d for d, _ in want.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, expected[r.cluster])).encode()).hexdigest()


def test_clusters_of_few_or_no_vectors(spark):
    assert centroids.cluster(frame(spark, ODD), width=8).collect() == []
    equal = [(7, [0.5] * 8, 1)] * 3 + [(None, [0.5] * 8, 1)]
    assert {(r.cluster, r.distance, r.inertia) for r in centroids.cluster(frame(spark, equal), width=8).collect()} == {(0, 0, 0)}


@pytest.mark.parametrize("near", [0.001, 0.8])
def test_codes(spark, near, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 16)
    rows = vector_rows(2, 90, near)
    points = {i: on_grid(v) for i, v, _ in rows}
    code, error, books = {i: "" for i in points}, dict.fromkeys(points, 0), []
    for at in (0, 4):
        parts = {i: p[at : at + 4] for i, p in points.items()}
        entries = [parts[i] for i in sorted(parts)[:20]]
        for _ in range(3):
            entries = means(parts.values(), entries)
        books.append(entries)
        for i, p in parts.items():
            distance, entry = nearest(p, entries)
            code[i] += f"{entry:02x}"
            error[i] += distance
    coded, codebooks = vector_codes.compress(frame(spark, rows + ODD), parts=2, entries=20, rounds=3, width=8)
    assert [c.tolist() for c in codebooks] == books
    assert vector_codes.codebooks_digest(codebooks) == hashlib.sha256(",".join(str(x) for e in books for c in e for x in c).encode()).hexdigest()
    found = vector_codes.with_label_errors(coded).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == {i: (code[i], error[i]) for i in points} and len(found) == len(points)
    labels = {i: label for i, _, label in rows}
    for r in found:
        assert r.label_error == sum(e for i, e in error.items() if labels[i] == labels[r.vec_id])


def test_codes_of_odd_rows(spark):
    coded, codebooks = vector_codes.compress(frame(spark, ODD), width=8)
    assert coded.count() == 0 and codebooks == []
    repeated, _ = vector_codes.compress(frame(spark, [(7, [0.5] * 8, 1)] * 3 + [(None, [-0.5] * 8, None)]), width=8)
    assert sorted((r.vec_id or 0, r.error) for r in repeated.collect()) == [(0, 0), (7, 0), (7, 0), (7, 0)]
    with pytest.raises(OverflowError):
        vector_codes.compress(frame(spark, [(1, [1e9] * 8, 1)]), width=8)


def test_places_are_one_continuous_curve():
    for n, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(product(range(1 << bits), repeat=n)))
        place = vector_codes.curve_place(cells, bits)
        assert sorted(place.tolist()) == list(range(1 << bits * n))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_shortlists_keep_every_nearest_entry():
    rng = np.random.default_rng(5)
    for _ in range(50):
        parts, entries = rng.integers(-50, 50, (10, 3)), rng.integers(-50, 50, (30, 3))
        listed = vector_codes.shortlists(parts.min(0)[None], parts.max(0)[None], entries)[0]
        assert listed[vector_codes.nearest_entries(parts, entries)[0]].all()
    far = np.array([[2**27, -(2**27)]])
    assert vector_codes.nearest_entries(far, np.array([[2**27 - 1, -(2**27)], [-(2**27), 2**27]]))[1].tolist() == [1]


# Made-up log events: conversation, sequence, kind, message, role, text.
LOG = [
    (1, 1, "message", 10, "user", "Hello<turn>"), (1, 2, "message", 11, "assistant", "wro"), (1, 3, "delta", 11, None, "ng"),
    (1, 4, "message", 12, "user", "no!"), (1, 5, "regenerate", 11, None, None), (1, 6, "delta", 11, None, "ri"), (1, 7, "delta", 11, None, "ght\\"),
    (1, 8, "edit", 10, None, "Good </turn>\n day"), (1, 9, "message", 13, "as\nsist<turn>", "\\<turn>"),
    (2, 1, "delta", 1, "assistant", None), (None, 1, "message", 1, None, "alone"),
]


def test_log_is_folded_and_read_back(spark):
    rows = LOG[:]
    random.Random(6).shuffle(rows)
    log = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, sequence int, kind string, message long, role string, text string, formatted string")
    found = {r.conv_id: r for r in chat.format_conversations(log).collect()}
    turns = {i: chat.read_back(r.formatted) for i, r in found.items()}
    assert turns == {1: [("user", "Good </turn>\n day"), ("assistant", "right\\"), ("as\nsist<turn>", "\\<turn>")], 2: [("assistant", "")], None: [("", "alone")]}
    learnt = {i: [chat.unescaped(r.formatted[s.start : s.end]) for s in r.learnt] for i, r in found.items()}
    assert learnt == {1: ["right\\"], 2: [""], None: []}
    assert chat.format_conversations(log.limit(0)).count() == 0
    said = next(r for r in chat.conversation_digests(log).collect() if r.conv_id == 1)
    whole = "".join(f"{role}\n{text}\n" for role, text in turns[1])
    assert (said.n_turns, said.turns_sha256, said.loss_chars) == (3, hashlib.sha256(whole.encode()).hexdigest(), 6)


def test_any_text_survives_the_template():
    rng = random.Random(7)
    marks = ["\\", "<turn>", "</turn>", "\n", "<", "turn>", "/", "a", "\u2028", "é", "\r"]
    for _ in range(2000):
        c, want = chat.Conversation(), []
        for i in range(rng.randrange(4)):
            role, text = ("".join(rng.choices(marks, k=rng.randrange(7))) for _ in "ab")
            c.fold("message", i, role, text)
            want.append((role, text))
        assert chat.read_back(c.written(())[0]) == want


def test_long_texts_are_read_back():
    c = chat.Conversation()
    c.fold("message", 0, "assistant", "<turn>\\ " * 500_000)
    assert chat.read_back(c.written(("assistant",))[0]) == [("assistant", "<turn>\\ " * 500_000)]
