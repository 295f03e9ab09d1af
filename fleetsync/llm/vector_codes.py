"""Compression of vectors to one byte for each part, by codebooks fitted in exact integer arithmetic."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsync.session import materialize

from .centroids import finite, on_grid

PARTS = 4
ENTRIES = 256
ROUNDS = 4
WIDTH = 64
BLOCK = 64  # parts of vectors in one block
BITS = 4  # of each component that the order along the curve looks at
EXACT = 2**52  # integers up to here are exact in double precision

BLOCKS = "position int, count int, rows array<long>, parts array<long>, low array<long>, high array<long>, sums array<long>"


def curve_place(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Where cells of a grid with ``2**bits`` steps a side lie along its Hilbert curve, as 64-bit numbers.

    Takes one cell a row. From the highest bit down, the steps taken so far tell how the curve is turned
    within the present half of each side; undoing these turns leaves the bits of the place, as a Gray code.
    """
    x = cells.astype(np.uint64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        step = np.uint64(1 << bit)
        below = step - np.uint64(1)
        for i in range(n):
            upper = (x[i] & step) != 0
            swapped = np.where(upper, np.uint64(0), (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swapped)
            x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] & np.uint64(1 << bit)) != 0, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turn
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            place = (place << np.uint64(1)) | ((x[i] >> np.uint64(bit)) & np.uint64(1))
    return place


def along_curve(part: Column | str, low: int, high: int) -> Column:
    """The place of a part along the curve; ``low`` and ``high`` bound the components that the grid tells apart."""

    @F.arrow_udf("long")
    def place(parts: pa.Array) -> pa.Array:
        if not len(parts):
            return pa.array([], pa.int64())
        values = parts.flatten().to_numpy().reshape(len(parts), -1)[:, : 64 // BITS]
        steps = (values - low).astype(float) * ((1 << BITS) / max(high - low, 1))
        at = curve_place(np.clip(steps, 0, (1 << BITS) - 1).astype(np.int64))
        return pa.array((at ^ np.uint64(1 << 63)).view(np.int64))

    return place(part)


def flat_blocks(parts: DataFrame, width: int) -> DataFrame:
    """``BLOCKS`` of neighbours along the curve, for rows ``position, row, part``.

    Rows are dealt out by ranges of position, place and row, so equal parts may lie in several tasks however many there are.
    """
    low, high = parts.agg(F.min(F.array_min("part")), F.max(F.array_max("part"))).first()
    if 4 * width * max(abs(low), abs(high)) ** 2 >= 2**63:
        raise OverflowError(f"components from {low} to {high} have squared distances beyond 64 bits")
    ordered = ("position", "place", "row")
    placed = parts.withColumn("place", along_curve("part", low, high))
    placed = placed.repartitionByRange(*ordered).sortWithinPartitions(*ordered).select("position", "row", "part")

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, row = batch["position"].to_numpy(), batch["row"].to_numpy()
            part = batch["part"].flatten().to_numpy().reshape(len(row), width)
            ends = [0, *(np.flatnonzero(np.diff(position)) + 1), len(row)]
            starts = [i for a, b in zip(ends, ends[1:]) for i in range(a, b, BLOCK)]
            blocks = [(position[a], row[a:b], part[a:b]) for a, b in zip(starts, [*starts[1:], len(row)]) if b > a]
            columns = zip(*[(p, len(r), r, x.ravel(), x.min(0), x.max(0), x.sum(0)) for p, r, x in blocks])
            types = [pa.int32(), pa.int32(), *[pa.list_(pa.int64())] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)] or [pa.array([], t) for t in types], names=["position", "count", "rows", "parts", "low", "high", "sums"])

    return placed.mapInArrow(gathered, BLOCKS)


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For boxes one a row, which entries may be the nearest one of a point within.

    Every point of a box is at least as near to some entry as the smallest of their farthest
    distances; entries that are farther from the whole box are out.
    """
    nearest = np.zeros((len(low), len(entries)), np.int64)
    farthest = np.zeros_like(nearest)
    for i in range(low.shape[1]):
        below, above = low[:, i, None] - entries[:, i], entries[:, i] - high[:, i, None]
        nearest += np.maximum(np.maximum(below, above), 0) ** 2
        farthest += np.maximum(np.abs(below), np.abs(above)) ** 2
    return nearest <= farthest.min(1, keepdims=True)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each part's nearest entry, the first of equally near ones.

    Products are taken in double precision where all their sums are exact in it, else in 64-bit integers.
    """
    largest = max(int(np.abs(parts).max()), int(np.abs(entries).max()), 1)
    kind = np.float64 if 4 * parts.shape[1] * largest**2 < EXACT else np.int64
    x, c = parts.astype(kind), entries.astype(kind)
    distance = (c * c).sum(1) - 2 * (x @ c.T)
    index = distance.argmin(1)
    return index, (distance[np.arange(len(x)), index] + (x * x).sum(1)).astype(np.int64)


def matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def block_matches(batch: pa.RecordBatch, codebooks: list[np.ndarray]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each block of a batch: its number there, its position, and the shortlisted entries with the boxes' verdict."""
    position = batch["position"].to_numpy()
    low, high = matrix(batch["low"]), matrix(batch["high"])
    for p, entries in enumerate(codebooks):
        at = np.flatnonzero(position == p)
        for first in range(0, len(at), 1024):
            some = at[first : first + 1024]
            for i, listed in zip(some, shortlists(low[some], high[some], entries)):
                yield i, p, np.flatnonzero(listed)


def entry_sums(blocks: DataFrame, codebooks: list[np.ndarray]) -> dict[tuple[int, int], tuple[int, list[int]]]:
    """``(position, entry)`` to the count and the component sums of the parts nearest to it.

    A block whose shortlist has one entry adds the sums that it stores; its parts aren't looked at.
    Each task returns one row at most for an entry, and so does the shuffle to the driver.
    """
    width = codebooks[0].shape[1]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(c), np.int64) for c in codebooks]
        sums = [np.zeros(c.shape, np.int64) for c in codebooks]
        for batch in batches:
            size, stored = batch["count"].to_numpy(), matrix(batch["sums"]) if len(batch) else None
            for i, p, listed in block_matches(batch, codebooks):
                if len(listed) == 1:
                    counts[p][listed[0]] += size[i]
                    sums[p][listed[0]] += stored[i]
                    continue
                parts = batch["parts"][i].values.to_numpy().reshape(-1, width)
                index = listed[nearest_entries(parts, codebooks[p][listed])[0]]
                counts[p] += np.bincount(index, minlength=len(counts[p]))
                np.add.at(sums[p], index, parts)
        used = [(p, e) for p, c in enumerate(counts) for e in np.flatnonzero(c)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in used], pa.int32()), pa.array([e for _, e in used], pa.int32()), pa.array([counts[p][e] for p, e in used], pa.int64()), pa.array([sums[p][e] for p, e in used], pa.list_(pa.int64()))],
            names=["position", "entry", "count", "sums"],
        )

    found = blocks.mapInArrow(summed, "position int, entry int, count long, sums array<long>")
    totals = found.groupBy("position", "entry").agg(F.sum("count").alias("count"), *[F.sum(F.col("sums")[i]).alias(f"sum_{i}") for i in range(width)])
    return {(r["position"], r["entry"]): (r["count"], [r[f"sum_{i}"] for i in range(width)]) for r in totals.collect()}


def fitted(blocks: DataFrame, codebooks: list[np.ndarray], rounds: int) -> list[np.ndarray]:
    """Codebooks after ``rounds`` rounds, in each of which entries move to the mean of their parts, rounded down."""
    for _ in range(rounds):
        codebooks = [c.copy() for c in codebooks]
        for (position, entry), (count, sums) in entry_sums(blocks, codebooks).items():
            codebooks[position][entry] = [s // count for s in sums]
    return codebooks


def part_codes(blocks: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``row, position, entry, error`` of every part."""
    width = codebooks[0].shape[1]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, p, listed in block_matches(batch, codebooks):
                index, error = nearest_entries(batch["parts"][i].values.to_numpy().reshape(-1, width), codebooks[p][listed])
                rows = batch["rows"][i].values
                yield pa.RecordBatch.from_arrays([rows, pa.array(np.full(len(rows), p, np.int32)), pa.array(listed[index].astype(np.int32)), pa.array(error)], names=["row", "position", "entry", "error"])

    return blocks.mapInArrow(coded, "row long, position int, entry int, error long")


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, width: int = WIDTH,
    vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> tuple[DataFrame, list[np.ndarray]]:
    """``vec_id, label, code, error`` of every usable vector, and the codebooks that codes refer to.

    Vectors are cut to integers (see ``centroids.on_grid``) and into ``parts`` equal stretches, and each stretch has a codebook. It
    starts with that stretch of the vectors of the ``entries`` smallest ids and is fitted in
    ``rounds`` rounds. ``code`` is the number of the nearest entry for each stretch, two hex digits each, and ``error``
    the squared distances to them, summed up. All of it is exact, so reruns agree.

    Vectors that are null or empty, of another length than ``width``, or hold null or non-finite components are left out. With
    fewer vectors than ``entries``, codebooks are shorter; without any, the result and the codebooks are empty. Rows of equal ids, or
    without one, are coded one by one; equal ids are ordered by their vectors.
    """
    usable = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector")).where((F.size("vector") == width) & finite("vector"))
    points = materialize(usable.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", on_grid("vector").alias("point")))
    first = np.array([r["point"] for r in points.orderBy(F.col("vec_id").asc_nulls_last(), "point").select("point").limit(entries).collect()], np.int64).reshape(-1, width)
    if not len(first):
        return points.select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error")), []
    stretch = width // parts
    cut = F.array(*[F.slice("point", p * stretch + 1, stretch) for p in range(parts)])
    blocks = materialize(flat_blocks(points.select("row", F.posexplode(cut).alias("position", "part")), stretch))
    codebooks = fitted(blocks, [first[:, p * stretch : (p + 1) * stretch] for p in range(parts)], rounds)
    codes = part_codes(blocks, codebooks).groupBy("row").agg(
        F.concat(*[F.max(F.when(F.col("position") == p, F.lower(F.lpad(F.hex("entry"), 2, "0")))) for p in range(parts)]).alias("code"), F.sum("error").alias("error")
    )
    return points.select("row", "vec_id", "label").join(codes, "row").drop("row"), codebooks


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components by codebook, entry and place, as decimal integers joined by commas."""
    return hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Adds ``label_error``, the errors of equal labels summed up; rows without a label count together."""
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
