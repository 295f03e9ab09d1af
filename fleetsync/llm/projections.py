"""Near-duplicate vectors: collisions of one-dimensional projections, counted for each pair."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, comb, erf, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsync.operators.components import connected_components
from fleetsync.session import materialize

from .blocks import paired_blocks

COSINE = 0.93
PROJECTIONS = 32  # sorted in each task
WINDOW = 2.0  # half its width, in standard deviations of the difference of two vectors that are just linked
MISSED = 1e-6  # share of such pairs that may be missed, half of them by too few collisions and half by sharing no cell
TRIALS = 4096  # pairs that the share of common cells is estimated from
SMALL = 64  # rows of a cell up to which all of its pairs are compared at once
PAIRS = 1 << 18  # pairs held at once


def least_collisions(projections: int = PROJECTIONS, window: float = WINDOW, missed: float = MISSED / 2) -> int:
    """The collision count that all but ``missed`` of the just linked pairs reach."""
    hit, below = erf(window / sqrt(2)), 0.0
    for count in range(projections + 1):
        below += comb(projections, count) * hit**count * (1 - hit) ** (projections - count)
        if below > missed:
            return count
    return projections


def unit_rows(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def rotations(width: int, seed: int) -> np.ndarray:
    """Directions at right angles to each other."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))[0]


@lru_cache
def tables(width: int, cosine: float = COSINE, missed: float = MISSED / 2) -> int:
    """How often vectors must be grouped by two rotations so that all but ``missed`` of the just linked pairs share a cell.

    Under a random rotation, such a pair looks like two normal vectors of that correlation. The
    share of pairs that are longest along the same direction is taken two standard errors low.
    """
    rng, same = np.random.default_rng(width), 0
    for _ in range(0, TRIALS, 256):
        a, b = rng.normal(size=(2, 256, width))
        b = cosine * a + sqrt(max(0.0, 1 - cosine**2)) * b
        i, j = np.abs(a).argmax(1), np.abs(b).argmax(1)
        at = np.arange(256)
        same += int(((i == j) & (a[at, i] * b[at, j] > 0)).sum())
    share = same / TRIALS
    share = max(share - 2 * sqrt(share * (1 - share) / TRIALS), 1 / TRIALS)
    return ceil(log(missed) / log(1 - min(share**2, 1 - missed)))


def cells_of(rows: np.ndarray, cosine: float = COSINE) -> np.ndarray:
    """For each table, the directions of two random rotations along which a row is longest, as one number."""
    width = rows.shape[1]
    out = np.zeros((len(rows), tables(width, cosine)), np.int32)
    for table in range(out.shape[1]):
        for half in (0, 1):
            along = rows @ rotations(width, 2 * table + half)
            longest = np.abs(along).argmax(1)
            out[:, table] = out[:, table] * 2 * width + 2 * longest + (along[np.arange(len(rows)), longest] > 0)
    return out


def cells(vector: Column | str, cosine: float = COSINE) -> Column:
    """``cells_of`` each vector."""

    @F.arrow_udf("array<int>")
    def found(vectors: pa.Array) -> pa.Array:
        widths = np.array(vectors.value_lengths())
        out: list[np.ndarray | None] = [None] * len(vectors)
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            for i, row in zip(at, cells_of(unit_rows(vectors.take(pa.array(at))), cosine)):
                out[i] = row
        return pa.array(out, pa.list_(pa.int32()))

    return found(vector)


@lru_cache(8)
def directions(width: int) -> np.ndarray:
    """The lines that vectors are projected on."""
    lines = np.random.default_rng(width).normal(size=(width, PROJECTIONS))
    return lines / np.linalg.norm(lines, axis=0)


def reach(width: int, cosine: float) -> float:
    """Half the width of a window, in units of the projections."""
    return WINDOW * sqrt((2 - 2 * cosine) / width)


def collisions(along: np.ndarray, other: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a row of ``along`` and one of ``other`` whose projections collide often enough to be linked.

    The other rows are sorted along each projection; a row collides with those in the window around its own.
    """
    order = other.argsort(0)
    windows = []
    for p in range(along.shape[1]):
        ranked = other[order[:, p], p]
        windows.append((np.searchsorted(ranked, along[:, p] - reach), np.searchsorted(ranked, along[:, p] + reach, "right")))
    least, found, held = least_collisions(), [], 0
    for i in range(len(along)):
        count = np.zeros(len(other), np.int16)
        for p, (first, end) in enumerate(windows):
            count[order[first[i] : end[i], p]] += 1
        near = np.flatnonzero(count >= least)
        found.append((np.full(len(near), i), near))
        held += len(near)
        if held > PAIRS or i == len(along) - 1:
            yield tuple(map(np.concatenate, zip(*found)))
            found, held = [], 0


def pairs_within(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every two rows of each small cell, for many cells at once; a cell's rows follow one another."""
    for size in np.unique(sizes):
        a, b = np.triu_indices(size, 1)
        first = starts[sizes == size]
        for i in range(0, len(first), step := max(1, PAIRS // max(1, len(a)))):
            some = first[i : i + step, None]
            yield (some + a).ravel(), (some + b).ravel()


class Links:
    """Links between the rows of some cells, kept as the number of others for each row and the smallest row that links lead to."""

    def __init__(self, copies: np.ndarray):
        self.copies, self.others, self.root = copies, np.zeros(len(copies), np.int64), np.arange(len(copies))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        np.add.at(self.others, a, self.copies[b])
        np.add.at(self.others, b, self.copies[a])
        while len(a):
            low, high = np.minimum(self.root[a], self.root[b]), np.maximum(self.root[a], self.root[b])
            apart = low != high
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, high[apart], low[apart])
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def linked_rows(cells: pa.Table, cosine: float) -> pa.Table:
    """For whole cells of vectors of one width: ``src, dst, others`` for every vector that is linked within.

    ``others`` counts the vectors that it is linked with, copies included, and ``dst`` is one that
    links lead to. A pair counts in the first table that has both in one cell, so counts of all tables add up.
    """
    cells = cells.combine_chunks()
    ids, table = cells["id"].to_numpy(), cells["table"].to_numpy()
    own = cells["cells"].chunk(0).flatten().to_numpy().reshape(len(ids), -1)
    rows = unit_rows(cells["vector"].chunk(0))
    along, near = rows @ directions(rows.shape[1]), reach(rows.shape[1], cosine)
    left, right, of_label = (cells[c].to_numpy() for c in ("left", "right", "of_label"))
    links, least = Links(cells["copies"].to_numpy()), least_collisions()

    def verify(a: np.ndarray, b: np.ndarray) -> None:
        linked = np.einsum("ij,ij->i", rows[a], rows[b]) >= cosine
        a, b = a[linked], b[linked]
        first = (own[a] == own[b]).argmax(1) == table[a]
        first &= (table[a] == table[b]) & (of_label[a] == of_label[b])  # else two tasks have the same hash
        links.add(a[first], b[first])

    task = cells["task"].to_numpy()
    starts = np.flatnonzero(np.diff(task, prepend=task[0] - 1))
    sizes = np.diff(starts, append=len(task))
    small = (sizes <= SMALL) & np.minimum.reduceat(left & right, starts)
    for a, b in pairs_within(starts[small], sizes[small]):
        hits = (np.abs(along[a] - along[b]) <= near).sum(1) >= least
        verify(a[hits], b[hits])
    for start, size in zip(starts[~small], sizes[~small]):
        at = np.arange(start, start + size)
        ours, theirs = at[left[at]], at[right[at]]
        if len(ours) and len(theirs):
            for a, b in collisions(along[ours], along[theirs], near):
                a, b = ours[a], theirs[b]
                once = (a < b) | ~(right[a] & left[b])
                verify(a[once & (a != b)], b[once & (a != b)])
    found = np.flatnonzero(links.others)
    return pa.table({"src": ids[found], "dst": ids[links.root[found]], "others": links.others[found]})


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches of rows sorted by width and task, cut so that each table holds whole tasks of one width."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        rest = pa.concat_tables([*([rest] if rest else []), pa.Table.from_batches([batch])])
        width, task = rest["width"].to_numpy(), rest["task"].to_numpy()
        ends = [*np.flatnonzero(np.diff(width)) + 1, (np.flatnonzero((task != task[-1]) | (width != width[-1]))[-1:] + 1).sum()]
        start = 0
        for end in ends:
            if end > start:
                yield rest.slice(start, end - start)
                start = end
        rest = rest.slice(start)
    if rest:
        yield rest


def near_duplicates(vectors: DataFrame, cosine: float = COSINE, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Vectors of equal labels are linked if their cosine, in double precision, is ``cosine`` or
    more. ``n_links`` counts the others that a vector is linked with, ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks the vector of that id. Vectors that are
    null, empty, zero or hold null or non-finite components, and those without a label, are linked
    with nothing; neither are vectors of different lengths. Ids are integers and must not repeat.

    Equal vectors count as one from the start. Candidates share their two longest directions in
    at least one of several pairs of random rotations, whose number ``tables`` derives, and have enough colliding projections;
    each pair is verified by its cosine and counted once, in the first table that it shares. Tasks return counts and
    one way from each vector to the others that it leads to, never all pairs, so a large group of near copies stays small.
    """
    vectors = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & F.forall("vector", number) & F.exists("vector", lambda x: x != 0)
    classes = vectors.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = materialize(classes.withColumn("cells", cells("vector", cosine)))
    rows = classes.select("id", F.size("vector").alias("width"), F.posexplode("cells").alias("table", "cell"), "label")
    rows = rows.withColumn("bucket", F.xxhash64("label", "width", "table", "cell"))
    rows = paired_blocks(rows.select("bucket", "id", "width", "table"), "bucket", "id").select("task", "id", "width", "table", "left", "right")
    rows = rows.join(classes.select("id", "vector", "cells", "copies", F.hash("label").alias("of_label")), "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in whole_cells(batches):
            yield from linked_rows(cells, cosine).to_batches()

    # Many small cells are compared in one step; the largest has two blocks.
    links = rows.repartition("task").sortWithinPartitions("width", "task").mapInArrow(compare, "src long, dst long, others long")
    links = materialize(links)
    linked = links.groupBy("src").agg(F.sum("others").alias("others"))
    component = connected_components(links)
    found = (
        classes.join(linked.withColumnRenamed("src", "id"), "id", "left")
        .join(component.withColumnRenamed("node", "id"), "id", "left")
        .select(F.col("label").alias("of_label"), F.col("vector").alias("of_vector"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return vectors.join(found, (F.col("label") == F.col("of_label")) & (F.col("vector") == F.col("of_vector")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
