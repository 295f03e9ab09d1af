"""Near-duplicate documents: b-bit MinHash signatures joined within a Hamming distance."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsync.operators.components import connected_components
from fleetsync.session import materialize

from .blocks import paired_blocks
from .id_filter import maybe_among

SIMILARITY = 80  # percent of the shingles of both documents together that they must share
# A signature has 20 values of 16 bits, in 4 chunks. Signatures that differ in at most 11 values
# have a chunk with at most 2 errors, so they agree in 3 of the 5 values of that chunk. Documents
# that share 80 % of their shingles differ in 12 values or more with a probability of 0.0001.
VALUES, CHUNKS, ERRORS = 20, 4, 2
REMEMBERED_WORDS = 400_000

_random = np.random.default_rng(20)
FACTORS = _random.integers(1, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
MASKS = _random.integers(1, 1 << 63, VALUES, np.uint64)


class _Words(dict):
    """64-bit hashes of words; each Python worker remembers those it has met."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


_words = _Words()


def shingles(text: str | None, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, sorted.

    Words are split at ASCII white space and A-Z lower-cased. A text of fewer words has its
    whole sequence as one run; a text without words has none.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i : len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def signature(runs: np.ndarray) -> np.ndarray:
    """16 bits of the smallest run under each of ``VALUES`` orders."""
    least = np.full(VALUES, np.iinfo(np.uint64).max)
    for i in range(0, len(runs), 1 << 14):
        least = np.minimum(least, ((runs[i : i + (1 << 14), None] ^ MASKS) * FACTORS).min(0))
    return (least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)


def signatures(text: Column | str, size: int) -> Column:
    """``n_shingles``, a digest of the set of shingles, and its signature; the last two are null for texts without words."""

    @F.arrow_udf("struct<n_shingles: long, digest: string, signature: array<int>>")
    def signed(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            runs = shingles(text.as_py(), size)
            known = (xxhash.xxh3_128_hexdigest(runs.tobytes()), signature(runs).tolist()) if len(runs) else (None, None)
            rows.append((len(runs), *known))
        kinds = (pa.int64(), pa.string(), pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["n_shingles", "digest", "signature"])

    return signed(text)


def bucket_keys(signature: Column) -> Column:
    """For each chunk and each way to leave out ``ERRORS`` of its values, the values that remain, with no two ways alike."""
    width = VALUES // CHUNKS
    ways = [[c * width + i for i in kept] for c in range(CHUNKS) for kept in combinations(range(width), width - ERRORS)]
    keys = []
    for number, kept in enumerate(ways):
        key = F.lit(number).cast("long")
        for i in kept:
            key = F.shiftleft(key, 16).bitwiseOR(signature[i].cast("long"))
        keys.append(key)
    return F.array(*keys)


def shared(left: Column | str, right: Column | str, size: int) -> Column:
    """``common`` and ``together``: sizes of the intersection and the union of two texts' full sets of shingles."""

    @F.arrow_udf("struct<common: long, together: long>")
    def counted(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        common, together, last, runs = [], [], None, None
        for a, b in zip(lefts, rights):
            if b != last:  # neighbouring pairs often have the same text on the right
                last, runs = b, shingles(b.as_py(), size)
            own = shingles(a.as_py(), size)
            common.append(len(np.intersect1d(own, runs, assume_unique=True)))
            together.append(len(own) + len(runs) - common[-1])
        return pa.StructArray.from_arrays([pa.array(common, pa.int64()), pa.array(together, pa.int64())], ["common", "together"])

    return counted(left, right)


def linked_sets(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, similarity: int) -> np.ndarray:
    """The smallest place that links lead to from each set, comparing every one in ``left`` with every one in ``right``."""
    sizes = np.array([len(s) for s in sets])
    codes = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    known, others = np.zeros(sum(sizes), np.int64), np.concatenate([codes[j] for j in right])
    starts, found = np.cumsum(sizes[right]) - sizes[right], []
    for i in left:
        known[codes[i]] = 1
        common = np.add.reduceat(known[others], starts)
        known[codes[i]] = 0
        near = right[common * 100 >= (sizes[i] + sizes[right] - common) * similarity]
        found.append(np.stack([np.full(len(near), i), near]))
    a, b = np.concatenate(found, 1)
    place = np.arange(len(sets))
    while (place[a] != place[b]).any():
        least = np.minimum(place[a], place[b])
        np.minimum.at(place, a, least)
        np.minimum.at(place, b, least)
    return place


def _blocks_apart(placed: DataFrame, texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """Links between the members of each hub that aren't both in its component, as ``set_id, hub``.

    Members lie in blocks by whether they are in the component and by their distance from the
    hub, in steps as wide as a link. Shared shingles make a metric, so only members of the same
    or the next step can be linked. Two blocks make a task of bounded size, which returns no more
    links than it has members.
    """
    step = F.floor(F.col("distance") / (1 - similarity / 100 + 1e-9)).cast("int")
    rows = paired_blocks(
        placed.select("hub", "set_id", F.struct("inside", step.alias("step")).alias("place")), "hub", "set_id", "place",
        "NOT (a.kind.inside AND b.kind.inside) AND abs(a.kind.step - b.kind.step) <= 1",
    )
    rows = rows.select("task", "set_id", "left", "right").join(texts.withColumnRenamed("id", "set_id"), "set_id")

    def compare(task: pa.Table) -> pa.Table:
        task = task.sort_by("set_id")
        ids, sides = task["set_id"].to_numpy(), [np.flatnonzero(task[side].to_numpy()) for side in ("left", "right")]
        if not len(sides[0]) or not len(sides[1]):
            return pa.table({"set_id": ids[:0], "hub": ids[:0]})
        place = linked_sets([shingles(text.as_py(), size) for text in task["text"]], *sides, similarity)
        moved = place != np.arange(len(ids))
        return pa.table({"set_id": ids[moved], "hub": ids[place[moved]]})

    return rows.groupBy("task").applyInArrow(compare, "set_id long, hub long")


def near_duplicates(documents: DataFrame, size: int = 5, similarity: int = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked if they share ``similarity`` percent of the distinct shingles of both,
    80 or more. ``component_id`` is the smallest id that links lead to, the document's own if it
    has none, and ``kept`` marks the document of that id. Texts without words are linked with
    nothing. Ids are integers and must not repeat.

    Texts of equal sets count as one from the start. Within a bucket of signatures, sets are
    first compared with the one of the smallest id, the hub, on their full shingles. Members that
    this leaves apart from the hub's component are then compared with the others in blocks. So no
    pair within the signature distance is missed, no group is gathered in one task, and members
    already connected aren't compared again.
    """
    documents = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    signed = materialize(documents.select("id", signatures("text", size).alias("s")).select("id", "s.*"))
    sets = signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("set_id"), F.first("signature").alias("signature"))
    keyed = sets.select("set_id", F.explode(bucket_keys(F.col("signature"))).alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("set_id").alias("hub"), F.count("*").alias("members")).where("members > 1")
    members = materialize(keyed.join(hubs, "key").where("set_id <> hub").select("set_id", "hub").distinct())
    texts = materialize(maybe_among(documents, members.select(F.explode(F.array("set_id", "hub")).alias("id")), "id"))

    of_set = texts.select(F.col("id").alias("set_id"), F.col("text").alias("_left"))
    of_hub = texts.select(F.col("id").alias("hub"), F.col("text").alias("_right"))
    compared = members.join(of_set, "set_id").join(of_hub, "hub").select("set_id", "hub", shared("_left", "_right", size).alias("s"))
    compared = materialize(
        compared.select(
            "set_id", "hub", (1 - F.col("s.common") / F.col("s.together")).alias("distance"),
            (F.col("s.common") * 100 >= F.col("s.together") * similarity).alias("linked"),
        )
    )
    links = compared.where("linked").select("set_id", "hub")
    component = materialize(connected_components(links, "set_id", "hub"))

    placed = (
        compared.join(component.select(F.col("node").alias("set_id"), F.col("component").alias("own")), "set_id", "left")
        .join(component.select(F.col("node").alias("hub"), F.col("component").alias("of_hub")), "hub", "left")
        .select("hub", "set_id", "distance", F.coalesce(F.col("own") == F.col("of_hub"), F.lit(False)).alias("inside"))
    )
    links = links.union(_blocks_apart(placed, texts, size, similarity))
    component = connected_components(links, "set_id", "hub")

    named = sets.select("digest", "set_id").join(component.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.select("digest", F.coalesce("component", "set_id").alias("component_id"))
    return signed.join(named, "digest", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )
