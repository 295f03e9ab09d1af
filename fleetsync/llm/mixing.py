"""Mixing sources to target weights by repeating and dropping whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetsync.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5  # words of the mix for each word of the input
MOST_REPEATS = 2.0  # words taken for each word of a source
SEEDS = 64  # draws that are compared for each source


def word_count(text: Column | str) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE, most: float = MOST_REPEATS
) -> DataFrame:
    """``source, source_size, target`` for a table of ``source, source_size``, one row a source.

    Sources take the weights in turn, ordered by code point with null last. Together they get
    ``share`` times all sizes; no target exceeds ``most`` times its source's size, and what is
    over goes to the others by weight. A source stops at that bound in order of size for weight,
    so the level at which the rest settles follows from running sums over that order.
    """
    n = len(weights)
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last()))
    by_bound = everything.orderBy(F.col("bound") / F.col("weight"), "place")
    bounded = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    left = by_bound.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.withColumn("place", place)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % n + 1).cast("int")))
        .withColumn("bound", F.col("source_size") * F.lit(float(most)))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("bound").over(bounded), F.lit(0.0))) / F.sum("weight").over(left))
        # The level holds from the first source whose bound is above it.
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("bound"), F.struct(F.col("bound") / F.col("weight"), "place", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least("bound", F.coalesce(F.col("level") * F.col("weight"), "bound")).alias("target"))
    )


def _drawn(doc_id: Column, text_hash: Column, rate: Column, seed: Column) -> Column:
    """Copies under a seed: the whole part of the rate and one draw for the fraction."""
    uniform = F.pmod(F.xxhash64(doc_id, text_hash, seed), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")).cast("long")


def _text_hash(doc_id: Column, text: Column) -> Column:
    """What rows without an id are drawn by; null for the others, which leaves their draw to the id."""
    return F.when(doc_id.isNull(), F.xxhash64(text))


def copies(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = TOTAL_SHARE,
    most: float = MOST_REPEATS,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often each row enters the mix: ``doc_id, size, source_size, target, copies``, one row a row of ``documents``.

    A source repeats at the rate of its target for its size. A document enters floor(rate)
    times, and once more if a number drawn by hashing its id is below the fraction of the rate;
    without an id, its text is hashed. Few long documents can pull one draw far from the target,
    so ``SEEDS`` draws are summed up in one pass and each source takes the one that comes nearest.
    Results depend on the rows alone. The documents of a source without any word are left out.
    """
    sized, drawn = _draws(documents, weights, share, most, doc_id, text, source)
    return sized.join(drawn, sized["source"].eqNullSafe(drawn["_source"])).select(
        "doc_id", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        _drawn(F.col("doc_id"), F.col("text_hash"), F.col("_rate"), F.col("_seed")).alias("copies"),
    )


def _draws(documents: DataFrame, weights, share: float, most: float, doc_id: str, text: str, source: str) -> tuple[DataFrame, DataFrame]:
    """The size of every row, and ``_source, _source_size, _target, _rate, _seed`` for every source."""
    sized = materialize(
        documents.select(
            F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"), _text_hash(F.col(doc_id), F.col(text)).alias("text_hash")
        )
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )
    rated = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    draw = lambda seed: _drawn(F.col("doc_id"), F.col("text_hash"), F.col("rate"), F.lit(seed))
    sums = rated.groupBy("source").agg(
        *[F.first(c).alias(f"_{c}") for c in ("source_size", "target", "rate")], *[F.sum(F.col("size") * draw(seed)).alias(f"seed_{seed}") for seed in range(SEEDS)]
    )
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"seed_{seed}") - F.col("_target")), F.lit(seed).alias("seed")) for seed in range(SEEDS)]))["seed"]
    return sized, materialize(sums.select(F.col("source").alias("_source"), "_source_size", "_target", "_rate", nearest.alias("_seed")))


def mix(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = TOTAL_SHARE,
    most: float = MOST_REPEATS,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """The mixed corpus: every row of ``documents`` as often as ``copies`` says, with all of its columns.

    Each row is drawn by itself, so ids may repeat or be null.
    """
    _, drawn = _draws(documents, weights, share, most, doc_id, text, source)
    rows = documents.select(F.struct("*").alias("document")).join(drawn, F.col("document")[source].eqNullSafe(F.col("_source")))
    own = F.col("document")[doc_id]
    times = _drawn(own, _text_hash(own, F.col("document")[text]), F.col("_rate"), F.col("_seed"))
    # An empty list leaves a row out.
    return rows.select("document", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("document.*")
