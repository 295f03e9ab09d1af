"""From raw documents to token ids of a training corpus, in stages.

Each stage takes ``(spark, docs, base)``, where ``base`` holds the tables, and returns the
documents it keeps with their columns; the last one adds their token ids. ``run`` writes each
stage's result to the shared folder, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm import bpe, language_id, line_quality, minhash, mixing
from fleetsync.llm.queries import quality_model, vocabulary_file
from fleetsync.session import materialize, read_table


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leaves out documents whose lines are mostly bad, by a model fitted on the labelled ones."""
    model = quality_model(docs, read_table(spark, base, "labels"))
    return docs.where(line_quality.quality("text", model) >= line_quality.GOOD)


def documents_in_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leaves out documents that are in none of the languages that the corpus names."""
    return docs.where(language_id.identify("text", language_id.fit_on(docs))["accepted"])


def distinct_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group of near copies, by runs of five words: the one of the smallest id.

    Rows are told apart by a number of their own, so ids may repeat or be null.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")))
    groups = minhash.near_duplicates(rows.select("row", "document.text"), doc_id="row").select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = groups.join(rows.select("row", "document.doc_id"), "row").groupBy("component_id").agg(first.alias("row"))
    return rows.join(kept, "row", "left_semi").select("document.*")


def mixed_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeats and drops documents until the sources have their target weights."""
    return mixing.mix(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Adds the token ids of every document as ``ids``, and their number as ``n_tokens``, in place of columns of these names."""
    return docs.withColumn("ids", bpe.encode("text", bpe.read_ranks(vocabulary_file()))).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", good_documents),
    ("language ID", documents_in_known_languages),
    ("MinHash near-dedup", distinct_documents),
    ("mixing sources to target weights", mixed_documents),
    ("byte-level BPE encoding and decoding", encoded_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents below ``base``."""
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, base))
    return docs
