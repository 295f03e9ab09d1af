"""Corpus jobs over the tables below a folder; each takes ``(spark, base)`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.session import fence, materialize, read_table

from . import bpe, centroids, html_text, language_id, licenses, line_quality, minhash, mixing, projections, vector_codes

VOCABULARY = "byte_bpe_50k.tiktoken"


def vocabulary_file(folder: str | None = None) -> str:
    """The vocabulary in ``folder``, which is TOKENIZER_DIR if it isn't named."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def held_out(parts: int, part: int):
    """Whether a document is held back from fitting: one of ``parts`` equal parts by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Encodes every document, decodes the ids again, and returns digests of both with the token count."""
    ranks = bpe.read_ranks(vocabulary_file())
    # Both digests read the ids; without the fence each would encode the text again.
    encoded = fence(read_table(spark, base, "documents").select("doc_id", bpe.encode("text", ranks).alias("ids")))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, base, "pages").select("page_id", "url", html_text.extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    mixed = mixing.copies(read_table(spark, base, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, by a model fitted on two thirds of them."""
    documents = read_table(spark, base, "documents").select("doc_id", "text", "lang", held_out(3, 1).alias("held_out"))
    model = language_id.fit_on(documents.where("not held_out"))
    found = documents.select("doc_id", "held_out", language_id.identify("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted")


def quality_model(documents: DataFrame, labels: DataFrame) -> line_quality.QualityModel:
    """Fits on the labelled documents of three quarters of all ids."""
    known = documents.select("doc_id", "text").join(labels.select("doc_id", "quality").where(~held_out(4, 2)), "doc_id")
    return line_quality.fit_on(known)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, by a model fitted on labels of three quarters of them."""
    documents = read_table(spark, base, "documents")
    model = quality_model(documents, read_table(spark, base, "labels"))
    scored = documents.select("doc_id", held_out(4, 2).alias("held_out"), line_quality.quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= line_quality.GOOD).cast("int"))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate documents, by runs of two words."""
    return minhash.near_duplicates(read_table(spark, base, "documents"), size=2)


def vector_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return projections.near_duplicates(read_table(spark, base, "embeddings"))


def compressed_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Codes of all embeddings, with their errors and the digest of the codebooks."""
    coded, codebooks = vector_codes.compress(read_table(spark, base, "embeddings"))
    coded = vector_codes.with_label_errors(materialize(coded))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256"))


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every embedding, with its distance and the sums of distances."""
    return centroids.cluster(read_table(spark, base, "embeddings"))


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """The licences that documents name."""
    return licenses.license_notices(read_table(spark, base, "documents"))
