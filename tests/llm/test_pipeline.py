"""The corpus pipeline, stage by stage and as a whole."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from fleetsync.llm import bpe, queries
from fleetsync.session import materialize, read_table


def test_every_stage_takes_effect(spark, data_dir, ranks):
    base = f"{data_dir}/sf0.001"
    # Repeated rows, a missing id, and columns that stages might use themselves.
    docs = read_table(spark, base, "documents")
    extra = docs.where("doc_id < 5").union(docs.where("doc_id = 7").withColumn("doc_id", F.lit(None).cast("long")))
    docs = docs.union(extra).select("*", *[F.lit("own").alias(c) for c in ("_row", "row", "document", "_rate", "_source", "label", "cluster")])
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, base))
        kept[name] = [r.text for r in docs.select("text").collect()]
        assert docs.columns[: len(columns)] == columns and docs.where("document <> 'own' OR _rate <> 'own'").isEmpty()
    good, known, distinct, mixed, encoded = kept.values()
    assert 0 < len(good) < 206 and len(known) <= len(good) and not Counter(known) - Counter(good)
    assert max(Counter(distinct).values()) == 1 and len(distinct) < len(known)
    assert set(mixed) <= set(distinct) and max(Counter(mixed).values()) == 2 and encoded and Counter(encoded) == Counter(mixed)
    back = docs.select("text", bpe.decode("ids", ranks).cast("string").alias("back"), "n_tokens", F.size("ids").alias("size"))
    assert back.where("text <> back OR n_tokens <> size").isEmpty()


def test_pipeline_runs_as_a_whole(spark, data_dir):
    out = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert out.columns[-2:] == ["ids", "n_tokens"] and out.count() > 0


def test_models_learn_nothing_from_rows_held_back(spark, data_dir, monkeypatch):
    base, seen = f"{data_dir}/sf0.001", []
    monkeypatch.setattr(queries.language_id, "fit_on", lambda docs: seen.append(docs) or queries.language_id.fit([]))
    monkeypatch.setattr(queries.line_quality, "fit_on", lambda docs: seen.append(docs) or queries.line_quality.fit([]))
    queries.document_languages(spark, base)
    queries.document_quality(spark, base)
    for docs, parts, part in zip(seen, (3, 4), (1, 2)):
        assert docs.where(F.crc32(F.col("doc_id").cast("string")) % parts == part).isEmpty() and not docs.isEmpty()
