from fleetsync.llm.id_filter import maybe_among, surely_not_among


def test_keeps_every_listed_row_and_few_others(spark):
    rows = spark.range(-5_000, 20_000).withColumnRenamed("id", "key")
    listed = spark.range(-5_000, 20_000, 37).withColumnRenamed("id", "key")
    kept = {r.key for r in maybe_among(rows, listed, "key").collect()}
    assert kept >= set(range(-5_000, 20_000, 37))
    assert len(kept) < 800
    assert maybe_among(rows, listed.where("false"), "key").count() == 0


def test_every_row_is_either_maybe_or_surely_not_among_the_ids(spark):
    rows = spark.createDataFrame([(i if i % 10 else None,) for i in range(500)], "key long")
    for listed in (rows.where("key % 7 = 0"), rows.where("key IS NULL"), rows.where("false")):
        others = surely_not_among(rows, listed, "key")
        assert others.columns == ["key"]
        assert sorted(map(str, others.union(maybe_among(rows, listed, "key")).collect())) == sorted(map(str, rows.collect()))
