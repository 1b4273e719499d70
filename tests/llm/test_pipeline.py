"""Stages judge every row by itself, whatever its id.  All texts are made up for the tests."""

import corpus_pipeline as P

TEXT = "doc_id long, text string"
CLEAN = "nothing in this short text stands in any list of questions at all"


def left(stage, spark, data_dir, rows):
    return sorted((tuple(r) for r in stage(spark, spark.createDataFrame(rows, TEXT), data_dir).collect()), key=repr)


def test_one_of_each_text_is_kept(spark, small_dir):
    other = "quite another text that shares no run of five words with the first"
    rows = [(None, CLEAN), (3, CLEAN), (1, CLEAN), (1, CLEAN), (1, other), (None, None)]
    assert left(P.keep_one_of_each, spark, small_dir, rows) == [(1, CLEAN), (1, other), (None, None)]


def test_contaminated_rows_go_alone(spark, small_dir):
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").where("length(text) > 100").first().text
    assert left(P.keep_uncontaminated, spark, small_dir, [(1, item), (1, CLEAN), (None, item)]) == [(1, CLEAN)]


def test_quality_is_judged_without_ids(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    both = docs.unionByName(docs.selectExpr("cast(null as bigint) doc_id", *docs.columns[1:]))
    kept = P.keep_good(spark, both, small_dir)
    assert kept.columns == docs.columns
    named, unnamed = (kept.where(f"doc_id is {x} null").count() for x in ("not", ""))
    assert 0 < named == unnamed < docs.count()


def test_all_stages_in_turn(spark, small_dir, tmp_path, monkeypatch):
    """Each document that a plain look at the stages' rules keeps is packed once; clashing columns and odd rows pass through."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    extra = spark.createDataFrame([(None, None), (10**9, ""), (10**9 + 1, CLEAN), (10**9 + 2, CLEAN)], TEXT)
    docs = docs.unionByName(extra, allowMissingColumns=True).selectExpr("*", "1 as row", "'a' as doc", "2 as _row")
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in P.STAGES[:-1]:
        after = stage(spark, kept, str(tmp_path))
        assert after.columns == docs.columns
        after = P.store_rows(after)
        assert after.select("doc_id").exceptAll(kept.select("doc_id")).isEmpty()
        kept = after
    packed = P.run(spark, str(tmp_path))
    whole = packed.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).where("doc_id is not null")
    assert whole.where("`sum(length)` != `max(doc_tokens)`").isEmpty()
    assert sorted(r.doc_id for r in whole.collect()) == sorted(r.doc_id for r in kept.where("doc_id is not null").collect())
    assert 0 < kept.count() < docs.count()


def test_texts_stay_in_place_when_many_are_dropped(spark, tmp_path):
    spark.range(1000).selectExpr("id as doc_id", "'made up' as text").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rows = P.named(spark.read.parquet(f"{tmp_path}/documents.parquet"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = P.without(rows, P.by_row(rows.where("doc.doc_id % 3 = 0")))
        assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in kept.collect()) == [k for k in range(1000) if k % 3]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
