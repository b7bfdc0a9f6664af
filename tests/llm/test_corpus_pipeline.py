"""Stages of the corpus pipeline on rows that the tables lack."""

from pyspark.sql import functions as F

from corpus_pipeline import known_language, no_benchmarks, one_of_each


def test_texts_in_other_languages_go(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    texts = [(-1, "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem."),
             (-2, "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto."),
             (-3, "the and of that in")]
    more = spark.createDataFrame(texts, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id for r in known_language(spark, docs.unionByName(more), "").select("doc_id").collect()}
    assert kept & {-1, -2, -3} == {-3} and len(kept) > 0.99 * docs.count()


def test_related_languages_that_nobody_taught_go(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang").where("lang is not null")
    taught = docs.withColumn("true_lang", F.col("lang")).withColumn("lang", F.when(F.col("lang") == "en", "en"))
    kept = known_language(spark, taught, "").groupBy("true_lang").count().collect()
    english = docs.where("lang = 'en'").count()
    assert {r.true_lang: r["count"] for r in kept}.get("en") >= 0.99 * english
    assert sum(r["count"] for r in kept if r.true_lang != "en") <= 0.05 * (docs.count() - english)


def test_rows_without_an_id_of_their_own_are_judged_one_by_one(spark, scratch):
    item, other = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "ab")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = spark.createDataFrame([(None, item), (None, item), (7, item), (7, item), (7, other)], "doc_id long, text string")
    assert sorted(map(tuple, one_of_each(spark, rows, scratch).collect())) == [(7, item), (7, other)]
    assert [tuple(r) for r in no_benchmarks(spark, rows, scratch).collect()] == [(7, other)]
