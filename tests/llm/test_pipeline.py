"""The corpus pipeline, stage by stage, on the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_for_a_reason(spark, small, scratch):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    assert docs.select("doc_id").distinct().count() == counts[-1]


def test_documents_without_any_language_label_stay(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, docs, small).count() == docs.count()


def test_repeats_are_cut_once(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a" * 300, "en", "web", 300), (2, None, "en", "web", 0)], "doc_id long, text string, lang string, source string, n_chars long")
    cut = corpus_pipeline.without_repeats(spark, docs, str(tmp_path))
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert plan.count("whole_characters(") == plan.count(" [cut(") == 1
    assert [(r["doc_id"], r["text"], r["n_chars"]) for r in cut.collect()] == [(1, "a", 1)]
