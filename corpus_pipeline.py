"""From raw documents to packed training sequences.

``STAGES`` run one after the other. Each takes (spark, docs, folder), where
``folder`` holds the reference tables, and returns the documents it keeps with
the columns of ``documents``; the last returns packed pieces. ``run`` stores
every stage's result in the shared folder before the next one starts, so a lost
executor costs at most one stage's work.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.decontamination import benchmark_items
from storeledger.llm.language_id import UNDETERMINED, fit_language_model, identify_language, training_rows
from storeledger.llm.packing import pack_texts
from storeledger.llm.repeated_spans import remove_repeats
from storeledger.llm.similarity_join import similar_documents
from storeledger.llm.token_ids import tokenizer_file
from storeledger.settings import new_run_dir
from storeledger.sources.raw import read_raw


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any text in a language; ``lang`` stays as given.

    Without a single labelled text there is nothing to tell languages by, and all documents stay.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    if labelled.isEmpty():
        return docs
    model = fit_language_model(training_rows(labelled, "doc_id"))
    return identify_language(docs, model).where(F.col("lang_pred") != UNDETERMINED).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    kept = similar_documents(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut repeated passages out of the texts; documents with nothing left go.

    A cut inside a character removes the whole character. ``n_chars`` follows
    the text.
    """

    @F.arrow_udf("string")
    def whole_characters(kept: pa.Array) -> pa.Array:
        return pa.array([k.as_buffer().to_pybytes().decode("utf-8", "ignore") for k in kept], pa.string())

    # Called deterministic, the function would run once more below the condition, in workers of its own.
    whole_characters = whole_characters.asNondeterministic()
    cut = remove_repeats(docs).withColumn("text", whole_characters("kept")).where("text != ''")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = benchmark_items(F.col("text"), read_raw(spark, folder, "benchmark"))
    return docs.where(F.size(found) == 0)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048 tokens."""
    return pack_texts(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs, out = read_raw(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{out}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
