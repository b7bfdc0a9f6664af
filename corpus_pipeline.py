"""Turns raw documents into a training corpus, one written stage after another.

Each stage is a function of (spark, documents, data_dir) and returns the documents it keeps;
``run`` writes every stage's result under the checkpoint folder and reads it back for the
next, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.decontamination import benchmark_hits
from cabmeter.llm.frames import drop_ids, free_name
from cabmeter.llm.language import UNKNOWN, held_out, learn_languages, predict_languages
from cabmeter.llm.mixture import sample_mixture, text_topic
from cabmeter.llm.near_duplicates import near_duplicates
from cabmeter.llm.repeated_lines import without_repeated_lines
from cabmeter.sources.storage import work_folder


def least_confidence(text: Column) -> Column:
    """The confidence from which on a text counts as one in the predicted language.

    It rises with the length towards 0.5, because short texts in a learned language get less.
    """
    return 0.5 * F.length(text) / (F.length(text) + 20)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; other languages and texts without letters go."""
    judged = predict_languages(docs, learn_languages(docs.where(~held_out())), language_column="_language", score_column="_score")
    sure = F.col("_score") >= least_confidence(F.col("text"))
    return judged.where((F.col("_language") != UNKNOWN) & sure).select(*docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; a document that loses every line goes."""
    cut = without_repeated_lines(docs, count_column="_removed_lines")
    kept = cut.where((F.col("_removed_lines") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and that column's name.

    Ids may be missing or repeated, so rows are judged and removed by these numbers. They are
    written before use, because a second reading could number the rows differently.
    """
    number = free_name(docs.columns, "row")
    path = work_folder(spark, "numbered")
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), number


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id.

    Rows without an id come after those with one; among equal ids the first row counts.
    """
    rows, number = numbered(spark, docs)
    rank = free_name(rows.columns, "rank")
    nameless = F.when(F.col("doc_id").isNull(), 1)
    ranked = rows.select(F.struct(nameless.alias("nameless"), F.col("doc_id").alias("id"), F.col(number).alias("row")).alias(rank), "text")
    copies = near_duplicates(ranked, id_column=rank).where(~F.col("kept")).select(F.col(rank)["row"])
    return drop_ids(rows, number, copies).select(*docs.columns)


def no_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark passages."""
    rows, number = numbered(spark, docs)
    hits = benchmark_hits(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_column=number)
    return drop_ids(rows, number, hits.where("contaminated").select(number)).select(*docs.columns)


def balanced_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics are closer to even shares."""
    return sample_mixture(docs.withColumn("topic", text_topic(F.col("text"))), {"source": None, "lang": None, "topic": None})


STAGES = [
    ("language", known_language),
    ("repeated lines", unrepeated_lines),
    ("near duplicates", one_of_each),
    ("benchmarks", no_benchmarks),
    ("mixture", balanced_mixture),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus made from the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
