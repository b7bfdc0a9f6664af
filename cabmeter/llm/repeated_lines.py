"""Removes lines that repeat earlier ones three or more in a row, anywhere in the corpus.

Every three consecutive lines are one window, and windows overlap. The first occurrence of
a window stays; the lines that its later occurrences cover are merged and cut. Only Spark
expressions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.frames import free_name


def without_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           count_column: str = "removed_lines") -> DataFrame:
    """``documents`` with repeated lines cut from the text, and how many were.

    Lines end at a line feed. A line goes if it lies in three consecutive lines that stand
    earlier in the corpus as well: in a document with a smaller id, or further up in the
    same one. The text of each removed line still stands at an earlier place.

    Texts of one or two lines stay, null texts stay null, and a text that loses all lines
    becomes empty. Rows that agree in id and text count as one document and lose the same
    lines; rows without an id come last. Other columns are kept; a column of the input
    that is named ``count_column`` is replaced.
    """
    documents = documents.drop(count_column)
    lines_name, digest_name = (free_name(documents.columns, name) for name in ("lines", "digest"))
    id_name = free_name(documents.columns, "cut_id")
    split = documents.withColumn(lines_name, F.split(text_column, "\n", -1)).withColumn(digest_name, F.xxhash64(text_column))

    hashes = F.transform(lines_name, lambda line: F.struct(F.xxhash64(line).alias("a"), F.hash(line).alias("b")))
    hashed = split.where(F.size(lines_name) > 2).select(F.col(id_column).alias("id"), F.col(digest_name).alias("digest"), hashes.alias("h"))
    lines = hashed.select("id", "digest", F.posexplode(F.arrays_zip(
        F.col("h").alias("one"), F.slice("h", 2, F.size("h")).alias("two"), F.slice("h", 3, F.size("h")).alias("three"))).alias("at", "w")).where("w.three is not null")
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "digest", "at")
    windows = lines.select(F.xxhash64("w.one.a", "w.two.a", "w.three.a").alias("a"), F.hash("w.one.b", "w.two.b", "w.three.b").alias("b"),
                           place.alias("place"))
    repeated = windows.groupBy("a", "b").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    later = windows.join(repeated, ["a", "b"]).where("place > first")
    cut = (later.select("place.id", "place.digest", F.explode(F.sequence(F.col("place.at"), F.col("place.at") + 2)).alias("at"))
           .groupBy("id", "digest").agg(F.sort_array(F.collect_set("at")).alias("cut"))
           .select(F.col("id").alias(id_name), F.col("digest").alias("cut_digest"), "cut"))

    cut = cut.toDF(id_name, free_name(split.columns, "cut_digest"), free_name(split.columns, "cut"))
    _, cut_digest, cut_lines = (F.col(name) for name in cut.columns)
    joined = split.drop(text_column).join(
        cut, F.col(id_column).eqNullSafe(F.col(id_name)) & (F.col(digest_name) == cut_digest), "left")
    edges = F.arrays_zip(F.concat(F.array(F.lit(-1)), cut_lines).alias("after"),
                         F.concat(cut_lines, F.array(F.size(lines_name))).alias("before"))
    kept = F.flatten(F.transform(edges, lambda e: F.slice(F.col(lines_name), e.after + 2, e.before - e.after - 1)))
    text = F.array_join(F.coalesce(kept, F.col(lines_name)), "\n")
    removed = F.coalesce(F.size(cut_lines), F.lit(0))
    return joined.select(*[text.alias(name) if name == text_column else F.col(name) for name in documents.columns],
                         F.when(cut_lines.isNull(), 0).otherwise(removed).alias(count_column))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents after repeated lines were cut."""
    return without_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
