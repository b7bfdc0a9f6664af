"""Samples documents so that sources, languages and topics get their target shares of words.

The words of the corpus are summed per combination of source, language and topic. Iterative
proportional fitting rakes these sums to the target shares of one column after the other
until they settle. What a combination gained or lost is the factor for its documents.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.llm.frames import free_name
from cabmeter.sources.storage import work_folder

WORD = r"[^\x20\x09-\x0D]+"
CELLS_PER_TASK = 500_000


def text_topic(text: Column) -> Column:
    """A coarse topic for texts without one: ``symbols``, ``note``, ``article`` or ``long read``."""
    signs = F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]"))
    return (F.when(signs * 10 > F.length(text), "symbols").when(F.length(text) < 1_000, "note")
            .when(F.length(text) < 8_000, "article").otherwise("long read"))


def _target_share(name: str, target: dict | None, evenness: float, cells: DataFrame) -> DataFrame:
    """``cells`` with the share that each value of ``name`` is to have, as ``name`` + "_share"."""
    if target is None:
        values = cells.groupBy(name).agg(F.pow(F.sum("words"), F.lit(1 - evenness)).alias("target"))
    else:
        pairs = F.array(*[F.struct(F.lit(value).cast("string").alias(name), F.lit(float(share)).alias("target"))
                          for value, share in target.items()])
        values = cells.groupBy(name).agg(F.sum("words")).select(
            name, F.coalesce(F.aggregate(pairs, F.lit(None).cast("double"), lambda found, p: F.when(
                p[name].eqNullSafe(F.col(name)), p["target"]).otherwise(found)), F.lit(0.0)).alias("target"))
    total = values.agg(F.sum("target").alias("total"))
    values = values.select(F.col(name).alias("value"), (F.col("target") / total.scalar()).alias(f"{name}_share"))
    return cells.join(values, cells[name].eqNullSafe(values["value"])).drop("value")


def _parts(cells: DataFrame) -> int:
    """Cells are few beside documents, so they lie in as few partitions as their number asks for."""
    return -(-cells.count() // CELLS_PER_TASK) or 1


def rake(cells: DataFrame, names: list[str], tolerance: float = 1e-6, most_sweeps: int = 200) -> DataFrame:
    """Fit ``weight`` of the cells to the shares in ``<name>_share`` for each of ``names``.

    Ends once a whole sweep moves less than ``tolerance`` of all weight. If the targets
    contradict each other, because combinations are missing, the columns named last fit best.
    Such targets can settle very slowly: after ``most_sweeps`` a warning tells how much still moves.
    While one partition holds all cells, a sweep needs no shuffle.
    """
    parts = _parts(cells)
    for _ in range(most_sweeps):
        cells = cells.coalesce(parts)
        before = F.col("weight")
        swept = cells.withColumn("held", before)
        for name in names:
            share = F.sum("weight").over(Window.partitionBy(name))
            swept = swept.withColumn("weight", F.when(share > 0, F.col("weight") * F.col(f"{name}_share") / share).otherwise(0.0))
        swept = swept.checkpoint()
        moved = swept.agg(F.sum(F.abs(F.col("weight") - F.col("held")))).first()[0]
        cells = swept.drop("held")
        if moved is None or moved < tolerance:
            return cells
    warnings.warn(f"Target shares not met after {most_sweeps} sweeps: the last one moved {moved:.2g} of all weight")
    return cells


def sample_mixture(documents: DataFrame, targets: dict[str, dict | None], id_column: str = "doc_id",
                   text_column: str = "text", share_of_words: float = 0.5, evenness: float = 0.5, seed: int = 17,
                   probability_column: str = "inclusion_probability", weight_column: str = "sample_weight") -> DataFrame:
    """A sample of ``documents`` in which words are spread over columns as ``targets`` say.

    ``targets`` names the columns to balance, each with the share that its values are to
    have, or with None to pull its present shares towards even ones (``evenness`` 0 leaves
    them, 1 makes them equal). Shares need not sum to 1; values without one are left out. A
    null is a value like any other, None in a target.

    The sample has about ``share_of_words`` of all words. A document is drawn with
    ``inclusion_probability``, by a hash of ``seed``, id and text, so partitioning does not
    matter and repeated rows share their fate. Where the target would ask for a document
    more than once, it is drawn once and ``sample_weight`` is above 1, so weighted words meet
    the targets. Documents without words are never drawn. All columns are kept; columns
    named like the two new ones are replaced.
    """
    documents = documents.drop(probability_column, weight_column)
    names = list(targets)
    keys = [F.col(name).cast("string").alias(f"k{i}") for i, name in enumerate(names)]
    labels = [f"k{i}" for i in range(len(names))]
    cells = (documents.select(*keys, F.regexp_count(text_column, F.lit(WORD)).alias("n"))
             .groupBy(*labels).agg(F.sum("n").cast("double").alias("words")).where("words > 0").checkpoint())
    cells = cells.coalesce(_parts(cells))
    total = cells.agg(F.sum("words").alias("total"))
    cells = cells.withColumn("weight", F.col("words") / total.scalar()).withColumn("present", F.col("weight"))
    for label, name in zip(labels, names):
        cells = _target_share(label, targets[name], evenness, cells)
    wanted = F.col("weight") / F.col("present") * share_of_words
    factors = rake(cells.checkpoint(), labels).select(*labels, wanted.alias("wanted")).where("wanted > 0")

    # Spark knows the size of a written table, so it can spare the documents a shuffle where that is small.
    path = work_folder(documents.sparkSession, "mixture")
    factors.write.parquet(path)
    factors = documents.sparkSession.read.parquet(path)
    factors = factors.toDF(*[free_name(documents.columns, name) for name in factors.columns])
    *cell, wanted_name = factors.columns
    same = reduce(Column.__and__, [documents[name].cast("string").eqNullSafe(F.col(label)) for name, label in zip(names, cell)])
    probability = F.least(F.lit(1.0), F.col(wanted_name))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), documents[id_column], documents[text_column]), 11) / float(1 << 53)
    return (documents.join(factors, same).where((draw < probability) & F.regexp_like(text_column, F.lit(WORD)))
            .select(*[documents[name] for name in documents.columns], probability.alias(probability_column),
                    (F.col(wanted_name) / probability).alias(weight_column)))


def balanced_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of the corpus by words, with sources, languages and topics pulled towards even shares."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("topic", text_topic(F.col("text")))
    return sample_mixture(documents, {"source": None, "lang": None, "topic": None})
