"""Passages that several documents share, found with a sparse suffix array.

1. Of the suffixes of each text only those are kept that start at a minimiser: the least
   hash among neighbouring runs of 16 words. Any 50 words in a row hold such a start, and
   the same words choose the same one.
2. The kept suffixes of the whole corpus are sorted by their first words, and neighbours
   are compared. Suffixes that no other document continues alike drop out.
3. From the suffixes left, matches are extended to the left and right: each run of 50
   words around them is looked up among all such runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.frames import key_filter, may_hold
from cabmeter.llm.words import WHITE_SPACE, Words, hash_words, lists, minimisers, mix, signed, text_bytes, word_blocks
from cabmeter.sources.storage import work_folder

PREFIX = 16


def text_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that stand for the sequence of words of each text."""
    place = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(words.bounds[:-1], words.counts).astype(np.uint64)
    keys = []
    for salt in (np.uint64(0x8CB92BA72F3D8DD7), np.uint64(0xDB4F0B9175AE2165)):
        sums = np.zeros(len(words.hashes) + 1, np.uint64)
        np.cumsum(mix(words.hashes + place * salt + salt), out=sums[1:])
        keys.append(mix(np.diff(sums[words.bounds])))
    return keys[0], keys[1]


def _suffixes(documents: DataFrame, id_column: str, text_column: str, least_words: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in word_blocks(batch.column(1), WHITE_SPACE):
                at, prefix = minimisers(words, PREFIX, least_words - PREFIX + 1)
                bounds = np.searchsorted(at, words.bounds)
                start = at - np.repeat(words.bounds[:-1], np.diff(bounds))
                high, low = text_keys(words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(words.counts), pa.array(signed(high)),
                     pa.array(signed(low)), lists(start, np.diff(bounds), pa.int32()),
                     lists(signed(prefix), np.diff(bounds), pa.int64())],
                    names=["id", "n_words", "text_high", "text_low", "starts", "prefixes"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column), F.col(text_column)).mapInArrow(
        scan, f"id {kind}, n_words bigint, text_high bigint, text_low bigint, starts array<int>, prefixes array<bigint>")


def _shared_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of suffixes in order, those in a run of equal prefixes from several texts.

    A run that touches an end of the batch may go on beyond it, so it stays; the
    extension that follows judges it exactly.
    """
    for batch in batches:
        prefix, node = (batch.column(k).to_numpy() for k in (0, 1))
        if len(prefix) == 0:
            continue
        begins = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
        shared = np.minimum.reduceat(node, begins) < np.maximum.reduceat(node, begins)
        shared[[0, -1]] = True
        yield batch.filter(pa.array(np.repeat(shared, np.diff(np.append(begins, len(prefix)))))).select(["node", "start"])


def _texts(documents: DataFrame, id_column: str, text_column: str, wanted) -> DataFrame:
    """Texts that may be in the filter ``wanted``, with their keys."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in word_blocks(batch.column(1), WHITE_SPACE):
                high, low = text_keys(words)
                rows = np.flatnonzero((words.counts > 0) & may_hold(wanted.value, high))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first).take(pa.array(rows)), pa.array(signed(high[rows])),
                     pa.array(signed(low[rows])), batch.column(1).slice(first, last - first).take(pa.array(rows))],
                    names=["id", "text_high", "text_low", "text"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column), F.col(text_column)).mapInArrow(
        scan, f"id {kind}, text_high bigint, text_low bigint, text string")


def _windows(least_words: int):
    """Every run of ``least_words`` words that holds the first words of a suffix that is left."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data, offsets = text_bytes(batch.column(1).slice(row, 1))
                runs, fits = hash_words(data, offsets, WHITE_SPACE).runs(least_words)
                starts = batch.column(2)[row].values.to_numpy()
                near = np.zeros(len(runs) + 1, np.int64)
                np.add.at(near, np.maximum(starts - (least_words - PREFIX), 0), 1)
                np.add.at(near, starts + 1, -1)
                at = np.flatnonzero(fits & (np.cumsum(near)[:-1] > 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(runs[at])), pa.array(np.full(len(at), batch.column(0)[row].as_py(), np.int64)),
                     pa.array(at.astype(np.int32))], names=["run", "node", "start"])

    return scan


def _spans(starts: Column, length: int) -> Column:
    """Starts of runs as the spans of words that they cover together; no starts, no spans."""
    @F.arrow_udf("array<struct<start: int, end: int>>")
    def merge(column: pa.Array) -> pa.Array:
        owner = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
        values = column.flatten().to_numpy()
        order = np.lexsort((values, owner))
        owner, values = owner[order], values[order]
        opens = np.ones(len(values), bool)
        opens[1:] = (owner[1:] != owner[:-1]) | (values[1:] > values[:-1] + length)
        closes = np.append(opens[1:], True)[: len(values)]
        spans = pa.StructArray.from_arrays([pa.array(values[opens]), pa.array(values[closes] + np.int32(length))], names=["start", "end"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[opens], np.arange(len(column) + 1)).astype(np.int32)), spans)

    return merge(starts)


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      least_words: int = 50) -> DataFrame:
    """Documents that share ``least_words`` or more words in a row with another document.

    Words are runs of anything but white space, A-Z lowered. Returns one row per document
    row with such a passage: its id, ``n_words``, ``repeated`` (spans of words, from
    ``start`` to before ``end``, that occur in another document as well), ``removable``
    (the spans to cut so that one occurrence of each passage stays in the corpus) and
    ``n_repeated`` (words in ``repeated``).

    Documents with the same words repeat each other as a whole; the one with the smallest
    id keeps its text, and all rows of that id do. A passage that recurs within a single
    document only is not reported. Null, empty and shorter texts share nothing. Null ids
    stay null and come last when one copy is to stay. Other columns are ignored.
    """
    scanned = _suffixes(documents, id_column, text_column, least_words).where(F.col("n_words") >= least_words).checkpoint()
    texts = (scanned.groupBy("text_high", "text_low")
             .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("starts").alias("starts"),
                  F.first("prefixes").alias("prefixes"))
             .checkpoint().withColumn("node", F.monotonically_increasing_id()))
    suffixes = (texts.select("node", F.explode(F.arrays_zip("prefixes", "starts")).alias("s"))
                .select(F.col("s.prefixes").alias("prefix"), "node", F.col("s.starts").alias("start")).checkpoint())
    order = ["prefix", "node", "start"]
    left = (suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_shared_neighbours, "node bigint, start int")
            .groupBy("node").agg(F.collect_list("start").alias("starts")))
    left = left.join(texts.select("node", "id", "text_high", "text_low"), "node").checkpoint()

    wanted = key_filter(left, F.col("text_high"))
    full = (_texts(documents, id_column, text_column, wanted).alias("full")
            .join(left.alias("l"), (F.col("full.text_high") == F.col("l.text_high"))
                  & (F.col("full.text_low") == F.col("l.text_low")) & F.col("full.id").eqNullSafe(F.col("l.id"))))
    path = work_folder(documents.sparkSession, "word-runs")
    full.select("node", "full.text", "starts").mapInArrow(_windows(least_words), "run bigint, node bigint, start int").write.parquet(path)
    runs = documents.sparkSession.read.parquet(path)
    # Both sides of the join are plain tables, so Spark can split a run that very many documents hold.
    shared = runs.groupBy("run").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last").checkpoint()
    spans = (runs.join(shared, "run").groupBy("node")
             .agg(F.collect_set("start").alias("all"), F.collect_set(F.when(F.col("node") > F.col("first"), F.col("start"))).alias("later"))
             .select("node", _spans("all", least_words).alias("repeated"), _spans("later", least_words).alias("removable")))

    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").cast("int").alias("end")))
    found = texts.select("text_high", "text_low", F.col("id").alias("keeper"), "copies", "node").join(spans, "node", "left")
    return (scanned.select("id", "n_words", "text_high", "text_low")
            .join(found.where("copies > 1 or repeated is not null"), ["text_high", "text_low"])
            .select(F.col("id").alias(id_column), "n_words",
                    F.when(F.col("copies") > 1, whole).otherwise(F.col("repeated")).alias("repeated"),
                    F.when(F.col("id").eqNullSafe(F.col("keeper")), F.coalesce("removable", F.slice(whole, 1, 0)))
                    .otherwise(whole).alias("removable"))
            .withColumn("n_repeated", F.aggregate("repeated", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)))


def documents_with_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that share 50 or more words in a row with another one."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
