"""Finds benchmark passages inside training documents by winnowing.

Both sides keep, of every six neighbouring runs of eight words, the one with the least
hash. Two texts that share 13 consecutive words keep the same run inside them, so joining
the kept runs misses no shared span; each joined run is then extended over the words on
both sides and counts once 13 words agree. An item of fewer words is one run as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.frames import key_filter, may_hold
from cabmeter.llm.words import NOT_ALPHANUMERIC, Words, lists, minimisers, mix, signed, word_blocks

WINDOW = 13
RUN = 8
MARGIN = WINDOW - RUN
AROUND = WINDOW + MARGIN
RUNS = "array<struct<print: bigint, at: int, size: int, around: array<bigint>>>"


def _prints(words: Words, short_sizes: list[int], items: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions, keys and window sizes of the runs kept; an item keeps a short run only as its whole text."""
    at, hashes = minimisers(words, RUN, MARGIN + 1)
    found = [(at, mix(hashes + np.uint64(WINDOW)), np.full(len(at), WINDOW))]
    for size in short_sizes:
        hashes, fits = words.runs(size)
        if items:
            fits &= np.repeat(words.counts == size, words.counts)
        at = np.flatnonzero(fits)
        found.append((at, mix(hashes[at] + np.uint64(size)), np.full(len(at), size)))
    return tuple(np.concatenate(part) for part in zip(*found))


def _around(words: Words, at: np.ndarray, owner: np.ndarray, outside: int) -> np.ndarray:
    """The words from five before each run to five after it; ``outside`` beyond the text."""
    place = at[:, None] + np.arange(-MARGIN, WINDOW)
    inside = (place >= words.bounds[owner][:, None]) & (place < words.bounds[owner + 1][:, None])
    return np.where(inside, words.hashes[np.clip(place, 0, len(words.hashes) - 1)], np.uint64(outside))


def _print_rows(texts: DataFrame, id_column: str, text_column: str, short_sizes: list[int],
                known=None) -> DataFrame:
    """Per text its id, number of words and kept runs; with ``known``, only runs that may be in it."""
    items = known is None

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in word_blocks(batch.column(1), NOT_ALPHANUMERIC):
                at, keys, sizes = _prints(words, short_sizes, items)
                if not items:
                    keep = may_hold(known.value, keys)
                    at, keys, sizes = at[keep], keys[keep], sizes[keep]
                order = np.argsort(at, kind="stable")
                at, keys, sizes = at[order], keys[order], sizes[order]
                owner = np.searchsorted(words.bounds, at, "right") - 1
                around = _around(words, at, owner, outside=int(items))
                runs = pa.StructArray.from_arrays(
                    [pa.array(signed(keys)), pa.array((at - words.bounds[owner]).astype(np.int32)),
                     pa.array(sizes.astype(np.int32)),
                     lists(signed(around.ravel()), np.full(len(at), AROUND), pa.int64())],
                    names=["print", "at", "size", "around"])
                bounds = np.searchsorted(owner, np.arange(last - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(words.counts),
                     pa.ListArray.from_arrays(pa.array(bounds), runs)], names=["id", "n_words", "runs"])

    schema = f"id {texts.schema[id_column].dataType.simpleString()}, n_words bigint, runs {RUNS}"
    return texts.select(F.col(id_column), F.col(text_column)).mapInArrow(scan, schema)


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grow each joined run to both sides while the words agree; keep those that fill a window."""
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns))
        if batch.num_rows == 0:
            continue
        mine, theirs = (columns[name].flatten().to_numpy().reshape(-1, AROUND) for name in ("around", "item_around"))
        same = mine == theirs
        before = np.cumprod(same[:, :MARGIN][:, ::-1], axis=1).sum(axis=1)
        after = np.cumprod(same[:, MARGIN + RUN:], axis=1).sum(axis=1)
        at, size = columns["at"].to_numpy(), columns["size"].to_numpy()
        whole = size < WINDOW
        start = np.where(whole, at, at - before)
        end = np.where(whole, at + size, at + RUN + after)
        keep = pa.array(whole | (end - start >= WINDOW))
        yield pa.RecordBatch.from_arrays(
            [columns["row"], columns["item"], pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
            names=["row", "item", "start", "end"]).filter(keep)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text",
                   one_in: int = 20) -> DataFrame:
    """How much of each document consists of benchmark passages.

    Words are runs of digits, letters and non-ASCII characters, A-Z lowered. A document
    word is hit if it lies in an occurrence of 13 consecutive words of an item, or of a
    whole shorter item. Returns one row per document row: its id, ``n_words``, ``n_hit``,
    ``items`` (sorted ids, as text, of the items with such an occurrence) and
    ``contaminated`` (some word is hit, and at least one in ``one_in``).

    A null or empty text has no words and is clean. A null id stays null. Repeated rows
    are judged one by one. Items without words hit nothing; items without an id hit words
    but are not listed; repeated items count once. Other columns are ignored.
    """
    sizes = _print_rows(benchmark, item_column, item_text_column, []).where(F.col("n_words").between(1, WINDOW - 1))
    short_sizes = sorted(row.n_words for row in sizes.select("n_words").distinct().collect())
    items = (_print_rows(benchmark, item_column, item_text_column, short_sizes)
             .select(F.col("id").cast("string").alias("item"), F.explode("runs").alias("run"))
             .select("item", "run.print", F.col("run.around").alias("item_around")).distinct())
    known = key_filter(items, F.col("print"))
    scanned = _print_rows(documents, id_column, text_column, short_sizes, known).checkpoint()
    scanned = scanned.withColumn("row", F.monotonically_increasing_id())
    joined = (scanned.select("row", F.explode("runs").alias("run")).select("row", "run.*").join(items, "print")
              .select("row", "item", "at", "size", "around", "item_around"))
    spans = joined.mapInArrow(_extend, "row bigint, item string, start int, end int")
    hits = spans.groupBy("row").agg(F.collect_set("item").alias("items"),
                                    F.collect_set(F.struct("start", "end")).alias("spans"))
    hit_words = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.end - 1))))
    n_hit = F.coalesce(F.size(hit_words), F.lit(0)).cast("long")
    return (scanned.drop("runs").join(hits, "row", "left")
            .select(F.col("id").alias(id_column), "n_words",
                    F.when(F.col("spans").isNull(), F.lit(0)).otherwise(n_hit).cast("long").alias("n_hit"),
                    F.coalesce(F.array_sort("items"), F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged against every benchmark item; the items appear as count and digest."""
    hits = benchmark_hits(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
