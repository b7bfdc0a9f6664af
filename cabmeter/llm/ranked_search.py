"""Ranks all documents for each item of a query set by the terms they share.

Documents are reduced to the terms that some item asks for, in order of frequency. Sorted by
those terms they form a frequent-pattern tree, in which documents with the same leading terms
lie together. Each subtree knows how often each of its terms occurs at most in one document
and how short its shortest document is, which bounds the score of everything in it. An item is
searched depth first, best bound first; subtrees that can't reach its best documents so far
are skipped. Every task searches the trees of its own documents, and the best of all tasks
are ranked at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.frames import free_name, key_filter, may_hold
from cabmeter.llm.words import NOT_ALPHANUMERIC, lists, signed, word_blocks
from cabmeter.operators.relational import top_k
from cabmeter.sources.storage import work_folder

#: Terms of the items that are searched together, which bounds what is sent to every task.
ITEM_TERMS = 16_000
#: Documents times terms of one tree.
TREE_CELLS = 12_000_000
FANOUT = 24
LEAF = 48


def _term_vectors(texts: DataFrame, id_column: str, text_column: str, known=None) -> DataFrame:
    """Per text its id, number of terms and distinct terms with their counts; with ``known``, only terms that may be in it."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in word_blocks(batch.column(1), NOT_ALPHANUMERIC):
                terms, owner = words.hashes, np.repeat(np.arange(last - first), words.counts)
                if known is not None:
                    keep = may_hold(known.value, terms)
                    terms, owner = terms[keep], owner[keep]
                names, term = np.unique(terms, return_inverse=True)
                cells, counts = np.unique(owner * max(1, len(names)) + term, return_counts=True)
                owner, term = np.divmod(cells, max(1, len(names)))
                sizes = np.bincount(owner, minlength=last - first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(words.counts, pa.int64()),
                     lists(signed(names[term]), sizes, pa.int64()), lists(counts, sizes, pa.int64())],
                    names=["id", "n_terms", "terms", "counts"])

    kind = texts.schema[id_column].dataType.simpleString()
    return texts.select(F.col(id_column), F.col(text_column)).mapInArrow(
        scan, f"id {kind}, n_terms bigint, terms array<bigint>, counts array<bigint>")


def scores(counts: np.ndarray, shortness: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of each row of term counts; it grows with the counts and falls with ``shortness``."""
    counts = counts.astype(np.int64)
    return (1_000_000_000 * counts // (1000 * counts + 20 * shortness[:, None])) @ weights


@dataclass
class Subtrees:
    """Neighbouring subtrees: document ranges, and in each the highest counts and the least ``shortness``."""

    bounds: np.ndarray
    counts: np.ndarray
    shortness: np.ndarray
    below: list[Subtrees | None]


def _branches(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents in order of their terms, and the first term in which each differs from the one before.

    ``counts`` has the most frequent term first, so documents with equal leading terms get together.
    """
    held = np.packbits(counts > 0, axis=1)
    order = np.argsort(held.view(f"S{held.shape[1]}").ravel())[::-1]
    differ = held[order][1:] ^ held[order][:-1]
    byte = (differ != 0).argmax(axis=1)
    bit = 8 - np.frexp(differ[np.arange(len(differ)), byte].astype(float))[1]
    return order, np.concatenate([[0], np.where(differ.any(axis=1), 8 * byte + bit, counts.shape[1])])


def grow(counts: np.ndarray, shortness: np.ndarray, branch: np.ndarray, first: int, last: int) -> Subtrees | None:
    """The subtrees of the documents from ``first`` to ``last``, cut where their terms part earliest."""
    if last - first <= LEAF:
        return None
    inner = branch[first + 1:last]
    cuts = np.argpartition(inner, FANOUT)[:FANOUT] if len(inner) > FANOUT else np.arange(len(inner))
    cuts = np.unique(np.concatenate([[first, (first + last) // 2], cuts + first + 1]))
    bounds = np.append(cuts, last)
    return Subtrees(bounds, np.maximum.reduceat(counts[first:last], cuts - first), np.minimum.reduceat(shortness[first:last], cuts - first),
                    [grow(counts, shortness, branch, a, b) for a, b in zip(bounds, bounds[1:])])


class Tree:
    """Documents in order of their terms, with the subtrees that bound their scores."""

    def __init__(self, counts: np.ndarray, shortness: np.ndarray, place: np.ndarray):
        order, branch = _branches(counts)
        self.counts, self.shortness, self.place = counts[order], shortness[order], place[order]
        self.root = grow(self.counts, self.shortness, branch, 0, len(order))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> list[tuple[int, int]]:
        """(score, place) of the best ``k`` documents that score ``least`` or more; of equal ones those placed first."""
        best = np.zeros((0, 2), np.int64)

        def visit(subtrees: Subtrees | None, first: int, last: int) -> None:
            nonlocal best, least
            if subtrees is None:
                got = scores(self.counts[first:last, terms], self.shortness[first:last], weights)
                good = np.flatnonzero(got >= least)
                if len(good):
                    best = np.concatenate([best, np.column_stack([got[good], self.place[first + good]])])
                    best = best[np.lexsort((best[:, 1], -best[:, 0]))[:k]]
                    least = max(least, int(best[-1, 0])) if len(best) == k else least
                return
            most = scores(subtrees.counts[:, terms], subtrees.shortness, weights)
            for i in np.argsort(-most, kind="stable"):
                if most[i] < least:
                    break
                visit(subtrees.below[i], subtrees.bounds[i], subtrees.bounds[i + 1])

        visit(self.root, 0, len(self.place))
        return [tuple(row) for row in best.tolist()]


def _search(items, documents: int, all_terms: int, k: int):
    """Finds the best ``k`` of a task's documents for each of the items (id, terms, weights)."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, queries = items.value
        size = max(LEAF, TREE_CELLS // max(1, len(vocabulary)))
        best: list[list[tuple]] = [[] for _ in queries]
        kind = None
        for batch in batches:
            kind = batch.schema.field("id").type
            for first in range(0, batch.num_rows, size):
                part = batch.slice(first, size)
                terms, counts = part["terms"].flatten().to_numpy().view(np.uint64), part["counts"].flatten().to_numpy()
                row = np.repeat(np.arange(part.num_rows), part["terms"].value_lengths().to_numpy())
                order = np.argsort(vocabulary)
                column = order[np.minimum(np.searchsorted(vocabulary, terms, sorter=order), len(order) - 1)]
                real = vocabulary[column] == terms
                cells = np.zeros((part.num_rows, len(vocabulary)), np.int64 if counts.max(initial=0) > 1 << 30 else np.int32)
                cells[row[real], column[real]] = counts[real]
                ids = part["id"].take(pc.sort_indices(part["id"], null_placement="at_end"))
                place = np.empty(part.num_rows, np.int64)
                place[pc.sort_indices(part["id"], null_placement="at_end").to_numpy()] = np.arange(part.num_rows)
                tree = Tree(cells, 50 + 50 * part["n_terms"].to_numpy() * documents // all_terms, place)
                for query, (_, terms, weights) in enumerate(queries):
                    held = best[query]
                    found = tree.search(terms, weights, k, -held[-1][0] if len(held) == k else 1)
                    if found:
                        new = [(-score, (doc := ids[at].as_py()) is None, doc) for score, at in found]
                        best[query] = sorted(held + new)[:k]
        rows = [(queries[query][0], doc, -score) for query, held in enumerate(best) for score, _, doc in held]
        if rows:
            item, doc, score = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc, kind), pa.array(score, pa.int64())], names=["item", "id", "score"])

    return search


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text",
                     item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: the item's id, ``rank`` from 1, the document's id and ``score``.

    Terms are runs of digits, letters and non-ASCII characters, A-Z lowered. Rare terms weigh
    more; repeating a term adds ever less, and the less the longer the document. All figures are
    whole numbers, so equal documents score equally; of those, smaller ids come first, null ids
    last. Documents that share no term of weight with an item are not listed for it.

    A null or empty text has no terms, is never found and does not count as a document. Repeated
    rows are ranked one by one. Item rows with the same id, or without one, are one query with
    the terms of all. Other columns are ignored.
    """
    spark = documents.sparkSession
    asked = (_term_vectors(items, item_column, item_text_column)
             .select(F.col("id").alias("item"), F.explode("terms").alias("term")).distinct().checkpoint())
    path = work_folder(spark, "term-vectors")
    _term_vectors(documents, id_column, text_column, key_filter(asked, F.col("term"))).where("n_terms > 0").write.parquet(path)
    vectors = spark.read.parquet(path)
    n_documents, n_terms = vectors.agg(F.count("*"), F.sum("n_terms")).first()

    holders = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("holders"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_documents) + 2) / (2 * F.col("holders") + 1)))
    weighted = asked.join(holders, "term").select("item", "term", "holders", weight.alias("weight")).where("weight > 0").checkpoint()
    blocks = -(-weighted.count() // ITEM_TERMS)
    kinds = [documents.schema[id_column].dataType.simpleString(), items.schema[item_column].dataType.simpleString()]
    found = spark.createDataFrame([], f"item {kinds[1]}, id {kinds[0]}, score bigint")
    for block in range(blocks):
        part = weighted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        sent = spark.sparkContext.broadcast(_queries(part))
        useful = vectors.where(F.size("terms") > 0)
        found = found.unionAll(useful.mapInArrow(_search(sent, n_documents, n_terms, k), found.schema))
    rank, score = free_name([item_column, id_column], "rank"), free_name([item_column, id_column], "score")
    ranked = top_k(found, k, [F.desc("score"), F.asc_nulls_last("id")], ["item"])
    return ranked.select(F.col("item").alias(item_column), F.col("rank").alias(rank), F.col("id").alias(id_column), F.col("score").alias(score))


def _queries(weighted: pa.Table) -> tuple[np.ndarray, list[tuple[object, np.ndarray, np.ndarray]]]:
    """The terms of some items, most frequent first, and per item its id, places in them and weights."""
    terms, place = np.unique(weighted["term"].to_numpy().view(np.uint64), return_inverse=True)
    holders = np.zeros(len(terms), np.int64)
    holders[place] = weighted["holders"].to_numpy()
    order = np.lexsort((terms, -holders))
    column = np.empty(len(terms), np.int64)
    column[order] = np.arange(len(terms))
    items = weighted["item"].to_pylist()
    held: dict[object, list[int]] = {}
    for row, item in enumerate(items):
        held.setdefault(item, []).append(row)
    weights = weighted["weight"].to_numpy()
    return terms[order], [(item, column[place[rows]], weights[rows]) for item, rows in held.items()]


def ranked_benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return ranked_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
