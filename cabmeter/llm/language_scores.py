"""Stupid-backoff language-model scores of documents, each against all the others.

Documents are dealt into blocks. A block asks for the corpus counts of its distinct
n-grams; the requests are partitioned by hash, where the counts of all blocks are summed
into the n-gram count table, and what the other blocks hold goes back to each block that
asked. There the counts are joined to the n-grams of each document and summed up. An n-gram
that a third of the documents contain thus appears once per block, not once per document.

Words and pairs of words are counted first. A longer n-gram can stand in two documents only
if each pair inside it does, so a document's other n-grams are never asked for. Requests
travel as sorted arrays, with the gaps between hashes stored byte by byte so that they compress.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.words import WHITE_SPACE, Words, hash_words, mix, text_bytes

BLOCK_CHARS = 6_000_000
#: Characters of text for each length of n-grams that one shard counts.
SHARD_CHARS = 32_000_000
#: Hashes get so many bits more than it takes to number the corpus's n-grams, which leaves fewer
#: than one n-gram in a million with the hash of another.
SPARE_BITS = 21
PAIR = 2


def _grams(words: Words, order: int, bits: int) -> list[np.ndarray]:
    """For n = 1 to ``order`` the hash of the n words that end at each word; 0 where the text is too short."""
    out = []
    place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], words.counts)
    for n in range(1, order + 1):
        values = np.zeros(len(words.hashes), np.uint64)
        runs, _ = words.runs(n)
        values[n - 1:] = runs[: len(runs) - n + 1]
        out.append(np.where(place >= n - 1, mix(values + np.uint64(n)) >> np.uint64(64 - bits) | np.uint64(1), np.uint64(0)))
    return out


def _distinct(grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(np.concatenate(grams), return_counts=True)
    return (keys[1:], counts[1:]) if len(keys) and keys[0] == 0 else (keys, counts)


def _shards(keys: np.ndarray, shards: int, bits: int) -> np.ndarray:
    """Where in the sorted keys each shard begins: shards are equal ranges of hashes."""
    step = (1 << bits) // shards + 1
    return np.searchsorted(keys, np.array([k * step for k in range(shards)], np.uint64)).tolist() + [len(keys)]


def _pack(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _block_words(block: pa.Table) -> tuple[pa.Table, Words]:
    data, offsets = text_bytes(block["text"].combine_chunks())
    return block, hash_words(data, offsets, WHITE_SPACE)


def _requests(block: int, grams: list[np.ndarray], shards: int, bits: int) -> pa.Table:
    """The distinct n-grams of a block with their counts, one row per shard."""
    keys, counts = _distinct(grams)
    edges = _shards(keys, shards, bits)
    full = [k for k in range(shards) if edges[k] < edges[k + 1]]
    parts = [slice(edges[k], edges[k + 1]) for k in full]
    return pa.table({
        "block": pa.array([block] * len(full), pa.int64()), "shard": pa.array(full, pa.int32()),
        "grams": pa.array([_pack(np.diff(keys[part], prepend=np.uint64(0))) for part in parts], pa.binary()),
        "counts": pa.array([_pack(counts[part]) for part in parts], pa.binary())})


def _tally(requests: pa.Table) -> pa.Table:
    """The count table of one shard; each block gets what the others hold, in the order of its request."""
    asked = [np.cumsum(_unpack(x.as_py()), dtype=np.uint64) for x in requests["grams"]]
    counts = np.concatenate([_unpack(x.as_py()) for x in requests["counts"]]).astype(np.int64)
    keys, place = np.unique(np.concatenate(asked), return_inverse=True)
    others = np.bincount(place, weights=counts, minlength=len(keys)).astype(np.int64)[place] - counts
    ends = np.cumsum([len(x) for x in asked])
    return pa.table({"block": requests["block"], "shard": requests["shard"],
                     "others": pa.array([_pack(x) for x in np.split(others, ends[:-1])], pa.binary())})


def _counts_elsewhere(grams: list[np.ndarray], answers: pa.Table, owner: np.ndarray) -> list[np.ndarray]:
    """How often each n-gram occurs outside its own document, by the answers to a block's requests."""
    keys, counts = _distinct(grams)
    if len(keys) == 0:
        return [np.zeros(len(g), np.int64) for g in grams]
    order = np.argsort(answers["shard"].to_numpy())
    totals = counts + np.concatenate([_unpack(answers["others"][int(k)].as_py()) for k in order]).astype(np.int64)
    return [np.where(g > 0, totals[np.minimum(np.searchsorted(keys, g), len(keys) - 1)] - _own_counts(g, owner), 0) for g in grams]


def _worth_asking(grams: list[np.ndarray], pairs: np.ndarray) -> list[np.ndarray]:
    """The n-grams of three words and more in which every pair of words occurs in other documents; 0 for the rest."""
    out, shared = [], pairs > 0
    for longer in grams[PAIR:]:
        shared = (pairs > 0) & np.concatenate([[False], shared[:-1]])
        out.append(np.where(shared, longer, np.uint64(0)))
    return out


def _own_counts(grams: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs in its own text."""
    order = np.argsort(grams, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (grams[order][1:] != grams[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    run = np.cumsum(fresh) - 1
    out = np.empty(len(order), np.int64)
    out[order] = np.bincount(run)[run] if len(run) else 0
    return out


def backoff_scores(grams: list[np.ndarray], counts: list[np.ndarray], words: Words, corpus_words: int,
                   backoff: float) -> np.ndarray:
    """Natural log of the backoff score of every word, from the counts of its n-grams in all texts but its own."""
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    others = np.maximum(corpus_words - words.counts[owner], 1).astype(float)
    score = np.log(np.maximum(counts[0], 1) / others)
    score[counts[0] == 0] += np.log(backoff)
    for n in range(1, len(grams)):
        before = np.concatenate([[0], counts[n - 1][:-1]])
        seen = (counts[n] > 0) & (before > 0)
        score = np.where(seen, np.log(np.maximum(counts[n], 1) / np.maximum(before, 1)), score + np.log(backoff) * (grams[n] > 0))
    return score


def _ask_short(shards: int, bits: int, order: int):
    def ask(block: pa.Table) -> pa.Table:
        return _requests(block["block"][0].as_py(), _grams(_block_words(block)[1], min(order, PAIR), bits), shards, bits)

    return ask


def _ask_long(shards: int, bits: int, order: int):
    def ask(block: pa.Table, answers: pa.Table) -> pa.Table:
        block, words = _block_words(block)
        grams = _grams(words, order, bits)
        owner = np.repeat(np.arange(len(words.counts)), words.counts)
        pairs = _counts_elsewhere(grams[:PAIR], answers, owner)[-1]
        return _requests(block["block"][0].as_py(), _worth_asking(grams, pairs), shards, bits)

    return ask


def _score(bits: int, order: int, corpus_words: int, backoff: float):
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        block, words = _block_words(block)
        sums = np.zeros(len(words.counts))
        if len(words.hashes):
            grams = _grams(words, order, bits)
            owner = np.repeat(np.arange(len(words.counts)), words.counts)
            counts = _counts_elsewhere(grams[:PAIR], answers.filter(~pc.field("long")), owner)
            if order > PAIR:
                counts += _counts_elsewhere(_worth_asking(grams, counts[-1]), answers.filter(pc.field("long")), owner)
            scores = backoff_scores(grams, counts, words, corpus_words, backoff)
            sums = np.diff(np.concatenate([[0], np.cumsum(scores)])[words.bounds])
        mean = np.divide(sums, words.counts, out=np.zeros(len(sums)), where=words.counts > 0)
        return pa.table({"id": block["id"], "n_words": pa.array(words.counts), "log_score": pa.array(sums),
                         "mean_log_score": pa.array(mean, mask=words.counts == 0)})

    return score


def language_scores(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", order: int = 5,
                    backoff: float = 0.4) -> DataFrame:
    """How well the rest of the corpus predicts each document.

    The score of a word is count(n-gram) / count(its first n - 1 words) for the longest
    n-gram of at most ``order`` words that other documents contain, times ``backoff`` for
    each shorter step; a word that no other document contains counts as seen once, with one
    more step. Words are runs of anything but white space, A-Z lowered. Returns one row per
    document row: its id, ``n_words``, ``log_score`` (sum of natural logs) and
    ``mean_log_score`` (per word).

    A null, empty or blank text has score 0 and a null mean. Repeated rows are documents of
    their own, so each predicts the other. Null ids stay null. Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    chars, corpus_words = texts.agg(F.sum(F.length("text")), F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()
    blocks, shards = (max(1, -(-(chars or 0) * times // size)) for times, size in ((1, BLOCK_CHARS), (min(order, PAIR), SHARD_CHARS)))
    bits = min(64, ((corpus_words or 0) * order).bit_length() + SPARE_BITS)
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    requested, answered = "block bigint, shard int, grams binary, counts binary", "block bigint, shard int, others binary"
    short = dealt.groupBy("block").applyInArrow(_ask_short(shards, bits, order), requested).groupBy("shard").applyInArrow(_tally, answered)
    answers = short.withColumn("long", F.lit(False))
    if order > PAIR:
        asked = dealt.groupBy("block").cogroup(short.groupBy("block")).applyInArrow(_ask_long(shards, bits, order), requested)
        answers = answers.unionAll(asked.groupBy("shard").applyInArrow(_tally, answered).withColumn("long", F.lit(True)))
    kind = documents.schema[id_column].dataType.simpleString()
    return (dealt.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(_score(bits, order, corpus_words or 0, backoff),
                          f"id {kind}, n_words bigint, log_score double, mean_log_score double")
            .withColumnRenamed("id", id_column))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored by a three-gram model of all the other documents."""
    return language_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), order=3)
