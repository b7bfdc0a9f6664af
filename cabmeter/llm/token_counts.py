"""Token counts of documents, with a cache that spares every text a second encoding.

A count is stored under two digests: one of the normalised text and one of the tokenizer's
file and library. Documents are joined to the stored counts on both; of what is missing,
each distinct text is encoded once and its count appended to the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.sources.storage import path_exists, work_folder

CACHE = "digest binary, n_tokens bigint, tokenizer string"
WORDS_KEPT = 1_000_000

Counter = Callable[[list[str]], list[int]]


def load_tokenizer(name: str, model: bytes) -> Counter:
    """Counts the tokens of texts; a ``.model`` file is for sentencepiece, any other for tokenizers."""
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def tokenizer_digest(name: str, model: bytes) -> str:
    """Changes with the tokenizer's file and with the version of the library that reads it."""
    library = "sentencepiece" if name.endswith(".model") else "tokenizers"
    return hashlib.sha256(f"{library} {version(library)}\n".encode() + model).hexdigest()


def count_by_words(texts: Iterator[bytes], count: Counter) -> Iterator[int]:
    """Token counts as sums over the words between white space; each distinct word is encoded once."""
    known: dict[bytes, int] = {}
    for text in texts:
        words = text.split()
        new = list(set(words).difference(known))
        if new:
            if len(known) > WORDS_KEPT:
                known, new = {}, list(set(words))
            known.update(zip(new, count([word.decode() for word in new])))
        yield sum(map(known.__getitem__, words))


def _encode(name: str, model, by_words: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_tokenizer(name, model.value)

        def totals() -> Iterator[tuple[bytes, int]]:
            for batch in batches:
                texts = (value.as_py() for value in batch["text"].cast(pa.large_binary()))
                yield batch["digest"], list(count_by_words(texts, count) if by_words else (count([t.decode()])[0] for t in texts))

        for digests, n_tokens in totals():
            yield pa.RecordBatch.from_arrays([digests, pa.array(n_tokens, pa.int64())], names=["digest", "n_tokens"])

    return encode


def text_digest(text: Column, by_words: bool) -> Column:
    """Digest of a text; with ``by_words``, texts that differ in white space alone share it."""
    if by_words:
        text = F.trim(F.regexp_replace(text, r"[\x09-\x0D\x20]+", " "))
    return F.unhex(F.sha2(text, 256))


def token_counts(documents: DataFrame, tokenizer_path: str, cache_path: str, id_column: str = "doc_id",
                 text_column: str = "text", by_words: bool = False) -> DataFrame:
    """``n_bytes`` (UTF-8) and ``n_tokens`` of every document row, in whole and without special tokens added.

    Counts already in the table at ``cache_path`` are used, new ones are appended to it, so a
    later call encodes only texts it has not met with this tokenizer. Set ``by_words`` for a
    tokenizer that drops white space and never joins what stands on both sides of it: then
    spacing does not matter to the cache, and every distinct word is encoded once per task.

    A null text counts as empty: no bytes, and as many tokens as the tokenizer gives an empty
    text. Repeated rows and null ids get their counts like all others. Other columns are
    ignored. A run that is stopped leaves right counts in the cache or none; the same count
    stored twice does no harm.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, "rb") as file:
        model = file.read()
    tokenizer = tokenizer_digest(tokenizer_path, model)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("id"), text.alias("text"), text_digest(text, by_words).alias("digest"))
    keys = rows.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "digest").checkpoint()

    def stored() -> DataFrame:
        return (spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == tokenizer)
                .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))

    misses = keys.groupBy("digest").agg(F.min("id").alias("holder"))
    if path_exists(spark, cache_path):
        misses = misses.join(stored(), "digest", "left_anti")
    misses = misses.withColumnRenamed("digest", "missing").checkpoint()
    # A text that many documents share is looked up by its one holder, so its rows spread over all tasks.
    texts = rows.join(misses, (F.col("digest") == F.col("missing")) & F.col("id").eqNullSafe(F.col("holder"))).select("digest", "text")
    encoded = texts.mapInArrow(_encode(tokenizer_path, spark.sparkContext.broadcast(model), by_words), "digest binary, n_tokens bigint")
    encoded.withColumn("tokenizer", F.lit(tokenizer)).write.mode("append").partitionBy("tokenizer").parquet(cache_path)
    # Both sides of the join are plain tables, so Spark can split a text that very many documents hold.
    return keys.join(stored().checkpoint(), "digest").select(F.col("id").alias(id_column), "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None,
                          cache_path: str | None = None, most_tokens: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``most_tokens``.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. Give
    a ``cache_path`` to keep the counts between runs; without one the cache is new each time.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), path,
                          cache_path or work_folder(spark, "token-counts"), by_words=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > most_tokens)
