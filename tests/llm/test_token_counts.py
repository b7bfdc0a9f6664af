"""Cached token counts against the tokenizer libraries themselves."""

import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cabmeter.llm import token_counts as counts

TEXTS = [None, "", " \n\t ", "Hello  World", "hello world\n", " Hello World", "<|endoftext|>", "a<|endoftext|>b <|ENDOFTEXT|>", "It's 1234é́!",
         "İstanbul ΟΔΟΣ \x85next\x1cpart end", "x" * 50_000, "one two " * 20_000, "\x00 ​ \U0001f600\U0001f600", "Hello  World"]


@pytest.fixture()
def documents(spark):
    rows = [(i if i % 5 else None, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, n_tokens int").repartition(3)


def expected(name, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        pieces = SentencePieceProcessor(model_file=path)
        return [len(pieces.encode(t or "")) for t in texts]
    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("name, by_words", [("word_bpe_49k.json", True), ("word_bpe_49k.json", False),
                                            ("byte_bpe_50k.json", False), ("piece_bpe_32k.model", False)])
def test_counts_are_those_of_the_library(documents, scratch, name, by_words):
    got = counts.token_counts(documents, os.path.join(os.environ["TOKENIZER_DIR"], name), f"{scratch}/cache", by_words=by_words)
    want = [(i if i % 5 else None, len((t or "").encode()), n) for i, (t, n) in enumerate(zip(TEXTS, expected(name, TEXTS)))]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_only_distinct_new_texts_are_encoded(spark, documents, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cache = f"{scratch}/cache"

    def stored():
        return spark.read.schema(counts.CACHE).parquet(cache).count()

    counts.token_counts(documents.where("length(text) < 100"), path, cache, by_words=True)
    first = stored()
    assert first == 8  # spacing does not make a text new, case does
    rows = counts.token_counts(documents, path, cache, by_words=True)
    assert stored() == first + 2 and rows.count() == len(TEXTS)
    counts.token_counts(documents, path, cache, by_words=True)
    assert stored() == first + 2
    # A stored count is used, not computed again; the same text under another tokenizer is.
    marked = spark.createDataFrame([("zzz",)], "text string").withColumn("doc_id", F.lit(1))
    key = marked.select(counts.text_digest(F.col("text"), True).alias("digest"), F.lit(77).cast("long").alias("n_tokens"),
                        F.lit(counts.tokenizer_digest(path, open(path, "rb").read())).alias("tokenizer"))
    key.write.mode("append").partitionBy("tokenizer").parquet(cache)
    assert counts.token_counts(marked, path, cache, by_words=True).first().n_tokens == 77
    other = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert counts.token_counts(marked, other, cache, by_words=True).first().n_tokens < 4


def test_empty_table_and_small_word_memory(spark, documents, scratch, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert counts.token_counts(documents.limit(0), path, f"{scratch}/cache").count() == 0
    monkeypatch.setattr(counts, "WORDS_KEPT", 1)
    texts = [b"a b c", b"d a", b"c d e f a", b""]
    assert list(counts.count_by_words(iter(texts), lambda words: [ord(w) for w in words])) == [294, 197, 499, 0]
