"""Ranked documents against scores computed for every document."""

import collections
import math
import random
import re

import pytest

from cabmeter.llm import ranked_search
from cabmeter.llm.ranked_search import ranked_benchmark_documents, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(documents, items, k):
    counts = [(doc_id, collections.Counter(terms(text))) for doc_id, text in documents]
    counts = [(doc_id, c, c.total()) for doc_id, c in counts if c]
    n_documents, n_terms = len(counts), sum(n for _, _, n in counts)
    holders = collections.Counter(t for _, c, _ in counts for t in c)
    asked = collections.defaultdict(set)
    for item, text in items:
        asked[item].update(terms(text))
    out = []
    for item, wanted in asked.items():
        found = []
        for doc_id, c, n in counts:
            m = 50 + 50 * n * n_documents // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in wanted if t in c)
            if score:
                found.append((-score, doc_id is None, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


def test_shared_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    tables = [[tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
              for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))]
    got = ranked_benchmark_documents(spark, folder)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(*tables, 50)


@pytest.mark.parametrize("cells, item_terms", [(12_000_000, 16_000), (20_000, 40)])
def test_copies_and_odd_rows(spark, monkeypatch, cells, item_terms):
    monkeypatch.setattr(ranked_search, "TREE_CELLS", cells)
    monkeypatch.setattr(ranked_search, "ITEM_TERMS", item_terms)
    draw = random.Random(5)
    names = [f"t{min(int(draw.expovariate(0.02)), 300)}" for _ in range(4000)]
    texts = [" ".join(draw.choices(names, k=draw.choice([1, 8, 60, 200]))) for _ in range(700)]
    texts += [texts[0]] * 300 + [None, "", "!? --", "É é Ü", "T1 t1_T1 " * 3000]
    rows = [(None if i % 97 == 0 else 5000 - i // 2, text) for i, text in enumerate(texts)]
    items = [(i, " ".join(draw.choices(names, k=12)) + "!") for i in range(12)] + [(3, "é t7"), (20, None), (21, "nowhere"), (None, "t1 t2"), (22, texts[0]), (22, texts[0])]
    documents = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, score string, rank int").repartition(3)
    got = ranked_documents(documents, spark.createDataFrame(items, "item_id long, text string"), k=20)
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(rows, items, 20)


def test_empty_tables(spark):
    rows = spark.createDataFrame([("a", "x y")], "doc_id string, text string")
    items = rows.withColumnRenamed("doc_id", "item_id")
    assert ranked_documents(rows.limit(0), items).count() == 0
    assert ranked_documents(rows, items.limit(0)).count() == 0
