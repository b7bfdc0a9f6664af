"""Each text operator against a plain version on small rows, odd rows included."""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from cabmeter.llm import language_scores as scores
from cabmeter.llm import near_duplicates as duplicates
from cabmeter.llm.components import connected_components
from cabmeter.llm.decontamination import benchmark_hits
from cabmeter.llm.near_duplicates import near_duplicates
from cabmeter.llm.repeated_lines import without_repeated_lines
from cabmeter.llm.repeated_passages import repeated_passages

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, node string, lines string, run string"


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


def prose(seed, n):
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i * seed) % 997}" for i in range(n))


@pytest.fixture(scope="module")
def texts():
    shared, base = prose(99, 60), prose(1, 120)
    return [base, base, base.replace("w5", "W5") + " end", base + " " + prose(2, 10), prose(3, 80), shared,
            prose(4, 40) + " " + shared + "\n" + prose(5, 40), None, "", " \n\t", "one", "One", "é ß", "the the the the",
            prose(6, 30) + " " + " ".join(shared.split()[:49]), prose(7, 5000)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Texts with ids from 10, and other columns named like inner ones."""
    return spark.createDataFrame([(i + 10, t, "x", "y", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates(documents, texts):
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for _ in label:
        for a in range(len(sets)):
            for b in range(len(sets)):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = by_id(near_duplicates(documents))
    assert [(got[i + 10].n_shingles, got[i + 10].component_id, got[i + 10].kept) for i in range(len(texts))] == [
        (len(s), label[i] + 10, label[i] == i) for i, s in enumerate(sets)]


def test_near_duplicates_in_large_groups(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "BLOCK_SETS", 5)
    draw = random.Random(2)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for changes in [0] * 3 + [1] * 40 + [2] * 60 + [3] * 60:
        w = list(base)
        for _ in range(changes):
            w[draw.randrange(60)] = f"x{draw.randrange(10**9)}"
        texts.append(w)
    sets = [{tuple(w[i:i + 3]) for i in range(58)} for w in texts]
    label = list(range(len(texts)))
    linked = [(a, b) for a in label for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while any(label[a] != label[b] for a, b in linked):
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    got = by_id(near_duplicates(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string"),
                                shingle_words=3, least_percent=85))
    assert [got[i].component_id for i in range(len(texts))] == label and 1 < len(set(label)) < len(texts)


def test_repeated_passages(documents, texts):
    seen = collections.defaultdict(set)
    for i, text in enumerate(texts):
        w = words(text)
        for k in range(len(w) - 49):
            seen[tuple(w[k:k + 50])].add(i)
    want = {}
    for i, text in enumerate(texts):
        w = words(text)
        hit = {x for k in range(len(w) - 49) if len(seen[tuple(w[k:k + 50])]) > 1 for x in range(k, k + 50)}
        if hit:
            want[i + 10] = hit
    got = {d: {x for s in r.repeated for x in range(s.start, s.end)} for d, r in by_id(repeated_passages(documents)).items()}
    assert got == want and len(want) == 6


def test_benchmark_hits(spark, documents, texts):
    alphanumeric = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = [(1, " ".join(prose(99, 60).split()[20:40])), (2, "ONE"), (3, None), (4, ""), (5, "the the"), (5, "é"), (None, "ß")]
    got = by_id(benchmark_hits(documents, spark.createDataFrame(items, "item_id long, text string")))
    for i, text in enumerate(texts):
        w, hit, found = words(text, alphanumeric), set(), set()
        for item, passage in items:
            p = words(passage, alphanumeric)
            n = min(13, len(p))
            windows = {tuple(p[k:k + n]) for k in range(len(p) - n + 1)} if n else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= {str(item)} if item else set()
        r = got[i + 10]
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))


@pytest.mark.parametrize("order", [2, 5])
def test_language_scores_in_several_blocks(documents, texts, monkeypatch, order):
    monkeypatch.setattr(scores, "BLOCK_CHARS", 9000)
    monkeypatch.setattr(scores, "SHARD_CHARS", 7000)
    all_words = [words(t) for t in texts]
    own = [collections.Counter(tuple(w[i:i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in all_words]
    total, size = sum(own, collections.Counter()), sum(map(len, all_words))
    got = by_id(scores.language_scores(documents, order=order))
    for i, w in enumerate(all_words):
        score = 0.0
        for k, word in enumerate(w):
            for back in range(min(order - 1, k), -1, -1):
                gram = tuple(w[k - back:k + 1])
                n, before = (total[g] - own[i][g] for g in (gram, gram[:-1]))
                if back and n and before:
                    score += math.log(n / before)
                    break
                score += math.log(0.4) if back or not n else 0
            else:
                score += math.log(max(n, 1) / (size - len(w)))
        assert got[i + 10].log_score == pytest.approx(score, abs=1e-6) and got[i + 10].n_words == len(w)


def test_language_scores_look_back_four_words(spark):
    rows = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, "x b c d f"), (4, "a y c d f"), (5, "a b z d f")], "doc_id long, text string")
    assert by_id(scores.language_scores(rows))[1].log_score == pytest.approx(math.log(3 / 20 * 2 / 3 * 1 / 2))


def test_repeated_lines(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\ny", "b\nc\nd", "q\nq\nq\nq\nq", "a\nb", None, "", "a\n\n\nb\n\n\nc"]
    rows = spark.createDataFrame([(i, t, "x", "y", None) for i, t in enumerate(texts)], SCHEMA)
    got = by_id(without_repeated_lines(rows))
    assert [got[i].text for i in range(8)] == ["a\nb\nc\nd", "x\ny", "", "q", "a\nb", None, "", "a\n\n\nb\n\n\nc"]
    assert [got[i].removed_lines for i in range(8)] == [0, 3, 3, 4, 0, 0, 0, 0]
    assert without_repeated_lines(rows).columns == [*rows.columns, "removed_lines"]


def test_rows_without_ids_and_repeated_rows(spark):
    text = prose(8, 60)
    rows = spark.createDataFrame([(None, text), (3, text), (3, text), (5, text)], "doc_id long, text string")
    near = near_duplicates(rows).collect()
    assert len(near) == 4 and {r.component_id for r in near} == {3} and sum(r.kept for r in near) == 2
    assert repeated_passages(rows).count() == 4


@pytest.mark.parametrize("operator", [near_duplicates, repeated_passages, without_repeated_lines, scores.language_scores])
def test_empty_table(documents, operator):
    assert operator(documents.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = spark.range(30).selectExpr("id as a", "id + 1 as b").union(spark.range(101, 120).select(F.lit(100).cast("long"), "id"))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {n: 0 for n in range(31)} | {n: 100 for n in range(100, 120)}
