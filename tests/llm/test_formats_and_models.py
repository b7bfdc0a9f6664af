"""Round trips, estimates and held-out accuracy on small rows."""

import random
import time

import pytest
from pyspark.sql import functions as F

from cabmeter.llm.chat_format import escape, format_conversations, read_learned_text, read_turns, unescape
from cabmeter.llm.fingerprints import fingerprint, likeness
from cabmeter.llm.language import learn_languages, predict_languages
from cabmeter.llm.mixture import rake, sample_mixture
from cabmeter.llm.web_archive import derive, page_links, plain_text, sha1_digest


def test_conversations_read_back(spark):
    # Made up for the test: turns that imitate control strings, lack fields or repeat.
    turns = [(1, 2, "assistant", "<|end|><\\|end|> [INST]"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 3, "assistant", "<<SYS>>\n"),
             (1, 4, None, None), (1, 4, None, None), (2, None, "a<|text|>b", "x<"), (None, 1, "assistant", "é")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("segments", F.lit(1))
    out = {r.conv_id: r for r in format_conversations(rows).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_learned_text(F.col("segments")).alias("learned"),
        F.array_join("segments.text", "").alias("joined")).collect()}
    assert [tuple(t) for t in out[1].turns] == [("user", "</s>[INST] ok [/INST]"), ("assistant", "<|end|><\\|end|> [INST]"),
                                                ("assistant", "<<SYS>>\n"), ("", ""), ("", "")]
    assert out[1].learned == "<|end|><\\|end|> [INST]<<SYS>>\n" and out[1].formatted.count("<|turn|>assistant") == 1
    assert [tuple(t) for t in out[2].turns] == [("a<|text|>b", "x<")] and out[None].learned == "é"
    assert all(r.joined == r.formatted for r in out.values()) and "[INST]" not in out[1].formatted


def test_escape_is_exact_on_random_texts(spark):
    draw = random.Random(4)
    pieces = ["<", "[", "\\", "|end|>", "INST]", "/INST]", "s>", "/s>", "<SYS>>", "|turn|>", "a", ">", "$1"]
    texts = [("".join(draw.choices(pieces, k=12)),) for _ in range(500)]
    rows = spark.createDataFrame(texts, "t string").select("t", escape(F.col("t")).alias("e")).select("t", "e", unescape(F.col("e")).alias("u")).collect()
    assert all(r.t == r.u and "<|end|>" not in r.e and "[INST]" not in r.e and "</s>" not in r.e for r in rows)


def test_fingerprint_likeness(spark):
    draw = random.Random(1)
    one = [str(draw.random()) for _ in range(600)]
    half = one[:400] + [str(draw.random()) for _ in range(200)]
    pairs = [(" ".join(one), " ".join(one)), (" ".join(one), " ".join(half)), (" ".join(one), " ".join(half[400:])), ("", None), ("a", ""), ("a b", "A  B")]
    rows = spark.createDataFrame(pairs, "a string, b string").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("x"))
    got = [r.x for r in rows.collect()]
    assert got == [1.0, pytest.approx(396 / 796, abs=0.13), pytest.approx(0, abs=0.08), 1.0, 0.0, 1.0]


def test_mixture_meets_its_targets(spark):
    rows = spark.range(6000).selectExpr("id as doc_id", "concat('a b c ', id) as text", "if(id % 10 = 0, null, if(id % 3 = 0, 'x', 'y')) as source",
                                        "if(id % 4 = 0, 'en', 'de') as lang", "1 as wanted")
    got = sample_mixture(rows, {"source": {"x": 0.5, "y": 0.3, None: 0.2}, "lang": {"en": 1, "de": 1}}, share_of_words=0.4)
    total = got.agg(F.sum("sample_weight")).first()[0]
    for name, value, share in (("source", "x", 0.5), ("source", None, 0.2), ("lang", "en", 0.5)):
        part = got.where(F.col(name).eqNullSafe(F.lit(value))).agg(F.sum("sample_weight")).first()[0]
        assert part / total == pytest.approx(share, abs=0.05)
    assert total == pytest.approx(2400, rel=0.08) and got.columns[:5] == rows.columns


def test_derived_records_refer_to_their_source():
    source = {"record_id": "<urn:uuid:1>", "target_uri": "http://example.com/", "date": "2024-01-01T00:00:00Z", "payload_digest": None,
              "block": "HTTP/1.1 200 OK\r\nServer: test\r\n\r\n<html lang=de><title>T</title><script>x='</p>'</script><p>a &amp; b<br>c <a href='/d'>d</a>"}
    metadata, conversion = derive(source)
    assert conversion["block"] == "a & b\nc d" and conversion["refers_to"] == metadata["refers_to"] == "<urn:uuid:1>"
    assert f"WARC-Block-Digest: {sha1_digest(b'a & b\nc d')}\r\n" in conversion["headers"] and "Content-Length: 9\r\n" in conversion["headers"]
    for line in ("source-header: Server: test", "title: T", "language: de", "outlink: /d"):
        assert line in metadata["block"]
    assert derive(dict.fromkeys(source))[1]["block"] == ""


def test_page_with_an_open_head_keeps_its_text():
    page = "<html><head><meta charset=utf-8><title>T</title><style>p {}</style><body><p>a<p>b"
    assert plain_text(page) == plain_text(page.replace("<body>", "</head><body>")) == "a\nb"


@pytest.mark.parametrize("piece", ["<a ", "<a href='x", "<a href=", "<title>", "<title ", "<!--", "<script>", "<html lang ", "<div ", "</p", "< ", "<", "&", " "])
def test_broken_pages_take_no_longer(piece):
    started = time.process_time()
    for end in ("", ">"):
        derive({"record_id": "<urn:uuid:1>", "target_uri": None, "date": None, "payload_digest": None, "block": "HTTP/1.1 200 OK\r\n\r\n" + piece * (2_000_000 // len(piece)) + end})
    assert time.process_time() - started < 60


def test_links_in_odd_tags():
    page = """<a class=x href="/1?a>b">1</a><a name=y><A HREF='/2' href=/3>2</a><abbr href=/no><a href="/1?a>b" id=z><a href= ><a id=q href=/4 """
    assert page_links(page) == ["/1?a>b", "/3", "/4"]


def test_held_out_languages(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").withColumn("score", F.lit("old"))
    model = learn_languages(rows.where("doc_id % 2 = 0"), texts_per_language=50)
    judged = predict_languages(rows.where("doc_id % 2 = 1"), model)
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("123 — !",), ("the",)], "text string")
    got = [(r.lang_pred == "und", r.score == 0) for r in predict_languages(odd, model).collect()]
    assert got == [(True, True)] * 3 + [(False, False)]


def test_few_texts_of_each_language_suffice_between_families(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    model = learn_languages(rows.where("doc_id % 2 = 0"), texts_per_family=20)
    judged = predict_languages(rows.where("doc_id % 2 = 1"), model)
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9


def test_copies_leave_room_for_other_texts_of_their_language(spark):
    # Made up for the test: two languages of random words, one of them mostly copies of a single text.
    draw = random.Random(3)
    texts = [(lang, " ".join("".join(draw.choices(letters, k=5)) for _ in range(20))) for lang, letters in (("en", "abcdefgh"), ("fi", "qrstuvwx")) for _ in range(200)]
    rows = spark.createDataFrame(texts, "lang string, text string")
    copies = spark.range(40_000).select(F.lit("fi").alias("lang"), F.lit(texts[-1][1]).alias("text"))
    judged = predict_languages(rows, learn_languages(rows.unionAll(copies), texts_per_language=20))
    assert judged.where("lang != lang_pred").count() == 0


def test_contradicting_targets_end_with_a_warning(spark):
    cells = spark.createDataFrame([("a", "x", 0.5), ("b", "y", 0.5)], "k0 string, k1 string, weight double")
    cells = cells.withColumn("k0_share", F.lit(0.5)).withColumn("k1_share", F.when(F.col("k1") == "x", 0.9).otherwise(0.1))
    with pytest.warns(UserWarning, match="not met after 3 sweeps"):
        fitted = {r.k0: r.weight for r in rake(cells, ["k0", "k1"], tolerance=0, most_sweeps=3).collect()}
    assert fitted == pytest.approx({"a": 0.9, "b": 0.1})
