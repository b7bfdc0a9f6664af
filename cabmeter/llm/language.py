"""Tells the language of a text: first the family, then the language within it.

Linear support vector machines judge the frequencies of hashed three-byte letter groups.
One set of machines separates the language families, one against one, and another set the
languages inside each family, so closely related languages are told apart by machines that
saw nothing else. Machines only choose among learned languages, so each language also has a
profile of its letter groups: a text that its profile explains no better than chance gets no
confidence. Training uses a bounded sample of labelled texts; prediction reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.llm.frames import free_name
from cabmeter.llm.words import blocks, text_bytes

FEATURES = 4096
UNKNOWN = "und"
#: Share that a profile grants to a letter group which its sample lacks.
UNSEEN = 1e-5
#: Language families by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "celtic": ["br", "cy", "ga", "gd"],
    "baltic": ["lt", "lv"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "ky", "tr", "tt", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
_LETTERS = np.zeros(256, np.uint32)
_LETTERS[0x61:0x7B] = np.arange(1, 27)
_LETTERS[0x41:0x5B] = np.arange(1, 27)
_LETTERS[0x80:] = np.arange(27, 155)


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


def letter_groups(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A feature number for every three bytes around a letter, and where each text's begin."""
    letters = _LETTERS[data]
    near = np.zeros((2, len(letters)), np.uint32)
    near[0, 1:], near[1, :-1] = letters[:-1], letters[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(letters))]
    near[0, edges], near[1, edges - 1] = 0, 0
    groups = ((near[0] * np.uint32(155) + letters) * np.uint32(155) + near[1] + np.uint32(1)) * np.uint32(2654435761)
    at = np.flatnonzero(letters)
    return (groups[at] >> np.uint32(20)).astype(np.int64), np.searchsorted(at, offsets)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for first, last in blocks(offsets):
            part = offsets[first:last + 1]
            groups, bounds = letter_groups(data[part[0]:part[-1]], part - part[0])
            sizes = np.diff(bounds)
            for row in np.flatnonzero(sizes):
                counts = np.bincount(groups[bounds[row]:bounds[row + 1]], minlength=FEATURES) / sizes[row]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first + row, 1), pa.array([counts.astype(np.float32)], pa.list_(pa.float32()))],
                    names=["lang", "frequencies"])


@dataclass
class Machine:
    """Separates two labels: a positive margin speaks for ``one``, a negative one for ``other``."""

    one: str
    other: str
    weights: np.ndarray
    bias: float


@dataclass
class LanguageModel:
    """Machines between families and, for each family, between its languages.

    A language's profile holds, for each letter group, the logarithm of how much more often
    it occurs there than if all groups were equally frequent.
    """

    languages: dict[str, list[str]]
    between: list[Machine]
    within: dict[str, list[Machine]]
    profiles: dict[str, np.ndarray]


def separate(frequencies: np.ndarray, sides: np.ndarray, cost: float = 10.0, tolerance: float = 0.01) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine; ``sides`` are 1 and -1.

    Dual coordinate descent on the squared hinge loss, until no step changes much. The products
    of all rows with each other are worked out once, so a step costs one number per row.
    """
    scale = 1 / np.sqrt(frequencies.mean(axis=0) + 1e-4)
    rows = np.hstack([frequencies * scale, np.ones((len(sides), 1))]) * sides[:, None]
    products = rows @ rows.T
    products[np.diag_indices(len(rows))] += 0.5 / cost
    norms, pull, slopes = products.diagonal().tolist(), [0.0] * len(rows), np.full(len(rows), -1.0)
    order, largest = np.random.default_rng(1), np.inf
    while largest > tolerance:
        largest = 0.0
        for i in order.permutation(len(rows)).tolist():
            step = max(pull[i] - slopes.item(i) / norms[i], 0.0) - pull[i]
            if step:
                pull[i] += step
                slopes += step * products[i]
                largest = max(largest, abs(step) * norms[i])
    weights = np.array(pull) @ rows
    return weights[:-1] * scale, float(weights[-1])


def _train(pair: pa.Table) -> pa.Table:
    """The machine of one pair of labels, from the bounded sample of both."""
    one, other = (pair[name][0].as_py() for name in ("one", "other"))
    frequencies = pair["frequencies"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES).astype(float)
    sides = np.where(np.array(pair["label"].to_pylist()) == one, 1.0, -1.0)
    order = np.lexsort((frequencies @ np.arange(FEATURES), sides))
    weights, bias = separate(frequencies[order], sides[order])
    return pa.table({"one": [one], "other": [other], "weights": [weights], "bias": [bias]})


def _profile(texts: pa.Table) -> pa.Table:
    """The profile of one language, from its bounded sample."""
    share = texts["frequencies"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES).mean(axis=0, dtype=float)
    share = (share + UNSEEN) / (1 + UNSEEN * FEATURES)
    return pa.table({"lang": texts["lang"].slice(0, 1), "profile": [np.log(share * FEATURES)]})


def _machines(sample: DataFrame, groups: dict[str, list[str]]) -> dict[str, list[Machine]]:
    """For each group the machines between every two of its labels, trained side by side."""
    pairs = [(group, *pair) for group, labels in groups.items() for pair in combinations(labels, 2)]
    if not pairs:
        return {group: [] for group in groups}
    wanted = F.array(*[F.struct(F.lit(one).alias("one"), F.lit(other).alias("other")) for _, one, other in pairs])
    mine = F.filter(wanted, lambda p: (p.one == F.col("label")) | (p.other == F.col("label")))
    rows = sample.select("label", "frequencies", F.explode(mine).alias("pair")).select("label", "frequencies", "pair.*")
    trained = rows.groupBy("one", "other").applyInArrow(_train, "one string, other string, weights array<double>, bias double")
    found = {(m.one, m.other): Machine(m.one, m.other, np.array(m.weights), m.bias) for m in trained.collect()}
    return {group: [found[pair] for pair in combinations(labels, 2)] for group, labels in groups.items()}


def learn_languages(texts: DataFrame, text_column: str = "text", language_column: str = "lang",
                    texts_per_language: int = 500, texts_per_family: int = 1000, seed: int = 5) -> LanguageModel:
    """Train on at most ``texts_per_language`` texts of each language, chosen by a hash of the text.

    The machines between families see at most ``texts_per_family`` of each, the same number
    of every language in it (one at least), so no machine's rows grow with the number of languages.

    The hash first thins each language to about twice that number of different texts, so that few texts move.
    Rows without a language or without letters teach nothing. Repeated texts of a language
    teach once, so a group of copies can't fill the sample.
    """
    rows = texts.select(F.col(language_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
    rows = rows.where("lang is not null and text is not null")
    drawn = F.xxhash64(F.lit(seed), "text")
    counts = rows.groupBy("lang").agg(F.approx_count_distinct(drawn).alias("texts")).collect()
    share = F.coalesce(*[F.when(F.col("lang") == row.lang, 2.0 * texts_per_language / row.texts) for row in counts], F.lit(0.0))
    few = rows.where(F.shiftrightunsigned(drawn, 11) / float(1 << 53) < share).distinct()
    turn = Window.partitionBy("lang").orderBy(drawn)
    chosen = few.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= texts_per_language)
    family = F.coalesce(*[F.when(F.col("lang").isin(members), name) for name, members in FAMILIES.items()], F.col("lang"))
    sample = chosen.select("lang", "text").mapInArrow(_frequencies, "lang string, frequencies array<float>").checkpoint()
    languages: dict[str, list[str]] = {}
    profiles = {row.lang: np.array(row.profile) for row in sample.groupBy("lang").applyInArrow(
        _profile, "lang string, profile array<double>").orderBy("lang").collect()}
    for language in profiles:
        languages.setdefault(family_of(language), []).append(language)
    label, place = family.alias("label"), F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("frequencies")))
    fair = F.coalesce(*[F.when(F.col("label") == name, max(1, texts_per_family // len(members)))
                        for name, members in languages.items()], F.lit(0))
    mixed = sample.select(label, "frequencies", place.alias("place")).where(F.col("place") <= fair)
    between = _machines(mixed, {"": sorted(languages)})[""]
    return LanguageModel(languages, between, _machines(sample.withColumnRenamed("lang", "label"), languages), profiles)


def _vote(labels: list[str], machines: list[Machine], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text the label with the most confidence over its machines, and that confidence."""
    trust = np.zeros((len(margins), len(labels)))
    for k, machine in enumerate(machines):
        sure = 1 / (1 + np.exp(-2 * np.clip(margins[:, k], -20, 20)))
        trust[:, labels.index(machine.one)] += sure
        trust[:, labels.index(machine.other)] += 1 - sure
    trust = trust / (len(labels) - 1) if len(labels) > 1 else np.ones_like(trust)
    best = trust.argmax(axis=1)
    return best, trust[np.arange(len(best)), best]


def _predict(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language and confidence of each text; unknown without a letter, no confidence if the profile doesn't fit."""
    families = sorted(model.languages)
    sets = [model.between, *(model.within[name] for name in families)]
    machines = [machine for group in sets for machine in group]
    groups, bounds = letter_groups(data, offsets)
    sizes = np.diff(bounds)
    margins = np.zeros((len(sizes), len(machines)))
    for k, machine in enumerate(machines):
        sums = np.concatenate([[0], np.cumsum(machine.weights[groups])])[bounds]
        margins[:, k] = np.diff(sums) / np.maximum(sizes, 1) + machine.bias
    languages, scores = np.full(len(sizes), UNKNOWN, object), np.zeros(len(sizes))
    if families:
        family, sure = _vote(families, model.between, margins[:, : len(model.between)])
        at = len(model.between)
        for k, name in enumerate(families):
            rows = np.flatnonzero((family == k) & (sizes > 0))
            best, within = _vote(model.languages[name], model.within[name], margins[rows, at:at + len(model.within[name])])
            languages[rows] = np.array(model.languages[name], object)[best]
            scores[rows] = sure[rows] * within
            at += len(model.within[name])
        names, rows = sorted(model.profiles), np.flatnonzero(sizes)
        spoken = np.searchsorted(names, languages[rows].astype(str))
        fit = np.stack([model.profiles[name] for name in names])[np.repeat(spoken, sizes[rows]), groups]
        scores[rows[np.diff(np.concatenate([[0], np.cumsum(fit)])[np.concatenate([[0], np.cumsum(sizes[rows])])]) <= 0]] = 0
    ascii_letter = np.diff(np.concatenate([[0], np.cumsum((_LETTERS[data] > 0) & (data < 0x80))])[offsets]) > 0
    for row in np.flatnonzero((sizes > 0) & ~ascii_letter):
        if not any(map(str.isalpha, data[offsets[row]:offsets[row + 1]].tobytes().decode("utf-8", "replace"))):
            languages[row], scores[row] = UNKNOWN, 0
    return languages, scores


def predict_languages(texts: DataFrame, model: LanguageModel, text_column: str = "text",
                      language_column: str = "lang_pred", score_column: str = "score") -> DataFrame:
    """``texts`` with the predicted language of each whole text and a confidence from 0 to 1.

    A null text, or one without any letter, is ``und`` with confidence 0. A text unlike all
    learned languages gets the nearest one, also with confidence 0. Only the text is
    looked at, so repeated rows get the same answer. Columns of the input named like the two
    new ones are replaced.
    """
    texts = texts.drop(language_column, score_column)
    known = texts.sparkSession.sparkContext.broadcast(model)
    answer = free_name(texts.columns, "answer")

    @F.arrow_udf("struct<language: string, score: double>")
    def judge(column: pa.Array) -> pa.Array:
        data, offsets = text_bytes(column)
        found = [_predict(known.value, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in blocks(offsets)]
        languages, scores = (np.concatenate(part) for part in zip(*found)) if found else ([], [])
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], names=["language", "score"])

    judged = texts.withColumn(answer, judge(text_column))
    return judged.select(*texts.columns, F.col(f"{answer}.language").alias(language_column), F.col(f"{answer}.score").alias(score_column))


def held_out(id_column: str = "doc_id") -> Column:
    """Every fifth document by a checksum of its id; these never teach."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from four fifths of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(documents.where(~held_out()))
    return (predict_languages(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
