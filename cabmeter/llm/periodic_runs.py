"""Finds stretches of text that repeat with a fixed period, by minimisers of several scales.

A scale looks for periods from over half its width to its width. Inside a long enough run
of such a period, the least hashes among neighbouring word runs of that width return at
exactly the period's distance, and equal ones cannot lie closer. So two successive equal
minimisers are a seed; seeds that overlap are joined, and the rest of the run, less than a
window on either side, is compared word by word. Periods too short for minimisers are found
by comparing each word with the one a few words on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.words import Words, blocks, lists, minimisers, mix, text_bytes

#: A run has at least so many words and so many periods; the scales rely on four periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Periods up to this length are compared directly; the first scale begins after it.
SHORT_PERIODS = 8

Found = tuple[np.ndarray, np.ndarray, np.ndarray]


def _direct(words: np.ndarray, period: int) -> Found:
    """Start, end and period of every stretch in which words ``period`` apart are equal."""
    edges = np.flatnonzero(np.diff(words[period:] == words[:-period], prepend=False, append=False))
    start, end = edges[::2], edges[1::2] + period
    return start, end, np.full(len(start), period)


def _agreeing(words: np.ndarray, here: np.ndarray, period: np.ndarray, step: int, most: int) -> np.ndarray:
    """For how many words from ``here`` on, in direction ``step``, the period goes on; ``most`` at most."""
    place = here[:, None] + step * np.arange(most)
    other = place - step * period[:, None]
    inside = (place >= 0) & (place < len(words))
    last = len(words) - 1
    same = inside & (words[np.clip(place, 0, last)] == words[np.clip(other, 0, last)])
    return np.cumprod(same, axis=1).sum(axis=1)


def _seeded(words: np.ndarray, width: int) -> Found:
    """Start, end and period of stretches with a period of more than half ``width`` and at most ``width``."""
    window = width // 2
    at, hashes = minimisers(Words(words, np.array([0, len(words)])), width, window)
    order = np.argsort(hashes, kind="stable")
    at, hashes = at[order], hashes[order]
    period = np.diff(at)
    seeds = (hashes[1:] == hashes[:-1]) & (period > window) & (period <= width)
    at, period = at[:-1][seeds], period[seeds]
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    first = np.ones(len(at), bool)
    first[1:] = (period[1:] != period[:-1]) | (at[1:] > at[:-1] + width)
    start, end, period = at[first], at[np.append(first[1:], True)[: len(at)]] + width + period[first], period[first]
    return start - _agreeing(words, start - 1, period, -1, window), end + _agreeing(words, end, period, 1, window), period


def _is_smallest(run: np.ndarray, period: int) -> bool:
    """Whether a run of several periods has no shorter one, which would have to divide ``period``."""
    return not any(period % parts == 0 and np.array_equal(run[period // parts:], run[: -(period // parts)])
                   for parts in range(2, period + 1))


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of every run in each text, given as arrays of 64-bit word hashes.

    A run is a stretch of words with smallest period p, so that words p apart are equal,
    which no neighbouring word extends and which has at least ``LEAST_PERIODS`` periods and
    ``LEAST_WORDS`` words. Runs are sorted by start, then period.
    """
    ends = mix(np.arange(len(texts), dtype=np.uint64) + np.uint64(0x5851F42D4C957F2D))
    words = np.concatenate([part for text, end in zip(texts, ends) for part in (text, end[None])] or [np.zeros(0, np.uint64)])
    sizes = np.array([len(text) + 1 for text in texts], np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    found = [_direct(words, period) for period in range(1, min(SHORT_PERIODS, len(words) - 1) + 1)]

    longest, width = int(sizes.max(initial=1)) - 1, 2 * SHORT_PERIODS
    rest, place, left = words, np.arange(len(words)), sizes
    while LEAST_PERIODS * (width // 2 + 1) <= longest:
        keep = left > LEAST_PERIODS * (width // 2 + 1)
        mask = np.repeat(keep, left)
        rest, place, left = rest[mask], place[mask], left[keep]
        start, end, period = _seeded(rest, width)
        found.append((place[start], place[end - 1] + 1, period))
        width *= 2

    start, end, period = (np.concatenate(part) for part in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    long_enough = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for s, e, p in sorted(zip(start[long_enough].tolist(), end[long_enough].tolist(), period[long_enough].tolist())):
        if _is_smallest(words[s:e], p):
            text = int(np.searchsorted(bounds, s, "right")) - 1
            runs[text].append((s - int(bounds[text]), e - s, p))
    return [sorted(found, key=lambda run: (run[0], run[2])) for found in runs]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those that a run repeats after its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for first, last in blocks(offsets):
            words = [data[a:b].tobytes().split() for a, b in zip(offsets[first:last], offsets[first + 1:last + 1])]
            hashes = [np.fromiter(map(hash, text), np.int64, len(text)).view(np.uint64) for text in words]
            runs = find_runs(hashes)
            columns = np.array([run for text in runs for run in text], np.int64).reshape(-1, 3)
            structs = pa.StructArray.from_arrays([pa.array(columns[:, k]) for k in range(3)], names=["start", "length", "period"])
            bounds = pa.array(np.concatenate([[0], np.cumsum([len(text) for text in runs])]).astype(np.int32))
            collapsed = pa.array([collapse(*text) for text in zip(words, runs)], pa.binary()).view(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.array([len(text) for text in words], pa.int64()),
                 pa.ListArray.from_arrays(bounds, structs), collapsed], names=["id", "n_words", "runs", "collapsed"])


def periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The periodic runs of every document row, and its text with each run cut to one period.

    Words are runs of anything but white space and must be equal to the letter. Returns the
    id, ``n_words``, ``runs`` (array of ``start``, ``length`` and ``period`` in words, sorted by
    start, then period; runs may overlap) and ``collapsed``: the words joined by single spaces,
    without those that lie in a run after its first period.

    A null, empty or blank text has no words, no runs and an empty collapsed text. Rows are
    judged one by one, so null and repeated ids change nothing. Other columns are ignored.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column), F.col(text_column))
            .mapInArrow(_scan, f"id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
            .withColumnRenamed("id", id_column))


def run_summary(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The longest run of each document, and digests of all its runs and of its collapsed text.

    Takes the rows of ``periodic_runs``. The longest run is the first by start, then period,
    among those of greatest length; without any run its four columns are null.
    """
    longest = F.element_at(F.filter("runs", lambda run: run.length == F.array_max(F.col("runs.length"))), 1)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return (found.withColumn("longest", F.when(F.size("runs") > 0, longest))
            .select(id_column, F.size("runs").cast("long").alias("n_runs"), "longest.*",
                    F.floor(1000 * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
