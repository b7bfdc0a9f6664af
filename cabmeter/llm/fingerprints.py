"""Compact document fingerprints: one-permutation MinHash with optimal densification.

Every word shingle is hashed once. The top bits choose one of 256 bins and each bin keeps
its least hash. An empty bin borrows from a full one that a fixed random walk finds, the
same walk for every text, so two alike texts borrow alike. Each bin scatters its hash in
its own way, so that a chance match of one hash does not recur in every bin that borrowed
it, and stores the lowest four bits as one hexadecimal digit.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cabmeter.llm.words import WHITE_SPACE, mix, word_blocks

BINS = 256
DIGIT_BITS = 4
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


@lru_cache(maxsize=64)
def _walk(step: int) -> np.ndarray:
    """For every bin the bin that it looks into at this step."""
    return (mix(np.arange(BINS, dtype=np.uint64) + np.uint64(step * BINS + 1)) % np.uint64(BINS)).astype(np.int64)


def fingerprint_digits(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """One row of ``BINS`` digits for each of ``n`` texts; ``owner`` names the text of each shingle."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    least = np.full(n * BINS, empty)
    np.minimum.at(least, owner * BINS + (values >> np.uint64(56)).astype(np.int64), values << np.uint64(8) >> np.uint64(8))
    least = least.reshape(n, BINS)
    filled = least.copy()
    rows, bins = np.nonzero((least == empty) & (least != empty).any(axis=1)[:, None])
    step = 0
    while len(rows):
        found = least[rows, _walk(step)[bins]]
        full = found != empty
        filled[rows[full], bins[full]] = found[full]
        rows, bins, step = rows[~full], bins[~full], step + 1
    scattered = mix(filled + np.arange(1, BINS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return (scattered & np.uint64((1 << DIGIT_BITS) - 1)).astype(np.uint8)


def fingerprint(text: Column, shingle_words: int = 5) -> Column:
    """The fingerprint of a text as 256 hexadecimal digits.

    Words are runs of anything but white space, A-Z lowered; a text with fewer than
    ``shingle_words`` words is one shingle. Equal texts have equal fingerprints. A null,
    empty or blank text has the empty fingerprint.
    """
    @F.arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        parts = []
        for first, last, words in word_blocks(texts, WHITE_SPACE):
            values, owner = words.shingles(shingle_words)
            digits = _DIGITS[fingerprint_digits(values, owner, last - first)]
            lengths = np.where(words.counts > 0, BINS, 0)
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            parts.append(pa.StringArray.from_buffers(last - first, pa.py_buffer(offsets),
                                                     pa.py_buffer(digits[lengths > 0].tobytes())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return prints(text)


@F.arrow_udf(DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """Estimated share of shingles that two texts have in common, from their fingerprints.

    Unlike texts agree in one digit of 16 by chance; the estimate takes that out and stays
    within 0 and 1. Two empty fingerprints give 1, an empty and a full one 0, a null null.
    """
    known = pc.and_(one.is_valid(), other.is_valid()).to_numpy(zero_copy_only=False)
    sizes = [pc.binary_length(side.fill_null("")).to_numpy() for side in (one, other)]
    out = np.where(sizes[0] == sizes[1], 1.0, 0.0)
    both = np.flatnonzero((sizes[0] == BINS) & (sizes[1] == BINS))
    digits = [np.frombuffer("".join(side.take(pa.array(both)).to_pylist()).encode(), np.uint8).reshape(-1, BINS)
              for side in (one, other)]
    chance = 1 / (1 << DIGIT_BITS)
    out[both] = np.clip(((digits[0] == digits[1]).mean(axis=1) - chance) / (1 - chance), 0, 1)
    return pa.array(out, mask=~known)
