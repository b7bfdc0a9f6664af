"""Near-duplicate documents: fast similarity sketches, banding, exact verification.

1. Each document becomes its set of distinct word shingles. Documents with equal sets
   are one class and go on as one.
2. A set's sketch has 256 coordinates. In each round every shingle is thrown at one
   coordinate, and a coordinate keeps the least hash of the first round that reached it;
   late rounds visit the coordinates one by one, so all of them fill, however small the set.
3. Bands of seven coordinates are joined on equality. What meets in a band, directly or
   over others, is a group of candidates.
4. Sets are compared in full, in blocks of bounded size that different tasks work on, and
   each block returns no more links than it has sets. A small group is one block. A large
   group is dealt into blocks in two independent ways, which ties nearly all of its near
   copies together; after that only sets that share a band and are still apart are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.components import connected_components
from cabmeter.llm.frames import key_filter, may_hold
from cabmeter.llm.words import WHITE_SPACE, Words, lists, mix, signed, word_blocks

BINS = 256
ROWS = 7
BANDS = BINS // ROWS
BLOCK_SHINGLES = 500_000
BLOCK_SETS = 500
_SALT = np.uint64(0xA24BAED4963EE407)


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's begin."""
    values, owner = words.shingles(length)
    order = np.argsort(values)
    owner = owner[order].astype(np.uint16 if len(words.counts) < 1 << 16 else np.int64)
    order = order[np.argsort(owner, kind="stable")]
    values, owner = values[order], np.sort(owner, kind="stable")
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[fresh], owner[fresh]
    return values, np.searchsorted(owner, np.arange(len(words.counts) + 1))


def set_keys(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that stand for each set, as two columns; zero for an empty set."""
    keys = []
    for salt in (np.uint64(0x632BE59BD9B4E019), np.uint64(0x9FB21C651E98DF25)):
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mix(values ^ salt), out=sums[1:])
        keys.append(mix(sums[bounds[1:]] - sums[bounds[:-1]]))
    return keys[0], keys[1]


def sketches(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` coordinates per set; equal coordinates show likeness. Empty sets stay unset."""
    unset = np.uint64(0xFFFFFFFFFFFFFFFF)
    sizes = np.diff(bounds)
    out = np.full((len(sizes), BINS), unset)
    open_sets, first, count = np.flatnonzero(sizes), 0, 1
    while len(open_sets) and first < 2 * BINS:
        owner = np.repeat(open_sets, sizes[open_sets])
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(sizes[open_sets]) - sizes[open_sets], sizes[open_sets])
        items = values[bounds[owner] + inner]
        rounds = np.arange(first, min(first + count, 2 * BINS), dtype=np.uint64)[:, None]
        thrown = mix(items[None, :] + (rounds + np.uint64(1)) * _SALT)
        place = np.where(rounds < BINS, thrown & np.uint64(BINS - 1), rounds - np.uint64(BINS)).astype(np.int64)
        keep = (rounds << np.uint64(48)) | (thrown >> np.uint64(16))
        np.minimum.at(out.reshape(-1), (owner[None, :] * BINS + place).ravel(), keep.ravel())
        first, count = first + len(rounds), first + len(rounds)
        open_sets = open_sets[(out[open_sets] == unset).any(axis=1)]
        count = max(1, min(count, 4_000_000 // max(1, int(sizes[open_sets].sum()))))
    return out


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key per set and band of coordinates."""
    used = coordinates[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
    weights = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)
    return mix((mix(used) * weights).sum(axis=2, dtype=np.uint64))


def _features(documents: DataFrame, id_column: str, text_column: str, length: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in word_blocks(batch.column(1), WHITE_SPACE):
                values, bounds = shingle_sets(words, length)
                high, low = set_keys(values, bounds)
                bands = band_keys(sketches(values, bounds))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(bounds)), pa.array(signed(high)),
                     pa.array(signed(low)), lists(signed(bands.ravel()), np.full(len(bands), BANDS), pa.int64())],
                    names=["id", "n_shingles", "set_high", "set_low", "bands"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column), F.col(text_column)).mapInArrow(
        scan, f"id {kind}, n_shingles bigint, set_high bigint, set_low bigint, bands array<bigint>")


def _full_sets(documents: DataFrame, id_column: str, text_column: str, length: int, wanted) -> DataFrame:
    """Full shingle sets of the documents whose set may be in the filter ``wanted``; copies in a block once."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in word_blocks(batch.column(1), WHITE_SPACE):
                values, bounds = shingle_sets(words, length)
                high, low = set_keys(values, bounds)
                rows = np.flatnonzero((np.diff(bounds) > 0) & may_hold(wanted.value, high))
                if len(rows) == 0:
                    continue
                sizes = np.diff(bounds)[rows]
                items = np.concatenate([values[bounds[i]:bounds[i + 1]] for i in rows])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first).take(pa.array(rows)), pa.array(signed(high[rows])),
                     pa.array(signed(low[rows])), lists(signed(items), sizes, pa.int64())],
                    names=["id", "set_high", "set_low", "items"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column), F.col(text_column)).mapInArrow(
        scan, f"id {kind}, set_high bigint, set_low bigint, items array<bigint>")


def common_counts(items: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Size of the intersection of every two sets, which lie one after another in ``items``."""
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(items, kind="stable")
    items, owner = items[order], owner[order]
    fresh = np.ones(len(items), bool)
    fresh[1:] = items[1:] != items[:-1]
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.diff(column, prepend=-1) > 0) - 1
    common = np.zeros((n, n), np.float32)
    width = 2048
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + width, width))
    for k, (a, b) in enumerate(zip(edges, edges[1:])):
        held = np.zeros((n, width), np.float32)
        held[owner[a:b], column[a:b] - k * width] = 1
        common += held @ held.T
    np.fill_diagonal(common, sizes)
    return common


def _links(least_percent: int):
    """Links of one block, thinned to one per set: each set to the least one that it reaches."""
    def links(block: pa.Table) -> pa.Table:
        nodes, keep = np.unique(block["node"].to_numpy(), return_index=True)
        sets = block["items"].combine_chunks().take(pa.array(keep))
        sizes = np.diff(sets.offsets.to_numpy())
        common = common_counts(sets.flatten().to_numpy(), sizes)
        linked = 100 * common >= least_percent * (sizes[:, None] + sizes[None, :] - common)
        label = np.arange(len(nodes))
        while True:
            least = np.array([label[row].min() for row in linked])
            least = least[least]
            if (least == label).all():
                break
            label = least
        tied = np.flatnonzero(label != np.arange(len(nodes)))
        return pa.table({"node": nodes[tied], "other": nodes[label[tied]]})

    return links


def _blocks_for(sets: Column, shingles: Column) -> Column:
    """How many blocks so many sets with so many shingles in total fill."""
    return F.ceil(F.greatest(sets / BLOCK_SETS, shingles / BLOCK_SHINGLES))


def _still_apart(sets: DataFrame, joined: DataFrame) -> DataFrame:
    """Blocks in which every two ``sets`` meet that share a band but no component of ``joined``.

    The largest component of a band needs no comparison within itself, so blocks pair
    the band's other sets with all of its sets.
    """
    placed = (sets.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
              .select("node", "set_high", "set_low", "id", "n_shingles", F.col("component").alias("tied"), F.explode("bands").alias("component")))
    tallies = placed.groupBy("component", "tied").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles"))
    largest = F.max(F.struct("sets", "tied", "shingles"))
    bands = tallies.groupBy("component").agg(
        largest["tied"].alias("largest"), _blocks_for(F.sum("sets"), F.sum("shingles")).alias("parts"),
        _blocks_for(F.sum("sets") - largest["sets"], F.sum("shingles") - largest["shingles"]).alias("others")).where("others > 0")
    own_part, own_other = (F.pmod(F.xxhash64("node"), F.col(parts)) for parts in ("parts", "others"))
    as_any = F.transform(F.sequence(F.lit(0), F.col("others") - 1), lambda i: F.struct(i.cast("int").alias("left"), own_part.alias("right")))
    as_other = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(own_other.cast("int").alias("left"), i.alias("right")))
    blocks = F.when(F.col("tied") == F.col("largest"), as_any).otherwise(F.array_union(as_any, as_other))
    return placed.join(bands, "component").select("node", "set_high", "set_low", "id", "component", F.explode(blocks).alias("block"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, least_percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are alike, directly or over others.

    Words are runs of anything but white space, A-Z lowered; a text with fewer than
    ``shingle_words`` words is one shingle. Two documents are linked if their sets have
    at least ``least_percent`` percent of their union in common. Returns one row per
    document row: its id, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links, its own included) and ``kept`` (whether that is its own).

    A null, empty or blank text has no shingles and is linked with nothing. Repeated rows
    each get the same answer. A row without an id takes part in links but never names a
    component that has ids; if no row of its component has one, ``component_id`` is null
    and ``kept`` true. Other columns are ignored.
    """
    features = _features(documents, id_column, text_column, shingle_words).checkpoint()
    sets = (features.where("n_shingles > 0").groupBy("set_high", "set_low")
            .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
            .checkpoint().withColumn("node", F.monotonically_increasing_id()))

    placed = sets.select("node", F.explode("bands").alias("band"))
    meeting = placed.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    groups = connected_components(placed.join(meeting, "band").where("node > hub").select("node", "hub"))

    members = groups.join(sets.drop("bands"), "node")
    shares = members.groupBy("component").agg(_blocks_for(F.count("*"), F.sum("n_shingles")).alias("parts"))
    members = members.join(shares, "component").checkpoint()
    dealt = F.array(*[F.struct(F.lit(deal).alias("left"), F.pmod(F.xxhash64(F.lit(deal), "node"), "parts").alias("right")) for deal in (0, 1)])
    blocks = members.withColumn("block", F.explode(F.when(F.col("parts") > 1, dealt).otherwise(F.slice(dealt, 1, 1))))

    def links(blocks: DataFrame) -> DataFrame:
        wanted = key_filter(blocks, F.col("set_high"))
        full = _full_sets(documents, id_column, text_column, shingle_words, wanted).alias("full")
        same = ((F.col("full.set_high") == F.col("m.set_high")) & (F.col("full.set_low") == F.col("m.set_low"))
                & F.col("full.id").eqNullSafe(F.col("m.id")))
        return (full.join(blocks.alias("m"), same).select("node", "component", "block.left", "block.right", "items")
                .groupBy("component", "left", "right").applyInArrow(_links(least_percent), "node bigint, other bigint"))

    joined = connected_components(links(blocks))
    apart = _still_apart(sets.join(members.where("parts > 1").select("node"), "node", "left_semi"), joined).checkpoint()
    if not apart.isEmpty():
        joined = connected_components(joined.union(links(apart)))
    named = joined.join(sets.select("node", "set_high", "set_low", "id"), "node")
    names = named.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = (sets.select("node", "set_high", "set_low", F.col("id").alias("own")).join(joined, "node", "left")
               .join(names, "component", "left")
               .select("set_high", "set_low", F.when(F.col("component").isNull(), F.col("own"))
                       .otherwise(F.col("component_id")).alias("component_id")))
    return (features.drop("bands").join(classes, ["set_high", "set_low"], "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 percent in common."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3, least_percent=85)
