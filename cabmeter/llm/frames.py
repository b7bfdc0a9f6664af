"""Helpers shared by the text operators: free column names, membership filters, checkpoints."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 25


def free_name(taken: list[str], wanted: str) -> str:
    """``wanted``, with underscores in front until no column in ``taken`` bears it in any case."""
    names = {name.lower() for name in taken}
    while wanted.lower() in names:
        wanted = "_" + wanted
    return wanted


def drop_ids(rows: DataFrame, id_column: str, gone: DataFrame) -> DataFrame:
    """``rows`` without those whose id is in the one column of ``gone``; rows with a null id stay."""
    key = free_name(rows.columns, "gone_id")
    return rows.join(gone.toDF(key), rows[id_column] == F.col(key), "left_anti")


def key_filter(keys: DataFrame, key: Column) -> Broadcast:
    """A bit map of fixed size (4 MB) that holds every 64-bit ``key``.

    A key that was put in always tests positive. Others may test positive as well, so
    a join on the key itself follows; the map only spares rows the way to that join.
    """
    slot = F.shiftrightunsigned(key, 64 - FILTER_BITS)
    bits = (keys.select(F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(table)


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit keys test positive in a map of ``key_filter``."""
    slot = keys >> np.uint64(64 - FILTER_BITS)
    word = table.view(np.uint64)[slot >> np.uint64(6)]
    return (word >> (slot & np.uint64(63))) & np.uint64(1) == 1
