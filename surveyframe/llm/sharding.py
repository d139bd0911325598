"""Placement of rows on shards by a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized
table, and the shards take turns claiming their next free slot.  Every shard
gets the same number of slots to within one, and when a shard joins or leaves,
few slots change hands.  A key's slot is its hash modulo the table's size, so
placement is one lookup in a small broadcast table: no shuffle, and a hot
source or bucket spreads like any other rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots; a prime, over a hundred times the number of shards in common use.
TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """Index into ``shards`` for each slot.

    ``size`` must be a prime no smaller than the number of shards, which must
    be named differently; the order of the names does not matter to which
    name gets a slot.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards need distinct names, one at least and no more than there are slots")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table's size must be a prime")
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    at, step = {}, {}
    for i in turns:
        digest = hashlib.sha256(shards[i].encode()).digest()
        at[i] = int.from_bytes(digest[:8], "big") % size
        step[i] = int.from_bytes(digest[8:16], "big") % (size - 1) + 1
    table, free = [-1] * size, size
    while True:
        for i in turns:
            while table[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % size
            table[at[i]] = i
            free -= 1
            if not free:
                return table


def slot(key: Column, size: int = TABLE_SIZE) -> Column:
    """Slot of a key; a null key has the slot of the empty string."""
    return F.pmod(F.xxhash64(F.coalesce(key.cast("string"), F.lit(""))), F.lit(size)).cast("int")


def place(df: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """``df``'s key with its slot and shard: columns ``key``, slot, shard.

    Every row gets a shard, repeated keys the same one; an empty table gives
    an empty result.  Other columns of ``df`` are not read.
    """
    table = lookup_table(shards, size)
    names = F.array(*[F.lit(s) for s in shards])
    slots = df.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(",".join(map(str, table))), ",")).alias("slot", "shard")
    )
    slots = slots.select("slot", F.element_at(names, F.col("shard").cast("int") + 1).alias("shard"))
    placed = df.select(F.col(key).alias("key"), slot(F.col(key), size).alias("slot"))
    # the table has a fixed number of slots, so it is always small enough to broadcast
    return placed.join(F.broadcast(slots), "slot").select(F.col("key").alias(key), "slot", "shard")
