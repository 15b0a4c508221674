"""Placing documents on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized
table, and the shards take turns claiming their next free slot. All shards get
the same number of slots, give or take one. The size of the table does not
depend on the shards, so when one is added or removed nearly all documents of
the others stay where they are. A document is placed by one hash and one
look-up in the broadcast table.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.storage import free_name

# A prime. Shares differ by one slot at most: up to 650 shards, that is 1% of a shard.
SLOTS = 65_537


def lookup_table(names: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For every slot, the index in ``names`` of the shard that claimed it."""
    if not names or len(set(names)) < len(names):
        raise ValueError("shards need distinct names, at least one")
    if slots < len(names) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime, and no smaller than that of shards")
    at = [xxhash.xxh64_intdigest(n.encode(), 1) % slots for n in names]
    steps = [xxhash.xxh64_intdigest(n.encode(), 2) % max(slots - 1, 1) + 1 for n in names]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(names)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + steps[shard]) % slots
        owner[at[shard]] = shard
    return owner


def place(docs: DataFrame, names: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``docs`` with the name of its shard in a new column ``shard``.

    A document's place depends on its doc_id alone; documents without one are
    placed by their text, so that they spread as well. Rows that repeat an id
    share its shard. All rows and columns are kept. The broadcast table has
    ``slots`` short rows, whatever the corpus holds.
    """
    owners = lookup_table(names, slots)
    name, slot = free_name(docs, "shard"), free_name(docs, "slot")
    table = docs.sparkSession.range(1).select(F.posexplode(F.split(F.lit(",".join(map(str, owners))), ",")).alias(slot, name))
    table = table.withColumn(name, F.array(*map(F.lit, names))[F.col(name).cast("int")])
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    placed = docs.withColumn(slot, F.pmod(key, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), slot).select(*docs.columns, name)
