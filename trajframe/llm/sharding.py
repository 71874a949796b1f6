"""Placement of documents in shards through a lookup table that shards fill in turns.

Every shard prefers the slots of a prime-sized table in an order of its own.  The shards
take turns, each claiming the first slot of its order that is still free, until the table
is full.  All shards so get equally many slots, and if one leaves, most slots stay as
they are.  A document's id names a slot; looking it up takes constant time.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65537
"""A prime, and over a hundred times the number of shards, so that shares differ by under a percent."""


def fill_slots(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """Position in ``shards`` of the owner of each slot; names must differ and be fewer than the slots."""
    if not 0 < len(shards) < slots or len(set(shards)) < len(shards) or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("shards need different names and a larger, prime number of slots")
    digests = [blake2b(name.encode(), digest_size=16).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:], "big") % (slots - 1) + 1 for d in digests]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        owner[at[shard]] = shard
    return np.array(owner)


def place(docs: DataFrame, shards: list[str], slots: int = SLOTS, id_col: str = "doc_id", shard_col: str = "shard") -> DataFrame:
    """The documents with the name of their shard in ``shard_col``, which replaces a column of that name.

    The shard depends on the id alone: copies lie together, and rows without an id share a
    shard.  The table has ``slots`` rows, so sending it to every executor is safe at any
    input size, and documents aren't shuffled.
    """
    owners = docs.sparkSession.createDataFrame([(slot, shards[k]) for slot, k in enumerate(fill_slots(shards, slots).tolist())], "slot long, owner string")
    docs = docs.drop(shard_col)
    slot = F.pmod(F.xxhash64(docs[id_col]), F.lit(slots))
    return docs.join(F.broadcast(owners), slot == owners["slot"]).select(*[docs[c] for c in docs.columns], owners["owner"].alias(shard_col))
