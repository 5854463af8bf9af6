"""Placing documents on shards through a permutation-filled lookup table.

Each shard walks the slots of a prime-sized table in an order of its own, and the
shards take turns claiming the next free slot of their order.  Every shard so gets
the same number of slots to within one, and adding or removing a shard moves few
keys besides those it must.  A document's slot is its hashed key modulo the table
size; the table is a fixed-size join side, so placing costs no shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
SHARDS = 256


def _number(name: str, salt: str) -> int:
    return int.from_bytes(hashlib.sha256(f"{salt}:{name}".encode()).digest()[:8], "big")


def slot_owners(shards: list[str], table_size: int = TABLE_SIZE) -> list[int]:
    """For each slot the position of its shard in ``shards``.

    ``table_size`` must be a prime above the number of shards: then every step width
    reaches every slot.  Shard names must be distinct.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("give at least one shard, each name once")
    if table_size <= len(shards) or any(table_size % k == 0 for k in range(2, int(table_size ** 0.5) + 1)):
        raise ValueError(f"table size {table_size} is not a prime above the number of shards")
    at = [_number(s, "offset") % table_size for s in shards]
    step = [_number(s, "skip") % (table_size - 1) + 1 for s in shards]
    owners = [-1] * table_size
    free = table_size
    while free:
        for k in range(len(shards)):
            while owners[at[k]] >= 0:
                at[k] = (at[k] + step[k]) % table_size
            owners[at[k]] = k
            free -= 1
            if not free:
                break
    return owners


def assign_shards(df: DataFrame, shards: list[str], key: str = "doc_id",
                  table_size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` (int) and ``shard`` (string) to every row, after the columns of ``df``.

    Equal keys share a shard, so repeated rows stay together; rows with a null key go by
    the hash of null to one shard.  The input may not already hold columns of these names.
    """
    clash = {"slot", "shard"} & {c.lower() for c in df.columns}
    if clash:
        raise ValueError(f"columns already present: {sorted(clash)}")
    # table_size rows whatever the input: safe to broadcast.
    table = df.sparkSession.createDataFrame(
        [(i, shards[k]) for i, k in enumerate(slot_owners(shards, table_size))], "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(f"`{key}`").cast("string")), F.lit(table_size)).cast("int")
    return (df.withColumn("slot", slot).join(F.broadcast(table), "slot")
            .select(*[F.col(f"`{c}`") for c in df.columns], "slot", "shard"))
