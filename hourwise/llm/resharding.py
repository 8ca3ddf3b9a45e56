"""Changing the number of shards of a dataset while moving as few bytes as possible.

Each present shard is cut into blocks, and the new shards get equal capacities. Blocks flow to shards
along edges that are free where a block lies already and cost its size elsewhere. The cheapest paths are
taken first: blocks stay while their shard has room, and only what is left over moves, the largest
blocks first, to wherever most room is left. No plan of that balance moves fewer bytes, but for parts
of a block. Only shards that lose or gain blocks are written anew.

The number of blocks follows from the number of shards, not from the data, so the plan is made in the
driver. A document too large for a block is one of its own.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.llm.storage import ranked

# An equal share of the bytes is cut into this many blocks.
BLOCKS_PER_SHARD = 1000
# What a row takes beside its text.
ROW_BYTES = 16

_COLUMNS = {"size": "long", "checksum": "long", "was": "int", "shard": "int", "slot": "long"}


def plan(blocks: list[tuple[int, int]], n_shards: int) -> list[int]:
    """The new shard of each block, from (present shard, bytes) of all.

    Present shard k becomes shard k; those from ``n_shards`` on are emptied. A block larger than an equal
    share of what is left gets a shard of its own.
    """
    order = sorted(range(len(blocks)), key=lambda k: (-blocks[k][1], k))
    to = [-1] * len(blocks)
    free, left = set(range(n_shards)), sum(size for _, size in blocks)
    while order and len(free) > 1 and blocks[order[0]][1] * len(free) > left:
        at, size = blocks[order[0]]
        to[order[0]] = at if at in free else min(free)
        free.remove(to[order.pop(0)])
        left -= size
    room = {shard: left / len(free) for shard in free}
    moving = []
    for k in order:
        at, size = blocks[k]
        if room.get(at, -1) >= size:
            to[k] = at
            room[at] -= size
        else:
            moving.append(k)
    heap = [(-space, shard) for shard, space in room.items()]
    heapq.heapify(heap)
    for k in moving:
        space, shard = heap[0]
        to[k] = shard
        heapq.heapreplace(heap, (space + blocks[k][1], shard))
    return to


def reshard(docs: DataFrame, shard: Column, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal ``docs`` into ``n_shards`` shards of nearly equal bytes: (id_col, size, checksum, was, shard, slot).

    ``shard`` names where a row lies at present, such as its file, and ``was`` is the place of that name among
    all. ``size`` is the text's UTF-8 bytes, none if it is null, and ``ROW_BYTES``; ``checksum`` is its CRC-32.
    ``slot`` numbers the rows of a shard from 0 by their ids. Each shard that changes is written to a folder of its
    own, with the whole rows in the column doc; the others are only numbered. Null and repeated ids are rows
    like all others, but rows that repeat id and text stay together.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text).cast("long") + ROW_BYTES).alias("size"),
        F.crc32(text.cast("binary")).alias("checksum"),
        F.xxhash64(id_col, text_col).alias("hash"),
        F.coalesce(shard.cast("string"), F.lit("")).alias("name"),
        F.struct(*docs.columns).alias("doc"),
    )
    present = sorted(map(tuple, rows.groupBy("name").agg(F.sum("size")).collect()))
    if not present:
        return docs.select(id_col, *(F.lit(0).cast(kind).alias(c) for c, kind in _COLUMNS.items()))
    # Larger rows are blocks of their own, at most BLOCKS_PER_SHARD * n_shards; about as many hold the others.
    least = max(1, sum(size for _, size in present) // (BLOCKS_PER_SHARD * n_shards))
    numbers = spark.createDataFrame([(name, was, -(-size // least)) for was, (name, size) in enumerate(present)], "name string, was int, parts long")
    rows = rows.join(F.broadcast(numbers), "name").drop("name")
    rows = rows.withColumn("block", F.when(F.col("size") > least, F.col("hash")).otherwise(F.pmod("hash", "parts"))).drop("hash", "parts")
    blocks = rows.groupBy("was", "block").agg(F.sum("size").alias("size")).toArrow()
    was = blocks.column("was").to_pylist()
    to = plan(list(zip(was, blocks.column("size").to_pylist())), n_shards)
    placed = blocks.drop_columns("size").append_column("shard", pa.array(to, pa.int32()))
    rows = rows.join(F.broadcast(spark.createDataFrame(placed)), ["was", "block"]).drop("block")

    changed = sorted({shard for move in zip(was, to) if move[0] != move[1] for shard in move if shard < n_shards})
    anew = F.col("shard").isin(changed)
    found = ranked(rows.where(anew), "shard", ["id"], "shards", folders=True).drop("doc")
    if len(changed) < n_shards:
        found = found.union(ranked(rows.where(~anew).drop("doc"), "shard", ["id"], "shards").select(found.columns))
    return found.select(F.col("id").alias(id_col), *(F.col("rank" if c == "slot" else c).cast(kind).alias(c) for c, kind in _COLUMNS.items()))
