"""Shards of near-equal size: groups of equal texts dealt by longest processing time first."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import numbered, written


def deal(sizes: Iterable[tuple[int, int]], shards: int) -> list[tuple[int, list[int], list[int]]]:
    """Give each group to the least-loaded shard, largest groups first.

    ``sizes`` has (size, number of groups). Groups of one size are alike, so a
    shard takes as many at once as it would one after another. Returns, per
    size, the shards in use and how many groups of that size end with each.
    """
    heap = [(0, shard) for shard in range(shards)]
    dealt = []
    for size, left in sorted(sizes, reverse=True):
        given = [0] * shards
        while left:
            (load, shard), highest = heap[0], max(heap)[0]
            if left >= shards and highest - load <= size:  # level: from here on the shards take turns
                rounds = left // shards
                heap = [(load + rounds * size, shard) for load, shard in heap]
                given = [n + rounds for n in given]
                left -= rounds * shards
                continue
            second = min(heap[1:3])[0] if shards > 1 else load + left * size
            turns = min(left, max(1, -(-(second - load) // size)))
            heapq.heapreplace(heap, (load + turns * size, shard))
            given[shard] += turns
            left -= turns
        used = [shard for shard in range(shards) if given[shard]]
        ends = [sum(given[: shard + 1]) for shard in used]
        dealt.append((size, used, ends))
    return dealt


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, size, text_crc32, shard, slot``.

    A row's size is its UTF-8 bytes plus one; null counts as empty. Rows with
    equal texts stay together, so the shards are as even as the largest group
    allows. ``slot`` numbers the rows of a shard from 0 without gaps.

    Only the number of groups of each size reaches the Spark driver. Different
    sizes add up to no more than all bytes, so there are at most the square
    root of twice the bytes of them: 14 million for 100 TB.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(
        docs.select(
            "doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("digest"),
        ),
        "shard_sizes",
    )
    groups = written(rows.groupBy("digest").agg(F.sum("size").alias("weight")), "shard_groups")
    sizes = groups.groupBy("weight").agg(F.count("*").alias("groups")).toArrow().to_pydict()
    plan = deal(zip(sizes["weight"], sizes["groups"]), shards)
    columns = [pa.array(c, t) for c, t in zip(zip(*plan), (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())))]
    if not plan:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    table = docs.sparkSession.createDataFrame(pa.table(columns, ["weight", "used", "ends"]))
    passed = F.size(F.filter("ends", lambda end: end <= F.col("turn")))
    placed = (
        numbered(groups, ["weight"], F.col("digest"), "turn").join(table, "weight")
        .select("digest", F.get("used", passed).cast("int").alias("shard"))
    )
    sharded = written(rows.join(placed, "digest").drop("digest"), "sharded")
    return numbered(sharded, ["shard"], F.col("doc_id"), "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
