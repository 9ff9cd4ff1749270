"""Shards of near-equal bytes by a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring, and every text has a place on it,
so equal texts lie together. A text goes to the next point clockwise; when that shard is
full, it continues clockwise to the next shard with room. A shard holds its even share of
the bytes and `slack` of it more at most, and a changed corpus moves few texts.

The ring is filled in cells, not row by row: 65,536 arcs, of which those holding more than
a thousandth of a shard (a group of copies, say) are divided further by doc_id. The number
of cells is bounded by these constants for any input, so their totals are small enough to
place in order on the driver, largest first, and to broadcast. Rows are then numbered within
their cell, from their cell's offset in its shard.

Null texts count as empty; repeated doc_ids are separate rows; an empty table gives no rows.
When one cell is larger than any free room, the emptiest shard takes it.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerpulse.llm.tables import store

ARCS = 1 << 16
PARTS_PER_SHARD = 1000
POINTS_PER_SHARD = 256


def ring(shards: int, points: int = POINTS_PER_SHARD) -> tuple[list[int], list[list[int]]]:
    """The sorted points on the ring and, for each, the shards met clockwise from there."""
    place = lambda s, v: int.from_bytes(hashlib.sha256(f"{s}/{v}".encode()).digest()[:8], "big")
    owned = sorted((place(s, v), s) for s in range(shards) for v in range(points))
    orders, following = [], list(range(shards))
    for _, shard in reversed(owned * 2):
        following = [shard, *(s for s in following if s != shard)]
        orders.append(following)
    return [p for p, _ in owned], orders[::-1][: len(owned)]


def place_cells(cells: list[tuple[int, int, int, int]], shards: int, slack: float) -> list[tuple[int, int, int, int]]:
    """Place cells (arc, part, bytes, rows); gives (arc, part, shard, rows placed there before)."""
    points, orders = ring(shards)
    room = [sum(c[2] for c in cells) * (1 + slack) / shards] * shards
    filled, placed = [0] * shards, []
    for arc, part, size, rows in sorted(cells, key=lambda c: (-c[2], c[0], c[1])):
        clockwise = orders[bisect_left(points, arc * ((1 << 64) // ARCS)) % len(points)]
        shard = next((s for s in clockwise if size <= room[s]), None)
        if shard is None:
            shard = max(clockwise, key=lambda s: room[s])
        placed.append((arc, part, shard, filled[shard]))
        room[shard] -= size
        filled[shard] += rows
    return placed


def shard_by_bytes(docs: DataFrame, shards: int = 16, slack: float = 0.0003) -> DataFrame:
    """One row per document: doc_id, size (UTF-8 bytes and 1), text_crc32, shard, slot.

    `slot` numbers a shard's rows without gaps from 0.
    """
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    sized = store(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(ARCS)).cast("int").alias("arc"),
        ),
        "sized",
    )
    totals = [F.sum("size").alias("bytes"), F.count("*").alias("rows")]
    arcs = sized.groupBy("arc").agg(*totals).collect()
    all_bytes, all_rows = sum(r.bytes for r in arcs), sum(r.rows for r in arcs)
    parts = [(r.arc, int(PARTS_PER_SHARD * shards * max(r.bytes / all_bytes, r.rows / all_rows)) + 1) for r in arcs]
    heavy = spark.createDataFrame([p for p in parts if p[1] > 1], "arc int, parts int")
    part = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1))).cast("int")
    celled = sized.join(F.broadcast(heavy), "arc", "left").withColumn("part", part).drop("parts")
    cells = [tuple(r) for r in celled.groupBy("arc", "part").agg(*totals).collect()]
    placed = spark.createDataFrame(place_cells(cells, shards, slack), "arc int, part int, shard int, before long")
    within = F.row_number().over(Window.partitionBy("arc", "part").orderBy("doc_id", "size", "text_crc32"))
    return celled.join(F.broadcast(placed), ["arc", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + within - 1).alias("slot")
    )
