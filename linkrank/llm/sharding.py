"""Place documents on shards by a consistent-hash ring with bounded loads.

A load is a document's bytes, or one for every document.

Every shard owns many points (virtual nodes) on a ring. A document goes to the next
point clockwise from its own hash. A shard that has reached its bound takes no more:
what is left goes on clockwise to the next shard with room. So the shards stay level,
and few documents move when shards come or go.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.shared import saved

#: The ring is cut into this many cells. Only their total sizes reach the driver.
CELLS = 1 << 16


def ring(n_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""

    def point(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], "big") % CELLS

    return sorted((point(s, v), s) for s in range(n_shards) for v in range(virtual_nodes))


def fill_ring(
    totals: Sequence[tuple[int, int]], bounds: Sequence[int], virtual_nodes: int
) -> list[tuple[int, int, int]]:
    """Share out the cells: (cell, start of the stretch within the cell's load, shard).

    ``totals`` has (cell, load) in ring order. First each shard takes its own cells, up
    to its bound; then each stretch that overflowed goes on clockwise.
    """
    nodes = ring(len(bounds), virtual_nodes)
    points = [p for p, _ in nodes]
    room = list(bounds)
    placed, overflow = [], []
    for cell, size in totals:
        node = bisect_left(points, cell) % len(nodes)
        shard = nodes[node][1]
        taken = min(size, room[shard])
        room[shard] -= taken
        if taken:
            placed.append((cell, 0, shard))
        if taken < size:
            overflow.append((cell, taken, size, node))
    for cell, start, size, node in overflow:
        while start < size:
            node = (node + 1) % len(nodes)
            shard = nodes[node][1]
            taken = min(size - start, room[shard])
            room[shard] -= taken
            if taken:
                placed.append((cell, start, shard))
            start += taken
    return sorted(placed)


def shard_documents(
    docs: DataFrame, n_shards: int = 16, virtual_nodes: int = 64, load_factor: float = 1.002, level: str = "bytes"
) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) on a shard: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus 1. With ``level`` "rows", the shards' row counts
    are at most one apart, whatever the rows hold. With "bytes", a shard's sizes add up to
    ``load_factor`` times the mean at most, but for documents that cross the end of a
    stretch: half of each may lie beyond. That is level only where a shard holds many
    documents and none is large against it. ``slot`` counts a
    shard's rows from 0 without gaps. A null text counts as an empty one; rows without an
    id are placed by their text. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    place = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")))
    sized = saved(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            place.alias("place"),
        ).withColumn("cell", F.pmod("place", F.lit(CELLS)).cast("int")),
        "shard-sizes",
    )
    load = F.lit(1) if level == "rows" else F.col("size")
    totals = [tuple(r) for r in sized.groupBy("cell").agg(F.sum(load)).orderBy("cell").collect()]
    everything = sum(n for _, n in totals)
    if level == "rows":
        bounds = [(everything + shard) // n_shards for shard in range(n_shards)]
    else:
        bounds = [int(load_factor * everything / n_shards) + 1] * n_shards
    stretches = sized.sparkSession.createDataFrame(
        fill_ring(totals, bounds, virtual_nodes), "of_cell int, start long, shard int"
    )
    by_cell = stretches.groupBy("of_cell").agg(F.sort_array(F.collect_list(F.struct("start", "shard"))).alias("parts"))

    order = Window.partitionBy("cell").orderBy("place", "doc_id", "text_crc32", "size")
    begin = F.sum(load).over(order.rowsBetween(Window.unboundedPreceding, 0)) - load
    placed = (
        sized.withColumns({"begin": begin, "row": F.row_number().over(order)})
        .join(F.broadcast(by_cell), F.col("cell") == F.col("of_cell"))
        .withColumn("part", F.element_at(F.filter("parts", lambda p: p["start"] <= F.col("begin") + load / 2), -1))
        .select("doc_id", "size", "text_crc32", "cell", "row", "part")
    )
    placed = saved(placed, "shard-rows")
    parts = placed.groupBy("cell", "part").agg(F.count("*").alias("n"), F.min("row").alias("first_row"))
    before = Window.partitionBy("part.shard").orderBy("cell", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.struct("cell", "part").alias("at"), "first_row", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )
    slot = F.col("before") + F.col("row") - F.col("first_row")
    return placed.join(F.broadcast(parts), F.struct("cell", "part") == F.col("at")).select(
        "doc_id", "size", "text_crc32", F.col("part.shard").alias("shard"), slot.cast("long").alias("slot")
    )
