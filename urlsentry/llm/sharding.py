"""Shards of near equal size by a k-d tree over what is known of each text.

One distributed aggregation sums up the bytes in each cell of a fixed grid
over the texts' size, alphabet and hash.  The driver splits the cells again and
again along the dimension in which they are widest, at the weighted median,
until each leaf holds one shard's share.  The grid doesn't grow with the data.
Equal texts have equal coordinates and so never part.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlsentry.llm.common import running_offset, stored

#: Cells of the grid along each dimension: doublings of the size, eighths of multi-byte text, text hash.
GRID = {"size_class": 32, "alphabet": 8, "hash": 4096}


def split_cells(cells: np.ndarray, weights: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each cell [cell, dimension].

    An uneven number of shards is split in proportion.  Cells that tie in the
    widest dimension are ordered by the others, the finest first.
    """
    out, open_nodes = np.zeros(len(cells), np.int64), [(np.arange(len(cells)), 0, shards)]
    extent = np.array(list(GRID.values()), float)
    while open_nodes:
        own, first, n = open_nodes.pop()
        if n == 1 or not len(own):
            out[own] = first
            continue
        widest = int(((cells[own].max(0) - cells[own].min(0)) / extent).argmax())
        order = own[np.lexsort((*(cells[own, k] for k in range(cells.shape[1])), cells[own, widest]))]
        total = np.concatenate(([0], np.cumsum(weights[order])))
        low = n // 2
        cut = int(np.abs(total - total[-1] * low / n).argmin())
        open_nodes += [(order[:cut], first, low), (order[cut:], first + low, n - low)]
    return out


def shard_documents(docs: DataFrame, shards: int | None = None, shard_bytes: int = 1 << 30,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal all rows into shards of near equal bytes and number them within each.

    One row for each input row: ``key``, size (UTF-8 bytes of the text plus 8),
    text_crc32, law (``bytes``), shard, slot (from 0, without gaps) and
    grown_shard (null under this law).  Equal texts share a shard, so one of
    many copies may exceed its share.  A null text has no bytes.  Without
    ``shards`` there are as many as ``shard_bytes`` asks for.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    size = F.octet_length(body)
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), (size + 8).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("crc"),
        F.least(F.lit(31), F.floor(F.log2(size + 1))).cast("int").alias("size_class"),
        F.floor(7 * (size - F.length(body)) / F.greatest(size, F.lit(1))).cast("int").alias("alphabet"),
        F.pmod(F.xxhash64(body), F.lit(GRID["hash"])).cast("int").alias("hash")), "sharding")
    cells = rows.groupBy(*GRID).agg(F.sum("size").alias("size")).toPandas()
    count = shards or max(1, -(-int(cells["size"].sum()) // shard_bytes))
    order = np.lexsort([cells[c] for c in GRID])
    cells = cells.iloc[order]
    cells["shard"] = split_cells(cells[list(GRID)].to_numpy(np.int64), cells["size"].to_numpy(np.int64), count)
    tree = spark.createDataFrame(cells[[*GRID, "shard"]], ", ".join(f"{c} int" for c in [*GRID, "shard"]))
    dealt = rows.join(F.broadcast(tree), list(GRID))  # at most as many rows as the grid has cells
    return running_offset(dealt, ["shard"], "row", F.lit(1), "slot").select(
        F.col("key").alias(key), "size", F.col("crc").alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
