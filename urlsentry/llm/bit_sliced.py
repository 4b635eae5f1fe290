"""Exact inner-product search over a bit-sliced index of whole-number vectors.

The index holds, for each block of rows, one bitmap for every bit of every
component.  A query's score of all rows is built with bitmap arithmetic alone:
slices are added, weighted by the query's own bits, into the slices of the
score.  The best rows are then read off from the most significant slice
downward, and ties at the boundary go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 16
#: Queries that are sent to all blocks at a time.
QUERY_ROWS = 4096


def whole_numbers(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """floor(scale * x) of all vectors that have only finite components, and which these are."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.fill_null(vectors.flatten().cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    bad = np.bincount(owner, ~np.isfinite(flat), len(lengths)) > 0
    fine = np.flatnonzero((lengths > 0) & ~bad)
    out = np.zeros((len(fine), int(lengths.max(initial=0))), np.int64)
    place = np.cumsum(~bad & (lengths > 0)) - 1
    inside = ~bad[owner]
    at = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[place[owner[inside]], at[inside]] = np.floor(scale * flat[inside])
    return out, fine


@dataclass
class Slices:
    """Bitmaps [bit, component, 64 rows] of components with ``offset`` added, which makes all of them at least 0."""

    ids: np.ndarray
    bits: np.ndarray
    offset: int


def build_slices(ids: np.ndarray, values: np.ndarray) -> Slices:
    """Index rows in order of their ids, so that the lowest set bit is the smallest id."""
    order = np.argsort(ids, kind="stable")
    ids, values = ids[order], values[order]
    depth = int(np.abs(values).max(initial=0)).bit_length() + 1
    raised = np.zeros((values.shape[1], -(-len(ids) // 64) * 64), np.int64)
    raised[:, :len(ids)] = values.T + (1 << depth - 1)
    bits = [np.packbits((raised >> b & 1).astype(np.uint8), axis=1, bitorder="little").view(np.uint64) for b in range(depth)]
    return Slices(ids, np.stack(bits), 1 << depth - 1)


def add_slices(columns: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Add bitmaps [slice, 64 rows], listed by the power of two that they count for, into one per power."""
    total, power = [], 0
    while any(p >= power for p in columns):
        stack = columns.pop(power, [])
        stack = np.concatenate(stack) if stack else np.zeros((0, 0), np.uint64)
        while len(stack) > 1:
            thirds = len(stack) // 3
            if thirds:
                a, b, c = stack[:thirds], stack[thirds:2 * thirds], stack[2 * thirds:3 * thirds]
                either = a ^ b
                carry, stack = a & b | either & c, np.concatenate((either ^ c, stack[3 * thirds:]))
            else:
                carry, stack = stack[:1] & stack[1:], stack[:1] ^ stack[1:]
            columns.setdefault(power + 1, []).append(carry)
        total.append(stack[0] if len(stack) else None)
        power += 1
    return total


def top_rows(index: Slices, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows of a block, without those whose id is ``own``."""
    depth, dims, words = index.bits.shape
    query = np.pad(query, (0, max(0, dims - len(query))))[:dims]
    size, mirrored = np.abs(query), np.where(query < 0, ~np.uint64(0), np.uint64(0))
    bits = index.bits ^ mirrored[None, :, None]
    columns: dict[int, list[np.ndarray]] = {}
    for digit in range(int(size.max(initial=0)).bit_length()):
        chosen = bits[:, size >> digit & 1 == 1]
        for b in range(depth):
            columns.setdefault(digit + b, []).append(chosen[b])
    total = [np.zeros(words, np.uint64) if s is None else s for s in add_slices(columns)]
    tied = np.packbits(np.pad(index.ids != own, (0, 64 * words - len(index.ids))), bitorder="little").view(np.uint64)
    sure = np.zeros(words, np.uint64)
    for s in reversed(total):
        high = tied & s
        n = int(np.bitwise_count(sure | high).sum())
        if n > k:
            tied = high
        else:
            sure, tied = sure | high, tied & ~s
            if n == k:
                tied = np.zeros(words, np.uint64)
                break
    rows_of = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    best = rows_of(sure)
    best = np.concatenate((best, rows_of(tied)[:k - len(best)]))
    score = sum(((s[best // 64] >> (best % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << p for p, s in enumerate(total)),
                np.zeros(len(best), np.int64))
    # a mirrored component counts as 2 * offset - 1 - raised, any other as raised = value + offset
    negative = int(size[query < 0].sum())
    return index.ids[best], score - int(query.sum()) * index.offset - negative * (2 * index.offset - 1)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest score for each query, exactly.

    Components become floor(scale * x), the score is their inner product.
    Rows: query_id, rank (from 1), vec_id and score; ties go to the smaller id,
    and fewer rows come back if there are fewer.  Vectors that are null or hold
    null or non-finite components take no part; shorter ones count as filled up
    with zeros.  Rows with the query's own id are no candidates, and queries
    that share an id count once.
    """
    spark = vectors.sparkSession
    asked = queries.select(F.col(key).alias("id"), F.col(vector).alias("v")).where("id is not null and v is not null").dropDuplicates(["id"])
    # blocks of queries by a hash, each of bounded size, meet all rows in turn
    blocks = max(1, -(-asked.count() // (QUERY_ROWS // 2)))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).where("id is not null and v is not null")
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not part.num_rows:
            continue
        numbers, fine = whole_numbers(part["v"].chunk(0), scale)
        ids = part["id"].to_numpy()[fine]
        met = rows.mapInArrow(search_blocks(ids, numbers, k, scale), "query_id long, vec_id long, score long")
        found = met if found is None else found.unionByName(met)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, k: int, scale: int):
    """Arrow function: index each block of rows and give every query's best rows in it."""
    def search(ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        index = build_slices(ids, values)
        found = [top_rows(index, q, own, k) for own, q in zip(query_ids.tolist(), queries)]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(query_ids, [len(i) for i, _ in found]).astype(np.int64)),
             pa.array(np.concatenate([np.zeros(0, np.int64), *(i for i, _ in found)])),
             pa.array(np.concatenate([np.zeros(0, np.int64), *(s for _, s in found)]))], ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, values, held = [], [], 0
        for batch in batches:
            numbers, fine = whole_numbers(batch["v"], scale)
            ids.append(batch["id"].to_numpy()[fine])
            values.append(numbers)
            held += len(fine)
            if held >= BLOCK_ROWS:
                yield search(*joined(ids, values))
                ids, values, held = [], [], 0
        if held:
            yield search(*joined(ids, values))

    return run


def joined(ids: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    dims = max(v.shape[1] for v in values)
    return np.concatenate(ids), np.concatenate([np.pad(v, ((0, 0), (0, dims - v.shape[1]))) for v in values])
