"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from urlsentry.session import new_work_dir

#: Text that one vectorised step holds at a time; a single longer text forms a step of its own.
STEP_BYTES = 4 << 20
#: The same for scoring texts word by word, which takes many times the memory of the text.
SCORED_BYTES = 1 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back, which cuts its lineage."""
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_offset(df: DataFrame, groups: list[str], key: str, weight: Column, out: str) -> DataFrame:
    """Sum of ``weight`` over the rows of the same group that come before each row.

    Rows are dealt into buckets by a hash of ``key``, so a group of any size is
    spread over many tasks.  Bucket sums, one row per group and bucket, give
    each bucket its start.  With a weight of 1 this numbers rows without gaps.
    ``df`` must give the same rows each time it is read, and ``key`` be unique.
    """
    buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets))).withColumn("_weight", weight.cast("long"))
    at = [*groups, "_bucket"]
    before = Window.partitionBy(*groups or [F.lit(0)]).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*at).agg(F.sum("_weight").alias("_sum"))
              .select(*at, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(*at).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.join(starts, at)
            .withColumn(out, F.col("_start") + F.coalesce(F.sum("_weight").over(within), F.lit(0)))
            .select(*df.columns, out))


def release_memory() -> None:
    """Give memory that is free back to the system, as Python workers live on after their task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


def text_steps(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text; nulls become empty texts."""
    try:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            batch = batch.set_column(at, column, pc.fill_null(batch.column(at), ""))
            ends = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False).astype(np.int64))
            start = 0
            while start < batch.num_rows:
                reach = (ends[start - 1] if start else 0) + limit
                stop = max(start + 1, int(np.searchsorted(ends, reach, side="right")))
                yield batch.slice(start, stop - start)
                start = stop
    finally:
        release_memory()


def map_texts(docs: DataFrame, compute: Callable[[pa.Array], Sequence[pa.Array]], found: str, key: str, text: str,
              keep: Callable[[dict[str, pa.Array]], pa.Array] | None = None) -> DataFrame:
    """``key`` of every row and the columns ``found`` that ``compute`` makes of its text.

    ``keep`` tells from these columns which rows to return; a struct ``row``
    then holds the whole input row, so that it needn't be joined again.
    """
    carry = keep is not None
    own = docs.columns.index(text)
    others = [(f"_{k}", c) for k, c in enumerate(docs.columns) if c != text] if carry else []
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("text"), *[F.col(f"`{c}`").alias(name) for name, c in others])
    made = StructType.fromDDL(found)
    schema = StructType([rows.schema["_key"], *made, *[rows.schema[name] for name, _ in others]])
    if carry:
        schema = schema.add(f"_{own}", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if carry:
            batches = (b.append_column(f"_{own}", b["text"]) for b in batches)
        for step in text_steps(batches, limit=SCORED_BYTES):
            values = dict(zip(made.names, compute(step["text"])))
            made_of_step = pa.RecordBatch.from_arrays([values[c] if c in values else step[c] for c in schema.names], schema.names)
            yield made_of_step.filter(keep(values)) if carry else made_of_step

    whole = [F.struct(*[F.col(f"_{k}").alias(c) for k, c in enumerate(docs.columns)]).alias("row")] if carry else []
    return rows.mapInArrow(run, schema).select(F.col("_key").alias(key), *made.names, *whole)


def distinct_items(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct items of all lists, the number of each occurrence's item, and each list's bounds."""
    coded = lists.flatten().dictionary_encode()
    bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))).astype(np.int64)
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), bounds


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of ``length`` items each, one after the other."""
    lengths = lengths.astype(np.int64)
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each pair of neighbouring bounds; 0 where nothing lies between."""
    total = np.concatenate((np.zeros((1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64),
                            np.cumsum(values, axis=0, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]
