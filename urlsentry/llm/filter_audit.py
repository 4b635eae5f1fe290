"""What each quality filter removes, alone and after others, in every order.

Failing rows are kept as posting lists: per part of the table and range of
ids, one sorted list for each filter.  Merging lists gives the size of every
union of filters, and any order's counts are differences of such sizes.  Ranges
are cut by size, so a part that holds most rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlsentry.llm.common import SCORED_BYTES, stored, text_steps

UPPER = bytes(range(ord("A"), ord("Z") + 1))
#: Filters of whole texts: too short, too repetitive, too many capitals, markup signs, copy of an earlier text.
TEXT_FILTERS = "ABCDE"

FILTER_ORDERS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failing AS (
    SELECT part, doc_id,
           (len(words) < 50)::int
           + 2 * (100 * len(list_distinct(words)) < 65 * len(words))::int
           + 4 * (100 * (length(t) - length(regexp_replace(t, '[A-Z]', '', 'g'))) > 5 * length(t))::int
           + 8 * regexp_matches(t, '[#$%&*|]')::int
           + 16 * (doc_id > min(doc_id) OVER (PARTITION BY t))::int AS mask
    FROM texts
), masks AS (
    SELECT part, mask, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
    FROM failing LEFT JOIN labels USING (doc_id) GROUP BY part, mask
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT filter_order, step::int AS step, 1 << (ascii(filter_order[step]) - 65) AS own,
           coalesce(list_sum([1 << (ascii(filter_order[i]) - 65) FOR i IN range(1, step)]), 0)::int AS earlier
    FROM orders, range(1, 6) r(step)
), counts AS (
    SELECT part, filter_order, step, own,
           coalesce(sum(n) FILTER (mask & (earlier | own) = 0), 0)::bigint AS kept,
           coalesce(sum(n) FILTER (mask & own > 0 AND mask & earlier = 0), 0)::bigint AS removed,
           coalesce(sum(n) FILTER (mask & own > 0 AND mask & earlier > 0), 0)::bigint AS redundant,
           coalesce(sum(n) FILTER (mask = own), 0)::bigint AS unique_fails,
           coalesce(sum(good) FILTER (mask & own > 0 AND mask & earlier = 0), 0)::bigint AS good_lost,
           coalesce(sum(toxic) FILTER (mask & own > 0 AND mask & earlier = 0), 0)::bigint AS toxic_lost
    FROM masks, steps GROUP BY part, filter_order, step, own, earlier
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, own))::bigint AS shapley
FROM counts
"""


def check_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``id``, ``part`` and one boolean column for each of ``TEXT_FILTERS``: whether the text fails it.

    Null texts count as empty and null parts as the empty string.  A row
    without an id is neither a copy of another row nor the first of its text.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in text_steps(batches, limit=SCORED_BYTES):
            texts = step["text"]
            raw = texts.cast(pa.binary()).to_pylist()
            words, distinct = np.array([(len(w), len(set(w))) for w in map(bytes.split, raw)]).T
            capitals = np.array([len(t) - len(t.translate(None, UPPER)) for t in raw])
            yield pa.RecordBatch.from_arrays([
                step["id"], step["part"], pa.array([blake2b(t, digest_size=20).digest() for t in raw]),
                pa.array(words < 50), pa.array(100 * distinct < 65 * words),
                pa.array(100 * capitals > 5 * pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)),
                pc.match_substring_regex(texts, "[#$%&*|]")], ["id", "part", "digest", *"ABCD"])

    id_type = rows.schema["id"].dataType.simpleString()
    checked = stored(rows.mapInArrow(run, f"id {id_type}, part string, digest binary, A boolean, B boolean, C boolean, D boolean"), "checked")
    first = checked.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    return checked.join(first, ["digest", "id"], "left").select(
        "id", "part", *"ABCD", (F.isnull("first") & F.isnotnull("id")).alias("E"))


def posting_lists(rows: DataFrame, filters: list[str], marks: list[str]) -> DataFrame:
    """Sorted lists of failing and marked rows, one row per part and range of ids.

    ``rows`` has ``id``, ``part`` and boolean columns; null counts as false.
    ``ids`` holds a range's ids in order, and each list the places in it of
    the rows that fail a filter or carry a mark, so repeated ids stay apart.
    """
    names = [*filters, *marks]
    flags = [F.coalesce(F.col(f"`{c}`").cast("boolean"), F.lit(False)).alias(f"_{k}") for k, c in enumerate(names)]
    ordered = rows.select("part", "id", *flags).repartitionByRange("part", "id").sortWithinPartitions("part", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = batch["part"].dictionary_encode()
            codes = parts.indices.to_numpy(zero_copy_only=False)
            bounds = np.concatenate(([0], np.flatnonzero(np.diff(codes)) + 1, [len(codes)]))
            columns = [parts.dictionary.take(pa.array(codes[bounds[:-1]])), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), batch["id"])]
            for k in range(len(names)):
                failing = np.flatnonzero(batch[f"_{k}"].to_numpy(zero_copy_only=False))
                starts = np.searchsorted(failing, bounds)
                places = failing - np.repeat(bounds[:-1], np.diff(starts))
                columns.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(places, pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["part", "ids", *[f"_{k}" for k in range(len(names))]])

    id_type = rows.schema["id"].dataType.simpleString()
    lists = ordered.mapInArrow(run, ", ".join(["part string", f"ids array<{id_type}>", *[f"_{k} array<int>" for k in range(len(names))]]))
    return lists.select("part", "ids", F.struct(*[F.col(f"_{k}").alias(c) for k, c in enumerate(names)]).alias("lists"))


def places_of(longer: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each item of ``shorter`` gallops to in ``longer``, both sorted, and whether it is there already."""
    at = np.searchsorted(longer, shorter)
    there = np.zeros(len(shorter), bool)
    inside = at < len(longer)
    there[inside] = longer[at[inside]] == shorter[inside]
    return at, there


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of two sorted lists."""
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    at, there = places_of(longer, shorter)
    return np.insert(longer, at[~there], shorter[~there])


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """Number of items that two sorted lists have in common."""
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    return int(places_of(longer, shorter)[1].sum())


def union_sizes(lists: DataFrame) -> DataFrame:
    """Rows of each part, and for every set of filters (bit k: filter k) how many rows fail any, marked ones apart.

    The last field names of ``lists`` are marks: ``sizes`` holds, at a set's
    number, an array of the union's size and its share of each mark.
    """
    names = lists.schema["lists"].dataType.names
    marks = [c for c in names if c.startswith("mark_")]
    filters = [c for c in names if c not in marks]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part, ids, own in zip(*(batch[c].to_pylist() for c in ("part", "n", "lists"))):
                postings = [np.array(own[c], np.int64) for c in filters]
                marked = [np.array(own[c], np.int64) for c in marks]
                unions = [np.zeros(0, np.int64)]
                for chosen in range(1, 1 << len(filters)):
                    lowest = (chosen & -chosen).bit_length() - 1
                    unions.append(merged(unions[chosen & (chosen - 1)], postings[lowest]))
                found += [(part, 0 if chosen else ids, chosen, [len(union), *(shared(union, m) for m in marked)])
                          for chosen, union in enumerate(unions)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], ["part", "n", "chosen", "sizes"])

    kinds = [pa.string(), pa.int64(), pa.int32(), pa.list_(pa.int64())]
    sizes = lists.select("part", F.size("ids").alias("n"), "lists").mapInArrow(run, "part string, n long, chosen int, sizes array<long>")
    summed = sizes.groupBy("part", "chosen").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("sizes", F.lit(k))) for k in range(1 + len(marks))]).alias("sizes"))
    return summed.groupBy("part").agg(
        F.sum("n").alias("n_rows"),
        F.transform(F.array_sort(F.collect_list(F.struct("chosen", "sizes"))), lambda x: x["sizes"]).alias("sizes"))


def audit_filters(rows: DataFrame, filters: str, marks: dict[str, str]) -> DataFrame:
    """What every filter removes at its step of every order, per part of ``rows``.

    ``rows`` has ``id``, ``part`` and a boolean column for each letter of
    ``filters``; ``marks`` gives boolean columns of rows worth watching and the
    names under which their losses are counted.  Returns per part,
    ``filter_order`` and ``step``: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing, but removed earlier), ``unique_fails`` (failing no
    other filter), a count for each mark, and ``shapley`` (removed over all
    orders).  An empty table has no parts and gives no rows.
    """
    renamed = rows.select("id", "part", *filters, *[F.col(c).alias(f"mark_{c}") for c in marks])
    sizes = union_sizes(posting_lists(renamed, list(filters), [f"mark_{c}" for c in marks]))
    everything = (1 << len(filters)) - 1

    def size(chosen: Column, which: int = 0) -> Column:
        return F.get(F.get("sizes", chosen), F.lit(which))

    def over_all_orders(own: int) -> Column:
        total = F.lit(0).cast("long")
        for earlier in range(everything + 1):
            if not earlier & own:
                orders = factorial(earlier.bit_count()) * factorial(len(filters) - 1 - earlier.bit_count())
                total += orders * (size(F.lit(earlier | own)) - size(F.lit(earlier)))
        return total

    steps = (sizes
             .withColumn("shares", F.array(*[over_all_orders(1 << k) for k in range(len(filters))]))
             .withColumn("filter_order", F.explode(F.array(*[F.lit("".join(p)) for p in permutations(filters)])))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))))
    at = {letter: F.instr("filter_order", letter) for letter in filters}
    steps = (steps
             .withColumn("earlier", sum((F.when(at[x] < F.col("step"), 1 << k).otherwise(0) for k, x in enumerate(filters)), F.lit(0)))
             .withColumn("which", sum((F.when(at[x] == F.col("step"), k).otherwise(0) for k, x in enumerate(filters)), F.lit(0)))
             .withColumn("own", F.expr("shiftleft(1, which)")))
    earlier, own = F.col("earlier"), F.col("own")
    removed = size(earlier + own) - size(earlier)
    return steps.select(
        "part", "filter_order", "step", (F.col("n_rows") - size(earlier + own)).alias("kept"), removed.alias("removed"),
        (size(own) - removed).alias("redundant"), (size(F.lit(everything)) - size(everything - own)).alias("unique_fails"),
        *[(size(earlier + own, k) - size(earlier, k)).alias(name) for k, name in enumerate(marks.values(), 1)],
        F.get("shares", F.col("which")).alias("shapley"))


def audit_text_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """``audit_filters`` of ``TEXT_FILTERS`` on all texts per source, with good and toxic documents lost.

    Documents without a label are neither; where an id has several labels, any counts.
    """
    known = labels.where(F.isnotnull(key)).groupBy(F.col(key).alias("id")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    return audit_filters(check_texts(docs, key).join(known, "id", "left"), TEXT_FILTERS, {"good": "good_lost", "toxic": "toxic_lost"})
