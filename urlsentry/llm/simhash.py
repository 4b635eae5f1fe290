"""Near-duplicate texts by SimHash fingerprints.

Texts whose 64-bit fingerprints differ in few bits are linked.  A fingerprint
is cut into a ring of one segment more than the allowed distance.  If two
fingerprints are within the distance, some chain of consecutive segments keeps
within its share of it at every length: no differing bit in its first segment,
at most one in its first two, and so on.  Fingerprints therefore meet only
where a segment and one half of the next agree, and pairs must keep the whole
chain's budgets before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlsentry.llm.common import stored, text_steps
from urlsentry.llm.components import component_roots, local_roots

BITS = 64
SEED = 42
SHINGLES_A_STEP = 1 << 16
#: Fingerprints that meet in one group; larger groups are dealt into blocks that meet pairwise.
BLOCK = 4096
PAIRS_A_STEP = 1 << 20


def fingerprint(text: str, width: int = 4) -> int:
    """Bits set in over half the hashes of the text's shingles of ``width`` words, as an unsigned number."""
    from xxhash import xxh64_intdigest
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - width + 1)
    first, last = starts[:n], ends[min(width, len(words)) - 1:]
    counts = np.zeros(BITS, np.int64)
    for k in range(0, n, SHINGLES_A_STEP):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(
            first[k:k + SHINGLES_A_STEP].tolist(), last[k:k + SHINGLES_A_STEP].tolist())], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and fingerprint, its bits as a signed long, of every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in text_steps(batches):
            found = np.fromiter((fingerprint(x, width) for x in step["text"].to_pylist()), np.uint64, step.num_rows)
            yield pa.RecordBatch.from_arrays([step["key"], pa.array(found.view(np.int64))], ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(compute, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long")


def segments(distance: int) -> list[tuple[int, int]]:
    """First bit and number of bits of each segment of the ring."""
    cuts = [BITS * k // (distance + 1) for k in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def linked(x: np.ndarray, y: np.ndarray, start: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs keep the budgets of the chain from ``start`` on and differ in at most ``distance`` bits."""
    ring = segments(distance)
    masks = np.array([((1 << n) - 1) << a for a, n in ring], np.uint64)
    alive, differ = np.arange(len(x)), x ^ y
    chain = np.zeros(len(x), np.uint64)
    for step in range(len(ring)):
        chain = chain | masks[(start[alive] + step) % len(ring)]
        keep = np.bitwise_count(differ[alive] & chain) <= (step + 1) * distance // len(ring)
        alive, chain = alive[keep], chain[keep]
    return alive


def group_links(distance: int):
    """Arrow function over rows sorted by group: links each fingerprint to the smallest it reaches in its group."""
    def pairs(groups: np.ndarray, prints: np.ndarray, start: np.ndarray, side: np.ndarray) -> pa.RecordBatch:
        n = len(groups)
        last = np.searchsorted(groups, groups, side="right")
        roots, active, shift, held, size = np.arange(n), np.arange(n), 0, [], 0
        while len(active):
            shift += 1
            active = active[active + shift < last[active]]
            a, b = active, active + shift
            meet = (side[a] != side[b]) | (side[a] == 0)
            a, b = a[meet], b[meet]
            near = linked(prints[a], prints[b], start[a], distance)
            held.append((a[near], b[near]))
            size += len(near)
            if size > PAIRS_A_STEP or not len(active):
                roots, held, size = local_roots(n, *map(np.concatenate, zip(*held)), roots), [], 0
        apart = np.flatnonzero(roots != np.arange(n))
        return pa.RecordBatch.from_arrays([pa.array(prints[apart].view(np.int64)), pa.array(prints[roots[apart]].view(np.int64))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for batch in batches:
            new = [batch[c].to_numpy(zero_copy_only=False) for c in ("group", "fingerprint", "start", "side")]
            new[1] = new[1].view(np.uint64)
            rows = [np.concatenate(x) for x in zip(rest, new)]
            cut = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
            if cut:
                yield pairs(*(x[:cut] for x in rows))
            rest = [x[cut:] for x in rows]
        yield pairs(*rest)

    return run


def fingerprint_links(distinct: DataFrame, distance: int = 4) -> DataFrame:
    """Links that connect all fingerprints within ``distance`` bits: rows a, b; not every pair is listed.

    ``distinct`` has each fingerprint once.  Groups of more than ``BLOCK`` are
    dealt into blocks, and each pair of blocks forms a group of its own.
    """
    ring = segments(distance)
    print_ = F.col("fingerprint")
    bits = lambda a, n: F.shiftrightunsigned(print_, a).bitwiseAND(F.lit((1 << n) - 1))
    keys = []
    for i, (a, n) in enumerate(ring):
        b, m = ring[(i + 1) % len(ring)]
        keys += [F.struct(F.lit(i).cast("long").alias("start"), F.xxhash64(F.lit(2 * i + half), bits(a, n), bits(at, size)).alias("bucket"))
                 for half, (at, size) in enumerate(((b, m // 2), (b + m // 2, m - m // 2)))]
    met = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("fingerprint", "k.*")
    large = met.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK).select(
        "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    dealt = met.join(large, "bucket", "left").withColumn(
        "own", F.when(F.col("blocks").isNotNull(), F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))))
    whole = dealt.where("own is null").select(F.col("bucket").alias("group"), "fingerprint", "start", F.lit(0).cast("long").alias("side"))
    split = (dealt.where("own is not null").select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "fingerprint", "start",
                     F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).cast("long").alias("side")))
    return (whole.unionByName(split).repartition("group").sortWithinPartitions("group")
            .mapInArrow(group_links(distance), "a long, b long"))


def simhash_groups(docs: DataFrame, width: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of texts whose fingerprints are linked, directly or through others.

    One row for each input row: ``key``, fingerprint (16 hexadecimal digits)
    and component_id, the smallest key of the group.  Null and empty texts have
    fingerprint zero, which links like any other; so do repeated rows.  Rows
    that share a key may lie in different groups if their texts differ.  A group
    in which all keys are null has a null component_id.
    """
    prints = stored(fingerprints(docs, width, key, text), "simhash")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("key")), "simhash-distinct")
    links = fingerprint_links(nodes.select("fingerprint"), distance)
    roots = component_roots(links)
    of_print = nodes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "key", F.coalesce("root", "fingerprint").alias("root"))
    smallest = of_print.groupBy("root").agg(F.min("key").alias("component_id"))
    component = of_print.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
