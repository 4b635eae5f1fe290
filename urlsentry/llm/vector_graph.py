"""Near-duplicate vectors by a neighbour graph.

Equal vectors are searched as one, with their number.  Each vector first gets
neighbours from short runs of vectors with similar sign patterns under random
directions.  NN-descent then improves the lists: what is near to a near
neighbour is compared too.  Every comparison that reaches the threshold joins
two vectors into a group, whether or not a list has room for it, so a vector
with many near copies is still joined to what lies beyond them.  All members of
a group are then compared block by block, so numbers of links are exact for all
that was found.  An audit compares a sample with all vectors, and more
directions are drawn until enough links are found.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urlsentry.llm.common import stored
from urlsentry.llm.components import component_roots, local_roots
from urlsentry.operators.joins import checked_broadcast

#: Vectors compared at once in a run; runs overlap by half.
RUN = 512
#: Random directions that order the vectors in one pass.
DIRECTIONS = 24
#: Group members that are compared at once.
BLOCK = 1024
EDGE = ["a", "b", "cosine", "joins"]


def matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors as rows, in double precision; null, zero and non-finite ones as zeros, short ones filled up with zeros."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.fill_null(vectors.flatten().cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), int(lengths.max(initial=1))))
    owner = np.repeat(np.arange(len(lengths)), lengths)
    out[owner, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    out[~np.isfinite(out).all(1)] = 0
    out /= np.maximum(np.abs(out).max(1, keepdims=True), 1e-300)
    return out / np.maximum(np.sqrt((out ** 2).sum(1, keepdims=True)), 1e-300)


def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = max(a.shape[1], b.shape[1])
    return np.pad(a, ((0, 0), (0, width - a.shape[1]))) @ np.pad(b, ((0, 0), (0, width - b.shape[1]))).T


def first_neighbours(rows: DataFrame, passes: range, threshold: float, size: int, seed: int) -> DataFrame:
    """Rows a, b, cosine, joins: the ``size`` nearest of each vector within its run, for each pass.

    Rows with ``joins`` connect all vectors of a run that are linked there,
    directly or through others, by one row for each vector.
    """
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = matrix(batch["v"])
            for p in passes:
                side = np.random.default_rng((seed, p)).normal(size=(4096, DIRECTIONS))[:unit.shape[1]]
                code = ((unit @ side > 0) << np.arange(DIRECTIONS)[::-1]).sum(1).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(code | p << DIRECTIONS), batch["id"], batch["v"]], ["code", "id", "v"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            while held.num_rows >= RUN:
                yield nearest(held.slice(0, RUN).combine_chunks())
                held = held.slice(RUN // 2)
        if held is not None and held.num_rows > 1:
            yield nearest(held.combine_chunks())

    def nearest(run: pa.Table) -> pa.RecordBatch:
        unit, ids = matrix(run["v"].chunk(0)), run["id"].to_numpy()
        cosine = unit @ unit.T
        np.fill_diagonal(cosine, -2)
        n = min(size, len(ids) - 1)
        best = np.argpartition(-cosine, n - 1, axis=1)[:, :n]
        root = local_roots(len(ids), *np.nonzero(cosine >= threshold))
        apart = np.flatnonzero(root != np.arange(len(ids)))
        a, b = np.append(np.repeat(np.arange(len(ids)), n), apart), np.append(best.ravel(), root[apart])
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b]), pa.array(cosine[a, b]),
                                           pa.array(np.arange(len(a)) >= best.size)], EDGE)

    kind = rows.schema["v"].dataType.simpleString()
    # the hash parts vectors with the same code, in another order each pass, so that no task gets all of a large group
    coded = rows.mapInArrow(codes, f"code long, id long, v {kind}").withColumn("part", F.xxhash64("id", "code"))
    return (coded.repartitionByRange("code", "part").sortWithinPartitions("code", "part").select("id", "v")
            .mapInArrow(runs, "a long, b long, cosine double, joins boolean"))


def best_lists(edges: DataFrame, size: int) -> DataFrame:
    """The ``size`` nearest distinct neighbours of each vector by place, and after them all others that join groups."""
    near = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return (edges.where("a <> b").groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.max("joins").alias("joins"))
            .withColumn("place", F.row_number().over(near)).where((F.col("place") <= size) | F.col("joins")))


def descend(lists: DataFrame, rows: DataFrame, threshold: float, size: int) -> DataFrame:
    """One round of NN-descent: compare each vector with its neighbours' neighbours and keep the nearest.

    Two linked vectors with a common link lie within twice the link's angle of
    each other, so only neighbours within that lead further.  A new link joins
    groups unless both vectors are linked with the neighbour they share.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = matrix(batch["va"]), matrix(batch["vb"])
            width = min(x.shape[1], y.shape[1])
            cosine = (x[:, :width] * y[:, :width]).sum(1)
            joins = (cosine >= threshold) & ~batch["joined"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(cosine), pa.array(joins)], EDGE)

    reach = float(np.cos(min(np.pi, 2 * np.arccos(threshold))))
    near = lists.where((F.col("place") <= size) & (F.col("cosine") >= reach)).select("a", "b", (F.col("cosine") >= threshold).alias("joined"))
    back = near.select(F.col("b").alias("a"), F.col("a").alias("b"), "joined")
    # a vector that many others list passes on as many of them as a list holds
    few = Window.partitionBy("a").orderBy(F.xxhash64("b"))
    both = near.unionByName(back.withColumn("n", F.row_number().over(few)).where(F.col("n") <= size).drop("n"))
    both = both.groupBy("a", "b").agg(F.max("joined").alias("joined"))
    pairs = (both.alias("x").join(both.alias("y"), F.col("x.a") == F.col("y.a")).where("x.b < y.b")
             .select(F.col("x.b").alias("a"), F.col("y.b").alias("b"), (F.col("x.joined") & F.col("y.joined")).alias("joined"))
             .groupBy("a", "b").agg(F.max("joined").alias("joined"))
             .join(lists.select("a", "b"), ["a", "b"], "left_anti"))
    of = lambda name, vector: rows.select(F.col("id").alias(name), F.col("v").alias(vector))
    met = (pairs.join(of("a", "va"), "a").join(of("b", "vb"), "b").select("a", "b", "va", "vb", "joined")
           .mapInArrow(compare, "a long, b long, cosine double, joins boolean"))
    back = met.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine", F.lit(False).alias("joins"))
    return best_lists(lists.select(*EDGE).unionByName(met).unionByName(back), size)


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """Compare all members (root, id, v, copies) of each group: rows id and n, the number of links with copies of others.

    Large groups are dealt into blocks that meet pairwise; pairs never leave
    the task that compares them.
    """
    sizes = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    dealt = (members.join(checked_broadcast(sizes), "root", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "v", "copies"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        unit, ids, own, copies = matrix(group["v"].chunk(0)), *(group[c].to_numpy() for c in ("id", "own", "copies"))
        first = own == group["low"][0].as_py()
        same = group["low"][0].as_py() == group["high"][0].as_py()
        count = np.zeros(len(ids), np.int64)
        left, right = np.flatnonzero(first), np.flatnonzero(first if same else ~first)
        for k in range(0, len(left), BLOCK):
            near = unit[left[k:k + BLOCK]] @ unit[right].T >= threshold
            if same:
                near[np.arange(len(near)), np.arange(k, k + len(near))] = False
            count[left[k:k + BLOCK]] += near @ copies[right]
            if not same:
                count[right] += copies[left[k:k + BLOCK]] @ near
        return pa.table({"id": ids, "n": count})

    found = dealt.groupBy("root", "low", "high").applyInArrow(compare, "id long, n long")
    return stored(found.groupBy("id").agg(F.sum("n").alias("n")), "vector-links")


def audit(rows: DataFrame, counts: DataFrame, threshold: float, sample: int) -> float:
    """Share of a vector's links that ``counts`` has, as the mean over those of about ``sample`` distinct vectors that have any.

    Every vector weighs the same, so that one large group can't hide what small ones lost.
    """
    total = rows.count()
    share = min(1.0, sample / max(total, 1))
    asked = rows.where(F.pmod(F.xxhash64("id", F.lit("audit")), F.lit(1_000_000)) < int(share * 1_000_000)).toArrow().combine_chunks()
    if not asked.num_rows:
        return 1.0
    unit, ids = matrix(asked["v"].chunk(0)), asked["id"].to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = similar(unit, matrix(batch["v"])) >= threshold
            near &= ids[:, None] != batch["id"].to_numpy()[None]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near @ batch["copies"].to_numpy())], ["id", "links"])

    true = rows.mapInArrow(compare, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    own = F.least("links", F.coalesce("n", F.lit(0))) / F.col("links")
    found = true.where("links > 0").join(counts, "id", "left").agg(F.avg(own)).first()[0]
    return 1.0 if found is None else found


def named_by_smallest(rows: DataFrame) -> DataFrame:
    """Adds ``component_id``, the smallest ``key`` of each ``root``; rows of large groups stay where they are."""
    smallest = rows.groupBy("root").agg(F.min("key").alias("component_id"), F.count(F.lit(1)).alias("size"))
    large = checked_broadcast(smallest.where(F.col("size") > BLOCK).select("root", "component_id", F.lit(True).alias("large")))
    found = rows.join(large, "root", "left")
    rest = found.where(F.isnull("large")).drop("component_id").join(smallest.where(F.col("size") <= BLOCK).drop("size"), "root")
    return found.where("large").unionByName(rest)


def passes_for(rows: int, threshold: float) -> int:
    """Passes after which two vectors at the threshold have met in a run with a probability of about 0.99.

    A random direction has them on the same side but for their angle's share of
    a half turn, and each halving of the table down to a run takes one direction.
    """
    met = (1 - np.arccos(min(1.0, threshold)) / np.pi) ** np.log2(max(1.0, rows / RUN))
    return 1 if met > 0.99 else int(np.ceil(np.log(0.01) / np.log(1 - met)))


def links_in(lists: DataFrame, threshold: float, size: int) -> tuple[int, bool]:
    """Number of links in all lists, and whether some list of ``size`` neighbours holds nothing else."""
    found = lists.where(F.col("cosine") >= threshold).agg(F.count(F.lit(1)), F.max(F.col("place") == size)).first()
    return found[0], bool(found[1])


def vector_duplicates(vectors: DataFrame, threshold: float = 0.9, size: int = 5, passes: int | None = None, rounds: int = 4,
                      recall: float = 0.98, most_passes: int = 384, sample: int = 1000, seed: int = 11,
                      key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``threshold``.

    One row for each input row: ``key``, n_links (other rows it is linked
    with), component_id (the smallest key it reaches) and kept (whether that is
    its own).  Vectors that are null, zero or hold null or non-finite components
    have no links.  Rows that share a key are linked like any others if their
    vectors are.  Lists are improved for up to ``rounds`` rounds while that
    brings new links, and lists full of links are given twice the room for the
    next round.  ``passes`` starts with as many as the table's size asks for and is doubled, up to ``most_passes``, until the audit of
    about ``sample`` vectors finds ``recall`` of their links; if it never does,
    a RuntimeError says how many were found.
    """
    every = stored(vectors.select(F.monotonically_increasing_id().alias("id"), F.col(key).alias("key"), F.col(vector).alias("v")), "vectors")
    valid = every.where(F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
                        & F.exists("v", lambda x: x != 0))
    plain = stored(valid.groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors-distinct")
    done, lists = 0, None
    passes = passes or min(most_passes, passes_for(plain.count(), threshold))
    while True:
        new = first_neighbours(plain, range(done, passes), threshold, size, seed)
        lists = stored(best_lists(new if lists is None else new.unionByName(lists.select(*EDGE)), size), "vector-lists")
        links, full = links_in(lists, threshold, size)
        for _ in range(rounds):
            room = 2 * size if full else size
            lists = stored(descend(lists, plain, threshold, room), "vector-lists")
            before, (links, full) = links, links_in(lists, threshold, room)
            if links <= 1.01 * before:
                break
        roots = component_roots(lists.where("joins").select("a", "b"))
        grouped = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
        counts = count_links(grouped.join(plain, F.col("node") == F.col("id")).select("root", "id", "v", "copies"), threshold)
        found = audit(plain, counts, threshold, sample)
        logging.getLogger(__name__).info("%d passes found %.3f of the links", passes, found)
        if found >= recall:
            break
        if passes >= most_passes:
            raise RuntimeError(f"{passes} passes found {found:.3f} of the links, fewer than {recall}; allow more by most_passes")
        done, passes = passes, min(2 * passes, most_passes)
    groups = (plain.join(roots.withColumnRenamed("node", "id"), "id", "left").join(counts, "id", "left")
              .select("v", F.coalesce("root", "id").alias("root"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n")))
    named = stored(every.join(groups, "v", "left").select("key", F.coalesce("root", "id").alias("root"), "n"), "vector-groups")
    return (named_by_smallest(named)
            .select(F.col("key").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    (F.col("key") == F.col("component_id")).alias("kept")))
