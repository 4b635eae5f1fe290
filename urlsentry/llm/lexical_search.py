"""Ranks all texts by weighted terms for each of a set of query texts, exactly.

A text becomes a vector of impacts, one for each query term it holds, and its
score is the inner product with the query's term weights.  Vectors are ordered
by length and met longest first.  The k-th best score found so far rules out
every bucket whose longest vector can't reach it (Cauchy-Schwarz); inside a
bucket, a vector goes on only if its share of the query's heaviest terms could
belong to such a score.  What is left is scored in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urlsentry.llm.common import SCORED_BYTES, ragged, stored, text_steps

#: Terms are runs of ASCII letters, digits and all other characters; A-Z are lower-cased.
TERMS = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Query texts searched in one go; more are searched in blocks of this size.
QUERIES_A_BLOCK = 1000
#: Shares of the longest vectors that are searched before the rest, to learn what a score must reach.
HEADS = (0.01, 0.1)
#: Impacts that a bucket holds at a time, and heaviest terms of a query that are compared first.
CELLS = 2 << 20
FOCUS = 3

TOP_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::bigint AS n FROM counts GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::bigint AS terms FROM lengths),
weights AS (SELECT term, floor(1000 * ln((2 * docs + 2)::double / (2 * count(*) + 1)))::bigint AS w FROM counts, totals GROUP BY term, docs),
items AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))))::bigint AS score
    FROM items JOIN weights USING (term) JOIN counts USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER best)::int AS rank, doc_id, score
FROM scores WHERE score > 0
WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 50
"""


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERMS).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], key: str, text: str) -> DataFrame:
    """``key``, number of all terms and, for each term of ``vocabulary`` in the text, its number and count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in text_steps(batches, limit=SCORED_BYTES):
            lengths, sizes, terms, counts = [], [0], [], []
            for raw in step["text"].cast(pa.binary()).to_pylist():
                words = raw.translate(TERMS).split()
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms += found.keys()
                counts += found.values()
                sizes.append(len(terms))
            bounds = pa.array(sizes, pa.int32())
            yield pa.RecordBatch.from_arrays([
                step["key"], pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(bounds, pa.array(terms, pa.int32())),
                pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int64()))], ["key", "n", "terms", "counts"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "key long, n long, terms array<int>, counts array<long>")


def flat(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].flatten().to_numpy(zero_copy_only=False)


def sizes_of(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return np.diff(batch[column].offsets.to_numpy())


def impact_vectors(counted: DataFrame, n_docs: int, n_terms: int, weights: np.ndarray) -> DataFrame:
    """Impacts of each text's terms, and the length of the vector when impacts count by the root of their weight."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, counts = sizes_of(batch, "terms"), flat(batch, "counts")
            # Python's numbers can't overflow here
            spread = np.array([50 + 50 * n * n_docs // n_terms for n in batch["n"].to_pylist()], np.int64)
            impacts = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(spread, sizes))
            squares = weights[flat(batch, "terms")] * impacts.astype(float) ** 2
            norms = np.sqrt(np.bincount(np.repeat(np.arange(len(sizes)), sizes), squares, len(sizes)))
            bounds = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch["key"], pa.array(norms), pa.ListArray.from_arrays(bounds, batch["terms"].flatten()),
                pa.ListArray.from_arrays(bounds, pa.array(impacts, pa.int32()))], ["key", "norm", "terms", "impacts"])

    return (counted.where(F.size("terms") > 0).mapInArrow(run, "key long, norm double, terms array<int>, impacts array<int>")
            .repartitionByRange(F.desc("norm"), "key").sortWithinPartitions(F.desc("norm")))


class Best:
    """The k best texts of one query in one task: highest score first, then smallest key, null keys last."""

    def __init__(self, k: int, least: int):
        self.k, self.least = k, least
        self.rows = np.zeros((3, 0), np.int64)

    def add(self, scores: np.ndarray, keys: np.ndarray, without_key: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            rows = np.hstack([self.rows, np.stack([scores, keys, without_key])[:, good]])
            self.rows = rows[:, np.lexsort((rows[1], rows[2], -rows[0]))[:self.k]]
            if self.rows.shape[1] == self.k:
                self.least = max(self.least, int(self.rows[0, -1]))


def search_vectors(vectors: DataFrame, queries: list[np.ndarray], weights: np.ndarray, least: list[int], k: int) -> DataFrame:
    """Each task's k best texts for each query among those that score at least ``least``."""
    width = len(weights)
    rows_a_bucket = max(16, min(1024, CELLS // width))
    roots = np.sqrt(weights)
    lengths = [float(np.sqrt(weights[q].sum())) for q in queries]
    heaviest = [q[np.argsort(-weights[q], kind="stable")[:FOCUS]] for q in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k, x) for x in least]
        for whole in batches:
            for start in range(0, whole.num_rows, rows_a_bucket):
                batch = whole.slice(start, rows_a_bucket)
                norms = batch["norm"].to_numpy()
                longest = norms.max()
                reached = [i for i, q in enumerate(queries) if lengths[i] * longest * (1 + 1e-9) >= best[i].least]
                if not reached:
                    continue
                keys = batch["key"].fill_null(0).to_numpy()
                without_key = batch["key"].is_null().to_numpy(zero_copy_only=False).astype(np.int64)
                impacts = np.zeros((len(norms), width), np.int64)
                impacts[np.repeat(np.arange(len(norms)), sizes_of(batch, "terms")), flat(batch, "terms")] = flat(batch, "impacts")
                for i in reached:
                    # angle between query and text that still allows the least score
                    widest = np.arccos(min(1.0, best[i].least / (lengths[i] * longest))) + 1e-6
                    left = np.arange(len(norms))
                    for term in heaviest[i]:
                        own = np.arccos(min(1.0, roots[term] / lengths[i]))
                        shares = roots[term] * impacts[left, term] / norms[left]
                        left = left[(shares >= np.cos(min(np.pi, own + widest))) & (shares <= np.cos(max(0.0, own - widest)) + 1e-9)]
                    if len(left):
                        scores = impacts[np.ix_(left, queries[i])] @ weights[queries[i]]
                        best[i].add(scores, keys[left], without_key[left])
        counts = np.array([b.rows.shape[1] for b in best])
        scores, keys, without_key = np.hstack([b.rows for b in best])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(best)), counts), pa.int32()),
            pa.array(keys, pa.int64(), mask=without_key.astype(bool)), pa.array(scores, pa.int64())], ["query", "key", "score"])

    return vectors.mapInArrow(run, "query int, key long, score long")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query with their rank."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_block(docs: DataFrame, texts: list[str], k: int, key: str, text: str) -> DataFrame | None:
    """``query`` (place in ``texts``), ``rank``, ``key`` and ``score``; None if no text holds any term."""
    found = [sorted(set(terms_of(t))) for t in texts]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*found)))}
    queries = [np.array([vocabulary[t] for t in terms], np.int64) for terms in found]
    counted = stored(count_terms(docs, vocabulary, key, text), "terms")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not n_docs or not vocabulary:
        return None
    held = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most a row per query term
        held[row["term"]] = row["count"]
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * x + 1))) for x in held.tolist()], np.int64)
    vectors = stored(impact_vectors(counted, n_docs, n_terms, weights), "impacts")
    edges = vectors.agg(F.percentile_approx("norm", [1 - x for x in HEADS], 1000)).first()[0] or []
    least, parts = [1] * len(texts), None
    for low, high in zip([*edges, None], [None, *edges]):
        bucket = vectors
        if low is not None:
            bucket = bucket.where(F.col("norm") >= low)
        if high is not None:
            bucket = bucket.where(F.col("norm") < high)
        part = stored(search_vectors(bucket, queries, weights, least, k), "found")
        parts = part if parts is None else parts.unionAll(part)
        if low is not None:
            for row in ranked(parts, k).where(F.col("rank") == k).collect():  # at most a row per query
                least[row["query"]] = row["score"]
    return ranked(parts, k)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text",
                     item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` texts with the highest score above 0 for each item: ``item_key``, ``rank``, ``key``, ``score``.

    Equal scores go by ascending key, rows without a key last; repeated rows
    each count.  Null texts hold no terms.  Item texts that share an id, null
    included, form one query.  ``key`` must be a whole number.  Items are
    searched in blocks of ``QUERIES_A_BLOCK``, each against all texts.
    """
    spark = docs.sparkSession
    item_type = items.schema[item_key].dataType.simpleString()
    result = spark.createDataFrame([], f"item {item_type}, rank int, key long, score long")
    together = items.groupBy(F.col(item_key).alias("item")).agg(F.concat_ws(" ", F.collect_list(item_text)).alias("text"))
    for block in batched(stored(together, "queries").toLocalIterator(), QUERIES_A_BLOCK):
        found = search_block(docs, [row["text"] for row in block], k, key, text)
        if found is not None:
            names = spark.createDataFrame([(i, row["item"]) for i, row in enumerate(block)], f"query int, item {item_type}")
            result = result.unionAll(found.join(F.broadcast(names), "query").select("item", "rank", "key", "score"))
    return result.toDF(item_key, "rank", key, "score")
