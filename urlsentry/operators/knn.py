"""Exact k-nearest-neighbour classification.

Neighbours are the k training rows with the smallest Euclidean distance,
ties broken by the smaller training key; every neighbour has one vote and a
tied vote goes to 0.  Squared distances are summed in feature order, so the
result is the same whatever the partitioning.

Training rows are dealt into cells of neighbouring rows, each with a box that
holds it.  Flags such as 0/1 features part cells first, as nothing spreads rows
more.  A row takes its k-th distance within the nearest cell as its reach, and
then searches the cells whose box begins within that; only training rows within
reach leave the tasks that find them.  Rows and cells meet in blocks of bounded
size, so neither table is ever collected, and pairs are never rows.
"""

from __future__ import annotations

import json
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urlsentry.session import shared_root

# The functions below run in Python workers; shipping this module by value
# means executors need NumPy and Arrow but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Training rows that a cell should hold, and most cells; larger cells are searched in blocks of this many rows.
CELL_ROWS = 8192
MOST_CELLS = 4096
#: Training rows from which the borders of cells are taken.  Results don't depend on them.
SAMPLE_ROWS = 50_000
#: Rows searched at a time.
QUERY_ROWS = 16_384
_CELL_BUDGET = 65_536  # query rows x training rows per NumPy distance block: few enough to stay in a processor's cache


def _distances(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    d = np.zeros((q.shape[0], x.shape[0]))
    for j in range(q.shape[1]):
        diff = q[:, j:j + 1] - x[None, :, j]
        d += diff * diff
    return d


def nearest(q: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices and squared distances of the k nearest rows of ``x`` per query row.

    ``x`` must be sorted by training key; ties keep the smaller index.
    """
    n = x.shape[0]
    k_eff = min(k, n)
    idx_out = np.zeros((q.shape[0], k_eff), dtype=np.int64)
    dist_out = np.zeros((q.shape[0], k_eff))
    if k_eff == 0:
        return idx_out, dist_out
    step = max(1, _CELL_BUDGET // max(n, 1))
    for s in range(0, q.shape[0], step):
        d = _distances(q[s:s + step], x)
        kth = np.partition(d, k_eff - 1, axis=1)[:, k_eff - 1]
        for r in range(d.shape[0]):
            cand = np.nonzero(d[r] <= kth[r])[0]
            order = cand[np.argsort(d[r, cand], kind="stable")][:k_eff]
            idx_out[s + r] = order
            dist_out[s + r] = d[r, order]
    return idx_out, dist_out


def kth_distances(q: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """Squared distance from each query row to its k-th nearest row of ``x``, infinite if there are fewer."""
    found = np.full(len(q), np.inf)
    step = max(1, _CELL_BUDGET // max(len(x), 1))
    for s in range(0, len(q) if len(x) >= k else 0, step):
        found[s:s + step] = np.partition(_distances(q[s:s + step], x), k - 1, axis=1)[:, k - 1]
    return found


def split(rows: np.ndarray, cells: int) -> tuple | int:
    """Borders of about ``cells`` cells of equally many rows: (feature, limit, borders up to it, borders above), or 0."""
    if cells > 1 and len(rows) > 1:
        for feature in np.argsort(-rows.var(0), kind="stable"):
            values = np.sort(rows[:, feature])
            if values[0] < values[-1]:
                limit = values[(len(values) - 1) // 2]
                limit = limit if limit < values[-1] else values[np.searchsorted(values, limit) - 1]
                low = rows[:, feature] <= limit
                return int(feature), float(limit), split(rows[low], cells // 2), split(rows[~low], cells - cells // 2)
    return 0


def cell_of(rows: np.ndarray, borders: tuple | int, number: int = 1) -> np.ndarray:
    """The cell of each row, numbered as nodes of a binary tree."""
    if borders == 0 or not len(rows):
        return np.full(len(rows), number)
    feature, limit, below, above = borders
    low, found = rows[:, feature] <= limit, np.empty(len(rows), np.int64)
    found[low] = cell_of(rows[low], below, 2 * number)
    found[~low] = cell_of(rows[~low], above, 2 * number + 1)
    return found


def gaps(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each row to each box; never more than to a row in it."""
    total = np.zeros((len(rows), len(low)))
    for j in range(rows.shape[1]):
        gap = np.maximum(np.maximum(low[None, :, j] - rows[:, j:j + 1], rows[:, j:j + 1] - high[None, :, j]), 0)
        total += gap * gap
    return total


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class Cells:
    """Borders and boxes of the cells of a training table."""

    def __init__(self, train: DataFrame, width: int, cell_rows: int):
        total = train.count()
        share = min(1.0, SAMPLE_ROWS / max(total, 1))
        sample = train.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000)).select("x").toArrow()
        rows = matrix(sample["x"], width) if len(sample) else np.zeros((0, width))
        self.width = width
        self.borders = split(rows, min(MOST_CELLS, -(-total // cell_rows)))
        ends = [f(F.get("x", F.lit(j))) for f in (F.min, F.max) for j in range(width)]
        self.numbers = self.blocks = np.zeros(0, np.int64)
        boxes = self.deal(train).groupBy("cell").agg(F.count(F.lit(1)), *ends).orderBy("cell").collect()  # a row per cell
        table = np.array([tuple(r) for r in boxes], float).reshape(-1, 2 + 2 * width)
        self.numbers = table[:, 0].astype(np.int64)
        self.blocks = np.ceil(table[:, 1] / (2 * cell_rows)).astype(np.int64)
        self.low, self.high = table[:, 2:2 + width], table[:, 2 + width:]

    def deal(self, train: DataFrame) -> DataFrame:
        """Training rows with their cell and, once cells are counted, a block of it drawn by their key."""
        borders, numbers, blocks, width = self.borders, self.numbers, self.blocks, self.width

        def run(batches):
            for batch in batches:
                cell = cell_of(matrix(batch["x"], width), borders)
                drawn = batch["key"].to_numpy(zero_copy_only=False).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
                block = drawn.astype(np.int64) % blocks[np.searchsorted(numbers, cell)] if len(numbers) else 0 * cell
                yield batch.append_column("cell", pa.array(cell)).append_column("block", pa.array(block))

        return train.mapInArrow(run, "key long, tlabel int, x array<double>, cell long, block long")

    def to_search(self, queries: DataFrame, k: int, first: bool) -> DataFrame:
        """Each query once for every block of cells to search: its nearest cell first, then the others within its k-th distance."""
        numbers, blocks, low, high, width = self.numbers, self.blocks, self.low, self.high, self.width

        def run(batches):
            for whole in batches:
                for start in range(0, whole.num_rows, 1024):
                    batch = whole.slice(start, 1024)
                    gap = gaps(matrix(batch["x"], width), low, high)
                    near = np.zeros(gap.shape, bool)
                    near[np.arange(len(gap)), gap.argmin(1)] = True
                    if not first:
                        near = ~near & (gap <= batch["reach"].to_numpy(zero_copy_only=False)[:, None])
                    row, cell = np.nonzero(near)
                    row, cell = np.repeat(row, blocks[cell]), np.repeat(cell, blocks[cell])
                    place = np.arange(len(row)) - np.searchsorted(row * len(numbers) + cell, row * len(numbers) + cell)
                    rows = batch.select(["row_id", "label", "x", "reach"]).take(pa.array(row))
                    yield rows.append_column("cell", pa.array(numbers[cell])).append_column("block", pa.array(place))

        return queries.mapInArrow(run, "row_id long, label int, x array<double>, reach double, cell long, block long")


REACH = pa.schema([("row_id", pa.int64()), ("label", pa.int32()), ("x", pa.list_(pa.float64())), ("reach", pa.float64())])
FOUND = pa.schema([("row_id", pa.int64()), ("label", pa.int32()), ("near", pa.list_(pa.struct(
    [("d", pa.float64()), ("key", pa.int64()), ("tlabel", pa.int32())])))])


class KNNModel:
    """Training rows plus the feature list; predicts by exact neighbour vote."""

    def __init__(self, train: DataFrame, features: list[str], k: int, key: str = "row_id",
                 label: str = "label", cell_rows: int = CELL_ROWS):
        self.train = train.select(key, *features, F.col(label).cast("int").alias(label))
        self.features, self.k, self.key, self.label, self.cell_rows = features, k, key, label, cell_rows
        self._cells: Cells | None = None

    def _vector(self):
        return F.array(*[F.col(c).cast("double") for c in self.features]).alias("x")

    def neighbour_labels(self, queries: DataFrame, k: int | None = None) -> DataFrame:
        """row_id, label and the labels of the k nearest training rows, nearest first."""
        k = k or self.k
        train = self.train.select(F.col(self.key).alias("key"), F.col(self.label).alias("tlabel"), self._vector())
        label = F.col(self.label).cast("int") if self.label in queries.columns else F.lit(None).cast("int")
        queries = queries.select(F.col(self.key).alias("row_id"), label.alias("label"), self._vector(), F.lit(float("inf")).alias("reach"))
        self._cells = self._cells or Cells(train, len(self.features), self.cell_rows)
        if not len(self._cells.numbers):
            return queries.select("row_id", "label", F.array().cast("array<int>").alias("neighbour_labels"))
        shared_root(queries.sparkSession)
        if self._cells.blocks.sum() > 1:
            queries = self._reaches(train, queries, k, QUERY_ROWS).checkpoint()
        asked = self._cells.to_search(queries, k, True).unionByName(self._cells.to_search(queries, k, False))
        return self._within_reach(train, asked, k, QUERY_ROWS)

    def _meet(self, train: DataFrame, asked: DataFrame, query_rows: int, search, schema: str) -> DataFrame:
        """Rows that ``search`` makes of the queries and the training rows of each block they ask for.

        A block is repeated only for as many chunks of about ``query_rows`` as its own queries fill.
        """
        counts = asked.groupBy("cell", "block").count().toPandas()  # a row per block
        chunks = asked.sparkSession.createDataFrame(pa.table({
            "cell": pa.array(counts["cell"], pa.int64()), "block": pa.array(counts["block"], pa.int64()),
            "chunks": pa.array(-(-counts["count"] // query_rows), pa.int64())}))
        dealt = self._cells.deal(train).join(F.broadcast(chunks), ["cell", "block"]).withColumn(
            "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))).drop("chunks")
        asked = asked.join(F.broadcast(chunks), ["cell", "block"]).withColumn("chunk", F.pmod(F.xxhash64("row_id"), "chunks")).drop("chunks")
        by = ["cell", "block", "chunk"]
        return asked.groupBy(*by).cogroup(dealt.groupBy(*by)).applyInArrow(search, schema)

    def _reaches(self, train: DataFrame, queries: DataFrame, k: int, query_rows: int) -> DataFrame:
        """Each query with a distance that its k nearest rows don't exceed: the k-th in a block of its nearest cell."""
        width = len(self.features)

        def search(queries: pa.Table, block: pa.Table) -> pa.Table:
            if not len(queries):
                return REACH.empty_table()
            reach = kth_distances(matrix(queries["x"], width), matrix(block["x"], width), k) if len(block) else np.full(len(queries), np.inf)
            return pa.table([*(queries[c] for c in ("row_id", "label", "x")), pa.array(reach)], REACH.names)

        found = self._meet(train, self._cells.to_search(queries, k, True), query_rows, search, "row_id long, label int, x array<double>, reach double")
        return found.groupBy("row_id").agg(F.first("label").alias("label"), F.first("x").alias("x"), F.min("reach").alias("reach"))

    def _within_reach(self, train: DataFrame, asked: DataFrame, k: int, query_rows: int) -> DataFrame:
        """row_id, label and the labels of the k nearest rows within reach, from all blocks that a query asks for."""
        width = len(self.features)

        def search(queries: pa.Table, block: pa.Table) -> pa.Table:
            if not len(queries) or not len(block):
                return FOUND.empty_table()
            block = block.sort_by("key")
            index, distance = nearest(matrix(queries["x"], width), matrix(block["x"], width), k)
            within = distance <= queries["reach"].to_numpy()[:, None]
            some = np.flatnonzero(within.any(1))
            keys, labels = (block[c].to_numpy()[index[within]] for c in ("key", "tlabel"))
            near = pa.StructArray.from_arrays([pa.array(distance[within]), pa.array(keys), pa.array(labels, pa.int32())], ["d", "key", "tlabel"])
            ends = pa.array(np.append(0, np.cumsum(within[some].sum(1))), pa.int32())
            return pa.table([*(queries[c].take(pa.array(some)) for c in ("row_id", "label")), pa.ListArray.from_arrays(ends, near)], FOUND.names)

        found = self._meet(train, asked, query_rows, search, "row_id long, label int, near array<struct<d:double,key:long,tlabel:int>>")
        nearest_first = F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k)
        return found.groupBy("row_id").agg(F.first("label").alias("label"), nearest_first.alias("near")).select(
            "row_id", "label", F.transform("near", lambda n: n["tlabel"]).alias("neighbour_labels"))

    def transform(self, queries: DataFrame, k: int | None = None) -> DataFrame:
        """row_id, prediction and label: majority of the k nearest, ties to 0."""
        return predict_from_neighbours(self.neighbour_labels(queries, k), k or self.k)

    def save(self, path: str) -> str:
        self.train.write.mode("overwrite").parquet(f"{path}/train")
        meta = {"features": self.features, "k": self.k, "key": self.key, "label": self.label}
        spark = self.train.sparkSession
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").json(f"{path}/meta")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KNNModel":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        return cls(spark.read.parquet(f"{path}/train"), meta["features"], meta["k"], meta["key"], meta["label"])


def predict_from_neighbours(neigh: DataFrame, k: int) -> DataFrame:
    """Majority label among the first k neighbours (fewer when training is smaller)."""
    first = F.slice("neighbour_labels", 1, k)
    ones = F.aggregate(first, F.lit(0), lambda acc, v: acc + v)
    pred = F.when(ones * 2 > F.size(first), 1).otherwise(0).cast("int")
    return neigh.select("row_id", pred.alias("prediction"), "label")


def error_curve(neigh: DataFrame, ks: list[int]) -> DataFrame:
    """1 - accuracy for every k in ``ks`` from one neighbour search at max(ks)."""
    cells = F.array(*[F.struct(F.lit(k).alias("k"), F.slice("neighbour_labels", 1, k).alias("nb"))
                      for k in ks])
    long = neigh.select("label", F.inline(cells))
    ones = F.aggregate("nb", F.lit(0), lambda acc, v: acc + v)
    pred = F.when(ones * 2 > F.size("nb"), 1).otherwise(0)
    return long.groupBy("k").agg((1.0 - F.avg((pred == F.col("label")).cast("double"))).alias("error"))


KNN_OUTPUT = T.StructType([T.StructField("row_id", T.LongType()),
                           T.StructField("prediction", T.IntegerType()),
                           T.StructField("label", T.IntegerType())])
