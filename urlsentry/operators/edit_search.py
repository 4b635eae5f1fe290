"""Exact nearest strings by edit distance, however far they are.

Two strings can't be closer than the length of the longer one less the
characters they have in common, wherever these stand.  Blocks of tokens meet
blocks of candidates; one matrix product gives this bound for all of their
pairs, and distances are computed at growing bounds only until a token's
nearest candidate is settled.  Pairs never leave the task that compares them,
and blocks are dealt by hash, so no task depends on how lengths are spread.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks need NumPy and Arrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKENS_A_BLOCK = 512
CANDIDATES_A_BLOCK = 16_384
#: Characters are counted in this many classes, up to ``REPEATS`` times each; the rest is counted together.
CLASSES, REPEATS = 64, 4
#: Cells of the distance tables filled at a time: few enough to stay in a processor's cache.
CELLS = 1 << 16
FAR = np.iinfo(np.int32).max
NEAREST = pa.schema([("token", pa.string()), ("edit_distance", pa.int32()), ("stem", pa.string()), ("src_pos", pa.int64()), ("compared", pa.int64())])


class Strings:
    """Strings as code points, one after the other, with the counts of their characters."""

    def __init__(self, strings: list[str]):
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.codes = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(len(strings)), self.lengths)
        counts = np.bincount(owner * CLASSES + self.codes % CLASSES, minlength=len(strings) * CLASSES).reshape(-1, CLASSES)
        self.profile = np.hstack([counts > k for k in range(REPEATS)]).astype(np.float32)
        self.more = np.maximum(counts - REPEATS, 0).sum(1).astype(np.float32)

    def padded(self, which: np.ndarray) -> np.ndarray:
        """Code points [place, string], filled up with zeros."""
        place = np.arange(self.lengths[which].max(initial=0))[:, None]
        inside = place < self.lengths[which]
        out = np.zeros(inside.shape, np.uint32)
        out[inside] = self.codes[(self.starts[which] + place)[inside]]
        return out


def narrow(longest: int) -> type:
    """The smallest type that holds distances of strings up to ``longest``."""
    return np.int16 if longest < 1 << 14 else np.int64


def least_distances(a: Strings, b: Strings) -> np.ndarray:
    """A lower bound of the distance between every string of ``a`` and every one of ``b``."""
    common = a.profile @ b.profile.T + np.minimum(a.more[:, None], b.more[None])
    small = narrow(max(a.lengths.max(initial=0), b.lengths.max(initial=0)))
    return np.maximum(a.lengths.astype(small)[:, None], b.lengths.astype(small)[None]) - common.astype(small)


def distances(a: Strings, b: Strings, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Edit distance of each pair: string ``i`` of ``a`` and string ``j`` of ``b``."""
    found = np.empty(len(i), np.int64)
    order = np.argsort(b.lengths[j], kind="stable")
    done = 0
    while done < len(order):
        # long strings are compared fewer at a time
        sizes = b.lengths[j[order[done:done + CELLS]]] + 1
        some = order[done:done + max(1, int(np.searchsorted(sizes * np.arange(1, len(sizes) + 1), CELLS)))]
        done += len(some)
        x, y = a.padded(i[some]), b.padded(j[some])
        place = np.arange(len(y) + 1, dtype=narrow(len(x) + len(y)))[:, None]
        row = np.repeat(place, len(some), 1)
        found[some] = b.lengths[j[some]]
        for k in range(len(x)):
            new = np.empty_like(row)
            new[0] = k + 1
            new[1:] = np.minimum(row[:-1] + (y != x[k]), row[1:] + 1)
            row = np.minimum.accumulate(new - place, 0) + place
            ended = np.flatnonzero(a.lengths[i[some]] == k + 1)
            found[some[ended]] = row[b.lengths[j[some[ended]]], ended]
    return found


def nearest_in_block(tokens: pa.Table, candidates: pa.Table) -> pa.Table:
    """Nearest candidate of each token, ties to the smaller position, and how many it was compared with."""
    if not len(tokens) or not len(candidates):
        return NEAREST.empty_table()
    a, b = Strings(tokens["token"].to_pylist()), Strings(candidates["stem"].to_pylist())
    positions = candidates["src_pos"].to_numpy()
    bounds = least_distances(a, b)
    best, which, compared = np.full(len(tokens), FAR), np.zeros(len(tokens), np.int64), np.zeros(len(tokens), np.int64)
    for bound in range(int(bounds.min()), int(bounds.max()) + 1):
        open_tokens = np.flatnonzero(best >= bound)
        if not len(open_tokens):
            break
        rows, columns = np.nonzero(bounds[open_tokens] == bound)
        rows = open_tokens[rows]
        for start in range(0, len(rows), 1 << 16):
            i, j = rows[start:start + (1 << 16)], columns[start:start + (1 << 16)]
            may_win = (best[i] > bound) | (best[i] == bound) & (positions[j] < positions[which[i]])
            i, j = i[may_win], j[may_win]
            distance = distances(a, b, i, j)
            compared += np.bincount(i, minlength=len(tokens))
            order = np.lexsort((positions[j], distance, i))
            first = order[np.flatnonzero(np.diff(i[order], prepend=-1))]
            i, j, distance = i[first], j[first], distance[first]
            wins = (distance < best[i]) | (distance == best[i]) & (positions[j] < positions[which[i]])
            best[i[wins]], which[i[wins]] = distance[wins], j[wins]
    return pa.table([tokens["token"], pa.array(best, pa.int32()), candidates["stem"].take(pa.array(which)), pa.array(positions[which]),
                     pa.array(compared)], NEAREST)


def nearest_by_blocks(tokens: DataFrame, candidates: DataFrame) -> DataFrame:
    """Nearest candidate (stem, src_pos) of each distinct ``token`` within each block of candidates.

    One row for each token and block: edit_distance, stem, src_pos and the
    number of candidates compared with.  Without candidates there are no rows.
    """
    token_blocks = -(-tokens.count() // TOKENS_A_BLOCK)
    candidate_blocks = -(-candidates.count() // CANDIDATES_A_BLOCK)

    def dealt(rows: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(max(1, blocks))))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(max(1, others) - 1)))))

    left = dealt(tokens.select("token"), "token", "_t", token_blocks, "_c", candidate_blocks)
    right = dealt(candidates.select("stem", "src_pos"), "stem", "_c", candidate_blocks, "_t", token_blocks)
    return left.groupBy("_t", F.col("_c").cast("long")).cogroup(right.groupBy(F.col("_t").cast("long"), "_c")).applyInArrow(
        nearest_in_block, "token string, edit_distance int, stem string, src_pos long, compared long")
