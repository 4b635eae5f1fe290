"""Packing documents into training sequences of fixed length.

A document's whole windows become sequences of their own.  What remains of it
is shorter than a window.  A histogram of these lengths is matched with shallow
combinations of lengths that fill a window exactly: non-negative least squares
finds how often to repeat each, the counts are rounded to what the histogram
holds, and documents take their places by their rank among those of the same
length.  The documents left over are laid end to end and cut at each window.
Only the histogram, at most as long as a window, reaches the driver.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlsentry.llm.common import distinct_items, ragged, running_offset, stored, text_steps

WORDS_A_CALL = 2000
#: Words whose ids a task remembers.
MOST_WORDS = 500_000


@lru_cache(maxsize=2)
def word_tokenizer(path: str):
    """The tokenizer, and for each id whether it ends a word."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    return tokenizer, ends


def encode_words(path: str, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after the other, and the number of ids of each word.

    Words of letters alone are encoded many to a call, since each gives one
    run of ids that ends with an id for a word's end.
    """
    tokenizer, ends = word_tokenizer(path)
    plain = np.asarray(pc.utf8_is_alpha(words))
    ids, lengths, order = [], [], []

    def singly(which: np.ndarray) -> None:
        for e in tokenizer.encode_batch_fast(words.take(pa.array(which)).to_pylist(), add_special_tokens=False):
            ids.append(np.array(e.ids, np.uint32))
            lengths.append([len(ids[-1])])
        order.append(which)

    letters = np.flatnonzero(plain)
    groups = [letters[i:i + WORDS_A_CALL] for i in range(0, len(letters), WORDS_A_CALL)]
    for group in groups:
        joined = " ".join(words.take(pa.array(group)).to_pylist())
        found = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        stops = np.flatnonzero(ends[found])
        if len(stops) == len(group):
            ids.append(found)
            lengths.append(np.diff(stops, prepend=-1))
            order.append(group)
        else:  # a letter that becomes two when it is lower-cased
            singly(group)
    singly(np.flatnonzero(~plain))
    count = np.concatenate([np.zeros(0, np.int64), *lengths]).astype(np.int64)
    order = np.concatenate(order).astype(np.int64)
    starts, sizes = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
    starts[order], sizes[order] = np.cumsum(count) - count, count
    return np.concatenate([np.zeros(0, np.uint32), *ids])[ragged(starts, sizes)], sizes


class WordIds:
    """Ids of the words met so far, so that the steps of a task encode a word once."""

    def __init__(self, path: str):
        self.path = path
        self.forget()

    def forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), np.zeros(0, np.uint32)
        self.starts = self.sizes = np.zeros(0, np.int64)

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's ids start in ``ids``, and how many they are."""
        if len(self.words) > MOST_WORDS:
            self.forget()
        new = words.filter(pc.invert(pc.is_in(words, value_set=self.words)))
        if len(new):
            ids, sizes = encode_words(self.path, new)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes, self.ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids])
            self.words = pa.concat_arrays([self.words, new])
        at = pc.index_in(words, value_set=self.words).to_numpy()
        return self.starts[at], self.sizes[at]


def encode_texts(known: WordIds, texts: pa.Array) -> Iterator[np.ndarray]:
    """Ids of each text.

    The tokenizer lower-cases, drops white space and never joins what it
    parts, nor a letter and the stops or commas after it.  So distinct words
    without these are encoded once and their ids put together.  Special tokens
    are told by case, so words that may hold one keep theirs.
    """
    words, codes, bounds = distinct_items(pc.ascii_split_whitespace(texts))
    words = pc.if_else(pc.match_substring(words, "<|"), words, pc.ascii_lower(words))
    # some letters, as a dotted capital I, end in a mark once they are normalised, and marks stay with what follows
    parted = pc.and_not(pc.match_substring_regex(pc.utf8_normalize(words, "NFC"), r"\pL[.,]+$"), pc.match_substring_regex(words, r"\x{130}[.,]+$"))
    cores = pc.if_else(parted, pc.ascii_rtrim(words, ".,"), words)
    tails = [w[len(c):] for w, c in zip(words.filter(parted).to_pylist(), cores.filter(parted).to_pylist())]
    tails = pc.replace_with_mask(pa.array([""] * len(words), words.type), parted, pa.array(tails, words.type))
    units = pa.concat_arrays([cores, tails]).dictionary_encode()
    starts, sizes = known.of(units.dictionary)
    both = units.indices.to_numpy().reshape(2, -1).T[codes].ravel()
    for a, b in zip(2 * bounds[:-1], 2 * bounds[1:]):
        yield known.ids[ragged(starts[both[a:b]], sizes[both[a:b]])]


def combinations(window: int) -> np.ndarray:
    """Ways to fill the window with i pieces of length a and j of length b, i + j at most 4: rows a, i, b, j."""
    found = [np.array([[window // 2, 2, 1, 0]])] if window % 2 == 0 else []
    a = np.arange(1, window)
    for i, j in ((1, 1), (1, 2), (1, 3), (2, 2)):
        b = (window - i * a) // j
        fits = (i * a + j * b == window) & (b > 0) & ((a < b) if i == j else (a != b))
        found.append(np.stack([a, np.full_like(a, i), b, np.full_like(a, j)], 1)[fits])
    return np.concatenate(found) if found else np.zeros((0, 4), np.int64)


def repeat_counts(histogram: np.ndarray, window: int, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Combinations and how often to use each, never more than the histogram holds.

    Minimises the squared distance between the lengths used and the histogram
    by multiplicative steps, which keep counts non-negative.  Rounded counts
    are filled up, largest first, while lengths remain.
    """
    ways = combinations(window)
    ways = ways[(histogram[ways[:, 0]] >= ways[:, 1]) & (histogram[ways[:, 2]] >= ways[:, 3])]
    a, i, b, j = ways.T
    if not len(ways):
        return ways, np.zeros(0, np.int64)
    used = lambda x: np.bincount(a, i * x, window) + np.bincount(b, j * x, window)
    wanted = i * histogram[a] + j * histogram[b]
    x = wanted / (i + j) ** 2
    for _ in range(rounds):
        now = used(x)
        x = x * wanted / np.maximum(i * now[a] + j * now[b], 1e-12)
    left, counts = histogram.astype(np.int64).copy(), np.zeros(len(ways), np.int64)
    order = np.argsort(-x, kind="stable")
    for most in (np.floor(x).astype(np.int64), np.full(len(ways), histogram.sum(), np.int64)):
        for k in order:
            n = min(most[k], left[a[k]] // i[k], left[b[k]] // j[k] if j[k] else most[k])
            counts[k] += n
            left[a[k]] -= n * i[k]
            left[b[k]] -= n * j[k]
    return ways[counts > 0], counts[counts > 0]


def places(ways: np.ndarray, counts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Where documents of each length go: length, first and end rank, first sequence, offset in it."""
    rows, taken, sequence = [], {}, 0
    for (a, i, b, j), n in zip(ways.tolist(), counts.tolist()):
        offset = 0
        for length in [a] * i + [b] * j:
            rank = taken.get(length, 0)
            rows.append((length, rank, rank + n, sequence, offset))
            taken[length] = rank + n
            offset += length
        sequence += n
    return rows


def token_table(docs: DataFrame, path: str, window: int, end_id: int, key: str, text: str) -> DataFrame:
    """Per row: token count, checksums of its whole windows and of what remains, and the ids of the latter."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds(path)
        for step in text_steps(batches):
            sizes, sums, rests = [], [], []
            for ids in encode_texts(known, step["text"]):
                own = np.append(ids, np.uint32(end_id)).astype("<u4")
                cut = len(own) - len(own) % window
                sizes.append(len(own))
                sums.append([zlib.crc32(own[k:k + window]) for k in range(0, len(own), window)])
                rests.append(own[cut:].tobytes())
            yield pa.RecordBatch.from_arrays(
                [step["row"], step["key"], pa.array(sizes, pa.int64()), pa.array(sums, pa.list_(pa.int64())),
                 pa.array(rests, pa.binary())], ["row", "key", "n", "sums", "rest"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"row long, key {kind}, n long, sums array<long>, rest binary")


def cut_checksums(cut: DataFrame) -> DataFrame:
    """Checksums of both parts of remainders that a window's end cuts after ``head`` ids."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[zlib.crc32(r[:4 * h]), zlib.crc32(r[4 * h:])]
                     for r, h in zip(batch["rest"].to_pylist(), batch["head"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(parts, pa.list_(pa.int64()))], ["row", "parts"])

    return cut.select("row", "head", "rest").mapInArrow(check, "row long, parts array<long>")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, window: int = 2048, end_id: int = 1,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack the tokens of all texts, each followed by ``end_id``, into sequences of ``window`` tokens.

    One row for each piece of a document: ``key``, start (its ids before the
    piece), length, ids_crc32 (of the ids as little-endian 32-bit integers),
    doc_tokens, sequence_id and offset.  Sequences are numbered from 0 and all
    but the last are full.  A null or empty text is ``end_id`` alone; repeated
    rows are packed as often as they occur; other columns are left out.
    ``tokenizer_path`` must exist on every machine; by default it is
    word_bpe_49k.json in the folder ``TOKENIZER_DIR`` names.
    """
    spark = docs.sparkSession
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = stored(token_table(docs, path, window, end_id, key, text), "packing-tokens")
    sizes = tokens.select("row", "n", F.floor(F.col("n") / window).alias("whole"), (F.col("n") % window).alias("length"))
    ranked = running_offset(running_offset(sizes, ["length"], "row", F.lit(1), "rank"),
                            [], "row", F.col("whole"), "first_whole")
    ranked = stored(ranked, "packing-ranks")
    histogram = np.zeros(window, np.int64)
    wholes = 0
    for r in ranked.groupBy("length").agg(F.count(F.lit(1)).alias("n"), F.sum("whole").alias("whole")).collect():
        histogram[r["length"]] = r["n"]
        wholes += r["whole"]
    histogram[0] = 0
    ways, counts = repeat_counts(histogram, window)
    filled = wholes + int(counts.sum())
    plan = spark.createDataFrame(places(ways, counts),
                                 "length long, from_rank long, to_rank long, first long, offset long")
    placed = ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")),
                         (F.col("length") == F.col("_length")) & (F.col("rank") >= F.col("from_rank"))
                         & (F.col("rank") < F.col("to_rank")), "left")
    left_over = placed.where(F.col("first").isNull() & (F.col("length") > 0)).select("row", "length")
    laid = running_offset(left_over, [], "row", F.col("length"), "position")
    laid = stored(laid.select("row", "position", F.least("length", window - F.col("position") % window).alias("head"),
                              "length"), "packing-left-over")
    cut = cut_checksums(tokens.select("row", "rest").join(laid.where("head < length").select("row", "head"), "row"))
    piece = lambda start, length, crc, sequence, offset: F.struct(
        start.cast("long").alias("start"), length.cast("long").alias("length"), crc.alias("ids_crc32"),
        sequence.cast("long").alias("sequence_id"), offset.cast("long").alias("offset"))
    whole, length, position = F.col("whole"), F.col("length"), F.col("position")
    start, last = whole * window, F.element_at("sums", -1)
    zero = F.lit(0)
    behind = F.lit(filled) + F.floor(position / window)
    rest = (F.when(length == 0, F.array().cast("array<struct<start:long,length:long,ids_crc32:long,sequence_id:long,offset:long>>"))
            .when(F.col("first").isNotNull(), F.array(piece(start, length, last, F.lit(wholes) + F.col("first") + F.col("rank") - F.col("from_rank"), F.col("offset"))))
            .when(F.col("parts").isNull(), F.array(piece(start, length, last, behind, position % window)))
            .otherwise(F.array(piece(start, F.col("head"), F.col("parts")[0], behind, position % window),
                               piece(start + F.col("head"), length - F.col("head"), F.col("parts")[1], behind + 1, zero))))
    windows = F.when(whole > 0, F.transform(F.sequence(F.lit(0).cast("long"), whole - 1), lambda k: piece(
        k * window, F.lit(window), F.get("sums", k.cast("int")), F.col("first_whole") + k, zero))).otherwise(
        F.array().cast("array<struct<start:long,length:long,ids_crc32:long,sequence_id:long,offset:long>>"))
    joined = (tokens.select("row", "key", F.col("n").alias("doc_tokens"), "sums")
              .join(placed.drop("n", "_length"), "row")
              .join(laid.select("row", "position", "head"), "row", "left").join(cut, "row", "left"))
    return (joined.select("key", "doc_tokens", F.explode(F.concat(windows, rest)).alias("p"))
            .select(F.col("key").alias(key), "p.start", "p.length", "p.ids_crc32", "doc_tokens", "p.sequence_id", "p.offset"))
