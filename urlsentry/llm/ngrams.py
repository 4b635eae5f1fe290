"""Words of whole texts and hashed character n-grams of words, for classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from urlsentry.llm.common import distinct_items

MARKS = ".,;:!?\"'()[]{}<>|*%$&#@_-/\\"


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-case words without marks around them, each occurrence's word, and each text's bounds.

    Case and marks are dealt with once for each distinct word.  A word of
    marks alone stays as an empty one.
    """
    raw, codes, bounds = distinct_items(pc.ascii_split_whitespace(texts))
    coded = pc.ascii_trim(pc.utf8_lower(raw), MARKS).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)[codes], bounds


def word_grams(words: pa.Array, sizes: tuple[int, ...], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the bucket of every n-gram of every word, its ends marked, and the number of that word.

    Size 0 stands for the whole word.
    """
    if not len(words):
        return
    chars = np.frombuffer(("\x02" + "\x03\x02".join(words.to_pylist()) + "\x03").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    word = np.repeat(np.arange(len(words)), lengths)
    if 0 in sizes:
        place = np.arange(len(chars)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        whole = np.add.reduceat(chars * (place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)) ** np.uint64(3), np.cumsum(lengths) - lengths)
        yield ((whole ^ (whole >> np.uint64(32))) % np.uint64(buckets)).astype(np.int64), np.arange(len(words))
    for n in filter(None, sizes):
        inside = np.flatnonzero(word[:len(word) - n + 1] == word[n - 1:])
        code = np.full(len(inside), n, np.uint64)
        for k in range(n):
            code = (code ^ chars[inside + k]) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(32)
        yield (code % np.uint64(buckets)).astype(np.int64), word[inside]


def about(rows: int, of: int, key: Column | str) -> Column:
    """True for about ``rows`` of ``of`` rows, always the same ones for the same keys."""
    share = 1.0 if of <= rows else rows / of
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000)
