"""Token counts of whole texts, for budgets and length limits.

Only lengths leave the Arrow function, never token ids.  Texts are cut at safe
boundaries: a single space between two other characters.  No piece of the
vocabulary spans one, and the encoder puts a space before each text by itself,
so the parts of a text have as many tokens as the text.  Distinct parts of a
step are encoded once, in batches of about equal bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlsentry.llm.common import distinct_items, sums_between, text_steps

ENCODE_BYTES = 1 << 20
#: The encoder writes a space as the second character of this set.
SAFE = re.compile("(?<=[^ ▁]) (?=[^ ▁])")
UNEVEN_SPACES = "^ | $|  |▁"


@lru_cache(maxsize=2)
def piece_model(path: str):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    if any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.vocab_size())):
        raise ValueError(f"{path} has pieces that span words; texts can't be cut at spaces")
    return model


def safe_parts(texts: pa.Array) -> pa.ListArray:
    """Cut each text at all of its safe boundaries."""
    parts = pc.split_pattern(texts, " ")
    uneven = pc.match_substring_regex(texts, UNEVEN_SPACES)
    if pc.any(uneven).as_py():
        cut = pa.array([SAFE.split(x) for x in texts.filter(uneven).to_pylist()], pa.list_(texts.type))
        order = np.arange(len(texts))
        order[uneven.to_numpy(zero_copy_only=False)] = len(texts) + np.arange(len(cut))
        parts = pa.concat_arrays([parts, cut]).take(pa.array(order))
    return parts


def part_lengths(model, parts: pa.Array) -> np.ndarray:
    """Number of tokens of each part, encoded in batches of ``ENCODE_BYTES``."""
    ends = np.cumsum(pc.binary_length(parts).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, ENCODE_BYTES)))
    counts = [np.fromiter(map(len, model.encode(parts.slice(a, b - a).to_pylist(), num_threads=1)), np.int64)
              for a, b in zip(cuts, [*cuts[1:], len(parts)])]
    return np.concatenate(counts) if counts else np.zeros(len(parts), np.int64)


def count_tokens(docs: DataFrame, model_path: str | None = None, limit: int = 4096,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    One row for each input row, repeated rows included: ``key``, n_bytes,
    n_tokens, over_limit.  A null text counts as empty: 0 bytes, 0 tokens.
    Other columns are left out.  ``model_path`` must exist on every machine;
    by default it is piece_bpe_32k.model in the folder ``TOKENIZER_DIR`` names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for step in text_steps(batches):
            parts, codes, bounds = distinct_items(safe_parts(step["text"]))
            counts = sums_between(part_lengths(model, parts)[codes], bounds)
            yield pa.RecordBatch.from_arrays(
                [step["key"], pc.binary_length(step["text"]).cast(pa.int64()), pa.array(counts)],
                ["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    counted = rows.mapInArrow(lengths, f"key {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
