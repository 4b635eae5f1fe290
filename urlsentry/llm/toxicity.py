"""Toxicity of whole texts, from vectors of character n-grams.

A word's vector is the mean of its n-grams' vectors, a passage's the mean of
its words', and a linear softmax turns that into a probability.  A text is as
toxic as its worst passage, so its length doesn't matter.  Vectors and softmax
are trained together.  A misspelt or inflected word that was never
seen shares n-grams with known ones, and so their vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlsentry.llm.common import map_texts, sums_between
from urlsentry.llm.ngrams import about, word_grams, words_of

GRAMS = (0, 3, 4, 5)
BUCKETS = 1 << 17
#: Words in a passage.  A shorter one counts as filled up with neutral words.
PASSAGE = 32
#: A mean is multiplied by this, so that one toxic word among many weighs enough from the start.
SCALE = 32.0
#: Least score of a toxic text.
TOXIC = 0.5
#: Texts that a word must occur in to take part in training.
SHARED = 4


@dataclass
class ToxicityModel:
    """What each n-gram bucket adds to the log-odds of a word, and the log-odds of a text without words."""

    grams: np.ndarray
    bias: float


def passages(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the passages that texts are cut into, and each passage's text; an empty text is one passage."""
    count = np.maximum(1, -(-np.diff(bounds) // PASSAGE))
    text = np.repeat(np.arange(len(count)), count)
    starts = bounds[:-1][text] + PASSAGE * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    return np.append(starts, bounds[-1]), text


def train(texts: pa.Array, toxic: np.ndarray, size: int = 4, steps: int = 100, rate: float = 0.05,
          decay: float = 0.03, seed: int = 7) -> ToxicityModel:
    """Fit n-gram vectors of ``size`` numbers and the softmax on all given texts together, by Adam steps.

    A text's error goes to its passages by how toxic they seem so far.  Words
    of fewer than ``SHARED`` texts are left out of the fit.  Without texts of
    both classes that share words, nothing speaks for a text being toxic, and
    every text scores 0.
    """
    nothing_known = ToxicityModel(np.zeros(BUCKETS), -np.inf)
    if not 0 < toxic.sum() < len(toxic):
        return nothing_known
    words, codes, bounds = words_of(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    spread = np.bincount(np.unique(owner * len(words) + codes) % len(words), minlength=len(words))
    kept = spread >= min(SHARED, len(texts) // 4)
    if not kept.any():
        return nothing_known
    edges, text = passages(bounds)
    passage = np.repeat(np.arange(len(text)), np.diff(edges))
    pairs, times = np.unique((passage * len(words) + codes)[kept[codes]], return_counts=True)
    passage, word = pairs // len(words), (np.cumsum(kept) - 1)[pairs % len(words)]
    weight = times / PASSAGE
    gram, owner = (np.concatenate(x) for x in zip(*word_grams(words.filter(pa.array(kept)), GRAMS, BUCKETS)))
    n = int(kept.sum())
    part = 1 / np.maximum(np.bincount(owner, minlength=n), 1)[owner]
    used, gram = np.unique(gram, return_inverse=True)

    random = np.random.default_rng(seed)
    state = [random.normal(0, 0.1, (len(used), size)), random.normal(0, 0.5, (size, 2)), np.array([1.0, -1.0])]
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in state]
    balance = np.where(toxic == 1, toxic.sum(), len(toxic) - toxic.sum())[text] ** -0.5
    balance *= len(texts) / len(text) / balance.sum()
    firsts = np.flatnonzero(np.diff(text, prepend=-1))
    # Only the difference of both classes matters, so errors and odds are one number each.
    for step in range(1, steps + 1):
        vectors, softmax, bias = state
        lean = softmax[:, 1] - softmax[:, 0]
        of_word = np.bincount(owner, (vectors @ lean)[gram] * part, n)
        lead = SCALE * np.bincount(passage, of_word[word] * weight, len(text)) + bias[1] - bias[0]
        blame = np.exp(lead - np.maximum.reduceat(lead, firsts)[text])
        blame /= np.bincount(text, blame)[text]
        error = (1 / (1 + np.exp(-np.clip(lead, -500, 500))) - toxic[text]) * balance * blame
        back = np.bincount(word, error[passage] * weight, n)
        back = SCALE * np.bincount(gram, back[owner] * part, len(used))
        pull = vectors.T @ back
        slopes = [np.outer(back, lean), np.stack([-pull, pull], 1), error.sum() * np.array([-1.0, 1.0])]
        for x, slope, m in zip(state, slopes, moments):
            m[0] += 0.1 * (slope - m[0])
            m[1] += 0.01 * (slope ** 2 - m[1])
            x -= rate * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-6)
        vectors *= 1 - decay
    vectors, softmax, bias = state
    grams = np.zeros(BUCKETS)
    grams[used] = SCALE * vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(grams, float(bias[1] - bias[0]))


def score_texts(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Probability that each whole text is toxic: that of its most toxic passage."""
    words, codes, bounds = words_of(texts)
    total, count = np.zeros(len(words)), np.zeros(len(words))
    for gram, word in word_grams(words, GRAMS, BUCKETS):
        total += np.bincount(word, model.grams[gram], len(words))
        count += np.bincount(word, minlength=len(words))
    edges, text = passages(bounds)
    odds = np.full(len(texts), -np.inf)
    np.maximum.at(odds, text, sums_between((total / np.maximum(count, 1))[codes], edges) / PASSAGE + model.bias)
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, longest: int = 20_000,
                 key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Train on about ``sample_rows`` labelled texts, up to half of them toxic.

    So that the sample's size is bounded, a text of more than ``longest``
    characters takes part with that many, from a place drawn by its key;
    scoring has no such limit.  Rows without a text or label are left out,
    repeated labels of one document count once.
    """
    marks = labels.select(F.col(key).alias("key"), F.col(label).alias("toxic")).where("key is not null and toxic in (0, 1)")
    marks = marks.groupBy("key").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["n"] for r in marks.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    half = sample_rows // 2
    few = min(half, sizes.get(1, 0))
    chosen = marks.where(F.when(F.col("toxic") == 1, about(half, sizes.get(1, 0), "key")).otherwise(
        about(sample_rows - few, sizes.get(0, 0), "key")))
    rest = F.length(text) - longest
    stretch = F.substr(text, F.pmod(F.xxhash64(key), rest).cast("int") + 1, F.lit(longest))
    texts = docs.select(F.col(key).alias("_key"), F.when(rest > 0, stretch).otherwise(F.col(text)).alias("text")).where("text is not null")
    sample = texts.join(F.broadcast(chosen), F.col("_key") == F.col("key")).select("key", "text", "toxic").toArrow()
    sample = sample.sort_by([("key", "ascending"), ("text", "ascending")]).combine_chunks()
    texts = sample["text"].chunk(0) if len(sample) else pa.array([], pa.string())
    return train(texts, sample["toxic"].to_numpy().astype(np.float64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text",
                   only_clean: bool = False) -> DataFrame:
    """``key``, score (0 to 1) and predicted (1 if the score is at least 0.5) of every row.

    A null text counts as empty, and an empty text gets the score of a text
    without any evidence.  Repeated rows are all returned.  Other columns are
    left out, unless ``only_clean`` is set: then only rows that aren't toxic
    return, each whole as a struct ``row``.
    """
    found = map_texts(docs, lambda texts: [pa.array(score_texts(model, texts))], "score double", key, text,
                      (lambda found: pc.less(found["score"], TOXIC)) if only_clean else None)
    return found.select(key, "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), *["row"] * only_clean)
