"""Languages of whole texts, and of the parts of texts that mix several.

The letters of a word belong to a script, and only languages written in it are
candidates.  Each candidate scores the word by its character n-grams.  A
Viterbi search over the words of a text then finds the best sequence of
languages, where every switch costs a penalty, so single odd words don't break
a passage but a quoted sentence forms a span of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlsentry.llm.common import map_texts, text_steps
from urlsentry.llm.ngrams import word_grams, words_of

GRAMS = (1, 2, 3, 4)
BUCKETS = 1 << 16
#: Letters of a script, as ranges of code points.
SCRIPTS = {
    "Latin": "A-Za-zªºÀ-ÖØ-öø-ʸḀ-ỿ",
    "Greek": "Ͱ-Ͽἀ-῿",
    "Cyrillic": "Ѐ-ԯ",
    "Armenian": "԰-֏",
    "Hebrew": "֐-׿",
    "Arabic": "؀-ۿݐ-ݿ",
    "Indic": "ऀ-෿",
    "Thai": "฀-๿",
    "Georgian": "Ⴀ-ჿ",
    "Kana": "぀-ヿ",
    "Han": "㐀-䶿一-鿿",
    "Hangul": "ᄀ-ᇿ가-힯",
}
#: A language is written in a script if that holds at least this share of its words.
SCRIPT_SHARE = 0.01
#: What a word in a script that the language isn't written in costs.
WRONG_SCRIPT = 50.0
WORDS_A_SEARCH = 1 << 20


@dataclass
class LanguageModel:
    """n-gram log-probabilities [bucket, language] and the languages' scripts [script, language]."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray


def script_of(words: pa.Array) -> np.ndarray:
    """Number of the first script that a word has letters of, counted from 1; 0 if none."""
    found = np.zeros(len(words), np.int64)
    for k, letters in enumerate(SCRIPTS.values(), 1):
        if not (found == 0).any():
            break
        found[(found == 0) & np.asarray(pc.match_substring_regex(words, f"[{letters}]"))] = k
    return found


def fit_languages(docs: DataFrame, sample_rows: int = 4000, key: str = "doc_id", text: str = "text",
                  label: str = "lang") -> LanguageModel:
    """Learn n-grams and scripts of each value of ``label`` from about ``sample_rows`` whole texts of its own.

    A language with fewer texts is learned from all of them, however rare it
    is.  Rows without a text or label are left out.  Counting is spread over the
    tasks; the driver gets at most one number for each bucket and language.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label")).where(
        "text is not null and label is not null")
    sizes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("of"))
    sample = rows.join(F.broadcast(sizes), "label").where(
        F.pmod(F.xxhash64("key", "text", F.lit("sample")), F.col("of")) < sample_rows).select("text", "label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in text_steps(batches):
            for label in pc.unique(step["label"]).to_pylist():
                words, codes, _ = words_of(step["text"].filter(pc.equal(step["label"], label)))
                times = np.bincount(codes, minlength=len(words))
                total = np.zeros(BUCKETS + len(SCRIPTS) + 1, np.int64)
                for gram, word in word_grams(words, GRAMS, BUCKETS):
                    total[:BUCKETS] += np.bincount(gram, times[word], BUCKETS).astype(np.int64)
                total[BUCKETS:] = np.bincount(script_of(words), times, len(SCRIPTS) + 1)
                at = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(at), pa.string()), pa.array(at), pa.array(total[at])], ["label", "at", "n"])

    counts = sample.mapInArrow(count, "label string, at long, n long").groupBy("label", "at").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["label"].unique())
    table = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(languages)))
    table[counts["at"], np.searchsorted(languages, counts["label"].to_numpy(str)) if languages else []] = counts["n"]
    grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    used = scripts >= SCRIPT_SHARE * scripts[1:].sum(0)
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), used)


def word_scores(model: LanguageModel, words: pa.Array) -> np.ndarray:
    """Log-odds of each word [word, language] against the mean of the languages; 0 for words without letters."""
    scores = np.zeros((len(words), len(model.languages)), np.float32)
    centred = model.grams - model.grams.mean(1, keepdims=True)
    for gram, word in word_grams(words, GRAMS, BUCKETS):
        for k in range(len(model.languages)):
            scores[:, k] += np.bincount(word, centred[gram, k], len(words))
    script = script_of(words)
    fits = model.scripts[script]
    scores -= np.where(fits | ~fits.any(1, keepdims=True), 0, WRONG_SCRIPT)
    scores[(script == 0) & ~np.asarray(pc.match_substring_regex(words, r"\pL"))] = 0
    return scores


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Language of each word [word] on the best path through each text, all texts step by step together."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    longest = int(lengths[0]) if scores.size else 0
    running = np.searchsorted(-lengths, -np.arange(longest), side="left")
    came = np.empty(scores.shape, np.int16)
    value = np.zeros((len(lengths), scores.shape[1]), np.float32)
    here = np.arange(scores.shape[1], dtype=np.int16)
    for t in range(longest):
        m = running[t]
        best = value[:m].argmax(1)
        switch = value[np.arange(m), best][:, None] - penalty
        stay = value[:m] >= switch
        came[starts[:m] + t] = np.where(stay, here, best[:, None])
        value[:m] = np.maximum(value[:m], switch) + scores[starts[:m] + t]
    path = np.empty(len(scores), np.int16)
    state = value.argmax(1) if scores.size else here[:0]
    for t in range(longest - 1, -1, -1):
        m = running[t]
        at = starts[:m] + t
        path[at] = state[:m]
        state[:m] = came[at, state[:m]]
    return path


def label_texts(model: LanguageModel, texts: pa.Array, penalty: float) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Main language, its share of the letters, and the spans of each text."""
    if not model.languages:
        texts = pa.array([""] * len(texts))
    words, codes, bounds = words_of(texts)
    scores = word_scores(model, words)
    size = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) * (scores != 0).any(1)
    letters = np.asarray(pc.match_substring_regex(texts, r"\pL"))
    names, shares, spans = [], [], []
    first = 0
    while first < len(texts):
        stop = max(first + 1, int(np.searchsorted(bounds, bounds[first] + WORDS_A_SEARCH, side="right")) - 1)
        own, at = codes[bounds[first]:bounds[stop]], bounds[first:stop + 1] - bounds[first]
        path = best_path(scores[own], at, penalty)
        for k, (a, b) in enumerate(zip(at[:-1], at[1:])):
            if not letters[first + k]:
                names.append("und")
                shares.append(0.0)
                spans.append([])
                continue
            part = path[a:b]
            weight = np.bincount(part, size[own[a:b]], len(model.languages))
            best = int(weight.argmax())
            names.append(model.languages[best])
            shares.append(float(weight[best] / weight.sum()) if weight.any() else 0.0)
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            spans.append([{"lang": model.languages[part[x]], "first_word": x, "words": y - x} for x, y in zip(cuts, cuts[1:])])
        first = stop
    return pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(
        spans, pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())])))


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0, key: str = "doc_id",
                       text: str = "text", only_known: bool = False) -> DataFrame:
    """Language of every whole text: ``key``, lang_pred, score and spans.

    ``score`` is the share of the text's letters in words of the main language,
    0 to 1.  ``spans`` lists stretches of words (split at white space) with
    their language.  A text that is null or has no letter is ``und`` with score
    0 and no spans, and so is every text if the model knows no language.  A
    tie goes to the language first in order.  Repeated rows are all returned.
    Other columns are left out, unless ``only_known`` is set: then only rows
    with a language return, each whole as a struct ``row``.
    """
    return map_texts(docs, lambda texts: label_texts(model, texts, penalty), "lang_pred string, score double, "
                     "spans array<struct<lang:string,first_word:long,words:long>>", key, text,
                     (lambda found: pc.not_equal(found["lang_pred"], "und")) if only_known else None)
