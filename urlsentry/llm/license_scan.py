"""Finds licence notices in texts by their rarest words.

Every known notice has a key phrase that must stand in the text word by word.
An index lists, for the two rarest words of each key phrase, the notices they
belong to and their places in them.  A text's words are looked up there, and
notices whose two words stand at the right distance are verified by their whole
key phrase, so no text that holds a key phrase is missed.  How much of the
notice stands around it gives the score.
"""

from __future__ import annotations

from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """A licence notice: its label, wording and the phrase in it that must stand in a text."""

    label: str
    wording: str
    phrase: str


#: Phrases that name a licence by themselves.
PHRASES = [Notice("cc-by", "cc by", "cc by"),
           Notice("gpl", "general public license", "general public license"),
           Notice("reserved", "all rights reserved", "all rights reserved")]

#: Usual wordings of notices in files and on pages.
NOTICES = [
    Notice("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
           "creative commons attribution noncommercial"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
           "creative commons attribution sharealike"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    Notice("cc0", "dedicated to the public domain under cc0 1 0 universal", "cc0 1 0"),
    Notice("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
           "permission to use copy modify and or distribute this software"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Notice("mit", "released under the mit license", "the mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]

#: A-Z are lower-cased; every other ASCII character but a-z and digits separates words.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())
#: One number holds a notice and where it would start: the notice times this, plus the start.
STARTS = 1 << 40


def words_of(text: str) -> Column:
    """A text's words in order; none for a null text."""
    spaced = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER + BETWEEN, LOWER + " " * len(BETWEEN))
    return F.array_remove(F.split(spaced, " "), "")


def let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def rarity(docs: DataFrame, vocabulary: list[str], text: str) -> dict[str, float]:
    """Inverse document frequency of each word of ``vocabulary``, counted over all texts."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    held = docs.select(F.explode(F.array_append(F.array_intersect(words_of(text), known), F.lit(""))).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # at most a row per word
    return {w: log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) for w in vocabulary}


def literal(values: list) -> Column:
    return F.array(*[F.lit(v) for v in values])


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: list[Notice] = PHRASES,
                  notices: list[Notice] = NOTICES) -> DataFrame:
    """Licence phrases and notices of every text, one row per row of ``docs``.

    Returns ``key``, ``n_words``, ``n_base`` (places of ``phrases``), their
    smallest and largest start as ``first_word`` and ``last_word`` (null without
    any), ``base_labels`` and ``labels`` (of ``phrases``, and of these and
    ``notices``; sorted, joined by commas), ``places`` (label, start and share of
    the wording in place) and ``score``, the largest share; 0 where nothing is
    found.  A null text is empty.
    """
    known = [*phrases, *notices]
    wordings = [n.wording.split() for n in known]
    keys = [n.phrase.split() for n in known]
    starts = [next(k for k in range(len(w)) if w[k:k + len(p)] == p) for w, p in zip(wordings, keys)]
    rare = rarity(docs, sorted({w for p in keys for w in p}), text)
    index: dict[str, list[int]] = {}
    for which, phrase in enumerate(keys):
        for word in sorted(set(phrase), key=lambda w: (-rare[w], w))[:2]:
            index.setdefault(word, []).append(which * STARTS - phrase.index(word))
    anchors = sorted(index)
    postings = F.create_map(*[c for w in anchors for c in (F.lit(w), literal(index[w]))])

    def found_in(words: Column) -> Column:
        at = F.filter(F.transform(words, lambda w, k: F.when(w.isin(anchors), F.struct(w.alias("word"), k.cast("long").alias("at")))), F.isnotnull)
        met = F.array_sort(F.flatten(F.transform(at, lambda hit: F.transform(F.element_at(postings, hit["word"]), lambda p: p + hit["at"]))))
        # a notice's two words meet in one number, which then stands twice in a row
        pairs = let(met, lambda m: F.filter(F.transform(m, lambda x, k: F.when(x == F.get(m, k + 1), x)), F.isnotnull))
        candidates = F.transform(pairs, lambda x: F.struct(
            F.floor((x + STARTS // 2) / STARTS).cast("int").alias("notice"),
            F.pmod(x, F.lit(STARTS)).cast("int").alias("start")))
        return F.filter(candidates, lambda c: F.forall(
            F.transform(F.get(F.array(*map(literal, keys)), c["notice"]), lambda w, k: F.coalesce(w == F.get(words, c["start"] + k), F.lit(False))),
            lambda same: same))

    def share(words: Column, place: Column) -> Column:
        """Share of a notice's wording that stands where its key phrase puts it."""
        wording = F.get(F.array(*map(literal, wordings)), place["notice"])
        begin = place["start"] - F.get(literal(starts), place["notice"])
        return F.size(F.filter(F.transform(wording, lambda w, k: w == F.get(words, begin + k)), lambda same: same)) / F.size(wording)

    def described(words: Column) -> Column:
        places = F.transform(found_in(words), lambda p: F.struct(
            F.get(literal([n.label for n in known]), p["notice"]).alias("label"), p["start"].cast("long").alias("start"),
            (p["notice"] < len(phrases)).alias("base"), share(words, p).alias("share")))
        return F.struct(F.size(words).cast("long").alias("n_words"), places.alias("places"))

    def joined(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    places, base = F.col("found.places"), F.col("base")
    return (docs.select(F.col(key).alias("key"), let(words_of(text), described).alias("found"))
            .select("key", "found", F.filter(places, lambda p: p["base"]).alias("base"))
            .select(F.col("key").alias(key), "found.n_words", F.size(base).cast("long").alias("n_base"),
                    F.array_min(F.transform(base, lambda p: p["start"])).alias("first_word"),
                    F.array_max(F.transform(base, lambda p: p["start"])).alias("last_word"),
                    joined(base).alias("base_labels"), joined(places).alias("labels"),
                    F.coalesce(F.array_max(F.transform(places, lambda p: p["share"])), F.lit(0.0)).alias("score"), places.alias("places")))
