"""Operators on texts against plain versions, exact round trips and held-out rows."""

import os
import re
import zlib
from time import perf_counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from urlsentry.llm import queries
from urlsentry.llm.html_text import extract_main_text, main_text
from urlsentry.llm.language import fit_languages, identify_languages
from urlsentry.llm.packing import combinations, pack_documents, repeat_counts
from urlsentry.llm.piece_sampling import decode_segmentations, sample_segmentations
from urlsentry.llm.sharding import shard_documents
from urlsentry.llm.simhash import simhash_groups
from urlsentry.llm.token_counts import count_tokens
from urlsentry.llm.toxicity import BUCKETS, ToxicityModel, fit_toxicity, score_toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts: null, empty, blank, repeated and long ones, with columns that clash with inner names."""
    long = " ".join(f"word{i % 911}" for i in range(30_000))
    texts = [None, "", " \n\t ", "Hello, World.", "Hello, World.", "...", "a  b", " lead and trail ", "don't STOP İstanbul",
             "<|endoftext|> x <|ENDOFTEXT|>", "BİLGİ. T.C. İ. İ, \u0958. \u0958\u093c, \u212a., ẞ.", "日本語 テキスト", "été \U0001F600", "x" * 5000, long]
    rows = [(i, t, None if i % 3 else "en") for i, t in enumerate(texts)] + [(3, "Hello, World.", "en")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns(
        {"row": F.lit(1), "key": F.lit("k"), "size": F.lit(None).cast("int")}).cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")


def rows_of(df):
    return [(r["doc_id"], r["text"] or "") for r in df.collect()]


def test_token_counts_match_the_encoder(odd_docs, no_docs):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    want = sorted((i, len(t.encode()), len(model.encode(t))) for i, t in rows_of(odd_docs))
    got = count_tokens(odd_docs).collect()
    assert sorted((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in got) == want
    assert all(r["over_limit"] == (r["n_tokens"] > 4096) for r in got)
    assert count_tokens(no_docs).count() == 0


def test_every_token_is_packed_once(odd_docs, no_docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    pieces = pack_documents(odd_docs, window=64).collect()
    left = {}
    for i, t in rows_of(odd_docs):
        left.setdefault(i, []).append(np.array(tokenizer.encode(t, add_special_tokens=False).ids + [1], "<u4"))
    assert sum(p["length"] for p in pieces) == sum(len(x) for own in left.values() for x in own)
    for p in pieces:
        assert any(len(x) == p["doc_tokens"] and zlib.crc32(x[p["start"]:p["start"] + p["length"]]) == p["ids_crc32"] for x in left[p["doc_id"]])
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert sorted(sequences) == list(range(len(sequences)))
    for own in sequences.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
    assert sum(sum(n for _, n in own) < 64 for own in sequences.values()) <= 1
    assert pack_documents(no_docs).count() == 0


def test_repeats_stay_within_the_histogram():
    histogram = np.random.default_rng(0).integers(0, 50, 128)
    histogram[0] = 0
    ways, counts = repeat_counts(histogram, 128)
    used = np.zeros(128, int)
    for (a, i, b, j), n in zip(ways, counts):
        assert i * a + j * b == 128
        used[a] += i * n
        used[b] += j * n
    assert (used <= histogram).all() and used.sum() > 0.7 * histogram.sum()
    assert len(combinations(7)) == len({tuple(x) for x in combinations(7)})


def plain_fingerprint(text):
    from xxhash import xxh64_intdigest
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark, odd_docs, no_docs):
    near = [(100 + i, " ".join(f"w{k}" for k in range(400) if k != 7 * i)) for i in range(30)]  # made-up near copies
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(near, "doc_id long, text string"))
    prints = [(i, plain_fingerprint(t)) for i, t in rows_of(docs)]
    group = list(range(len(prints)))
    for _ in prints:
        for a, (_, x) in enumerate(prints):
            for b, (_, y) in enumerate(prints):
                if (x ^ y).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    want = sorted((i, f"{f:016x}", min(j for (j, _), h in zip(prints, group) if h == g)) for (i, f), g in zip(prints, group))
    assert sorted(tuple(r) for r in simhash_groups(docs).collect()) == want
    assert simhash_groups(no_docs).count() == 0


def test_segmentations_are_distinct_and_decode(odd_docs, no_docs):
    found = decode_segmentations(sample_segmentations(odd_docs, samples=3)).collect()
    texts = {}
    for i, t in rows_of(odd_docs):
        texts.setdefault(i, set()).add(t)
    assert all(r["text"] in texts[r["doc_id"]] for r in found)
    assert {r["doc_id"] for r in found} == set(texts)
    once = [(r["doc_id"], tuple(r["ids"])) for r in found if r["doc_id"] != 3]
    assert len(once) == len(set(once))
    assert sample_segmentations(no_docs).count() == 0


def test_first_samples_follow_their_probability(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'ab cd' AS text")
    found = sample_segmentations(docs, samples=2).toPandas()
    found["ids"] = found["ids"].map(tuple)
    share = found[found["sample"] == 1]["ids"].value_counts(normalize=True)
    odds = np.exp(found.drop_duplicates("ids").set_index("ids")["log_prob"])
    assert all(abs(share[k] - odds[k]) < 0.015 for k in share.index)


def test_shards_are_even_and_keep_equal_texts_together(spark, mid_dir, odd_docs, no_docs):
    found = queries.document_shards(spark, mid_dir).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert sorted(sizes.index) == list(range(24))
    assert sizes.max() - sizes.min() <= 2 * found.groupby("text_crc32")["size"].sum().max()
    assert found.groupby(["text_crc32", "size"])["shard"].nunique().max() == 1
    assert all(sorted(x) == list(range(len(x))) for _, x in found.groupby("shard")["slot"])
    assert shard_documents(odd_docs, shards=3).count() == odd_docs.count()
    assert shard_documents(no_docs, shards=3).count() == 0


def test_languages_of_unseen_documents(spark, mid_dir, odd_docs, no_docs):
    base = mid_dir
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    unseen = queries.document_languages(spark, base).where("held_out").join(docs, "doc_id").toPandas()
    assert (unseen["lang_pred"] == unseen["lang"]).mean() > 0.95
    model = fit_languages(odd_docs)
    found = {r["doc_id"]: r for r in identify_languages(odd_docs, model).collect()}
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (0, 1, 2, 5))
    assert found[13]["lang_pred"] == "en"
    assert identify_languages(odd_docs, fit_languages(no_docs)).where("lang_pred <> 'und'").count() == 0


def test_rare_languages_are_learned(spark):
    docs = spark.range(3000).selectExpr("IF(id < 2990, id, NULL) AS doc_id", "concat(IF(id < 2990, 'plain words ', 'ganz andere '), id) AS text",
                                        "IF(id < 2990, 'en', 'de') AS lang")
    assert fit_languages(docs, sample_rows=20).languages == ["de", "en"]


def test_toxicity_of_misspelt_words(spark, odd_docs, no_docs):
    # made-up texts: "zorgblat" and its variants stand for toxic words
    clean = [" ".join(f"plain{(7 * i + k) % 40}" for k in range(30)) for i in range(200)]
    toxic = [t + f" zorgblat{'aeiou'[i % 5]}" for i, t in enumerate(clean)]
    docs = spark.createDataFrame(list(enumerate(clean + toxic)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "CAST(doc_id >= 200 AS INT) AS toxic")
    model = fit_toxicity(docs, labels)
    asked = spark.createDataFrame([(0, clean[0]), (1, clean[1] + " zorgblatting")], "doc_id long, text string")
    assert {r["doc_id"]: r["predicted"] for r in score_toxicity(asked, model).collect()} == {0: 0, 1: 1}
    scores = score_toxicity(odd_docs, model).collect()
    assert len(scores) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in scores)
    assert score_toxicity(no_docs, fit_toxicity(no_docs, labels)).count() == 0


WORDS = ("Many words here. " * 9).strip()


@pytest.mark.parametrize("page, text", [
    ("", ""),
    ("<main><p>One  &amp;\n two<em>three</em></p></main>", "One & twothree"),
    ("<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>Some <b>bold</b> text.<p>More.</article><footer>Made by us</footer>",
     "Title\nSome bold text.\nMore."),
    ("<article><p>Kept.</p><script>var a='<p>no</p>';</script><div class='comments'><p>Nice words, thank you.</p></div></article>", "Kept."),
    ("<header><h1>Site</h1><p>Made for you</p></header><div class='post'><h2>A plain title</h2><p>" + "Many words here. " * 9
     + "</p></div><aside><ul><li><a href=1>One</a><li><a href=2>Two</a></ul></aside><form>Your name <button>Send</button></form>",
     "A plain title\n" + ("Many words here. " * 9).strip()),
    ("<article><p>Cut off in the midd", "Cut off in the midd"),
    ("<article><p>Before <svg class='icon' width=\"9\"/>after.</p><p>More.</p><svg><title>Icon</title></svg><p>Last.</p></article>", "Before after.\nMore.\nLast."),
    *[(f"<{tag}><nav><a href=/>Home</a></nav><article><p>{WORDS}</p><p>{WORDS}</p></article><div class='comments'><p>{WORDS * 9}</p></div></{tag.split()[0]}>",
       f"{WORDS}\n{WORDS}") for tag in ("div class='has-sidebar'", "div class='no-sidebar'", "section class='wy-nav-content-wrap'", "form")],
    *[(f"<{tag}><nav><a href=/>Home</a></nav><div><p>{WORDS}</p><p>{WORDS}</p></div></{tag.split()[0]}><footer>Made by us</footer>", f"{WORDS}\n{WORDS}")
      for tag in ("div class='has-sidebar'", "section class='wy-nav-content-wrap'", "form id='page'")],
    # linked titles, paragraphs and list items, names that only sound like asides, short pages and short endings
    (f"<article><h1><a href=1>A linked title</a></h1><p>{WORDS}</p><p><a href=2>A paragraph that is a link</a></p><ul><li><a href=3>One</a><li><a href=4>Two</a>"
     f"<li><a href=5>Three</a></ul><p>{WORDS}</p></article>", f"A linked title\n{WORDS}\nA paragraph that is a link\nOne\nTwo\nThree\n{WORDS}"),
    (f"<article><p>{WORDS}</p><p>{WORDS}</p><section class='market-share'><h2>Market share</h2><p>{WORDS}</p></section><div class='share-buttons'><a href=1>Post</a>"
     f"<a href=2>Mail</a></div><section id='related-work'><h2>Other work</h2><p>{WORDS}</p></section></article>",
     f"{WORDS}\n{WORDS}\nMarket share\n{WORDS}\nOther work\n{WORDS}"),
    ("<p>Hello world.</p>", "Hello world."),
    (f"<nav><a href=/>Home</a></nav><div><p>{WORDS}</p><p>That is all.</p><p>The end.</p></div><footer>Made by us</footer>", f"{WORDS}\nThat is all.\nThe end."),
    ("<article><p>1 < 2 and <b title='>'>3</b> > 2</p></article>", "1 < 2 and 3 > 2"),
    (f"<div class='sidebar'><main><p>{WORDS}</p></main></div>", WORDS),
    (f"<article><p>{WORDS}</p></article><div class='related-posts'><article><p>Another title</p></article></div>", WORDS),
])
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<a ", "<p>x</div>", "<p title='>", "<script>", "<!-- ", "< ", "</a", "<div class='menu'><p>x", '<b "x>', "</script   ", "<svg/>"])
def test_broken_pages_take_linear_time(part):
    start = perf_counter()
    main_text(part * (1_000_000 // len(part)))
    assert perf_counter() - start < 10


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", None), (1, "u", None), (2, None, "<article><p>Héé</p></article>")], "page_id long, url string, html string")
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in extract_main_text(pages).collect()) == [(1, "", 0), (1, "", 0), (2, "Héé", 3)]


def test_carried_rows_keep_clashing_columns(spark):
    rows = [(1, None, "a", 0.5), (2, "plain words here", "b", None), (None, "", None, 1.0), (2, "plain words here", "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `predicted` string, score double")
    scored = score_toxicity(docs, ToxicityModel(np.zeros(BUCKETS), -1.0), only_clean=True)
    assert sorted(scored.select("row.*").collect(), key=str) == sorted(docs.collect(), key=str)
    assert scored.select("row.*").columns == docs.columns
    assert {round(r["score"], 3) for r in scored.collect()} == {0.269}
    assert score_toxicity(docs, ToxicityModel(np.zeros(BUCKETS), 1.0), only_clean=True).count() == 0


@pytest.mark.parametrize("toxic", ["NULL", "0", "1", "doc_id % 2"])
def test_no_text_is_toxic_without_evidence(spark, toxic):
    """Texts that share no word say nothing about others, and neither do labels of one class."""
    docs = spark.range(40).selectExpr("id AS doc_id", "concat('only', id) AS text")
    model = fit_toxicity(docs, docs.selectExpr("doc_id", f"CAST({toxic} AS int) AS toxic"))
    assert score_toxicity(docs, model, only_clean=True).count() == 40


def test_toxicity_is_learned_from_long_texts(spark):
    # made-up texts: "zorgblat" stands for a toxic word
    docs = spark.range(60).selectExpr("id AS doc_id", "repeat(concat('some plain words ', IF(id < 30, 'zorgblat ', 'and more ')), 2000) AS text")
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "CAST(doc_id < 30 AS int) AS toxic"))
    assert {r["doc_id"] for r in score_toxicity(docs, model).where("predicted = 1").collect()} == set(range(30))
