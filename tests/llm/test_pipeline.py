"""Stages that turn documents into training sequences."""

import pytest

from corpus_pipeline import known_language, one_of_each_group, run


@pytest.mark.parametrize("lang", ["NULL", "'und'", "IF(doc_id = 1, 'en', 'und')"])
def test_texts_with_letters_are_kept_without_labels(spark, lang):
    docs = spark.createDataFrame([(1, "Some words"), (2, "Ещё слова"), (3, "12 + 3"), (4, ""), (5, None)], "doc_id long, text string")
    docs = docs.selectExpr("*", f"CAST({lang} AS string) AS lang")
    assert sorted(r["doc_id"] for r in known_language(spark, docs, "").collect()) == [1, 2]


def test_one_document_of_each_group_is_kept(spark):
    a, b, c = (" ".join(f"{word}{k}" for k in range(40)) for word in ("red", "green", "blue"))
    docs = spark.createDataFrame([(None, a), (None, a), (9, b), (5, b), (None, b), (5, c), (5, c)], "doc_id long, text string")
    kept = one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, a), (5, b), (5, c)], key=str)


def test_all_documents_reach_the_sequences_without_labels(spark, tmp_path):
    """Without any toxicity label, only texts without letters and near copies go."""
    spark.createDataFrame([(i, f"a text about {' '.join(f'thing{i * k}' for k in range(9))}", "en") for i in range(1, 9)]
                          + [(90, None, None), (91, "1 2 3", "en")], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = run(spark, str(tmp_path)).collect()
    assert {p["doc_id"] for p in pieces} == set(range(1, 9))
    assert sum(p["length"] for p in pieces) == sum({p["doc_id"]: p["doc_tokens"] for p in pieces}.values())
