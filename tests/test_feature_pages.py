"""Balanced training pages against the pages that they are drawn from."""

from urlsentry.plans.context import balanced_training_pages


def test_balanced_pages_are_whole_and_read_from_storage(spark, tmp_path):
    # made-up pages, every tenth of them bad and every seventh delivered twice
    pages = spark.range(400).selectExpr(
        "id AS row_id", "concat('http://a', id, '.com/') AS url", "id AS url_len", "'1.1.1.1' AS ip_add", "'India' AS geo_loc", "'com' AS tld",
        "'complete' AS who_is", "'yes' AS https", "double(id) AS js_len", "0D AS js_obf_len", "concat('text ', id) AS content",
        "IF(id % 10 = 0, 'bad', 'good') AS label", "timestamp('2026-01-01') AS fetched_at")
    pages.unionByName(pages.where("row_id % 7 = 0")).write.parquet(f"{tmp_path}/web_train.parquet")
    chosen = balanced_training_pages(spark, str(tmp_path), f"{tmp_path}/out")
    assert all(f"{tmp_path}/out/" in f for f in chosen.inputFiles())
    rows = chosen.collect()
    assert len({r["row_id"] for r in rows}) == len(rows) == 80
    assert {r["row_id"] for r in rows if r["label"] == 1} == set(range(0, 400, 10))
    assert all(r["content"] == f"text {r['row_id']}" for r in rows)
