"""How pages and model quality differ outside the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsentry.functions.urls import host_of, url_part
from urlsentry.operators.ensemble import ALL_MODELS
from urlsentry.operators.joins import checked_broadcast
from urlsentry.operators.metrics import confusion_counts, metric_columns
from urlsentry.operators.ordering import totals_before
from urlsentry.operators.pages import distinct_pages
from urlsentry.operators.suffix import registered_domains
from urlsentry.plans.evaluation import counts_sql, metrics_sql
from urlsentry.plans.pages import suffix_sql
from urlsentry.sources.tables import read_pages, read_table

LENGTHS = ["url_len", "js_len", "js_obf_len"]
CODES = ["who_is", "https", "tld", "geo_loc"]


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance between training and test pages in each raw attribute, 0 for equal distributions, at most 1.

    Lengths: the largest gap between the shares of pages up to any value, nulls
    left out.  Others: half the summed differences of each value's share, null
    being a value.  Null if a table has no page to count.
    """
    parts = [distinct_pages(read_pages(spark, base_dir, which), [*LENGTHS, *CODES]).withColumn("train", F.lit(which == "train"))
             for which in ("train", "test")]
    pages = parts[0].unionByName(parts[1])
    counts = [F.count_if("train").alias("train"), F.count_if(~F.col("train")).alias("test")]

    def counted(columns: list[str], kind: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast(kind).alias("value")) for c in columns])
        return pages.select("train", F.inline(cells)).groupBy("attribute", "value").agg(*counts)

    def with_totals(values: DataFrame) -> DataFrame:
        totals = values.groupBy("attribute").agg(F.sum("train").alias("all_train"), F.sum("test").alias("all_test"))
        return values.join(F.broadcast(totals), "attribute")  # a row per attribute

    def gap(train: str, test: str):
        return F.abs(F.try_divide(train, "all_train") - F.try_divide(test, "all_test"))

    lengths = totals_before(counted(LENGTHS, "double").where("value is not null"), "attribute", "value", ["train", "test"])
    up_to = lengths.withColumns({"train_up_to": F.col("train_before") + F.col("train"), "test_up_to": F.col("test_before") + F.col("test")})
    found = with_totals(up_to).groupBy("attribute").agg(F.max(gap("train_up_to", "test_up_to")).alias("distance")).unionByName(
        with_totals(counted(CODES, "string")).groupBy("attribute").agg((F.sum(gap("train", "test")) / 2).alias("distance")))
    return spark.createDataFrame([(c,) for c in LENGTHS + CODES], "attribute string").join(found, "attribute", "left")


_ATTRIBUTES = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS attribute, {kind} AS kind, CAST({c} AS VARCHAR) AS code, {value} AS value, train FROM pages"
    for c, kind, value in [*((c, 0, f"CAST({c} AS DOUBLE)") for c in LENGTHS), *((c, 1, "NULL") for c in CODES)])
FEATURE_DRIFT_SQL = f"""
WITH pages AS (
    SELECT DISTINCT ON (row_id) *, true AS train FROM web_train UNION ALL SELECT DISTINCT ON (row_id) *, false FROM web_test
), cells AS ({_ATTRIBUTES}),
counts AS (
    SELECT attribute, kind, code, value, count(*) FILTER (train) AS a, count(*) FILTER (NOT train) AS b
    FROM cells WHERE kind = 1 OR value IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, a / nullif(sum(a) OVER w, 0) - b / nullif(sum(b) OVER w, 0) AS own,
           sum(a) OVER u / nullif(sum(a) OVER w, 0) - sum(b) OVER u / nullif(sum(b) OVER w, 0) AS up_to
    FROM counts WINDOW w AS (PARTITION BY attribute), u AS (PARTITION BY attribute ORDER BY value)
)
SELECT attribute, CASE WHEN any_value(kind) = 1 THEN sum(abs(own)) / 2 ELSE max(abs(up_to)) END AS distance FROM shares GROUP BY attribute
"""


def unseen_domain_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of each model on test pages of domains that training pages have, and on pages of all others.

    Domains are looked up once for each host, so a host with many pages is one row.
    """
    host = host_of(url_part("url", "authority")).alias("host")
    rules = read_table(spark, base_dir, "suffix_rules")
    trained = registered_domains(read_pages(spark, base_dir, "train").select(host), rules).select("domain").distinct()
    pages = distinct_pages(read_pages(spark, base_dir, "test"), ["url"]).select("row_id", host)
    seen = registered_domains(pages, rules).join(trained, "domain", "left_semi").select("host", F.lit(True).alias("seen"))
    scored = (read_table(spark, base_dir, "model_predictions").join(pages, "row_id").join(checked_broadcast(seen), "host", "left")
              .withColumn("seen", F.coalesce("seen", F.lit(False))))
    counts = confusion_counts(scored, ALL_MODELS, by=("seen",))
    return counts.select("model", "seen", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("pages"),
                         (F.col("tp") + F.col("fn")).alias("bad_pages"), *[v.alias(k) for k, v in metric_columns().items()])


_BOTH_TABLES = "(SELECT 'train' || row_id AS row_id, url FROM web_train UNION ALL SELECT 'test' || row_id, url FROM web_test)"
UNSEEN_DOMAIN_METRICS_SQL = f"""
WITH {suffix_sql(_BOTH_TABLES)},
domains AS (
    SELECT row_id, array_to_string(list_slice(string_split(host, '.'), -(len(string_split(suffix, '.')) + 1), -1), '.') AS domain FROM t WHERE suffix IS NOT NULL
), scored AS (
    SELECT m.*, coalesce(d.domain IN (SELECT domain FROM domains WHERE row_id LIKE 'train%'), false) AS seen
    FROM model_predictions m JOIN (SELECT DISTINCT row_id FROM web_test) USING (row_id) LEFT JOIN domains d ON d.row_id = 'test' || m.row_id
), counts AS ({counts_sql(ALL_MODELS, "scored", "seen")})
SELECT model, seen, tp + fp + fn + tn AS pages, tp + fn AS bad_pages, {metrics_sql()} FROM counts
"""
