"""urlsentry: malicious-URL analytics on Spark.

Profiles and rebalances labelled crawled pages, turns URLs, page text and
script lengths into features, trains and tunes k-NN, naive Bayes, tree and
forest classifiers, combines them by majority vote, reports their quality as
tables, and matches flagged URLs against company domains by edit distance to
expose look-alikes.  Every step is a DataFrame operator or a ``pyspark.ml``
stage.
"""

__version__ = "0.1.0"
