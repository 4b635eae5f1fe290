"""CSV scan and sink for page and feature tables.

Page text holds quotes, commas and newlines, so records may span lines:
``multiLine`` with ``"`` as the escape reads them whole.  Such a file can't be
split across tasks; ``write_csv`` therefore writes many of bounded size.  A null
is an empty field and an empty text a pair of quotes, so both survive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")
ROWS_A_FILE = 200_000
EXACT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             index_column: str | None = None,
             null_tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Read a headered CSV whose fields may hold quotes, commas and newlines.

    ``index_column`` names the unnamed first column (pandas' index), which is
    read as the row key.  With a ``schema``, columns are found by their name in
    the header, whatever their order.  Strings equal to one of ``null_tokens``
    become null; with none, what ``write_csv`` wrote comes back unchanged.
    """
    # the reader also takes quoted text for null if it equals this, so it must be a text that no file holds
    df = spark.read.options(header=True, multiLine=True, escape='"', quote='"', emptyValue="", nullValue=uuid.uuid4().hex,
                            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    if index_column is not None:
        df = df.withColumnRenamed(df.columns[0], index_column)
    if schema is not None:
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    tokens = list(null_tokens)
    return df.select([
        F.when(F.col(f.name).isin(tokens), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) and tokens else F.col(f.name)
        for f in df.schema.fields
    ])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", rows_a_file: int = ROWS_A_FILE) -> str:
    """Write a table as headered CSV files without loss: text as it is, full doubles, times to the microsecond."""
    df.write.mode(mode).options(
        header=True, escape='"', quote='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        timestampFormat=EXACT_TIME, maxRecordsPerFile=rows_a_file).csv(path)
    return path
