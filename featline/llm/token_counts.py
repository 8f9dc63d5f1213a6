"""Token counts of documents through a cache keyed by content and tokenizer version.

Encoding is the costly part of counting, and corpora repeat themselves from one
delivery to the next.  So counts are stored under the digest of the content and
the digest of the tokenizer file; a run encodes each distinct missing text once and
appends its count.
"""

from __future__ import annotations

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featline.llm.storage import stored
from featline.llm.tokenizer import TokenizerFile

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


def token_counts(
    docs: DataFrame, tokenizer: TokenizerFile, cache_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every whole text: ``(id, n_bytes, n_tokens)``, one row per input row.

    ``cache_path`` is a Parquet folder that all executors reach; it is created when
    missing and only ever appended to, so an interrupted run leaves it valid.  Two
    runs at once may store a count twice, which does no harm.  A null text counts
    as an empty one, with 0 tokens.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    distinct = rows.groupBy("digest").agg(F.first("text").alias("text"))
    missing = distinct.join(_cached(docs, tokenizer, cache_path), "digest", "left_anti")

    @F.pandas_udf("long")
    def count(batches: pd.Series) -> pd.Series:
        return pd.Series([len(encoder_of(tokenizer).ids(t)) for t in batches], dtype="int64")

    new = missing.select("digest", count("text").alias("n_tokens"), F.lit(tokenizer.version).alias("tokenizer"))
    new.write.mode("append").partitionBy("tokenizer").parquet(cache_path)
    known = _cached(docs, tokenizer, cache_path).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return (
        rows.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
        .join(stored(known, "token-counts"), "digest")
        .select("id", "n_bytes", "n_tokens")
    )


_encoders: dict = {}


def encoder_of(tokenizer: TokenizerFile):
    """The encoder of a file, built once in each Python worker."""
    if tokenizer not in _encoders:
        _encoders[tokenizer] = tokenizer.encoder()
    return _encoders[tokenizer]


def _cached(docs: DataFrame, tokenizer: TokenizerFile, path: str) -> DataFrame:
    """Stored counts of this tokenizer version; none if the cache doesn't exist yet."""
    spark = docs.sparkSession
    try:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        cache = spark.createDataFrame([], CACHE_SCHEMA)
    return cache.where(F.col("tokenizer") == tokenizer.version).select("digest", "n_tokens")
