"""Intermediate tables that survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from featline.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared directory and read it back.

    This cuts the lineage at a table that every executor can read, so work behind
    it is never repeated.  The folders lie under ``corpus-tables``; they may be
    removed once the results built on them have been written.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/corpus-tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
