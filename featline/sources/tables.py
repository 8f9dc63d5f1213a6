"""Readers for the stored Parquet tables a feature job consumes.

Every reader takes the folder holding the tables as an argument and returns a
lazy DataFrame; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact log in the engine's shape: ``entity, attribute, value, fact_time, seq``.

    ``seq`` is the delivery id, which breaks ties between facts of equal time.
    """
    f = read_table(spark, data_dir, "facts")
    return f.select("entity", "attribute", "value", "fact_time", F.col("fact_id").alias("seq"), "fact_id", "ingested_at", "source")


def label_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spine")
