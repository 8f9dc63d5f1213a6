"""Table writers.

Outputs are Parquet folders written with ``mode('overwrite')``: a rerun, also
after a stop part-way, replaces whatever an earlier attempt left behind,
because Spark's commit protocol only publishes a job's files once it succeeds.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from featline.session import shared_dir


def job_output_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Stable output folder of a job under the cluster's shared directory.

    ``source`` (the input folder) namespaces the output, so runs over different
    inputs never mix while reruns over the same input land in the same place.
    """
    base = f"{shared_dir(spark).rstrip('/')}/featline-tables/{name}"
    if source is None:
        return base
    return f"{base}/{hashlib.sha1(source.encode()).hexdigest()[:16]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written table with the schema it was written from, columns in the same order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)
