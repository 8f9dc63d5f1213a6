"""One job per engine step or aggregate, each over the stored fact log and spine.

They expose the building blocks of the feature job on their own: choosing
attributes and their kinds, parsing times, gating numeric aggregates by kind,
attaching aggregates to every label row, the final label ordering, the Parquet
sink, the raw-line layouts, and each aggregate alone over the flagship
attributes and windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featline.operators.engine import point_in_time_features, prepare_facts
from featline.operators.spec import CATEGORICAL, CONTINUOUS, FeatureSpec
from featline.plans.matrix import FLAGSHIP_ATTRIBUTES, FLAGSHIP_WINDOWS, SPINE_COLUMNS, flagship_spec, spine_features
from featline.sources.lines import parse_fact_lines
from featline.sources.sinks import job_output_path, read_back, write_table
from featline.sources.tables import fact_log, label_spine, read_table


def _single_aggregate(spark: SparkSession, data_dir: str, aggregate: str) -> DataFrame:
    spec = FeatureSpec.cross(FLAGSHIP_ATTRIBUTES, [aggregate], FLAGSHIP_WINDOWS)
    return spine_features(spark, data_dir, spec)


def agg_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest numeric status and balance value per label window (1, 2, 6, 18 months)."""
    return _single_aggregate(spark, data_dir, "min")


def agg_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest numeric status and balance value per label window."""
    return _single_aggregate(spark, data_dir, "max")


def agg_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation (n - 1) of status and balance per label window."""
    return _single_aggregate(spark, data_dir, "stddev")


def agg_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of numeric status and balance values per label window."""
    return _single_aggregate(spark, data_dir, "sum")


def agg_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arithmetic mean of numeric status and balance values per label window."""
    return _single_aggregate(spark, data_dir, "mean")


def agg_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population skewness m3 / m2^1.5 of status and balance per label window."""
    return _single_aggregate(spark, data_dir, "skew")


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of non-null status and balance values per label window."""
    return _single_aggregate(spark, data_dir, "count")


def agg_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text of the earliest status and balance fact per label window, by (time, fact_id)."""
    return _single_aggregate(spark, data_dir, "first")


def agg_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text of the latest status and balance fact per label window, by (time, fact_id)."""
    return _single_aggregate(spark, data_dir, "last")


def select_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the flagship attributes with a usable entity and time, and their numeric value.

    The attribute filter and null checks reach the Parquet scan as pushed filters.
    """
    spec = flagship_spec()
    f = prepare_facts(fact_log(spark, data_dir), spec)
    return f.select(F.col("seq").alias("fact_id"), "entity", "attribute", "value", "fact_time", F.col("x").alias("value_num"))


def kind_gating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of balance (continuous) and channel (categorical): the categorical sum stays null."""
    spec = FeatureSpec.cross({"balance": CONTINUOUS, "channel": CATEGORICAL}, ["sum", "count"], [1, 6])
    return spine_features(spark, data_dir, spec)


def attach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1-month balance count attached to every usable spine row: repeated labels share
    their value and labels without facts get 0."""
    spec = FeatureSpec.cross({"balance": CONTINUOUS}, ["count"], [1])
    return spine_features(spark, data_dir, spec)


def order_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship features sorted by label time, then entity, with one final sort."""
    spec = flagship_spec()
    out = point_in_time_features(label_spine(spark, data_dir), fact_log(spark, data_dir), spec, order_by_label=True)
    return out.select(*SPINE_COLUMNS, *[f.name for f in spec.features])


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship features written as unpartitioned Parquet, replacing earlier output, then read back."""
    out = order_by_label(spark, data_dir)
    path = write_table(out, job_output_path(spark, "flagship_features", data_dir))
    return read_back(spark, path, out)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact-line times parsed as wall-clock ``timestamp_ntz``: null unless a real instant in the file's layout."""
    parsed = parse_fact_lines(read_table(spark, data_dir, "fact_lines"))
    return parsed.where(F.col("reason").isNull() | (F.col("reason") == "time")).select(
        "line_id", "file_name", "fact_time"
    )


def scan_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact-file layout (header rows, pipes or commas, date-only times, byte-order marks)
    parsed into typed rows with a rejection reason."""
    return parse_fact_lines(read_table(spark, data_dir, "fact_lines"))
