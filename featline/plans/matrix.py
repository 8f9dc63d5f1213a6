"""Point-in-time feature tables over the fact log and the label spine.

Every job here keeps one row per usable spine row (entity and label time both
present), passes the spine's columns through, and aggregates only facts of the
label's exact entity text that are strictly older than the label time and
inside the lookback window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featline.functions.timeutil import days_between, minus_months, month_start
from featline.operators.engine import point_in_time_features
from featline.operators.spec import CATEGORICAL, CONTINUOUS, Feature, FeatureSpec, Window
from featline.sources.tables import fact_log, label_spine

SPINE_COLUMNS = ["label_id", "entity", "label_time", "target", "campaign"]

# The flagship job: status and balance, four aggregates, four month windows.
FLAGSHIP_ATTRIBUTES = {"status": CONTINUOUS, "balance": CONTINUOUS}
FLAGSHIP_AGGREGATES = ["sum", "min", "max", "stddev"]
FLAGSHIP_WINDOWS = [1, 2, 6, 18]


def flagship_spec() -> FeatureSpec:
    return FeatureSpec.cross(FLAGSHIP_ATTRIBUTES, FLAGSHIP_AGGREGATES, FLAGSHIP_WINDOWS)


def spine_features(spark: SparkSession, data_dir: str, spec: FeatureSpec, strategy: str = "sweep") -> DataFrame:
    facts = fact_log(spark, data_dir)
    spine = label_spine(spark, data_dir)
    out = point_in_time_features(spine, facts, spec, strategy=strategy)
    return out.select(*SPINE_COLUMNS, *[f.name for f in spec.features])


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, min, max and sample stddev of status and balance over 1, 2, 6 and 18 months."""
    return spine_features(spark, data_dir, flagship_spec())


def feature_matrix_all_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine aggregates of balance (continuous) and channel (categorical) over 1 and 6 months."""
    spec = FeatureSpec.cross(
        {"balance": CONTINUOUS, "channel": CATEGORICAL},
        ["count", "sum", "mean", "min", "max", "stddev", "skew", "first", "last"],
        [1, 6],
    )
    return spine_features(spark, data_dir, spec)


def feature_matrix_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship features as one row per label, attribute, aggregate and window.

    Built wide in one pass, then unpivoted row-locally (no shuffle), which keeps
    very wide specs out of a single huge row schema downstream.
    """
    spec = flagship_spec()
    wide = spine_features(spark, data_dir, spec)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.attribute).alias("attribute"),
                F.lit(f.aggregate).alias("aggregate"),
                F.lit(f.window.n).cast("int").alias("window_months"),
                F.col(f.name).cast("double").alias("value"),
            )
            for f in spec.features
        ]
    )
    return wide.select("label_id", F.inline(entries))


def tombstone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance and channel features with the tombstone marker ``NA`` read as a missing value."""
    feats = []
    for att, kind, aggs in (("balance", CONTINUOUS, ["count", "mean", "last"]), ("channel", CATEGORICAL, ["count", "last"])):
        for n in (1, 6):
            for agg in aggs:
                feats.append(Feature(f"{att}_{agg}_{n}", att, agg, Window(n), kind))
    spec = FeatureSpec(feats, tombstones={"balance": "NA", "channel": "NA"})
    return spine_features(spark, data_dir, spec)


def force_categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance and status with status forced to categorical: its numeric columns stay null."""
    spec = FeatureSpec.cross(
        {"balance": "int", "status": "int"}, ["count", "sum", "max", "last"], [1, 6], force_categorical=["status"]
    )
    return spine_features(spark, data_dir, spec)


def null_replacement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance features over 1, 4 and 6 months with null feature values replaced by 0."""
    spec = FeatureSpec.cross({"balance": CONTINUOUS}, ["count", "sum", "max", "stddev"], [1, 4, 6], null_replacement=0)
    return spine_features(spark, data_dir, spec)


def geomean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geometric mean of txn_amount and login_count over 1 and 6 months (log space, zero and sign rules)."""
    spec = FeatureSpec.cross({"txn_amount": CONTINUOUS, "login_count": CONTINUOUS}, ["geomean"], [1, 6])
    return spine_features(spark, data_dir, spec)


def gradient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend (units per day) of balance and risk_score over 1, 3 and 6 months."""
    spec = FeatureSpec.cross({"balance": CONTINUOUS, "risk_score": CONTINUOUS}, ["gradient"], [1, 3, 6])
    return spine_features(spark, data_dir, spec)


def num_flips_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of value changes of status and channel over 1, 2 and 8 months."""
    spec = FeatureSpec.cross({"status": CATEGORICAL, "channel": CATEGORICAL}, ["num_flips"], [1, 2, 8])
    return spine_features(spark, data_dir, spec)


def day_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample day-window spec: age (continuous) and balance (declared string, so
    categorical) with sum, min, max and stddev over 30 to 720 days."""
    days = [30, 60, 90, 180, 360, 720]
    spec = FeatureSpec.cross(
        {"age": "int", "balance": "string"}, ["sum", "min", "max", "stddev"], [Window(d, "day") for d in days]
    )
    return spine_features(spark, data_dir, spec)


def _any_fact_rows(facts: DataFrame, name: str) -> DataFrame:
    """Every fact row as one pseudo attribute with a non-null value, for row counts."""
    return facts.select(
        "entity", F.lit(name).alias("attribute"), F.lit("1").alias("value"), "fact_time", "seq"
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many fact rows (any attribute, any value) each label's entity has in 1, 2, 6 and 18 months."""
    facts = _any_fact_rows(fact_log(spark, data_dir), "any")
    spine = label_spine(spark, data_dir)
    feats = [Feature(f"n_{n}", "any", "count", Window(n), CATEGORICAL) for n in (1, 2, 6, 18)]
    out = point_in_time_features(spine, facts, FeatureSpec(feats))
    return out.select(*SPINE_COLUMNS, "n_1", "n_2", "n_6", "n_18")


def recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the latest balance, txn_amount and status fact, and the whole-history fact count."""
    raw = fact_log(spark, data_dir)
    named = ["balance", "txn_amount", "status"]
    facts = raw.where(F.col("attribute").isin(named)).select("entity", "attribute", "value", "fact_time", "seq")
    facts = facts.unionByName(_any_fact_rows(raw, "*any*"))
    history = Window(0, "all")
    feats = [Feature(f"{a}_last_time", a, "last_time", history, CATEGORICAL) for a in named]
    feats.append(Feature("history_count", "*any*", "count", history, CATEGORICAL))
    spine = label_spine(spark, data_dir)
    out = point_in_time_features(spine, facts, FeatureSpec(feats))
    return out.select(
        *SPINE_COLUMNS,
        *[days_between(F.col(f"{a}_last_time"), F.col("label_time")).alias(f"{a}_days_since") for a in named],
        "history_count",
    )


def as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest balance and status value (and its time) known before the label, at most 30 days old."""
    w = Window(30, "day")
    feats = []
    for a in ("balance", "status"):
        feats.append(Feature(f"{a}_asof", a, "last", w, CATEGORICAL))
        feats.append(Feature(f"{a}_asof_time", a, "last_time", w, CATEGORICAL))
    return spine_features(spark, data_dir, FeatureSpec(feats))


def feature_drift_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label month, the spread of the 6-month mean balance across labels."""
    spec = FeatureSpec([Feature("f", "balance", "mean", Window(6), CONTINUOUS)])
    per_label = spine_features(spark, data_dir, spec)
    return (
        per_label.groupBy(month_start("label_time").alias("label_month"))
        .agg(
            F.count(F.lit(1)).alias("n_labels"),
            F.count("f").alias("n_with_value"),
            F.avg("f").alias("avg_f"),
            F.min("f").alias("min_f"),
            F.max("f").alias("max_f"),
        )
    )


def month_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start instants of each label's 1, 2, 6 and 18 month lookback windows (clamped to month end)."""
    spine = label_spine(spark, data_dir).where(F.col("label_time").isNotNull())
    return spine.select(
        "label_id",
        "label_time",
        *[minus_months("label_time", n).alias(f"start_{n}") for n in (1, 2, 6, 18)],
    )


def features_at_fixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance features for every entity as of 2023-03-31 and 2024-01-01 over 1, 2, 6 and 18 months."""
    facts = fact_log(spark, data_dir)
    dates = F.array(
        F.lit("2023-03-31 00:00:00").cast("timestamp_ntz"), F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    )
    labels = (
        facts.where(F.col("entity").isNotNull()).select("entity").distinct().select("entity", F.explode(dates).alias("label_time"))
    )
    spec = FeatureSpec.cross({"balance": CONTINUOUS}, ["count", "sum", "min", "max", "stddev"], [1, 2, 6, 18])
    out = point_in_time_features(labels, facts, spec)
    return out.select("entity", "label_time", *[f.name for f in spec.features])


def features_at_each_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every transaction fact, features of the same entity's strictly earlier facts in the previous month."""
    facts = fact_log(spark, data_dir)
    events = (
        facts.where(
            (F.col("attribute") == "txn_amount") & F.col("entity").isNotNull() & F.col("fact_time").isNotNull()
        )
        .select("fact_id", "entity", F.col("fact_time").alias("label_time"))
        .dropDuplicates(["fact_id"])
    )
    feats = [
        Feature("txn_count_1", "txn_amount", "count", Window(1), CONTINUOUS),
        Feature("txn_sum_1", "txn_amount", "sum", Window(1), CONTINUOUS),
        Feature("balance_last_1", "balance", "last", Window(1), CATEGORICAL),
    ]
    out = point_in_time_features(events, facts, FeatureSpec(feats))
    return out.select("fact_id", "entity", F.col("label_time").alias("fact_time"), "txn_count_1", "txn_sum_1", "balance_last_1")


def _late_counts(spark: SparkSession, data_dir: str, late_from: str) -> DataFrame:
    facts = fact_log(spark, data_dir)
    late = facts.where(
        (F.col("ingested_at") >= F.lit(late_from).cast("timestamp_ntz")) & F.col("attribute").isin("balance", "status")
    )
    late = _any_fact_rows(late, "late")
    spine = label_spine(spark, data_dir)
    feats = [Feature("n_late", "late", "count", Window(18), CATEGORICAL)]
    return point_in_time_features(spine, late, FeatureSpec(feats))


def backfill_targets(spark: SparkSession, data_dir: str, late_from: str = "2024-07-01 00:00:00") -> DataFrame:
    """Labels whose flagship features change because of facts ingested on or after ``late_from``."""
    out = _late_counts(spark, data_dir, late_from)
    return out.where(F.col("n_late") > 0).select("label_id", "n_late")


def join_volume_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: labels, balance/status facts, and label-fact pairs of the 18-month join.

    The pair count is computed as a windowed count per label, so it never
    materialises the pairs it measures.
    """
    raw = fact_log(spark, data_dir).where(F.col("attribute").isin("balance", "status"))
    facts = _any_fact_rows(raw, "bs")
    spine = label_spine(spark, data_dir)
    per_label = point_in_time_features(
        spine, facts, FeatureSpec([Feature("n_pairs", "bs", "count", Window(18), CATEGORICAL)])
    )
    labels = per_label.groupBy("entity").agg(F.count(F.lit(1)).alias("n_labels"), F.sum("n_pairs").alias("n_pairs"))
    nfacts = (
        raw.where(F.col("entity").isNotNull() & F.col("fact_time").isNotNull())
        .groupBy("entity")
        .agg(F.count(F.lit(1)).alias("n_facts"))
    )
    return labels.join(nfacts, "entity", "left").select(
        "entity", "n_labels", F.coalesce("n_facts", F.lit(0)).cast("long").alias("n_facts"), F.col("n_pairs").cast("long")
    )
