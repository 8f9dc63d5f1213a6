"""Feature jobs over wide account snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featline.operators.engine import point_in_time_features
from featline.operators.spec import CATEGORICAL, CONTINUOUS, Feature, FeatureSpec, Window
from featline.plans.matrix import SPINE_COLUMNS
from featline.sources.tables import read_table

SNAPSHOT_COLUMNS = ["snapshot_id", "as_of", "balance", "status", "portfolio", "risk_score"]


def snapshot_as_of_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, the entity's latest snapshot taken strictly before the label time.

    The snapshot row travels as one struct value through the whole-history
    ``last`` aggregate, ordered by ``(as_of, snapshot_id)``.
    """
    s = read_table(spark, data_dir, "snapshots")
    facts = s.select(
        "entity",
        F.lit("snapshot").alias("attribute"),
        F.struct(*SNAPSHOT_COLUMNS).alias("value"),
        F.col("as_of").alias("fact_time"),
        F.col("snapshot_id").alias("seq"),
    )
    spec = FeatureSpec([Feature("_snap", "snapshot", "last", Window(0, "all"), CATEGORICAL)])
    out = point_in_time_features(read_table(spark, data_dir, "spine"), facts, spec)
    return out.select(*SPINE_COLUMNS, *[F.col("_snap")[c].alias(c) for c in SNAPSHOT_COLUMNS])


def snapshot_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, max and latest balance and risk score from snapshots over 3 and 12 months."""
    s = read_table(spark, data_dir, "snapshots")
    entries = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in ("balance", "risk_score")])
    facts = (
        s.select("entity", F.col("as_of").alias("fact_time"), F.col("snapshot_id").alias("seq"), F.inline(entries))
        .where(F.col("value").isNotNull())
    )
    spec = FeatureSpec.cross({"balance": CONTINUOUS, "risk_score": CONTINUOUS}, ["mean", "max", "last"], [3, 12])
    out = point_in_time_features(read_table(spark, data_dir, "spine"), facts, spec)
    return out.select(*SPINE_COLUMNS, *[f.name for f in spec.features])
