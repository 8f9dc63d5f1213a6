"""Reports about the flagship features and the fact log behind them: what serving would
miss, what relates to the target, how series changed, and which join suits an entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featline.functions.timeutil import epoch_micros, minus_months, month_index
from featline.operators.engine import point_in_time_features
from featline.operators.history import value_history
from featline.operators.spec import CONTINUOUS, Feature, FeatureSpec, Window
from featline.plans.matrix import FLAGSHIP_ATTRIBUTES, FLAGSHIP_WINDOWS, flagship_spec, join_volume_by_entity, spine_features
from featline.sources.sinks import job_output_path, read_back, write_table
from featline.sources.tables import fact_log, label_spine


def per_feature(spec: FeatureSpec, measures: dict[str, Column]) -> Column:
    """One row for each feature from a single row of columns ``<measure>|<feature>``."""
    rows = [
        F.struct(
            F.lit(f.attribute).alias("attribute"),
            F.lit(f.aggregate).alias("aggregate"),
            F.lit(f.window.n).cast("int").alias("window_months"),
            *[(F.col(f"{m}|{f.name}") if c is None else c).alias(m) for m, c in measures.items()],
        )
        for f in spec.features
    ]
    return F.inline(F.array(*rows))


def labels_before_arrival(labels: DataFrame, facts: DataFrame, months: int) -> DataFrame:
    """Distinct ``(entity, label_time)`` for which a fact of the last ``months`` had not arrived yet.

    A label is concerned if the latest arrival among its earlier facts is not before the
    label.  So one maximum per label tells, and no label is paired with facts.
    """
    never = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    arrival = epoch_micros(F.coalesce("ingested_at", never)).cast("double")
    arrivals = facts.select("entity", F.lit("arrival").alias("attribute"), arrival.alias("value"), "fact_time", "seq")
    latest = Feature("_latest", "arrival", "max", Window(months), CONTINUOUS)
    found = point_in_time_features(labels.select("entity", "label_time").distinct(), arrivals, FeatureSpec([latest]))
    return found.where(F.col("_latest") >= epoch_micros("label_time")).select("entity", "label_time")


def serving_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flagship feature, how many labels a live system would have served another value than training sees.

    Facts that arrive late are in the training data but not yet there when a live system
    needs them.  Only labels with such a fact are computed a second time.
    """
    spec, names = flagship_spec(), [f.name for f in flagship_spec().features]
    facts, spine = fact_log(spark, data_dir), label_spine(spark, data_dir)
    flagship = facts.where(F.col("attribute").isin(list(FLAGSHIP_ATTRIBUTES)))
    trained = point_in_time_features(spine, facts, spec).select("entity", "label_time", *names)
    concerned = labels_before_arrival(spine, flagship, max(FLAGSHIP_WINDOWS))
    # The labels concerned are read several times, so they are stored.
    concerned = read_back(spark, write_table(concerned, job_output_path(spark, "labels_before_arrival", data_dir)), concerned)
    served = point_in_time_features(concerned, flagship, spec, arrival="ingested_at")
    served = served.select("entity", "label_time", F.struct(*names).alias("_served"))
    both = trained.join(served, ["entity", "label_time"], "left")
    totals = [F.count(F.lit(1)).alias("n_labels")]
    for name in names:
        then = F.col(name)
        now = F.when(F.col("_served").isNull(), then).otherwise(F.col("_served")[name])
        apart = F.abs(then - now) > 1e-6 * F.greatest(F.lit(1.0), F.abs(then))
        totals.append(F.count(then).alias(f"n_trained|{name}"))
        totals.append(F.count(now).alias(f"n_served|{name}"))
        totals.append(F.count(F.when((then.isNull() != now.isNull()) | apart, 1)).alias(f"n_changed|{name}"))
    return both.agg(*totals).select(per_feature(spec, {"n_labels": F.col("n_labels"), "n_trained": None, "n_served": None, "n_changed": None}))


def feature_target_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flagship feature, how often it is filled, its mean by target, and its correlation with the target.

    All features are summed up in one pass over the labels.
    """
    spec, target = flagship_spec(), F.col("target")
    table = spine_features(spark, data_dir, spec).where(target.isin(0, 1))
    totals = [F.count(F.lit(1)).alias("n_labels")]
    for f in spec.features:
        x = F.col(f.name).cast("double")
        filled = F.when(x.isNotNull(), target)
        # A constant feature may differ in its last digits from label to label.
        varies = F.max(x) - F.min(x) > 1e-9 * F.greatest(F.lit(1.0), F.max(F.abs(x)))
        totals.append(F.count(x).alias(f"n_filled|{f.name}"))
        totals.append(F.avg(F.when(target == 0, x)).alias(f"mean_0|{f.name}"))
        totals.append(F.avg(F.when(target == 1, x)).alias(f"mean_1|{f.name}"))
        totals.append(F.when(varies & (F.min(filled) < F.max(filled)), F.corr(x, target.cast("double"))).alias(f"corr|{f.name}"))
    measures = {"n_labels": F.col("n_labels"), "n_filled": None, "mean_0": None, "mean_1": None, "corr": None}
    return table.agg(*totals).select(per_feature(spec, measures))


def fact_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of value intervals of all series, corrections applied, and read it back."""
    history = value_history(fact_log(spark, data_dir))
    return read_back(spark, write_table(history, job_output_path(spark, "fact_value_history", data_dir)), history)


def busy_entity_join_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity, the rows that pairing labels with facts takes against those that monthly buckets take.

    Neither the pairs nor the buckets' rows are built: pairs are counted as a feature, and
    a bucket meets a label if its first or last fact lies in the label's window.
    """
    months = max(FLAGSHIP_WINDOWS)
    facts = fact_log(spark, data_dir).where(
        F.col("attribute").isin(list(FLAGSHIP_ATTRIBUTES)) & F.col("entity").isNotNull() & F.col("fact_time").isNotNull()
    )
    buckets = facts.groupBy("entity", "attribute", month_index("fact_time").alias("month"))
    buckets = buckets.agg(F.min("fact_time").alias("first"), F.max("fact_time").alias("last"))
    labels = label_spine(spark, data_dir).where(F.col("entity").isNotNull() & F.col("label_time").isNotNull())
    start = minus_months("label_time", months)
    windows = labels.select(
        "label_id", "entity", "label_time", start.alias("start"), F.explode(F.sequence(month_index(start), month_index("label_time"))).alias("month")
    )
    met = windows.join(buckets, ["entity", "month"]).where((F.col("last") > F.col("start")) & (F.col("first") < F.col("label_time")))
    met = met.select("entity", "label_id", "attribute", "month").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("met"))
    volume = join_volume_by_entity(spark, data_dir).withColumnRenamed("n_pairs", "pair_rows")
    bucket_rows = F.col("n_facts") + F.coalesce("met", F.lit(0))
    return volume.join(met, "entity", "left").select(
        "entity",
        "n_labels",
        "n_facts",
        "pair_rows",
        bucket_rows.alias("bucket_rows"),
        F.when(F.col("pair_rows") <= bucket_rows, "pair").otherwise("sweep").alias("strategy"),
    )
