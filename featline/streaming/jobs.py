"""Streaming jobs over the fact log and the label spine.

Each job is a function of the input folder that runs its query on everything
available (``trigger(availableNow=True)``), with checkpoints and sinks under
the cluster's shared folder, and returns the resulting table.  The same
functions run continuously with another trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featline.operators.engine import of_labelled_entities, point_in_time_features
from featline.operators.spec import CATEGORICAL, Feature, FeatureSpec
from featline.plans.matrix import SPINE_COLUMNS, flagship_spec
from featline.session import shared_dir
from featline.sources.sinks import job_output_path
from featline.sources.tables import read_table
from featline.streaming.tables import BatchFolder, VersionedTable, run_available, stream_table

FACT_COLUMNS = ["fact_id", "entity", "attribute", "value", "fact_time", "ingested_at", "source"]


def _engine_facts(df: DataFrame) -> DataFrame:
    return df.select("entity", "attribute", "value", "fact_time", F.col("fact_id").alias("seq"))


# ---------------------------------------------------------------------------
# Clean fact ingestion
# ---------------------------------------------------------------------------


def ingest_fact_stream(spark: SparkSession, facts: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Drop re-delivered copies and quarantine facts without entity or time.

    De-duplication is streaming state keyed by ``fact_id`` (kept in the
    checkpoint, partitioned by key), so each id passes once however late its
    copies arrive, and no batch re-reads earlier output.  Each batch writes
    clean and quarantined rows to its own batch folder; a replayed batch
    restores the same state version and rewrites the same folders.
    """
    clean, quarantine = BatchFolder(f"{root}/clean"), BatchFolder(f"{root}/quarantine")
    schema = facts.schema

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        ok = F.col("entity").isNotNull() & F.col("fact_time").isNotNull()
        batch = batch.persist()
        clean.write(batch.where(ok), batch_id)
        quarantine.write(batch.where(~ok), batch_id)
        batch.unpersist()

    run_available(facts.dropDuplicates(["fact_id"]).writeStream.foreachBatch(per_batch), f"{root}/_checkpoint")
    return clean.read(spark, schema), quarantine.read(spark, schema)


def stream_fact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact log read as a stream into a clean, copy-free fact table."""
    root = job_output_path(spark, "stream_fact_ingest", data_dir)
    clean, _ = ingest_fact_stream(spark, stream_table(spark, data_dir, "facts"), root)
    return clean.select(*FACT_COLUMNS)


# ---------------------------------------------------------------------------
# Latest value per series
# ---------------------------------------------------------------------------


def latest_values_stream(spark: SparkSession, facts: DataFrame, root: str) -> DataFrame:
    """Per (entity, attribute), the fact with the largest ``(fact_time, fact_id)`` so far.

    A streaming aggregation keeps one state row per series; updated rows are
    upserted into a versioned table each batch.  A late fact wins only if its
    ``(fact_time, fact_id)`` is larger, because the state keeps the maximum.
    """
    agg = (
        facts.where(F.col("entity").isNotNull() & F.col("attribute").isNotNull() & F.col("fact_time").isNotNull())
        .groupBy("entity", "attribute")
        .agg(F.max(F.struct("fact_time", "fact_id", "value")).alias("_last"), F.count(F.lit(1)).alias("n_facts"))
        .select(
            "entity",
            "attribute",
            F.col("_last.fact_id").alias("fact_id"),
            F.col("_last.value").alias("value"),
            F.col("_last.fact_time").alias("fact_time"),
            "n_facts",
        )
    )
    table = VersionedTable(f"{root}/latest", ["entity", "attribute"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(spark, batch, batch_id or None, batch_id + 1)

    run_available(agg.writeStream.outputMode("update").foreachBatch(per_batch), f"{root}/_checkpoint")
    out = table.read(spark, agg.schema)
    return out if out is not None else spark.createDataFrame([], agg.schema)


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_output_path(spark, "stream_latest_values", data_dir)
    return latest_values_stream(spark, stream_table(spark, data_dir, "facts"), root)


# ---------------------------------------------------------------------------
# Daily counts
# ---------------------------------------------------------------------------


def _counts_query(spark: SparkSession, agg: DataFrame, root: str, name: str) -> DataFrame:
    table = VersionedTable(f"{root}/{name}", ["attribute", "day"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(spark, batch, batch_id or None, batch_id + 1)

    run_available(agg.writeStream.outputMode("update").foreachBatch(per_batch), f"{root}/_checkpoint_{name}")
    out = table.read(spark, agg.schema)
    return out if out is not None else spark.createDataFrame([], agg.schema)


def daily_counts_stream(spark: SparkSession, facts: DataFrame, root: str) -> DataFrame:
    """Rows, distinct fact ids and distinct entities per attribute and fact day.

    Distinct counts are exact: the stream is de-duplicated on the counted key
    (state keeps each key once) and the survivors are counted.  Three small
    streaming queries keep their own state and checkpoints; the result joins
    their current tables.
    """
    dated = facts.where(F.col("fact_time").isNotNull()).withColumn("day", F.to_date("fact_time"))
    rows = dated.groupBy("attribute", "day").agg(F.count(F.lit(1)).alias("n_rows"))
    ids = dated.dropDuplicates(["attribute", "day", "fact_id"]).groupBy("attribute", "day").agg(
        F.count(F.lit(1)).alias("n_fact_ids")
    )
    ents = (
        dated.where(F.col("entity").isNotNull())
        .dropDuplicates(["attribute", "day", "entity"])
        .groupBy("attribute", "day")
        .agg(F.count(F.lit(1)).alias("n_entities"))
    )
    r = _counts_query(spark, rows, root, "rows")
    i = _counts_query(spark, ids, root, "ids")
    e = _counts_query(spark, ents, root, "entities")
    def on(a, b):
        return a["attribute"].eqNullSafe(b["attribute"]) & (a["day"] == b["day"])

    out = r.join(i.alias("i"), on(r, i), "left").select(r["attribute"], r["day"], "n_rows", "n_fact_ids")
    out = out.join(e, on(out, e), "left").select(
        out["attribute"], out["day"], "n_rows", "n_fact_ids", F.coalesce("n_entities", F.lit(0)).alias("n_entities")
    )
    return out


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_output_path(spark, "stream_daily_counts", data_dir)
    return daily_counts_stream(spark, stream_table(spark, data_dir, "facts"), root)


# ---------------------------------------------------------------------------
# Features for streaming labels
# ---------------------------------------------------------------------------


def label_features_stream(
    spark: SparkSession, labels: DataFrame, facts: DataFrame, spec: FeatureSpec, root: str
) -> DataFrame:
    """Features for label rows as they arrive, against a fact table.

    Each micro-batch of labels runs the point-in-time plan and writes its rows
    to its own batch folder, so every label row is emitted exactly once.
    """
    sink = BatchFolder(f"{root}/features")
    holder = {}

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        out = point_in_time_features(batch, of_labelled_entities(facts, batch), spec)
        holder["schema"] = out.schema
        sink.write(out, batch_id)

    run_available(labels.writeStream.foreachBatch(per_batch), f"{root}/_checkpoint")
    empty = point_in_time_features(spark.createDataFrame([], labels.schema), facts, spec)
    return sink.read(spark, empty.schema)


def stream_label_features(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_output_path(spark, "stream_label_features", data_dir)
    facts = _engine_facts(read_table(spark, data_dir, "facts"))
    spec = flagship_spec()
    out = label_features_stream(spark, stream_table(spark, data_dir, "spine"), facts, spec, root)
    return out.select(*SPINE_COLUMNS, *[f.name for f in spec.features])


# ---------------------------------------------------------------------------
# Keeping a feature table current as facts arrive
# ---------------------------------------------------------------------------


def touched_labels(labels: DataFrame, new_facts: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Labels with at least one of ``new_facts`` inside one of their windows."""
    attrs = spec.attributes
    widest = {}
    for w in sorted(spec.windows, key=lambda w: w.n or 0):
        widest[w.unit] = w
    probe = new_facts.where(F.col("attribute").isin(attrs)).select(
        "entity", F.lit("new").alias("attribute"), F.lit("1").alias("value"), "fact_time", "seq"
    )
    counts = [Feature(f"_hits_{unit}", "new", "count", w, CATEGORICAL) for unit, w in widest.items()]
    hit = point_in_time_features(labels, of_labelled_entities(probe, labels), FeatureSpec(counts))
    return hit.where(F.greatest(F.lit(0), *[F.col(c.name) for c in counts]) > 0).select(*labels.columns)


def refresh_features(
    spark: SparkSession,
    table: VersionedTable,
    base_version: int,
    labels: DataFrame,
    all_facts: DataFrame,
    new_facts: DataFrame,
    spec: FeatureSpec,
    new_version: int,
) -> DataFrame:
    """Recompute labels touched by ``new_facts`` over ``all_facts`` and upsert them by ``label_id``."""
    schema = point_in_time_features(labels.limit(0), all_facts.limit(0), spec).schema
    shared_dir(spark)
    touched = touched_labels(labels, new_facts, spec).checkpoint()
    fresh = point_in_time_features(touched, of_labelled_entities(all_facts, touched), spec)
    table.upsert(spark, fresh, base_version, new_version)
    return table.read(spark, schema, version=new_version)


def feature_refresh_stream(
    spark: SparkSession, facts: DataFrame, labels: DataFrame, spec: FeatureSpec, root: str
) -> DataFrame:
    """Keep the feature table of ``labels`` current while facts stream in.

    Version 0 holds every label with empty-window features.  Each micro-batch
    appends its facts to the accumulated fact folder, finds the labels whose
    windows received a fact, recomputes just those over all facts so far, and
    writes the upserted table as the next version.
    """
    table = VersionedTable(f"{root}/features", ["label_id"])
    acc = BatchFolder(f"{root}/facts")
    fact_schema = facts.schema
    if not table.versions(spark):
        empty = _engine_facts(spark.createDataFrame([], fact_schema))
        table.write(point_in_time_features(labels, empty, spec), 0)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        acc.write(batch, batch_id)
        all_facts = _engine_facts(acc.read(spark, fact_schema))
        refresh_features(spark, table, batch_id, labels, all_facts, _engine_facts(batch), spec, batch_id + 1)

    run_available(facts.writeStream.foreachBatch(per_batch), f"{root}/_checkpoint")
    schema = point_in_time_features(labels.limit(0), _engine_facts(spark.createDataFrame([], fact_schema)), spec).schema
    return table.read(spark, schema)


def stream_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_output_path(spark, "stream_feature_refresh", data_dir)
    spec = flagship_spec()
    spine = read_table(spark, data_dir, "spine")
    out = feature_refresh_stream(spark, stream_table(spark, data_dir, "facts"), spine, spec, root)
    return out.select(*SPINE_COLUMNS, *[f.name for f in spec.features])


# ---------------------------------------------------------------------------
# Batch backfill after late facts
# ---------------------------------------------------------------------------


def late_fact_backfill(spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Build the flagship table from facts ingested before ``cutoff``, then merge in late facts.

    Only labels whose windows hold a late fact are recomputed; their rows are
    upserted by ``label_id`` and all other rows are carried over unchanged.
    """
    root = job_output_path(spark, "late_fact_backfill", data_dir)
    spec = flagship_spec()
    spine = read_table(spark, data_dir, "spine")
    raw = read_table(spark, data_dir, "facts")
    c = F.lit(cutoff).cast("timestamp_ntz")
    early = _engine_facts(raw.where(F.col("ingested_at") < c))
    late = _engine_facts(raw.where(F.col("ingested_at") >= c))
    table = VersionedTable(f"{root}/features", ["label_id"])
    table.write(point_in_time_features(spine, early, spec), 0)
    out = refresh_features(spark, table, 0, spine, _engine_facts(raw), late, spec, 1)
    return out.select(*SPINE_COLUMNS, *[f.name for f in spec.features])
