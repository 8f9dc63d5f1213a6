"""Streaming jobs over several micro-batches, with late facts and a replayed batch."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from featline.operators.engine import point_in_time_features
from featline.plans.matrix import flagship_spec
from featline.sources.tables import read_table
from featline.streaming.jobs import (
    daily_counts_stream,
    feature_refresh_stream,
    ingest_fact_stream,
    label_features_stream,
    latest_values_stream,
)
from featline.streaming.tables import stream_table
from featline.testing.compare import frames_differences


@pytest.fixture(scope="module")
def landing(spark, odd):
    """The odd fact log split by ingestion time into three files; the last holds late facts."""
    root = tempfile.mkdtemp(prefix="featline-landing-")
    facts = read_table(spark, odd, "facts")
    parts = [
        facts.where(F.col("ingested_at") < "2023-01-01"),
        facts.where((F.col("ingested_at") >= "2023-01-01") & (F.col("ingested_at") < "2024-07-01")),
        facts.where(F.col("ingested_at") >= "2024-07-01"),
    ]
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(f"{root}/stage{i}")
        [f] = [x for x in os.listdir(f"{root}/stage{i}") if x.endswith(".parquet")]
        os.makedirs(f"{root}/facts", exist_ok=True)
        os.link(f"{root}/stage{i}/{f}", f"{root}/facts/part-{i}.parquet")
    return root


def _stream(spark, landing):
    return stream_table(spark, landing, "facts", max_files_per_trigger=1)


def _replay_last_batch(root):
    """Forget the last committed batch so the next run replays it (as after a crash)."""
    commits = os.path.join(root, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_ingest_stream_dedups_and_survives_replay(spark, landing, odd):
    root = tempfile.mkdtemp(prefix="featline-ingest-")
    clean, quarantine = ingest_fact_stream(spark, _stream(spark, landing), root)
    facts = read_table(spark, odd, "facts")
    ok = F.col("entity").isNotNull() & F.col("fact_time").isNotNull()
    want = facts.where(ok).dropDuplicates(["fact_id"]).toPandas()
    assert frames_differences(clean.toPandas(), want, ["fact_id"]) == []
    assert quarantine.count() == facts.where(~ok).select("fact_id").distinct().count()
    _replay_last_batch(f"{root}/_checkpoint")
    clean2, _ = ingest_fact_stream(spark, _stream(spark, landing), root)
    assert clean2.count() == len(want)


def test_latest_values_stream(spark, landing, odd):
    root = tempfile.mkdtemp(prefix="featline-latest-")
    got = latest_values_stream(spark, _stream(spark, landing), root).toPandas()
    f = read_table(spark, odd, "facts").where(
        F.col("entity").isNotNull() & F.col("attribute").isNotNull() & F.col("fact_time").isNotNull()
    )
    want = f.groupBy("entity", "attribute").agg(
        F.max(F.struct("fact_time", "fact_id", "value")).alias("m"), F.count(F.lit(1)).alias("n_facts")
    ).select("entity", "attribute", "m.fact_id", "m.value", "m.fact_time", "n_facts")
    assert frames_differences(got, want.toPandas(), ["entity", "attribute"]) == []


def test_daily_counts_stream_with_replay(spark, landing, odd):
    root = tempfile.mkdtemp(prefix="featline-daily-")
    daily_counts_stream(spark, _stream(spark, landing), root)
    _replay_last_batch(f"{root}/_checkpoint_rows")
    got = daily_counts_stream(spark, _stream(spark, landing), root).toPandas()
    f = read_table(spark, odd, "facts").where(F.col("fact_time").isNotNull())
    want = f.groupBy("attribute", F.to_date("fact_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("fact_id").alias("n_fact_ids"), F.countDistinct("entity").alias("n_entities")
    )
    assert frames_differences(got, want.toPandas(), ["attribute", "day"]) == []


def test_feature_refresh_stream_equals_batch(spark, landing, odd):
    root = tempfile.mkdtemp(prefix="featline-refresh-")
    spec = flagship_spec()
    spine = read_table(spark, odd, "spine")
    got = feature_refresh_stream(spark, _stream(spark, landing), spine, spec, root).toPandas()
    facts = read_table(spark, odd, "facts").select("entity", "attribute", "value", "fact_time", F.col("fact_id").alias("seq"))
    want = point_in_time_features(spine, facts, spec).toPandas()
    assert frames_differences(got, want, ["label_id"]) == []


def test_label_stream_emits_each_label_once(spark, odd):
    root = tempfile.mkdtemp(prefix="featline-labels-")
    spine = read_table(spark, odd, "spine")
    land = tempfile.mkdtemp(prefix="featline-spine-")
    spine.repartition(3, "label_id").write.parquet(f"{land}/spine")
    facts = read_table(spark, odd, "facts").select("entity", "attribute", "value", "fact_time", F.col("fact_id").alias("seq"))
    spec = flagship_spec()
    labels = stream_table(spark, land, "spine", max_files_per_trigger=1)
    got = label_features_stream(spark, labels, facts, spec, root).toPandas()
    want = point_in_time_features(spine, facts, spec).toPandas()
    assert frames_differences(got, want, ["label_id"]) == []
