"""Profiles, quality reports and housekeeping jobs over the fact log and spine.

These are plain group-bys: Spark combines partial aggregates on the map side
before the shuffle, so a busy entity or attribute never concentrates raw rows
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from featline.functions.timeutil import MICROS_PER_DAY, days_between, month_start
from featline.functions.values import canonical_entity, numeric_value
from featline.sources.sinks import job_output_path, read_back, write_table
from featline.sources.tables import read_table

# The attributes a clean fact may carry, and those among them that must be numeric.
KNOWN_ATTRIBUTES = ["balance", "txn_amount", "status", "channel", "risk_score", "login_count", "portfolio", "age"]
NUMERIC_ATTRIBUTES = ["balance", "txn_amount", "risk_score", "login_count", "age"]


def _facts(spark, data_dir):
    return read_table(spark, data_dir, "facts")


def attribute_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact attribute text: rows, entities, null and numeric values, time range."""
    f = _facts(spark, data_dir)
    num = numeric_value("value")
    return f.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("entity").alias("n_entities"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_values"),
        F.count(num).alias("n_numeric"),
        F.when(F.count("value") > 0, F.count(num) / F.count("value")).alias("numeric_share"),
        F.min("fact_time").alias("first_time"),
        F.max("fact_time").alias("last_time"),
    )


def busiest_entities(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` entities by fact rows, with their share of all rows that name an entity.

    The ranking is a distributed top-k (``orderBy().limit()``); only ``top`` rows
    are numbered.  The total is a scalar subquery.
    """
    f = _facts(spark, data_dir).where(F.col("entity").isNotNull())
    total = f.select(F.count(F.lit(1))).scalar()
    per = f.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("attribute").alias("n_attributes")
    )
    best = per.orderBy(F.col("n_rows").desc(), F.col("entity").asc()).limit(top)
    rank = F.row_number().over(W.orderBy(F.col("n_rows").desc(), F.col("entity").asc()))
    return best.select(
        rank.cast("int").alias("rank"), "entity", "n_rows", "n_attributes", (F.col("n_rows") / total).alias("share")
    )


def late_fact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attribute and ingestion day: rows, rows without time, rows over 24 hours late, worst delay in days."""
    f = _facts(spark, data_dir)
    delay = days_between("fact_time", "ingested_at")
    late = F.timestamp_diff("MICROSECOND", F.col("fact_time"), F.col("ingested_at")) > F.lit(int(MICROS_PER_DAY))
    return f.groupBy("attribute", F.to_date("ingested_at").alias("ingest_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("fact_time").isNull(), 1)).alias("n_null_time"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max(delay).alias("max_delay_days"),
    )


def entity_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity texts that differ only by surrounding white space or leading zeros."""
    fe = _facts(spark, data_dir).where(F.col("entity").isNotNull()).groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_fact_rows")
    )
    le = read_table(spark, data_dir, "spine").where(F.col("entity").isNotNull()).groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_label_rows")
    )
    texts = fe.join(le, "entity", "full")
    return (
        texts.groupBy(canonical_entity("entity").alias("canonical"))
        .agg(
            F.count(F.lit(1)).alias("n_variants"),
            F.coalesce(F.sum("n_fact_rows"), F.lit(0)).cast("long").alias("n_fact_rows"),
            F.coalesce(F.sum("n_label_rows"), F.lit(0)).cast("long").alias("n_label_rows"),
        )
        .where(F.col("n_variants") >= 2)
    )


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history summary of every (entity, attribute) series."""
    f = _facts(spark, data_dir).where(F.col("entity").isNotNull() & F.col("attribute").isNotNull())
    num = numeric_value("value")
    pos = F.when(F.col("fact_time").isNotNull(), F.struct("fact_time", "fact_id", "value"))
    return f.groupBy("entity", "attribute").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_values"),
        F.count(num).alias("n_numeric"),
        F.min("fact_time").alias("first_time"),
        F.max("fact_time").alias("last_time"),
        F.min(pos)["value"].alias("first_value"),
        F.max(pos)["value"].alias("last_value"),
        F.min(num).alias("min_num"),
        F.max(num).alias("max_num"),
        F.avg(num).alias("mean_num"),
    )


def monthly_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity, attribute and calendar month: value counts and numeric aggregates."""
    f = _facts(spark, data_dir).where(
        F.col("entity").isNotNull() & F.col("attribute").isNotNull() & F.col("fact_time").isNotNull()
    )
    num = numeric_value("value")
    return f.groupBy("entity", "attribute", month_start("fact_time").alias("month")).agg(
        F.count("value").alias("n_values"),
        F.count(num).alias("n_numeric"),
        F.sum(num).alias("sum_num"),
        F.min(num).alias("min_num"),
        F.max(num).alias("max_num"),
    )


def approx_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attribute: exact rows, approximate distinct entities (HyperLogLog++) and median (quantile sketch)."""
    f = _facts(spark, data_dir)
    return f.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("entity", 0.01).cast("long").alias("approx_entities"),
        F.percentile_approx(numeric_value("value"), 0.5, 10000).alias("approx_median"),
    )


def approx_monthly_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active entities per calendar month of fact time."""
    f = _facts(spark, data_dir).where(F.col("fact_time").isNotNull())
    return f.groupBy(month_start("fact_time").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("entity", 0.01).cast("long").alias("approx_entities")
    )


def fact_problems(facts: DataFrame) -> DataFrame:
    """One row per fact_id with its problems listed and the number of copies delivered."""
    e, v, a = F.col("entity"), F.col("value"), F.col("attribute")
    per_id = facts.groupBy("fact_id").agg(
        F.any_value("entity").alias("entity"),
        F.any_value("attribute").alias("attribute"),
        F.any_value("value").alias("value"),
        F.any_value("fact_time").alias("fact_time"),
        F.count(F.lit(1)).alias("copies"),
    )
    checks = [
        ("entity", e.isNull() | (e == "") | e.rlike(r"^\s|\s$")),
        ("time", F.col("fact_time").isNull()),
        ("value", v.isNull()),
        ("attribute", a.isNull() | ~a.isin(KNOWN_ATTRIBUTES)),
        ("numeric", a.isin(NUMERIC_ATTRIBUTES) & v.isNotNull() & numeric_value(v).isNull()),
    ]
    probs = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks]), lambda x: x.isNotNull()
    )
    return per_id.withColumn("problems", probs)


def validate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report: each fact with a problem, once per problem, with its copy count.

    Writes the quarantine table and the clean facts (those without problems) for
    feature jobs, and returns the quarantine table as written.
    """
    facts = _facts(spark, data_dir)
    per_id = fact_problems(facts)
    quarantine = per_id.select(
        "fact_id", F.explode("problems").alias("problem"), "entity", "attribute", "value", "copies"
    )
    qpath = write_table(quarantine, job_output_path(spark, "fact_quarantine", data_dir))
    written = read_back(spark, qpath, quarantine)
    # The written report tells which facts are clean; the checks run once.
    clean = facts.where(F.col("fact_id").isNotNull()).join(written.select("fact_id"), "fact_id", "left_anti")
    write_table(clean, job_output_path(spark, "clean_facts", data_dir))
    return written


def validate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spine rows that feature jobs drop or treat specially, one row per problem."""
    s = read_table(spark, data_dir, "spine")
    e = F.col("entity")
    first_id = F.min("label_id").over(W.partitionBy("entity", "label_time"))
    s = s.withColumn("_first", F.when(e.isNotNull() & F.col("label_time").isNotNull(), first_id))
    checks = [
        ("entity", e.isNull() | (e == "")),
        ("spaces", e.rlike(r"^\s|\s$")),
        ("time", F.col("label_time").isNull()),
        ("repeat", F.col("_first") < F.col("label_id")),
        ("target", F.col("target").isNull()),
    ]
    probs = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks]), lambda x: x.isNotNull()
    )
    return s.select("label_id", F.explode(probs).alias("problem"))


def dedup_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fact_id (re-delivered copies removed), written as the clean fact table."""
    facts = _facts(spark, data_dir)
    out = facts.dropDuplicates(["fact_id"])
    path = write_table(out, job_output_path(spark, "dedup_facts", data_dir))
    return read_back(spark, path, out)


def partition_facts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact log written as a folder partitioned by ``fact_month`` (first day of the month).

    Feature jobs reading the folder with a time filter skip whole months.  Rows
    without a time land in the null partition.  Rows are gathered by month first, large
    months over several tasks, so the folder holds few files.
    """
    facts = _facts(spark, data_dir)
    out = facts.withColumn("fact_month", F.to_date(month_start("fact_time")))
    gathered = out.hint("rebalance", "fact_month").sortWithinPartitions("fact_month")
    path = write_table(gathered, job_output_path(spark, "facts_by_month", data_dir), ["fact_month"])
    return read_back(spark, path, out)


def unpivot_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide account snapshots as entity-attribute-value-time facts, written as a table."""
    s = read_table(spark, data_dir, "snapshots")
    numeric = ["balance", "status", "risk_score", "age"]
    cols = ["balance", "status", "portfolio", "channel", "risk_score", "age"]
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("attribute"),
                F.col(c).cast("string").alias("value"),
                (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("value_num"),
            )
            for c in cols
        ]
    )
    out = (
        s.select("snapshot_id", "entity", F.col("as_of").alias("fact_time"), F.inline(entries))
        .where(F.col("value").isNotNull())
        .select("snapshot_id", "attribute", "entity", "fact_time", "value", "value_num")
    )
    path = write_table(out, job_output_path(spark, "snapshot_facts", data_dir))
    return read_back(spark, path, out)
