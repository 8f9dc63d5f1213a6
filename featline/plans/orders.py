"""Feature jobs over the order, line item and event tables.

These map ordinary business tables onto the fact/label model: the entity is a
customer or user key (``bigint``), the attribute is a column name, and the
label spine is built from the data (every customer at fixed dates, or every
purchase event at its own time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featline.operators.engine import point_in_time_features
from featline.operators.spec import CATEGORICAL, CONTINUOUS, FeatureSpec, Window
from featline.sources.tables import read_table

# Label dates of the customer jobs.
CUSTOMER_LABEL_DATES = ("1998-03-31 00:00:00", "2000-01-01 00:00:00")


def customer_labels(spark: SparkSession, data_dir: str, dates=CUSTOMER_LABEL_DATES) -> DataFrame:
    """Every customer key at each label date."""
    arr = F.array(*[F.lit(d).cast("timestamp_ntz") for d in dates])
    return (
        read_table(spark, data_dir, "customer")
        .select(F.col("c_custkey").alias("entity"), F.explode(arr).alias("label_time"))
    )


def order_facts(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Orders unpivoted into facts: entity ``o_custkey``, time ``o_orderdate``, tie-break ``o_orderkey``."""
    o = read_table(spark, data_dir, "orders").where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
    types = {f.name: f.dataType.simpleString() for f in o.schema.fields}
    vtype = "double" if all(types[c] in ("double", "float", "int", "bigint") for c in columns) else "string"
    entries = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast(vtype).alias("value")) for c in columns])
    return o.select(
        F.col("o_custkey").alias("entity"),
        F.col("o_orderdate").alias("fact_time"),
        F.col("o_orderkey").alias("seq"),
        F.inline(entries),
    )


def customer_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, min, max, stddev and count of order totals over 1, 2, 6 and 18 months, per customer and date."""
    facts = order_facts(spark, data_dir, ["o_totalprice"])
    spec = FeatureSpec.cross({"o_totalprice": CONTINUOUS}, ["sum", "min", "max", "stddev", "count"], [1, 2, 6, 18])
    out = point_in_time_features(customer_labels(spark, data_dir), facts, spec)
    return out.select(F.col("entity").alias("c_custkey"), "label_time", *[f.name for f in spec.features])


def customer_order_categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, first, last and changes of order status and priority over 6 and 18 months."""
    facts = order_facts(spark, data_dir, ["o_orderstatus", "o_orderpriority"])
    spec = FeatureSpec.cross(
        {"o_orderstatus": CATEGORICAL, "o_orderpriority": CATEGORICAL}, ["count", "first", "last", "num_flips"], [6, 18]
    )
    out = point_in_time_features(customer_labels(spark, data_dir), facts, spec)
    return out.select(F.col("entity").alias("c_custkey"), "label_time", *[f.name for f in spec.features])


def customer_lineitem_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean of net line revenue shipped in the previous 1 and 6 months, as of 1998-03-31."""
    li = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_extendedprice", "l_discount", "l_shipdate")
    o = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    facts = li.join(o, li.l_orderkey == o.o_orderkey).select(
        F.col("o_custkey").alias("entity"),
        F.lit("net").alias("attribute"),
        (F.col("l_extendedprice") * (F.lit(1.0) - F.col("l_discount"))).alias("value"),
        F.col("l_shipdate").alias("fact_time"),
        F.col("l_orderkey").alias("seq"),
    )
    labels = customer_labels(spark, data_dir, dates=(CUSTOMER_LABEL_DATES[0],))
    spec = FeatureSpec.cross({"net": CONTINUOUS}, ["count", "sum", "mean"], [1, 6])
    out = point_in_time_features(labels, facts, spec)
    return out.select(F.col("entity").alias("c_custkey"), "label_time", *[f.name for f in spec.features])


def event_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    e = read_table(spark, data_dir, "events")
    return e.select(
        F.col("user_id").alias("entity"),
        F.col("event_type").alias("attribute"),
        F.col("value"),
        F.col("ts").alias("fact_time"),
        F.col("event_id").alias("seq"),
    )


def event_day_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every purchase event, the user's click and purchase counts and sums in the previous 1 and 7 days."""
    e = read_table(spark, data_dir, "events")
    labels = e.where(
        (F.col("event_type") == "purchase") & F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    ).select("event_id", F.col("user_id").alias("entity"), F.col("ts").alias("label_time"))
    spec = FeatureSpec.cross(
        {"click": CONTINUOUS, "purchase": CONTINUOUS}, ["count", "sum"], [Window(1, "day"), Window(7, "day")]
    )
    out = point_in_time_features(labels, event_facts(spark, data_dir), spec)
    return out.select(
        "event_id", F.col("entity").alias("user_id"), F.col("label_time").alias("ts"), *[f.name for f in spec.features]
    )


def event_value_geomean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the geometric mean of all event values, computed in log space.

    Any zero gives 0; a negative product gives the value itself for one value
    and null otherwise.  Summing logarithms never overflows.
    """
    e = read_table(spark, data_dir, "events").where(F.col("user_id").isNotNull() & F.col("value").isNotNull())
    v = F.col("value")
    g = e.groupBy("user_id").agg(
        F.count(v).alias("n_values"),
        F.count(F.when(v == 0, 1)).alias("n_zero"),
        F.count(F.when(v < 0, 1)).alias("n_negative"),
        F.sum(F.when(v != 0, F.log(F.abs(v)))).alias("_lg"),
        F.min(v).alias("_mn"),
    )
    geo = (
        F.when(F.col("n_zero") > 0, F.lit(0.0))
        .when(F.col("n_negative") % 2 == 1, F.when(F.col("n_values") == 1, F.col("_mn")))
        .otherwise(F.exp(F.col("_lg") / F.col("n_values")))
    )
    return g.select("user_id", geo.alias("geomean"), "n_values", "n_zero", "n_negative")
