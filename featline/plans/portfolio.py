"""Jobs about the state of all accounts at month starts: outcome labels, moves between
statuses, ranks among peers, balances over time; and how fresh features and snapshots are against the fact log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from featline.functions.timeutil import days_between, minus_months, month_at, month_index, month_start
from featline.functions.values import numeric_value
from featline.operators.engine import point_in_time_features
from featline.operators.history import held_at_month_starts, value_history
from featline.operators.series import series_positions
from featline.operators.spec import CATEGORICAL, CONTINUOUS, Feature, FeatureSpec, Window
from featline.plans.matrix import FLAGSHIP_ATTRIBUTES, FLAGSHIP_WINDOWS, SPINE_COLUMNS
from featline.session import shared_dir
from featline.sources.sinks import job_output_path, read_back, write_table
from featline.sources.tables import fact_log, label_spine, read_table

# Snapshot columns and whether they compare as numbers.
SNAPSHOT_COLUMNS = {"balance": True, "status": True, "portfolio": False, "channel": False, "risk_score": True, "age": True}


def _month(day: date) -> int:
    return (day.year - 1970) * 12 + day.month - 1


def _history(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    return value_history(fact_log(spark, data_dir).where(F.col("attribute").isin(*attributes)))


def outcome_labels(
    spark: SparkSession,
    data_dir: str,
    bad: str = "90",
    months: int = 6,
    first: date = date(2022, 1, 1),
    last: date = date(2024, 7, 1),
) -> DataFrame:
    """Write a label table: accounts at each month start, and when their status turns ``bad`` within ``months``.

    An account is labelled at a month start if it has an earlier status and the latest
    one is not ``bad``.  Its first ``bad`` fact after that is then a change of value, so
    the value history holds everything needed and labels meet months, not single facts.
    """
    history = _history(spark, data_dir, "status")
    at_risk = held_at_month_starts(history, _month(first), _month(last)).where(~F.col("value").eqNullSafe(bad))
    onset = month_index("valid_from")
    ahead = history.where(F.col("value") == bad).select(
        "entity", "valid_from", F.explode(F.sequence(onset - (months - 1), onset)).alias("month")
    )
    events = ahead.groupBy("entity", "month").agg(F.min("valid_from").alias("event_time"))
    labels = at_risk.join(events, ["entity", "month"], "left").select(
        "entity",
        month_at("month").alias("label_time"),
        F.col("event_time").isNotNull().cast("int").alias("target"),
        "event_time",
    )
    return read_back(spark, write_table(labels, job_output_path(spark, "outcome_labels", data_dir)), labels)


def status_roll_rates(spark: SparkSession, data_dir: str, first: date = date(2022, 1, 1), last: date = date(2024, 12, 1)) -> DataFrame:
    """Per calendar month, how many accounts moved from each status to each other, or stayed.

    A status held at a month start ends one month and begins the next, so one grouping by
    account and month finds both sides of every move.
    """
    held = held_at_month_starts(_history(spark, data_dir, "status"), _month(first), _month(last) + 1)
    status, none = F.struct("value"), F.lit(None).cast("struct<value:string>")
    sides = F.array(
        F.struct(F.col("month"), status.alias("begin"), none.alias("end")),
        F.struct((F.col("month") - 1).alias("month"), none.alias("begin"), status.alias("end")),
    )
    moves = held.select("entity", F.inline(sides)).groupBy("entity", "month").agg(F.max("begin").alias("begin"), F.max("end").alias("end"))
    moves = moves.where(F.col("begin").isNotNull() & (F.col("month") <= _month(last)))
    counts = moves.groupBy("month", F.col("begin.value").alias("from_status"), F.col("end.value").alias("to_status"))
    counts = counts.agg(F.count(F.lit(1)).alias("n_entities"))
    leaving = F.sum("n_entities").over(W.partitionBy("month", "from_status"))
    return counts.select(
        month_at("month").alias("month"), "from_status", "to_status", "n_entities", (F.col("n_entities") / leaving).alias("share")
    )


def peer_rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, the share of accounts of the same portfolio whose balance was at most the label's own.

    All accounts are ranked as of the start of the label's month, whether they have labels
    or not.  A portfolio is ranked over several partitions, equal balances too.
    """
    spine = label_spine(spark, data_dir).where(F.col("entity").isNotNull() & F.col("label_time").isNotNull())
    labels = spine.withColumn("month", month_index("label_time"))
    months = labels.agg(F.min("month").alias("low"), F.max("month").alias("high"))
    history = _history(spark, data_dir, "balance", "portfolio")
    held = held_at_month_starts(history, months.select("low").scalar(), months.select("high").scalar())
    # Few months hold labels; the others are not ranked.
    held = held.join(labels.select("month").distinct(), "month", "left_semi")
    state = held.groupBy("entity", "month").agg(
        F.max(F.when(F.col("attribute") == "portfolio", F.col("value"))).alias("portfolio"),
        # Adding zero turns a negative zero into a plain one.
        (F.max(F.when(F.col("attribute") == "balance", numeric_value("value"))) + 0.0).alias("balance"),
    )
    group = ["month", "portfolio"]
    ranked = series_positions(state.where("portfolio IS NOT NULL AND balance IS NOT NULL"), group, ["balance", "entity"])
    upto = ranked.groupBy(*group, "balance").agg((F.max("_j") + 1).alias("_upto"))
    wanted = ranked.join(labels.select("entity", "month").distinct(), ["entity", "month"], "left_semi")
    ranks = wanted.join(upto, [*group, "balance"]).select(
        "entity", *group, "balance", F.col("_n").alias("n_peers"), (F.col("_upto") / F.col("_n")).alias("balance_rank")
    )
    return labels.join(ranks, ["entity", "month"], "left").select(*SPINE_COLUMNS, "portfolio", "balance", "n_peers", "balance_rank")


def time_weighted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, the balance averaged over time in its last 1, 2, 6 and 18 months, and the days it was known.

    Each balance weighs as long as it was held.  A window is the sum of the stretches that
    ended in it, less the part of the first one before the window, and the stretch that
    the label interrupts.  So sums, firsts and lasts suffice, and no label meets single facts.
    """
    facts = fact_log(spark, data_dir).where(F.col("attribute") == "balance").withColumn("value", numeric_value("value"))
    held = value_history(facts.where(F.col("value").isNotNull()))
    # Both sets of features read the history several times, so it is stored.
    held = read_back(spark, write_table(held, job_output_path(spark, "balance_history", data_dir)), held)
    days = days_between("valid_from", "valid_to")
    ended = held.where(F.col("valid_to").isNotNull())
    stretch = F.struct("valid_from", F.col("value").alias("x"))

    def fact(name: str, value, time: str) -> list:
        return ["entity", F.lit(name).alias("attribute"), value.alias("value"), F.col(time).alias("fact_time"), F.lit(0).alias("seq")]

    sums = ended.select(*fact("area", F.col("value") * days, "valid_to")).unionByName(ended.select(*fact("days", days, "valid_to")))
    edges = ended.select(*fact("ended", stretch, "valid_to")).unionByName(held.select(*fact("begun", stretch, "valid_from")))
    totals = [Feature(f"_{a}_{w}", a, "sum", Window(w), CONTINUOUS) for a in ("area", "days") for w in FLAGSHIP_WINDOWS]
    ends = [Feature(f"_first_{w}", "ended", "first", Window(w), CATEGORICAL) for w in FLAGSHIP_WINDOWS]
    ends.append(Feature("_now", "begun", "last", Window(0, "all"), CATEGORICAL))
    spine = label_spine(spark, data_dir)
    found = point_in_time_features(spine, sums, FeatureSpec(totals)).join(
        point_in_time_features(spine.select("label_id", "entity", "label_time"), edges, FeatureSpec(ends)).drop("entity", "label_time"),
        "label_id",
    )
    zero, now = F.lit(0.0), F.col("_now")
    averages, known = [], []
    for w in FLAGSHIP_WINDOWS:
        start, first = minus_months("label_time", w), F.col(f"_first_{w}")
        before = F.greatest(zero, days_between(first["valid_from"], start))
        since = F.when(now.isNull(), zero).otherwise(days_between(F.greatest(now["valid_from"], start), "label_time"))
        total = F.coalesce(F.col(f"_days_{w}"), zero) - before + since
        area = F.coalesce(F.col(f"_area_{w}"), zero) - F.coalesce(first["x"] * before, zero) + F.coalesce(now["x"] * since, zero)
        averages.append(F.when(total > 0, area / total).alias(f"balance_avg_{w}"))
        known.append(total.alias(f"held_days_{w}"))
    return found.select(*SPINE_COLUMNS, *averages, *known)


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, the age in days of the newest numeric fact behind each flagship attribute and window."""
    facts = fact_log(spark, data_dir).where(F.col("attribute").isin(list(FLAGSHIP_ATTRIBUTES)) & numeric_value("value").isNotNull())
    newest = [
        Feature(f"{a}_age_{w}", a, "last_time", Window(w), CATEGORICAL) for a in FLAGSHIP_ATTRIBUTES for w in FLAGSHIP_WINDOWS
    ]
    out = point_in_time_features(label_spine(spark, data_dir), facts, FeatureSpec(newest))
    return out.select(*SPINE_COLUMNS, *[days_between(f.name, "label_time").alias(f.name) for f in newest])


def snapshot_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attribute and month, how often account snapshots agree with the fact log as of their time.

    The differing values are written as a table ``snapshot_id, attribute, snapshot_value,
    log_value`` below the shared folder.
    """
    shared_dir(spark)
    facts = fact_log(spark, data_dir).where(F.col("attribute").isin(list(SNAPSHOT_COLUMNS)))
    latest = FeatureSpec([Feature(f"_log_{a}", a, "last", Window(0, "all"), CATEGORICAL) for a in SNAPSHOT_COLUMNS])
    # A fact of the snapshot's own instant counts; windows end before the label time.
    just_after = F.col("as_of") + F.expr("INTERVAL '0.000001' SECOND")
    snapshots = read_table(spark, data_dir, "snapshots").withColumn("label_time", just_after)
    both = point_in_time_features(snapshots, facts, latest)
    pairs = []
    for a, number in SNAPSHOT_COLUMNS.items():
        here, log = F.col(a), F.col(f"_log_{a}")
        here, log = (here.cast("double"), numeric_value(log)) if number else (here, log)
        pairs.append(
            F.struct(
                F.lit(a).alias("attribute"),
                here.cast("string").alias("snapshot_value"),
                log.cast("string").alias("log_value"),
                (here == log).alias("equal"),
            )
        )
    # The counts and the table of differences read the same stored rows.
    compared = both.select("snapshot_id", month_start("as_of").alias("month"), F.inline(F.array(*pairs))).checkpoint()
    differing = compared.where("NOT equal").select("snapshot_id", "attribute", "snapshot_value", "log_value")
    write_table(differing, job_output_path(spark, "snapshot_differences", data_dir))
    kinds = {
        "n_equal": "equal",
        "n_different": "NOT equal",
        "n_snapshot_only": "snapshot_value IS NOT NULL AND log_value IS NULL",
        "n_fact_only": "snapshot_value IS NULL AND log_value IS NOT NULL",
        "n_neither": "snapshot_value IS NULL AND log_value IS NULL",
    }
    return compared.groupBy("attribute", "month").agg(
        F.count(F.lit(1)).alias("n_snapshots"), *[F.count_if(F.expr(condition)).alias(name) for name, condition in kinds.items()]
    )
