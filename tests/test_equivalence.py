"""The sweep strategy against the brute-force pair strategy, plus laws of the result."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from featline.operators.engine import point_in_time_features
from featline.operators.spec import CATEGORICAL, CONTINUOUS, Feature, FeatureSpec, Window
from featline.sources.tables import fact_log, label_spine
from featline.testing.compare import frames_differences

from helpers import facts_df, labels_df

ALL = ["count", "sum", "mean", "min", "max", "stddev", "skew", "first", "last", "geomean", "gradient", "num_flips", "last_time"]


def wide_spec():
    feats = []
    for att, kind in (("balance", CONTINUOUS), ("status", CONTINUOUS), ("channel", CATEGORICAL)):
        for w in (Window(1), Window(6), Window(7, "day"), Window(45, "day"), Window(0, "all")):
            for agg in ALL:
                feats.append(Feature(f"{att}_{agg}_{w.suffix}", att, agg, w, kind))
    return FeatureSpec(feats, tombstones={"channel": "NA"})


def compare(spark, labels, facts, spec):
    a = point_in_time_features(labels, facts, spec, strategy="sweep").toPandas()
    b = point_in_time_features(labels, facts, spec, strategy="pairs").toPandas()
    return frames_differences(a, b, ["label_id"], rel=1e-7, abs_=1e-6)


def test_sweep_equals_pairs_on_odd_tables(spark, odd):
    assert compare(spark, label_spine(spark, odd), fact_log(spark, odd), wide_spec()) == []


def _random_rows(seed):
    rnd = random.Random(seed)
    ents = ["a", "b", " a", "c"]
    vals = ["1", "2", "2", "-3", "0", "x", None, "NA", "1e2", " 4.5"]
    base = dt.datetime(2020, 1, 1)
    facts, labels = [], []
    for i in range(rnd.randint(20, 120)):
        t = base + dt.timedelta(days=rnd.randint(0, 200), hours=rnd.choice([0, 0, 16, 5]))
        row = (rnd.choice(ents), rnd.choice(["balance", "status", "channel"]), rnd.choice(vals), t.strftime("%Y-%m-%d %H:%M:%S"), i)
        facts.append(row)
        if rnd.random() < 0.15:
            facts.append(row)  # a re-delivered copy
    for j in range(rnd.randint(5, 25)):
        t = base + dt.timedelta(days=rnd.randint(0, 230), hours=rnd.choice([0, 16]))
        labels.append((j, rnd.choice(ents), t.strftime("%Y-%m-%d %H:%M:%S")))
    # Labels exactly on fact times and on month ends.
    labels.append((1000, facts[0][0], facts[0][3]))
    labels.append((1001, "a", "2020-03-31 16:00:00"))
    return facts, labels


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sweep_equals_pairs_on_random_data(spark, seed):
    facts, labels = _random_rows(seed)
    assert compare(spark, labels_df(spark, labels), facts_df(spark, facts), wide_spec()) == []


def test_future_facts_change_nothing_and_order_does_not_matter(spark, odd):
    spec = FeatureSpec.cross({"balance": CONTINUOUS, "status": CONTINUOUS}, ["sum", "min", "max", "stddev", "count"], [1, 2, 6, 18])
    labels = label_spine(spark, odd)
    facts = fact_log(spark, odd)
    base = point_in_time_features(labels, facts, spec).toPandas()
    # Facts at or after a label's time: shift every fact to the far future and add them.
    future = facts.withColumn("fact_time", F.col("fact_time") + F.expr("INTERVAL 100 YEARS"))
    shuffled = facts.unionByName(future).orderBy(F.rand(5)).repartition(7)
    again = point_in_time_features(labels, shuffled, spec).toPandas()
    assert frames_differences(again, base, ["label_id"]) == []


def test_count_never_falls_as_window_widens(spark, odd):
    spec = FeatureSpec.cross({"balance": CONTINUOUS}, ["count"], [1, 2, 6, 18])
    out = point_in_time_features(label_spine(spark, odd), fact_log(spark, odd), spec).toPandas()
    assert ((out.balance_count_1 <= out.balance_count_2) & (out.balance_count_2 <= out.balance_count_6) & (out.balance_count_6 <= out.balance_count_18)).all()


def test_bounded_windows_month_keyed_pairs_equal_sweep(spark, odd):
    spec = FeatureSpec(
        [f for f in wide_spec().features if f.window.bounded],
        tombstones={"channel": "NA"},
    )
    assert compare(spark, label_spine(spark, odd), fact_log(spark, odd), spec) == []


def test_labels_of_one_day_share_the_merge_of_whole_days(spark, monkeypatch):
    from featline.operators import engine

    seen = {}

    def month_pieces(keys, *rest, plain=engine._month_pieces):
        seen["label days"] = keys.count()
        return plain(keys, *rest)

    def day_sweep(*args, plain=engine._day_sweep):
        edges, days = plain(*args)
        seen["edges"] = edges.count()
        return edges, days

    monkeypatch.setattr(engine, "_month_pieces", month_pieces)
    monkeypatch.setattr(engine, "_day_sweep", day_sweep)
    facts = [("a", "balance", str(d), f"2023-0{m}-{d:02d} 10:00:00", m * 100 + d) for m in range(1, 6) for d in range(1, 20, 3)]
    labels = [(i, "a", f"2023-05-{day} {i % 24:02d}:30:00") for i, day in enumerate(["16"] * 24 + ["31"] * 24)]
    spec = FeatureSpec.cross({"balance": CONTINUOUS}, ["count", "sum", "stddev", "num_flips"], [1, 3])
    assert compare(spark, labels_df(spark, labels), facts_df(spark, facts), spec) == []
    # Of the boundaries, only those after (for a window's start: before) a fact of their day have anything to merge:
    # 14 labels on 16 May, and 10 starts of each of their two windows.
    assert seen == {"label days": 2, "edges": 14 + 2 * 10}


def test_arrived_facts_swept_equal_pairs(spark):
    rnd = random.Random(5)
    facts, labels = _random_rows(4)
    late = [0, 0, 3, 3600, 86400, 9 * 86400, 29 * 86400, 31 * 86400, 31 * 86400 + 7200, 60 * 86400, -3600]
    facts = facts_df(spark, facts * 3)
    delay = F.element_at(F.array(*[F.lit(s) for s in late]), (F.pmod(F.xxhash64("seq"), F.lit(len(late))) + 1).cast("int"))
    facts = facts.withColumn("there", F.when(F.col("seq") % 13 > 0, F.col("fact_time") + F.make_dt_interval(secs=delay)))
    aggregates = ["count", "sum", "min", "max", "stddev", "last"]
    windows = [Window(1), Window(2), Window(7, "day"), Window(31, "day")]
    kinds = {"balance": CONTINUOUS, "channel": CATEGORICAL}
    spec = FeatureSpec([Feature(f"{a}_{g}_{w.suffix}", a, g, w, k) for a, k in kinds.items() for w in windows for g in aggregates])
    # Labels in the middle of days meet facts that arrive on the label's day and lie on the window's first.
    labels += [(2000 + i, rnd.choice("abc"), f"2020-{rnd.randint(2, 8):02d}-{rnd.randint(1, 28):02d} {rnd.choice([0, 5, 6, 16, 17])}:00:00") for i in range(300)]
    found = [
        point_in_time_features(labels_df(spark, labels), facts, spec, strategy=s, arrival="there").toPandas() for s in ("sweep", "pairs")
    ]
    assert found[0][f"balance_count_{Window(1).suffix}"].sum() > 0
    assert frames_differences(*found, ["label_id"], rel=1e-7, abs_=1e-6) == []
