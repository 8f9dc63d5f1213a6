"""Value histories across months, and reports on small tables that the test builds."""

import math
from featline.plans.reports import feature_target_report, serving_skew_report

from helpers import ts


def plain_history(rows):
    """Intervals by walking each series in order."""
    newest = {}
    for entity, attribute, value, time, seq in rows:
        if None not in (entity, attribute, time):
            key = (entity, attribute, ts(time))
            newest[key] = max(newest.get(key, (-1,)), (seq, value or "", value))
    found = []
    for (entity, attribute, time), (_, _, value) in sorted(newest.items()):
        if found and found[-1][:2] == [entity, attribute]:
            if found[-1][4] == value:
                continue
            found[-1][3] = time
        found.append([entity, attribute, time, None, value])
    return sorted(map(repr, found))


def small_tables(spark, folder, facts, labels):
    facts = [(i, e, a, v, ts(t), ts(arrived) if arrived else None, "core") for i, (e, a, v, t, arrived) in enumerate(facts)]
    labels = [(i, e, ts(t), y, None) for i, (e, t, y) in enumerate(labels)]
    kinds = "fact_id long, entity string, attribute string, value string, fact_time timestamp_ntz, ingested_at timestamp_ntz, source string"
    spark.createDataFrame(facts, kinds).write.parquet(f"{folder}/facts.parquet")
    spark.createDataFrame(labels, "label_id long, entity string, label_time timestamp_ntz, target int, campaign string").write.parquet(f"{folder}/spine.parquet")
    return str(folder)


def test_constant_feature_has_no_correlation_despite_rounding(spark, tmp_path):
    facts, labels = [], []
    for i in range(8):
        for step in (0.0, 0.2):
            facts.append((f"e{i}", "balance", str(round(0.1 * (i + 1) + step, 1)), f"2023-05-0{2 + int(step > 0)} 00:00:00", "2023-05-04 00:00:00"))
        labels.append((f"e{i}", "2023-05-20 00:00:00", i % 2))
    out = {(r.attribute, r.aggregate, r.window_months): r for r in feature_target_report(spark, small_tables(spark, tmp_path, facts, labels)).collect()}
    assert len(out) == 32
    spread, low = out["balance", "stddev", 1], out["balance", "min", 1]
    assert spread.n_filled == 8 and spread.corr is None and math.isclose(spread.mean_0, 0.02**0.5)
    assert 0 < low.corr < 1 and out["status", "sum", 18].n_filled == 0


def test_late_and_missing_arrivals_are_not_served(spark, tmp_path):
    facts = [
        ("a", "balance", "5", "2023-05-02 00:00:00", "2023-05-02 01:00:00"),
        ("a", "balance", "7", "2023-05-03 00:00:00", "2023-05-20 00:00:00"),  # arrives with the label, so too late
        ("b", "balance", "7", "2023-05-03 00:00:00", None),
        ("c", "balance", "7", "2023-05-03 00:00:00", "2023-05-19 23:59:59"),
    ]
    labels = [(e, "2023-05-20 00:00:00", 0) for e in "abcd"]
    out = {(r.attribute, r.aggregate, r.window_months): r for r in serving_skew_report(spark, small_tables(spark, tmp_path, facts, labels)).collect()}
    assert out["balance", "max", 1][3:] == (4, 3, 2, 2)
    assert out["balance", "min", 1][3:] == (4, 3, 2, 1)
    assert out["status", "min", 1][3:] == (4, 0, 0, 0)
