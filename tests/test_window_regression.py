"""Rank regressions over the windows of a busy account's labels."""

from featline.functions.values import numeric_value
from featline.operators.series import window_rank_regression

from helpers import facts_df, labels_df


def daily_facts(spark):
    return facts_df(spark, [("busy", "n", str(d * 7 % 11), f"2023-{m:02d}-{d:02d} 10:00:00", m * 100 + d) for m in range(1, 7) for d in range(1, 29)])


def test_rank_regression_moves_values_once_a_month_not_once_a_label(spark):
    facts = daily_facts(spark).select("entity", "fact_time", numeric_value("value").alias("x"))
    labels = labels_df(spark, [(i, "busy", f"2023-06-{i:02d} 12:00:00") for i in range(1, 29)])
    found = {r["label_time"].day: r for r in window_rank_regression(labels, facts, 1).collect()}
    assert len(found) == 28
    for day, r in found.items():
        x = sorted(d * 7 % 11 for d in [*range(day + 1, 29), *range(1, day + 1)])
        n, mean = len(x), sum(x) / len(x)
        xx = sum((v - mean) ** 2 for v in x)
        xy = sum((v - mean) * i for i, v in enumerate(x))
        assert abs(r["slope"] - xy / xx) < 1e-9
        assert abs(r["r2"] - xy * xy / (xx * n * (n * n - 1) / 12)) < 1e-9
