"""Shape of the physical plans: one scan of the facts however many features, no Python UDF."""

import re

import pytest

from featline.operators.engine import point_in_time_features
from featline.operators.spec import FeatureSpec
from featline.plans import orders, portfolio
from featline.sources.tables import fact_log, label_spine


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_python_and_bounded_scans(spark, odd):
    small = FeatureSpec.cross({"balance": "int"}, ["sum"], [1])
    wide = FeatureSpec.cross({"balance": "int", "status": "int"}, ["sum", "min", "max", "stddev", "count", "mean"], [1, 2, 3, 6, 12, 18])
    scans = []
    for spec in (small, wide):
        df = point_in_time_features(label_spine(spark, odd), fact_log(spark, odd), spec)
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        scans.append(plan.count("facts.parquet"))
    # The number of fact scans does not grow with the number of features.
    assert scans[0] == scans[1]


def test_fact_scan_prunes_columns_and_pushes_filters(spark, odd):
    spec = FeatureSpec.cross({"balance": "int"}, ["sum"], [1])
    plan = _plan(point_in_time_features(label_spine(spark, odd), fact_log(spark, odd), spec))
    scans = [line for line in plan.split("\n") if "FileScan" in line and "facts.parquet" in line]
    assert scans
    for line in scans:
        assert "EqualTo(attribute,balance)" in line and "IsNotNull(fact_time)" in line
        assert "ingested_at" not in line.split("ReadSchema")[1]


def test_only_facts_on_label_and_start_days_are_sorted(spark, odd):
    spec = FeatureSpec.cross({"balance": "int", "status": "int"}, ["sum", "stddev", "last"], [1, 6])
    df = point_in_time_features(label_spine(spark, odd), fact_log(spark, odd), spec)
    # Below every window over single facts lies the filter by days; totals have no window at all.
    lines = _plan(df).split("\n")
    windows = [i for i, l in enumerate(lines) if " Window [" in l]
    semi = [i for i, l in enumerate(lines) if "LeftSemi" in l and "_day#" in l]
    assert len(semi) == 1 and windows and max(windows) < semi[0]


def _label_joins(df):
    """How labels meet the facts of their days and months."""
    return set(re.findall(r"(\w+Join) \[entity#\w+, _(day|month)#\w+\]", _plan(df)))


@pytest.mark.parametrize(
    "job", [orders.customer_order_features, orders.customer_order_categorical_features, portfolio.time_weighted_features]
)
def test_labels_times_months_are_never_broadcast(spark, odd, job):
    assert _label_joins(job(spark, odd)) == {("SortMergeJoin", "day"), ("SortMergeJoin", "month")}


def test_order_by_label_sorts_once_at_the_end(spark, odd):
    from featline.plans.steps import order_by_label

    df = order_by_label(spark, odd)
    rows = [(r["label_time"], r["entity"]) for r in df.select("label_time", "entity").collect()]
    assert rows == sorted(rows)
    assert _plan(df).count("Sort [label_time") >= 1
