"""Hand-derived cases for the point-in-time engine, run with both strategies."""

import pytest

from featline.operators.engine import point_in_time_features
from featline.operators.spec import CATEGORICAL, CONTINUOUS, Feature, FeatureSpec, SpecError, Window

from helpers import by_id, facts_df, labels_df

STRATEGIES = ["sweep", "pairs"]

# Made up for the test: one reader of a library with loans and visits, and one whose
# only facts lie outside every window.
LIBRARY_FACTS = [
    ("ada", "loans", "7", "2021-02-15 09:00:00", 1),
    ("ada", "loans", "4", "2021-03-10 09:00:00", 2),
    ("ada", "loans", "10", "2021-03-20 09:00:00", 3),
    ("ada", "visits", "1", "2021-01-05 18:30:00", 4),
    ("ada", "visits", "4", "2021-02-28 12:00:00", 5),
    ("ada", "visits", "1", "2021-03-31 23:59:59", 6),
    ("bo", "loans", "9", "2020-12-31 08:00:00", 7),
    ("bo", "loans", "3", "2021-04-01 00:00:00", 8),
]


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_worked_example(spark, strategy):
    aggs = ["count", "sum", "mean", "min", "max", "stddev", "skew", "first", "last"]
    spec = FeatureSpec.cross({"loans": "int", "visits": "int"}, aggs, [1, 3])
    labels = labels_df(spark, [(1, "ada", "2021-04-01 00:00:00"), (2, "bo", "2021-04-01 00:00:00")])
    out = by_id(point_in_time_features(labels, facts_df(spark, LIBRARY_FACTS), spec, strategy=strategy))
    want = {
        (1, "loans", 1): (2, 14, 7, 4, 10, 18**0.5, 0.0, "4", "10"),
        (1, "loans", 3): (3, 21, 7, 4, 10, 3.0, 0.0, "7", "10"),
        (1, "visits", 1): (1, 1, 1, 1, 1, None, None, "1", "1"),
        # Deviations -1, 2, -1 from the mean 2: squares add to 6, cubes to 6.
        (1, "visits", 3): (3, 6, 2, 1, 4, 3**0.5, 0.5**0.5, "1", "1"),
        (2, "loans", 1): (0, None, None, None, None, None, None, None, None),
        (2, "loans", 3): (0, None, None, None, None, None, None, None, None),
    }
    for (label, attribute, window), values in want.items():
        for agg, v in zip(aggs, values):
            got = out[label][f"{attribute}_{agg}_{window}"]
            assert got == (pytest.approx(v, abs=1e-9) if isinstance(v, (int, float)) else v), (label, attribute, agg, window)


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_value_changes_before_1970(spark, strategy):
    rows = [("e", "c", v, t, i) for i, (v, t) in enumerate([("a", "1968-01-20 00:00:00"), ("a", "1968-02-10 00:00:00"), ("b", "1968-03-05 00:00:00")])]
    labels = labels_df(spark, [(1, "e", "1968-03-15 00:00:00")])
    spec = FeatureSpec([Feature("flips", "c", "num_flips", Window(2), CATEGORICAL)])
    assert by_id(point_in_time_features(labels, facts_df(spark, rows), spec, strategy=strategy))[1]["flips"] == 1


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_seventy_windows(spark, strategy):
    facts = facts_df(spark, [("e", "a", "1", "2020-04-20 00:00:00", 1), ("e", "a", "1", "2015-04-20 00:00:00", 2)])
    labels = labels_df(spark, [(1, "e", "2020-05-01 00:00:00"), (2, "none", "2020-05-01 00:00:00")])
    spec = FeatureSpec.cross({"a": CONTINUOUS}, ["count"], list(range(1, 71)))
    out = by_id(point_in_time_features(labels, facts, spec, strategy=strategy))
    assert [out[1][f"a_count_{n}"] for n in range(1, 71)] == [1] * 60 + [2] * 10
    assert out[2]["a_count_70"] == 0


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_whole_history_reaches_one_very_old_fact(spark, strategy):
    rows = [("e", "a", v, t, i) for i, (v, t) in enumerate([("5", "1900-01-31 10:00:00"), ("7", "2020-03-02 00:00:00"), ("9", "2020-05-09 00:00:00"), ("9", "2020-05-10 08:00:00")])]
    labels = labels_df(spark, [(1, "e", "2020-05-10 09:00:00"), (2, "e", "1900-02-01 00:00:00"), (3, "e", "1900-01-31 10:00:00")])
    spec = FeatureSpec([Feature(n, "a", n, Window(0, "all"), CONTINUOUS) for n in ("count", "sum", "first", "num_flips")])
    out = by_id(point_in_time_features(labels, facts_df(spark, rows), spec, strategy=strategy))
    got = {i: tuple(out[i][n] for n in ("count", "sum", "first", "num_flips")) for i in out}
    assert got == {1: (4, 30.0, "5", 2), 2: (1, 5.0, "5", 0), 3: (0, None, None, 0)}


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_window_ends_are_exclusive(spark, strategy):
    facts = facts_df(spark, [("e", "a", "1", "2020-04-01 00:00:00", 1), ("e", "a", "1", "2020-04-01 00:00:01", 2), ("e", "a", "1", "2020-05-01 00:00:00", 3)])
    labels = labels_df(spark, [(1, "e", "2020-05-01 00:00:00")])
    spec = FeatureSpec.cross({"a": CONTINUOUS}, ["count"], [1])
    assert by_id(point_in_time_features(labels, facts, spec, strategy=strategy))[1]["a_count_1"] == 1


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_month_end_clamp(spark, strategy):
    facts = facts_df(spark, [("e", "a", "1", "2020-02-29 16:00:00", 1), ("e", "a", "2", "2020-02-29 16:00:01", 2)])
    labels = labels_df(spark, [(1, "e", "2020-03-31 16:00:00")])
    spec = FeatureSpec.cross({"a": CONTINUOUS}, ["sum"], [1])
    assert by_id(point_in_time_features(labels, facts, spec, strategy=strategy))[1]["a_sum_1"] == 2.0


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_numeric_order_and_non_numeric_text(spark, strategy):
    facts = facts_df(spark, [("e", "a", "9", "2020-04-10 00:00:00", 1), ("e", "a", "10", "2020-04-11 00:00:00", 2), ("e", "a", "x", "2020-04-12 00:00:00", 3)])
    labels = labels_df(spark, [(1, "e", "2020-05-01 00:00:00")])
    spec = FeatureSpec.cross({"a": CONTINUOUS}, ["min", "max", "sum", "count"], [1])
    r = by_id(point_in_time_features(labels, facts, spec, strategy=strategy))[1]
    assert (r["a_min_1"], r["a_max_1"], r["a_sum_1"], r["a_count_1"]) == (9.0, 10.0, 19.0, 3)


@pytest.mark.parametrize("strategy", STRATEGIES)
@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_ties_broken_by_sequence(spark, strategy, order):
    rows = {1: ("e", "a", "first", "2020-04-10 00:00:00", 1), 2: ("e", "a", "second", "2020-04-10 00:00:00", 2)}
    facts = facts_df(spark, [rows[i] for i in order])
    labels = labels_df(spark, [(1, "e", "2020-05-01 00:00:00")])
    spec = FeatureSpec.cross({"a": CATEGORICAL}, ["first", "last"], [1])
    r = by_id(point_in_time_features(labels, facts, spec, strategy=strategy))[1]
    assert (r["a_first_1"], r["a_last_1"]) == ("first", "second")


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_categorical_numeric_columns_are_null(spark, strategy):
    facts = facts_df(spark, [("e", "a", "5", "2020-04-10 00:00:00", 1)])
    labels = labels_df(spark, [(1, "e", "2020-05-01 00:00:00")])
    spec = FeatureSpec.cross({"a": "string"}, ["sum", "count"], [1])
    r = by_id(point_in_time_features(labels, facts, spec, strategy=strategy))[1]
    assert r["a_sum_1"] is None and r["a_count_1"] == 1


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_repeated_labels_and_empty_and_bad_labels(spark, strategy):
    facts = facts_df(spark, [("e", "a", "5", "2020-04-10 00:00:00", 1)])
    labels = labels_df(
        spark,
        [(1, "e", "2020-05-01 00:00:00"), (2, "e", "2020-05-01 00:00:00"), (3, "nobody", "2020-05-01 00:00:00"), (4, None, "2020-05-01 00:00:00"), (5, "e", None)],
    )
    spec = FeatureSpec.cross({"a": CONTINUOUS}, ["sum", "count", "stddev"], [1])
    out = by_id(point_in_time_features(labels, facts, spec, strategy=strategy))
    assert sorted(out) == [1, 2, 3]
    assert out[1]["a_sum_1"] == out[2]["a_sum_1"] == 5.0
    assert out[3]["a_count_1"] == 0 and out[3]["a_sum_1"] is None
    assert out[1]["a_stddev_1"] is None


def test_spec_validation():
    with pytest.raises(SpecError):
        FeatureSpec.cross({"a": "int"}, ["median"], [1])
    with pytest.raises(SpecError):
        FeatureSpec.cross({"a": "int"}, ["sum"], [0])
    spec = FeatureSpec.cross({"balance": "int"}, ["sum", "sum"], [1, 2, 2])
    assert [f.name for f in spec.features] == ["balance_sum_1", "balance_sum_2"]
    assert Window(30, "day").suffix == "30d"


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_geomean_rules(spark, strategy):
    cases = {"p": ["2", "8"], "z": ["0", "5"], "n": ["-2", "8"], "nn": ["-2", "-8"], "one": ["-3"], "big": ["1000"] * 400}
    rows, seq = [], 0
    for ent, vals in cases.items():
        for i, v in enumerate(vals):
            seq += 1
            rows.append((ent, "a", v, f"2020-04-{2 + i % 27:02d} 00:00:{i % 60:02d}", seq))
    labels = labels_df(spark, [(i, e, "2020-05-01 00:00:00") for i, e in enumerate(cases)])
    spec = FeatureSpec.cross({"a": CONTINUOUS}, ["geomean"], [1])
    out = {r["entity"]: r["a_geomean_1"] for r in point_in_time_features(labels, facts_df(spark, rows), spec, strategy=strategy).collect()}
    assert out["p"] == pytest.approx(4.0)
    assert out["z"] == 0.0
    assert out["n"] is None
    assert out["nn"] == pytest.approx(4.0)
    assert out["one"] == -3.0
    assert out["big"] == pytest.approx(1000.0)


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_num_flips_and_gradient(spark, strategy):
    vals = ["a", "a", "b", "a"]
    rows = [("e", "c", v, f"2020-04-{10 + i} 00:00:00", i) for i, v in enumerate(vals)]
    rows += [("e", "n", str(2 * i + 1), f"2020-04-{10 + i} 12:00:00", 10 + i) for i in range(3)]
    rows += [("f", "n", "5", "2020-04-10 00:00:00", 20), ("f", "n", "7", "2020-04-10 00:00:00", 21)]
    labels = labels_df(spark, [(1, "e", "2020-05-01 00:00:00"), (2, "f", "2020-05-01 00:00:00")])
    spec = FeatureSpec([
        Feature("flips", "c", "num_flips", Window(1), CATEGORICAL),
        Feature("trend", "n", "gradient", Window(1), CONTINUOUS),
    ])
    out = by_id(point_in_time_features(labels, facts_df(spark, rows), spec, strategy=strategy))
    assert out[1]["flips"] == 2
    assert out[1]["trend"] == pytest.approx(2.0)
    assert out[2]["trend"] is None and out[2]["flips"] == 0


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_one_attribute_may_be_categorical_and_continuous(spark, strategy):
    spec = FeatureSpec([Feature("last", "loans", "last", Window(1), CATEGORICAL), Feature("sum", "loans", "sum", Window(1), CONTINUOUS)])
    row = point_in_time_features(labels_df(spark, [(1, "ada", "2021-04-01 00:00:00")]), facts_df(spark, LIBRARY_FACTS), spec, strategy=strategy).first()
    assert (row["last"], row["sum"]) == ("10", 14.0)
