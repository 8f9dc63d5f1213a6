"""Jobs about account states, on small tables that the tests build."""

import math

from featline.functions.timeutil import month_at, month_index
from featline.operators.history import held_at_month_starts, value_history
from featline.plans.portfolio import outcome_labels, time_weighted_features

from helpers import facts_df, ts
from test_reports import small_tables


def test_a_value_counts_at_month_starts_after_it_and_up_to_its_change(spark):
    rows = [
        ("a", "status", "1", "2023-01-15 00:00:00", 1),
        ("a", "status", "2", "2023-03-01 00:00:00", 2),  # not yet known at the start of March
        ("a", "status", "3", "2023-03-20 00:00:00", 3),
    ]
    months = (2023 - 1970) * 12, (2023 - 1970) * 12 + 4
    held = held_at_month_starts(value_history(facts_df(spark, rows)), *months)
    found = {r.start: r.value for r in held.select(month_at("month").alias("start"), "value").collect()}
    assert found == {ts(f"2023-0{m}-01 00:00:00"): v for m, v in ((2, "1"), (3, "1"), (4, "3"), (5, "3"))}


def test_month_numbers_return_to_their_month(spark):
    rows = facts_df(spark, [("a", "b", "c", t, 1) for t in ("1969-12-31 23:00:00", "1970-01-01 00:00:00", "2024-12-31 10:00:00")])
    found = [r[0] for r in rows.select(month_at(month_index("fact_time"))).collect()]
    assert found == [ts("1969-12-01 00:00:00"), ts("1970-01-01 00:00:00"), ts("2024-12-01 00:00:00")]


def test_outcomes_begin_with_the_month_and_end_before_the_sixth(spark, tmp_path):
    facts = [("a", "status", "0", "2021-12-31 00:00:00", None), ("a", "status", "90", "2022-08-01 00:00:00", None)]
    out = {r.label_time: (r.target, r.event_time) for r in outcome_labels(spark, small_tables(spark, tmp_path, facts, [("a", "2022-01-01 00:00:00", 0)])).collect()}
    hit = (1, ts("2022-08-01 00:00:00"))
    assert out == {ts(f"2022-0{m}-01 00:00:00"): hit if m >= 3 else (0, None) for m in range(1, 9)}


def test_balances_weigh_as_long_as_they_were_held(spark, tmp_path):
    facts = [
        ("a", "balance", "10", "2023-01-01 00:00:00", None),
        ("a", "balance", "40", "2023-05-11 00:00:00", None),
        ("a", "balance", "40", "2023-05-15 00:00:00", None),  # repeats the balance held
        ("a", "balance", "NA", "2023-05-16 00:00:00", None),
        ("a", "balance", "999", "2023-05-31 00:00:00", None),  # at the label time, so not known
    ]
    folder = small_tables(spark, tmp_path, facts, [("a", "2023-05-31 00:00:00", 0), ("b", "2023-05-31 00:00:00", 0)])
    a, b = time_weighted_features(spark, folder).orderBy("entity").collect()
    # From 30 April: 11 days at 10 and 20 days at 40.
    assert a.held_days_1 == 31 and math.isclose(a.balance_avg_1, (11 * 10 + 20 * 40) / 31)
    assert a.held_days_18 == 150 and math.isclose(a.balance_avg_18, (130 * 10 + 20 * 40) / 150)
    assert b.balance_avg_6 is None and b.held_days_6 == 0


def test_balance_history_is_computed_once(spark, tmp_path):
    facts = [("a", "balance", "5", "2023-05-02 00:00:00", "2023-05-02 01:00:00")]
    out = time_weighted_features(spark, small_tables(spark, tmp_path, facts, [("a", "2023-05-20 00:00:00", 0)]))
    assert [r.held_days_1 for r in out.collect()] == [18.0]
    # The features read the stored history, not the fact log again.
    assert not [path for path in out.inputFiles() if "/facts.parquet/" in path]
