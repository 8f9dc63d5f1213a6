"""Approximate profiles, reshaped tables, stored job specs and the target model."""

import pandas as pd
import pytest

from featline.plans import matrix, profiles
from featline.sources.tables import read_table


def test_approximate_profiles_stay_near_the_exact_counts(spark, odd):
    facts = read_table(spark, odd, "facts").toPandas()
    by_attribute = facts.groupby("attribute", dropna=False).entity.nunique()
    got = profiles.approx_attribute_profile(spark, odd).toPandas().set_index("attribute")
    assert got.n_rows.sum() == len(facts) and len(got) == len(by_attribute)
    for attribute, n in by_attribute.items():
        if isinstance(attribute, str):
            assert got.approx_entities[attribute] == pytest.approx(n, rel=0.05, abs=1)
    timed = facts[facts.fact_time.notna()]
    by_month = timed.groupby(timed.fact_time.dt.to_period("M").dt.to_timestamp()).entity.nunique()
    months = profiles.approx_monthly_distinct_entities(spark, odd).toPandas().set_index("month")
    assert months.n_rows.sum() == len(timed)
    for month, n in by_month.items():
        assert months.approx_entities[month] == pytest.approx(n, rel=0.05, abs=1)


def test_unpivoted_snapshots_hold_every_value_once(spark, odd):
    wide = read_table(spark, odd, "snapshots").toPandas()
    got = profiles.unpivot_snapshots(spark, odd).toPandas()
    for name in ("balance", "status", "portfolio", "channel", "risk_score", "age"):
        assert (got.attribute == name).sum() == wide[name].notna().sum()
    balances = got[got.attribute == "balance"].value_num
    assert sorted(balances) == sorted(wide.balance.dropna())


def test_long_features_equal_the_wide_ones(spark, odd):
    wide = matrix.feature_matrix(spark, odd).toPandas().set_index("label_id")
    long = matrix.feature_matrix_long(spark, odd).toPandas()
    names = long["attribute"] + "_" + long["aggregate"] + "_" + long.window_months.astype(str)
    assert len(long) == len(wide) * names.nunique()
    for name, rows in long.groupby(names):
        got = rows.sort_values(["label_id", "value"]).value.reset_index(drop=True)
        want = wide[name].astype(float).reset_index().sort_values(["label_id", name])[name].reset_index(drop=True)
        pd.testing.assert_series_equal(got, want, check_names=False)
