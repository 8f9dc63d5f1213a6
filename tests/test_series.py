import numpy as np
import pytest
from pyspark.sql import functions as F

from featline.operators.series import fourier_transform, in_value_order, inverse_fourier_transform, rank_regression


def test_forward_transform_example(spark):
    df = spark.createDataFrame([("s", i, float(v)) for i, v in enumerate([1, 2, 3, 4])], "key string, pos int, x double")
    out = {r["k"]: complex(r["re"], r["im"]) for r in fourier_transform(df, ["key"], ["pos"]).collect()}
    want = [10, -2 - 2j, -2, -2 + 2j]
    for k, w in enumerate(want):
        assert abs(out[k] - w) < 1e-9


def test_inverse_restores_any_length(spark):
    rng = np.random.default_rng(3)
    rows = []
    for key, n in (("a", 1), ("b", 7), ("c", 16), ("d", 33)):
        for i, v in enumerate(rng.normal(100, 30, n)):
            rows.append((key, i, float(v)))
    df = spark.createDataFrame(rows, "key string, pos int, x double")
    back = inverse_fourier_transform(fourier_transform(df, ["key"], ["pos"]), ["key"])
    got = {(r["key"], r["j"]): (r["re"], r["im"]) for r in back.collect()}
    for key, pos, x in rows:
        re, im = got[(key, pos)]
        assert re == pytest.approx(x, abs=1e-6) and abs(im) < 1e-6


def test_rank_regression_example_and_ties(spark):
    rows = [("e", v) for v in (10.0, 1.0, 2.0)] + [("t", v) for v in (5.0, 5.0, 5.0)] + [("u", v) for v in (1.0, 1.0, 3.0)]
    df = spark.createDataFrame(rows, "entity string, x double")
    out = {r["entity"]: r for r in rank_regression(df, ["entity"]).collect()}
    assert out["e"]["slope"] == pytest.approx(0.184932, abs=1e-6)
    assert out["e"]["intercept"] == pytest.approx(0.198630, abs=1e-6)
    assert out["e"]["r2"] == pytest.approx(0.832192, abs=1e-6)
    assert out["t"]["slope"] is None and out["t"]["n"] == 3
    # Brute force for ties: ranks 0, 1, 2 against values 1, 1, 3.
    slope, intercept = np.polyfit([1.0, 1.0, 3.0], [0.0, 1.0, 2.0], 1)
    assert out["u"]["slope"] == pytest.approx(slope) and out["u"]["intercept"] == pytest.approx(intercept)


def test_rank_regression_of_a_series_spread_over_partitions(spark):
    rng = np.random.default_rng(11)
    hot = rng.normal(1000, 250, 3000).round(1)
    rows = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in (3.0, 1.0, 2.0, 2.0)]
    df = spark.createDataFrame(rows, "entity string, x double")
    out = {r["entity"]: r for r in rank_regression(df, ["entity"], partitions=6).collect()}
    for key, vals in (("hot", hot), ("cold", np.array([3.0, 1.0, 2.0, 2.0]))):
        xs = np.sort(vals)
        ys = np.arange(len(xs), dtype=float)
        slope, intercept = np.polyfit(xs, ys, 1)
        r2 = np.corrcoef(xs, ys)[0, 1] ** 2
        assert out[key]["n"] == len(xs)
        assert out[key]["slope"] == pytest.approx(slope, rel=1e-9)
        assert out[key]["intercept"] == pytest.approx(intercept, rel=1e-9, abs=1e-9)
        assert out[key]["r2"] == pytest.approx(r2, rel=1e-9)


def _spectrum(df, n, index):
    out = np.full(n, np.nan, dtype=complex)
    p = df.where("key = 'long'").toPandas()
    assert len(p) == n
    out[p[index]] = p["re"] + 1j * p["im"]
    return out


@pytest.mark.parametrize("n", [9, 12, 35, 64, 97])
def test_block_transform_matches_numpy(spark, n):
    vals = np.random.default_rng(n).normal(50, 20, n)
    rows = [("long", i, float(v)) for i, v in enumerate(vals)] + [("short", i, float(v)) for i, v in enumerate([1.0, 2.0, 3.0, 4.0])]
    df = spark.createDataFrame(rows, "key string, pos int, x double")
    fwd = fourier_transform(df, ["key"], ["pos"], block=8).cache()
    tol = 1e-9 * np.abs(vals).sum()
    assert np.abs(_spectrum(fwd, n, "k") - np.fft.ifft(vals, norm="forward")).max() < tol
    short = {r["k"]: complex(r["re"], r["im"]) for r in fwd.where("key = 'short'").collect()}
    assert len(short) == 4 and abs(short[1] - (-2 - 2j)) < 1e-9
    back = inverse_fourier_transform(fwd, ["key"], block=8)
    assert np.abs(_spectrum(back, n, "j") - vals).max() < tol


@pytest.mark.parametrize("n", [262_144, 131_101])  # a power of two and a prime
def test_long_series_spread_over_partitions(spark, n):
    x = F.pmod(F.xxhash64("id"), F.lit(1000)).cast("double")
    df = spark.range(n).select(F.lit("long").alias("key"), F.col("id").alias("pos"), x.alias("x"))
    vals = df.orderBy("pos").toPandas()["x"].to_numpy()
    fwd = fourier_transform(df.repartition(8), ["key"], ["pos"]).cache()
    tol = 1e-6 * np.abs(vals).sum()
    assert np.abs(_spectrum(fwd, n, "k") - np.fft.ifft(vals, norm="forward")).max() < tol
    assert np.abs(_spectrum(inverse_fourier_transform(fwd, ["key"]), n, "j") - vals).max() < 1e-6


def test_a_frequent_value_spans_partitions(spark):
    rows = spark.range(20_000).selectExpr("id", "'a' AS series", "IF(id % 2 = 0, 7.0D, CAST(id AS DOUBLE)) AS x")
    dealt = in_value_order(rows, ["series"], "x", ["id"], 8)
    sizes = [r["count"] for r in dealt.groupBy("_p").count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) <= 2 * 20_000 / 8
    whole, cut = (rank_regression(rows, ["series"], partitions=n, ties=["id"]).first() for n in (1, 8))
    assert whole.n == cut.n == 20_000 and abs(whole.slope - cut.slope) < 1e-9 and abs(whole.r2 - cut.r2) < 1e-9
