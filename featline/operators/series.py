"""Series analytics: discrete Fourier transforms and rank-on-value regression.

The transform follows the positive-exponent, unscaled convention
``X[k] = sum_j x[j] exp(+2 pi i j k / n)`` with inverse
``x[j] = (1/n) sum_k X[k] exp(-2 pi i j k / n)``; any length ``n >= 1``.
Every series is numbered over the cluster and cut into blocks of bounded size.
Blocks of one series meet in shuffles between the steps of the transform; a series
that is a single block has nothing to exchange.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window as W

from featline.functions.timeutil import epoch_micros, minus_months, month_index
from featline.operators.joins import never_broadcast
from featline.session import shared_dir

_SPECTRUM = T.StructType(
    [T.StructField("re", T.ArrayType(T.DoubleType())), T.StructField("im", T.ArrayType(T.DoubleType()))]
)

# Samples of a series that one task holds at a time.
BLOCK = 1 << 17


def _dft_udf(positive: bool):
    """Unscaled DFT of each array, ``exp(+2 pi i jk/n)`` if ``positive`` else ``exp(-...)``.

    Self-contained (pickled by value), so executors need no package.
    """

    def run(re: pd.Series, im: pd.Series) -> pd.DataFrame:
        import numpy as np
        import pandas as pd

        out_re, out_im = [], []
        for r, i in zip(re, im):
            x = np.asarray(r, dtype=np.float64) + 1j * np.asarray(i, dtype=np.float64)
            # numpy's ifft has the positive exponent; norm="forward" leaves it unscaled.
            y = np.fft.ifft(x, norm="forward") if positive else np.fft.fft(x)
            out_re.append(y.real)
            out_im.append(y.imag)
        return pd.DataFrame({"re": out_re, "im": out_im})

    return F.pandas_udf(run, _SPECTRUM)


def _single_block_dft(pos: DataFrame, keys: list[str], positive: bool) -> DataFrame:
    """Transform of series that are one block each: gathered by position, many per Arrow batch."""
    sample = F.struct("_j", "_re", "_im")
    grouped = pos.groupBy(*keys).agg(F.array_sort(F.collect_list(sample)).alias("_s"))
    spec = _dft_udf(positive)(F.col("_s._re"), F.col("_s._im"))
    zipped = F.arrays_zip(spec["re"].alias("re"), spec["im"].alias("im"))
    return grouped.select(*keys, F.size("_s").cast("long").alias("_n"), F.posexplode(zipped).alias("_k", "_c")).select(
        *keys, F.col("_k").cast("long").alias("_k"), "_n", F.col("_c.re").alias("_re"), F.col("_c.im").alias("_im")
    )


def series_positions(df: DataFrame, keys: list[str], order: list[str], partitions: int | None = None) -> DataFrame:
    """0-based position ``_j`` of every row inside its group, in ``order``, and the
    group's size ``_n``, without gathering a group in one task: range partitioning
    spreads a long group over several partitions, a local sort numbers rows inside
    each partition, and each (group, partition) chunk is offset by the group's rows
    in earlier partitions.

    The numbered rows are checkpointed before they are read twice: range bounds
    come from a sample, so computing them again could place rows differently.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (
        df.repartitionByRange(parts, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_p", F.spark_partition_id())
        .withColumn("_i", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint()
    )
    chunks = local.groupBy(*keys, "_p").agg(F.count(F.lit(1)).alias("_m"), F.min("_i").alias("_i0"))
    by_key = W.partitionBy(*keys)
    before = F.sum("_m").over(by_key.orderBy("_p").rowsBetween(W.unboundedPreceding, -1))
    chunks = chunks.select(
        *[F.col(k).alias(f"_c{i}") for i, k in enumerate(keys)],
        F.col("_p").alias("_cp"),
        (F.coalesce(before, F.lit(0)) - F.col("_i0")).alias("_off"),
        F.sum("_m").over(by_key).alias("_n"),
    )
    same = F.col("_p") == F.col("_cp")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_c{i}"))
    return local.join(chunks, same).select(
        *df.columns, (F.col("_off") + F.col("_i")).cast("long").alias("_j"), F.col("_n").cast("long").alias("_n")
    )


_PAIR = "struct<ar:array<double>,ai:array<double>,br:array<double>,bi:array<double>>"


def _column_blocks(sign: int):
    """For the samples ``M2 j1 + j2`` of one ``j2``: chirp, transform over ``j1``, twiddle.

    ``a`` is the series times its chirp and ``b`` the conjugate chirp, whose
    circular convolution of length ``M = M1 M2`` holds the wanted transform.
    """

    def run(j: pd.Series, re: pd.Series, im: pd.Series, n: pd.Series, m1: pd.Series, m2: pd.Series, j2: pd.Series) -> pd.DataFrame:
        import numpy as np
        import pandas as pd

        out = []
        for js, r, i, n_, m1_, m2_, c in zip(j, re, im, n, m1, m2, j2):
            js = np.asarray(js, dtype=np.int64)
            x = np.asarray(r, dtype=np.float64) + 1j * np.asarray(i, dtype=np.float64)
            at = np.abs(js)
            chirp = np.exp(sign * 1j * np.pi * ((at * at) % (2 * n_)) / n_)
            # A negative position stands for the mirrored half of the chirp, M - |j|.
            slot = np.where(js < 0, m1_ * m2_ + js, js) // m2_
            a, b = np.zeros(m1_, dtype=complex), np.zeros(m1_, dtype=complex)
            real = js >= 0
            a[slot[real]] = (x * chirp)[real]
            b[slot] = chirp.conj()
            twiddle = np.exp(-2j * np.pi * (c * np.arange(m1_, dtype=np.int64)) / (m1_ * m2_))
            a, b = np.fft.fft(a) * twiddle, np.fft.fft(b) * twiddle
            out.append((a.real, a.imag, b.real, b.imag))
        return pd.DataFrame(out, columns=["ar", "ai", "br", "bi"])

    return F.pandas_udf(run, _PAIR)


def _product_blocks():
    """For one ``k1``: finish both transforms over ``j2``, multiply, start the way back."""

    def run(j2: pd.Series, ar: pd.Series, ai: pd.Series, br: pd.Series, bi: pd.Series, m1: pd.Series, m2: pd.Series, k1: pd.Series) -> pd.DataFrame:
        import numpy as np
        import pandas as pd

        out = []
        for at, a_re, a_im, b_re, b_im, m1_, m2_, k in zip(j2, ar, ai, br, bi, m1, m2, k1):
            at = np.asarray(at, dtype=np.int64)
            a, b = np.zeros(m2_, dtype=complex), np.zeros(m2_, dtype=complex)
            a[at] = np.asarray(a_re) + 1j * np.asarray(a_im)
            b[at] = np.asarray(b_re) + 1j * np.asarray(b_im)
            c = np.fft.ifft(np.fft.fft(a) * np.fft.fft(b))
            c = c * np.exp(2j * np.pi * (k * np.arange(m2_, dtype=np.int64)) / (m1_ * m2_))
            out.append((c.real, c.imag))
        return pd.DataFrame(out, columns=["re", "im"])

    return F.pandas_udf(run, _SPECTRUM)


def _result_blocks(sign: int):
    """For one ``m2``: finish the convolution at ``M2 m1 + m2`` and undo the chirp."""

    def run(k1: pd.Series, re: pd.Series, im: pd.Series, n: pd.Series, m1: pd.Series, m2: pd.Series, at: pd.Series) -> pd.DataFrame:
        import numpy as np
        import pandas as pd

        out = []
        for ks, r, i, n_, m1_, m2_, c in zip(k1, re, im, n, m1, m2, at):
            x = np.zeros(m1_, dtype=complex)
            x[np.asarray(ks, dtype=np.int64)] = np.asarray(r) + 1j * np.asarray(i)
            k = m2_ * np.arange(m1_, dtype=np.int64) + c
            y = np.fft.ifft(x)[k < n_]
            k = k[k < n_]
            y = y * np.exp(sign * 1j * np.pi * ((k * k) % (2 * n_)) / n_)
            out.append((y.real, y.imag))
        return pd.DataFrame(out, columns=["re", "im"])

    return F.pandas_udf(run, _SPECTRUM)


def _many_block_dft(pos: DataFrame, keys: list[str], positive: bool) -> DataFrame:
    """Transform of series of several blocks and any length ``n``, also a prime one.

    ``jk = (j^2 + k^2 - (k - j)^2) / 2`` turns the transform into a circular
    convolution of a power-of-two length ``M >= 2n - 1``.  With ``M = M1 M2`` both
    factors near ``sqrt(M)``, three shuffles carry it out, and no task needs more
    than one block of ``M1`` or ``M2`` values at a time.
    """
    sign = 1 if positive else -1
    bits = F.ceil(F.log2((2 * F.col("_n")).cast("double"))).cast("int")
    pos = pos.withColumn("_bits", bits)
    m1 = F.expr("shiftleft(1L, _bits div 2)").alias("_m1")
    m2 = F.expr("shiftleft(1L, _bits - _bits div 2)").alias("_m2")
    mirrored = F.when(F.col("_j") > 0, F.array("_j", -F.col("_j"))).otherwise(F.array("_j"))
    size = [*keys, "_n", "_m1", "_m2"]
    rows = pos.select(*keys, "_n", m1, m2, "_re", "_im", F.explode(mirrored).alias("_j"))
    # M is a multiple of M2, so the mirrored position M - |j| has the residue of -|j|.
    blocks = rows.groupBy(*size, F.pmod("_j", "_m2").alias("_j2")).agg(
        F.collect_list(F.struct("_j", "_re", "_im")).alias("_s")
    )
    ab = _column_blocks(sign)("_s._j", "_s._re", "_s._im", "_n", "_m1", "_m2", "_j2")
    ab = blocks.select(*size, "_j2", ab.alias("_ab")).select(
        *size, "_j2", F.posexplode(F.arrays_zip("_ab.ar", "_ab.ai", "_ab.br", "_ab.bi")).alias("_k1", "_v")
    )
    product = ab.groupBy(*size, "_k1").agg(F.collect_list(F.struct("_j2", "_v.*")).alias("_s"))
    c = _product_blocks()("_s._j2", "_s.ar", "_s.ai", "_s.br", "_s.bi", "_m1", "_m2", "_k1")
    c = product.select(*size, "_k1", c.alias("_c")).select(
        *size, "_k1", F.posexplode(F.arrays_zip("_c.re", "_c.im")).alias("_at", "_v")
    )
    last = c.groupBy(*size, "_at").agg(F.collect_list(F.struct("_k1", "_v.*")).alias("_s"))
    y = _result_blocks(sign)("_s._k1", "_s.re", "_s.im", "_n", "_m1", "_m2", "_at")
    y = last.select(*size, "_at", y.alias("_y")).select(
        *size, "_at", F.posexplode(F.arrays_zip("_y.re", "_y.im")).alias("_i", "_v")
    )
    k = F.col("_m2") * F.col("_i") + F.col("_at")
    return y.select(*keys, k.alias("_k"), "_n", F.col("_v.re").alias("_re"), F.col("_v.im").alias("_im"))


def _transform(
    series: DataFrame, keys: list[str], order: list[str], re: str, im: str | None, index_name: str, positive: bool, block: int
) -> DataFrame:
    """DFT of every series; the inverse (``positive`` false) is scaled by 1/n."""
    src = series.select(
        *keys, *[c for c in order if c not in keys], F.col(re).cast("double").alias("_re"),
        (F.col(im).cast("double") if im else F.lit(0.0)).alias("_im"),
    )
    # Numbering leaves the samples in a checkpoint, from which both branches read.
    pos = series_positions(src, keys, order).select(*keys, "_j", "_n", "_re", "_im")
    out = _single_block_dft(pos.where(F.col("_n") <= block), keys, positive).unionByName(
        _many_block_dft(pos.where(F.col("_n") > block), keys, positive)
    )
    n = F.lit(1.0) if positive else F.col("_n").cast("double")
    return out.select(*keys, F.col("_k").alias(index_name), (F.col("_re") / n).alias("re"), (F.col("_im") / n).alias("im"))


def fourier_transform(series: DataFrame, keys: list[str], order: list[str], value: str = "x", block: int = BLOCK) -> DataFrame:
    """Forward transform of every series: one row per series and ``k`` with ``re`` and ``im``.

    Samples are taken in ``order``, which must be unique inside a series, and
    treated as evenly spaced.  ``block`` bounds the samples that a task holds at a time.
    """
    return _transform(series, keys, order, value, None, "k", True, block)


def inverse_fourier_transform(spectra: DataFrame, keys: list[str], block: int = BLOCK) -> DataFrame:
    """Inverse transform of spectra ``(keys..., k, re, im)``: one row per series and ``j``.

    The spectra are checkpointed first, so a forward transform behind them runs once.
    """
    shared_dir(spectra.sparkSession)
    return _transform(spectra.checkpoint(), keys, ["k"], "re", "im", "j", False, block)


def in_value_order(values: DataFrame, keys: list[str], x: str, ties: list[str], partitions: int) -> DataFrame:
    """Rows of each group in order of ``x`` over several partitions: ``keys, _x``, partition ``_p`` and place ``_i`` in it.

    ``ties`` order rows of equal value, so that a frequent value can span partitions.
    """
    v = values.where(F.col(x).isNotNull())
    tied = [F.col(t).alias(f"_t{i}") for i, t in enumerate(ties)]
    v = v.select(*keys, F.col(x).cast("double").alias("_x"), *tied)
    order = [*keys, "_x", *[f"_t{i}" for i in range(len(ties))]]
    return v.repartitionByRange(partitions, *order).sortWithinPartitions(*order).select(
        *keys,
        "_x",
        F.spark_partition_id().alias("_p"),
        # The low 33 bits are the row's position inside its partition.
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).cast("double").alias("_i"),
    )


def rank_regression(
    values: DataFrame, keys: list[str], x: str = "x", partitions: int | None = None, ties: list[str] | None = None
) -> DataFrame:
    """Least-squares fit of each value's 0-based rank on the value, per group.

    The ranking is distributed: rows are range-partitioned by ``(keys, x)``, so
    a long series is spread over several partitions in value order; a local sort
    gives each row its position inside its partition.  Per ``(group,
    partition)`` chunk the job keeps counts, means and co-moments of
    ``(position, value)``; chunk sizes in partition order give each chunk its
    rank offset, and the chunks of a group are merged with the stable
    parallel-moment formulas.  No task ever holds a whole series.

    Equal values take consecutive ranks, in the order of the columns ``ties`` if given;
    name the rows' id there, so that a frequent value is not kept in one partition.  Returns ``keys, n,
    slope, intercept, r2``; the fit is null with fewer than two distinct values.
    """
    spark = values.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = in_value_order(values, keys, x, ties or [], parts)
    chunks = local.groupBy(*keys, "_p").agg(
        F.count(F.lit(1)).alias("_m"),
        F.min("_i").alias("_i0"),
        F.avg("_x").alias("_mx"),
        F.avg("_i").alias("_mi"),
        (F.var_pop("_x") * F.count(F.lit(1))).alias("_cxx"),
        (F.var_pop("_i") * F.count(F.lit(1))).alias("_cyy"),
        (F.covar_pop("_i", "_x") * F.count(F.lit(1))).alias("_cxy"),
        F.min("_x").alias("_lo"),
        F.max("_x").alias("_hi"),
    )
    by_key = W.partitionBy(*keys)
    before = F.coalesce(F.sum("_m").over(by_key.orderBy("_p").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    # Rank of a chunk's rows = rows of the group in earlier partitions + position in the chunk.
    c = chunks.withColumn("_my", before.cast("double") + F.col("_mi") - F.col("_i0"))
    n_all = F.sum("_m").over(by_key)
    c = c.withColumn("_n", n_all).withColumn("_gx", F.sum(F.col("_m") * F.col("_mx")).over(by_key) / F.col("_n"))
    c = c.withColumn("_gy", F.sum(F.col("_m") * F.col("_my")).over(by_key) / F.col("_n"))
    dx, dy = F.col("_mx") - F.col("_gx"), F.col("_my") - F.col("_gy")
    g = c.groupBy(*keys).agg(
        F.first("_n").alias("n"),
        F.first("_gx").alias("_gx"),
        F.first("_gy").alias("_gy"),
        F.sum(F.col("_cxx") + F.col("_m") * dx * dx).alias("_cxx"),
        F.sum(F.col("_cyy") + F.col("_m") * dy * dy).alias("_cyy"),
        F.sum(F.col("_cxy") + F.col("_m") * dx * dy).alias("_cxy"),
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
    )
    ok = F.col("_lo") < F.col("_hi")
    slope = F.when(ok, F.col("_cxy") / F.col("_cxx"))
    intercept = F.when(ok, F.col("_gy") - slope * F.col("_gx"))
    r2 = F.when(ok, F.col("_cxy") * F.col("_cxy") / (F.col("_cxx") * F.col("_cyy")))
    return g.select(*keys, F.col("n").cast("long").alias("n"), slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))


def _window_fits():
    """Fits of the windows of all labels in a stream of rows ordered by account, month and time.

    A month's rows are held until it is complete.  Its values are sorted once, and
    every window picks its own from them in that order.  Self-contained (pickled by
    value), so executors need no package.
    """

    def run(batches):
        import numpy as np
        import pandas as pd

        def fit(month):
            label = month["_is_label"].to_numpy()
            at, start, x = (month[c].to_numpy() for c in ("_at", "_start", "_x"))
            times, x = at[~label], x[~label]
            place = np.argsort(x, kind="stable")
            x = x[place]
            for time, low, high in zip(at[label], np.searchsorted(times, start[label], "right"), np.searchsorted(times, at[label], "left")):
                v = x[(place >= low) & (place < high)]
                n = len(v)
                if n < 2 or v[0] == v[-1]:
                    continue
                v = v - v.mean()
                xx, xy = v @ v, v @ (np.arange(n) - (n - 1) / 2)
                yield month["entity"].iat[0], time, xy / xx, xy * xy / (xx * (n * (n * n - 1.0) / 12))

        def fits(rows):
            entity, month = rows["entity"].to_numpy(), rows["_month"].to_numpy()
            cuts = np.flatnonzero((entity[1:] != entity[:-1]) | (month[1:] != month[:-1])) + 1
            found = [f for a, b in zip([0, *cuts], [*cuts, len(rows)]) for f in fit(rows.iloc[a:b])]
            return pd.DataFrame(found, columns=["entity", "_at", "slope", "r2"])

        held = []
        for rows in batches:
            if not len(rows):
                continue
            last = rows.iloc[-1]
            is_open = ((rows["entity"] == last["entity"]) & (rows["_month"] == last["_month"])).to_numpy()
            first = held[0].iloc[0] if held else last
            if not is_open.all() or first["entity"] != last["entity"] or first["_month"] != last["_month"]:
                yield fits(pd.concat([*held, rows[~is_open]]))
                held = []
            held.append(rows[is_open])
        if held:
            yield fits(pd.concat(held))

    return run


def window_rank_regression(labels: DataFrame, values: DataFrame, months: int) -> DataFrame:
    """:func:`rank_regression` of each label's values ``x`` in the previous ``months``: ``entity, label_time, slope, r2``.

    Labels of one account and month share the values they can see, which travel there
    once, ``months + 1`` times in all, instead of once for every label.  Labels whose
    window lacks two distinct values are left out.
    """
    month, start = month_index("label_time"), minus_months("label_time", months)
    wanted = labels.select(
        "entity", month.alias("_month"), epoch_micros("label_time").alias("_at"), epoch_micros(start).alias("_start"),
        F.lit(0.0).alias("_x"), F.lit(True).alias("_is_label"),
    )
    first = month_index("fact_time")
    seen = values.where(F.col("x").isNotNull()).select(
        "entity", F.explode(F.sequence(first, first + months)).alias("_month"), epoch_micros("fact_time").alias("_at"),
        F.lit(0).cast("long").alias("_start"), F.col("x").cast("double").alias("_x"), F.lit(False).alias("_is_label"),
    )
    place = ["entity", "_month"]
    seen = seen.join(never_broadcast(wanted.select(*place).distinct()), place, "left_semi")
    rows = wanted.unionByName(seen).repartition(*place).sortWithinPartitions(*place, "_at")
    entity = T.StructField("entity", labels.schema["entity"].dataType)
    numbers = [T.StructField("_at", T.LongType()), T.StructField("slope", T.DoubleType()), T.StructField("r2", T.DoubleType())]
    found = rows.mapInPandas(_window_fits(), T.StructType([entity, *numbers]))
    keys = labels.select("entity", "label_time").distinct().withColumn("_at", epoch_micros("label_time"))
    return keys.join(found, ["entity", "_at"]).select("entity", "label_time", "slope", "r2")
