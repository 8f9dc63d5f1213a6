"""Point-in-time window aggregation.

For every label ``(entity, L)`` and window ``w`` the features aggregate the
entity's facts with ``L - w < fact_time < L``.  Two strategies compute the same
result:

``sweep`` (default, built for skewed data)
    A window ``(S, L)`` is cut along day and month boundaries:

    * the rest of ``S``'s day and the part of ``L``'s day before it,
    * the *whole days* of the months in which ``S`` and ``L`` lie,
    * the *whole months* between them.

    Label boundary rows are unioned into the facts of their days and one sort-based
    sweep per ``(entity, attribute, day)`` partition yields running aggregates at
    every boundary, so the part of a day is read off a single row.  Facts of all
    other days are only totalled: by day before they are shuffled, then gathered by
    month, at most 31 days to a month.  Pieces are merged by a stable (Chan et al.)
    moment merge: whole days and months once for all labels of an entity's day, then
    with the parts of days of each label.  A busy entity is spread over one partition per
    day, and no label is paired with individual facts.  A
    whole-history window merges the months that hold facts, so one very old fact
    adds one month, not all months since.

    If only facts that had arrived before the label count, each fact also has a day of
    arrival, and the pieces are cut by both days.

``pairs``
    The direct formulation: an equi-join on entity with a residual range filter,
    then one conditional aggregate per feature.  Simple and exact, and the
    brute-force baseline the sweep is tested against, but its cost grows with
    labels x facts per entity.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window as W

from featline.functions.timeutil import (
    day_index,
    day_start,
    days_between,
    epoch_micros,
    minus_days,
    minus_months,
    month_index,
)
from featline.functions.values import numeric_value
from featline.operators.joins import never_broadcast, window_pairs
from featline.operators.spec import (
    CATEGORICAL,
    ZERO_WHEN_EMPTY,
    FeatureSpec,
    SpecError,
    Window,
)

# Positions of the label day's piece after, and of the start day's piece before, every
# whole day when pieces are ordered (day numbers are negative before 1970).
_LAST_PIECE = 1 << 40
_FIRST_PIECE = -(1 << 40)

# Windows are told apart by the bits of one long.
_MASK_BITS = 62

# State fields each aggregate needs.
_NEEDS = {
    "count": {"cnt"},
    "sum": {"n", "sm"},
    "mean": {"n", "sm"},
    "min": {"n", "mn"},
    "max": {"n", "mx"},
    "stddev": {"n", "mu", "m2"},
    "skew": {"n", "mu", "m2", "m3", "mn", "mx"},
    "first": {"fo"},
    "last": {"lo"},
    "last_time": {"lo"},
    "num_flips": {"nf", "nl", "fl"},
    "geomean": {"n", "lg", "nz", "ng", "mn"},
    "gradient": {"n", "mu", "gr", "gx", "cxx", "cxy", "tmin", "tmax"},
}


def window_start(label_time: Column, w: Window) -> Column | None:
    """Exclusive lower bound of the window; None for the whole history."""
    if not w.bounded:
        return None
    return minus_months(label_time, w.n) if w.unit == "month" else minus_days(label_time, w.n)


def in_window(fact_time: Column, label_time: Column, w: Window) -> Column:
    start = window_start(label_time, w)
    cond = fact_time < label_time
    return cond if start is None else cond & (fact_time > start)


# ---------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------


def prepare_facts(facts: DataFrame, spec: FeatureSpec, *keep: str) -> DataFrame:
    """Facts of the requested attributes with a usable entity and time, and the columns to ``keep``.

    Expects ``entity, attribute, value, fact_time, seq``.  Adds ``x``, the value
    as a number (null for categorical attributes and non-numeric text), after
    tombstone markers have been read as null.
    """
    attrs = spec.attributes
    f = facts.where(
        F.col("attribute").isin(attrs) & F.col("entity").isNotNull() & F.col("fact_time").isNotNull()
    )
    value = F.col("value")
    for att, marker in spec.tombstones.items():
        value = F.when((F.col("attribute") == att) & (F.col("value") == F.lit(marker)), F.lit(None)).otherwise(
            value
        )
    if spec.tombstones:
        f = f.withColumn("value", value.cast(facts.schema["value"].dataType))
    vtype = facts.schema["value"].dataType
    numeric_input = isinstance(vtype, T.NumericType)
    continuous = spec.numeric_attributes
    x = F.col("value").cast("double") if numeric_input else numeric_value("value")
    x = F.when(F.col("attribute").isin(continuous), x) if continuous else F.lit(None).cast("double")
    return f.select("entity", "attribute", "value", "fact_time", F.col("seq").cast("long").alias("seq"), x.alias("x"), *keep)


def label_keys(labels: DataFrame) -> DataFrame:
    """Distinct usable ``(entity, label_time)`` keys; repeated labels share their features."""
    return usable_labels(labels).select("entity", "label_time").distinct()


def within_label_range(facts: DataFrame, keys: DataFrame, windows: list[Window]) -> DataFrame:
    """Facts that lie between the earliest window start and the latest label.

    The bounds are scalar subqueries over the label keys, so facts outside them
    are dropped at the scan and never shuffled.
    """
    out = facts.where(F.col("fact_time") < keys.select(F.max("label_time")).scalar())
    if all(w.bounded for w in windows):
        starts = [window_start(F.col("label_time"), w) for w in windows]
        first = F.least(*starts) if len(starts) > 1 else starts[0]
        out = out.where(F.col("fact_time") > keys.select(F.min(first)).scalar())
    return out


def of_labelled_entities(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Facts of the entities in ``labels``: for a few labels against a long fact log."""
    return facts.join(labels.select("entity").distinct(), "entity", "left_semi")


def usable_labels(labels: DataFrame) -> DataFrame:
    return labels.where(F.col("entity").isNotNull() & F.col("label_time").isNotNull())


def with_defaults(out: DataFrame, labels: DataFrame, spec: FeatureSpec, names: list[str]) -> DataFrame:
    """The columns of ``labels`` and the features, with the defaults of empty windows."""
    by_name = {f.name: f for f in spec.features}
    cols = [F.col(c) for c in labels.columns]
    for name in names:
        f = by_name[name]
        c = F.col(name)
        if f.aggregate in ZERO_WHEN_EMPTY:
            c = F.coalesce(c, F.lit(0).cast("long"))
        cols.append(c.alias(name))
    return apply_null_replacement(out.select(*cols), spec, names)


def apply_null_replacement(df: DataFrame, spec: FeatureSpec, names: list[str]) -> DataFrame:
    """Fill null feature values only.  A number keeps the column types; text turns them to strings."""
    rep = spec.null_replacement
    if rep is None:
        return df
    num = None
    if isinstance(rep, (int, float)):
        num = float(rep)
    else:
        try:
            num = float(str(rep))
        except ValueError:
            num = None
    cols = []
    for c in df.columns:
        if c not in names:
            cols.append(F.col(c))
            continue
        dt = df.schema[c].dataType
        if num is not None and isinstance(dt, T.NumericType):
            cols.append(F.coalesce(F.col(c), F.lit(num).cast(dt)).alias(c))
        elif num is not None and isinstance(dt, T.StringType):
            cols.append(F.coalesce(F.col(c), F.lit(str(rep))).alias(c))
        else:
            cols.append(F.coalesce(F.col(c).cast("string"), F.lit(str(rep))).alias(c))
    return df.select(*cols)


# ---------------------------------------------------------------------------
# Public entry
# ---------------------------------------------------------------------------


def point_in_time_features(
    labels: DataFrame,
    facts: DataFrame,
    spec: FeatureSpec,
    *,
    strategy: str = "sweep",
    order_by_label: bool = False,
    arrival: str | None = None,
) -> DataFrame:
    """One row per usable label, its columns kept, plus one column per feature.

    ``labels`` needs ``entity`` and ``label_time``; ``facts`` needs ``entity,
    attribute, value, fact_time, seq`` (``seq`` breaks ties between equal times).
    Labels with a null entity or time are dropped; facts with a null entity or
    time never match.  ``order_by_label`` adds one final global sort by label
    time, then entity (a range-partitioned sort, done once, last).  ``arrival`` names a
    column of ``facts``: only those that arrived before the label time count.  With it,
    bounded windows and aggregates that don't follow the order of facts can be swept;
    others need the ``pairs`` strategy.
    """
    if not spec.features:
        raise SpecError("no features requested")
    names = [f.name for f in spec.features]
    if len(set(names)) != len(names):
        raise SpecError("feature names repeat")
    keys = label_keys(labels)
    f = within_label_range(prepare_facts(facts, spec, *([arrival] if arrival else [])), keys, spec.windows)
    if strategy == "sweep":
        if arrival and not (all(w.bounded for w in spec.windows) and _needed_fields(spec).isdisjoint({"fl", "gx"})):
            raise SpecError("with arrival times, whole histories, flips and gradients need the strategy 'pairs'")
        out = _sweep_all_windows(usable_labels(labels), keys, f, spec, arrival)
    elif strategy == "pairs":
        out = usable_labels(labels).join(_pair_features(keys, f, spec, arrival), ["entity", "label_time"], "left")
    else:
        raise SpecError(f"unknown strategy {strategy!r}")
    out = with_defaults(out, labels, spec, names)
    if order_by_label:
        out = out.orderBy("label_time", "entity")
    return out


# ---------------------------------------------------------------------------
# Pairs strategy
# ---------------------------------------------------------------------------


def range_join(keys: DataFrame, facts: DataFrame, windows: list[Window]) -> DataFrame:
    """Label keys joined to their entity's facts inside the widest window.

    An equi-join on entity with a residual range predicate; Spark plans it as a
    sort-merge (or broadcast) join on entity.
    """
    starts = [window_start(F.col("label_time"), w) for w in windows]
    fr = facts.withColumnRenamed("entity", "_fe")
    cond = (F.col("_fe") == F.col("entity")) & (F.col("fact_time") < F.col("label_time"))
    if any(s is None for s in starts):
        k = keys.select("entity", "label_time")
    else:
        lo = starts[0] if len(starts) == 1 else F.least(*starts)
        k = keys.select("entity", "label_time", lo.alias("_lo"))
        cond = cond & (F.col("fact_time") > F.col("_lo"))
    return k.join(fr, cond).drop("_fe", "_lo")


def _pair_features(keys: DataFrame, f: DataFrame, spec: FeatureSpec, arrival: str | None = None) -> DataFrame:
    if all(w.bounded for w in spec.windows):
        # Join on (entity, month) so that a busy entity is split by month.
        pairs = window_pairs(keys, f, spec.windows)
    else:
        pairs = range_join(keys, f, spec.windows)
    if arrival:
        pairs = pairs.where(F.col(arrival) < F.col("label_time"))
    pairs = pairs.withColumn("_xt", F.when(F.col("x").isNotNull(), days_between("label_time", "fact_time")))
    aggs = []
    flips = []
    for feat in spec.features:
        if not feat.applies:
            continue
        inw = (F.col("attribute") == feat.attribute) & in_window(
            F.col("fact_time"), F.col("label_time"), feat.window
        )
        v, x, xt = F.when(inw, F.col("value")), F.when(inw, F.col("x")), F.when(inw, F.col("_xt"))
        pos = F.when(inw, F.struct("fact_time", "seq", "value"))
        a = feat.aggregate
        n = F.count(x)
        if a == "count":
            c = F.count(v)
        elif a == "sum":
            c = F.sum(x)
        elif a == "mean":
            c = F.avg(x)
        elif a == "min":
            c = F.min(x)
        elif a == "max":
            c = F.max(x)
        elif a == "stddev":
            c = F.stddev_samp(x)
        elif a == "skew":
            c = F.when((n >= 2) & (F.min(x) < F.max(x)), F.skewness(x))
        elif a == "first":
            c = F.min(pos)["value"]
        elif a == "last":
            c = F.max(pos)["value"]
        elif a == "last_time":
            c = F.max(pos)["fact_time"]
        elif a == "geomean":
            nz = F.count(F.when(x == 0, 1))
            ng = F.count(F.when(x < 0, 1))
            c = (
                F.when(n == 0, None)
                .when(nz > 0, F.lit(0.0))
                .when(ng % 2 == 1, F.when(n == 1, F.min(x)))
                .otherwise(F.exp(F.avg(F.when(x != 0, F.log(F.abs(x))))))
            )
        elif a == "gradient":
            tt = F.when(inw & F.col("x").isNotNull(), F.col("fact_time"))
            c = F.when((n >= 2) & (F.min(tt) < F.max(tt)), F.regr_slope(x, xt))
        elif a == "num_flips":
            c = F.array_sort(F.collect_list(F.when(inw & F.col("value").isNotNull(), F.struct("fact_time", "seq", "value"))))
            flips.append(feat.name)
        else:
            raise SpecError(a)
        aggs.append(c.alias(feat.name))
    if aggs:
        out = pairs.groupBy("entity", "label_time").agg(*aggs)
    else:
        out = keys
    for name in flips:
        arr = F.col(name)
        out = out.withColumn(
            name,
            F.size(F.filter(arr, lambda e, i: (i > 0) & (e["value"] != F.get(arr, i - 1)["value"]))).cast("long"),
        )
    for feat in spec.features:
        if not feat.applies:
            out = out.withColumn(feat.name, F.lit(None).cast("double"))
    return out


# ---------------------------------------------------------------------------
# Sweep strategy
# ---------------------------------------------------------------------------


def _needed_fields(spec: FeatureSpec) -> set[str]:
    need: set[str] = set()
    for f in spec.features:
        if f.applies:
            need |= _NEEDS[f.aggregate]
    if need & {"mu", "m2", "m3", "gx", "cxx", "cxy"}:
        need.add("n")
    return need


def _state_exprs(need: set[str], over=None) -> dict[str, Column]:
    """Aggregate expressions of one piece's state.

    With ``over`` (a window spec) every aggregate becomes a running window
    aggregate; without it they are plain group aggregates.
    """

    def g(c: Column) -> Column:
        return c.over(over) if over is not None else c

    v, x = F.col("value"), F.col("x")
    pos = F.when(F.col("_kind") == 1, F.struct(F.col("fact_time").alias("t"), F.col("seq").alias("s"), v.alias("v")))
    nn = F.when(
        (F.col("_kind") == 1) & v.isNotNull(),
        F.struct(F.col("fact_time").alias("t"), F.col("seq").alias("s"), v.alias("v"), (F.lit(0) - F.col("_flip")).alias("f")),
    )
    xt = F.when(x.isNotNull(), F.col("_xt"))
    tt = F.when(x.isNotNull(), F.col("fact_time"))
    out: dict[str, Column] = {}
    n = g(F.count(x))
    if "cnt" in need:
        out["cnt"] = g(F.count(v))
    if "n" in need:
        out["n"] = n
    if "sm" in need:
        out["sm"] = F.coalesce(g(F.sum(x)), F.lit(0.0))
    if "mu" in need:
        out["mu"] = F.coalesce(g(F.avg(x)), F.lit(0.0))
    if "m2" in need:
        out["m2"] = F.coalesce(g(F.var_pop(x)) * n, F.lit(0.0))
    if "m3" in need:
        m2 = g(F.var_pop(x)) * n
        out["m3"] = F.coalesce(g(F.skewness(x)) * F.pow(m2, 1.5) / F.sqrt(n), F.lit(0.0))
    if "mn" in need:
        out["mn"] = g(F.min(x))
    if "mx" in need:
        out["mx"] = g(F.max(x))
    if "fo" in need:
        out["fo"] = g(F.min(pos))
    if "lo" in need:
        out["lo"] = g(F.max(pos))
    if "nf" in need:
        out["nf"] = g(F.min(nn))
    if "nl" in need:
        out["nl"] = g(F.max(nn))
    if "fl" in need:
        out["fl"] = F.coalesce(g(F.sum("_flip")), F.lit(0)).cast("long")
    if "lg" in need:
        out["lg"] = F.coalesce(g(F.sum(F.when(x != 0, F.log(F.abs(x))))), F.lit(0.0))
    if "nz" in need:
        out["nz"] = g(F.count(F.when(x == 0, 1)))
    if "ng" in need:
        out["ng"] = g(F.count(F.when(x < 0, 1)))
    if "gr" in need:
        out["gr"] = g(F.max("_gr"))
    if "gx" in need:
        out["gx"] = F.coalesce(g(F.avg(xt)), F.lit(0.0))
    if "cxx" in need:
        out["cxx"] = F.coalesce(g(F.var_pop(xt)) * n, F.lit(0.0))
    if "cxy" in need:
        out["cxy"] = F.coalesce(g(F.covar_pop(xt, x)) * n, F.lit(0.0))
    if "tmin" in need:
        out["tmin"] = g(F.min(tt))
    if "tmax" in need:
        out["tmax"] = g(F.max(tt))
    return out


_FIELD_ORDER = [
    "cnt", "n", "sm", "mu", "m2", "m3", "mn", "mx", "fo", "lo", "nf", "nl", "fl",
    "lg", "nz", "ng", "gr", "gx", "cxx", "cxy", "tmin", "tmax",
]


def _state_fields(need: set[str], suffix: Column | None = None) -> list[Column]:
    """A row's state columns in their common order and shape; ``suffix`` marks states that begin inside a day."""
    fields = []
    for k in _FIELD_ORDER:
        if k not in need:
            continue
        c = F.col(k)
        if k in ("nf", "nl"):
            c = F.when(c.isNotNull(), F.struct(c["t"].alias("t"), c["s"].alias("s"), c["v"].alias("v")))
        if k == "fl" and suffix is not None:
            # The first non-null value's change indicator looks back past S; drop it.
            # ``f`` holds the negated indicator so that, among re-delivered copies
            # sharing the first position, the minimum picks the flagged one.
            c = c + F.when(suffix, F.coalesce(F.col("nf")["f"], F.lit(0))).otherwise(F.lit(0)).cast("long")
        fields.append(c.alias(k))
    return fields


def _piece(order: Column, mask: Column, state: Column) -> Column:
    """One piece of one attribute: where it stands in time, the windows it belongs to, its state."""
    return F.struct(order.cast("long").alias("ord"), mask.cast("long").alias("mask"), F.col("attribute"), state.alias("state"))


def _zero_state(state_type: T.StructType) -> Column:
    cols = []
    for fld in state_type.fields:
        k = fld.name
        if k in ("cnt", "n", "fl", "nz", "ng"):
            cols.append(F.lit(0).cast("long").alias(k))
        elif k in ("sm", "mu", "m2", "m3", "lg", "gr", "gx", "cxx", "cxy"):
            cols.append(F.lit(0.0).cast("double").alias(k))
        else:
            cols.append(F.lit(None).cast(fld.dataType).alias(k))
    return F.struct(*cols)


def _merge(need: set[str]):
    def merge(a: Column, p: Column) -> Column:
        out = []
        n = a["n"] + p["n"] if "n" in need else None
        nd = n.cast("double") if n is not None else None

        def frac(expr):
            return F.when(n > 0, expr / nd).otherwise(F.lit(0.0))

        if "cnt" in need:
            out.append((a["cnt"] + p["cnt"]).alias("cnt"))
        if "n" in need:
            out.append(n.alias("n"))
        if "sm" in need:
            out.append((a["sm"] + p["sm"]).alias("sm"))
        d = p["mu"] - a["mu"] if "mu" in need else None
        na, nb = (a["n"].cast("double"), p["n"].cast("double")) if "n" in need else (None, None)
        if "mu" in need:
            out.append((a["mu"] + d * frac(nb)).alias("mu"))
        if "m2" in need:
            out.append((a["m2"] + p["m2"] + d * d * frac(na * nb)).alias("m2"))
        if "m3" in need:
            m3 = (
                a["m3"]
                + p["m3"]
                + d * d * d * F.when(n > 0, na * nb * (na - nb) / (nd * nd)).otherwise(F.lit(0.0))
                + F.lit(3.0) * d * frac(na * p["m2"] - nb * a["m2"])
            )
            out.append(m3.alias("m3"))
        if "mn" in need:
            out.append(F.least(a["mn"], p["mn"]).alias("mn"))
        if "mx" in need:
            out.append(F.greatest(a["mx"], p["mx"]).alias("mx"))
        if "fo" in need:
            out.append(F.least(a["fo"], p["fo"]).alias("fo"))
        if "lo" in need:
            out.append(F.greatest(a["lo"], p["lo"]).alias("lo"))
        if "nf" in need:
            out.append(F.coalesce(a["nf"], p["nf"]).alias("nf"))
        if "nl" in need:
            out.append(F.coalesce(p["nl"], a["nl"]).alias("nl"))
        if "fl" in need:
            step = F.when(
                a["nl"].isNotNull() & p["nf"].isNotNull() & (a["nl"]["v"] != p["nf"]["v"]), F.lit(1)
            ).otherwise(F.lit(0))
            out.append((a["fl"] + p["fl"] + step).cast("long").alias("fl"))
        if "lg" in need:
            out.append((a["lg"] + p["lg"]).alias("lg"))
        if "nz" in need:
            out.append((a["nz"] + p["nz"]).alias("nz"))
        if "ng" in need:
            out.append((a["ng"] + p["ng"]).alias("ng"))
        if "gx" in need:
            # Times are measured from the day ``gr`` on which a piece begins (a whole
            # number), so offsets between pieces are exact and the rest stays small.
            first = a["n"] == 0
            out.append(F.when(first, p["gr"]).otherwise(a["gr"]).alias("gr"))
            dx = F.when(first, F.lit(0.0)).otherwise((p["gr"] - a["gr"]) + (p["gx"] - a["gx"]))
            out.append(F.when(first, p["gx"]).otherwise(a["gx"] + dx * frac(nb)).alias("gx"))
            if "cxx" in need:
                out.append((a["cxx"] + p["cxx"] + dx * dx * frac(na * nb)).alias("cxx"))
            if "cxy" in need:
                out.append((a["cxy"] + p["cxy"] + dx * d * frac(na * nb)).alias("cxy"))
        if "tmin" in need:
            out.append(F.least(a["tmin"], p["tmin"]).alias("tmin"))
        if "tmax" in need:
            out.append(F.greatest(a["tmax"], p["tmax"]).alias("tmax"))
        return F.struct(*out)

    return merge


def finish(agg: str, s: Column) -> Column:
    """Feature value from a merged state."""
    if agg == "count":
        return s["cnt"]
    if agg == "num_flips":
        return s["fl"]
    if agg == "first":
        return s["fo"]["v"]
    if agg == "last":
        return s["lo"]["v"]
    if agg == "last_time":
        return s["lo"]["t"]
    n = s["n"]
    if agg == "sum":
        return F.when(n > 0, s["sm"])
    if agg == "mean":
        return F.when(n > 0, s["sm"] / n)
    if agg == "min":
        return s["mn"]
    if agg == "max":
        return s["mx"]
    if agg == "stddev":
        return F.when(n >= 2, F.sqrt(F.greatest(s["m2"], F.lit(0.0)) / (n - 1)))
    if agg == "skew":
        return F.when(
            (n >= 2) & (s["mn"] < s["mx"]) & (s["m2"] > 0),
            F.sqrt(n.cast("double")) * s["m3"] / F.pow(s["m2"], 1.5),
        )
    if agg == "geomean":
        return (
            F.when(n == 0, F.lit(None).cast("double"))
            .when(s["nz"] > 0, F.lit(0.0))
            .when(s["ng"] % 2 == 1, F.when(n == 1, s["mn"]))
            .otherwise(F.exp(s["lg"] / n))
        )
    if agg == "gradient":
        return F.when((n >= 2) & (s["tmin"] < s["tmax"]), s["cxy"] / s["cxx"])
    raise SpecError(agg)


def _sweep_all_windows(labels: DataFrame, keys: DataFrame, f: DataFrame, spec: FeatureSpec, arrival: str | None = None) -> DataFrame:
    """Sweep the features, at most ``_MASK_BITS`` distinct windows at a time."""
    for i in range(0, len(spec.windows), _MASK_BITS):
        wins = set(spec.windows[i : i + _MASK_BITS])
        part = replace(spec, features=[ft for ft in spec.features if ft.window in wins])
        labels = _sweep_features(labels, keys, f, part, arrival)
    return labels


def _boundary_rows(keys: DataFrame, widx: dict[Window, int], vtype: T.DataType) -> DataFrame:
    """One row per label and attribute at the label time and at each bounded window's start.

    Windows that no feature of the attribute has (not in ``_wanted``) are left out.
    """
    marks = [
        F.struct(
            F.col("label_time").alias("t"),
            F.lit(0).alias("role"),
            F.lit(_LAST_PIECE).cast("long").alias("ord"),
            F.lit(sum(1 << i for i in widx.values())).cast("long").alias("mask"),
        )
    ] + [
        F.struct(
            window_start(F.col("label_time"), w).alias("t"),
            F.lit(1).alias("role"),
            F.lit(_FIRST_PIECE).cast("long").alias("ord"),
            F.lit(1 << i).cast("long").alias("mask"),
        )
        for w, i in widx.items()
        if w.bounded
    ]
    wanted = F.filter(F.array(*marks), lambda m: m["mask"].bitwiseAND(F.col("_wanted")) != 0)
    return keys.select("entity", "attribute", "label_time", F.explode(wanted).alias("_m")).select(
        "entity",
        "attribute",
        F.col("_m.t").alias("fact_time"),
        F.col("label_time").alias("_lt"),
        F.col("_m.role").alias("_role"),
        F.col("_m.ord").alias("_ord"),
        F.col("_m.mask").alias("_mask"),
        F.lit(None).cast(vtype).alias("value"),
        F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("double").alias("x"),
        F.lit(0).alias("_kind"),
    )


def _with_day(rows: DataFrame, need: set[str]) -> DataFrame:
    rows = rows.withColumns({"_day": day_index("fact_time"), "_month": month_index("fact_time")})
    if "gx" not in need:
        return rows.withColumns({"_xt": F.lit(None).cast("double"), "_gr": F.lit(None).cast("double")})
    return rows.withColumns(
        {"_xt": days_between(day_start("fact_time"), "fact_time"), "_gr": F.col("_day").cast("double")}
    )


def _day_sweep(f: DataFrame, bounds: DataFrame, need: set[str]) -> tuple[DataFrame, DataFrame]:
    """Boundary pieces ``(entity, label_time, _piece)`` that hold facts, and day totals
    ``(entity, attribute, _month, _day, state...)`` of the facts."""
    fact_rows = f.select(
        "entity",
        "attribute",
        "fact_time",
        F.lit(None).cast("timestamp_ntz").alias("_lt"),
        F.lit(None).cast("int").alias("_role"),
        F.lit(None).cast("long").alias("_ord"),
        F.lit(None).cast("long").alias("_mask"),
        "value",
        "seq",
        "x",
        F.lit(1).alias("_kind"),
    )
    part = ["entity", "attribute", "_day"]
    asc = W.partitionBy(*part).orderBy("fact_time", "_kind", "seq")

    def with_flips(rows: DataFrame) -> DataFrame:
        if "fl" not in need:
            return rows.withColumn("_flip", F.lit(0))
        prev = F.last("value", ignorenulls=True).over(asc.rowsBetween(W.unboundedPreceding, -1))
        changed = (F.col("_kind") == 1) & F.col("value").isNotNull() & prev.isNotNull() & (F.col("value") != prev)
        return rows.withColumn("_flip", F.when(changed, F.lit(1)).otherwise(F.lit(0)))

    by_day, bounds = _with_day(fact_rows, need), _with_day(bounds, need)
    # Only days that hold a label or a window's start need running states.
    near = by_day.join(never_broadcast(bounds.select("entity", "_day").distinct()), ["entity", "_day"], "left_semi")
    rows = with_flips(near.unionByName(bounds))
    desc = W.partitionBy(*part).orderBy(F.col("fact_time").desc(), F.col("_kind").asc(), F.col("seq").desc())
    before, after = asc.rowsBetween(W.unboundedPreceding, W.currentRow), desc.rowsBetween(W.unboundedPreceding, W.currentRow)
    up = _state_exprs(need, before) | {"_any": F.max("_kind").over(before)}
    down = _state_exprs(need, after) | {"_any": F.max("_kind").over(after)}
    swept = rows.select(
        "*",
        *[c.alias("_a_" + name) for name, c in up.items()],
        *[c.alias("_d_" + name) for name, c in down.items()],
    )

    # A label reads the state from the day's begin, a window's start the one to its end.
    at_start = F.col("_role") == 1
    state = [F.when(at_start, F.col("_d_" + name)).otherwise(F.col("_a_" + name)).alias(name) for name in up]
    edges = swept.where(F.col("_role").isNotNull())
    edges = edges.select("entity", F.col("_lt").alias("label_time"), "attribute", "_ord", "_mask", "_role", *state)
    # Most accounts have no fact on most days, so few boundaries have anything to add.
    edges = edges.where("_any = 1")
    piece = _piece(F.col("_ord"), F.col("_mask"), F.struct(*_state_fields(need, suffix=at_start)))
    # Totals leave each task as one row per day, not as single facts; only value
    # changes need the facts of a day in order first.
    # The keys stand in the order in which value changes were sorted, so that sort serves both.
    totals = [c.alias(name) for name, c in _state_exprs(need).items()]
    days = with_flips(by_day).groupBy(*part, "_month").agg(*totals)
    return edges.select("entity", "label_time", piece.alias("_piece")), days


def _month_pieces(keys: DataFrame, months: DataFrame, widx: dict[Window, int]) -> DataFrame:
    """Whole months inside the windows, and whole days of the months a window enters or leaves.

    Both follow from the label's day, so ``keys`` holds each day once, as its first instant.
    """
    label_time = F.col("label_time")
    starts = [(i, window_start(label_time, w), 1 << i) for w, i in widx.items() if w.bounded]
    endless = sum(1 << i for w, i in widx.items() if not w.bounded)
    here = month_index(label_time)
    first = F.least(here, *[month_index(s) for _, s, _ in starts]) if starts else here
    span = keys.select(
        "entity",
        "label_time",
        here.alias("_here"),
        day_index(label_time).alias("_today"),
        *[month_index(s).alias(f"_m{i}") for i, s, _ in starts],
        *[day_index(s).alias(f"_d{i}") for i, s, _ in starts],
    )
    span = span.withColumn("_month", F.explode(F.sequence(first, F.col("_here"))))
    zero = F.lit(0).cast("long")

    def bits(holds) -> Column:
        return reduce(Column.__add__, [F.when(holds(i), F.lit(bit).cast("long")).otherwise(zero) for i, _, bit in starts], zero)

    # Windows that began in an earlier month, and whether one begins in this month.
    is_here = F.col("_month") == F.col("_here")
    earlier = F.when(is_here, F.lit(endless).cast("long")).otherwise(zero) + bits(lambda i: F.col(f"_m{i}") < F.col("_month"))
    split = reduce(Column.__or__, [F.col(f"_m{i}") == F.col("_month") for i, _, _ in starts], is_here)
    # A window's start day counts in the month in which it lies, and in no other.
    days = [F.when(F.col(f"_m{i}") == F.col("_month"), F.col(f"_d{i}")).alias(f"_d{i}") for i, _, _ in starts]
    span = span.select(
        "entity", "_month", "label_time", "_today", is_here.alias("_is_here"), earlier.alias("_earlier"), split.alias("_split"), *days
    )

    def day_mask(day: Column) -> Column:
        mask = F.when(F.col("_is_here"), F.col("_earlier")).otherwise(zero) + bits(lambda i: F.col(f"_d{i}") < day)
        return F.when(day < F.col("_today"), mask).otherwise(zero)

    def piece(order: Column, mask: Column, state: Column) -> Column:
        return _piece(order, mask.bitwiseAND(F.col("_wanted")), state)

    joined = never_broadcast(span).join(months, ["entity", "_month"])
    # A month that a window crosses gives its total, one that a window enters or leaves its days.
    whole = F.when(F.col("_is_here"), zero).otherwise(F.col("_earlier"))
    total = F.array(piece(F.col("_days")[0]["ord"], whole, F.col("_total")))
    by_day = F.when(F.col("_split"), F.transform("_days", lambda d: piece(d["ord"], day_mask(d["ord"]), d["state"]))).otherwise(F.array())
    pieces = F.filter(F.concat(total, by_day), lambda p: p["mask"] != 0)
    found = joined.select("entity", "label_time", "attribute", pieces.alias("_ps"))
    return found.where(F.size("_ps") > 0)


def _history_pieces(keys: DataFrame, months: DataFrame, mask: int, zero: Column, merge) -> DataFrame:
    """All months before the label's, merged into one piece per label day and attribute.

    A series' month totals travel together: one entry for each month that holds a
    fact, however many facts there are and however far back the first one lies.
    """
    series = months.where(F.col("_wanted").bitwiseAND(F.lit(mask)) != 0).groupBy("entity", "attribute").agg(
        F.array_sort(F.collect_list(F.struct("_month", "_total"))).alias("_months")
    )
    here = keys.withColumn("_here", month_index("label_time"))
    joined = never_broadcast(here).join(series, "entity")
    before = F.filter("_months", lambda m: m["_month"] < F.col("_here"))
    state = F.aggregate(before, zero, lambda acc, m: merge(acc, m["_total"]))
    piece = _piece(F.lit(_FIRST_PIECE), F.lit(mask), state)
    return joined.select("entity", "label_time", "attribute", F.array(piece).alias("_ps"))


def _arrived_pieces(k: DataFrame, f: DataFrame, widx: dict[Window, int], need: set[str], arrival: str) -> tuple[DataFrame, DataFrame]:
    """Boundary pieces, and pieces of whole days, of the facts that had arrived before the label.

    A fact is there from its arrival, or from its own time if that is later.  A label's day
    fixes the day on which each window starts, so the facts of a window are those that

    * arrived before the label's day and lie after the start day: totals by both days,
    * arrived on the label's day and lie after the start day: swept in order of arrival,
    * arrived before the label's day and lie on the start day: swept from the latest back,
    * arrived on the label's day and lie on the start day: only these meet single labels.
    """
    f = f.where(F.col(arrival).isNotNull()).withColumns(
        {"_there": F.greatest("fact_time", F.col(arrival)), "_kind": F.lit(1), "_flip": F.lit(0)}
    )
    f = f.withColumns({"_day": day_index("fact_time"), "_arrived": day_index("_there")})
    starts = {1 << i: window_start(F.col("label_time"), w) for w, i in widx.items()}
    windows = F.inline(F.array(*[F.struct(F.lit(bit).cast("long").alias("_bit"), start.alias("_start")) for bit, start in starts.items()]))
    today = day_index("label_time").alias("_today")
    label_days = k.select("entity", day_start("label_time").alias("label_time")).distinct()

    # Facts near a window's edge, once for each label day that needs them.
    spans = never_broadcast(label_days.select("entity", today, windows).withColumn("_first", day_index("_start")).drop("_start"))
    new = f.join(spans.withColumn("_arrived", F.col("_today")), ["entity", "_arrived"]).where("_day > _first")
    old = f.join(spans.withColumn("_day", F.col("_first")), ["entity", "_day"])
    bounds = k.select("entity", "attribute", "label_time", "_wanted", today, windows)
    bounds = bounds.where(F.col("_wanted").bitwiseAND(F.col("_bit")) != 0).drop("_wanted")
    group = ["entity", "attribute", "_today", "_bit"]
    columns = [*group, "_kind", "_at", "value", "x", "fact_time", "seq", "_flip"]

    def swept(facts: DataFrame, fact_at: Column, label_at: Column) -> DataFrame:
        """The state of the facts that stand before each label in the given order."""
        labels = bounds.select(*group, "label_time", F.lit(0).alias("_kind"), label_at.alias("_at"))
        rows = facts.withColumn("_at", fact_at).select(columns).unionByName(labels, allowMissingColumns=True)
        before = W.partitionBy(*group).orderBy("_at", "_kind").rowsBetween(W.unboundedPreceding, W.currentRow)
        states = [c.alias("_s_" + name) for name, c in _state_exprs(need, before).items()]
        found = rows.select(*group, "label_time", "_kind", F.max("_kind").over(before).alias("_any"), *states)
        return found.where("_kind = 0 AND _any = 1").select(
            "entity", "label_time", "attribute", "_bit", *[F.col("_s_" + name).alias(name) for name in _state_exprs(need)]
        )

    both = old.where("_arrived = _today").join(never_broadcast(bounds), group)
    both = both.where((F.col("fact_time") > F.col("_start")) & (F.col("_there") < F.col("label_time")))
    totals = [c.alias(name) for name, c in _state_exprs(need).items()]
    edges = swept(new, epoch_micros("_there"), epoch_micros("label_time"))
    edges = edges.unionByName(swept(old.where("_arrived < _today"), -epoch_micros("fact_time"), -epoch_micros("_start")))
    edges = edges.unionByName(both.groupBy("entity", "label_time", "attribute", "_bit").agg(*totals))
    state = F.struct(*_state_fields(need))
    edges = edges.select("entity", "label_time", _piece(F.lit(0), F.col("_bit"), state).alias("_piece"))

    # Totals of a month's days, apart by day of arrival; most months have arrived as a whole.
    days = f.groupBy("entity", "attribute", "_day", "_arrived", month_index("fact_time").alias("_month")).agg(*totals)
    months = days.repartition("entity", "_month").groupBy("entity", "attribute", "_month").agg(
        F.collect_list(F.struct("_day", "_arrived", state.alias("state"))).alias("_days"), F.max("_arrived").alias("_last")
    )
    zero, merge = _zero_state(months.schema["_days"].dataType.elementType["state"].dataType), _merge(need)

    def merged(days: Column) -> Column:
        return F.aggregate(days, zero, lambda acc, d: merge(acc, d["state"]))

    months = months.withColumn("_total", merged(F.col("_days")))
    spans = F.array(
        *[
            F.struct(F.lit(bit).cast("long").alias("bit"), day_index(start).alias("day"), month_index(start).alias("month"))
            for bit, start in starts.items()
        ]
    )
    here = label_days.select("entity", "label_time", today, spans.alias("_spans"))
    here = here.withColumn("_month", F.explode(F.sequence(F.array_min(F.col("_spans.month")), month_index("label_time"))))

    def piece(span: Column) -> Column:
        whole = (span["month"] < F.col("_month")) & (F.col("_last") < F.col("_today"))
        some = F.filter("_days", lambda d: (d["_day"] > span["day"]) & (d["_arrived"] < F.col("_today")))
        return _piece(F.lit(0), span["bit"], F.when(whole, F.col("_total")).otherwise(merged(some)))

    entered = F.filter("_spans", lambda span: span["month"] <= F.col("_month"))
    pieces = never_broadcast(here).join(months, ["entity", "_month"])
    return edges, pieces.select("entity", "label_time", "attribute", F.transform(entered, piece).alias("_ps"))


def _window_pieces(
    k: DataFrame, keys: DataFrame, f: DataFrame, widx: dict[Window, int], masks: dict[str, int], need: set[str]
) -> tuple[DataFrame, DataFrame]:
    """Boundary pieces of labels, and pieces of whole days and months of label days."""
    edges, days = _day_sweep(f, _boundary_rows(k, widx, f.schema["value"].dataType), need)
    # At most 31 day totals make up a month.  Months meet labels by account and month.
    day_state = F.struct(F.col("_day").cast("long").alias("ord"), F.struct(*_state_fields(need)).alias("state"))
    months = days.repartition("entity", "_month").groupBy("entity", "attribute", "_month")
    months = months.agg(F.array_sort(F.collect_list(day_state)).alias("_days"))
    zero = _zero_state(months.schema["_days"].dataType.elementType["state"].dataType)
    merge = _merge(need)
    mask = F.create_map(*[c for a, m in masks.items() for c in (F.lit(a), F.lit(m).cast("long"))])[F.col("attribute")]
    months = months.select(
        "*", F.aggregate("_days", zero, lambda acc, d: merge(acc, d["state"])).alias("_total"), mask.alias("_wanted")
    )
    # Labels of one day share all whole days and months, so these are merged once a day.
    label_days = keys.select("entity", day_start("label_time").alias("label_time")).distinct()
    pieces = _month_pieces(label_days, months, widx)
    endless = sum(1 << i for w, i in widx.items() if not w.bounded)
    if endless:
        pieces = pieces.unionByName(_history_pieces(label_days, months, endless, zero, merge))
    return edges, pieces


def _sweep_features(
    labels: DataFrame, keys: DataFrame, f: DataFrame, spec: FeatureSpec, arrival: str | None = None
) -> DataFrame:
    """``labels`` with a column for each feature."""
    need = _needed_fields(spec)
    widx = {w: i for i, w in enumerate(spec.windows)}
    wanted: dict[str, list[Window]] = {}
    for ft in spec.features:
        if ft.applies and ft.window not in wanted.setdefault(ft.attribute, []):
            wanted[ft.attribute].append(ft.window)
    missing = F.lit(None).cast("double")
    if not wanted:
        return labels.select("*", *[missing.alias(ft.name) for ft in spec.features])
    masks = {a: sum(1 << widx[w] for w in wins) for a, wins in wanted.items()}
    asked = F.array(*[F.struct(F.lit(a).alias("attribute"), F.lit(m).cast("long").alias("_wanted")) for a, m in masks.items()])
    k = keys.select("entity", "label_time", F.inline(asked))

    if arrival:
        edges, pieces = _arrived_pieces(k, f, widx, need, arrival)
    else:
        edges, pieces = _window_pieces(k, keys, f, widx, masks, need)
    zero = _zero_state(edges.schema["_piece"].dataType["state"].dataType)
    merge = _merge(need)

    def in_order(ps: Column) -> Column:
        return F.array_sort(ps) if "fl" in need else ps

    def merged(ps: Column, belongs) -> Column:
        return F.aggregate(F.filter(ps, belongs), zero, lambda acc, p: merge(acc, p["state"]))

    # Both groupings and the join with labels keep the rows of a label day where they are.
    pieces = pieces.withColumnRenamed("label_time", "_label_day").repartition("entity", "_label_day")
    pieces = pieces.groupBy("entity", "_label_day", "attribute").agg(F.flatten(F.collect_list("_ps")).alias("_ps"))
    pieces = pieces.withColumn("_ps", in_order(F.col("_ps")))
    bits = F.array(*[F.lit(1 << i).cast("long") for i in widx.values()])
    bits = F.filter(bits, lambda bit: F.exists("_ps", lambda p: p["mask"].bitwiseAND(bit) != 0))
    by_window = F.transform(
        bits, lambda bit: _piece(F.lit(0), bit, merged(F.col("_ps"), lambda p: p["mask"].bitwiseAND(bit) != 0))
    )
    pieces = pieces.select("entity", "_label_day", by_window.alias("_ps"))
    pieces = pieces.groupBy("entity", "_label_day").agg(F.flatten(F.collect_list("_ps")).alias("_whole"))
    edges = edges.groupBy("entity", "label_time").agg(F.collect_list("_piece").alias("_edges"))

    out = labels.join(never_broadcast(edges), ["entity", "label_time"], "left").withColumn("_label_day", day_start("label_time"))
    out = out.join(never_broadcast(pieces), ["entity", "_label_day"], "left")
    every = F.concat(F.coalesce("_edges", F.array()), F.coalesce("_whole", F.array()))
    out = out.select(*[F.col(c) for c in labels.columns], in_order(every).alias("_ps"))
    # One merge expression serves every (attribute, window), so the plan stays small.
    slots = [(a, w) for a, wins in wanted.items() for w in wins]
    slot_array = F.array(
        *[F.struct(F.lit(a).alias("attribute"), F.lit(1 << widx[w]).cast("long").alias("bit")) for a, w in slots]
    )

    def slot_state(slot: Column) -> Column:
        return merged(F.col("_ps"), lambda p: (p["attribute"] == slot["attribute"]) & (p["mask"].bitwiseAND(slot["bit"]) != 0))

    out = out.select(*[F.col(c) for c in labels.columns], F.transform(slot_array, slot_state).alias("_states"))
    position = {slot: i for i, slot in enumerate(slots)}
    features = [
        finish(ft.aggregate, F.col("_states")[position[ft.attribute, ft.window]]) if ft.applies else missing
        for ft in spec.features
    ]
    return out.select(*[F.col(c) for c in labels.columns], *[c.alias(ft.name) for c, ft in zip(features, spec.features)])
