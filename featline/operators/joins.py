"""Point-in-time pair join: each label with every fact of its entity inside a window.

Used where the result needs the individual pairs (the join itself, ranks or
positions inside a window).  The join key is ``(entity, month)``: each label
is expanded over the calendar months its window touches (at most ``w + 1``),
and each fact carries its own month, so a fact meets a label once and a busy
entity's work is split by month instead of landing in one join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featline.functions.timeutil import month_index
from featline.operators.spec import Window


def never_broadcast(df: DataFrame) -> DataFrame:
    """Mark rows that come from exploded labels to be joined by sorting.

    Spark's size estimates leave out how many rows an explode makes, so it takes a
    table of labels times months for a small one and would gather it on the driver.
    """
    return df.hint("merge")


def _start(label_time, w: Window):
    from featline.operators.engine import window_start

    return window_start(label_time, w)


def window_pairs(keys: DataFrame, facts: DataFrame, w: Window | list[Window]) -> DataFrame:
    """Inner join of labels ``(entity, label_time, ...)`` with facts in ``(L - w, L)``.

    With several windows the widest start is used.  ``facts`` must have
    ``entity`` and ``fact_time``; all columns of both sides are kept.
    """
    wins = w if isinstance(w, list) else [w]
    if not all(x.bounded for x in wins):
        raise ValueError("pair joins need bounded windows")
    starts = [_start(F.col("label_time"), x) for x in wins]
    start = starts[0] if len(starts) == 1 else F.least(*starts)
    k = keys.select(
        "*",
        start.alias("_start"),
        F.explode(F.sequence(month_index(start), month_index(F.col("label_time")))).alias("_m"),
    )
    fr = facts.withColumnRenamed("entity", "_fe").withColumn("_fm", month_index(F.col("fact_time")))
    cond = (
        (F.col("_fe") == F.col("entity"))
        & (F.col("_fm") == F.col("_m"))
        & (F.col("fact_time") > F.col("_start"))
        & (F.col("fact_time") < F.col("label_time"))
    )
    return never_broadcast(k).join(fr, cond).drop("_fe", "_fm", "_m", "_start")
