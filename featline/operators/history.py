"""History of a fact log: from when to when each series held each value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featline.functions.timeutil import month_index

SERIES = ["entity", "attribute"]


def value_history(facts: DataFrame) -> DataFrame:
    """One row for each stretch in which a series kept its value: ``entity, attribute, valid_from, valid_to, value``.

    Expects ``entity, attribute, value, fact_time, seq``; rows without an entity, attribute
    or time are left out.  Of facts with equal time the one with the largest ``seq``
    corrects the others.  Null is a value like any other.  ``valid_to`` is null in a
    series' last row.

    A series is cut by month, and every month sorts its own facts.  The value before a
    month and the change after it come from one row per month that holds facts, so a
    busy series is never sorted as a whole.
    """
    usable = facts.where(" AND ".join(f"{c} IS NOT NULL" for c in (*SERIES, "fact_time")))
    # One shuffle serves the corrections, the order inside a month and both joins.
    dealt = usable.withColumn("_month", month_index("fact_time")).repartition(*SERIES, "_month")
    latest = dealt.groupBy(*SERIES, "_month", "fact_time").agg(F.max(F.struct("seq", "value")).alias("_newest"))
    rows = latest.select(*SERIES, "_month", "fact_time", F.struct("_newest.value").alias("_held"))
    month = [*SERIES, "_month"]
    in_order, months = Window.partitionBy(*month).orderBy("fact_time"), Window.partitionBy(*SERIES).orderBy("_month")

    last = rows.groupBy(*month).agg(F.max_by("_held", "fact_time").alias("_last"))
    carried = last.select(*month, F.lag("_last").over(months).alias("_carried"))
    before = F.coalesce("_before", "_carried")
    changes = rows.withColumn("_before", F.lag("_held").over(in_order)).join(carried, month)
    changes = changes.where(before.isNull() | ~F.col("_held.value").eqNullSafe(before["value"]))

    first = changes.groupBy(*month).agg(F.min("fact_time").alias("_first"))
    following = first.select(*month, F.lead("_first").over(months).alias("_following"))
    ends = changes.withColumn("_next", F.lead("fact_time").over(in_order)).join(following, month)
    return ends.select(
        *SERIES, F.col("fact_time").alias("valid_from"), F.coalesce("_next", "_following").alias("valid_to"), F.col("_held.value").alias("value")
    )


def held_at_month_starts(history: DataFrame, first: int | Column, last: int | Column) -> DataFrame:
    """``entity, attribute, month, value``: what each series held just before each month began.

    ``first`` and ``last`` are month numbers of :func:`month_index`.  A value holds until
    its series changes, however long that takes.
    """
    first, last = (m if isinstance(m, Column) else F.lit(m) for m in (first, last))
    # A value counts at month starts after its first fact, up to the next change.
    begin = F.greatest(first, month_index("valid_from") + 1)
    end = F.least(last, F.coalesce(month_index("valid_to"), last))
    spans = history.select(*SERIES, "value", begin.alias("_begin"), end.alias("_end")).where("_begin <= _end")
    return spans.select(*SERIES, F.explode(F.sequence("_begin", "_end")).alias("month"), "value")
