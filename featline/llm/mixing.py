"""Mixing of sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featline.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Buckets for each unit of a key's logarithm.  However low the quality weights are, no
# bucket is expected to hold more than 1 / (e * BUCKETS) of a source.
BUCKETS = 1 << 10
# Tasks among which documents of one source and size are first looked through.
PARTS = 64


def letter_share(text: Column) -> Column:
    """A plain quality weight: the share of letters and white space, from 0.01 to 1."""
    clean = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.greatest(F.lit(0.01), F.coalesce(clean / F.nullif(F.length(text), F.lit(0)), F.lit(0.01)))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1.0, 2.0, 3.0),
    most: float = 3.0,
    quality: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words a mixture of all sources takes from every document.

    The mixture has as many words as the input.  Sources, in code point order with
    null last, share it by ``weights``, which repeat; none gets more than ``most``
    times its own words, and what that frees goes to the others by weight.  A source
    is first taken whole as often as its target holds it.  For the rest, documents
    are drawn with exponential keys, so those of higher ``quality`` tend to come
    first (Efraimidis and Spirakis).  Those too long for what is left of the target
    are passed over for later ones that fit.  At the end the shortest document left
    out is drawn too if that brings the source nearer to its target, which is so
    missed by half of that document at most.

    Returns ``id``, ``text_hash``, ``source``, ``size``, ``source_size``, ``target``,
    ``taken`` and ``copies`` for every row.  Equal ids and texts give equal keys, so
    reruns agree.  Null and empty texts have size 0 and take nothing, but count a
    copy for every whole pass.  An empty table gives an empty result.
    """
    text = F.col(text_col)
    quality = letter_share(text) if quality is None else quality
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), text), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text).alias("text_hash"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            # The logarithm of the exponential key -ln(uniform) / quality has the same order and spreads evenly.
            F.log(-F.log(uniform) / quality).alias("key"),
            F.monotonically_increasing_id().alias("row"),
        ).withColumn("bucket", F.floor(F.col("key") * BUCKETS).cast("int")),
        "mixture",
    )
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    plan = _cut_buckets(sums, source_targets(sums, weights, most))
    shared = rows.join(plan, rows.source.eqNullSafe(plan.plan_source)).drop("plan_source")

    # Only the bucket in which a source's target ends needs an exact order.
    before = Window.partitionBy("source").orderBy("key", "id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    edge = shared.where(F.col("bucket") == F.col("cut")).withColumn(
        "start", F.col("cut_start") + F.coalesce(F.sum("size").over(before), F.lit(0))
    )
    fits = (F.col("start") < F.col("rest")) & (F.col("start") + F.col("size") <= F.col("rest"))
    edge = edge.withColumn("again", fits).drop("start")
    others = shared.where(~F.col("bucket").eqNullSafe(F.col("cut"))).withColumn(
        "again", F.coalesce(F.col("bucket") < F.col("cut"), F.lit(False))
    )
    room = F.first(F.col("rest") - F.col("cut_start")) - F.sum(F.when(F.col("again"), F.col("size")).otherwise(0))
    rooms = edge.groupBy("source").agg(room.alias("room")).withColumnRenamed("source", "room_source")
    in_order = others.unionByName(edge)
    later = _later_draws(in_order.where("not again and size > 0"), rooms).withColumnRenamed("row", "later_row")
    drawn = in_order.join(later, F.col("row") == F.col("later_row"), "left")
    copies = F.col("epochs") + (F.col("again") | F.col("later_row").isNotNull()).cast("long")
    return drawn.select(
        "id", "text_hash", "source", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies")
    )


def _later_draws(left: DataFrame, rooms: DataFrame) -> DataFrame:
    """The ``row`` of documents that fill the ``room`` between a source's target and its draws so far.

    Once a document is too long for the room, so are all later ones of its size.  Of each
    size, then, only the first few that the room could hold matter, and one more.  Their
    number depends on the room, which is less than one document, and not on the source.
    """
    few = left.join(rooms, F.col("source").eqNullSafe(F.col("room_source"))).where("size < 2 * room")
    for part in (F.pmod("row", F.lit(PARTS)), F.lit(0)):
        nth = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("key", "id", "text_hash"))
        few = few.withColumn("part", part).withColumn("nth", nth).where("nth <= floor(room / size) + 1")

    def fill(docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values(["key", "text_hash"])
        room, drawn, shortest = docs["room"].iloc[0], [], None
        for row, size in zip(docs["row"], docs["size"]):
            if size <= room:
                room -= size
                drawn.append(row)
            elif shortest is None or size < shortest[0]:
                shortest = size, row
        if shortest and shortest[0] < 2 * room:
            drawn.append(shortest[1])
        return pd.DataFrame({"row": drawn}, dtype="int64")

    return few.select("source", "key", "text_hash", "size", "room", "row").groupBy("source").applyInPandas(fill, "row long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``(source, source_size, target)`` of every source, given sizes of parts of sources.

    A source gets ``level * weight`` words or ``most`` times its size, whichever is
    less.  Ordered by the level at which they reach that limit, sources up to some
    point are limited and the others share what is left.  This orders one row per
    source, which one task can do for millions of sources.
    """
    everything = Window.partitionBy(F.lit(1))
    by_limit = everything.orderBy("limit_level", "place")
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), (F.col("place") - 1) % len(weights) + 1))
        .withColumn("limit_level", most * F.col("source_size") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("limited", F.coalesce(F.sum(most * F.col("source_size")).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("sharing", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("limited")) / F.col("sharing"))
        # Levels only fall behind the first source that stays below its limit, which sets the level of the others.
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit_level"), F.col("level"))).over(everything))
    )
    limit = most * F.col("source_size")
    target = F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit))
    return sources.select("source", "source_size", target.cast("double").alias("target"))


def _cut_buckets(sums: DataFrame, targets: DataFrame) -> DataFrame:
    """Whole passes of each source, and the bucket of keys in which the rest of its target ends."""
    upto = Window.partitionBy("source").orderBy("bucket")
    ends = sums.withColumn("end", F.sum("size").over(upto)).withColumn("begin", F.col("end") - F.col("size"))
    size = F.nullif(F.col("source_size"), F.lit(0))
    epochs = F.coalesce(F.floor(F.col("target") / size), F.lit(0))
    plan = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    cut = (
        ends.withColumnRenamed("source", "end_source")
        .join(plan, F.col("end_source").eqNullSafe(F.col("source")))
        .where((F.col("begin") < F.col("rest")) & (F.col("end") >= F.col("rest")))
        .select(F.col("end_source").alias("cut_source"), F.col("bucket").alias("cut"), F.col("begin").alias("cut_start"))
    )
    return plan.join(cut, F.col("cut_source").eqNullSafe(F.col("source")), "left").select(
        F.col("source").alias("plan_source"), "source_size", "target", "epochs", "rest", "cut", "cut_start"
    )
