"""Uniform random assignment of documents to shards of equal row counts.

Rows lie in blocks, and a uniform shuffle sends a random number of each block's rows
to every shard.  Those numbers follow a multivariate hypergeometric law.  They are
drawn first, as a matrix of blocks and shards, so that every shard gets exactly its
share of rows.  Then each block orders its rows at random and deals them out by its
row of the matrix, and each shard orders what it has received at random once more.
All this is done with the rows' keys; then every whole text moves once, to its place.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featline.llm.storage import stored

MAX_BLOCKS = 1024
SHARD_PARTS = 256


def shard_documents(
    docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Give every row a shard from 0 on and a slot in it, both uniformly at random.

    Shards differ in size by one row at most, and their slots have no gaps.  Returns
    the whole documents as ``id`` and ``text``, with ``size`` (bytes of the text plus
    16), ``text_crc32``, ``shard`` and ``slot``; a null text has no bytes.  Rows that are
    equal in id and text are placed like any others.  An empty table gives an empty result.
    """
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.col(text_col).alias("text"),
            *_measures(F.col(text_col)),
            (F.spark_partition_id() % MAX_BLOCKS).alias("block"),
        ),
        "rows-to-shard",
    )
    counts = {r["block"]: r["count"] for r in rows.groupBy("block").count().collect()}
    matrix = communication_matrix(counts, shards, random.Random(seed))
    ends = docs.sparkSession.createDataFrame(
        [(block, shard, end - n + 1, end) for block, row in matrix.items() for shard, n, end in _running(row) if n],
        "block int, shard int, first long, last long",
    )
    in_block = Window.partitionBy("block").orderBy(_draw(seed, 1), "id", "text_crc32", "size")
    dealt = (
        rows.drop("text").withColumn("turn", F.row_number().over(in_block))
        .join(F.broadcast(ends), (rows.block == ends.block) & F.col("turn").between(F.col("first"), F.col("last")))
        .select("row", "id", "size", "text_crc32", "shard", _draw(seed, 2).alias("draw"))
    )
    places = _numbered(stored(dealt.withColumn("part", F.pmod("draw", F.lit(SHARD_PARTS))), "dealt-rows"))
    placed = rows.select("row", "id", "text").join(places.hint("merge"), "row")
    return placed.select("id", "text", *_measures(F.col("text")), "shard", "slot")


def _measures(text: Column) -> list[Column]:
    text = F.coalesce(text, F.lit(""))
    return [(F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")]


def communication_matrix(counts: dict[int, int], shards: int, rng: random.Random) -> dict[int, list[int]]:
    """Rows that each block sends to each shard in a uniform shuffle with equal shards."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = {}
    for block, n in sorted(counts.items()):
        row, others = [], sum(room)
        for free in room:
            others -= free
            row.append(hypergeometric(n, free, others, rng))
            n -= row[-1]
        matrix[block] = row
        room = [free - sent for free, sent in zip(room, row)]
    return matrix


def hypergeometric(draws: int, good: int, bad: int, rng: random.Random) -> int:
    """How many of ``draws`` items taken from ``good + bad`` ones are good.

    Inverts the distribution from its mode outwards, in steps that number a few
    standard deviations.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    at_mode = math.exp(_ln_choose(good, mode) + _ln_choose(bad, draws - mode) - _ln_choose(good + bad, draws))
    left = rng.random() - at_mode
    down = up = mode
    p_down = p_up = at_mode
    while left > 0 and (p_down > 0 or p_up > 0):
        p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1)) if up < high else 0
        up += p_up > 0
        left -= p_up
        if left <= 0:
            return up
        p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1)) if down > low else 0
        down -= p_down > 0
        left -= p_down
        if left <= 0:
            return down
    return mode


def _ln_choose(n: int, k: int) -> float:
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def _running(row: list[int]):
    end = 0
    for shard, n in enumerate(row):
        end += n
        yield shard, n, end


def _draw(seed: int, step: int) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(step), "id", "text_crc32", "size")


def _numbered(dealt: DataFrame) -> DataFrame:
    """Slots of each shard in random order, numbered part by part so that no shard is one task."""
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("shard", "part").count()
    before = before.select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    in_part = Window.partitionBy("shard", "part").orderBy("draw", "id", "text_crc32", "size")
    numbered = dealt.withColumn("turn", F.row_number().over(in_part))
    return numbered.join(F.broadcast(before), ["shard", "part"]).select(
        "row", "shard", (F.col("before") + F.col("turn") - 1).alias("slot")
    )
