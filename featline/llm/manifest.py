"""Merkle manifest of a dataset: a proof for every row that leads to one root digest.

The rows of a group are leaves in order.  Up to ``FANOUT`` consecutive nodes are hashed
into one, level by level, until one is left: the group's root.  The groups' roots are
the leaves of a last tree of the same kind.

Leaves are dealt to partitions of ``FANOUT ** LOCAL_LEVELS`` consecutive ones, and each
partition builds its own subtree.  Partitions then exchange roots like a butterfly: in
each round, partitions whose numbers differ in one digit to the base ``FANOUT`` swap the
digests of the subtrees they belong to, and all of them hash the parent.  So every
partition learns the upper part of its proofs without a way back down.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featline.llm.storage import stored
from featline.operators.series import series_positions

FANOUT = 3
LOCAL_LEVELS = 7
SIBLINGS = "array<struct<left:string,right:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else length in UTF-8 bytes, ``:`` and the value."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, level by level and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda level: F.concat(level["left"], level["right"]))), 256)


def prove(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Add ``subroot`` (the group's root), ``root`` and ``proof`` to every row.

    ``leaf`` names a column with the row's digest.  A proof lists the siblings to the
    left and right of the row's ancestor at every level, up to the root.  Groups follow
    each other in the order of their names, null first; rows with equal ``order`` follow
    by their digests.  Repeated rows are leaves of their own.  Other columns stay as they
    are, whatever their names.  An empty table gives an empty result.
    """
    leaves = rows.select(
        F.struct("*").alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest")
    )
    trees = stored(build_trees(leaves), "manifest-groups")
    tops = trees.groupBy("group").agg(F.first("top").alias("digest"))
    tops = tops.select(F.struct("group").alias("row"), F.lit(0).alias("group"), F.col("group").alias("order"), "digest")
    tops = build_trees(tops).select(F.col("row.group").alias("of"), F.col("top").alias("root"), F.col("proof").alias("upper"))
    return trees.join(tops, F.col("group").eqNullSafe(F.col("of"))).select(
        "row.*", F.col("top").alias("subroot"), "root", F.concat("proof", "upper").alias("proof")
    )


def build_trees(leaves: DataFrame, local_levels: int = LOCAL_LEVELS) -> DataFrame:
    """One tree for each group of ``(row, group, order, digest)``: adds its root ``top`` and every leaf's ``proof``."""
    width = FANOUT**local_levels
    placed = series_positions(leaves, ["group"], ["order", "digest"])
    placed = placed.select("row", "group", "digest", F.col("_n").alias("size"), F.col("_j").alias("place"))
    placed = placed.withColumn("part", F.expr(f"place div {width}"))
    local = stored(placed.groupBy("group", "part").applyInArrow(_subtree(local_levels), _subtree_schema(placed)), "manifest-parts")
    parts = local.where(F.col("place") % width == 0).select("group", "part", "size", F.col("top").alias("digest"))
    parts = _exchange(parts, width)
    same = F.col("group").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at"))
    return local.drop("top").join(parts, same).select("row", "group", "top", F.concat("proof", "upper").alias("proof"))


def _subtree_schema(placed: DataFrame) -> str:
    kinds = {f.name: f.dataType.simpleString() for f in placed.schema}
    return f"row {kinds['row']}, group {kinds['group']}, size long, place long, part long, top string, proof {SIBLINGS}"


def _subtree(levels: int):
    """Hash the leaves of one partition upwards, as far as its group's tree goes."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        nodes, size = table["digest"].to_pylist(), table["size"][0].as_py()
        at, proofs = list(range(len(nodes))), [[] for _ in nodes]
        for _ in range(levels):
            if size == 1:
                break
            runs = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
            for leaf, i in enumerate(at):
                run, nth = runs[i // FANOUT], i % FANOUT
                proofs[leaf].append({"left": "".join(run[:nth]), "right": "".join(run[nth + 1 :])})
                at[leaf] = i // FANOUT
            nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
            size = -(-size // FANOUT)
        level = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        kept = table.select(["row", "group", "size", "place", "part"])
        return kept.append_column("top", pa.array(nodes * len(at), pa.string())).append_column("proof", pa.array(proofs, level))

    return build


def _exchange(parts: DataFrame, width: int) -> DataFrame:
    """Every partition's way from its own root to its group's: ``(of, at, top, upper)``.

    A group's partitions are filled up with empty ones to a power of the fanout, so each
    has partners in every round; an empty one learns the digests around it like any other.
    """
    number = F.ceil(F.col("size") / width).cast("long")
    most = parts.agg(F.max(number).alias("n")).first()["n"] or 1
    rounds = next(r for r in range(64) if FANOUT**r >= most)
    depth = sum(((number > FANOUT**r).cast("int") for r in range(rounds)), F.lit(0))
    here = parts.select("group", "part", "digest", number.alias("number"), depth.alias("depth"))
    empty = here.where("part = 0").withColumn("full", F.pow(F.lit(FANOUT), F.col("depth")).cast("long")).where("full > number")
    empty = empty.withColumn("part", F.explode(F.sequence(F.col("number"), F.col("full") - 1)))
    state = here.unionByName(empty.withColumn("digest", F.lit(None).cast("string")).drop("full"))
    state = state.withColumn("upper", F.array().cast(SIBLINGS))
    for r in range(rounds):
        digit = F.expr(f"part div {FANOUT**r} % {FANOUT}").cast("int")
        partners = Window.partitionBy("group", (F.col("part") - digit * FANOUT**r))
        swapped = F.array_sort(F.collect_list(F.when(F.col("digest").isNotNull(), F.struct(digit.alias("nth"), "digest"))).over(partners))
        state = state.withColumn("nth", digit).withColumn("swapped", swapped)
        left, right, run = (
            F.concat_ws("", F.transform(F.filter("swapped", keep), lambda s: s["digest"]))
            for keep in (lambda s: s["nth"] < F.col("nth"), lambda s: s["nth"] > F.col("nth"), lambda s: F.lit(True))
        )
        goes_on, level = F.col("depth") > r, F.struct(left.alias("left"), right.alias("right"))
        state = state.select(
            "group",
            "part",
            "number",
            "depth",
            F.when(goes_on, F.when(run != "", F.sha2(run, 256))).otherwise(F.col("digest")).alias("digest"),
            F.when(goes_on, F.concat("upper", F.array(level))).otherwise(F.col("upper")).alias("upper"),
        )
    return state.where("part < number").select(F.col("group").alias("of"), F.col("part").alias("at"), F.col("digest").alias("top"), "upper")
