"""Exact near-duplicate search among vectors by a metric range join.

Unit vectors whose cosine is at least ``c`` lie at most ``r = sqrt(2 - 2c)`` apart.
Every vector lives in the cell of its nearest pivot.  A vector v of cell i has a
partner in cell j only if v is within ``r`` of the border between the two pivots:
by the triangle inequality ``d(v, j) - d(v, i) <= 2r``, which for straight distances
sharpens to ``d(v, j)^2 - d(v, i)^2 <= 2r * d(i, j)``.  Such vectors also visit cell j,
and then every cell finds its links alone.  Of two cells, only the vectors of the later
one visit, so each pair meets once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featline.llm.components import connected_components
from featline.llm.storage import stored

CELL = 4096  # vectors for each pivot
MAX_PIVOTS = 1024
BLOCK = 2048  # rows compared at once
PLACE = ["label", "dim", "cell", "x", "y"]


def near_duplicates(
    vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Links between all vectors of equal label with a cosine of at least ``least``.

    Returns one row per input row: ``id``, ``n_links`` (other rows linked directly),
    ``component`` (smallest id reachable by links) and ``kept`` (that id is its own).
    Rows without a label, and vectors that are null, zero or hold null or non-finite
    numbers, have no links.  Vectors of different length are never linked.  Equal
    vectors are compared once and counted by their number.  An empty table gives an
    empty result.
    """
    id_type, label_type = (vectors.schema[c].dataType.simpleString() for c in (id_col, label_col))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = stored(rows.mapInArrow(_directions, f"id {id_type}, label {label_type}, digest binary, unit binary"), "directions")
    usable = rows.where("label is not null and digest is not null")
    nodes = usable.groupBy("label", "digest").agg(F.first("unit").alias("unit"), F.count("*").alias("n"), F.min("id").alias("first"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "distinct-directions")

    links = stored(_cell_links(nodes, label_type, least), "vector-links")
    direct = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    known = (
        nodes.select("label", "digest", "n", "first", "node")
        .join(direct, "node", "left")
        .join(groups, "node", "left")
        .withColumn("root", F.coalesce("component", "node"))
        .drop("component")
    )
    smallest = known.groupBy("root").agg(F.min("first").alias("component"))
    known = known.join(smallest, "root").select(
        "label", "digest", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component"
    )
    component = F.coalesce("component", "id")
    return rows.join(stored(known, "vector-groups"), ["label", "digest"], "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component"),
        (F.col("id").eqNullSafe(component)).alias("kept"),
    )


def _directions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes, with a digest that equal directions share; null if there is none."""
    for batch in batches:
        units, digests = [], []
        for vector in batch.column(2):
            v = np.array(vector.as_py() or [], np.float64)  # null numbers become NaN
            top = np.abs(v).max(initial=0.0)
            unit = digest = None
            if np.isfinite(top) and top > 0:
                v = v / top  # squares of very large or small numbers stay finite
                unit = (v / np.sqrt(v @ v) + 0.0).tobytes()
                digest = hashlib.blake2b(unit, digest_size=16).digest()
            units.append(unit)
            digests.append(digest)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(units, pa.binary())],
            ["id", "label", "digest", "unit"],
        )


def _cell_links(nodes: DataFrame, label_type: str, least: float) -> DataFrame:
    """``(node, links, hub)``: weighted links found in one block of a cell, and a node linked to it there."""
    wanted = min(MAX_PIVOTS, nodes.count() // CELL)
    pivots = [r["unit"] for r in nodes.orderBy(F.xxhash64("digest"), "digest").limit(wanted).select("unit").collect()]
    placed = nodes.select("label", "node", "n", "unit").mapInArrow(
        _cells(pivots, np.sqrt(2 - 2 * least) + 1e-9),
        f"label {label_type}, node long, n long, unit binary, dim int, cell int, home boolean",
    )
    placed = stored(placed, "vector-cells")
    # Large cells are compared block by block: each row goes to all pairs of blocks with its own.
    blocks = placed.groupBy("label", "dim", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    paired = (
        placed.join(blocks, ["label", "dim", "cell"])
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")})
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        a, b = (group[group["block"] == group[side].iloc[0]] for side in ("x", "y"))
        return links_between(a, b, least)

    return paired.groupBy(*PLACE).applyInPandas(compare, "node long, links long, hub long")


def _cells(pivots: list[bytes], radius: float):
    """Adds each vector's own cell and those that it visits."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column(3).to_pylist()
            dims = np.array([len(u) // 8 for u in units], np.int32)
            rows, cells, homes = [], [], []
            for dim in np.unique(dims):
                of = np.flatnonzero(dims == dim)
                v = np.frombuffer(b"".join(units[i] for i in of)).reshape(-1, dim)
                p = np.frombuffer(b"".join(x for x in pivots if len(x) == 8 * dim)).reshape(-1, dim)
                if len(p) < 2:
                    home, visits = np.zeros(len(v), np.int64), np.zeros((len(v), 1), bool)
                else:
                    squares = 2 - 2 * (v @ p.T)
                    between = np.sqrt(np.maximum(0, 2 - 2 * (p @ p.T)))
                    home = squares.argmin(axis=1)
                    beyond = squares - squares[np.arange(len(v)), home][:, None]
                    visits = (beyond <= 2 * radius * between[home] + 1e-9) & (np.arange(len(p)) < home[:, None])
                row, cell = np.nonzero(visits)
                rows += [of, of[row]]
                cells += [home, cell]
                homes += [np.ones(len(v), bool), np.zeros(len(row), bool)]
            if rows:
                rows = np.concatenate(rows)
                more = [pa.array(dims[rows]), pa.array(np.concatenate(cells).astype(np.int32)), pa.array(np.concatenate(homes))]
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows)).columns, *more], names)

    names = ["label", "node", "n", "unit", "dim", "cell", "home"]
    return assign


def links_between(a: pd.DataFrame, b: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links from block ``a`` to ``b`` of a cell, or within it if they are the same.

    Two visitors of a cell are left out, as they meet elsewhere.
    """
    same = a["block"].iloc[:1].equals(b["block"].iloc[:1]) if len(a) and len(b) else False
    if not len(a) or not len(b):
        return pd.DataFrame({"node": [], "links": [], "hub": []}, dtype="int64")
    va, vb = (np.frombuffer(b"".join(x["unit"])).reshape(len(x), -1) for x in (a, b))
    linked = (va @ vb.T >= least) & (a["home"].to_numpy()[:, None] | b["home"].to_numpy())
    if same:
        np.fill_diagonal(linked, False)
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    linked = linked[np.ix_(rows, columns)]
    a, b = a.iloc[rows], b.iloc[columns]
    hub_a, hub_b = a["node"].to_numpy(), b["node"].to_numpy()
    none = np.iinfo(np.int64).max
    while len(rows):  # spread the smallest node of each group over its links
        new_a = np.minimum(hub_a, np.where(linked, hub_b, none).min(axis=1))
        new_b = np.minimum(hub_b, np.where(linked.T, new_a, none).min(axis=1))
        if (new_a == hub_a).all() and (new_b == hub_b).all():
            break
        hub_a, hub_b = new_a, new_b
    found = [pd.DataFrame({"node": a["node"].to_numpy(), "links": linked @ b["n"].to_numpy(), "hub": hub_a})]
    if not same:
        found.append(pd.DataFrame({"node": b["node"].to_numpy(), "links": linked.T @ a["n"].to_numpy(), "hub": hub_b}))
    return pd.concat(found, ignore_index=True)
