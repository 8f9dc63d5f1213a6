"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A document's fingerprint has one bit for each bit of its shingles' hashes: 1 if
more than half of the hashes have it.  Documents whose fingerprints differ in at
most ``max_bits`` bits are linked.

Finding the links compares no two fingerprints by chance.  The 64 bits are cut
into three segments of 22, 21 and 21 bits.  Three differing bits can put two or
more errors into one segment only, so at least two segments differ in one bit or
none.  The perfect binary Golay code maps every 23-bit word to one of 4,096
codewords; a segment has one *own* codeword, and up to six among those of the
words one bit away.  For each pair of segments a fingerprint is filed under
(all codewords of the first, own codeword of the second) and looked up under (own
codeword of the first, all codewords of the second), which makes any linked pair
meet in a bucket of 24 key bits.  A join on the buckets and a bit count find the
links.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featline.llm.components import connected_components
from featline.llm.storage import stored

SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
SEGMENT_PAIRS = ((0, 1), (0, 2), (1, 2))
GOLAY_POLYNOMIAL = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text as an unsigned 64-bit number; 0 without words.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer than
    ``shingle`` words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    grams = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle))))
    total, bits = len(words) - shingle + 1, np.zeros(64, np.int64)
    while hashes := [xxhash.xxh64_intdigest(g, SEED) for g in islice(grams, CHUNK)]:
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, text_hash, fp)`` for every row; ``fp`` holds the 64 bits as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(
        F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"), simhash(F.col(text_col)).alias("fp")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_bits: int = 3,
    crowd: int = 2000,
) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``id``, ``text_hash`` (tells rows with the same
    id apart), ``fp``, ``component`` (smallest id of the group) and ``kept`` (this
    id and text come first in the group; rows that repeat both are all marked).
    Null and empty texts have fingerprint 0 and are linked like any others.  Null
    ids sort last and are a component of their own only if no id is known.  An
    empty table gives an empty result.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    rows = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "text_hash")).alias("first")
    distinct = stored(rows.groupBy("fp").agg(first), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct.select("fp"), max_bits, crowd))
    placed = distinct.join(groups, distinct.fp == groups.node, "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("root")
    )
    heads = placed.groupBy("root").agg(F.min("first").alias("head"))
    heads = placed.join(heads, "root").select("fp", "head")
    return rows.join(heads, "fp").select(
        "id",
        "text_hash",
        "fp",
        F.col("head.id").alias("component"),
        (F.col("id").eqNullSafe(F.col("head.id")) & (F.col("text_hash") == F.col("head.text_hash"))).alias("kept"),
    )


def fingerprint_links(fps: DataFrame, max_bits: int = 3, crowd: int = 2000) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``max_bits`` bits apart.

    ``fps`` holds distinct fingerprints ``fp``.  Buckets of more than ``crowd``
    entries hold dense groups, where pairs would grow with the square of the group:
    there ``_crowded_links`` connects the members through their neighbouring words,
    with work in proportion to the members.  The connected groups are the same.
    """
    filed = stored(fps.mapInArrow(_bucket_rows, "bucket int, filed boolean, fp long"), "fingerprint-buckets")
    crowded = filed.groupBy("bucket").count().where(F.col("count") > crowd).select("bucket")
    rest = filed.join(crowded, "bucket", "left_anti")
    pairs = (
        rest.where("filed").select("bucket", F.col("fp").alias("a"))
        .join(rest.where("not filed").select("bucket", F.col("fp").alias("b")), "bucket")
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
    )
    return pairs.unionByName(_crowded_links(filed.join(crowded, "bucket", "left_semi").select("fp").distinct(), max_bits))


def _crowded_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect the same groups as all pairs within ``max_bits`` bits do.

    Two fingerprints are within ``max_bits`` exactly if some word lies within
    ``max_bits // 2`` of one and the remaining bits of the other.  Every word is a
    meeting point: all that reach it are linked to the smallest fingerprint that is
    close to it, which is never further away than ``max_bits``.
    """
    close, far = max_bits // 2, max_bits - max_bits // 2
    singles = np.uint64(1) << np.arange(64, dtype=np.uint64)
    masks = {0: np.zeros(1, np.uint64), 1: singles}
    masks[2] = (singles[:, None] | singles[None, :])[np.triu_indices(64, 1)]
    around = np.concatenate([masks[k] for k in range(far + 1)])
    is_close = np.bitwise_count(around) <= close

    def words(batches):
        for batch in batches:
            for fp in batch.column(0).to_numpy().view(np.uint64):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((around ^ fp).view(np.int64)),
                        pa.array(np.full(len(around), fp).view(np.int64)),
                        pa.array(is_close),
                    ],
                    ["word", "a", "close"],
                )

    reached = fps.mapInArrow(words, "word long, a long, close boolean")
    hubs = reached.where("close").groupBy("word").agg(F.min("a").alias("b"))
    return reached.join(hubs, "word").where("a <> b").select("a", "b").distinct()


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Check bits of each 12-bit message, and the error in the message for each syndrome."""
    check = np.arange(4096, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        check ^= np.where(check >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    flips = np.int64(1) << np.arange(23, dtype=np.int64)
    two = (flips[:, None] | flips[None, :]).ravel()
    errors = np.unique(np.concatenate([[0], (two[:, None] | flips[None, :]).ravel()]))
    message_errors = np.zeros(2048, np.int64)
    message_errors[check[errors >> 11] ^ errors & 2047] = errors >> 11
    return check, message_errors


def _codeword(words: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Index of the Golay codeword nearest to each 23-bit word."""
    check, message_errors = tables
    message = words >> 11
    return message ^ message_errors[check[message] ^ words & 2047]


def _bucket_rows(batches):
    """Buckets under which each fingerprint is filed and looked up."""
    tables = _golay_tables()
    for batch in batches:
        fps = batch.column(0).to_numpy()
        own, near = [], []
        for start, width in SEGMENTS:
            part = (fps.view(np.uint64) >> np.uint64(start)).astype(np.int64) & ((1 << width) - 1)
            flips = np.concatenate([[0], np.int64(1) << np.arange(width, dtype=np.int64)])
            found = np.sort(_codeword(part[:, None] ^ flips, tables), axis=1)
            row, place = np.nonzero(np.diff(found, axis=1, prepend=-1))
            own.append(_codeword(part, tables))
            near.append((row, found[row, place]))
        for pair, (i, j) in enumerate(SEGMENT_PAIRS):
            for filed in (True, False):
                row, codes = near[i if filed else j]
                first, second = (codes, own[j][row]) if filed else (own[i][row], codes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((pair << 24 | first << 12 | second).astype(np.int32)),
                        pa.array(np.full(len(row), filed)),
                        pa.array(fps[row]),
                    ],
                    ["bucket", "filed", "fp"],
                )
