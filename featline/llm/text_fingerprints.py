"""Document fingerprints from locally consistent parsing.

A text is cut into phrases at places that depend only on a few characters around
them.  Every phrase gets a name from its content, the names are cut into phrases
again, and so on.  Two texts that share a passage therefore share the names inside
it, wherever the passage begins.  A fingerprint is a sketch of the names on one level:
each of 64 bins holds a byte of the smallest name hash that falls into it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featline.llm.storage import stored

LEVELS = 3  # phrases of about 25 characters
BINS = 64
TOGETHER = 1 << 17  # characters parsed at a time
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mix(x: np.ndarray) -> np.ndarray:
    """Hash of each 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


def _name(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Name of each phrase: a hash of its symbols and their places in it."""
    lengths = np.diff(starts, append=len(symbols))
    place = np.arange(len(symbols), dtype=np.uint64) - np.repeat(starts.astype(np.uint64), lengths)
    return _mix(np.add.reduceat(_mix(symbols + place * np.uint64(0x9E3779B97F4A7C15)), starts) + lengths.astype(np.uint64))


def _toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Deterministic coin tossing: the lowest bit in which a label differs from the one before it.

    Labels with neighbours of other values keep that property, in an alphabet of
    logarithmic size.  Each text's first label is compared with its own complement.
    """
    before = np.empty_like(labels)
    before[1:] = labels[:-1]
    before[first] = ~labels[first]
    differ = labels ^ before
    place = np.bitwise_count((differ & (~differ + labels.dtype.type(1))) - labels.dtype.type(1)).astype(np.uint8)
    return (place << 1) | (labels >> place.astype(labels.dtype) & labels.dtype.type(1)).astype(np.uint8)


def _phrases(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of parsing: names of the phrases, and where each text begins among them."""
    new = np.ones(len(symbols), bool)
    new[1:] = symbols[1:] != symbols[:-1]
    new[first] = True
    if not new.all():  # a run of equal symbols is one symbol
        runs = np.flatnonzero(new)
        lengths = np.diff(runs, append=len(symbols)).astype(np.uint64)
        symbols = np.where(lengths > 1, _mix(symbols[runs] + lengths * MIX[1]), symbols[runs])
        first = np.searchsorted(runs, first)
    labels = symbols
    for _ in range(4):  # from 64 bits to six labels
        labels = _toss(labels, first)
    peak = np.zeros(len(labels), bool)
    peak[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    peak[first[1:] - 1] = False  # what follows there is another text
    peak[first] = True
    starts = np.flatnonzero(peak)
    return _name(symbols, starts), np.searchsorted(starts, first)


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of 64 bytes for each text; 0 marks an empty bin."""
    out = np.zeros((len(texts), BINS), np.uint8)
    rows = np.array([i for i, t in enumerate(texts) if t], np.int64)
    if not len(rows):
        return out
    lengths = np.array([len(texts[i]) for i in rows])
    symbols = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    first = np.cumsum(lengths) - lengths
    for _ in range(LEVELS):
        symbols, first = _phrases(symbols, first)
    names = _mix(symbols)
    owner = np.repeat(np.arange(len(rows)), np.diff(first, append=len(names)))
    least = np.full(len(rows) * BINS, np.iinfo(np.uint64).max)
    np.minimum.at(least, owner * BINS + (names >> np.uint64(58)).astype(np.int64), names)
    least = least.reshape(len(rows), BINS)
    out[rows] = np.where(least == np.iinfo(np.uint64).max, 0, 1 + least % np.uint64(255))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common phrases of fingerprints, row by row; 1 for two without any."""
    used = ((a > 0) | (b > 0)).sum(axis=1)
    same = ((a == b) & (a > 0)).sum(axis=1)
    return np.where(used > 0, same / np.maximum(used, 1), 1.0)


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by the beginning of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_edits(texts: list[str]) -> dict[str, list]:
    """Fingerprints of all texts but the last and of their edited forms, and how alike they are."""
    changed = [edited(t, f) for t, f in zip(texts, texts[1:])]
    prints, other = fingerprints(texts), fingerprints(changed)
    return {
        "n_chars": [len(t) for t in texts[:-1]],
        "edited_sha256": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in changed],
        "fingerprint": [row.tobytes().hex() for row in prints[:-1]],
        "edited_fingerprint": [row.tobytes().hex() for row in other],
        "near_edited": likeness(prints[:-1], other).tolist(),
        "near_next": likeness(prints[:-1], prints[1:]).tolist(),
    }


RESULT = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, an edited form of it and the text that follows by id.

    In the edited form the last half of the characters is replaced by the beginning of
    the following text; the first text follows the last.  Returns ``id`` and the
    columns of ``RESULT`` for every row.  Null texts count as empty ones, null ids come
    first, and rows of equal id follow each other in the order of their texts.  An
    empty table gives an empty result.

    Texts are moved once, into ranges of ids.  A task meets each text right before the
    next; only its last text waits for the first one of the next range.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = rows.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
    results = stored(ranges.mapInArrow(_pair_up, f"id {id_type}, {RESULT}, part int, first_text string, last_text string"), "edits")

    # One row per range: its last text meets the first one of the range after it.
    ends = results.where("last_text is not null").select("id", "part", F.col("last_text").alias("text"))
    heads = results.where("first_text is not null").select(F.col("part").alias("next_part"), F.col("first_text").alias("following"))
    everything = Window.partitionBy(F.lit(1))
    order = everything.orderBy("next_part")
    heads = heads.withColumn(
        "part", F.coalesce(F.lag("next_part").over(order), F.max("next_part").over(everything))
    )

    @F.pandas_udf(RESULT)
    def compare(texts: pd.Series, following: pd.Series) -> pd.DataFrame:
        return pd.concat([pd.DataFrame(compare_edits([t, f])) for t, f in zip(texts, following)], ignore_index=True)

    last = ends.join(heads, "part").select("id", compare("text", "following").alias("r")).select("id", "r.*")
    return results.where("fingerprint is not null").select(last.columns).unionByName(last)


def _pair_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of all texts of a task but the last, and its first and last text."""
    part, ids, texts, size, head = TaskContext.get().partitionId(), [], [], 0, None
    id_type = None

    def batch(ids, result, first=None, last=None):
        n = len(ids)
        names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        columns = [pa.array(ids, id_type), *(pa.array(result.get(c, [None] * n), t) for c, t in zip(names, types))]
        columns += [pa.array([part] * n, pa.int32()), pa.array([first] * n, pa.string()), pa.array([last] * n, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["id", *names, "part", "first_text", "last_text"])

    for given in batches:
        id_type = given.schema.field(0).type
        for i, text in zip(given.column(0), given.column(1)):
            text = text.as_py()
            head = text if head is None else head
            ids.append(i.as_py())
            texts.append(text)
            size += len(text)
            if size >= TOGETHER and len(texts) > 1:
                yield batch(ids[:-1], compare_edits(texts))
                ids, texts, size = ids[-1:], texts[-1:], len(text)
    if len(texts) > 1:
        yield batch(ids[:-1], compare_edits(texts))
    if texts:
        yield batch(ids[-1:], {}, head, texts[-1])
