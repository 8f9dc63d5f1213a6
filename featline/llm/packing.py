"""Packing of tokenised documents into training sequences of equal capacity.

Only how many pieces there are of each length matters for the packing, and lengths
go up to the capacity.  So Spark counts pieces by length, the driver plans on that
fixed-size histogram, and Spark places every piece by its number among the pieces
of its length.  The plan is a list of sequence kinds, each with the lengths that it
holds and how many sequences are of that kind; its size depends on the capacity and
not on the corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featline.llm.storage import stored
from featline.llm.token_counts import encoder_of
from featline.llm.tokenizer import TokenizerFile

Kind = tuple[dict[int, int], int]  # pieces of each length in a sequence, number of such sequences


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document's tokens and its end id in sequences of at most ``capacity`` ids.

    Documents longer than a sequence are cut into full pieces, of which the first
    may be shorter.  Returns one row per piece: ``id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  Null and empty texts
    are pieces of the end id alone.  Rows with a repeated or null id are packed like
    all others.  An empty table gives an empty result.
    """
    pieces = stored(cut_pieces(docs, tokenizer, end_id, capacity, id_col, text_col), "pieces")
    by_part = pieces.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    place = _placement(plan_sequences(counts, capacity))
    return (
        pieces.join(before, ["length", "part"])
        .withColumn("place", place("length", F.col("before") + F.col("number")))
        .select("id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "place.*")
    )


def cut_pieces(
    docs: DataFrame, tokenizer: TokenizerFile, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of all documents, numbered within each task and length.

    The numbers hold for one run of the tasks: write the result before using it twice.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches):
        encoder, part, seen = encoder_of(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, sources = [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encoder.ids(text.as_py()), end_id).astype("<u4")
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), part, seen[b - a]))
                    sources.append(i)
                    seen[b - a] += 1
            if rows:
                kinds = (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(sources)), *columns], names)

    names = ["id", "piece", "start", "length", "ids_crc32", "part", "number"]
    schema = f"id {id_type}, piece int, start long, length int, ids_crc32 long, part int, number long"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Kind]:
    """Kinds of sequences that hold all pieces, given how many there are of each length."""
    left = Counter({length: n for length, n in counts.items() if n})
    return fix_dominant(left, capacity) + best_fit(left, capacity)


def fix_dominant(left: Counter, capacity: int) -> list[Kind]:
    """Sequences that some best packing has for certain; their pieces leave ``left``.

    A set of pieces with ``length`` dominates if the companions in any other
    sequence of such a piece could change places with pieces of the set.  This holds
    for a piece that nothing fits beside, for a companion that fills the sequence,
    and for the longest fitting companion when it is at least as long as any two that
    fit together.
    """
    fixed = []
    for length in sorted(left, reverse=True):
        while left[length]:
            room = capacity - length
            left[length] -= 1  # a piece can't be its own companion
            fitting = sorted(x for x, n in left.items() if n and x <= room)
            left[length] += 1
            if not fitting:
                pattern = {length: 1}
            elif fitting[-1] == room or fitting[-1] >= _longest_company(left, length, fitting, room):
                pattern = dict(Counter([length, fitting[-1]]))
            else:
                break
            n = min(left[x] // k for x, k in pattern.items())
            fixed.append((pattern, n))
            for x, k in pattern.items():
                left[x] -= n * k
    for length in [x for x, n in left.items() if not n]:
        del left[length]
    return fixed


def _longest_company(left: Counter, length: int, fitting: list[int], room: int) -> int:
    """Greatest total of two or more pieces that fit into ``room``, or more if three may fit."""
    smallest = [x for x in fitting[:3] for _ in range(min(3, left[x] - (x == length)))][:3]
    if len(smallest) == 3 and sum(smallest) <= room:
        return room + 1
    best, high = 0, len(fitting) - 1
    for low, x in enumerate(fitting):
        while high >= low and x + fitting[high] > room:
            high -= 1
        if high < low:
            break
        if high > low or left[x] - (x == length) > 1:
            best = max(best, x + fitting[high])
        elif high - 1 >= 0 and high - 1 != low:
            best = max(best, x + fitting[high - 1])
    return best


def best_fit(left: Counter, capacity: int) -> list[Kind]:
    """Best-fit decreasing: each piece goes where it leaves the least room, longest first.

    All sequences of a kind are handled at once.  After a piece has gone into the
    fullest sequence that takes it, that one is still the fullest for the next piece
    of the same length, so a sequence takes as many as fit.
    """
    open_kinds: list[tuple[int, dict[int, int], int]] = []  # room, pattern, number of sequences
    for length in sorted(left, reverse=True):
        n, after = left[length], []
        for room, pattern, sequences in sorted(open_kinds, key=lambda k: k[0]):
            each = room // length
            full = min(sequences, n // each) if each else 0
            rest = min(n - full * each, each) if full < sequences else 0
            n -= full * each + rest
            for pieces, number in ((each, full), (rest, min(rest, 1)), (0, sequences - full - min(rest, 1))):
                if number:
                    more = {length: pieces} if pieces else {}
                    after.append((room - pieces * length, pattern | more, number))
        each = capacity // length
        after += [(capacity - each * length, {length: each}, n // each)] if n >= each else []
        after += [(capacity - n % each * length, {length: n % each}, 1)] if n % each else []
        open_kinds = after
    return [(pattern, sequences) for _, pattern, sequences in open_kinds]


def _placement(kinds: list[Kind]):
    """A function of a piece's length and its number among those of that length."""
    spans: dict[int, list[tuple[int, int, int, int]]] = {}
    taken, sequence = Counter(), 0
    for pattern, sequences in kinds:
        offset = 0
        for length, each in pattern.items():
            spans.setdefault(length, []).append((taken[length], sequence, each, offset))
            taken[length] += each * sequences
            offset += each * length
        sequence += sequences
    tables = {length: np.array(rows, np.int64).T for length, rows in spans.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        out = np.empty((2, len(lengths)), np.int64)
        length, number = lengths.to_numpy(), numbers.to_numpy()
        for x in np.unique(length):
            rows = np.flatnonzero(length == x)
            first, sequence, each, offset = tables[x][:, np.searchsorted(tables[x][0], number[rows], "right") - 1]
            nth = number[rows] - first
            out[:, rows] = sequence + nth // each, offset + nth % each * x
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    return place
