"""Alignment of two tokenizers' tokens over whole texts, with corpus-wide pair counts.

The first tokenizer is byte-level BPE (``.json``), the second a SentencePiece model.
Both read a text with a space before it.  Positions where tokens of both end cut the
text into groups; all tokens of a group are linked.

Every token stands for known bytes.  So the running sums of their lengths give the
places where tokens end, and array operations on whole texts do the rest.

A pair's count is the number of documents that link it.  Documents carry their distinct
pairs; the most frequent ones, at most ``FREQUENT``, are looked up where the documents
lie, and only the others travel to their counts.
"""

from __future__ import annotations

import hashlib
import json
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featline.llm.storage import stored
from featline.llm.tokenizer import JsonEncoder, SentencePieceEncoder, TokenizerFile, byte_of_character, is_byte_level

FREQUENT = 1 << 18  # pairs that every task holds, 17 bytes each
CACHED = 1 << 12  # short texts whose alignment a Python worker remembers
LONGEST_CACHED = 256  # characters
BLOCK = 1 << 20  # characters encoded at a time
# Before a space that follows a visible character and is not the last character: neither
# tokenizer joins what is cut there.
CUT = re.compile(r"(?<=[!-~\w])(?= .)", re.DOTALL)
NOTHING = (0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64))


class Spelling:
    """The bytes of numbered strings, joined for any sequence of numbers."""

    def __init__(self, octets: list[bytes]):
        self.lengths = np.array([len(x) for x in octets], np.int32)
        self.starts = np.cumsum(self.lengths, dtype=np.int32) - self.lengths
        self.octets = np.frombuffer(b"".join(octets), np.uint8)

    def ends(self, numbers: np.ndarray) -> np.ndarray:
        return np.cumsum(self.lengths[numbers], dtype=np.int32)

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths, dtype=np.int32)
        at = np.repeat(self.starts[numbers] - ends + lengths, lengths)
        at += np.arange(len(at), dtype=np.int32)
        return self.octets[at]


class Aligner:
    """Groups and linked pairs of whole texts."""

    def __init__(self, first: TokenizerFile, second: TokenizerFile):
        self.first = JsonEncoder(first.data, special_as_text=True)
        self.second = SentencePieceEncoder(second.data)
        octet = byte_of_character()
        vocabulary = self.first.vocabulary()
        octets = [b""] * (max(vocabulary.values()) + 1)
        for t, i in vocabulary.items():
            octets[i] = bytes(octet[c] for c in t) if all(c in octet for c in t) else t.encode()
        self.a = Spelling(octets)
        pieces = self.second.pieces()
        self.b = Spelling([bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces])
        # Ids as a digest writes them: inside a group, and where its first or second tokens end.
        sizes = (len(octets), ","), (len(octets), "|"), (len(pieces), ","), (len(pieces), ";")
        self.names = Spelling([f"{i}{sign}".encode() for n, sign in sizes for i in range(n)])
        joined = re.compile("[^▁]▁")
        self.separable = is_byte_level(json.loads(first.data)) and not any(joined.search(p) for p, _ in pieces)
        self.known: dict[str, tuple] = {}

    def blocks(self, text: str):
        """Parts that together make up the text, cut where no token can cross."""
        start = 0
        while start < len(text):
            cut = CUT.search(text, start + BLOCK) if self.separable else None
            end = cut.start() if cut else len(text)
            yield text[start:end]
            start = end

    def document(self, text: str | None) -> tuple:
        """``(n_first, n_second, n_groups, n_links, digest, pairs, links of each pair)``.

        Nothing but zeros for a null or empty text, and if either tokenizer doesn't
        give back the text's bytes.
        """
        if not text:
            return NOTHING
        if text in self.known:
            return self.known[text]
        found = self._align(text)
        if len(text) <= LONGEST_CACHED:
            if len(self.known) >= CACHED:
                self.known = {}
            self.known[text] = found
        return found

    def _align(self, text: str) -> tuple:
        digest, sizes, pairs, links = hashlib.sha256(), np.zeros(3, np.int64), [], []
        for block in self.blocks(" " + text):
            octets = np.frombuffer(block.encode(), np.uint8)
            # The second tokenizer adds the space before a text itself.
            a, b = self.first.ids(block).astype(np.int64), self.second.ids(block[1:]).astype(np.int64)
            if not (np.array_equal(self.a.joined(a), octets) and np.array_equal(self.b.joined(b), octets)):
                return NOTHING
            n_a, n_b = group_sizes(self.a.ends(a), self.b.ends(b))
            digest.update((b";" if sizes[0] else b"") + self._written(a, b, n_a, n_b))
            sizes += (len(a), len(b), len(n_a))
            keys, numbers = linked(a, b, n_a, n_b)
            pairs.append(keys)
            links.append(numbers)
        if len(pairs) > 1:
            keys, numbers = _totals(np.concatenate(pairs), np.concatenate(links))
        return (*sizes.tolist(), int(numbers.sum()), digest.hexdigest(), keys, numbers)

    def _written(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> bytes:
        """The groups as text: ``1,2|3;4|5,6``."""
        # A group's second tokens follow its first ones.
        a_cuts, b_cuts = np.cumsum(n_a), np.cumsum(n_b)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(b_cuts - n_b, n_a)] = a
        order[np.arange(len(b)) + np.repeat(a_cuts, n_b)] = b + 2 * len(self.a.lengths)
        order[a_cuts + b_cuts - n_b - 1] += len(self.a.lengths)
        order[a_cuts + b_cuts - 1] += len(self.b.lengths)
        return self.names.joined(order)[:-1].tobytes()


def group_sizes(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each kind in the groups between places where tokens of both end."""
    at = np.searchsorted(b_ends, a_ends)
    both = b_ends[at] == a_ends
    a_cuts, b_cuts = np.flatnonzero(both) + 1, at[both] + 1
    a_cuts[1:] -= a_cuts[:-1].copy()
    b_cuts[1:] -= b_cuts[:-1].copy()
    return a_cuts, b_cuts


def linked(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs ``a << 32 | b`` of tokens that share a group, and how often each is linked."""
    single = (n_a == 1) & (n_b == 1)
    ones = a[np.repeat(single, n_a)] << 32 | b[np.repeat(single, n_b)]
    if single.all():
        return _totals(ones, np.ones(len(ones), np.int64))

    def of_groups(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct tokens of each larger group: the group, the token, its number."""
        group = np.repeat(np.flatnonzero(~single), sizes[~single])
        keys, numbers = _totals(group << 32 | ids[np.repeat(~single, sizes)], np.ones(len(group), np.int64))
        return keys >> 32, keys & 0xFFFFFFFF, numbers

    (a_group, x, x_times), (b_group, y, y_times) = of_groups(a, n_a), of_groups(b, n_b)
    first = np.searchsorted(b_group, a_group)
    partners = np.searchsorted(b_group, a_group, side="right") - first
    i = np.repeat(np.arange(len(x)), partners)
    j = np.arange(len(i)) + np.repeat(first - np.cumsum(partners) + partners, partners)
    keys, numbers = np.append(ones, x[i] << 32 | y[j]), np.append(np.ones(len(ones), np.int64), x_times[i] * y_times[j])
    return _totals(keys, numbers)


def _totals(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their numbers."""
    order = np.argsort(keys, kind="stable")
    keys, numbers = keys[order], numbers[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(numbers, first) if len(first) else numbers


_aligners: dict = {}


def aligner_of(first: TokenizerFile, second: TokenizerFile) -> Aligner:
    """The aligner of two files, built once in each Python worker."""
    if (first, second) not in _aligners:
        _aligners[first, second] = Aligner(first, second)
    return _aligners[first, second]


def align_tokens(
    docs: DataFrame, first: TokenizerFile, second: TokenizerFile, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: tokens, groups and links of both tokenizers, and how usual the links are.

    Columns: ``id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links`` (linked token
    occurrences), ``n_best`` (links to the token that most documents link with the first
    one, ties included), ``count_sum`` (documents that hold each link's pair, summed
    over links), ``groups_sha256`` (digest of the groups' ids, as ``1,2|3;4|5,6``; empty
    without tokens).

    Null and empty texts have no tokens, nor have texts that a tokenizer changes, such
    as those with the sign U+2581.  Rows with a repeated or null id count as documents
    of their own.  An empty table gives an empty result.
    """
    aligned = stored(_aligned(docs, first, second, id_col, text_col), "aligned")
    counted = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    # A token has no more partners than the other vocabulary has tokens.
    partners = Window.partitionBy(F.shiftrightunsigned("pair", 32))
    counts = stored(counted.select("pair", "n", (F.col("n") == F.max("n").over(partners)).alias("best")), "pair-counts")
    seen = stored(_with_frequent(aligned, frequent_pairs(counts)), "aligned-frequent")
    rare = seen.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("_")).select("row", "_.pairs", "_.links")
    rare = rare.join(counts, rare["pairs"] == counts["pair"]).groupBy("row")
    rare = rare.agg(F.sum(F.col("links") * F.col("n")).alias("more"), F.sum(F.when(F.col("best"), F.col("links"))).alias("more_best"))
    zero = F.lit(0).cast("long")
    return (
        aligned.drop("pairs", "links")
        .join(seen.select("row", "n_best", "count_sum"), "row")
        .join(rare, "row", "left")
        .select(
            "id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            (F.col("n_best") + F.coalesce("more_best", zero)).alias("n_best"),
            (F.col("count_sum") + F.coalesce("more", zero)).alias("count_sum"),
            "groups_sha256",
        )
    )


def _aligned(docs: DataFrame, first: TokenizerFile, second: TokenizerFile, id_col: str, text_col: str) -> DataFrame:
    """Every document's alignment, with its distinct pairs and their numbers of links."""

    def align(batches):
        aligner = aligner_of(first, second)
        for batch in batches:
            start, held, found = 0, 0, []
            for i, text in enumerate(batch.column(2), 1):
                found.append(aligner.document(text.as_py()))
                held += len(found[-1][-1])
                if held >= BLOCK or i == len(batch):
                    *sizes, digest, pairs, links = zip(*found)
                    ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                    lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (pairs, links)]
                    rows = batch.slice(start, i - start)
                    columns = [rows.column(0), rows.column(1), *(pa.array(s, pa.int64()) for s in sizes), pa.array(digest), *lists]
                    yield pa.RecordBatch.from_arrays(columns, names)
                    start, held, found = i, 0, []

    names = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"]
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"row long, id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, links array<long>"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(align, schema)


def frequent_pairs(counts: DataFrame, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At most ``most`` pairs with the highest counts: their keys in order, counts and whether they are best."""
    level = F.floor(F.log2("n") * 16)
    sizes = sorted(((r.level, r["count"]) for r in counts.groupBy(level.alias("level")).count().collect()), reverse=True)
    taken = [lvl for (lvl, _), total in zip(sizes, accumulate(n for _, n in sizes)) if total <= most]
    table = counts.where(level >= (taken[-1] if taken else 1 << 20)).toPandas().sort_values("pair")
    return table["pair"].to_numpy(np.int64), table["n"].to_numpy(np.int64), table["best"].to_numpy(bool)


def _with_frequent(aligned: DataFrame, frequent: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """Sums over every document's frequent pairs, and the pairs that are left."""
    table = aligned.sparkSession.sparkContext.broadcast(frequent)

    def look_up(batches):
        keys, counts, best = table.value
        for batch in batches:
            lists = batch.column(1)
            ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
            pairs, links = lists.flatten().to_numpy(), batch.column(2).flatten().to_numpy()
            at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
            known = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)

            def per_row(numbers):
                return np.diff(np.append(0, np.cumsum(numbers))[ends])

            sums = np.zeros((2, len(pairs)), np.int64)
            sums[0, known], sums[1, known] = (links[known] * best[at[known]]), links[known] * counts[at[known]]
            left = pa.array(np.append(0, np.cumsum(per_row(~known))), pa.int32())
            rest = [pa.ListArray.from_arrays(left, pa.array(x[~known])) for x in (pairs, links)]
            columns = [batch.column(0), pa.array(per_row(sums[0])), pa.array(per_row(sums[1])), *rest]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_best", "count_sum", "pairs", "links"])

    schema = "row long, n_best long, count_sum long, pairs array<long>, links array<long>"
    return aligned.select("row", "pairs", "links").mapInArrow(look_up, schema)
