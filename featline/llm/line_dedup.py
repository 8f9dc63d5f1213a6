"""Removal of passages that earlier documents, or earlier parts of a document, hold already.

A passage is a run of whole lines with at least ``min_words`` words.  For every line,
the shortest passage that starts with it and the shortest one of several lines that ends
with it are looked at.  These windows cover every passage, from its first line to its last:

1. The smallest line hash of each window is a fingerprint (winnowing).  Equal passages
   contain an equal window and so share its fingerprint.
2. Fingerprints found in one place only are dropped; windows of the others are joined
   to the first place where the same fingerprint has the same lines around it.
3. All windows after the first are repeats, and repeats that overlap or touch grow
   together.  So all lines go that lie in any repeated passage, and no others.

No two places are compared with each other, so a passage in a third of all documents
costs a row for each, and not for each pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from featline.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
DOCUMENT = ["unknown", "id", "text_hash"]


def dedup_lines(
    docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text", into: str = "removed_lines"
) -> DataFrame:
    """Cut later repeats of passages out of the texts.

    Returns every row with all its columns, the text without its repeated runs, and
    their number of lines in ``into`` (which replaces a column of that name).  The
    first place by id, then text hash and line keeps its passage.  Lines are compared
    without white space at their ends; blank lines count as no words and go with the
    run around them.  Rows that repeat both id and text are one document and get equal
    results.  Null texts stay null, texts of fewer words stay as they are, and null ids
    come last.
    """
    runs = stored(repeated_runs(docs, min_words, id_col, text_col), "repeated-runs")
    whole = docs.select(F.struct("*").alias("row"), *_document(id_col, text_col))
    same = [whole[c].eqNullSafe(runs[c]) for c in DOCUMENT]
    lines = F.split(F.col("row").getField(text_col), "\n", -1)
    text = F.when(F.col("runs").isNull(), F.col("row").getField(text_col)).otherwise(
        F.array_join(_outside(lines, F.col("runs")), "\n")
    )
    removed = F.aggregate("runs", F.lit(0), lambda n, run: n + run["last"] - run["first"] + 1)
    return (
        whole.join(runs.hint("merge"), same, "left")  # the runs grow with the corpus, so they are never broadcast
        .select(F.col("row").withField(text_col, text).withField(into, F.coalesce(removed, F.lit(0))).alias("row"))
        .select("row.*")
    )


def repeated_runs(docs: DataFrame, min_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with later repeats, and the ``runs`` of lines (first, last) that they cover."""
    windows = stored(line_windows(docs, min_words, id_col, text_col), "line-windows")
    place = F.struct(*DOCUMENT, "fingerprint_line")
    common = windows.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b"))
    common = stored(common.where("a <> b").select("fingerprint"), "common-fingerprints")
    matched = windows.join(common, "fingerprint", "left_semi")
    first = matched.groupBy("content", "check").agg(F.min(F.struct(*DOCUMENT, "first", "last")).alias("origin"), F.count("*").alias("n"))
    first = stored(first.where("n > 1").drop("n"), "first-passages")

    # A window that overlaps the first one is no repeat of it.
    own = F.struct(*DOCUMENT) == F.struct(*(F.col("origin")[c].alias(c) for c in DOCUMENT))
    own = own | (F.col("id").isNull() & F.col("origin.id").isNull() & (F.col("text_hash") == F.col("origin.text_hash")))
    later = matched.join(first, ["content", "check"]).where(~(F.coalesce(own, F.lit(False)) & (F.col("first") <= F.col("origin.last"))))

    by_line = Window.partitionBy(*DOCUMENT).orderBy("first", "last")
    reached = F.max("last").over(by_line.rowsBetween(Window.unboundedPreceding, -1))
    return (
        later.select(*DOCUMENT, "first", "last")
        .withColumn("gap", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("gap").over(by_line.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*DOCUMENT, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy(*DOCUMENT)
        .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))
    )


def line_windows(docs: DataFrame, min_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shortest windows of at least ``min_words`` words from and up to every line, with their fingerprints.

    Those up to a line have two lines or more, so that two long lines which repeat together
    share a window, and the blank lines between them go too.
    """
    line = F.trim(F.col("line"), F.lit(" \t\r\f\u000b"))
    lines = (
        docs.select(*_document(id_col, text_col), F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("first", "line"))
        .select(
            *DOCUMENT,
            "first",
            F.regexp_count("line", F.lit(WORD)).alias("words"),
            F.xxhash64(line).alias("hash"),
            F.crc32(line).alias("crc"),
        )
        .where("words > 0")
    )
    in_order = Window.partitionBy(*DOCUMENT).orderBy("first")
    # In half words, a line of min_words or more counts just too little to be a window alone.
    halves = F.least(2 * F.col("words"), F.lit(2 * min_words - 1))
    onward = Window.partitionBy(*DOCUMENT).orderBy("start").rangeBetween(0, min_words - 1)
    back = Window.partitionBy(*DOCUMENT).orderBy("end").rangeBetween(1 - 2 * min_words, 0)
    # A window up to a line that is also the shortest from its first line on is looked at once.
    other = (F.sum("halves").over(back) >= 2 * min_words) & (F.sum("words").over(back) - F.col("words") >= min_words)
    return (
        lines.dropDuplicates([*DOCUMENT, "first"])
        .withColumn("halves", halves)
        .withColumn("start", F.sum("words").over(in_order) - F.col("words"))
        .withColumn("end", F.sum("halves").over(in_order))
        .select(
            *DOCUMENT,
            F.array(
                F.when(F.sum("words").over(onward) >= min_words, _window(onward)),
                F.when(other, _window(back)),
            ).alias("windows"),
        )
        .select(*DOCUMENT, F.explode("windows").alias("window"))
        .where("window is not null")
        .select(*DOCUMENT, "window.*")
    )


def _window(lines: WindowSpec) -> Column:
    """Place, fingerprint and content of a window of lines."""
    least = F.min(F.struct("hash", "first")).over(lines)
    return F.struct(
        F.min("first").over(lines).alias("first"),
        F.max("first").over(lines).alias("last"),
        least["hash"].alias("fingerprint"),
        least["first"].alias("fingerprint_line"),
        F.xxhash64(F.collect_list("hash").over(lines)).alias("content"),
        F.hash(F.collect_list("crc").over(lines)).alias("check"),
    )


def _document(id_col: str, text_col: str) -> list[Column]:
    """What tells documents apart and orders them: known ids first, then by id and text."""
    return [F.col(id_col).isNull().alias("unknown"), F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash")]


def _outside(lines: Column, runs: Column) -> Column:
    """The lines before, between and after the runs."""

    def between(i: Column) -> Column:
        begin = F.coalesce(F.get(runs, i - 1)["last"] + 1, F.lit(0))
        end = F.coalesce(F.get(runs, i)["first"], F.size(lines))
        return F.slice(lines, begin + 1, end - begin)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), between))
