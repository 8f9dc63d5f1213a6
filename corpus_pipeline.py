"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that the one
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featline.llm import language_id, line_dedup, mixing, packing, simhash
from featline.llm.jobs import CONTEXT, END_ID, held_out, tokenizer_file
from featline.llm.storage import stored
from featline.sources.tables import read_table


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keyed(docs: DataFrame) -> DataFrame:
    """Every document as one value ``row``, whatever its columns are called, beside the keys that results are joined by."""
    return docs.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("key"), F.xxhash64("text").alias("hash"), F.col("source").alias("group")
    )


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and those without a letter.

    This holds too if no document has a label from which a language could be learned.
    """
    model = language_id.train(docs.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    into = unused(docs, "language")
    found = language_id.identify(docs, model, into=into)
    return found.where(F.col(into)["lang"] != language_id.UNDETERMINED).select(docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; a document may be left without text."""
    cut = line_dedup.dedup_lines(docs, into=unused(docs, "removed"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def unlike_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    kept = simhash.near_duplicates(docs).where("kept").select("id", "text_hash").distinct()
    rows = keyed(docs)
    found = rows.join(kept, rows.key.eqNullSafe(kept.id) & (rows.hash == kept.text_hash), "left_semi")
    nth = F.row_number().over(Window.partitionBy("key", "hash").orderBy("key"))
    return found.withColumn("nth", nth).where("nth = 1").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources share the corpus by weight.

    Rows that repeat id, text and source divide their copies evenly among them.
    """
    mixed = mixing.mix_sources(docs).select("id", "text_hash", F.col("source").alias("from"), "copies")
    mixed = mixed.groupBy("id", "text_hash", "from").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows")).where("copies > 0")
    nth = F.row_number().over(Window.partitionBy("key", "hash", "group").orderBy("key"))
    rows = keyed(docs).withColumn("nth", nth)
    same = rows.key.eqNullSafe(mixed.id) & (rows.hash == mixed.text_hash) & rows.group.eqNullSafe(mixed["from"])
    # The nth of the rows takes every copy whose number leaves n when divided by the rows.
    own = F.explode(F.sequence(F.col("nth").cast("long"), F.col("copies"), F.col("rows")))
    return rows.join(mixed, same).where("nth <= copies").withColumn("copy", own).select("row.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_file(), END_ID, CONTEXT).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("line_dedup", unrepeated_lines),
    ("near_duplicates", unlike_documents),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each result written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
