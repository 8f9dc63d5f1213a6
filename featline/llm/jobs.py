"""Ready-made jobs of the corpus operators: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featline.llm import (
    embedding_dups,
    language_id,
    line_dedup,
    manifest,
    mixing,
    packing,
    sharding,
    simhash,
    text_fingerprints,
    toxicity,
)
from featline.llm.token_alignment import align_tokens
from featline.llm.token_counts import token_counts
from featline.llm.tokenizer import TokenizerFile
from featline.llm.url_filter import Rule, filter_urls
from featline.session import shared_dir
from featline.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_ID = 2
CONTEXT = 1024
TOKEN_LIMIT = 512
SHARDS = 40

SITE_RULES = [
    Rule.site("org/", "allow"),
    Rule.site("example.org/es/", "block"),
    Rule.site("example.org/en/1", "block"),
    Rule.site("com/fr/", "allow"),
    Rule.site("com/de/", "block"),
]
UNWANTED_WORDS = ["ads", "adult", "bets", "casino", "pills", "poker", "porn", "spam", "viagra"]
WORD_RULES = [Rule(word, f"^{word}^", "block") for word in UNWANTED_WORDS]


def tokenizer_file(name: str = TOKENIZER) -> TokenizerFile:
    """A tokenizer, the byte-level one by default, in the folder that ``TOKENIZER_DIR`` names."""
    return TokenizerFile.read(os.path.join(os.environ["TOKENIZER_DIR"], name))


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that come earlier in the corpus."""
    docs = line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "text", "removed_lines")


def embedding_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label whose cosine is 0.98 or more."""
    found = embedding_dups.near_duplicates(read_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for every page's URL: by its site, else by unwanted words in the address."""
    pages = filter_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES + WORD_RULES)
    by_site = F.col("judged.rank") == 1
    return pages.select(
        "page_id",
        "judged.host",
        "judged.path",
        F.when(by_site, F.col("judged.rule")).alias("rule"),
        "judged.verdict",
        F.when(~by_site, F.col("judged.rule")).alias("word"),
    )


def token_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the limit.

    Each run starts a cache of its own; give ``token_counts`` a lasting folder to
    carry counts over to later deliveries.
    """
    cache = f"{shared_dir(spark).rstrip('/')}/corpus-tables/token-cache-{uuid.uuid4().hex}"
    counts = token_counts(read_table(spark, data_dir, "documents"), tokenizer_file(), cache)
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(), END_ID, CONTEXT)
    return packed.withColumnRenamed("id", "doc_id")


def simhash_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"), "kept")


def fingerprint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase fingerprints of all documents, and how far they follow an edit of half the text."""
    return text_fingerprints.fingerprint_edits(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def held_out(doc_id: str = "doc_id"):
    """A third of the ids, chosen by checksum, from which no model learns."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, by a model trained on the labels of those not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language_id.identify(docs, language_id.train(docs.where(~held_out())))
    return found.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.share").alias("score"),
        F.col("language.languages").alias("languages"),
    )


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mixture of all sources by weights 1, 2 and 3 takes from every document."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into 40 shards of equal counts."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual their links are."""
    docs = read_table(spark, data_dir, "documents")
    return align_tokens(docs, tokenizer_file(), tokenizer_file(PIECE_TOKENIZER)).withColumnRenamed("id", "doc_id")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from four fifths of the labelled ids."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.terms").alias("terms"),
    )


def manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked against texts of which half lost their line breaks."""
    text, values = F.col("text"), ["doc_id", "source", "lang", "n_chars"]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    found = F.when(tampered, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)
    leaves = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", manifest.row_digest(*values, text).alias("leaf"), manifest.row_digest(*values, found).alias("found")
    )
    proved = manifest.prove(leaves, "source", "doc_id", "leaf")
    proved = proved.withColumn("folded_root", manifest.folded(F.col("found"), F.col("proof")))
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
