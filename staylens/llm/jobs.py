"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.tables import table_path
from .bpe_count import count_tokens
from .decontaminate import find_passages
from .language_id import identify_languages
from .language_model import score_texts
from .license_scan import license_finds, license_labels
from .manifest import build_manifest, folded, proof_digest, prove_rows, row_digest
from .mixing import mix
from .near_vectors import near_vectors
from .ngram_join import ngram_groups
from .surrogates import replace_personal_data
from .topics import with_topics
from .url_rules import UNWANTED, judge_urls, site_rule
from .warc import read_archives, write_archives
from .whitening import whiten

SURROGATE_KEY = "spark.staylens.surrogates.key"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return ngram_groups(_table(spark, data_dir, "documents"), size=4, percent=85)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and in tokens of a public vocabulary."""
    return count_tokens(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document, learned from six in seven of them."""
    return score_texts(_table(spark, data_dir, "documents"), F.expr("crc32(string(doc_id)) % 7 <> 2"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors(_table(spark, data_dir, "embeddings"), 0.95)


#: What is known about single sites.
SITE_RULES = [
    site_rule("net", "/", "block"),
    site_rule("example.net", "/en/", "allow"),
    site_rule("example.com", "/de/", "block"),
    site_rule("org", "/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may enter the corpus, by their URL."""
    return judge_urls(_table(spark, data_dir, "pages"), SITE_RULES + UNWANTED)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain passages of the benchmark."""
    return find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three in four of them."""
    held_out = F.expr("crc32(string(doc_id)) % 4 = 2")
    docs = _table(spark, data_dir, "documents")
    return (identify_languages(docs, ~held_out)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, repeated content once, and list what the archives hold."""
    folder = run_path(spark, "archives")
    write_archives(_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced.

    ``spark.staylens.surrogates.key`` holds the secret key if several runs are to give
    the same surrogates; without it, a key is drawn for this run and forgotten.
    """
    return replace_personal_data(_table(spark, data_dir, "documents"), spark.conf.get(SURROGATE_KEY, secrets.token_hex(32)))


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to train on so that no source, language or topic dominates."""
    return mix(with_topics(_table(spark, data_dir, "documents")), ["source", "lang", "topic"])


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document against one digest of the whole table.

    As an audit of the proofs, one document in three is presented with its capital
    letters lower-cased; such a text must no longer lead to the root.
    """
    def digest(text: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaves = _table(spark, data_dir, "documents").select(
        F.col("lang").alias("tree"), "doc_id", digest(F.col("text")).alias("digest"),
        F.when(F.expr("crc32(string(doc_id)) % 3 = 0"), digest(lowered)).alias("presented"))
    manifest = build_manifest(leaves, ["doc_id"], run_path(spark, "manifests"))
    proved = prove_rows(manifest).withColumn("root", F.lit(manifest.root).cast("string"))
    return (proved.withColumn("folded_root", folded(F.coalesce("presented", "digest"), F.col("proof")))
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen uncorrelated components of every embedding."""
    return whiten(_table(spark, data_dir, "embeddings"), components=16)


#: Exact notices whose every place is reported.
NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return license_labels(license_finds(_table(spark, data_dir, "documents"), NOTICES))
