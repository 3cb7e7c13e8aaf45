"""Turn raw documents into a clean, de-duplicated and balanced training corpus.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with the columns they came with; the last one adds why a document was drawn.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.decontaminate import find_passages
from staylens.llm.jobs import SURROGATE_KEY
from staylens.llm.language_id import UNDETERMINED, identify_languages
from staylens.llm.mixing import mix
from staylens.llm.ngram_join import ngram_groups
from staylens.llm.row_filter import without
from staylens.llm.surrogates import replace_personal_data
from staylens.llm.topics import with_topics
from staylens.session import cut_lineage, run_path


def keep_readable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: null, empty or without letters.

    In a corpus without any language label nothing can be recognised, so only such
    documents go there, too.  Documents without an id stay, here and in the next
    three stages; of an id that repeats, all rows go or stay together.
    """
    wordless = docs.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"\p{L}")).select("doc_id")
    rejected = identify_languages(docs, F.lit(True)).where(F.col("lang_pred") == UNDETERMINED).select("doc_id")
    return without(docs, "doc_id", cut_lineage(rejected.join(wordless, "doc_id", "left_semi").distinct()))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share 80% of their five-word shingles, keep the smallest id.

    Repeated rows, alike in id and text, are kept once.
    """
    copies = ngram_groups(docs, size=5, percent=80).where("doc_id <> component_id").select("doc_id")
    kept = without(docs, "doc_id", cut_lineage(copies.distinct()))
    repeated = cut_lineage(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, "doc_id", "left_semi").withColumn("_digest", F.sha2("text", 256))
    return without(kept, "doc_id", repeated).unionByName(again.dropDuplicates(["doc_id", "_digest"]).drop("_digest"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    leaks = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id")
    return without(docs, "doc_id", cut_lineage(leaks.distinct()))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in all texts.

    Without a configured key, one is drawn for this run and forgotten, so nobody can
    undo the replacements.
    """
    columns = docs.columns
    return replace_personal_data(docs, spark.conf.get(SURROGATE_KEY, secrets.token_hex(32))).select(*columns)


def balance(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that no source, language or topic dominates.

    Adds ``topic`` and ``probability``, in place of columns of that name.  Documents
    without an id share one draw.
    """
    chosen = (mix(with_topics(docs), ["source", "lang", "topic"]).where("drawn")
              .select(F.col("doc_id").alias("_drawn"), "topic", "probability").dropDuplicates(["_drawn"]))
    return docs.drop("topic", "probability").join(chosen, F.col("doc_id").eqNullSafe(F.col("_drawn"))).drop("_drawn")


STAGES = [
    ("language", keep_readable),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", hide_personal_data),
    ("mixing", balance),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Each stage's result is written below the shared storage root and read again,
    so a lost executor never sets the run back by more than a stage.
    """
    folder = run_path(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
