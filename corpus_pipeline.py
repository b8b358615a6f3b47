"""Raw documents to token ids, in stages that can each be run and checked alone.

A stage is a function of ``(spark, docs, root)`` and returns a DataFrame. Each
result is written as Parquet and read back as the next stage's ``docs``. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm.bpe import encode_texts, tokenizer_file
from timberline.llm.decontaminate import find_benchmarks
from timberline.llm.near_duplicates import duplicate_classes
from timberline.llm.quality import LEAST_SCORE, score_quality
from timberline.llm.secrets import redact
from timberline.session import run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    whole = docs.select("text", F.struct(docs.columns).alias("row"))  # may hold a column named like the score
    return score_quality(whole).where(F.col("quality") >= LEAST_SCORE).select("row.*")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id."""
    kept = duplicate_classes(docs).where("doc_id <=> class_id").select(F.col("doc_id").alias("kept"))
    chosen = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept"]), "left_semi")
    return chosen.dropDuplicates(["doc_id", "text"])


def drop_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark question, also one with other numbers or names."""
    found = find_benchmarks(docs, spark.read.parquet(f"{root}/benchmark.parquet")).select(F.col("doc_id").alias("found"))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found"]), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets within texts; no document goes."""
    return redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Turn each text into its token ids."""
    return encode_texts(docs.drop("n_chars"), tokenizer_file("byte_bpe_50k.json")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmarks),
    ("secret scan", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
