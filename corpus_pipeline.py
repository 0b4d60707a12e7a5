"""Turn a table of documents into deduplicated, decontaminated, mixed and sharded training data.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which ``run``
writes and hands on to the next one.  ``folder`` holds the tables that stages
need beside the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm import decontamination, language, mixing, sharding, simhash
from starlane.llm.tables import stored


def _packed(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, so that no column of a table meets one that an operator adds."""
    return docs.select(F.struct("*").alias("_row"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, or unlike every language that the labelled ones have."""
    centroids = language.fit_centroids(docs)
    found = language.identify_language(_packed(docs), centroids, min_similarity=None)
    return found.where(~F.col("rejected")).select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id."""
    return simhash.one_of_each(docs, words_per_shingle=4, max_distance=4)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; documents with nothing else go."""
    found = decontamination.find_passages(_packed(docs), spark.read.parquet(f"{folder}/benchmark.parquet"), window=10)
    text = decontamination.text_without(F.col("text"), F.col("spans"))
    cut = found.select("_row", "spans", text.alias("text")).where((F.size("spans") == 0) | (F.trim("text") != ""))
    changed = F.col("_row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(F.when(F.size("spans") > 0, changed).otherwise(F.col("_row")).alias("_row")).select("_row.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target sizes."""
    return mixing.repeated(docs, mixing.mix_sources(docs, weights=(3, 1, 2), share=1.5, max_copies=2))


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of each document."""
    return sharding.assign_shards(docs, shards=40)


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("mixing", mix_by_source),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; what each one keeps is written to shared storage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
