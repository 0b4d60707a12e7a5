"""Batch jobs that apply each text operator to whole tables.

Every job takes the session and a folder with the tables ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm import (
    codebooks,
    decontamination,
    exact_copies,
    extraction,
    infilling,
    language,
    mixing,
    neighbours,
    sharding,
    simhash,
    toxicity,
    url_rules,
    warc,
)
from starlane.llm.tables import stored
from starlane.operators.keys import broadcast_if_small
from starlane.sources.storage import scratch_path

SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many of its words repeat a benchmark passage, and from how many items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, folder, "benchmark"), window=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that brings the sources to weights 3, 1, 2, repeating."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, max_copies=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by site rules and by what it redirects to or stands for."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    judged = url_rules.judge_pages(_table(spark, folder, "pages"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document in 40 shards of nearly equal size; equal texts share a shard."""
    placed = sharding.shard_slots(_table(spark, folder, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), words_per_shingle=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files and list what reading them back gives."""
    path = scratch_path(spark, "archives")
    pages = _table(spark, folder, "pages")
    warc.write_archives(pages, path, min_revisit_bytes=0)
    records = warc.reassembled(warc.read_segments(spark, path))
    kind = pages.schema["page_id"].dataType
    return records.select(
        warc.page_of(F.col("record_id")).cast(kind).alias("page_id"),
        "payload_bytes",
        F.regexp_replace("digest", "^sha1:", "").alias("payload_digest"),
        "record_type",
        warc.page_of(F.col("refers_to")).cast(kind).alias("refers_to"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    apart = language.held_out(F.col("doc_id"), 4, 2)
    centroids = language.fit_centroids(docs.where(~apart))
    found = language.identify_language(docs.select("doc_id", "text"), centroids)
    return found.select("doc_id", apart.alias("held_out"), F.col("language").alias("lang_pred"), F.col("similarity").alias("score"), "rejected")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    pages = extraction.extract_main_text(_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    apart = language.held_out(F.col("doc_id"), 3, 1)
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels.where(~apart))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", apart.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted")
    )


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one of them stays."""
    return exact_copies.equal_texts(_table(spark, folder, "documents"))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with checksums of the result and of what it restores to."""
    made = infilling.fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(infilling.restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of each vector in eight codebooks of 16 entries, its error and that of its label."""
    vectors = _table(spark, folder, "embeddings")
    books = codebooks.fit_codebooks(vectors)
    coded = stored(codebooks.encode(vectors, books).select("vec_id", "label", "codes", "error"), "vector-codes")
    by_label = broadcast_if_small(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.array_join(F.transform("codes", lambda code: F.lower(F.lpad(F.hex(code), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.lit(sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256"),
    )
