"""The document pipeline on tables that the test builds."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_take_effect(spark, scratch):
    body = " ".join(f"the{i} word{i}" for i in range(60))
    passage = " ".join(f"secret{i}" for i in range(12))
    rows = [(i, f"{body} number{i} and {i * i} more of it", "en", f"s{i % 3}", 0, "x") for i in range(0, 60, 20)]
    rows += [(i, " ".join(f"term{(i * 7919 + j * j * i) % 5003}x" for j in range(40)), "en", f"s{i % 3}", 0, "x") for i in range(100, 140)]
    rows += [(200, f"{rows[-1][1]} of {passage}, the end", "en", None, 0, "x"), (201, passage, "en", None, 0, "x"), (202, None, "en", "s1", 0, "x"), (203, "?!", None, "s1", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, spans string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, scratch)
        assert kept.dtypes == docs.dtypes, name
        if name == "language":
            assert {r.doc_id for r in before.join(kept, "doc_id", "left_anti").collect()} == {202, 203}
        if name == "decontamination":
            assert kept.where(F.col("text").contains("secret")).count() == 0
            assert {r.doc_id for r in before.join(kept, "doc_id", "left_anti").collect()} == {201}
    done = corpus_pipeline.run(spark, scratch)
    assert done.columns == [*docs.columns, "shard"] and done.where("shard between 0 and 39").count() == kept.count() > 40


def test_columns_of_any_name_pass_every_stage(spark, scratch):
    rows = [(i, " ".join(f"the{i * j % 97} end{j}" for j in range(30)), "en", f"s{i % 2}", i, i + 1, str(i), "x", i) for i in range(40)]
    schema = "doc_id long, text string, lang string, source string, _id long, _cell long, _copy string, _row string, _hash int"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "the0 end0 " * 5)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, scratch)
        assert kept.drop("shard").dtypes == docs.dtypes, name
        assert all((r._id, r._cell, r._copy, r._row, r._hash) == (r.doc_id, r.doc_id + 1, str(r.doc_id), "x", r.doc_id) for r in kept.collect())
    assert kept.count()


def test_unlabelled_languages_go_and_short_texts_stay(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    draw = random.Random(1)
    # Made up for the test: long texts in languages without labels, and short ones in languages with them
    chinese = ["".join(chr(draw.randrange(0x4E00, 0x5A00)) for _ in range(n)) for n in (100, 400, 2000)]
    unknown = [" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n)) for n in (100, 400, 2000)]
    finnish = ["Kaupungin historia alkaa vuodesta, jolloin kuningas perusti sinne uuden kauppapaikan. " * n for n in (1, 30)]
    short = ["The end of the day.", "Das ist nicht der Weg.", "A.", "A.\nAll rights reserved.", "To be. " * 500]
    rows = [(-1 - n, text, None) for n, text in enumerate([*short, *chinese, *unknown, *finnish])]
    found = corpus_pipeline.keep_known_languages(spark, docs.unionByName(spark.createDataFrame(rows, docs.schema)), "")
    assert {r.doc_id for r in found.where("doc_id < 0").collect()} == {-1 - n for n in range(len(short))}
    assert found.where("doc_id >= 0").count() == docs.where("text rlike '[a-zA-Z]'").count()


def test_pipeline_accepts_empty_tables(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
