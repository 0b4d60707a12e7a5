"""Reading delivered files: delimited monthly text and zip archives on disk."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructField, StructType, StringType, DoubleType, IntegerType

from starlane.plans import flights as fl
from starlane.sources.archives import read_archive_rows
from starlane.sources.feed import read_archives, read_dimension, read_raw

SMALL = StructType([StructField(c, StringType(), True) for c in ("id_basica", "nm_empresa", "ds_modelo")])


def _write(path, text):
    with open(path, "wb") as f:
        f.write(text.encode("iso-8859-1"))


def test_read_raw_keeps_accents_quotes_and_skips_header(spark, scratch):
    # made-up rows for the test: an accented city, a quoted field holding ';' and '"'
    _write(f"{scratch}/a.csv", 'id_basica;nm_empresa;ds_modelo\r\n1;São Voo;"A;B ""x"""\r\n2;;\r\n')
    _write(f"{scratch}/b.csv", "id_basica;nm_empresa;ds_modelo\r\n")
    rows = sorted(tuple(r) for r in read_raw(spark, scratch, SMALL).collect())
    assert rows == [("1", "São Voo", 'A;B "x"'), ("2", None, None)]


def test_read_raw_rejects_reordered_header(spark, scratch):
    _write(f"{scratch}/a.csv", "nm_empresa;id_basica;ds_modelo\r\nx;1;y\r\n")
    with pytest.raises(Exception):
        read_raw(spark, scratch, SMALL).collect()


def test_read_raw_as_stream(spark, scratch):
    _write(f"{scratch}/a.csv", "id_basica;nm_empresa;ds_modelo\r\n1;Çabi;m\r\n")
    q = read_raw(spark, scratch, SMALL, streaming=True).writeStream.format("memory").queryName("raw_feed_test").start()
    q.processAllAvailable()
    q.stop()
    assert [tuple(r) for r in spark.table("raw_feed_test").collect()] == [("1", "Çabi", "m")]


def test_read_archives_from_landing_folder(spark, data_root, scratch):
    table = pq.read_table(f"{data_root}/sf0.01/archives.parquet").to_pylist()
    for row in table:
        path = f"{scratch}{row['path']}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(row["content"])
    from_disk = read_archives(spark, f"{scratch}/landing", fl.RAW_SCHEMA).drop("path")
    from_table = read_archive_rows(spark.read.parquet(f"{data_root}/sf0.01/archives.parquet"), fl.RAW_SCHEMA).drop("path")
    assert from_disk.exceptAll(from_table).count() == 0 and from_table.exceptAll(from_disk).count() == 0
    assert from_disk.count() == from_table.count() > 0


def test_read_dimension_restores_defaults(spark, scratch):
    schema = StructType([StructField("id", IntegerType()), StructField("sigla_uf", StringType()), StructField("latitude", DoubleType())])
    df = spark.createDataFrame([(1, "", None), (2, "SP", -23.5)], schema)
    df.write.option("header", True).option("escape", '"').csv(f"{scratch}/dim")
    back = sorted(tuple(r) for r in read_dimension(spark, f"{scratch}/dim", schema).collect())
    assert back == [(1, "", None), (2, "SP", -23.5)]
