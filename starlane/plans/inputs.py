"""The tables that every job reads from its input folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from starlane.operators.partitioning import spread
from starlane.plans import flights as fl


def read_legs(spark: SparkSession, folder: str, *more: Column) -> DataFrame:
    """The raw feed with its 110 columns in the feed's order, then ``more``, such as fields of Spark's ``_metadata``."""
    return spread(spark.read.parquet(f"{folder}/legs_raw.parquet").select(*fl.RAW_COLUMNS, *more))


def read_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/gazetteer.parquet")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/archives.parquet")
