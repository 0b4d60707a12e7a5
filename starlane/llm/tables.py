"""Helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlane.sources.storage import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps read the finished files, so a lost executor costs a re-read
    and not the work behind them, and Spark knows the table's real size.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` less the columns whose names a result is about to use, in any letter case."""
    taken = {c.lower() for c in columns}
    return df.select(*[f"`{c}`" for c in df.columns if c.lower() not in taken])


def sampled_ids(rows: DataFrame, id_col: str, group_col: str, limit: int) -> DataFrame:
    """``(_id, _group)`` of at most ``limit`` rows of each group, those whose ids have the smallest hashes.

    A group is first thinned in 64 parts, so that none of its size meets in one task.
    """
    drawn = rows.select(F.col(id_col).alias("_id"), F.col(group_col).alias("_group"), F.xxhash64(id_col).alias("_hash"))
    drawn = drawn.where(F.col("_id").isNotNull() & F.col("_group").isNotNull()).withColumn("_part", F.pmod("_hash", F.lit(64)))
    for keys in (["_group", "_part"], ["_group"]):
        order = Window.partitionBy(*keys).orderBy("_hash", "_id")
        drawn = drawn.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= limit)
    return drawn.select("_id", "_group").distinct()
