"""How the rows of a table are dealt to its files."""

import glob

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starlane.operators.partitioning import cluster_by


def files_to_read(folder, **wanted):
    """The share of files whose statistics don't rule out the wanted ranges."""
    found = []
    for path in glob.glob(f"{folder}/*.parquet"):
        group = pq.ParquetFile(path).metadata.row_group(0)
        stats = {group.column(n).path_in_schema: group.column(n).statistics for n in range(group.num_columns)}
        found.append(all(stats[c].min <= high and stats[c].max >= low for c, (low, high) in wanted.items()))
    return np.mean(found), len(found)


def test_filters_on_any_column_skip_most_files(spark, scratch):
    # a hub is one end of a third of all legs
    airport = lambda seed: F.when(F.rand(seed) < 0.33, 500).otherwise((F.rand(seed + 1) * 60_000).cast("int"))
    legs = spark.range(200_000).select("id", (F.rand(1) * 7671 + 1).cast("int").alias("day"), airport(2).alias("origin"), airport(4).alias("target"))
    legs = legs.withColumn("origin", F.when(F.col("id") % 1000 != 0, F.col("origin"))).persist()
    cluster_by(legs, ("day", "origin", "target"), rows_per_file=1000).write.parquet(f"{scratch}/legs")
    stored = spark.read.parquet(f"{scratch}/legs")
    assert stored.count() == 200_000 and stored.exceptAll(legs).count() == 0
    share, files = files_to_read(f"{scratch}/legs", day=(3000, 3365), origin=(20_000, 20_000))
    assert files > 100 and share < 0.1
    assert files_to_read(f"{scratch}/legs", day=(3000, 3365))[0] < 0.3 and files_to_read(f"{scratch}/legs", target=(20_000, 20_000))[0] < 0.3


def test_small_and_empty_tables_have_one_file(spark, scratch):
    rows = spark.createDataFrame([(1, None), (2, 5), (None, None)], "a int, b int")
    for n, table in enumerate((rows, rows.limit(0))):
        cluster_by(table, ("a", "b")).write.parquet(f"{scratch}/{n}")
        assert sorted(map(repr, spark.read.schema(rows.schema).parquet(f"{scratch}/{n}").collect())) == sorted(map(repr, table.collect()))


def test_few_rows_of_a_large_table_are_found_by_many_tasks(spark):
    rows = spark.range(0, 80_000, 1, 8).where("id % 1000 = 0").select("id", F.spark_partition_id().alias("task"))
    laid = cluster_by(rows, ("id",))
    assert laid.rdd.getNumPartitions() == 1
    assert {r.task for r in laid.collect()} == set(range(8))
