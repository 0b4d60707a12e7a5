"""Jobs over delivered archives: inventory, landing by month and airline merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.operators.columns import normalize
from starlane.plans import flights as fl
from starlane.plans import warehouse as wh
from starlane.plans.inputs import read_archives, read_gazetteer, read_legs
from starlane.plans.loads import insert_members, write_calendar, write_dimensions
from starlane.sources.archives import (
    archive_inventory,
    inspect_archives,
    land_months,
    latest_deliveries,
    mark_superseded,
    split_lines,
    unpack_archives,
)
from starlane.sources.feed import RAW_OPTIONS
from starlane.sources.storage import cut_lineage, list_folders, scratch_path
from starlane.sources.tables import read_if_present, read_table, write_table
from starlane.spec import TableSpec

HEADER = ";".join(fl.RAW_COLUMNS)


def inventory(archives: DataFrame) -> DataFrame:
    return archive_inventory(archives, HEADER)


def archive_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered archive with month, delivery number, readability and line counts."""
    return inventory(read_archives(spark, folder))


def unpacked(archives: DataFrame) -> DataFrame:
    """The lines of ``archives``, unzipped once into shared storage."""
    spark, lines = archives.sparkSession, unpack_archives(archives)
    path = scratch_path(spark, "lines")
    write_table(lines, path)
    return read_table(spark, path, schema=lines.schema)


def _latest_of(archives: DataFrame, lines: DataFrame) -> DataFrame:
    return latest_deliveries(mark_superseded(inspect_archives(archives, HEADER, lines)))


def rows_of(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """The data rows of the archives in ``chosen``, a table with a row for each ``path``."""
    return split_lines(lines.join(F.broadcast(chosen.select("path")), "path", "left_semi"), fl.RAW_SCHEMA)


def landed_rows(archives: DataFrame) -> DataFrame:
    """Per month, the data rows of its latest readable delivery, tagged with
    ``year``, ``month``, the archive ``path`` and the ``line_number``."""
    lines = unpacked(archives)
    return rows_of(lines, _latest_of(archives, lines))


def land_monthly_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Land every month's latest readable delivery as raw rows partitioned by
    year and month (re-landing a month replaces only that month); return the
    landed table."""
    path = f"{scratch_path(spark, 'raw_zone')}/basica"
    rows = landed_rows(read_archives(spark, folder)).select(*fl.RAW_COLUMNS, "year", "month")
    land_months(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*fl.RAW_COLUMNS, "year", "month")


# ---- insert-only merge of deliveries ---------------------------------------

DELIVERY_NAME = r"basica([0-9]{4})-([0-9]{2})"


def delivery_rank(name: F.Column) -> F.Column:
    """Sort key of a delivery file name: by year and month in the name, a
    ``_retificado`` restatement after the plain file, names without a
    year-month last."""
    y = F.regexp_extract(name, DELIVERY_NAME, 1)
    m = F.regexp_extract(name, DELIVERY_NAME, 2)
    return F.struct(
        (y == "").alias("undated"),
        F.when(y != "", y.cast("int")).alias("year"),
        F.when(m != "", m.cast("int")).alias("month"),
        name.contains("_retificado").alias("restated"),
        name.alias("name"),
    )


def merge_in_delivery_order(rows: DataFrame, key: str = "id", delivery: str = "nome_arquivo") -> DataFrame:
    """The table that insert-only merges of every delivery, in order, produce.

    Merging deliveries one by one, where a key is inserted by the first
    delivery carrying it and never changed, leaves each key with a row of its
    earliest delivery.  That is one aggregation: the least row by (delivery
    rank, attributes) per key, with no loop over deliveries.
    """
    attrs = [c for c in rows.columns if c not in (key, delivery)]
    best = F.min(F.struct(delivery_rank(F.col(delivery)).alias("_rank"), *[F.col(c) for c in attrs])).alias("_b")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"_b.{c}").alias(c) for c in attrs])


def merge_airlines(raw: DataFrame, path: str) -> DataFrame:
    """Merge the airlines of all deliveries in ``raw``, in order, into the table at
    ``path``; airlines that it has stay as they are."""
    spec = TableSpec(
        "airlines_by_delivery",
        allow=(*fl.AIRLINES.allow, "nm_arquivo"),
        deny=fl.AIRLINES.deny,
        strip=fl.AIRLINES.allow,
    )
    rows = normalize(raw, spec, fl.CONVENTION)
    merged = merge_in_delivery_order(rows, "id", "nome_arquivo")
    return insert_members(merged, path)


def merge_new_airlines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Airline dimension after merging every monthly delivery in order, insert-only."""
    return merge_airlines(read_legs(spark, folder), f"{scratch_path(spark, 'merged_airlines')}/dim_empresas")


# ---- landing as text

def land_month_files(spark: SparkSession, archives: DataFrame, root: str) -> DataFrame:
    """Land each month's latest readable delivery as one text file; return those deliveries.

    Files are as delivered: ``;``-separated ISO-8859-1 with a header line.  A
    delivery has a folder of its own under ``root``, named by month, archive and
    landing time.  It appears when the write has finished, so a delivery that is
    there isn't landed again.  One without data lines has no file.
    """
    lines = unpacked(archives)
    latest = _latest_of(archives, lines).select(
        "path", "data_lines", "year", "month",
        F.regexp_extract("path", r"([^/]+?)(\.zip)?$", 1).alias("archive"),
        F.date_format("landed_at", "'t'yyyyMMddHHmmssSSSSSS").alias("landed"),
    )
    folder = F.concat_ws("/", F.concat(F.lit("archive="), "archive"), F.concat(F.lit("landed="), "landed"))
    there = [found.partition("/archive=")[2] for found in list_folders(spark, f"{root}/year=*/month=*/archive=*/landed=*")]
    latest = cut_lineage(latest.withColumn("folder", folder))
    new = latest.where(~F.col("folder").isin([f"archive={found}" for found in there])) if there else latest
    rows = rows_of(lines, new).join(F.broadcast(new.select("path", "archive", "landed")), "path")
    one_file_each = rows.repartition("year", "month").sortWithinPartitions("year", "month", "line_number")
    (
        one_file_each.select(*fl.RAW_COLUMNS, "year", "month", "archive", "landed")
        .write.mode("append").partitionBy("year", "month", "archive", "landed").options(**RAW_OPTIONS).csv(root)
    )
    return latest
