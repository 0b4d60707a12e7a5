"""Serving the warehouse: catalog tables, views and text exports.

``register_serving_catalog`` exposes a written warehouse by name;
``dimension_csv_roundtrip`` writes dimensions as comma-separated text with a
header (what spreadsheet users and external SQL engines read) and reads them
back typed, restoring empty strings that the CSV reader turns into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlane.plans import flights as fl
from starlane.plans import loads
from starlane.plans.inputs import read_gazetteer, read_legs
from starlane.sources.catalog import register_external_tables, register_views
from starlane.sources.feed import read_dimension
from starlane.sources.storage import scratch_path
from starlane.sources.tables import write_table

def register_serving_catalog(spark: SparkSession, root: str, db: str, view_db: str) -> DataFrame:
    """Register the six tables under ``root`` and their views; return
    ``view_name, columns, rows`` per view."""
    register_external_tables(spark, db, root, fl.TABLES)
    register_views(spark, db, view_db, fl.TABLES)
    out = None
    for name in fl.TABLES:
        view = spark.table(f"`{view_db}`.`{name}`")
        part = view.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("view_name"), F.lit(len(view.columns)).cast("int").alias("columns"), "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def register_serving_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, then expose it as catalog tables and pass-through views."""
    root = scratch_path(spark, "warehouse")
    loads.build_star_schema(spark, read_legs(spark, folder), read_gazetteer(spark, folder), root)
    suffix = root.rsplit("-", 1)[-1]
    register_serving_catalog(spark, root, f"flights_dw_{suffix}", f"flights_views_{suffix}")
    # registering again is a no-op; the second call's counts are returned
    return register_serving_catalog(spark, root, f"flights_dw_{suffix}", f"flights_views_{suffix}")


def write_csv(df: DataFrame, path: str) -> None:
    write_table(df, path, "csv")


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV table with its declared schema; empty strings come back as ''."""
    return read_dimension(spark, path, schema, "csv")


def dimension_csv_roundtrip(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each table as CSV under ``root`` and read it back typed."""
    back = {}
    for name, df in tables.items():
        write_csv(df, f"{root}/{name}")
        back[name] = read_csv_typed(spark, f"{root}/{name}", df.schema)
    return back


def dimension_csv_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip every dimension through CSV; return the airport table as read back."""
    raw = read_legs(spark, folder)
    root = scratch_path(spark, "csv")
    stored = loads.write_dimensions(spark, raw, read_gazetteer(spark, folder), f"{root}/parquet")
    stored["dim_datas"] = loads.write_calendar(spark, f"{root}/parquet")
    back = dimension_csv_roundtrip(spark, stored, f"{root}/csv")
    return back["dim_aerodromos"]
