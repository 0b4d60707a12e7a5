"""Expose written tables through the session catalog.

``register_external_tables`` creates one catalog table per folder (Parquet,
or CSV read with a declared schema and a header), and ``register_views``
puts one pass-through view per table in a second namespace, the names SQL
users and dashboards query.  Both are idempotent: running them again leaves
the catalog as it was.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starlane.functions.parsing import quote


def _ddl(schema: StructType) -> str:
    return ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def register_external_tables(
    spark: SparkSession,
    db: str,
    root: str,
    names,
    fmt: str = "parquet",
    schemas: dict[str, StructType] | None = None,
) -> None:
    """One catalog table ``db.name`` over the files at ``root/name`` for each name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(db)}")
    for name in names:
        table = f"{quote(db)}.{quote(name)}"
        if spark.catalog.tableExists(f"{db}.{name}") and _location(spark, table) != _qualified(spark, f"{root}/{name}"):
            # registered over another folder before: dropping an external table keeps its files
            spark.sql(f"DROP TABLE {table}")
        location = f"{root}/{name}".replace("'", "\\'")
        declared = bool(schemas and name in schemas)
        columns = f"({_ddl(schemas[name])})" if declared else ""
        options = ""
        if fmt == "csv":
            # a declared schema is used as given; otherwise types are inferred from the files
            infer = "" if declared else ", inferSchema 'true'"
            options = f"OPTIONS (header 'true', escape '\"'{infer})"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {columns} USING {fmt} {options} LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {table}")


def _location(spark: SparkSession, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").select("data_type").take(1)
    return rows[0][0].rstrip("/") if rows else None


def _qualified(spark: SparkSession, path: str) -> str:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hadoop_path).toString()).rstrip("/")


def register_views(spark: SparkSession, db: str, view_db: str, names) -> None:
    """One ``SELECT *`` view per table of ``db``, in namespace ``view_db``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(view_db)}")
    for name in names:
        spark.sql(f"CREATE OR REPLACE VIEW {quote(view_db)}.{quote(name)} AS SELECT * FROM {quote(db)}.{quote(name)}")
