"""Writing and reading warehouse tables (Parquet by default, CSV on request)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from starlane.sources.storage import path_exists, table_complete

# Headed, RFC 4180 quoting, UTF-8, and outer blanks kept: the feed's names carry them.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=()) -> None:
    """Overwrite a static table; CSV gets a header line."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_if_absent(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write only when no finished table exists at ``path``; a finished one is
    left untouched, while the remains of a failed write are replaced."""
    if not table_complete(df.sparkSession, path):
        write_table(df, path, fmt)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.load(path)
