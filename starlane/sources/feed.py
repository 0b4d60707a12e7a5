"""Reading the raw feed and written dimensions from delimited text.

``read_raw`` scans monthly files as delivered: ``;``-separated, ISO-8859-1,
one header line, every column a string, bound to a fixed schema.  The header
is checked against the schema (``enforceSchema`` off), so a file with
reordered columns fails instead of shifting values.  ``read_archives`` lists
zip archives in a landing folder as a binary-file DataFrame and unpacks them
to the same rows.  ``read_dimension`` reads a dimension written as headed
CSV back with its declared schema, restoring the empty strings that the CSV
reader turns into nulls while leaving missing numbers (coordinates) null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starlane.sources.archives import read_archive_rows
from starlane.sources.tables import CSV_OPTIONS

RAW_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_raw(spark: SparkSession, path: str, schema: StructType, streaming: bool = False, options: dict | None = None) -> DataFrame:
    """Monthly feed files under ``path`` as all-string rows (batch or stream)."""
    opts = {**RAW_OPTIONS, **(options or {})}
    reader = spark.readStream if streaming else spark.read
    return reader.options(**opts).schema(schema).csv(path)


def read_archives(
    spark: SparkSession, path: str, schema: StructType, glob: str = "*.zip", streaming: bool = False, files_per_batch: int = 100
) -> DataFrame:
    """Zip archives found anywhere under ``path``, unpacked to raw rows tagged
    with the archive's path, year, month and delivery number.

    As a stream it picks up archives as they land, at most ``files_per_batch`` at
    a time.  The checkpoint of the query that writes it remembers which were
    read, so that a restarted query goes on with the others.  Archives should be
    moved into ``path`` whole; one replaced under the same name isn't read again.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch) if streaming else spark.read
    listing = (
        reader.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return read_archive_rows(listing, schema)


def read_dimension(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv", streaming: bool = False) -> DataFrame:
    """A written dimension read back with its declared schema.

    For CSV the header is skipped, never read as data, and string columns
    get their ``""`` default back.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    df = reader.load(path)
    if fmt != "csv":
        return df
    return df.select(
        *[
            F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in schema.fields
        ]
    )
