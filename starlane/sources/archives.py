"""Monthly zip archives: inventory, unpacking and landing by month.

Archives arrive as a binary-file listing (``path, modification_time,
length, content``), which is exactly what ``spark.read.format("binaryFile")``
gives for a landing folder.  Unzipping needs Python's ``zipfile``, so it runs
in ``mapInPandas`` on the executors, one archive at a time, yielding bounded
chunks of text lines; splitting fields, decoding and typing stay in Spark
(``from_csv``).  Parallelism is per archive, since a zip cannot be split.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# basicaYYYY-MM_NNN.zip; the delivery number may be missing
ARCHIVE_NAME = r"basica([0-9]{4})-([0-9]{2})(?:_([0-9]+))?\.zip$"
LINES_PER_CHUNK = 20_000
ENCODING = "iso-8859-1"

# The unzip functions below run in Python workers; shipping them by value lets
# executors run them without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INFO_SCHEMA = "path string, readable boolean, first_line string, data_lines long"
_LINE_SCHEMA = "path string, line_number long, line string"


def _read_member(content: bytes | None) -> Iterator[str] | None:
    """The lines of a zip's single member, unzipped as they are read, or None when unreadable.

    The member is read through once before, so that a zip that breaks off late
    gives no lines at all; neither pass holds more than a piece of the text.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        (name,) = archive.namelist()
        with archive.open(name) as member:
            while member.read(1 << 20):
                pass
        return _lines(archive.open(name))
    except Exception:
        # any archive that cannot be opened and read (null, bad or truncated zip,
        # several members, encrypted, unsupported compression) counts as unreadable
        return None


def _lines(member: BinaryIO) -> Iterator[str]:
    """The lines without their LF or CRLF ends; an empty member has one empty line.

    Only line feeds end a line: ``str.splitlines`` would also split on U+0085,
    which byte 0x85 decodes to in ISO-8859-1.
    """
    with io.TextIOWrapper(member, encoding=ENCODING, newline="\n") as text:
        yield text.readline().removesuffix("\n").removesuffix("\r")
        for line in text:
            yield line.removesuffix("\n").removesuffix("\r")


def _inspect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            lines = _read_member(content)
            first = next(lines) if lines else None
            out.append((path, lines is not None, first, sum(line != "" for line in lines or ())))
        yield pd.DataFrame(out, columns=["path", "readable", "first_line", "data_lines"])


def _explode_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            lines = enumerate(_read_member(content) or [None], start=1)
            numbered = ((number, line) for number, line in lines if number == 1 or line)
            while chunk := list(islice(numbered, LINES_PER_CHUNK)):
                yield pd.DataFrame({"path": path, "line_number": [n for n, _ in chunk], "line": [line for _, line in chunk]})


def with_archive_month(df: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``delivery`` parsed from the archive's file name."""
    return df.select(
        "*",
        F.regexp_extract("path", ARCHIVE_NAME, 1).try_cast("int").alias("year"),
        F.regexp_extract("path", ARCHIVE_NAME, 2).try_cast("int").alias("month"),
        F.regexp_extract("path", ARCHIVE_NAME, 3).try_cast("int").alias("delivery"),
    )


def unpack_archives(archives: DataFrame) -> DataFrame:
    """The non-empty lines of every archive: ``path, line_number, line``.

    Line 1 is the header and always there; it is null if the archive can't be
    read.  Store the result where both an inventory and the rows are needed, so
    that archives are read and unzipped once.
    """
    return archives.select("path", "content").mapInPandas(_explode_lines, _LINE_SCHEMA)


def inspect_archives(archives: DataFrame, header: str, lines: DataFrame | None = None) -> DataFrame:
    """Per archive: month, delivery, landing time, readability, header check and
    data line count.  They come from ``lines``, what ``unpack_archives`` gave, or
    else from unzipping every archive, so callers can keep the result and
    inspect only new paths."""
    if lines is None:
        info = archives.select("path", "content").mapInPandas(_inspect, _INFO_SCHEMA)
    else:
        first_line = F.max(F.when(F.col("line_number") == 1, F.col("line")))
        info = lines.groupBy("path").agg(
            first_line.isNotNull().alias("readable"),
            first_line.alias("first_line"),
            F.count_if(F.col("line_number") > 1).alias("data_lines"),
        )
    inv = with_archive_month(archives.select("path", "modification_time")).join(info, "path")
    return inv.select(
        "path",
        "year",
        "month",
        "delivery",
        F.col("modification_time").alias("landed_at"),
        "readable",
        (F.col("readable") & (F.col("first_line") == F.lit(header))).alias("header_ok"),
        F.col("data_lines").cast("long").alias("data_lines"),
    )


def mark_superseded(inspected: DataFrame) -> DataFrame:
    """Add ``superseded``: another readable archive of the same month landed
    later (ties broken by path).  A window over archive metadata only."""
    order = Window.partitionBy("year", "month").orderBy(F.col("landed_at").desc(), F.col("path").desc())
    latest = F.first(F.when(F.col("readable"), F.struct("landed_at", "path")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    later = (latest.landed_at > F.col("landed_at")) | (
        (latest.landed_at == F.col("landed_at")) & (latest.path > F.col("path"))
    )
    return inspected.withColumn("superseded", latest.isNotNull() & later)


def archive_inventory(archives: DataFrame, header: str) -> DataFrame:
    """One row per archive: month, delivery, readability, header check, line count
    and whether a later readable delivery of the same month supersedes it."""
    return mark_superseded(inspect_archives(archives, header))


def read_archive_rows(archives: DataFrame, schema: StructType) -> DataFrame:
    """The data lines of every readable archive as rows; see ``split_lines``."""
    return split_lines(unpack_archives(archives), schema)


def split_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """The data lines among unpacked ``lines`` as rows of ``schema`` (all strings),
    tagged with ``path``, ``year``, ``month`` and ``line_number``.

    Fields are split by Spark's CSV parser: ``;`` separated, double-quoted
    fields with doubled quotes, empty fields null.
    """
    parsed = lines.where(F.col("line_number") > 1).select(
        "path",
        "line_number",
        F.from_csv("line", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields), {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}).alias("r"),
    )
    return with_archive_month(parsed.select("path", "line_number", "r.*"))


def latest_deliveries(inventory: DataFrame) -> DataFrame:
    """Per month, the latest readable archive (by landing time, then path);
    archives whose name gives no month are never chosen."""
    return inventory.where(
        F.col("readable") & ~F.col("superseded") & F.col("year").isNotNull() & F.col("month").isNotNull()
    ).select("path", "landed_at", "year", "month", "data_lines")


def land_months(rows: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Store rows by ``year`` and ``month``; re-landing a month replaces only that month."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .format(fmt)
        .save(root)
    )
