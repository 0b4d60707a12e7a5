"""Calendar expressions: day series, parts, English names and period labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDINAL = "º"  # the masculine ordinal sign used in period labels, as in 1º


def date_series(spark: SparkSession, start: str, end: str, column: str = "data") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; none if start > end.

    The days are generated from ``spark.range`` so the series is split across
    tasks like any other range instead of being built in one array.
    """
    first = dt.date.fromisoformat(start)
    last = dt.date.fromisoformat(end)
    days = (last - first).days + 1
    return spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(column)
    )


def date_parts(c: Column) -> dict[str, Column]:
    """Year, quarter, month, day of week (Sunday is 1) and day of month."""
    return {
        "ano": F.year(c),
        "trimestre": F.quarter(c),
        "mes": F.month(c),
        "semana": F.dayofweek(c),
        "dia": F.dayofmonth(c),
    }


def half_year(c: Column) -> Column:
    return F.when(F.quarter(c) <= 2, F.lit(1)).otherwise(F.lit(2))


def date_names(c: Column) -> dict[str, Column]:
    """Full English weekday and month names."""
    return {"dia_semana": F.date_format(c, "EEEE"), "mes": F.date_format(c, "MMMM")}


def period_label(n: Column, word: str) -> Column:
    """``1º half``, ``3º quarter`` and the like."""
    return F.concat(n.cast("string"), F.lit(f"{ORDINAL} {word}"))


def year_month_code(c: Column, padded: bool = True) -> Column:
    """Year and month as one number: 200001 padded, 20001 unpadded."""
    if padded:
        return F.year(c) * 100 + F.month(c)
    return F.concat(F.year(c).cast("string"), F.month(c).cast("string")).cast("double")
