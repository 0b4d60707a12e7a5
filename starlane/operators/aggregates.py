"""Grouped metrics, shares, rankings and row caps.

Every metric here is an aggregation Spark can combine map-side (count, sum,
min, max, HyperLogLog sketches), so a hot airline or hub airport is reduced
per partition before the shuffle.  Rankings run on the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.sources.storage import cut_lineage


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")


def count_flights(df: DataFrame, by, time_column: str | None = None, grain: str = "year", out: str = "voos") -> DataFrame:
    """``count(*)`` per group and, optionally, per period of ``time_column``.

    ``grain`` is ``"year"`` (an int year named ``ano``), ``"month"`` (the
    month's first day, ``mes``) or ``"day"`` (the date itself, ``data``).
    """
    keys = [F.col(c) for c in by]
    if time_column is not None:
        t = F.col(time_column)
        period = {
            "year": F.year(t).alias("ano"),
            "month": month_start(t).alias("mes"),
            "day": t.alias("data"),
        }[grain]
        keys.append(period)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def share_of(total_by, value: str = "voos", out: str = "share") -> Column:
    """``value`` divided by its sum over rows equal in ``total_by``."""
    return (F.col(value) / F.sum(value).over(Window.partitionBy(*total_by))).alias(out)


def top_k(df: DataFrame, partition_by, order_by: list[Column], k: int, out: str = "posicao") -> DataFrame:
    """The first ``k`` rows of each partition in ``order_by``, numbered 1..k.

    Spark plans ``row_number() <= k`` with a per-partition group limit before
    the shuffle, so only k rows per group and input partition move.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when ``den`` is 0."""
    return F.when(den != 0, num / den)


def cap_rows(df: DataFrame, order_by, n: int = 100_000) -> DataFrame:
    """The first ``n`` rows in a repeatable order (ascending, nulls first).

    ``orderBy().limit(n)`` would send every partition's own top ``n`` rows to
    one task, which for a large ``n`` and many partitions is most of the
    data.  Instead the rows are counted by value of the first column.  Values
    before the one where the limit falls are kept whole, and that one is cut by
    the next column in the same way.  As soon as it has no more than ``n`` rows
    they are stored, so later columns don't read ``df`` again.  Until then ``df``
    must give the same rows each time.
    """
    if not order_by:
        return df.limit(n)
    column = F.col(order_by[0])
    counts = df.groupBy(column.alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    until = F.sum("_rows").over(Window.orderBy(F.col("_value").asc_nulls_first()))
    cut = counts.withColumn("_until", until).where(F.col("_until") >= n).orderBy("_until").first()
    if cut is None:
        return df
    value, size, reached = cut
    before = F.lit(False) if value is None else column.isNull() | (column < F.lit(value))
    same, left = column.eqNullSafe(F.lit(value)), n - (reached - size)
    if size == left:
        return df.where(before | same)
    tied = df.where(same)
    if size <= n:
        tied = cut_lineage(tied)
    return df.where(before).unionByName(cap_rows(tied, order_by[1:], left))


def sample_rows(df: DataFrame, n: int, key, seed: int = 0) -> DataFrame:
    """``n`` rows drawn fairly from all of ``df``, the same ones in every run.

    Every row gets a priority, the hash of its ``key`` columns and ``seed``, and
    the ``n`` smallest are kept, so a group's share of the sample is near its
    share of the rows.  The priorities decide alone: a sample of two tables'
    samples of ``n`` rows, drawn with the same arguments, is the sample of both tables.
    Samples stored for each delivery can so be merged without reading the
    deliveries again.  Rows with equal keys have equal priorities; where they
    don't all fit, the other columns decide which ones are kept.  ``df`` must
    give the same rows each time, as it is read twice: once to count rows by the
    first bits of their priority, and once to keep those below the cut.
    """
    columns = df.columns
    priority = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    ranked = df.select("*", F.shiftright(priority, 44).alias("_bin"), priority.alias("_priority"))
    return cap_rows(ranked, ["_bin", "_priority", *columns], n).select(*columns)
