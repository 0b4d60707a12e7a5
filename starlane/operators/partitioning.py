"""Partitioning helpers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starlane.functions.parsing import quote


def spread(df: DataFrame) -> DataFrame:
    """Spread rows that arrive in fewer partitions than the session has cores.

    A large scan or micro-batch is already split and passes through
    untouched; a small unsplittable input (one file, one row group) would
    otherwise run every per-row step in a single task.  The round-robin
    shuffle is skew-free whatever the keys.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        # sessions without RDD access (such as remote clients) keep the input as it is
        return df
    return df.repartition(cores) if parts < cores else df


def _cuts(values: np.ndarray, parts: int) -> list:
    """The distinct values at which sorted ``values`` fall into up to ``parts`` equal parts."""
    return np.unique(np.sort(values)[[len(values) * n // parts for n in range(1, parts)]]).tolist()


def _choice_sql(value: str, cuts: list, results: list[int]) -> str:
    """SQL that finds the range between sorted ``cuts`` that ``value`` is in, by halving, and gives its result."""
    if not cuts:
        return str(results[0])
    middle = len(cuts) // 2
    below, above = _choice_sql(value, cuts[:middle], results[: middle + 1]), _choice_sql(value, cuts[middle + 1 :], results[middle + 1 :])
    return f"CASE WHEN {value} < {cuts[middle]} THEN {below} ELSE {above} END"


def cluster_by(df: DataFrame, columns: Sequence[str], rows_per_file: int = 1_000_000, bits: int = 5) -> DataFrame:
    """``df`` dealt and sorted so that rows alike in all of the integer ``columns`` lie together.

    Each column is cut into ``2**bits`` ranges of equally many rows.  The ranges'
    bits are interleaved to a place on a Z-order curve, and each task writes a
    stretch of it.  So a filter on any of the columns, or on several, finds its
    rows in few files and skips the others by their statistics.

    The cuts come from a sample of the columns alone; the other columns are
    computed once, for the shuffle.  Nulls lie after all other values.
    """
    spark, seen = df.sparkSession, Observation()
    keys = df.select(*[F.coalesce(F.col(c), F.lit(2**31 - 1)).alias(c) for c in columns]).observe(seen, F.count(F.lit(1)).alias("rows"))
    sample = keys.orderBy(F.rand(7)).limit(20_000).toPandas()
    rows = seen.get["rows"]
    files = max(1, -(-rows // rows_per_file), min(spark.sparkContext.defaultParallelism, rows // 5000))
    if files == 1 or sample.empty:
        # the few rows may come from a large table, which one task alone would read if they were coalesced
        return df.repartition(1)
    places, terms = np.zeros(len(sample), np.int64), []
    for n, column in enumerate(columns):
        cuts = _cuts(sample[column].to_numpy(), 1 << bits)
        # every range's number with its bits spread out, so that those of the other columns fit in between
        spread_out = np.array([sum((part >> bit & 1) << (bit * len(columns) + n) for bit in range(bits)) for part in range(len(cuts) + 1)])
        places += spread_out[np.searchsorted(cuts, sample[column], "right")]
        terms.append(_choice_sql(f"coalesce({quote(column)}, {2**31 - 1})", cuts, spread_out.tolist()))
    ends = _cuts(places, files)
    dealt = df.withColumn("_place", F.expr(" + ".join(terms)))
    dealt = dealt.repartitionById(len(ends) + 1, F.expr(_choice_sql("_place", ends, list(range(len(ends) + 1)))))
    return dealt.sortWithinPartitions("_place", *columns).drop("_place")
