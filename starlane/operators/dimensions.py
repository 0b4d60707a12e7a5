"""Dimension building blocks: deduplication, role stacking, insert-only merges
and gap-free numbering.

All of them are single aggregations or joins, so a hot key (one airline with a
third of all rows) is reduced by map-side partial aggregation before any row
crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, keys, order_by=()) -> DataFrame:
    """Keep one whole row per key.

    The kept row is the least by ``order_by`` and then by all its other
    columns, so the choice is repeatable whatever the partitioning.  It is one
    aggregation with a partial (map-side) step, so skewed keys cost nothing
    extra.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    ordering = [F.col(c).alias(f"_order{i}") for i, c in enumerate(order_by)]
    best = F.min(F.struct(*ordering, *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others]).select(*df.columns)


def stack_roles(df: DataFrame, roles: dict[str, dict[str, str]], role_column: str | None = "role") -> DataFrame:
    """Stack column groups into one relation, keeping duplicates (UNION ALL).

    ``roles`` maps a role name to ``{output name: input column}``; every role
    must give the same output names, which are combined by name, never by
    position.  The input is scanned once: each row becomes one row per role
    through ``inline`` over an array of structs.
    """
    outputs = None
    structs = []
    for role, mapping in roles.items():
        names = list(mapping)
        if outputs is None:
            outputs = names
        elif sorted(names) != sorted(outputs):
            raise ValueError(f"role {role!r} has columns {names}, expected {outputs}")
        fields = [F.col(mapping[n]).alias(n) for n in outputs]
        if role_column:
            fields = [F.lit(role).alias(role_column), *fields]
        structs.append(F.struct(*fields))
    return df.select(F.inline(F.array(*structs)))


def insert_new_members(existing: DataFrame, incoming: DataFrame, key: str = "id") -> DataFrame:
    """Insert-only merge: rows of ``incoming`` whose key ``existing`` lacks.

    Returns only the new members, one per key (the caller appends them), so
    known members are never rewritten and re-merging the same rows adds
    nothing.
    """
    fresh = dedupe_by_key(incoming, [key])
    return fresh.join(existing.select(key), on=key, how="left_anti")


def number_in_order(df: DataFrame, column: str, out: str = "numero", bucket_bits: int = 20) -> DataFrame:
    """Number the distinct non-null values of an integer column 1..n in ascending order.

    A plain ``row_number()`` over an unpartitioned window runs in one task.
    Instead values are cut into buckets of ``2**bucket_bits`` consecutive
    integers, so a bucket holds at most that many distinct values whatever
    the skew; each bucket is numbered in its own task and shifted by the
    count of all lower buckets.  The bucket table has at most
    ``2**(32 - bucket_bits)`` rows for 32-bit values, which bounds the
    broadcast of the offsets.
    """
    values = df.select(F.col(column)).where(F.col(column).isNotNull()).distinct().withColumn(
        "_bucket", F.shiftright(F.col(column).cast("long"), bucket_bits)
    )
    sizes = values.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    within = Window.partitionBy("_bucket").orderBy(F.col(column))
    return (
        values.join(F.broadcast(offsets), "_bucket")
        .select(column, (F.col("_offset") + F.row_number().over(within)).alias(out))
    )


def add_surrogate_key(df: DataFrame, date_column: str, start: str, out: str = "id") -> DataFrame:
    """Gap-free key of a daily calendar: days since ``start`` plus one.

    For one row per day this equals ``row_number()`` in date order, without a
    single-task window.
    """
    return df.withColumn(out, (F.datediff(F.col(date_column), F.lit(start).cast("date")) + 1).cast("int"))
