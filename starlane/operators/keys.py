"""Key lookups: swap fact columns for dimension keys through equi-joins.

Dimensions are broadcast only after their row count is checked against a
bound (``limit(bound + 1).count()`` reads at most bound + 1 rows); beyond it
the join is an ordinary shuffle join, which adaptive execution can split when
one key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.spec import KeyLookup

BROADCAST_MAX_ROWS = 250_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` as is."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def resolve_keys(
    df: DataFrame,
    dims: dict[str, DataFrame],
    lookups: tuple[KeyLookup, ...],
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Chain one equi-join per lookup, adding each ``foreign_key`` column.

    With ``how="inner"`` unmatched rows vanish; with ``"left"`` they stay with
    a null key, so the caller can split loaded from rejected rows in one pass.
    Each dimension is projected to its match column and key before the join,
    and checked once for broadcast even when it serves several roles.
    """
    prepared: dict[str, DataFrame] = {}
    for lk in lookups:
        if lk.dimension not in prepared:
            prepared[lk.dimension] = broadcast_if_small(dims[lk.dimension], max_broadcast_rows)
    out = df
    for lk in lookups:
        dim = prepared[lk.dimension]
        side = dim.select(F.col(lk.dim_column).alias(f"_match_{lk.foreign_key}"), F.col(lk.key).alias(lk.foreign_key))
        out = out.join(side, F.col(lk.fact_column) == F.col(f"_match_{lk.foreign_key}"), how).drop(
            f"_match_{lk.foreign_key}"
        )
    return out


def join_roles(df: DataFrame, dim: DataFrame, roles: dict[str, tuple[str, dict[str, str]]], max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join one dimension under several roles.

    ``roles`` maps a role to ``(fact key column, {output name: dim column})``;
    the dimension's ``id`` is matched.  The dimension is size-checked once and
    one renamed projection of it is joined per role.
    """
    side = broadcast_if_small(dim, max_broadcast_rows)
    out = df
    for role, (fk, fields) in roles.items():
        proj = side.select(F.col("id").alias(f"_{role}_id"), *[F.col(c).alias(n) for n, c in fields.items()])
        out = out.join(proj, F.col(fk) == F.col(f"_{role}_id"), "inner").drop(f"_{role}_id")
    return out


def lookup_date_keys(
    df: DataFrame,
    calendar: DataFrame,
    columns: dict[str, str],
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Swap each date column for its calendar key: ``{foreign key: date column}``.

    A null date, or one the calendar lacks, drops the row (``how="inner"``)
    or leaves a null key (``how="left"``).
    """
    lookups = tuple(KeyLookup("calendar", fk, col, "data") for fk, col in columns.items())
    return resolve_keys(df, {"calendar": calendar}, lookups, how, max_broadcast_rows)
