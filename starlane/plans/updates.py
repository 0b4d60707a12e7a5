"""Changes to a warehouse that is already loaded: more calendar days, newly delivered archives.

Both only append to the dimensions and the fact, and both can be repeated or
run again after a stop without adding a row twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.operators.keys import broadcast_if_small
from starlane.plans import flights as fl
from starlane.plans import warehouse as wh
from starlane.plans.archives import landed_rows
from starlane.plans.inputs import read_archives, read_gazetteer, read_legs
from starlane.plans.loads import laid_out, load_star_schema, write_dimensions
from starlane.sources.storage import cut_lineage, scratch_path
from starlane.sources.tables import read_if_present, read_table, write_table

ENTITIES = tuple(dict.fromkeys(lk.dimension for lk in fl.ENTITY_LOOKUPS))
MERGED_LINES = "merged_lines"
DATE_KEYS = tuple(lk.foreign_key for lk in fl.DATE_LOOKUPS)


def extend_calendar(spark: SparkSession, source: str, target: str, start: str, end: str) -> DataFrame:
    """Let the warehouse in ``target`` reach until ``end`` and add the legs that this admits.

    Legs come from the feed in ``source`` that the warehouse was loaded from, and from
    the archives merged into it since.
    Its calendar gains the days up to ``end``; a ``start`` before its first day is
    an error, since day keys count from there.  Returns the added fact rows: leg,
    file and date keys.

    The calendar is extended last.  If a run stops before that, the fact already
    has keys beyond the calendar, which tell the next run what was added.
    """
    calendar = read_table(spark, f"{target}/dim_datas")
    first, last, last_key = calendar.agg(F.min("data"), F.max("data"), F.max("id")).first()
    if dt.date.fromisoformat(start) < first:
        raise ValueError(f"the calendar starts on {first} and can't be extended back to {start}")
    fact_path = f"{target}/fact_voos"
    newest = F.greatest(*DATE_KEYS)
    added_until = max(last_key, read_table(spark, fact_path).agg(F.max(newest)).first()[0] or 0)
    days = wh.calendar_dimension(spark, first.isoformat(), max(end, last.isoformat())).where(F.col("data") > F.lit(last))
    longer = cut_lineage(calendar.unionByName(days))

    merged = read_if_present(spark, f"{target}/{MERGED_LINES}")
    raw = read_legs(spark, source)
    legs = wh.normalize_legs(raw if merged is None else raw.unionByName(merged.select(*fl.RAW_COLUMNS)))
    dims = {name: read_table(spark, f"{target}/{name}") for name in ENTITIES}
    day_reached = first + dt.timedelta(days=added_until - 1)
    later = legs.where(F.greatest(*[lk.fact_column for lk in fl.DATE_LOOKUPS]) > F.lit(day_reached))
    laid_out(wh.flight_fact(later, longer, dims)).write.mode("append").parquet(fact_path)
    write_table(wh.rejected_legs(legs, longer, dims), f"{target}/rejected_legs")
    longer.where(F.col("data") > F.lit(last)).write.mode("append").parquet(f"{target}/dim_datas")
    return read_table(spark, fact_path).where(newest > added_until).select("id_basica", "id_arquivo", "nome_arquivo", *DATE_KEYS)


def merge_archives(spark: SparkSession, archives: DataFrame, gazetteer: DataFrame, root: str) -> DataFrame:
    """Add each month's latest readable delivery to the warehouse in ``root``.

    Dimensions gain the members they lack.  The fact gains the lines whose dates
    are in the calendar, and ``rejected_legs`` the others, unless a line of the
    same leg and file is there already.  Returns ``dimensao, id, novo, linhas``:
    every member, whether this run inserted it, and how many delivered lines
    carry it (for airports: leg ends).
    """
    delivered = cut_lineage(landed_rows(archives).select(*fl.RAW_COLUMNS, "path"))
    lines = delivered.select(*fl.RAW_COLUMNS)
    before = cut_lineage(_members({name: read_table(spark, f"{root}/{name}") for name in ENTITIES}))
    dims = write_dimensions(spark, lines, gazetteer, root)
    legs, calendar = wh.normalize_legs(lines), read_table(spark, f"{root}/dim_datas")
    files = broadcast_if_small(legs.select("nome_arquivo").distinct())
    line = ["id_basica", "id_arquivo", "nome_arquivo"]
    kept = read_if_present(spark, f"{root}/{MERGED_LINES}")
    new = delivered if kept is None else delivered.join(broadcast_if_small(kept.select("path").distinct()), "path", "left_anti")
    new.write.mode("append").parquet(f"{root}/{MERGED_LINES}")
    for name, rows in (
        ("fact_voos", laid_out(_missing(wh.flight_fact(legs, calendar, dims), read_table(spark, f"{root}/fact_voos"), files, [*line, "numero_linha"]))),
        ("rejected_legs", _missing(wh.rejected_legs(legs, calendar, dims), read_table(spark, f"{root}/rejected_legs"), files, line)),
    ):
        rows.write.mode("append").parquet(f"{root}/{name}")

    carried = F.array(*[F.struct(_label(lk.dimension), F.col(lk.fact_column).alias("id")) for lk in fl.ENTITY_LOOKUPS])
    counts = legs.select(F.inline(carried)).groupBy("dimensao", "id").agg(F.count(F.lit(1)).alias("linhas"))
    known = before.withColumn("_known", F.lit(True))
    return _members(dims).join(known, ["dimensao", "id"], "left").join(counts, ["dimensao", "id"], "left").select(
        "dimensao", "id", F.col("_known").isNull().alias("novo"), F.coalesce("linhas", F.lit(0)).alias("linhas")
    )


def _label(dimension: str) -> F.Column:
    return F.lit(dimension.removeprefix("dim_")).alias("dimensao")


def _members(dims: dict[str, DataFrame]) -> DataFrame:
    parts = [dims[name].select(_label(name), "id") for name in ENTITIES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _missing(rows: DataFrame, stored: DataFrame, files: DataFrame, keys: list[str]) -> DataFrame:
    """The ``rows`` whose ``keys`` aren't ``stored``; of that table, only rows from the same ``files`` are compared."""
    present = stored.select(*keys).join(files, "nome_arquivo", "left_semi").distinct()
    return rows.join(present, keys, "left_anti").select(*rows.columns)


def extend_warehouse_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed for 2000 to 2020, then let the warehouse reach until 2022; return the legs this adds."""
    root = scratch_path(spark, "extended")
    load_star_schema(spark, folder, root)
    return extend_calendar(spark, folder, root, fl.CALENDAR_START, "2022-12-31")


def merge_archives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed, then merge the delivered archives into the same warehouse."""
    root = scratch_path(spark, "merged")
    load_star_schema(spark, folder, root)
    return merge_archives(spark, read_archives(spark, folder), read_gazetteer(spark, folder), root)
