"""Jobs that write warehouse tables and return what they wrote.

``build_star_schema`` is the batch entry point a scheduler calls: it writes
the calendar (only if absent), the four entity dimensions and then the fact
with its rejected legs, under an output folder given as an argument.  The
other jobs write one table each.  Tables are Parquet; the calendar is
skipped, not rewritten, when it already exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.operators.dimensions import insert_new_members
from starlane.operators.keys import broadcast_if_small
from starlane.operators.partitioning import cluster_by
from starlane.plans import flights as fl
from starlane.plans import warehouse as wh
from starlane.plans.inputs import read_gazetteer, read_legs
from starlane.sources.storage import cut_lineage, scratch_path
from starlane.sources.tables import read_if_present, read_table, write_if_absent, write_table


def write_calendar(spark: SparkSession, root: str, start: str = fl.CALENDAR_START, end: str = fl.CALENDAR_END) -> DataFrame:
    """Write ``dim_datas`` under ``root`` unless it exists; return the table as stored."""
    path = f"{root}/dim_datas"
    write_if_absent(wh.calendar_dimension(spark, start, end), path)
    return read_table(spark, path)


def insert_members(members: DataFrame, path: str, finish=None) -> DataFrame:
    """Append the ``members`` whose id the table at ``path`` lacks; return the table as stored.

    Known members are never changed, so loading the same rows again adds
    nothing.  ``finish`` completes new members only, such as by looking up
    their place on the map.
    """
    spark = members.sparkSession
    existing = read_if_present(spark, path)
    new = members if existing is None else insert_new_members(existing, members).select(*members.columns)
    (finish(new) if finish else new).write.mode("append").parquet(path)
    return read_table(spark, path)


def write_dimensions(spark: SparkSession, raw: DataFrame, gazetteer: DataFrame, root: str) -> dict[str, DataFrame]:
    """Add the members that the four entity dimensions under ``root`` lack; return the tables as stored."""
    plain = {
        "dim_empresas": wh.airline_dimension(raw),
        "dim_aeronaves": wh.aircraft_dimension(raw),
        "dim_digito_identificador": wh.identifier_dimension(raw),
    }
    out = {name: insert_members(members, f"{root}/{name}") for name, members in plain.items()}
    out["dim_aerodromos"] = insert_members(
        wh.airport_members(raw), f"{root}/dim_aerodromos", lambda new: wh.locate_airports(cut_lineage(new), gazetteer)
    )
    return out


def laid_out(fact: DataFrame) -> DataFrame:
    """The fact as it is stored: legs alike in take-off date and airports lie together."""
    return cluster_by(fact, ("id_data_decolagem", "id_aerodromo_decolagem", "id_aerodromo_pouso"))


def write_fact(spark: SparkSession, raw: DataFrame, root: str, dims: dict[str, DataFrame], calendar: DataFrame) -> DataFrame:
    """Write ``fact_voos`` and, next to it, ``rejected_legs``; return the fact as stored.

    Keys are resolved against the stored dimensions.  The rejected rows need
    only ids, file name and the four dates, so their pass reads a handful of
    raw columns.  A filter on take-off dates, airports
    or both reads few files of the stored fact.
    """
    legs = wh.normalize_legs(raw)
    lookups = dict(dims)
    fact = wh.flight_fact(legs, calendar, lookups)
    write_table(laid_out(fact), f"{root}/fact_voos")
    write_table(wh.rejected_legs(legs, calendar, lookups), f"{root}/rejected_legs")
    return read_table(spark, f"{root}/fact_voos")


def build_star_schema(
    spark: SparkSession,
    raw: DataFrame,
    gazetteer: DataFrame,
    root: str,
    start: str = fl.CALENDAR_START,
    end: str = fl.CALENDAR_END,
) -> DataFrame:
    """Raw feed to all six warehouse tables; returns ``table_name, rows``.

    Dimensions are written before the fact, and the calendar only when it is
    absent, so a second run leaves it untouched.
    """
    calendar = write_calendar(spark, root, start, end)
    dims = write_dimensions(spark, raw, gazetteer, root)
    write_fact(spark, raw, root, dims, calendar)
    counts = None
    for name in fl.TABLES:
        part = read_table(spark, f"{root}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def load_star_schema(
    spark: SparkSession, source: str, target: str, start: str = fl.CALENDAR_START, end: str = fl.CALENDAR_END
) -> DataFrame:
    """Load the feed tables in the folder ``source`` into the warehouse in ``target``.

    ``start`` and ``end`` are the first and last day of the calendar, which an
    existing one keeps.  Returns ``table_name, rows``.
    """
    raw, gazetteer = _read(spark, source)
    return build_star_schema(spark, raw, gazetteer, target, start, end)


# ---- jobs over a folder of feed tables -------------------------------------

def _read(spark: SparkSession, folder: str):
    return read_legs(spark, folder), read_gazetteer(spark, folder)


def build_calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the default calendar once and return it as stored."""
    return write_calendar(spark, scratch_path(spark, "calendar"))


def _dimension_job(name: str, builder):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        raw, gazetteer = _read(spark, folder)
        df = builder(raw, gazetteer)
        path = f"{scratch_path(spark, name)}/{name}"
        write_table(df, path)
        return read_table(spark, path)

    job.__name__ = f"build_{name}"
    job.__doc__ = f"Write the ``{name}`` dimension from the raw feed and return it as stored."
    return job


build_airline_dimension = _dimension_job("dim_empresas", lambda raw, g: wh.airline_dimension(raw))
build_aircraft_dimension = _dimension_job("dim_aeronaves", lambda raw, g: wh.aircraft_dimension(raw))
build_identifier_dimension = _dimension_job("dim_digito_identificador", lambda raw, g: wh.identifier_dimension(raw))
build_airport_dimension = _dimension_job("dim_aerodromos", lambda raw, g: wh.airport_dimension(raw, g))


def build_flight_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dimensions, then the fact and its rejected legs; return the fact."""
    raw, gazetteer = _read(spark, folder)
    root = scratch_path(spark, "warehouse")
    calendar = write_calendar(spark, root)
    dims = write_dimensions(spark, raw, gazetteer, root)
    return write_fact(spark, raw, root, dims, calendar)


def build_rejected_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact and the rejected legs next to it; return the rejected legs."""
    raw, gazetteer = _read(spark, folder)
    root = scratch_path(spark, "warehouse")
    calendar = write_calendar(spark, root)
    legs = wh.normalize_legs(raw)
    write_table(wh.flight_fact(legs, calendar), f"{root}/fact_voos")
    write_table(wh.rejected_legs(legs, calendar), f"{root}/rejected_legs")
    return read_table(spark, f"{root}/rejected_legs")


def build_star_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """One batch run from the raw feed to all six warehouse tables."""
    return load_star_schema(spark, folder, scratch_path(spark, "warehouse"))


def fact_key_integrity(fact: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key of the fact: its dimension, fact rows, and orphan rows
    whose key has no member (zero for a consistent warehouse).

    Each check is a left join of the key column to the dimension's distinct
    keys, broadcast after a size check, counting all rows and unmatched rows
    in one aggregation; the nine checks are one union.
    """
    keys = {
        name: broadcast_if_small(df.select(F.col("id").alias("_member")).distinct()) for name, df in tables.items()
    }
    out = None
    for lk in fl.LOOKUPS:
        part = (
            fact.select(lk.foreign_key)
            .join(keys[lk.dimension], F.col(lk.foreign_key) == F.col("_member"), "left")
            .agg(F.count(F.lit(1)).alias("fact_rows"), F.count_if(F.col("_member").isNull()).alias("orphan_rows"))
            .select(F.lit(lk.foreign_key).alias("foreign_key"), F.lit(lk.dimension).alias("dimension"), "fact_rows", "orphan_rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def fact_key_integrity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, then check every fact key against its stored dimension."""
    raw, gazetteer = _read(spark, folder)
    root = scratch_path(spark, "warehouse")
    build_star_schema(spark, raw, gazetteer, root)
    tables = {name: read_table(spark, f"{root}/{name}") for name in fl.TABLES if name != "fact_voos"}
    return fact_key_integrity(read_table(spark, f"{root}/fact_voos"), tables)
