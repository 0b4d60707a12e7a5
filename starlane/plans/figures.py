"""Figures of a leg that can be recovered from its others, and where legs fly over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.functions.geo import EARTH_RADIUS_KM, great_circle_km, place_search_key, unit_vector
from starlane.functions.parsing import parse_date
from starlane.operators.columns import typed_expr
from starlane.operators.geo import geocode
from starlane.operators.keys import broadcast_if_small
from starlane.plans import flights as fl
from starlane.plans import warehouse as wh
from starlane.plans.inputs import read_gazetteer, read_legs
from starlane.plans.loads import laid_out
from starlane.plans.movements import current_legs, current_versions
from starlane.sources.storage import cut_lineage, scratch_path
from starlane.sources.tables import read_table, write_table

SEATS, DISTANCE, PASSENGERS, SEAT_KM, PASSENGER_KM = "nr_assentos_ofertados", "km_distancia", "nr_passag_pagos", "nr_ask", "nr_rpk"


# ---- missing figures

def recovered_figures() -> dict[str, Column]:
    """For each of the five figures that hang together, its value from the others; null where that can't be computed."""

    def given(name: str) -> Column:
        return F.expr(typed_expr(name, fl.CONVENTION, fill=False))

    def ratio(product: str, factor: str) -> Column:
        return F.when(given(factor) != 0, F.try_divide(given(product), given(factor)))

    return {
        SEATS: ratio(SEAT_KM, DISTANCE),
        DISTANCE: F.coalesce(ratio(SEAT_KM, SEATS), ratio(PASSENGER_KM, PASSENGERS)),
        PASSENGERS: ratio(PASSENGER_KM, DISTANCE),
        SEAT_KM: given(SEATS) * given(DISTANCE),
        PASSENGER_KM: given(PASSENGERS) * given(DISTANCE),
    }


def missing_figures(legs: DataFrame) -> DataFrame:
    """``id_basica, figura, valor``: each missing or unreadable figure of a leg, with the value that its others give."""
    found = [
        F.when(F.expr(typed_expr(name, fl.CONVENTION, fill=False)).isNull(), F.struct(F.lit(name).alias("figura"), value.alias("valor")))
        for name, value in recovered_figures().items()
    ]
    return legs.select("id_basica", F.inline(F.array_compact(F.array(*found))))


def with_recovered_figures(legs: DataFrame) -> DataFrame:
    """Raw legs whose missing figures are filled in where the others give them; readable ones stay as they are."""
    repaired = {
        name: F.when(F.expr(typed_expr(name, fl.CONVENTION, fill=False)).isNull() & value.isNotNull(), value.cast("string")).otherwise(F.col(name))
        for name, value in recovered_figures().items()
    }
    return legs.select(*[repaired[c].alias(c) if c in repaired else c for c in legs.columns])


def repair_missing_figures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact with recovered figures in place of zeros; return the figures that were missing."""
    current, root = current_legs(spark, folder), scratch_path(spark, "repaired")
    legs = wh.normalize_legs(with_recovered_figures(current))
    write_table(laid_out(wh.flight_fact(legs, wh.calendar_dimension(spark))), f"{root}/fact_voos")
    write_table(missing_figures(current), f"{root}/figuras")
    return read_table(spark, f"{root}/figuras")


# ---- density map

def path_cells(routes: DataFrame, step_km: float = 25.0) -> DataFrame:
    """``routes`` once for each one-degree cell that the great-circle path from ``a`` to ``b`` has points in.

    ``a`` and ``b`` are structs of ``latitude`` and ``longitude``.  The points are both ends
    and those that cut the path into equal parts of at most ``step_km``.  Adds the
    cell as its whole degrees, ``latitude`` and ``longitude``.
    """
    ends = {end: (F.col(f"{end}.latitude"), F.col(f"{end}.longitude")) for end in ("a", "b")}
    length = great_circle_km(*ends["a"], *ends["b"])
    axes = [axis.alias(f"_{end}{i}") for end, at in ends.items() for i, axis in enumerate(unit_vector(*at))]
    paths = routes.select("*", F.ceil(length / step_km).cast("int").alias("_parts"), (length / EARTH_RADIUS_KM).alias("_angle"), *axes)
    points = paths.select("*", F.explode(F.sequence(F.lit(0), F.greatest("_parts", F.lit(1)))).alias("_n"))
    near, far = F.sin(F.col("_angle") * (F.col("_parts") - F.col("_n")) / F.col("_parts")), F.sin(F.col("_angle") * F.col("_n") / F.col("_parts"))
    x, y, z = (near * F.col(f"_a{i}") + far * F.col(f"_b{i}") for i in range(3))

    def degrees(place: int, between: Column) -> Column:
        return F.when(F.col("_n") == 0, ends["a"][place]).when(F.col("_n") >= F.col("_parts"), ends["b"][place]).otherwise(F.degrees(between))

    lat, lon = degrees(0, F.atan2(z, F.sqrt(x * x + y * y))), degrees(1, F.atan2(y, x))
    cell = [F.floor(lat).cast("int").alias("latitude"), F.when(lon >= 180, -180).otherwise(F.floor(lon)).cast("int").alias("longitude")]
    return points.select(*routes.columns, *cell).distinct()


def flight_density(raw: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``ano, latitude, longitude, voos``: how many legs pass over each one-degree cell in a year.

    Legs are counted by year and pair of places first, in either direction, and
    each pair's path is drawn once.
    """
    fields = [f"{field}_{end}" for end in ("origem", "destino") for field in ("nm_municipio", "sg_uf", "nm_pais")]
    columns = ["id_basica", "nm_arquivo", "id_arquivo", "dt_partida_real", *fields]
    text = [F.regexp_replace(F.coalesce(F.col(c), F.lit("")), r"^\s+|\s+$", "") for c in fields]
    keys = F.array_sort(F.array(place_search_key(*text[:3]), place_search_key(*text[3:])))
    legs = current_versions(raw.select(*columns)).groupBy(F.year(parse_date("dt_partida_real")).alias("ano"), keys.alias("_ends")).agg(F.count(F.lit(1)).alias("n"))
    # stored, as the places are counted before they are joined; else the feed would be read and shuffled again
    legs = cut_lineage(legs.where("ano is not null")).select("ano", "n", *[F.get("_ends", F.lit(n)).alias(f"_key{n}") for n in (0, 1)])
    places = legs.select(F.explode(F.array("_key0", "_key1")).alias("search_key")).distinct()
    located = broadcast_if_small(geocode(places, gazetteer, "search_key").where("latitude is not null and longitude is not null"))
    for n in (0, 1):
        end = located.select(F.col("search_key").alias(f"_key{n}"), F.struct("latitude", "longitude").alias(f"_at{n}"))
        legs = legs.join(end, f"_key{n}")
    routes = legs.groupBy("ano", F.least("_at0", "_at1").alias("a"), F.greatest("_at0", "_at1").alias("b")).agg(F.sum("n").alias("n"))
    # a route has few bytes but many cells.  All of them stay in the task that draws it, which finds repeated ones
    # without a shuffle, so there are more tasks than a shuffle has, to hold fewer cells each
    routes = routes.repartition(3 * int(routes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "ano", "a", "b")
    return path_cells(routes).groupBy("ano", "latitude", "longitude").agg(F.sum("n").alias("voos"))


def flight_density_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many legs of the feed pass over each one-degree cell per year."""
    return flight_density(read_legs(spark, folder), read_gazetteer(spark, folder))
