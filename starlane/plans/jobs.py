"""Batch jobs over a folder of feed tables.

Every job takes a Spark session and a folder holding ``legs_raw.parquet``
(the raw feed, 110 string columns), ``gazetteer.parquet`` (the place lookup)
and ``archives.parquet`` (monthly zip archives as a binary-file listing), and
returns one result DataFrame.  Jobs that must write tables write them under
the session's checkpoint folder, in a new sub-folder per run, and return
what they wrote as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.operators.aggregates import cap_rows, sample_rows
from starlane.operators.columns import normalize, output_names, select_by_pattern
from starlane.operators.dimensions import number_in_order
from starlane.operators.geo import closest_spellings, nearest_places
from starlane.plans import flights as fl
from starlane.plans import quality, reports
from starlane.plans import warehouse as wh
from starlane.plans.inputs import read_gazetteer, read_legs
from starlane.sources.storage import cut_lineage


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return wh.flight_fact(wh.normalize_legs(read_legs(spark, folder)), wh.calendar_dimension(spark))


# ---- columns and parsing -------------------------------------------------

def parse_leg_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The four dates of each leg, parsed leniently, with a count of failed values."""
    return quality.parse_leg_dates(read_legs(spark, folder))


def normalize_raw_legs(spark: SparkSession, folder: str) -> DataFrame:
    """The whole raw feed typed by prefix, names expanded, missing values filled."""
    return wh.normalize_legs(read_legs(spark, folder))


def unparseable_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, blank, unparseable and parsed values per typed raw column."""
    return quality.unparseable_value_counts(read_legs(spark, folder))


def select_origin_airport_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The origin-airport columns carved out by the origin spec's globs."""
    spec = fl.AIRPORTS_ORIGIN
    return select_by_pattern(read_legs(spark, folder), spec.allow, spec.deny)


def rename_airline_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The airline spec's columns renamed by convention, values kept as text."""
    spec = fl.AIRLINES
    raw = read_legs(spark, folder)
    cols = spec.columns(raw.columns)
    names = output_names(cols, fl.CONVENTION, spec.strip_globs)
    return raw.select(*[F.col(c).alias(n) for c, n in zip(cols, names)])


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.raw_column_profile(read_legs(spark, folder))


def duplicate_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_raw_rows(read_legs(spark, folder))


def restated_legs(spark: SparkSession, folder: str) -> DataFrame:
    return quality.restated_legs(read_legs(spark, folder))


def late_rows_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_rows_by_file(wh.normalize_legs(read_legs(spark, folder)))


def dimension_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dimension_attribute_conflicts(read_legs(spark, folder))


def number_distinct_legs(spark: SparkSession, folder: str) -> DataFrame:
    """A gap-free number for every distinct leg id, in id order."""
    ids = normalize(read_legs(spark, folder).select("id_basica"), None, fl.CONVENTION)
    return number_in_order(ids, "id_basica", "numero")


# ---- dimensions and geography --------------------------------------------

def calendar_table(spark: SparkSession, folder: str) -> DataFrame:
    """The default 2000-2020 calendar (the feed's dates never change it)."""
    return wh.calendar_dimension(spark)


def airline_table(spark: SparkSession, folder: str) -> DataFrame:
    return wh.airline_dimension(read_legs(spark, folder))


def aircraft_table(spark: SparkSession, folder: str) -> DataFrame:
    return wh.aircraft_dimension(read_legs(spark, folder))


def identifier_table(spark: SparkSession, folder: str) -> DataFrame:
    return wh.identifier_dimension(read_legs(spark, folder))


def airport_table(spark: SparkSession, folder: str) -> DataFrame:
    return wh.airport_dimension(read_legs(spark, folder), read_gazetteer(spark, folder))


def stack_airport_roles(spark: SparkSession, folder: str) -> DataFrame:
    return wh.airport_offers(read_legs(spark, folder), with_role=True)


def geocode_places(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct airport place in the feed with its gazetteer coordinates, misses kept."""
    offers = wh.airport_offers(read_legs(spark, folder), with_role=False)
    return wh.geocode_places(offers, read_gazetteer(spark, folder)).select(
        "nome_municipio", "sigla_uf", "nome_pais", "search_key", "place_id", "latitude", "longitude"
    )


def reverse_geocode_points(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest gazetteer place of every geocoded airport point."""
    places = geocode_places(spark, folder)
    near = nearest_places(places, read_gazetteer(spark, folder))
    return near.select(
        "latitude", "longitude", "place_id", "distance_km", F.coalesce("cc", F.lit("")).alias("alpha2code")
    )


def geocode_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Airport places the gazetteer cannot place, with the airports and leg ends they affect."""
    offers = wh.airport_offers(read_legs(spark, folder), with_role=False)
    usage = offers.groupBy("nome_municipio", "sigla_uf", "nome_pais").agg(
        F.count_distinct("id").alias("airports"), F.count(F.lit(1)).alias("ends")
    )
    located = wh.geocode_places(usage, read_gazetteer(spark, folder))
    missing = located.where(F.col("latitude").isNull() | F.col("longitude").isNull())
    return missing.join(usage, ["nome_municipio", "sigla_uf", "nome_pais"]).select(
        "nome_municipio", "sigla_uf", "nome_pais", "search_key", "airports", "ends"
    )


def suggest_places_for_misses(spark: SparkSession, folder: str) -> DataFrame:
    """For each airport place the gazetteer cannot place, its closest-spelled place in the same state."""
    found = closest_spellings(geocode_misses(spark, folder), read_gazetteer(spark, folder), *wh.place_columns())
    return found.select(
        *wh.place_columns(), "place_id", F.col("search_key").alias("sugestao"), "latitude", "longitude", F.col("distance").alias("distancia")
    )


# ---- fact and serving -----------------------------------------------------

def flight_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Every leg whose nine lookups match, with the dimension keys first."""
    return _fact(spark, folder)


def rejected_legs(spark: SparkSession, folder: str) -> DataFrame:
    return wh.rejected_legs(wh.normalize_legs(read_legs(spark, folder)), wh.calendar_dimension(spark))


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly file: raw rows, loaded rows, rejected rows and repeated rows."""
    raw = read_legs(spark, folder)
    status = wh.fact_with_status(wh.normalize_legs(raw), wh.calendar_dimension(spark))
    loaded = status.groupBy("nome_arquivo").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("reason").isNull()).alias("fact_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"),
    )
    distinct_rows = (
        raw.select(F.coalesce(F.col("nm_arquivo"), F.lit("")).alias("nome_arquivo"), "id_basica", "id_arquivo")
        .distinct()
        .groupBy("nome_arquivo")
        .agg(F.count(F.lit(1)).alias("_distinct"))
    )
    return loaded.join(distinct_rows, "nome_arquivo", "left").select(
        "nome_arquivo",
        "raw_rows",
        "fact_rows",
        "rejected_rows",
        (F.col("raw_rows") - F.coalesce("_distinct", F.lit(0))).alias("repeated_rows"),
    )


def flight_geo_dataset(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_legs(spark, folder)
    cal = wh.calendar_dimension(spark)
    fact = wh.flight_fact(wh.normalize_legs(raw), cal)
    # stored first: the join checks their size before it reads them
    airlines = cut_lineage(wh.airline_dimension(raw))
    airports = cut_lineage(wh.airport_dimension(raw, read_gazetteer(spark, folder)))
    return wh.flight_geo_dataset(fact, airlines, airports, cal)


SERVING_ORDER = ("Decolagem", "Pouso", "Aeronave", "Tipo_linha", "Assentos_ofertados")


def cap_serving_rows(spark: SparkSession, folder: str, limit: int = 100_000) -> DataFrame:
    """The serving dataset cut to the dashboard's row limit, in a repeatable order."""
    order = list(SERVING_ORDER) + [c for c in fl.SERVING_COLUMNS if c not in SERVING_ORDER]
    return cap_rows(flight_geo_dataset(spark, folder), order, limit)


def sample_serving_rows(spark: SparkSession, folder: str, limit: int = 100_000) -> DataFrame:
    """As many rows of the serving dataset as the dashboard takes, drawn fairly from all
    months and airlines, for maps and charts that the earliest flights alone would mislead."""
    return sample_rows(flight_geo_dataset(spark, folder), limit, fl.SERVING_COLUMNS)


def dashboard_charts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dashboard_charts(flight_geo_dataset(spark, folder))


# ---- reports ---------------------------------------------------------------

def _report(name: str):
    fn = getattr(reports, name)

    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(_fact(spark, folder), wh.calendar_dimension(spark))

    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


flights_per_airline_year = _report("flights_per_airline_year")
flights_per_route_month = _report("flights_per_route_month")
airport_movements_daily = _report("airport_movements_daily")
busiest_airports_per_year = _report("busiest_airports_per_year")
domestic_international_monthly = _report("domestic_international_monthly")
seats_offered_per_airline_month = _report("seats_offered_per_airline_month")
load_factor_per_airline_year = _report("load_factor_per_airline_year")
cargo_mail_per_route_year = _report("cargo_mail_per_route_year")
legs_by_weekday_and_half = _report("legs_by_weekday_and_half")
aircraft_usage_per_year = _report("aircraft_usage_per_year")
approx_distinct_registrations_per_airline_year = _report("approx_distinct_registrations_per_airline_year")
airline_market_share_year = _report("airline_market_share_year")
monthly_traffic_kpis = _report("monthly_traffic_kpis")
overnight_legs_per_month = _report("overnight_legs_per_month")
legs_per_category_year = _report("legs_per_category_year")
route_first_last_service = _report("route_first_last_service")
airline_active_months = _report("airline_active_months")


def top_routes_per_airline(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_routes_per_airline(_fact(spark, folder))


def country_pair_flows_year(spark: SparkSession, folder: str) -> DataFrame:
    kept = wh.kept_legs(wh.normalize_legs(read_legs(spark, folder)), wh.calendar_dimension(spark))
    return reports.country_pair_flows_year(kept)


def state_pair_flows_year(spark: SparkSession, folder: str) -> DataFrame:
    kept = wh.kept_legs(wh.normalize_legs(read_legs(spark, folder)), wh.calendar_dimension(spark))
    return reports.state_pair_flows_year(kept)


def route_arcs_map(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_legs(spark, folder)
    fact = wh.flight_fact(wh.normalize_legs(raw), wh.calendar_dimension(spark))
    return reports.route_arcs_map(fact, wh.airport_dimension(raw, read_gazetteer(spark, folder)))
