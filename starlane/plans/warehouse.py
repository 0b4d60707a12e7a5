"""Builders of the flight warehouse tables, as lazy DataFrames.

``normalize_legs`` types the whole raw feed; the dimension builders carve and
deduplicate their columns; ``airport_dimension`` adds coordinates and the
nearest country code from a gazetteer; ``fact_with_status`` resolves the nine
keys and labels each leg as loaded or rejected in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.functions.dates import date_names, date_parts, date_series, half_year, period_label, year_month_code
from starlane.functions.geo import place_search_key
from starlane.functions.parsing import quote
from starlane.operators.columns import normalize, output_names, project_fact, typed_expr
from starlane.operators.dimensions import add_surrogate_key, dedupe_by_key
from starlane.operators.geo import geocode, nearest_places
from starlane.operators.keys import join_roles, lookup_date_keys, resolve_keys
from starlane.plans import flights as fl
from starlane.sources.storage import cut_lineage
from starlane.spec import TableSpec


def normalize_legs(raw: DataFrame) -> DataFrame:
    """All 110 raw columns typed by prefix, names expanded, missing values filled."""
    return normalize(raw.select(*fl.RAW_COLUMNS), None, fl.CONVENTION)


def calendar_dimension(spark: SparkSession, start: str = fl.CALENDAR_START, end: str = fl.CALENDAR_END, padded_year_month: bool = False) -> DataFrame:
    """One row per day from ``start`` to ``end`` with names, period numbers and a key.

    ``numero_semana`` is the day of the week (Sunday 1 to Saturday 7) and
    ``numero_ano_mes`` joins year and month digits without padding unless
    ``padded_year_month`` is set.  ``id`` counts days from 1 at ``start``.
    """
    d = F.col("data")
    semester = half_year(d)
    parts, names = date_parts(d), date_names(d)
    quarter = parts["trimestre"]
    days = date_series(spark, start, end)
    table = days.select(
        d,
        parts["ano"].cast("double").alias("numero_ano"),
        semester.cast("double").alias("numero_semestre"),
        period_label(semester, "half").alias("nome_semestre"),
        quarter.cast("double").alias("numero_trimestre"),
        period_label(quarter, "quarter").alias("nome_trimestre"),
        parts["mes"].cast("double").alias("numero_mes"),
        names["mes"].alias("nome_mes"),
        parts["semana"].cast("double").alias("numero_semana"),
        names["dia_semana"].alias("nome_dia_semana"),
        parts["dia"].cast("double").alias("numero_dia"),
        year_month_code(d, padded_year_month).cast("double").alias("numero_ano_mes"),
    )
    return add_surrogate_key(table, "data", start)


def dimension_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """The spec's columns of every raw row, typed, filled and named for the table."""
    return normalize(raw, spec, fl.CONVENTION)


def extract_dimension(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """One member per ``id`` with the attributes of one row carrying it."""
    return dedupe_by_key(dimension_rows(raw, spec), ["id"])


def dimension_rows_from_legs(legs: DataFrame, spec: TableSpec) -> DataFrame:
    """Like ``dimension_rows`` but from already normalized legs: a column's
    typed value depends only on its raw prefix, so the table is a projection
    of the normalized feed, renamed by the spec."""
    raw = spec.columns(list(fl.RAW_COLUMNS))
    names = output_names(raw, fl.CONVENTION, spec.strip_globs)
    return legs.select(*[F.col(fl.CONVENTION.expand(c)).alias(n) for c, n in zip(raw, names)])


def table_names(spec: TableSpec) -> list[str]:
    """What the raw columns of ``spec`` are called in its table, in the feed's order."""
    return output_names(spec.columns(list(fl.RAW_COLUMNS)), fl.CONVENTION, spec.strip_globs)


def airline_dimension(raw: DataFrame) -> DataFrame:
    return extract_dimension(raw, fl.AIRLINES)


def aircraft_dimension(raw: DataFrame) -> DataFrame:
    return extract_dimension(raw, fl.AIRCRAFT)


def identifier_dimension(raw: DataFrame) -> DataFrame:
    return extract_dimension(raw, fl.IDENTIFIERS)


def airport_offers(raw: DataFrame, with_role: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Both airport ends of every leg as rows of the nine airport fields.

    Each end is named by its own spec (so no ``_destino`` suffix survives) and
    both are combined by name, reading the raw columns once.
    """
    structs = []
    for role, spec in (("origem", fl.AIRPORTS_ORIGIN), ("destino", fl.AIRPORTS_DESTINATION)):
        cols = spec.columns(list(fl.RAW_COLUMNS))
        names = output_names(cols, fl.CONVENTION, spec.strip_globs)
        by_name = dict(zip(names, cols))
        fields = [f"{typed_expr(by_name[n], fl.CONVENTION)} AS {quote(n)}" for n in fl.AIRPORT_FIELDS]
        if with_role:
            fields = [f"'{role}' AS role", *fields]
        structs.append(f"struct({', '.join(fields)})")
    return raw.selectExpr(*keep, f"inline(array({', '.join(structs)}))")


def airport_offers_from_legs(legs: DataFrame, with_role: bool = True) -> DataFrame:
    """``airport_offers`` over already normalized legs."""
    structs = []
    for role, spec in (("origem", fl.AIRPORTS_ORIGIN), ("destino", fl.AIRPORTS_DESTINATION)):
        cols = spec.columns(list(fl.RAW_COLUMNS))
        names = output_names(cols, fl.CONVENTION, spec.strip_globs)
        by_name = dict(zip(names, cols))
        fields = [F.col(fl.CONVENTION.expand(by_name[n])).alias(n) for n in fl.AIRPORT_FIELDS]
        if with_role:
            fields = [F.lit(role).alias("role"), *fields]
        structs.append(F.struct(*fields))
    return legs.select(F.inline(F.array(*structs)))


def place_columns() -> list[str]:
    return ["nome_municipio", "sigla_uf", "nome_pais"]


def geocode_places(places: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Distinct (city, state, country) rows with search key, place and coordinates."""
    keyed = places.select(*place_columns()).distinct().withColumn(
        "search_key", place_search_key(F.col("nome_municipio"), F.col("sigla_uf"), F.col("nome_pais"))
    )
    return geocode(keyed, gazetteer, "search_key")


def locate_airports(members: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add latitude, longitude and alpha2code to airport members.

    Each distinct place is geocoded once and each distinct point is
    reverse-geocoded once; the results are joined back by value.
    """
    places = geocode_places(members, gazetteer).select(*place_columns(), "latitude", "longitude")
    near = nearest_places(places, gazetteer).select("latitude", "longitude", "cc")
    located = places.join(near, ["latitude", "longitude"], "left").select(
        *place_columns(),
        "latitude",
        "longitude",
        F.coalesce(F.col("cc"), F.lit("")).alias("alpha2code"),
    )
    return members.join(located, place_columns(), "left").select(
        *fl.AIRPORT_FIELDS, "latitude", "longitude", F.coalesce("alpha2code", F.lit("")).alias("alpha2code")
    )


def airport_members(raw: DataFrame) -> DataFrame:
    """Every airport seen at either end, one row per id."""
    return dedupe_by_key(airport_offers(raw, with_role=False), ["id"])


def airport_dimension(raw: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every airport seen at either end, one row per id, located on the map.

    The members (one small row per airport) are materialized once, since the
    place lookup, the point lookup and the final join all read them.
    """
    return locate_airports(cut_lineage(airport_members(raw)), gazetteer)


def fact_with_status(
    legs: DataFrame,
    calendar: DataFrame,
    dims: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Normalized legs with the nine keys and a ``reason`` that is null for loaded legs.

    Date keys come from the calendar; a null date or one outside it gives
    ``'<column> null'`` or ``'<column> out of range'`` for the first failing
    date in take-off, landing, reference, system order.  With ``dims`` the
    entity keys are looked up in them too (a miss gives ``'<column> unknown'``);
    without, the dimensions are taken to come from these same legs, where
    every entity key resolves to itself.
    """
    if dims is None:
        keyed = legs.select(
            "*", *[F.col(lk.fact_column).alias(lk.foreign_key) for lk in fl.ENTITY_LOOKUPS]
        )
    else:
        keyed = resolve_keys(legs, dims, fl.ENTITY_LOOKUPS, how="left")
    dated = lookup_date_keys(
        keyed, calendar.select("data", "id"), {lk.foreign_key: lk.fact_column for lk in fl.DATE_LOOKUPS}, how="left"
    )
    by_column = {lk.fact_column: lk.foreign_key for lk in fl.DATE_LOOKUPS}
    reason = None
    checks = []
    for column in fl.DATE_CHECK_ORDER:
        checks.append((F.col(column).isNull(), F.lit(f"{column} null")))
        checks.append((F.col(by_column[column]).isNull(), F.lit(f"{column} out of range")))
    if dims is not None:
        for lk in fl.ENTITY_LOOKUPS:
            checks.append((F.col(lk.foreign_key).isNull(), F.lit(f"{lk.fact_column} unknown")))
    for cond, text in checks:
        reason = F.when(cond, text) if reason is None else reason.when(cond, text)
    return dated.withColumn("reason", reason)


def flight_fact(legs: DataFrame, calendar: DataFrame, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per normalized leg whose nine lookups match: the keys, then the
    columns the fact spec keeps, in raw order."""
    loaded = fact_with_status(legs, calendar, dims).where(F.col("reason").isNull())
    return project_fact(loaded, list(fl.FACT_KEYS), fl.FACT, fl.RAW_COLUMNS, fl.CONVENTION)


def kept_legs(legs: DataFrame, calendar: DataFrame) -> DataFrame:
    """The normalized legs the fact keeps, with all their own fields."""
    return fact_with_status(legs, calendar).where(F.col("reason").isNull())


def rejected_legs(legs: DataFrame, calendar: DataFrame, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """The legs the fact drops, with the first failing lookup."""
    return fact_with_status(legs, calendar, dims).where(F.col("reason").isNotNull()).select(
        "id_basica", "id_arquivo", "nome_arquivo", "reason"
    )


def flight_geo_dataset(fact: DataFrame, airlines: DataFrame, airports: DataFrame, calendar: DataFrame) -> DataFrame:
    """The 16-column serving dataset: take-off feeds the origin columns, landing the destination ones.

    Airline, calendar and airport are joined by role; each dimension is
    size-checked once and broadcast to the fact.
    """
    f = fact.select(
        "id_companhia", "id_aerodromo_decolagem", "id_aerodromo_pouso", "id_data_decolagem", "id_data_pouso",
        F.col("descricao_modelo").alias("Aeronave"),
        F.col("descricao_natureza_tipo_linha").alias("Tipo_linha"),
        F.col("numero_assentos_ofertados").alias("Assentos_ofertados"),
    )
    f = join_roles(f, airlines, {"companhia": ("id_companhia", {"Companhia": "nome"})})
    f = join_roles(f, calendar, {"decolagem": ("id_data_decolagem", {"Decolagem": "data"}), "pouso": ("id_data_pouso", {"Pouso": "data"})})
    place = {"Cidade": "nome_municipio", "Pais": "nome_pais", "Latitude": "latitude", "Longitude": "longitude", "Alpha2Code": "alpha2code"}
    f = join_roles(
        f,
        airports,
        {
            "origem": ("id_aerodromo_decolagem", {f"{k}_origem": v for k, v in place.items()}),
            "destino": ("id_aerodromo_pouso", {f"{k}_destino": v for k, v in place.items()}),
        },
    )
    return f.select(*fl.SERVING_COLUMNS)
