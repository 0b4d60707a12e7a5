"""Traffic reports over the flight fact and its dimensions.

Each function takes warehouse tables as DataFrames and returns one report.
Dates come from the calendar through the fact's date keys, so a report over
a written warehouse needs nothing but its tables.  The calendar and airport
dimensions join after a size check; everything else is one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlane.operators.aggregates import count_flights, month_start, safe_ratio, share_of, top_k
from starlane.operators.keys import broadcast_if_small


def with_dates(fact: DataFrame, calendar: DataFrame, *roles: str) -> DataFrame:
    """Add the calendar date of each named date key (``decolagem``, ``pouso``)."""
    cal = broadcast_if_small(calendar.select("id", "data"))
    out = fact
    for role in roles:
        key = f"id_data_{role}"
        side = cal.select(F.col("id").alias(f"_{role}_id"), F.col("data").alias(f"data_{role}"))
        out = out.join(side, F.col(key) == F.col(f"_{role}_id")).drop(f"_{role}_id")
    return out


def flights_per_airline_year(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Legs per airline and take-off year: the dashboard's metric."""
    return count_flights(with_dates(fact, calendar, "decolagem"), ["id_companhia"], "data_decolagem", "year").select(
        "id_companhia", F.col("ano").cast("int"), "voos"
    )


def flights_per_route_month(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Legs, seats and paid passengers per directed airport pair and take-off month."""
    f = with_dates(fact, calendar, "decolagem")
    return f.groupBy("id_aerodromo_decolagem", "id_aerodromo_pouso", month_start(F.col("data_decolagem")).alias("mes")).agg(
        F.count(F.lit(1)).alias("voos"),
        F.sum("numero_assentos_ofertados").alias("assentos"),
        F.sum("numero_passag_pagos").alias("passageiros"),
    )


def _movements(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each leg once at each end: (airport, date, departure 0/1, arrival 0/1)."""
    f = with_dates(fact, calendar, "decolagem", "pouso")
    return f.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("id_aerodromo_decolagem").alias("id_aerodromo"),
                    F.col("data_decolagem").alias("data"),
                    F.lit(1).alias("partida"),
                    F.lit(0).alias("chegada"),
                ),
                F.struct(
                    F.col("id_aerodromo_pouso").alias("id_aerodromo"),
                    F.col("data_pouso").alias("data"),
                    F.lit(0).alias("partida"),
                    F.lit(1).alias("chegada"),
                ),
            )
        )
    )


def airport_movements_daily(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Departures and arrivals per airport and day, each leg counted at both ends."""
    return (
        _movements(fact, calendar)
        .groupBy("id_aerodromo", "data")
        .agg(F.sum("partida").cast("long").alias("partidas"), F.sum("chegada").cast("long").alias("chegadas"))
        .withColumn("movimentos", F.col("partidas") + F.col("chegadas"))
    )


def busiest_airports_per_year(fact: DataFrame, calendar: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` airports with most departures plus arrivals in each year."""
    moves = (
        _movements(fact, calendar)
        .groupBy(F.year("data").alias("ano"), "id_aerodromo")
        .agg(F.count(F.lit(1)).alias("movimentos"))
    )
    ranked = top_k(moves, ["ano"], [F.col("movimentos").desc(), F.col("id_aerodromo").asc()], k)
    return ranked.select(F.col("ano").cast("int"), F.col("posicao").cast("int"), "id_aerodromo", "movimentos")


def top_routes_per_airline(fact: DataFrame, k: int = 5) -> DataFrame:
    """Each airline's ``k`` most flown directed routes over all dates."""
    routes = fact.groupBy("id_companhia", "id_aerodromo_decolagem", "id_aerodromo_pouso").agg(
        F.count(F.lit(1)).alias("voos")
    )
    ranked = top_k(
        routes,
        ["id_companhia"],
        [F.col("voos").desc(), F.col("id_aerodromo_decolagem").asc(), F.col("id_aerodromo_pouso").asc()],
        k,
    )
    return ranked.select("id_companhia", F.col("posicao").cast("int"), "id_aerodromo_decolagem", "id_aerodromo_pouso", "voos")


def domestic_international_monthly(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Legs per take-off month and leg nature, with the nature's share of the month."""
    counts = count_flights(with_dates(fact, calendar, "decolagem"), ["descricao_natureza_etapa"], "data_decolagem", "month")
    return counts.select("mes", "descricao_natureza_etapa", "voos", share_of(["mes"]))


def seats_offered_per_airline_month(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    f = with_dates(fact, calendar, "decolagem")
    return f.groupBy("id_companhia", month_start(F.col("data_decolagem")).alias("mes")).agg(
        F.count(F.lit(1)).alias("voos"), F.sum("numero_assentos_ofertados").alias("assentos")
    )


def load_factor_per_airline_year(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Available and revenue passenger-km per airline and year, and their ratio."""
    f = with_dates(fact, calendar, "decolagem")
    agg = f.groupBy("id_companhia", F.year("data_decolagem").cast("int").alias("ano")).agg(
        F.sum("numero_ask").alias("ask"), F.sum("numero_rpk").alias("rpk")
    )
    return agg.withColumn("load_factor", safe_ratio(F.col("rpk"), F.col("ask")))


def cargo_mail_per_route_year(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    f = with_dates(fact, calendar, "decolagem")
    return f.groupBy("id_aerodromo_decolagem", "id_aerodromo_pouso", F.year("data_decolagem").cast("int").alias("ano")).agg(
        F.count(F.lit(1)).alias("voos"),
        F.sum("kg_carga_paga").alias("carga_paga_kg"),
        F.sum("kg_carga_gratis").alias("carga_gratis_kg"),
        F.sum("kg_correio").alias("correio_kg"),
    )


def legs_by_weekday_and_half(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Legs by the calendar's weekday name and half-year label of the take-off day."""
    cal = broadcast_if_small(calendar.select("id", "nome_dia_semana", "nome_semestre", "numero_semana"))
    f = fact.select("id_data_decolagem").join(cal, F.col("id_data_decolagem") == F.col("id"))
    return f.groupBy("nome_dia_semana", "nome_semestre", "numero_semana").agg(F.count(F.lit(1)).alias("voos")).select(
        "nome_dia_semana", "nome_semestre", "numero_semana", "voos"
    )


def country_pair_flows_year(kept: DataFrame) -> DataFrame:
    """Legs between origin and destination countries per take-off year, from the legs' own fields."""
    return kept.groupBy(
        F.year("data_partida_real").cast("int").alias("ano"), "nome_pais_origem", "nome_pais_destino"
    ).agg(F.count(F.lit(1)).alias("voos"))


def state_pair_flows_year(kept: DataFrame) -> DataFrame:
    """Legs and seats between states per take-off year, where both states are known."""
    both = kept.where((F.col("sigla_uf_origem") != "") & (F.col("sigla_uf_destino") != ""))
    return both.groupBy(
        F.year("data_partida_real").cast("int").alias("ano"), "sigla_uf_origem", "sigla_uf_destino"
    ).agg(F.count(F.lit(1)).alias("voos"), F.sum("numero_assentos_ofertados").alias("assentos"))


def route_arcs_map(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Legs per directed airport pair with both ends' coordinates."""
    routes = fact.groupBy("id_aerodromo_decolagem", "id_aerodromo_pouso").agg(F.count(F.lit(1)).alias("voos"))
    ports = broadcast_if_small(airports.select("id", "latitude", "longitude"))
    o = ports.select(F.col("id").alias("_o"), F.col("latitude").alias("latitude_origem"), F.col("longitude").alias("longitude_origem"))
    d = ports.select(F.col("id").alias("_d"), F.col("latitude").alias("latitude_destino"), F.col("longitude").alias("longitude_destino"))
    return (
        routes.join(o, F.col("id_aerodromo_decolagem") == F.col("_o"), "left")
        .join(d, F.col("id_aerodromo_pouso") == F.col("_d"), "left")
        .select("id_aerodromo_decolagem", "id_aerodromo_pouso", "voos", "latitude_origem", "longitude_origem", "latitude_destino", "longitude_destino")
    )


def _registration() -> F.Column:
    return F.when(F.col("descricao_matricula") != "", F.col("descricao_matricula"))


def aircraft_usage_per_year(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Legs, hours flown and exact distinct registrations per aircraft type and year."""
    f = with_dates(fact, calendar, "decolagem")
    return f.groupBy("id_aeronave", F.year("data_decolagem").cast("int").alias("ano")).agg(
        F.count(F.lit(1)).alias("voos"),
        F.sum("numero_horas_voadas").alias("horas"),
        F.count_distinct(_registration()).alias("matriculas"),
    )


def approx_distinct_registrations_per_airline_year(fact: DataFrame, calendar: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact legs and an estimate of distinct registrations per airline and year.

    The estimate is a DataSketches HLL sketch (``hll_sketch_agg``): it merges
    map-side, so no registration list is shuffled, keeps small sets as exact
    hash coupons (a small fleet is counted exactly) and, with ``lg_k`` 14,
    has about 0.8% relative standard error on large ones.
    """
    f = with_dates(fact, calendar, "decolagem")
    return f.groupBy("id_companhia", F.year("data_decolagem").cast("int").alias("ano")).agg(
        F.count(F.lit(1)).alias("voos"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_registration(), lg_k)).cast("double").alias("matriculas_aprox"),
    )


def airline_market_share_year(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each airline's share of the year's legs and its rank (equal counts share a place)."""
    counts = count_flights(with_dates(fact, calendar, "decolagem"), ["id_companhia"], "data_decolagem", "year")
    rank = F.rank().over(Window.partitionBy("ano").orderBy(F.col("voos").desc()))
    return counts.select(
        F.col("ano").cast("int"), "id_companhia", "voos", share_of(["ano"]), rank.cast("int").alias("posicao")
    )


def monthly_traffic_kpis(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    f = with_dates(fact, calendar, "decolagem")
    agg = f.groupBy(month_start(F.col("data_decolagem")).alias("mes")).agg(
        F.count(F.lit(1)).alias("voos"),
        F.sum("numero_assentos_ofertados").alias("assentos"),
        F.sum("numero_passag_pagos").alias("passageiros_pagos"),
        F.sum("numero_ask").alias("ask"),
        F.sum("numero_rpk").alias("rpk"),
    )
    return agg.withColumn("load_factor", safe_ratio(F.col("rpk"), F.col("ask")))


def overnight_legs_per_month(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Legs landing on a later (or, in error, an earlier) day than take-off, per month."""
    f = with_dates(fact, calendar, "decolagem", "pouso")
    agg = f.groupBy(month_start(F.col("data_decolagem")).alias("mes")).agg(
        F.count(F.lit(1)).alias("voos"),
        F.count_if(F.col("data_pouso") > F.col("data_decolagem")).alias("pernoite"),
        F.count_if(F.col("data_pouso") < F.col("data_decolagem")).alias("antes"),
    )
    return agg.withColumn("share_pernoite", F.col("pernoite") / F.col("voos"))


def legs_per_category_year(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Legs per identifier-digit category and year, with the category's share of the year."""
    counts = count_flights(with_dates(fact, calendar, "decolagem"), ["id_digito_identificador"], "data_decolagem", "year")
    return counts.select("id_digito_identificador", F.col("ano").cast("int"), "voos", share_of(["ano"]))


def route_first_last_service(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    f = with_dates(fact, calendar, "decolagem")
    return f.groupBy("id_aerodromo_decolagem", "id_aerodromo_pouso").agg(
        F.min("data_decolagem").alias("primeiro_voo"),
        F.max("data_decolagem").alias("ultimo_voo"),
        F.count(F.lit(1)).alias("voos"),
        F.count_distinct("id_companhia").alias("companhias"),
    )


def airline_active_months(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    f = with_dates(fact, calendar, "decolagem").withColumn("_mes", month_start(F.col("data_decolagem")))
    return f.groupBy("id_companhia").agg(
        F.min("_mes").alias("primeiro_mes"),
        F.max("_mes").alias("ultimo_mes"),
        F.count_distinct("_mes").alias("meses_ativos"),
        F.count(F.lit(1)).alias("voos"),
    )


def dashboard_charts(dataset: DataFrame) -> DataFrame:
    """Every chart of the flight dashboard from one pass over the serving dataset.

    The charts are the dataset's ``count`` metric (and seat sum) over each of
    its descriptive columns and both time columns.  All of them are grouping
    sets of one aggregation, so the dataset is scanned and shuffled once.
    Returned long: ``chart``, ``x``, ``series``, ``voos``, ``assentos``.
    """
    d = dataset.select(
        "Companhia", "Aeronave", "Tipo_linha", "Pais_origem", "Pais_destino", "Cidade_origem", "Cidade_destino",
        "Alpha2Code_origem", "Alpha2Code_destino",
        F.trunc("Decolagem", "month").alias("mes_decolagem"),
        F.trunc("Pouso", "month").alias("mes_pouso"),
        "Assentos_ofertados",
    )
    charts = {
        "voos_por_companhia": ("Companhia", None),
        "voos_por_aeronave": ("Aeronave", None),
        "voos_por_tipo_linha": ("Tipo_linha", None),
        "decolagens_por_mes": ("mes_decolagem", "Tipo_linha"),
        "pousos_por_mes": ("mes_pouso", "Tipo_linha"),
        "fluxo_entre_paises": ("Pais_origem", "Pais_destino"),
        "fluxo_entre_cidades": ("Cidade_origem", "Cidade_destino"),
        "mapa_origem": ("Alpha2Code_origem", None),
        "mapa_destino": ("Alpha2Code_destino", None),
    }
    cols = sorted({c for x, s in charts.values() for c in (x, s) if c})
    sets = [[F.col(x)] + ([F.col(s)] if s else []) for x, s in charts.values()]
    agg = d.groupingSets(sets, *[F.col(c) for c in cols]).agg(
        F.count(F.lit(1)).alias("voos"),
        F.sum("Assentos_ofertados").alias("assentos"),
        F.grouping_id(*[F.col(c) for c in cols]).alias("_gid"),
    )
    chart = x_value = series = None
    for name, (x, s) in charts.items():
        used = {x, s} - {None}
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in used)
        hit = F.col("_gid") == gid
        xv = F.col(x).cast("string")
        sv = F.col(s).cast("string") if s else F.lit(None).cast("string")
        chart = F.when(hit, F.lit(name)) if chart is None else chart.when(hit, F.lit(name))
        x_value = F.when(hit, xv) if x_value is None else x_value.when(hit, xv)
        series = F.when(hit, sv) if series is None else series.when(hit, sv)
    return agg.select(chart.alias("chart"), x_value.alias("x"), series.alias("series"), "voos", "assentos")
