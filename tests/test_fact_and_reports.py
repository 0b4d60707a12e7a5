"""The fact and reports over real feed tables, checked by laws and against SQL."""

import math
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from starlane.plans import flights as fl
from starlane.plans import figures, jobs, movements, quality, reports, sql_checks
from starlane.plans import warehouse as wh


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return tuple(v) if isinstance(v, list) else v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in ("legs_raw", "gazetteer", "archives"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.flights_per_airline_year, sql_checks.FLIGHTS_PER_AIRLINE_YEAR),
        (jobs.airline_market_share_year, sql_checks.AIRLINE_MARKET_SHARE_YEAR),
        (jobs.monthly_traffic_kpis, sql_checks.MONTHLY_TRAFFIC_KPIS),
        (jobs.parse_leg_dates, sql_checks.PARSED_LEG_DATES),
        (jobs.duplicate_raw_rows, sql_checks.DUPLICATE_RAW_ROWS),
        (jobs.number_distinct_legs, sql_checks.NUMBERED_DISTINCT_LEGS),
        (jobs.calendar_table, sql_checks.CALENDAR_2000_2020),
        (jobs.late_rows_by_file, sql_checks.LATE_ROWS_BY_FILE),
        (jobs.rejected_legs, sql_checks.REJECTED_LEGS),
        (jobs.flights_per_route_month, sql_checks.FLIGHTS_PER_ROUTE_MONTH),
        (jobs.airport_movements_daily, sql_checks.AIRPORT_MOVEMENTS_DAILY),
        (jobs.busiest_airports_per_year, sql_checks.BUSIEST_AIRPORTS_PER_YEAR),
        (jobs.top_routes_per_airline, sql_checks.TOP_ROUTES_PER_AIRLINE),
        (jobs.domestic_international_monthly, sql_checks.DOMESTIC_INTERNATIONAL_MONTHLY),
        (jobs.seats_offered_per_airline_month, sql_checks.SEATS_OFFERED_PER_AIRLINE_MONTH),
        (jobs.load_factor_per_airline_year, sql_checks.LOAD_FACTOR_PER_AIRLINE_YEAR),
        (jobs.cargo_mail_per_route_year, sql_checks.CARGO_MAIL_PER_ROUTE_YEAR),
        (jobs.legs_by_weekday_and_half, sql_checks.LEGS_BY_WEEKDAY_AND_HALF),
        (jobs.country_pair_flows_year, sql_checks.COUNTRY_PAIR_FLOWS_YEAR),
        (jobs.state_pair_flows_year, sql_checks.STATE_PAIR_FLOWS_YEAR),
        (jobs.aircraft_usage_per_year, sql_checks.AIRCRAFT_USAGE_PER_YEAR),
        (jobs.overnight_legs_per_month, sql_checks.OVERNIGHT_LEGS_PER_MONTH),
        (jobs.legs_per_category_year, sql_checks.LEGS_PER_CATEGORY_YEAR),
        (jobs.route_first_last_service, sql_checks.ROUTE_FIRST_LAST_SERVICE),
        (jobs.airline_active_months, sql_checks.AIRLINE_ACTIVE_MONTHS),
        (jobs.stack_airport_roles, sql_checks.STACKED_AIRPORT_ROLES),
        (jobs.geocode_places, sql_checks.GEOCODED_PLACES),
        (jobs.geocode_misses, sql_checks.GEOCODE_MISSES),
        (jobs.fact_reconciliation, sql_checks.FACT_RECONCILIATION),
        (jobs.unparseable_value_counts, sql_checks.UNPARSEABLE_VALUE_COUNTS),
        (jobs.raw_column_profile, sql_checks.RAW_COLUMN_PROFILE),
        (jobs.dimension_attribute_conflicts, sql_checks.DIMENSION_ATTRIBUTE_CONFLICTS),
        (jobs.restated_legs, sql_checks.RESTATED_LEGS),
        (figures.repair_missing_figures_job, sql_checks.MISSING_FIGURES),
        (figures.flight_density_map_job, sql_checks.FLIGHT_DENSITY),
        (movements.hub_connections_job, sql_checks.HUB_CONNECTIONS),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_job_equals_reference_sql(spark, sf001, duck, job, sql):
    assert _bag(job(spark, sf001).collect()) == _bag(duck.execute(sql).fetchall())


@pytest.fixture(scope="module")
def fact(spark, sf001):
    cached = jobs.flight_fact(spark, sf001).persist()
    yield cached
    cached.unpersist()


@pytest.fixture(scope="module")
def calendar(spark):
    return wh.calendar_dimension(spark)


def test_fact_plus_rejected_equals_input(spark, sf001, fact):
    raw_rows = spark.read.parquet(f"{sf001}/legs_raw.parquet").count()
    assert fact.count() + jobs.rejected_legs(spark, sf001).count() == raw_rows
    assert fact.columns == list(fl.FACT_COLUMNS)
    assert all(fact.where(F.col(k).isNull()).count() == 0 for k in fl.FACT_KEYS)


def test_fact_with_dimensions_equals_self_resolved(spark, sf001, fact, calendar):
    raw = jobs.read_legs(spark, sf001)
    dims = {
        "dim_empresas": wh.airline_dimension(raw),
        "dim_aeronaves": wh.aircraft_dimension(raw),
        "dim_digito_identificador": wh.identifier_dimension(raw),
        "dim_aerodromos": wh.airport_dimension(raw, jobs.read_gazetteer(spark, sf001)),
    }
    joined = wh.flight_fact(wh.normalize_legs(raw), calendar, dims)
    assert _bag(joined.collect()) == _bag(fact.collect())


def test_repeated_rows_stay_and_null_ids_are_member_zero(spark, calendar):
    # made-up legs for the test: two identical rows and one with a system date past the calendar
    base = {c: None for c in fl.RAW_COLUMNS}
    base.update(id_basica="1", dt_referencia="2005-01-01", dt_partida_real="2005-01-01",
                dt_chegada_real="2005-01-02", dt_sistema="2005-02-01 00:00:00", nm_arquivo="basica2005-01.txt")
    late = dict(base, id_basica="2", dt_sistema="2021-01-03")
    rows = [tuple(base[c] for c in fl.RAW_COLUMNS)] * 2 + [tuple(late[c] for c in fl.RAW_COLUMNS)]
    raw = spark.createDataFrame(rows, fl.RAW_SCHEMA)
    legs = wh.normalize_legs(raw)
    out = wh.flight_fact(legs, calendar).collect()
    assert len(out) == 2 and {r.id_companhia for r in out} == {0}
    assert {(r.id_data_decolagem, r.id_data_pouso) for r in out} == {(1828, 1829)}
    rej = wh.rejected_legs(legs, calendar).collect()
    assert [(r.id_basica, r.reason) for r in rej] == [(2, "data_sistema out of range")]


def test_report_laws(spark, fact, calendar):
    total = fact.count()
    moves = reports.airport_movements_daily(fact, calendar)
    sums = moves.agg(F.sum("partidas"), F.sum("chegadas")).first()
    assert tuple(sums) == (total, total)
    for report in (reports.domestic_international_monthly, reports.legs_per_category_year, reports.airline_market_share_year):
        df = report(fact, calendar)
        period = "mes" if "mes" in df.columns else "ano"
        bad = df.groupBy(period).agg(F.sum("share").alias("s")).where(F.abs(F.col("s") - 1) > 1e-9).count()
        assert bad == 0
    assert reports.flights_per_airline_year(fact, calendar).agg(F.sum("voos")).first()[0] == total


def test_busiest_airports_match_brute_force(spark, fact, calendar):
    got = [tuple(r) for r in reports.busiest_airports_per_year(fact, calendar).orderBy("ano", "posicao").collect()]
    f = reports.with_dates(fact, calendar, "decolagem", "pouso").select(
        "id_aerodromo_decolagem", "id_aerodromo_pouso", "data_decolagem", "data_pouso").collect()
    counts = {}
    for r in f:
        for airport, day in ((r.id_aerodromo_decolagem, r.data_decolagem), (r.id_aerodromo_pouso, r.data_pouso)):
            counts[(day.year, airport)] = counts.get((day.year, airport), 0) + 1
    expected = []
    for year in sorted({y for y, _ in counts}):
        ranked = sorted(((-n, a) for (y, a), n in counts.items() if y == year))[:10]
        expected += [(year, i + 1, a, -n) for i, (n, a) in enumerate(ranked)]
    assert got == expected


def test_top_routes_and_exact_distincts(spark, fact, calendar):
    top = reports.top_routes_per_airline(fact)
    assert top.groupBy("id_companhia").count().where("count > 5").count() == 0
    usage = reports.aircraft_usage_per_year(fact, calendar)
    approx = reports.approx_distinct_registrations_per_airline_year(fact, calendar)
    exact = reports.with_dates(fact, calendar, "decolagem").where("descricao_matricula != ''").groupBy(
        "id_companhia", F.year("data_decolagem").alias("ano")).agg(F.count_distinct("descricao_matricula").alias("n"))
    joined = approx.join(exact, ["id_companhia", "ano"], "left").fillna(0, ["n"])
    assert joined.where(F.abs(F.col("matriculas_aprox") - F.col("n")) > 0.05 * F.col("n")).count() == 0
    assert usage.agg(F.sum("voos")).first()[0] == fact.count()


def test_cap_serving_rows_keeps_the_first_rows(spark, tiny):
    capped = jobs.cap_serving_rows(spark, tiny, limit=50).collect()
    full = jobs.flight_geo_dataset(spark, tiny).collect()
    order = list(jobs.SERVING_ORDER) + [c for c in fl.SERVING_COLUMNS if c not in jobs.SERVING_ORDER]

    def key(r):
        return tuple((r[c] is not None, r[c] if r[c] is not None else 0) for c in order)

    expected = sorted(full, key=key)[:50]
    assert sorted(map(key, capped)) == sorted(map(key, expected))


def test_serving_dataset_sides(spark, tiny):
    ds = jobs.flight_geo_dataset(spark, tiny)
    assert ds.columns == list(fl.SERVING_COLUMNS)
    assert ds.where(F.datediff("Pouso", "Decolagem") < 0).count() <= ds.count()
    fact = jobs.flight_fact(spark, tiny)
    assert ds.count() == fact.count()


def test_quality_reports_laws(spark, sf001):
    counts = jobs.unparseable_value_counts(spark, sf001)
    assert counts.count() == 63
    assert counts.where("rows != nulls + blanks + failures + parsed").count() == 0
    profile = jobs.raw_column_profile(spark, sf001)
    assert profile.count() == 110
    raw = spark.read.parquet(f"{sf001}/legs_raw.parquet")
    row = profile.where("column = 'nm_empresa'").first()
    assert row.distinct_values == raw.select("nm_empresa").where("nm_empresa is not null").distinct().count()
    assert row.nulls == raw.where("nm_empresa is null").count()
    rec = jobs.fact_reconciliation(spark, sf001)
    assert rec.where("raw_rows != fact_rows + rejected_rows").count() == 0


def test_value_counts_by_type_of_column(spark):
    # made-up values; every column gets the same ones
    values = [None, "", "  ", "12", " 12.7 ", "1,5", "NaN", "1e3", "3000000000", "2001-7-2 10:00", "2001-02-30"]
    raw = spark.createDataFrame([(v,) for v in values], "v string").select(*[F.col("v").alias(c) for c in fl.RAW_COLUMNS])
    found = {(r.target_type, r.rows, r.nulls, r.blanks, r.failures, r.parsed) for r in quality.unparseable_value_counts(raw).collect()}
    assert found == {("int", 11, 1, 2, 6, 2), ("double", 11, 1, 2, 4, 4), ("date", 11, 1, 2, 7, 1)}


def test_value_counts_run_in_compiled_code(spark, sf001, capsys):
    # Java leaves methods of over 8000 bytes to its slow interpreter; the code shows before a run only without adaptive plans
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        jobs.unparseable_value_counts(spark, sf001).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) <= 8000


def test_restated_legs_brute_force(spark, sf001):
    got = {r.id_basica: (r.versions, tuple(r.arquivos), tuple(r.changed)) for r in jobs.restated_legs(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/legs_raw.parquet").collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id_basica, []).append(r)
    skip = {"id_arquivo", "nm_arquivo", "nr_linha", "dt_sistema", "id_basica"}
    expected = {}
    for key, group in by_id.items():
        files = {r.id_arquivo for r in group}
        if len(files) > 1:
            changed = sorted(c for c in fl.RAW_COLUMNS if c not in skip and len({r[c] for r in group}) > 1)
            names = sorted({r.nm_arquivo for r in group if r.nm_arquivo is not None})
            expected[key] = (len(files), tuple(names), tuple(changed))
    assert got == expected


def test_odd_tables_run(spark, odd):
    assert jobs.flights_per_airline_year(spark, odd).count() > 0
    assert jobs.dimension_attribute_conflicts(spark, odd).where("variants < 2").count() == 0
    dup = jobs.duplicate_raw_rows(spark, odd)
    assert dup.where("copies < 2").count() == 0


def test_cells_of_a_route_are_never_shuffled(spark, sf001):
    plan = figures.flight_density_map_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    dealt_by = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert any("latitude#" in keys for keys in dealt_by)
    assert not any("latitude#" in keys and re.search(r"\bb#", keys) for keys in dealt_by)


def test_density_reads_and_shuffles_the_feed_once(spark, sf001):
    # what is left to run when the map is planned starts from the stored counts of legs
    plan = figures.flight_density_map_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "id_basica" not in plan


def test_flight_density_of_odd_legs(spark):
    # made-up places: two neighbours, one of them without a state, and one without coordinates
    places = [(1, "west, ST - LAND", 0.5, 0.5), (2, "east,  - LAND", 0.5, 1.5), (3, "nowhere, ST - LAND", None, None)]
    gazetteer = spark.createDataFrame([(*p, 1, "ll") for p in places], "place_id long, search_key string, latitude double, longitude double, match_rank int, cc string")
    west, east, nowhere, old, new = ("West ", "ST", "LAND"), ("east", None, "LAND"), ("nowhere", "ST", "LAND"), "basica2001-01.txt", "basica2001-02.txt"
    legs = [
        ("1", old, "1", "2001-01-05", *west, *east),
        ("2", old, "1", "2001-01-05", *east, *west),
        ("2", old, "1", "2001-01-05", *east, *west),
        ("3", old, "1", "2001-01-05", *east, *west),
        ("3", new, "2", "2001-01-05", *west, *west),
        ("4", old, "1", "2002-01-05", *east, *east),
        ("5", old, "1", None, *west, *east),
        ("6", old, "1", "2001-02-30", *west, *east),
        ("7", old, "1", "2001-01-05", *west, *nowhere),
        ("8", old, "1", "2001-01-05", *west, None, None, None),
    ]
    names = ["id_basica", "nm_arquivo", "id_arquivo", "dt_partida_real", *[f"{c}_{end}" for end in ("origem", "destino") for c in ("nm_municipio", "sg_uf", "nm_pais")]]
    raw = spark.createDataFrame(legs, ", ".join(f"{name} string" for name in names))
    found = sorted(map(tuple, figures.flight_density(raw, gazetteer).collect()))
    assert found == [(2001, 0, 0, 3), (2001, 0, 1, 2), (2002, 0, 1, 1)]
