"""Plan shape checks and properties over generated feeds."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starlane.plans import flights as fl
from starlane.plans import jobs, loads
from starlane.plans import warehouse as wh
from starlane.plans.archives import HEADER, landed_rows
from starlane.plans.inputs import read_archives
from starlane.sources.archives import inspect_archives, unpack_archives


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm_and_never_gather_fact_rows(spark, sf001):
    for job in (jobs.flights_per_airline_year, jobs.airport_movements_daily, jobs.top_routes_per_airline,
                jobs.monthly_traffic_kpis, jobs.restated_legs, jobs.raw_column_profile):
        plan = _plan(job(spark, sf001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan, job.__name__
        assert "SinglePartition" not in plan, job.__name__


def test_numbering_gathers_only_bucket_sizes(spark, sf001):
    plan = _plan(jobs.number_distinct_legs(spark, sf001))
    # the one single-partition step sums per-bucket counts, at most 2**12 rows
    gathered = plan.split("Exchange SinglePartition")[1].split("\n")[1]
    assert plan.count("Exchange SinglePartition") == 1 and "_bucket" in gathered


def test_scan_reads_only_needed_columns(spark, sf001):
    # a fact cached by another test would stand in for the scan
    spark.catalog.clearCache()
    plan = _plan(jobs.flights_per_airline_year(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.startswith("struct<id_empresa:string,dt_referencia:string,dt_partida_real:string,dt_chegada_real:string,dt_si")
    assert "nm_empresa" not in schema and "id_basica" not in schema


def test_dimension_lookups_are_broadcast(spark, sf001, scratch):
    raw = jobs.read_legs(spark, sf001)
    dims = loads.write_dimensions(spark, raw, jobs.read_gazetteer(spark, sf001), scratch)
    plan = _plan(wh.flight_fact(wh.normalize_legs(raw), wh.calendar_dimension(spark), dims))
    assert plan.count("BroadcastHashJoin") >= 9
    assert "SortMergeJoin" not in plan


def test_archives_are_unzipped_once_and_their_bytes_never_shuffled(spark, data_root):
    listing = read_archives(spark, f"{data_root}/sf0.01")
    unzip = _plan(unpack_archives(listing))
    assert "MapInPandas" in unzip and "Exchange" not in unzip
    # rows and the choice of deliveries both come from the stored lines
    landing = _plan(landed_rows(listing))
    assert "MapInPandas" not in landing and "content" not in landing


def test_inventory_from_stored_lines_equals_the_one_from_archives(spark, data_root):
    for folder in ("sf0.01", "odd"):
        listing = read_archives(spark, f"{data_root}/{folder}")
        from_lines = inspect_archives(listing, HEADER, unpack_archives(listing)).collect()
        assert sorted(from_lines) == sorted(inspect_archives(listing, HEADER).collect())


_dates = st.sampled_from(["2000-01-01", "2005-6-7", "1999-12-31", "2021-01-01", "2010-02-30", "31/12/2010", "", None,
                          "2020-12-31 23:59:00"])
_ids = st.sampled_from(["1", "2", " 3 ", "4.9", "", None, "x", "99999999999"])
_row = st.fixed_dictionaries({
    "id_basica": st.sampled_from(["1", "2", "3"]),
    "id_empresa": _ids, "nm_empresa": st.sampled_from(["A", "a ", None, "Ç"]),
    "id_equipamento": _ids, "id_di": _ids,
    "id_aerodromo_origem": _ids, "nm_municipio_origem": st.sampled_from(["São", "Rio", None]),
    "id_aerodromo_destino": _ids, "nm_municipio_destino": st.sampled_from(["São", "Rio", None]),
    "dt_referencia": _dates, "dt_partida_real": _dates, "dt_chegada_real": _dates, "dt_sistema": _dates,
    "nr_assentos_ofertados": st.sampled_from(["10", "1,5", "NaN", None, " 7 "]),
})


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_row, min_size=1, max_size=30), parts=st.integers(min_value=1, max_value=5))
def test_generated_feeds_keep_every_row_and_unique_keys(spark, rows, parts):
    data = [tuple(r.get(c) for c in fl.RAW_COLUMNS) for r in rows]
    raw = spark.createDataFrame(data, fl.RAW_SCHEMA).repartition(parts)
    legs = wh.normalize_legs(raw)
    calendar = wh.calendar_dimension(spark)
    fact = wh.flight_fact(legs, calendar).collect()
    rejected = wh.rejected_legs(legs, calendar).collect()
    assert len(fact) + len(rejected) == len(rows)
    for build, column in ((wh.airline_dimension, "id_empresa"), (wh.aircraft_dimension, "id_equipamento"),
                          (wh.identifier_dimension, "id_di")):
        ids = [r.id for r in build(raw).collect()]
        assert len(ids) == len(set(ids))
        assert set(ids) == {r[0] for r in legs.select(column).collect()}
    # the same feed in one partition gives the same fact
    again = wh.flight_fact(wh.normalize_legs(raw.coalesce(1)), calendar).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, fact), key=repr)
    low, high = dt.date(2000, 1, 1), dt.date(2020, 12, 31)
    for r in rejected:
        assert r.reason.endswith(" null") or r.reason.endswith(" out of range")
    assert all(1 <= r.id_data_decolagem <= (high - low).days + 1 for r in fact)
