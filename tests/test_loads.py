"""Loads that are stopped, repeated or given more rows, and single legs followed to the dashboard."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlane.operators.columns import cast_by_prefix, fill_typed_defaults, normalize
from starlane.plans import archives, flights as fl, loads, quality, streams
from starlane.plans import warehouse as wh
from starlane.sources.feed import read_dimension
from starlane.streaming.loaders import append_to_files, read_stream, stream_dedupe


def bag(df):
    return sorted(map(repr, df.collect()))


def test_more_rows_change_no_known_member(spark, sf001, scratch):
    raw, gazetteer = spark.read.parquet(f"{sf001}/legs_raw.parquet"), spark.read.parquet(f"{sf001}/gazetteer.parquet")
    first = {n: set(map(repr, t.collect())) for n, t in loads.write_dimensions(spark, raw.where("dt_referencia < '2008'"), gazetteer, scratch).items()}
    for _ in range(2):
        after = loads.write_dimensions(spark, raw, gazetteer, scratch)
        for name, table in after.items():
            rows = table.collect()
            assert first[name] <= set(map(repr, rows)) and len({r.id for r in rows}) == len(rows)
    expected = wh.airline_dimension(raw).count()
    assert after["dim_empresas"].count() == expected
    merged = bag(archives.merge_airlines(raw, f"{scratch}/merged"))
    assert len(merged) == expected and bag(archives.merge_airlines(raw, f"{scratch}/merged")) == merged


def test_warehouse_from_text_equals_the_archives(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    listing, gazetteer = spark.read.parquet(f"{folder}/archives.parquet"), spark.read.parquet(f"{folder}/gazetteer.parquet")
    legs = wh.normalize_legs(archives.landed_rows(listing).select(*fl.RAW_COLUMNS))
    expected = bag(wh.flight_fact(legs, wh.calendar_dimension(spark)))
    for _ in range(2):
        assert bag(streams.load_from_text(spark, listing, gazetteer, scratch)) == expected


def test_text_survives_a_csv_stream(spark, scratch):
    # made-up names with everything that delimited text could damage
    rows = [(1, 'Aéro "Quote"; x, y'), (2, " padded "), (3, "")]
    frame = spark.createDataFrame(rows, "id int, nome string")
    frame.write.parquet(f"{scratch}/in")
    stream = read_stream(spark, f"{scratch}/in", frame.schema)
    append_to_files(stream, f"{scratch}/out", f"{scratch}/checkpoint", fmt="csv").awaitTermination()
    assert sorted(map(tuple, read_dimension(spark, f"{scratch}/out", frame.schema).collect())) == rows


def test_a_frequent_key_is_deduplicated_in_parts(spark, scratch):
    frame = spark.range(2000).select(F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id")).alias("key"), "id")
    frame.write.parquet(f"{scratch}/in")
    thinned = stream_dedupe(read_stream(spark, f"{scratch}/in", frame.schema), ["key"], spread_by=("id",))
    query = append_to_files(thinned, f"{scratch}/out", f"{scratch}/checkpoint")
    query.awaitTermination()
    assert sorted(r.key for r in spark.read.parquet(f"{scratch}/out").collect()) == [0, *(i for i in range(2000) if i % 10 > 7)]
    seen = [sum(s["numRowsTotal"] for s in p["stateOperators"][i : i + 1]) for p in query.recentProgress[:1] for i in (0, 1)]
    # the second step keeps a row per key, the first one a row per key and part
    assert sorted(seen) == [401, 400 + 8]


def test_reports_on_an_empty_feed_keep_their_rows(spark):
    empty = spark.createDataFrame([], fl.RAW_SCHEMA)
    profile = quality.raw_column_profile(empty).collect()
    assert len(profile) == 110 and {(r.nulls, r.distinct_values, r.max_length) for r in profile} == {(0, 0, None)}
    assert {r.rows for r in quality.unparseable_value_counts(empty).collect()} == {0}


def test_duplicate_report_reads_two_columns(spark, sf001):
    plan = quality.duplicate_raw_rows(spark.read.parquet(f"{sf001}/legs_raw.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id_basica:string,id_arquivo:string>" in plan


def test_typing_in_steps_equals_normalizing(spark, tiny):
    raw = spark.read.parquet(f"{tiny}/legs_raw.parquet")
    steps = fill_typed_defaults(cast_by_prefix(raw, fl.CONVENTION), fl.CONVENTION)
    assert bag(steps.toDF(*[fl.CONVENTION.expand(c) for c in raw.columns])) == bag(normalize(raw, None, fl.CONVENTION))


@pytest.fixture()
def leg(spark):
    """One invented leg from Lisbon to Recife that lands on the next day."""
    known = {
        "id_basica": "7", "id_empresa": "11", "nm_empresa": "Aero", "id_di": "0", "id_equipamento": "5", "ds_modelo": "A330",
        "ds_natureza_tipo_linha": "INTERNACIONAL", "nr_assentos_ofertados": "250", "kg_payload": "1,5", "id_arquivo": "3", "nr_linha": "9",
        "dt_referencia": "2005-03-01", "dt_partida_real": "2005-03-01", "dt_chegada_real": "2005-3-2", "dt_sistema": "2005-04-01 10:00:00",
        "id_aerodromo_origem": "21", "nm_municipio_origem": "Lisboa", "nm_pais_origem": "Portugal",
        "id_aerodromo_destino": "22", "nm_municipio_destino": "Recife", "sg_uf_destino": "PE", "nm_pais_destino": "Brasil",
    }
    return spark.createDataFrame([tuple(known.get(c) for c in fl.RAW_COLUMNS)], fl.RAW_SCHEMA)


def test_one_leg_reaches_the_dashboard(spark, leg):
    places = [(1, "Lisboa,  - Portugal", 1, 38.7, -9.1, "PT"), (2, "Recife, PE - Brasil", 1, -8.0, -34.9, "BR")]
    gazetteer = spark.createDataFrame(places, "place_id long, search_key string, match_rank int, latitude double, longitude double, cc string")
    calendar = wh.calendar_dimension(spark, "2005-01-01", "2005-12-31")
    fact = wh.flight_fact(wh.normalize_legs(leg), calendar)
    row = fact.first().asDict()
    assert [row[k] for k in fl.FACT_KEYS] == [
        {"id_companhia": 11, "id_aeronave": 5, "id_digito_identificador": 0, "id_aerodromo_decolagem": 21, "id_aerodromo_pouso": 22,
         "id_data_decolagem": 60, "id_data_pouso": 61, "id_data_referencia": 60, "id_data_sistema": 91}[k] for k in fl.FACT_KEYS
    ]
    assert (row["id_basica"], row["numero_assentos_ofertados"], row["numero_linha"], row["data_sistema"]) == (7, 250.0, 9.0, dt.date(2005, 4, 1))
    assert len(row) == 51 and row["descricao_matricula"] == "" and row["numero_ask"] == 0.0
    served = wh.flight_geo_dataset(fact, wh.airline_dimension(leg), wh.airport_dimension(leg, gazetteer), calendar)
    assert tuple(served.first()) == (
        "Aero", "A330", "INTERNACIONAL", 250.0,
        dt.date(2005, 3, 1), "Lisboa", "Portugal", 38.7, -9.1, "PT",
        dt.date(2005, 3, 2), "Recife", "Brasil", -8.0, -34.9, "BR",
    )
