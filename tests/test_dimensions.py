import datetime as dt
import random

from pyspark.sql import functions as F

from starlane.operators.dimensions import dedupe_by_key, insert_new_members, number_in_order, stack_roles
from starlane.plans import flights as fl
from starlane.plans import warehouse as wh
from starlane.plans.archives import merge_in_delivery_order
from starlane.sources.tables import read_table, write_if_absent


def test_calendar_examples(spark):
    cal = wh.calendar_dimension(spark)
    assert cal.columns == list(fl.CALENDAR_COLUMNS)
    assert cal.count() == 7671
    rows = {r.data: r for r in cal.where("data in ('2000-01-01','2000-10-01','2020-12-31')").collect()}
    first = rows[dt.date(2000, 1, 1)]
    assert (first.id, first.numero_semana, first.nome_dia_semana, first.nome_mes) == (1, 7.0, "Saturday", "January")
    assert (first.nome_semestre, first.nome_trimestre, first.numero_ano_mes) == ("1º half", "1º quarter", 20001.0)
    assert (rows[dt.date(2000, 10, 1)].id, rows[dt.date(2000, 10, 1)].numero_semana) == (275, 1.0)
    assert rows[dt.date(2000, 10, 1)].numero_ano_mes == 200010.0
    assert (rows[dt.date(2020, 12, 31)].id, rows[dt.date(2020, 12, 31)].numero_semana) == (7671, 5.0)


def test_calendar_empty_when_start_after_end(spark):
    assert wh.calendar_dimension(spark, "2001-01-02", "2001-01-01").count() == 0


def test_calendar_padded_option(spark):
    row = wh.calendar_dimension(spark, "2000-01-01", "2000-01-01", padded_year_month=True).first()
    assert row.numero_ano_mes == 200001.0


def test_write_if_absent_keeps_first(spark, scratch):
    path = f"{scratch}/dim_datas"
    write_if_absent(wh.calendar_dimension(spark, "2000-01-01", "2000-01-10"), path)
    write_if_absent(wh.calendar_dimension(spark, "2001-01-01", "2001-12-31"), path)
    assert read_table(spark, path).count() == 10


def test_dedupe_by_key_is_repeatable(spark):
    rows = [(1, "b"), (1, "a"), (2, "z"), (None, "q"), (None, "p")]
    df = spark.createDataFrame(rows, "id int, v string")
    for parts in (1, 3, 7):
        got = {tuple(r) for r in dedupe_by_key(df.repartition(parts), ["id"]).collect()}
        assert got == {(1, "a"), (2, "z"), (None, "p")}


def test_number_in_order_matches_brute_force(spark):
    random.seed(7)
    values = [random.randint(-3000, 3000) for _ in range(2000)] + [0, 0, 5, 5]
    # nulls are not numbered and leave no gap
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (None,)], "k int")
    # small buckets so the numbering crosses many of them
    got = {r.k: r.numero for r in number_in_order(df, "k", "numero", bucket_bits=6).collect()}
    expected = {v: i + 1 for i, v in enumerate(sorted(set(values)))}
    assert got == expected


def test_insert_new_members_never_changes_known(spark):
    existing = spark.createDataFrame([(1, "old")], "id int, nome string")
    incoming = spark.createDataFrame([(1, "new"), (2, "b"), (2, "a")], "id int, nome string")
    new = insert_new_members(existing, incoming).collect()
    assert [tuple(r) for r in new] == [(2, "a")]
    again = existing.unionByName(insert_new_members(existing, incoming))
    assert insert_new_members(again, incoming).count() == 0


def test_merge_in_delivery_order_equals_sequential_merges(spark):
    # made-up deliveries, given out of order; names without year-month go last
    rows = [
        (1, "late", "basica2001-02.txt"),
        (1, "first", "basica2001-01.txt"),
        (1, "restated", "basica2001-01_retificado.txt"),
        (2, "only-restated", "basica2003-05_retificado.txt"),
        (2, "plain-later", "basica2003-06.txt"),
        (3, "undated", ""),
        (3, "dated", "basica2010-10.txt"),
        (4, "x", ""),
    ]
    df = spark.createDataFrame(rows, "id int, nome string, nome_arquivo string")
    got = {r.id: r.nome for r in merge_in_delivery_order(df).collect()}

    def rank(name):
        import re

        m = re.search(r"basica([0-9]{4})-([0-9]{2})", name)
        return (m is None, int(m.group(1)) if m else 0, int(m.group(2)) if m else 0, "_retificado" in name, name)

    table = {}
    for name in sorted({r[2] for r in rows}, key=rank):
        for key, nome, file in rows:
            if file == name and key not in table:
                table[key] = nome
    assert got == table


def test_stack_roles_combines_by_name(spark):
    df = spark.createDataFrame([(1, "a", 2, "b")], "o_id int, o_n string, d_id int, d_n string")
    out = stack_roles(df, {"origem": {"id": "o_id", "nome": "o_n"}, "destino": {"nome": "d_n", "id": "d_id"}})
    assert [tuple(r) for r in out.collect()] == [("origem", 1, "a"), ("destino", 2, "b")]


def test_airport_offers_two_rows_per_leg(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/legs_raw.parquet")
    offers = wh.airport_offers(raw)
    assert offers.count() == 2 * raw.count()
    assert offers.columns == ["role", *fl.AIRPORT_FIELDS]


def test_dimensions_have_unique_ids_and_member_zero(spark, odd):
    raw = spark.read.parquet(f"{odd}/legs_raw.parquet").select(*fl.RAW_COLUMNS)
    for build in (wh.airline_dimension, wh.aircraft_dimension, wh.identifier_dimension):
        dim = build(raw)
        assert dim.count() == dim.select("id").distinct().count()
        assert dim.where("id = 0").count() == 1
    dim = wh.aircraft_dimension(raw)
    assert dim.where(F.col("sigla_icao").isNull()).count() == 0


def test_cap_rows_matches_brute_force(spark):
    from starlane.operators.aggregates import cap_rows

    random.seed(3)
    rows = [(random.randint(0, 50), random.choice(["a", "b", None]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, s string, i int").repartition(7)
    ordered = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or "", r[2]))
    for n in (0, 1, 10, 999, 3000, 5000):
        got = sorted((tuple(r) for r in cap_rows(df, ["k", "s", "i"], n).collect()), key=repr)
        assert got == sorted(ordered[:n], key=repr)
    plan = cap_rows(df, ["k", "s", "i"], 10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" not in plan


def test_samples_are_fair_and_merge(spark):
    from starlane.operators.aggregates import sample_rows

    # two deliveries; the second holds a third of all rows in one month
    rows = spark.range(40_000).selectExpr("id", "if(id % 3 = 0 and id >= 10000, 12, cast(id % 12 as int)) as month").repartition(7)
    drawn = {tuple(r) for r in sample_rows(rows, 4000, ["id"]).collect()}
    assert len(drawn) == 4000 and drawn == {tuple(r) for r in sample_rows(rows.repartition(3), 4000, ["id"]).collect()}
    share = {r.month: r["count"] / 10 for r in rows.groupBy("month").count().collect()}
    for month, expected in share.items():
        assert abs(sum(m == month for _, m in drawn) - expected) < 5 * expected**0.5
    parts = [sample_rows(rows.where(part), 4000, ["id"]) for part in ("id < 15000", "id >= 15000")]
    assert {tuple(r) for r in sample_rows(parts[0].unionByName(parts[1]), 4000, ["id"]).collect()} == drawn
    copies = spark.createDataFrame([(1, None)] * 5 + [(None, "a")], "id int, v string")
    assert [sample_rows(copies, n, ["id"]).count() for n in (0, 3, 6, 9)] == [0, 3, 6, 6]
