"""Members as they were reported, month by month and most often."""

import duckdb
import pytest
from pyspark.sql import functions as F

from starlane.plans import flights as fl, members, sql_checks
from starlane.plans import warehouse as wh


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("job, sql", [
    (members.build_dimension_history_job, sql_checks.MEMBER_HISTORY),
    (members.usual_member_spellings_job, sql_checks.USUAL_MEMBER_SPELLINGS),
], ids=["history", "spellings"])
def test_members_match_reference_sql(spark, folder, job, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW legs_raw AS SELECT * FROM '{folder}/legs_raw.parquet'")
    assert sorted(map(tuple, job(spark, folder).collect()), key=repr) == sorted(con.execute(sql).fetchall(), key=repr)


def legs(spark, rows):
    """Invented legs of one airline: reference date, airline name, file."""
    known = [{"id_basica": str(n), "id_empresa": "7", "dt_referencia": day, "nm_empresa": name, "nm_arquivo": file} for n, (day, name, file) in enumerate(rows)]
    return spark.createDataFrame([tuple(row.get(c) for c in fl.RAW_COLUMNS) for row in known], fl.RAW_SCHEMA)


def test_a_leg_shows_the_name_of_its_month(spark):
    raw = legs(spark, [
        ("2001-01-05", "Varig", "a"), ("2001-01-09", "VARIG ", "a"), ("2001-01-20", "Vasp", "a"), ("2001-03-01", "varig", "a"),
        ("2001-06-30", "Gol", "b"), ("2001-07-01", None, "b"), ("2001-08-01", "Gol", "b"), ("bad", "Tam", "b"),
    ])
    history = members.member_history(raw)
    own = {str(r.desde): (r.ate and str(r.ate), r.atributos, r.linhas) for r in history.where("dimensao = 'empresas'").collect()}
    assert own == {
        "2001-01-01": ("2001-05-31", "||varig|", 4), "2001-06-01": ("2001-06-30", "||gol|", 1),
        "2001-07-01": ("2001-07-31", "|||", 1), "2001-08-01": (None, "||gol|", 1),
    }
    served = {r.id_basica: r.companhia for r in members.legs_as_reported(raw, history).collect()}
    assert served == {0: "||varig|", 1: "||varig|", 2: "||varig|", 3: "||varig|", 4: "||gol|", 5: "|||", 6: "||gol|", 7: None}


def test_files_add_up_and_count_once(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/legs_raw.parquet").select(*fl.RAW_COLUMNS)
    early = raw.where("nm_arquivo < 'basica2010'")
    for part in (early, early, raw, raw):
        members.add_spellings(spark, part, f"{scratch}/steps")
    members.add_spellings(spark, raw, f"{scratch}/once")
    steps, once = (sorted(map(tuple, members.usual_spellings(spark, f"{scratch}/{way}").collect())) for way in ("steps", "once"))
    assert steps == once and len({r[:3] for r in once}) == len(once)
    usual = members.usual_dimension(members.usual_spellings(spark, f"{scratch}/once"), "empresas", members.member_fields(spark)["empresas"])
    assert set(usual.columns) == set(wh.airline_dimension(raw).columns)
    assert usual.count() == wh.airline_dimension(raw).count()
    assert members.usual_spellings(spark, f"{scratch}/none").where(F.col("valor") != "").count() == 0
