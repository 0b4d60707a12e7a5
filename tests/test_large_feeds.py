"""Work on the whole feed that must stay spread over all tasks and move no more than it needs."""

import pytest
from pyspark.sql import functions as F

from starlane.plans import figures
from starlane.plans import flights as fl
from starlane.plans import movements


@pytest.fixture()
def feed(spark, scratch):
    """A folder with made-up legs of eight months in eight files: each month restates half of the one before and repeats some lines."""
    lines = [
        {"id_basica": str(n), "nm_arquivo": f"basica2015-0{month}.txt", "id_arquivo": f"20150{month}", "km_distancia": str(month * 100), "nr_ask": str(month * 5000)}
        | {f"dt_{day}": "2015-01-01" for day in ("partida_real", "chegada_real", "referencia", "sistema")}
        for month in range(1, 9)
        for n in (*range(month * 10, month * 10 + 20), month * 10)
    ]
    rows = [tuple(line.get(c) for c in fl.RAW_COLUMNS) for line in lines]
    spark.createDataFrame(rows, fl.RAW_SCHEMA).repartition(8).write.parquet(f"{scratch}/legs_raw.parquet")
    place = "place_id long, search_key string, match_rank int, latitude double, longitude double, cc string"
    spark.createDataFrame([(1, "A, B - C", 1, 0.0, 0.0, "XA")], place).write.parquet(f"{scratch}/gazetteer.parquet")
    return scratch


def written(monkeypatch, module):
    """The frames that ``module`` writes from now on, by the name of their table."""
    frames, write = {}, module.write_table
    monkeypatch.setattr(module, "write_table", lambda df, path, *more: (frames.update({path.rsplit("/", 1)[-1]: df}), write(df, path, *more)))
    return frames


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def latest(n):
    return min(n // 10, 8)


def test_repairing_figures_shuffles_no_whole_rows(spark, feed, monkeypatch):
    frames = written(monkeypatch, figures)
    found = figures.repair_missing_figures_job(spark, feed)
    seats = {r.id_basica: r.valor for r in found.where(F.col("figura") == figures.SEATS).collect()}
    assert seats == {str(n): 50.0 for n in range(10, 100)} and found.count() == 90 * 3
    assert {r.id_basica: r.km_distancia for r in frames["fact_voos"].collect()} == {n: latest(n) * 100.0 for n in range(10, 100)}
    assert "hashpartitioning" not in plan(frames["figuras"])


def test_current_fact_shuffles_no_whole_rows(spark, feed, monkeypatch):
    frames = written(monkeypatch, movements)
    fact = movements.build_current_fact(spark, feed)
    assert sorted((r.id_basica, r.km_distancia) for r in fact.collect()) == [(n, latest(n) * 100.0) for n in range(10, 100)]
    assert "hashpartitioning" not in plan(frames["legs"])
