"""Warehouse versions: each one whole, whenever a run stops, and equal to a load from scratch."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starlane.plans import archives, flights as fl, inputs, streams, versions
from starlane.plans import warehouse as wh


def bag(df):
    return Counter(map(repr, df.collect()))


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return inputs.read_archives(spark, f"{data_root}/sf0.1").persist(), inputs.read_gazetteer(spark, f"{data_root}/sf0.1")


@pytest.fixture(scope="module")
def deliveries(feed):
    """Readable archives in order of landing."""
    found = archives.inventory(feed[0]).where("readable").orderBy("landed_at", "path").collect()
    return [(r.path, (r.year, r.month)) for r in found]


def loaded_at_once(spark, listing, paths):
    """The fact of the lines in the archives ``paths``."""
    lines = archives.rows_of(archives.unpacked(listing), spark.createDataFrame([(p,) for p in paths], "path string"))
    return bag(wh.flight_fact(wh.normalize_legs(lines), wh.calendar_dimension(spark)))


def current(deliveries):
    return {month: path for path, month in deliveries}.values()


def test_every_version_is_whole_after_a_stop(spark, feed, deliveries, scratch, monkeypatch):
    write = versions.publish_file

    def stop_at_seven(spark, path, text):
        if path.endswith("07.json"):
            raise InterruptedError
        write(spark, path, text)

    monkeypatch.setattr(versions, "publish_file", stop_at_seven)
    with pytest.raises(InterruptedError):
        versions.publish_archives(spark, *feed, scratch)
    assert bag(versions.read_version(spark, scratch)["fact_voos"].select(*fl.FACT_COLUMNS)) == loaded_at_once(spark, feed[0], current(deliveries[:6]))
    monkeypatch.setattr(versions, "publish_file", write)
    for _ in range(2):
        versions.publish_archives(spark, *feed, scratch)
    sizes = versions.version_sizes(spark, scratch).collect()
    assert {(r.versao, r.path) for r in sizes} == {(n, path) for n, (path, _) in enumerate(deliveries, 1)}
    assert Counter(r.tabela for r in sizes) == dict.fromkeys(fl.TABLES, len(deliveries))
    for version in (4, len(deliveries)):
        tables = versions.read_version(spark, scratch, version)
        assert bag(tables["fact_voos"].select(*fl.FACT_COLUMNS)) == loaded_at_once(spark, feed[0], current(deliveries[:version]))
        assert {r.tabela: r.linhas for r in sizes if r.versao == version} == {name: table.count() for name, table in tables.items()}
        ids = {r.id for r in tables["dim_empresas"].collect()}
        assert len(ids) == tables["dim_empresas"].count() and {r[0] for r in tables["fact_voos"].select("id_companhia").collect()} <= ids
    with pytest.raises(ValueError):
        versions.read_version(spark, scratch, len(deliveries) + 1)


def test_months_delivered_again_equal_a_clean_load(spark, feed, deliveries, scratch, monkeypatch):
    listing, gazetteer = feed
    firsts = [path for n, (path, month) in enumerate(deliveries) if month not in [m for _, m in deliveries[:n]]]
    early = listing.where(F.col("path").isin(firsts))
    clean = loaded_at_once(spark, listing, current(deliveries))
    assert clean != loaded_at_once(spark, listing, firsts)
    versions.rebuild_months(spark, early, gazetteer, f"{scratch}/months")
    members = {name: bag(table) for name, table in versions.read_version(spark, f"{scratch}/months").items() if name != "fact_voos"}

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(versions, "publish_file", stop)
        versions.rebuild_months(spark, listing, gazetteer, f"{scratch}/months")
    assert bag(versions.current_fact(spark, f"{scratch}/months").select(*fl.FACT_COLUMNS)) == loaded_at_once(spark, listing, firsts)
    assert bag(versions.rebuild_months(spark, listing, gazetteer, f"{scratch}/months").select(*fl.FACT_COLUMNS)) == clean
    assert all(not before - bag(versions.read_version(spark, f"{scratch}/months")[name]) for name, before in members.items())

    streams.load_from_text(spark, early, gazetteer, f"{scratch}/text")
    assert bag(streams.load_from_text(spark, listing, gazetteer, f"{scratch}/text")) == clean


def test_no_archives(spark, feed, scratch):
    assert versions.rebuild_months(spark, feed[0].limit(0), feed[1], scratch).count() == 0
