"""Loaded warehouses that grow, the weight of airports in the network, and suggested places."""

from collections import Counter

import numpy as np
import pytest

from starlane.operators.geo import closest_spellings
from starlane.operators.network import page_rank
from starlane.plans import flights as fl
from starlane.plans import archives, inputs, jobs, loads, updates
from starlane.plans import warehouse as wh


def bag(df):
    return Counter(map(repr, df.collect()))


def stored(spark, root):
    return {name: bag(spark.read.parquet(f"{root}/{name}")) for name in (*fl.TABLES, "rejected_legs")}


def test_longer_calendar_equals_one_load(spark, sf001, scratch):
    loads.load_star_schema(spark, sf001, f"{scratch}/grown")
    before = stored(spark, f"{scratch}/grown")
    added = updates.extend_calendar(spark, sf001, f"{scratch}/grown", "2000-01-01", "2022-12-31")
    rows = added.count()
    loads.load_star_schema(spark, sf001, f"{scratch}/whole", end="2022-12-31")
    grown = stored(spark, f"{scratch}/grown")
    assert grown == stored(spark, f"{scratch}/whole")
    assert rows == (grown["fact_voos"] - before["fact_voos"]).total() > 0 and not before["fact_voos"] - grown["fact_voos"]
    assert updates.extend_calendar(spark, sf001, f"{scratch}/grown", "2000-01-01", "2022-12-31").count() == 0
    assert stored(spark, f"{scratch}/grown") == grown
    with pytest.raises(ValueError):
        updates.extend_calendar(spark, sf001, f"{scratch}/grown", "1999-12-31", "2022-12-31")


def test_stop_before_the_calendar_adds_no_leg_twice(spark, tiny, scratch):
    loads.load_star_schema(spark, tiny, f"{scratch}/a")
    days = spark.read.parquet(f"{scratch}/a/dim_datas")
    updates.extend_calendar(spark, tiny, f"{scratch}/a", "2000-01-01", "2021-06-30")
    # the same warehouse as a run leaves it that stops before it writes the calendar
    days.write.parquet(f"{scratch}/b/dim_datas")
    for name in (*fl.TABLES[1:], "rejected_legs"):
        spark.read.parquet(f"{scratch}/a/{name}").write.parquet(f"{scratch}/b/{name}")
    updates.extend_calendar(spark, tiny, f"{scratch}/b", "2000-01-01", "2022-12-31")
    updates.extend_calendar(spark, tiny, f"{scratch}/a", "2000-01-01", "2022-12-31")
    assert stored(spark, f"{scratch}/a") == stored(spark, f"{scratch}/b")


def test_merged_archives(spark, sf001, scratch):
    loads.load_star_schema(spark, sf001, scratch)
    before = stored(spark, scratch)
    listing, gazetteer = inputs.read_archives(spark, sf001), inputs.read_gazetteer(spark, sf001)
    merged = updates.merge_archives(spark, listing, gazetteer, scratch).collect()
    after = stored(spark, scratch)
    legs = wh.normalize_legs(archives.landed_rows(listing).select(*fl.RAW_COLUMNS))
    assert after["fact_voos"] - before["fact_voos"] == bag(wh.flight_fact(legs, wh.calendar_dimension(spark)))
    assert all(not before[name] - after[name] for name in before)

    raw = wh.normalize_legs(jobs.read_legs(spark, sf001))
    carried, loaded = Counter(), set()
    for lk in fl.ENTITY_LOOKUPS:
        name = lk.dimension.removeprefix("dim_")
        carried.update((name, r[0]) for r in legs.select(lk.fact_column).collect())
        loaded |= {(name, r[0]) for r in raw.select(lk.fact_column).distinct().collect()}
    assert {(r.dimensao, r.id): (r.novo, r.linhas) for r in merged} == {k: (k not in loaded, carried[k]) for k in loaded | set(carried)}
    assert len(merged) == len(loaded | set(carried))

    again = updates.merge_archives(spark, listing, gazetteer, scratch)
    assert again.where("novo").count() == 0 and stored(spark, scratch) == after

    # a longer calendar admits merged lines as well, and loses none that it still rejects
    updates.extend_calendar(spark, sf001, scratch, "2000-01-01", "2022-12-31")
    longer = stored(spark, scratch)
    calendar = wh.calendar_dimension(spark, end="2022-12-31")
    assert longer["fact_voos"] == bag(wh.flight_fact(raw, calendar)) + bag(wh.flight_fact(legs, calendar))
    assert longer["rejected_legs"] == bag(wh.rejected_legs(raw, calendar)) + bag(wh.rejected_legs(legs, calendar))


@pytest.mark.parametrize("links", [
    [(1, 2, 3), (2, 1, 1), (2, 3, 1), (3, 3, 5), (4, 1, 2), (1, 5, 1)],
    [(0, 7, 1)],
    [(1, 1, 4)],
])
def test_page_rank_solves_its_equation(spark, links):
    nodes = sorted({n for a, b, _ in links for n in (a, b)})
    step = np.zeros((len(nodes), len(nodes)))
    for a, b, w in links:
        step[nodes.index(b), nodes.index(a)] = w
    sent = step.sum(axis=0)
    step = np.where(sent > 0, step / np.where(sent > 0, sent, 1), 1 / len(nodes))
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * step, np.full(len(nodes), 0.15 / len(nodes)))
    got = {r.node: r.rank for r in page_rank(spark.createDataFrame(links, "source int, target int, weight long")).collect()}
    assert sorted(got) == nodes and np.allclose([got[n] for n in nodes], exact, rtol=1e-4, atol=0)


def test_page_rank_without_links(spark):
    assert page_rank(spark.createDataFrame([], "source int, target int, weight long")).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggested_places(spark, sf001):
    places = [(r.place_id, r.match_rank, r.search_key, r.latitude, r.longitude) for r in jobs.read_gazetteer(spark, sf001).collect() if r.latitude is not None and r.longitude is not None]
    got = jobs.suggest_places_for_misses(spark, sf001).collect()
    assert {r[:3] for r in got} == {r[:3] for r in jobs.geocode_misses(spark, sf001).collect()} and got
    for r in got:
        city, state, country = (v.strip().lower() for v in r[:3])
        end = f", {state} - {country}"
        near = [(edits(city, key.strip().lower().removesuffix(end).strip()), rank, i, key, lat, lon) for i, rank, key, lat, lon in places if key.strip().lower().endswith(end)]
        d, _, i, key, lat, lon = min(near, default=(None,) * 6)
        assert r[3:] == (i, key, lat, lon, d)


def test_suggestions_for_odd_names(spark):
    # made-up places: a comma in the city, no state, an unlocated one
    gazetteer = spark.createDataFrame(
        [(1, 1, "Vila, Nova, SP - Brasil", 1.0, 2.0), (2, 1, " quito,  - Equador ", 3.0, 4.0), (3, 1, "Lima, X - Peru", None, None), (4, 1, "", 0.0, 0.0)],
        "place_id long, match_rank int, search_key string, latitude double, longitude double",
    )
    missed = spark.createDataFrame([("Vila, Nova ", "SP", "Brasil"), ("Kito", "", "Equador"), ("Lima", "X", "Peru")], "c string, s string, p string")
    got = {r.c: (r.place_id, r.distance) for r in closest_spellings(missed, gazetteer, "c", "s", "p").collect()}
    assert got == {"Vila, Nova ": (1, 0), "Kito": (2, 2), "Lima": (None, None)}
