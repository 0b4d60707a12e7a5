"""Current versions, rotations and peak hours against plain Python over the whole feed."""

import datetime as dt
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starlane.plans import flights as fl
from starlane.plans import movements
from starlane.plans.warehouse import calendar_dimension


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return spark.read.parquet(f"{sf001}/legs_raw.parquet")


@pytest.fixture(scope="module")
def current(raw):
    def order(row):
        name = re.search(r"basica(\d{4})-(\d\d)", row.nm_arquivo or "")
        return name.groups() if name else (), bool(name) and "_retificado" in row.nm_arquivo, int(row.id_arquivo or 0), row.id_arquivo or ""

    best = {}
    for row in raw.collect():
        if row.id_basica not in best or order(row) > order(best[row.id_basica]):
            best[row.id_basica] = row
    return best


def instant(day, clock):
    found = re.match(r"(\d{4})-(\d\d?)-(\d\d?)(?!\d)", day or "")
    try:
        return dt.datetime(*map(int, found.groups()), *map(int, clock.split(":")))
    except (AttributeError, ValueError):
        return None


def test_latest_version_of_each_leg(raw, current):
    got = movements.current_versions(raw).collect()
    assert len(got) == len(current) and all(row == current[row.id_basica] for row in got)
    assert movements.current_versions(raw.limit(0)).columns == list(fl.RAW_COLUMNS)


def test_rotations_follow_each_aircraft(raw, current):
    legs = defaultdict(list)
    for r in current.values():
        times = instant(r.dt_partida_real, r.hr_partida_real), instant(r.dt_chegada_real, r.hr_chegada_real)
        if (r.ds_matricula or "").strip() and all(times):
            legs[r.ds_matricula].append((*times, r.id_basica, r.id_aerodromo_origem, r.id_aerodromo_destino))
    expected = {}
    for own in legs.values():
        own.sort()
        for before, leg in zip([None, *own], own):
            same = before[4] == leg[3] if before and before[4] and leg[3] else None
            expected[leg[2]] = (leg[0], leg[1], before and before[2], before and (leg[0] - before[1]).total_seconds() // 60, same)
    got = {r.id_basica: (r.partida, r.chegada, r.id_anterior, r.minutos_solo, r.continuo) for r in movements.aircraft_rotations(raw).collect()}
    assert got == expected


def test_peak_hours(raw, current):
    moves = defaultdict(list)
    for r in current.values():
        for airport, day, clock in ((r.id_aerodromo_origem, r.dt_partida_real, r.hr_partida_real), (r.id_aerodromo_destino, r.dt_chegada_real, r.hr_chegada_real)):
            if airport and (at := instant(day, clock)):
                moves[int(airport)].append(at)
    expected = {}
    for airport, times in moves.items():
        times.sort()
        years = Counter(t.year for t in times)
        for i, t in enumerate(times):
            count = next((j for j in range(i, len(times)) if times[j] >= t + dt.timedelta(hours=1)), len(times)) - i
            if i and times[i - 1] == t:
                continue
            if count > expected.get((airport, t.year), (0,))[0]:
                expected[airport, t.year] = (count, t, years[t.year])
    assert {(r.id_aerodromo, r.ano): (r.pico, r.inicio, r.movimentos) for r in movements.airport_peak_hour(raw).collect()} == expected


def test_network_rank_of_current_legs(spark, raw, current):
    links = Counter()
    for r in current.values():
        days = [instant(day, "00:00") for day in (r.dt_partida_real, r.dt_chegada_real, r.dt_referencia, r.dt_sistema)]
        if all(day and 2000 <= day.year <= 2020 for day in days):
            links[int(r.id_aerodromo_origem or 0), int(r.id_aerodromo_destino or 0)] += 1
    nodes = sorted({n for pair in links for n in pair})
    step = np.zeros((len(nodes), len(nodes)))
    for (a, b), legs in links.items():
        step[nodes.index(b), nodes.index(a)] = legs
    sent = step.sum(axis=0)
    step = np.where(sent > 0, step / np.maximum(sent, 1), 1 / len(nodes))
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * step, np.full(len(nodes), 0.15 / len(nodes)))
    got = {r.id_aerodromo: r.importancia for r in movements.airport_network_rank(raw, calendar_dimension(spark)).collect()}
    assert sorted(got) == nodes and np.allclose([got[n] for n in nodes], exact, rtol=1e-4, atol=0)
