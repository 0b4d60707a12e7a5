import math
import random

from pyspark.sql import functions as F

from starlane.operators.geo import nearest_places
from starlane.plans import warehouse as wh


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, a)))


def test_nearest_places_matches_brute_force(spark):
    random.seed(11)
    places = [(i, random.uniform(-90, 90), random.uniform(-180, 180), f"C{i % 7}") for i in range(1, 400)]
    # odd rows: a duplicate location with a higher id, places at the poles and on the date line
    places += [(1000, places[0][1], places[0][2], "DUP"), (1001, 90.0, 0.0, "NP"), (1002, -89.99, 45.0, "SP"),
               (1003, 10.0, 179.95, "E"), (1004, 10.0, -179.95, "W"), (1005, None, None, "NOWHERE")]
    points = [(random.uniform(-90, 90), random.uniform(-180, 180)) for _ in range(150)]
    points += [(places[0][1], places[0][2]), (89.9, 120.0), (10.0, -179.99), (10.0, 179.99), (-90.0, 0.0)]
    pdf = spark.createDataFrame(places, "place_id long, latitude double, longitude double, cc string")
    qdf = spark.createDataFrame(points, "latitude double, longitude double")
    got = {(r.latitude, r.longitude): (r.place_id, r.distance_km) for r in nearest_places(qdf, pdf).collect()}
    usable = [p for p in places if p[1] is not None]
    for lat, lon in points:
        best = min(usable, key=lambda p: (_haversine(lat, lon, p[1], p[2]), p[0]))
        pid, dist = got[(lat, lon)]
        assert abs(dist - _haversine(lat, lon, best[1], best[2])) < 1e-6
        assert pid == best[0] or abs(_haversine(lat, lon, *[q for q in usable if q[0] == pid][0][1:3]) - dist) < 1e-9
    assert got[(places[0][1], places[0][2])][0] == places[0][0]
    assert got[(10.0, -179.99)][0] == 1004 and got[(10.0, 179.99)][0] == 1003


def test_nearest_places_of_dense_clusters_and_far_points(spark):
    random.seed(12)
    # most places within some hundred metres, one of them many times; points among them and on the other side of the world
    places = [(i, 40 + random.gauss(0, 0.002), 9 + random.gauss(0, 0.002), "D") for i in range(3000)]
    places += [(5000 + i, 40.0, 9.0, "SAME") for i in range(500)] + [(9000 + i, random.uniform(-60, 60), random.uniform(-30, 30), "S") for i in range(50)]
    points = [(40 + random.gauss(0, 0.003), 9 + random.gauss(0, 0.003)) for _ in range(60)] + [(40.0, 9.0)]
    points += [(random.uniform(-60, 60), random.uniform(150, 210) - 360) for _ in range(30)] + [(-40.0, -171.0)]
    pdf = spark.createDataFrame(places, "place_id long, latitude double, longitude double, cc string")
    found = nearest_places(spark.createDataFrame(points, "latitude double, longitude double"), pdf, leaf_places=8).collect()
    got = {(r.latitude, r.longitude): r for r in found}
    assert len(found) == len(set(points)) and got[(40.0, 9.0)].place_id == 5000
    for point, row in got.items():
        assert abs(row.distance_km - min(_haversine(*point, *place[1:3]) for place in places)) < 1e-6


def test_nearest_places_small_leaves_still_exact(spark):
    pdf = spark.createDataFrame([(1, 0.0, 0.0, "A"), (2, 50.0, 50.0, "B")], "place_id long, latitude double, longitude double, cc string")
    qdf = spark.createDataFrame([(49.0, 49.0), (-60.0, -170.0)], "latitude double, longitude double")
    got = {(r.latitude, r.longitude): r.place_id for r in nearest_places(qdf, pdf, leaf_places=1).collect()}
    assert got == {(49.0, 49.0): 2, (-60.0, -170.0): 1}


def test_geocode_best_rank_then_place_and_misses_kept(spark):
    # a made-up gazetteer: two rank-1 candidates, one spelled in other case and padded
    gaz = spark.createDataFrame(
        [(5, "Lisboa,  - PORTUGAL", 1, 1.0, 2.0, "PT"), (3, " lisboa,  - portugal ", 1, 3.0, 4.0, "PT"),
         (1, "Lisboa,  - PORTUGAL", 2, 5.0, 6.0, "PT"), (9, "Porto, X - PORTUGAL", 1, None, None, None)],
        "place_id long, search_key string, match_rank int, latitude double, longitude double, cc string",
    )
    places = spark.createDataFrame([("Lisboa", "", "PORTUGAL"), ("Faro", "", "PORTUGAL"), ("Porto", "X", "PORTUGAL")],
                                   "nome_municipio string, sigla_uf string, nome_pais string")
    out = {r.nome_municipio: r for r in wh.geocode_places(places, gaz).collect()}
    assert out["Lisboa"].search_key == "Lisboa,  - PORTUGAL"
    assert (out["Lisboa"].place_id, out["Lisboa"].latitude) == (3, 3.0)
    assert out["Faro"].place_id is None and out["Faro"].latitude is None
    assert out["Porto"].place_id == 9 and out["Porto"].latitude is None


def test_airport_dimension_rules(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/legs_raw.parquet")
    gaz = spark.read.parquet(f"{sf001}/gazetteer.parquet")
    dim = wh.airport_dimension(raw, gaz)
    assert dim.count() == dim.select("id").distinct().count()
    assert dim.count() == wh.airport_offers(raw).select("id").distinct().count()
    # no coordinates means an empty country code
    assert dim.where(F.col("latitude").isNull() & (F.col("alpha2code") != "")).count() == 0
    assert dim.where(F.col("alpha2code").isNull()).count() == 0


def test_nearest_places_rejects_empty_leaves(spark):
    import pytest

    pdf = spark.createDataFrame([(1, 0.0, 0.0, "A")], "place_id long, latitude double, longitude double, cc string")
    with pytest.raises(ValueError):
        nearest_places(pdf.select("latitude", "longitude"), pdf, leaf_places=0)
