"""Gazetteer joins that replace per-row geocoding calls.

``geocode`` matches place text to the gazetteer's best candidate with one
aggregation and one join.  ``nearest_places`` finds, for each point, the
closest gazetteer place on the sphere without pairing every point with every
place: places lie in a tree of cells that get smaller where places are dense,
and points descend it with only those cells that can hold their nearest place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.functions.geo import great_circle_km, search_key_norm, unit_vector
from starlane.sources.storage import cut_lineage


def best_candidates(gazetteer: DataFrame) -> DataFrame:
    """One row per normalized search key: the lowest ``(match_rank, place_id)``."""
    best = F.min_by(
        F.struct("place_id", "latitude", "longitude", "cc"),
        F.struct("match_rank", "place_id"),
    ).alias("_best")
    return (
        gazetteer.select(search_key_norm(F.col("search_key")).alias("_key"), "place_id", "match_rank", "latitude", "longitude", "cc")
        .groupBy("_key")
        .agg(best)
        .select("_key", "_best.place_id", "_best.latitude", "_best.longitude", "_best.cc")
    )


def geocode(df: DataFrame, gazetteer: DataFrame, search: str) -> DataFrame:
    """Add ``place_id``, ``latitude`` and ``longitude`` of the best candidate for
    the text in column ``search``; a miss keeps the row with nulls.

    Keys match after trimming outer white space and lower-casing.  The caller
    should pass distinct places, so each is looked up once.
    """
    best = best_candidates(gazetteer).select("_key", "place_id", "latitude", "longitude")
    return (
        df.withColumn("_key", search_key_norm(F.col(search)))
        .join(best, "_key", "left")
        .drop("_key")
    )


def closest_spellings(places: DataFrame, gazetteer: DataFrame, city: str, state: str, country: str) -> DataFrame:
    """For each distinct place, the gazetteer place of its state and country whose city is spelled most alike.

    ``city``, ``state`` and ``country`` name columns of ``places``.  Adds ``place_id``,
    ``search_key``, ``latitude``, ``longitude`` and ``distance``, the edits between
    the cities in lower case; of equally close ones the lowest rank, then the lowest
    id wins.  They are null where the gazetteer has no located place in that state.
    A city name may hold commas, so every comma of a key may be where its state begins.
    """
    key = F.col("_key")
    commas = F.filter(F.sequence(F.lit(1), F.length(key)), lambda i: F.substr(key, i, F.lit(2)) == ", ")
    cities = (
        gazetteer.where("latitude is not null and longitude is not null")
        .withColumn("_key", search_key_norm(F.col("search_key")))
        .where(key.contains(", "))
        .select("match_rank", "place_id", "search_key", "latitude", "longitude", "_key", F.explode(commas).alias("_comma"))
        .withColumn("_region", F.substr(key, F.col("_comma")))
        .withColumn("_city", search_key_norm(F.substr(key, F.lit(1), F.col("_comma") - 1)))
        .drop("_key", "_comma")
    )
    region = F.concat(F.lit(", "), search_key_norm(F.col(state)), F.lit(" - "), search_key_norm(F.col(country)))
    found = places.select(city, state, country).withColumn("_region", region).join(cities, "_region", "left")
    distance = F.levenshtein(search_key_norm(F.col(city)), F.col("_city")).alias("distance")
    best = F.min(F.struct(distance, "match_rank", "place_id", "search_key", "latitude", "longitude")).alias("_best")
    return found.groupBy(city, state, country).agg(best).select(
        city, state, country, *[f"_best.{c}" for c in ("place_id", "search_key", "latitude", "longitude", "distance")]
    )


#: Levels of cells below the whole cube; each halves the sides twice, down to about 12 m on the ground.
LEVELS = 10
#: Cells of so many levels are few enough to send to every task: the last of them has at most 64 ** 3, most of them off the sphere.
SHARED_LEVELS = 3


def _cell(level: int) -> Column:
    """The cell of a row's unit vector ``_x, _y, _z`` on one level."""
    side = 4**level
    return F.struct(
        F.lit(level).alias("level"),
        *[F.least(F.floor((F.col(f"_{axis}") + 1) / 2 * side), F.lit(side - 1)).cast("int").alias(axis) for axis in "xyz"],
    )


def _cell_tree(places: DataFrame, leaf_places: int) -> DataFrame:
    """Cells that get smaller where places are dense: ``_cell, _parent, _leaf`` and the bounds of the places inside.

    A cell with more than ``leaf_places`` places is split, up to the last level.
    """
    bounds = [bound(f"_{axis}").alias(f"_{name}_{axis}") for axis in "xyz" for name, bound in (("low", F.min), ("high", F.max))]
    cells = (
        places.select("_x", "_y", "_z", F.explode(F.array(*map(_cell, range(LEVELS + 1)))).alias("_cell"))
        .groupBy("_cell")
        .agg(F.count(F.lit(1)).alias("_places"), *bounds)
        .withColumn("_leaf", (F.col("_places") <= leaf_places) | (F.col("_cell.level") == LEVELS))
        .withColumn("_parent", F.struct((F.col("_cell.level") - 1).alias("level"), *[F.shiftright(f"_cell.{axis}", 2).alias(axis) for axis in "xyz"]))
    )
    around = F.sum("_places").over(Window.partitionBy("_parent"))
    return cells.withColumn("_around", around).where((F.col("_around") > leaf_places) | (F.col("_cell.level") == 0)).drop("_places", "_around")


def nearest_places(
    points: DataFrame,
    places: DataFrame,
    lat: str = "latitude",
    lon: str = "longitude",
    leaf_places: int = 64,
) -> DataFrame:
    """For each distinct point (``lat``, ``lon``) the nearest place by
    great-circle distance, the lower ``place_id`` on equal distance.

    ``places`` has ``place_id``, ``latitude``, ``longitude`` and ``cc``; rows
    without coordinates are ignored.  Returns ``lat, lon, place_id,
    distance_km, cc``.

    Points right at a place, such as those looked up among the same places, are
    joined to it.  For the others, places lie in a tree of cells with at most ``leaf_places`` different
    positions in each leaf.  All points descend it together, one join a level.
    The places of a cell can't be nearer than its bounds, nor can the nearest one
    be farther than the far end of the bounds of any cell, so a point goes on
    only with cells that can hold its nearest place.  These stay few inside
    dense clusters as well as far from every place.
    """
    if leaf_places <= 0:
        raise ValueError("leaf_places must be positive")
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    cands = (
        places.where("latitude is not null and longitude is not null")
        .groupBy("latitude", "longitude")
        .agg(F.min(F.struct("place_id", "cc")).alias("_place"))
        .select(F.col("latitude").alias("_plat"), F.col("longitude").alias("_plon"), "_place", x.alias("_x"), y.alias("_y"), z.alias("_z"))
    )
    at_place = cands.select(F.col("_plat").alias(lat), F.col("_plon").alias(lon), "_place")
    asked = cut_lineage(
        points.select(lat, lon).where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).distinct().join(at_place, [lat, lon], "left")
    )
    met = asked.where("_place is not null").select(lat, lon, "_place.place_id", F.lit(0.0).alias("distance_km"), "_place.cc")
    others = asked.where("_place is null")
    if others.isEmpty():
        return met

    tree = cut_lineage(_cell_tree(cands, leaf_places))
    deepest = tree.agg(F.max("_cell.level")).first()[0] or 0

    px, py, pz = unit_vector(F.col(lat), F.col(lon))
    reached = (
        others.select(lat, lon, px.alias("_qx"), py.alias("_qy"), pz.alias("_qz"), F.struct(*[F.lit(0).alias(part) for part in ("level", *"xyz")]).alias("_at"))
        .withColumns({"_near": F.lit(0.0), "_far": F.lit(4.0)})
    )
    near, far = F.lit(0.0), F.lit(0.0)
    for axis in "xyz":
        low, high, own = F.col(f"_low_{axis}"), F.col(f"_high_{axis}"), F.col(f"_q{axis}")
        near += F.pow(F.greatest(low - own, own - high, F.lit(0.0)), 2)
        far += F.pow(F.greatest(own - low, high - own), 2)
    inside = F.col("_cell").isNotNull()
    best = F.min("_far").over(Window.partitionBy(lat, lon))
    for level in range(1, deepest + 1):
        cells = tree.where(F.col("_cell.level") == level).withColumnRenamed("_parent", "_at").drop("_leaf")
        # a leaf has no cells below it and stays as it is
        step = reached.join(F.broadcast(cells) if level <= SHARED_LEVELS else cells, "_at", "left")
        reached = step.select(
            lat, lon, "_qx", "_qy", "_qz",
            F.coalesce("_cell", "_at").alias("_at"),
            F.when(inside, near).otherwise(F.col("_near")).alias("_near"),
            F.when(inside, far).otherwise(F.col("_far")).alias("_far"),
        ).withColumn("_best", best).where(F.col("_near") <= F.col("_best") * (1 + 1e-9) + 1e-15).drop("_best")

    leaves = tree.where("_leaf").select(F.col("_cell").alias("_at"))
    held = cands.select("_plat", "_plon", "_place", F.explode(F.array(*map(_cell, range(deepest + 1)))).alias("_at")).join(leaves, "_at", "left_semi")
    distance = great_circle_km(F.col(lat), F.col(lon), F.col("_plat"), F.col("_plon")).alias("distance_km")
    found = (
        reached.join(held, "_at")
        .groupBy(lat, lon)
        .agg(F.min(F.struct(distance, "_place.place_id", "_place.cc")).alias("_b"))
        .select(lat, lon, "_b.place_id", "_b.distance_km", "_b.cc")
    )
    return met.unionByName(found)
