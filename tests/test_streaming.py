"""Streams over the feed split into files, with stops, restarts and replays."""

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starlane.plans import flights as fl
from starlane.plans import streams
from starlane.plans import warehouse as wh
from starlane.sources.tables import read_table
from starlane.spec import KeyLookup
from starlane.streaming.loaders import read_stream, stream_resolve_keys


def _bag(rows):
    def norm(v):
        return None if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture()
def feed(tiny, scratch):
    """The small feed split into four files, delivered one at a time."""
    table = pq.read_table(f"{tiny}/legs_raw.parquet")
    folder = f"{scratch}/feed"
    os.makedirs(folder)
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    paths = []
    for i in range(4):
        path = f"{folder}/legs_raw_{i}.parquet"
        paths.append((path, table.slice(cuts[i], cuts[i + 1] - cuts[i])))
    return folder, paths


def _deliver(paths, upto):
    for path, part in paths[:upto]:
        if not os.path.exists(path):
            pq.write_table(part, path)


def _run(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def test_plain_dimensions_insert_once_across_restarts(spark, feed, scratch, tiny):
    folder, paths = feed
    root = f"{scratch}/wh"
    _deliver(paths, 2)
    _run(streams.start_plain_dimensions(streams.raw_stream(spark, folder, 1), root))
    first = {tuple(r) for r in streams.plain_dimensions_result(spark, root).collect()}
    _deliver(paths, 4)
    _run(streams.start_plain_dimensions(streams.raw_stream(spark, folder, 1), root))
    final = streams.plain_dimensions_result(spark, root).collect()
    assert first <= {tuple(r) for r in final}
    assert len(final) == len({(r.dimension, r.id) for r in final})
    raw = spark.read.parquet(f"{tiny}/legs_raw.parquet")
    expected = (
        wh.airline_dimension(raw).count() + wh.aircraft_dimension(raw).count() + wh.identifier_dimension(raw).count()
    )
    assert len(final) == expected


def test_incremental_load_equals_batch_and_survives_replay(spark, feed, scratch, tiny):
    folder, paths = feed
    root = f"{scratch}/wh"
    gaz = spark.read.parquet(f"{tiny}/gazetteer.parquet")
    calendar = wh.calendar_dimension(spark)
    _deliver(paths, 2)
    _run(streams.start_incremental_load(spark, streams.raw_stream(spark, folder, 1), gaz, root, calendar))
    _deliver(paths, 4)
    _run(streams.start_incremental_load(spark, streams.raw_stream(spark, folder, 1), gaz, root, calendar))
    before = {t: _bag(read_table(spark, f"{root}/{t}").collect()) for t in ("fact_voos", "dim_empresas", "dim_aerodromos", "rejected_legs")}
    # forget that the last batch finished: the restart runs it again
    commits = f"{root}/_checkpoints/incremental/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    _run(streams.start_incremental_load(spark, streams.raw_stream(spark, folder, 1), gaz, root, calendar))
    after = {t: _bag(read_table(spark, f"{root}/{t}").collect()) for t in before}
    assert after == before
    raw = spark.read.parquet(f"{tiny}/legs_raw.parquet")
    batch = wh.flight_fact(wh.normalize_legs(raw), calendar)
    got = read_table(spark, f"{root}/fact_voos").select(*fl.FACT_COLUMNS)
    assert _bag(got.collect()) == _bag(batch.collect())
    ids = read_table(spark, f"{root}/dim_aerodromos").select("id")
    assert ids.count() == ids.distinct().count() == wh.airport_offers(raw).select("id").distinct().count()


def test_fact_stream_waits_for_late_dimensions(spark, feed, scratch, tiny):
    folder, paths = feed
    root = f"{scratch}/wh"
    gaz = spark.read.parquet(f"{tiny}/gazetteer.parquet")
    calendar = wh.calendar_dimension(spark)
    located = streams.located_keys(gaz)
    # no dimension stream has run yet: the fact stream starts first
    _deliver(paths, 3)
    _run(streams.start_fact_stream(spark, streams.raw_stream(spark, folder, 2), root, calendar))
    assert read_table(spark, f"{root}/fact_voos").count() == 0
    # the members arrive after their legs, those of the airports last of all
    _run(streams.start_plain_dimensions(streams.raw_stream(spark, folder, 1), root))
    _run(streams.start_fact_stream(spark, streams.raw_stream(spark, folder, 2), root, calendar))
    assert read_table(spark, f"{root}/fact_voos").count() == 0
    _run(streams.start_airport_dimension(streams.raw_stream(spark, folder, 1), located, root))
    _run(streams.start_fact_stream(spark, streams.raw_stream(spark, folder, 2), root, calendar))
    some = read_table(spark, f"{root}/fact_voos").count()
    # legs of the last file arrive before the members that only it has
    _deliver(paths, 4)
    _run(streams.start_fact_stream(spark, streams.raw_stream(spark, folder, 2), root, calendar))
    _run(streams.start_plain_dimensions(streams.raw_stream(spark, folder, 1), root))
    _run(streams.start_airport_dimension(streams.raw_stream(spark, folder, 1), located, root))
    _run(streams.start_fact_stream(spark, streams.raw_stream(spark, folder, 2), root, calendar))
    raw = spark.read.parquet(f"{tiny}/legs_raw.parquet")
    expected = _bag(wh.flight_fact(wh.normalize_legs(raw), calendar).collect())
    assert _bag(read_table(spark, f"{root}/fact_voos").select(*fl.FACT_COLUMNS).collect()) == expected and 0 < some < len(expected)
    # nothing waits any longer, and a batch that runs again changes nothing
    commits = f"{root}/_checkpoints/fact_voos/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    assert read_table(spark, f"{root}/_waiting/fact_voos/batch_id={last}").count() == 0
    for name in {str(last), f".{last}.crc"} & set(os.listdir(commits)):
        os.remove(f"{commits}/{name}")
    _run(streams.start_fact_stream(spark, streams.raw_stream(spark, folder, 2), root, calendar))
    assert _bag(read_table(spark, f"{root}/fact_voos").select(*fl.FACT_COLUMNS).collect()) == expected


def test_airport_stream_matches_batch_rules(spark, feed, scratch, tiny):
    folder, paths = feed
    root = f"{scratch}/wh"
    gaz = spark.read.parquet(f"{tiny}/gazetteer.parquet")
    located = streams.located_keys(gaz)
    _deliver(paths, 4)
    _run(streams.start_airport_dimension(streams.raw_stream(spark, folder, 1), located, root))
    got = read_table(spark, f"{root}/dim_aerodromos")
    relocated = wh.locate_airports(got.select(*fl.AIRPORT_FIELDS), gaz)
    assert _bag(got.collect()) == _bag(relocated.collect())
    assert got.count() == got.select("id").distinct().count()


def test_running_counts_equal_batch_counts(spark, feed, scratch, tiny):
    folder, paths = feed
    root = f"{scratch}/wh"
    _deliver(paths, 1)
    _run(streams.start_leg_counts(streams.raw_stream(spark, folder, 1), root))
    _deliver(paths, 4)
    _run(streams.start_leg_counts(streams.raw_stream(spark, folder, 1), root))
    from starlane.streaming.loaders import latest_snapshot

    got = latest_snapshot(spark, f"{root}/leg_counts").select("id_empresa", "mes", "legs")
    raw = spark.read.parquet(f"{tiny}/legs_raw.parquet")
    legs = wh.normalize_legs(raw)
    expected = legs.groupBy("id_empresa", F.trunc("data_referencia", "month").alias("mes")).agg(F.count(F.lit(1)).alias("legs"))
    assert _bag(got.collect()) == _bag(expected.collect())


def test_only_rows_without_their_member_wait(spark, scratch):
    # one hot airline holds most legs; another one never arrives
    legs = spark.createDataFrame([(i, 7 if i % 10 else 8) for i in range(300)], "leg int, airline int")
    legs.write.parquet(f"{scratch}/legs")
    spark.createDataFrame([(7,), (9,)], "id int").write.parquet(f"{scratch}/airlines")
    read = lambda streaming: (spark.readStream if streaming else spark.read).schema("id int").parquet(f"{scratch}/airlines")
    stream = read_stream(spark, f"{scratch}/legs", legs.schema)
    lookup = (KeyLookup("airlines", "fk", "airline"),)
    _run(stream_resolve_keys(stream, {"airlines": read}, lookup, ["leg", "fk"], f"{scratch}/out", f"{scratch}/late", f"{scratch}/checkpoint"))
    assert sorted(r[:2] for r in read_table(spark, f"{scratch}/out").collect()) == [(i, 7) for i in range(300) if i % 10]
    assert sorted(r[:2] for r in read_table(spark, f"{scratch}/late").collect()) == [(i, 8) for i in range(0, 300, 10)]
