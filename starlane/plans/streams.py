"""The flight warehouse loaded from a streaming feed.

Three ways, as the deployment needs:

* per-table streams: each plain dimension and the airport dimension is an
  insert-only stream with its own checkpoint; the fact stream looks legs up in
  the tables they write and keeps those whose members haven't arrived
  (``start_*`` functions);
* one incremental loader (``start_incremental_load``) that writes every
  table from each micro-batch, dimensions before facts, with no join state;
* a running count per airline and month for a live dashboard tile.

The ``*_job`` functions run each over a folder's ``legs_raw`` until caught up
and return the written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starlane.functions.geo import place_search_key, search_key_norm
from starlane.operators.columns import normalize
from starlane.operators.dimensions import dedupe_by_key, insert_new_members
from starlane.operators.geo import best_candidates
from starlane.operators.partitioning import spread
from starlane.plans import flights as fl
from starlane.plans import warehouse as wh
from starlane.plans.archives import land_month_files
from starlane.plans.inputs import read_archives, read_gazetteer
from starlane.plans.versions import current_fact, publish
from starlane.sources.feed import read_raw
from starlane.sources.storage import ensure_folder, scratch_path
from starlane.sources.tables import read_table, write_if_absent
from starlane.streaming.loaders import (
    append_to_files,
    latest_snapshot,
    read_batches,
    read_stream,
    run_incremental,
    running_counts,
    stream_dedupe,
    stream_resolve_keys,
    write_batch,
)

PLAIN = fl.PLAIN_DIMENSIONS
SHORT_NAMES = {"dim_empresas": "empresas", "dim_aeronaves": "aeronaves", "dim_digito_identificador": "digito_identificador"}


#: Raw columns that tell legs apart, by which the rows of a frequent key are spread.
LEG = ("id_basica", "id_arquivo")


def raw_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``legs_raw`` files of a folder read as a stream."""
    return read_stream(spark, folder, fl.RAW_SCHEMA, "parquet", glob="legs_raw*.parquet", max_files_per_trigger=max_files_per_trigger)


def located_keys(gazetteer: DataFrame) -> DataFrame:
    """Every gazetteer key with its winning coordinates and the nearest place's country code.

    A located airport's point is always its winning gazetteer place's point,
    so the nearest place lies at that very point: the one there with the lowest
    ``place_id``.  One aggregation by point finds it, without a search for
    neighbours.  All longitudes are one point at a pole, as are 180 and -180.
    """
    latitude, longitude = F.col("latitude"), F.col("longitude")
    point = [
        (latitude + F.lit(0.0)).alias("_y"),
        F.when(F.abs(latitude) == 90, 0.0).when(longitude == -180, 180.0).otherwise(longitude + F.lit(0.0)).alias("_x"),
    ]
    best = best_candidates(gazetteer).select("_key", "latitude", "longitude", *point)
    near = gazetteer.select("place_id", "cc", *point).groupBy("_y", "_x").agg(F.min(F.struct("place_id", "cc"))["cc"].alias("cc"))
    return (
        best.join(near, ["_y", "_x"], "left")
        .select("_key", "latitude", "longitude", F.coalesce("cc", F.lit("")).alias("alpha2code"))
        .persist()
    )


def locate_with(members: DataFrame, located: DataFrame) -> DataFrame:
    """Airport members with coordinates and country code from a ``located_keys`` table."""
    key = search_key_norm(place_search_key(F.col("nome_municipio"), F.col("sigla_uf"), F.col("nome_pais")))
    return (
        members.withColumn("_key", key)
        .join(located, "_key", "left")
        .select(*fl.AIRPORT_FIELDS, "latitude", "longitude", F.coalesce("alpha2code", F.lit("")).alias("alpha2code"))
    )


def airport_members_stream(raw: DataFrame, located: DataFrame) -> DataFrame:
    """New airports of a raw stream, each once, located on the map."""
    return locate_with(stream_dedupe(wh.airport_offers(raw, with_role=False, keep=LEG), ["id"], spread_by=LEG), located)


def start_plain_dimensions(raw: DataFrame, root: str, every: str | None = None) -> list:
    """One insert-only stream per plain dimension, checkpointed per table."""
    queries = []
    for name, spec in PLAIN.items():
        members = stream_dedupe(normalize(raw, spec, fl.CONVENTION, keep=LEG), ["id"], spread_by=LEG)
        queries.append(append_to_files(members, f"{root}/{name}", f"{root}/_checkpoints/{name}", every=every))
    return queries


def start_airport_dimension(raw: DataFrame, located: DataFrame, root: str, every: str | None = None):
    return append_to_files(airport_members_stream(raw, located), f"{root}/dim_aerodromos", f"{root}/_checkpoints/dim_aerodromos", every=every)


def dimension_schema(spark: SparkSession, name: str) -> StructType:
    """The stored schema of a dimension, from an empty instance of its builder."""
    empty = spark.createDataFrame([], fl.RAW_SCHEMA)
    if name == "dim_aerodromos":
        return StructType(
            wh.airport_offers(empty, with_role=False).schema.fields
            + spark.createDataFrame([], "latitude double, longitude double, alpha2code string").schema.fields
        )
    return normalize(empty, PLAIN[name], fl.CONVENTION).schema


def start_fact_stream(spark: SparkSession, raw: DataFrame, root: str, calendar: DataFrame, every: str | None = None):
    """Stream the fact against the dimension tables that their own streams feed.

    Dates are looked up in the static calendar first (a failing date drops the
    leg, as in batch).  A leg whose airline, aircraft, category or airports aren't
    in their tables yet waits for them in ``_waiting``.
    """
    legs = wh.normalize_legs(raw)
    cal = F.broadcast(calendar.select("data", "id"))
    for lk in fl.DATE_LOOKUPS:
        side = cal.select(F.col("data").alias(f"_d_{lk.foreign_key}"), F.col("id").alias(lk.foreign_key))
        legs = legs.join(side, F.col(lk.fact_column) == F.col(f"_d_{lk.foreign_key}"), "inner").drop(f"_d_{lk.foreign_key}")

    def reader(name: str):
        path, schema = f"{root}/{name}", dimension_schema(spark, name)
        # a dimension stream that has not committed a batch yet has no folder
        ensure_folder(spark, path)
        return lambda streaming: (read_stream(spark, path, schema) if streaming else read_table(spark, path, schema=schema)).select("id")

    dimensions = {name: reader(name) for name in dict.fromkeys(lk.dimension for lk in fl.ENTITY_LOOKUPS)}
    needed = [*(lk.foreign_key for lk in fl.DATE_LOOKUPS), *(lk.fact_column for lk in fl.ENTITY_LOOKUPS), *fl.FACT_REST]
    return stream_resolve_keys(
        legs.select(*needed), dimensions, fl.ENTITY_LOOKUPS, fl.FACT_COLUMNS,
        f"{root}/fact_voos", f"{root}/_waiting/fact_voos", f"{root}/_checkpoints/fact_voos", every,
    )


def start_incremental_load(spark: SparkSession, raw: DataFrame, gazetteer: DataFrame, root: str, calendar: DataFrame, every: str | None = None):
    """Load every table from each micro-batch: new members first, then facts and rejects.

    A dimension gains the members no earlier batch wrote (new airports are
    located through a table of every gazetteer key, built once per start);
    the batch's legs then resolve against all members so far.  Each batch
    also writes the ids known so far per dimension, so the next batch reads
    one snapshot instead of every earlier batch.  Every table is written as a
    ``batch_id=N`` folder that a replay overwrites with the same rows.
    """
    located = located_keys(gazetteer)

    def known_before(name: str, batch_id: int) -> DataFrame | None:
        """Ids written by batches before ``batch_id``: the previous batch's
        snapshot, so a batch reads one small table however long the history."""
        if batch_id == 0:
            return None
        snapshot = read_batches(spark, f"{root}/_known/{name}/batch_id={batch_id - 1}")
        if snapshot is not None:
            return snapshot
        earlier = read_batches(spark, f"{root}/{name}", before=batch_id)
        return None if earlier is None else earlier.select("id")

    def load(batch: DataFrame, batch_id: int) -> None:
        legs = wh.normalize_legs(spread(batch)).persist()
        status = None
        try:
            ids = {}
            offers = {name: wh.dimension_rows_from_legs(legs, spec) for name, spec in PLAIN.items()}
            offers["dim_aerodromos"] = wh.airport_offers_from_legs(legs, with_role=False)
            for name, rows in offers.items():
                known = known_before(name, batch_id)
                new = dedupe_by_key(rows, ["id"]) if known is None else insert_new_members(known, rows).select(*rows.columns)
                if name == "dim_aerodromos":
                    new = locate_with(new, located)
                write_batch(new, f"{root}/{name}", batch_id)
                members = read_batches(spark, f"{root}/{name}/batch_id={batch_id}").select("id")
                current = members if known is None else known.unionByName(members)
                write_batch(current, f"{root}/_known/{name}", batch_id)
                ids[name] = read_batches(spark, f"{root}/_known/{name}/batch_id={batch_id}")
            status = wh.fact_with_status(legs, calendar, ids).persist()
            write_batch(status.where(F.col("reason").isNull()).select(*fl.FACT_COLUMNS), f"{root}/fact_voos", batch_id)
            write_batch(
                status.where(F.col("reason").isNotNull()).select("id_basica", "id_arquivo", "nome_arquivo", "reason"),
                f"{root}/rejected_legs",
                batch_id,
            )
        finally:
            if status is not None:
                status.unpersist()
            legs.unpersist()

    return run_incremental(raw, load, f"{root}/_checkpoints/incremental", every)


def start_leg_counts(raw: DataFrame, root: str, every: str | None = None):
    """Running legs per airline and reference month, with no lateness cut-off."""
    legs = normalize(raw.select("id_empresa", "dt_referencia"), None, fl.CONVENTION).select(
        "id_empresa", F.trunc("data_referencia", "month").alias("mes")
    )
    return running_counts(legs, ["id_empresa", "mes"], f"{root}/leg_counts", f"{root}/_checkpoints/leg_counts", every)


# ---- jobs over a folder ------------------------------------------------------

def _written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table a stream writes, read with its schema, so a stream that never
    committed a batch gives an empty table rather than an error."""
    ensure_folder(spark, path)
    return spark.read.schema(schema).parquet(path)


def fact_schema(spark: SparkSession) -> StructType:
    empty = spark.createDataFrame([], fl.RAW_SCHEMA)
    return wh.flight_fact(wh.normalize_legs(empty), wh.calendar_dimension(spark, "2000-01-01", "2000-01-01")).schema


def _fact_by_batch(spark: SparkSession, root: str) -> DataFrame:
    schema = StructType(fact_schema(spark).fields + [StructField("batch_id", IntegerType())])
    return _written(spark, f"{root}/fact_voos", schema).select(*fl.FACT_COLUMNS)


def _calendar(spark: SparkSession, root: str) -> DataFrame:
    write_if_absent(wh.calendar_dimension(spark), f"{root}/dim_datas")
    return read_table(spark, f"{root}/dim_datas")


def plain_dimensions_result(spark: SparkSession, root: str) -> DataFrame:
    """The three plain dimension tables as ``dimension, id, attributes``."""
    out = None
    for name in PLAIN:
        t = _written(spark, f"{root}/{name}", dimension_schema(spark, name))
        attrs = [c for c in t.columns if c != "id"]
        part = t.select(F.lit(SHORT_NAMES[name]).alias("dimension"), "id", F.concat_ws("|", *attrs).alias("attributes"))
        out = part if out is None else out.unionByName(part)
    return out


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_plain_dimensions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw feed into the three plain dimensions until caught up."""
    root = scratch_path(spark, "stream_dims")
    _await(start_plain_dimensions(raw_stream(spark, folder), root))
    return plain_dimensions_result(spark, root)


def stream_airport_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "stream_airports")
    located = located_keys(read_gazetteer(spark, folder))
    _await(start_airport_dimension(raw_stream(spark, folder), located, root))
    located.unpersist()
    return _written(spark, f"{root}/dim_aerodromos", dimension_schema(spark, "dim_aerodromos"))


def stream_flight_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feed the dimension streams, then the fact stream, and return the fact."""
    root = scratch_path(spark, "stream_fact")
    calendar = _calendar(spark, root)
    located = located_keys(read_gazetteer(spark, folder))
    # the four dimension streams run side by side; the fact stream then finds
    # every member it waits for
    dims = start_plain_dimensions(raw_stream(spark, folder), root)
    dims.append(start_airport_dimension(raw_stream(spark, folder), located, root))
    _await(dims)
    located.unpersist()
    _await(start_fact_stream(spark, raw_stream(spark, folder), root, calendar))
    return _fact_by_batch(spark, root)


def incremental_warehouse_load_job(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "incremental")
    calendar = _calendar(spark, root)
    _await(start_incremental_load(spark, raw_stream(spark, folder), read_gazetteer(spark, folder), root, calendar))
    return _fact_by_batch(spark, root)


def load_from_text(spark: SparkSession, archives: DataFrame, gazetteer: DataFrame, root: str) -> DataFrame:
    """Land each month's latest delivery as a text file and load all warehouse
    tables from the files not loaded yet; return the fact.

    The files are read as a stream, and each batch of them is published as one
    version of the warehouse, in which a month that was delivered again has only
    its new legs.  A batch that is replayed changes nothing.
    """
    latest = land_month_files(spark, archives, f"{root}/text")
    ensure_folder(spark, f"{root}/text")
    raw = read_raw(spark, f"{root}/text", fl.RAW_SCHEMA, streaming=True, options={"recursiveFileLookup": "true"})
    named = {part: F.regexp_extract("path", f"/{part}=([^/]+)/", 1) for part in ("landed", "year", "month")}
    delivery = ["path", named["landed"].alias("landed_at"), *[named[part].cast("int").alias(part) for part in ("year", "month")]]

    def load(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("path").distinct().select(*delivery).collect()
        publish(batch.sparkSession, batch, files, gazetteer, root, one_by_one=False)

    _await(run_incremental(raw.select("*", F.col("_metadata.file_path").alias("path")), load, f"{root}/_checkpoints/text"))
    emptied = latest.where("data_lines = 0").select("path", F.col("landed").alias("landed_at"), "year", "month").collect()
    publish(spark, spark.createDataFrame([], fl.RAW_SCHEMA).withColumn("path", F.lit("")), emptied, gazetteer, root, one_by_one=False)
    return current_fact(spark, root).select(*fl.FACT_COLUMNS)


def load_warehouse_from_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole path from delivered archives over text files to the fact."""
    return load_from_text(spark, read_archives(spark, folder), read_gazetteer(spark, folder), scratch_path(spark, "from_text"))


def stream_leg_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "leg_counts")
    _await(start_leg_counts(raw_stream(spark, folder), root))
    ensure_folder(spark, f"{root}/leg_counts")
    schema = StructType.fromDDL("id_empresa int, mes date, legs bigint, batch_id int")
    return latest_snapshot(spark, f"{root}/leg_counts", schema).select("id_empresa", "mes", "legs")
