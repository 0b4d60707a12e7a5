"""The warehouse published in whole versions, from deliveries that replace their month.

A run writes into new folders only and then publishes one small log entry for
each version.  An entry names the folders of all six tables and appears by an
atomic rename, so a reader finds the version before or the one after, and a
run that stops leaves nothing but folders that no entry names.  Every earlier
version stays readable.

``root`` holds ``versions``, the log, and ``data-*``, a folder for each run with
the delivered lines (``raw``), the fact by delivery and the dimensions, whose
members carry the version that they came with.  One run at a time may publish.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starlane.operators.columns import normalize
from starlane.operators.dimensions import dedupe_by_key
from starlane.plans import flights as fl
from starlane.plans import warehouse as wh
from starlane.plans.archives import HEADER, rows_of, unpacked
from starlane.plans.inputs import read_archives, read_gazetteer
from starlane.sources.archives import inspect_archives
from starlane.sources.storage import cut_lineage, ensure_folder, publish_file, scratch_path
from starlane.sources.tables import read_table, write_table

DELIVERY = "path string, landed_at string, year int, month int"
LOG = (
    f"version int, tables map<string, string>, rows map<string, long>, skipped array<struct<{DELIVERY}>>, "
    f"deliveries array<struct<{DELIVERY}, folder string, rows long>>"
)


def read_log(spark: SparkSession, root: str) -> list[Row]:
    """All published versions, oldest first."""
    ensure_folder(spark, f"{root}/versions")
    return spark.read.schema(LOG).json(f"{root}/versions").orderBy("version").collect()


def _latest(deliveries: Iterable[Row]) -> dict[tuple, Row]:
    """Of each month, the delivery that landed last; of those that landed together, the last by path."""
    return {(d["year"], d["month"]): d for d in sorted(deliveries, key=lambda d: (d["landed_at"], d["path"]))}


def _seen(log: list[Row]) -> set[tuple[str, str]]:
    return {(d["path"], d["landed_at"]) for entry in log for d in (*entry["deliveries"], *entry["skipped"])}


def current_deliveries(log: list[Row]) -> dict[tuple, Row]:
    """The delivery that each month has after the last entry of ``log``."""
    return _latest(d for entry in log for d in entry["deliveries"])


def read_version(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """The six tables as of ``version``, by default the last one.

    The fact's rows also name their delivery: ``path``, ``year`` and ``month``.
    """
    log = [entry for entry in read_log(spark, root) if version is None or entry["version"] <= version]
    if not log or version not in (None, log[-1]["version"]):
        raise ValueError(f"{root} has no version {version or ''}".rstrip())
    tables = {
        name: read_table(spark, f"{root}/{folder}").where(F.col("version") <= log[-1]["version"]).drop("version")
        for name, folder in log[-1]["tables"].items()
    }
    return tables | {"fact_voos": _read_fact(spark, root, log)}


def _read_fact(spark: SparkSession, root: str, log: list[Row]) -> DataFrame:
    empty = spark.createDataFrame([], fl.RAW_SCHEMA).selectExpr("*", "'' as path", "0 as year", "0 as month")
    schema = _fact(empty, wh.calendar_dimension(spark)).schema
    folders = [f"{root}/{d['folder']}" for d in current_deliveries(log).values() if d["rows"]]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def current_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact of the last version, with the ``path``, ``year`` and ``month`` of each row's delivery; empty before the first one."""
    return _read_fact(spark, root, read_log(spark, root))


def _fact(raw: DataFrame, calendar: DataFrame, *keep: str) -> DataFrame:
    """The legs whose dates are in the calendar; the members that they name all come from the same lines."""
    keep = ("path", "year", "month", *keep)
    status = wh.fact_with_status(normalize(raw, None, fl.CONVENTION, keep=keep), calendar)
    return status.where(F.col("reason").isNull()).select(*fl.FACT_COLUMNS, *keep)


def _grown_dimensions(raw: DataFrame, gazetteer: DataFrame, known: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each entity dimension with the members that ``raw`` adds, as first reported; known ones stay as they are."""
    offers = {name: normalize(raw, spec, fl.CONVENTION, keep=("version",)) for name, spec in fl.PLAIN_DIMENSIONS.items()}
    offers["dim_aerodromos"] = wh.airport_offers(raw, with_role=False, keep=("version",))
    grown = {}
    for name, rows in offers.items():
        new = dedupe_by_key(rows, ["id"], order_by=["version"])
        if name in known:
            new = new.join(known[name].select("id"), "id", "left_anti")
        if name == "dim_aerodromos":
            new = cut_lineage(new)
            new = wh.locate_airports(new.drop("version"), gazetteer).join(new.select("id", "version"), "id")
        grown[name] = known[name].unionByName(new) if name in known else new
    return grown


def publish(
    spark: SparkSession, rows: DataFrame, deliveries: list[Row], gazetteer: DataFrame, root: str, one_by_one: bool = True, skipped: Iterable[Row] = ()
) -> None:
    """Publish ``deliveries``, each as a version of its own or all as one.

    They are rows of ``path``, ``landed_at`` (any text that sorts by time), ``year`` and
    ``month``.  ``rows`` are their data lines: the raw columns and ``path``.  A
    delivery without lines empties its month; one that was published before
    changes nothing.  All data is written before the first version appears.
    ``skipped`` deliveries are remembered as seen.
    """
    log = read_log(spark, root)
    seen = _seen(log)
    deliveries = [d for d in deliveries if (d["path"], d["landed_at"]) not in seen]
    if not deliveries:
        return
    first, run = (log[-1]["version"] if log else 0) + 1, f"data-{uuid.uuid4().hex[:12]}"
    ordered = sorted(deliveries, key=lambda d: (d["landed_at"], d["path"]))
    numbered = [(first + n * one_by_one, n, d) for n, d in enumerate(ordered)]
    places = spark.createDataFrame([(d["path"], d["year"], d["month"], v, n) for v, n, d in numbered], "path string, year int, month int, version int, part int")
    lines = rows.select(*fl.RAW_COLUMNS, "path").join(F.broadcast(places), "path")
    lines.write.parquet(f"{root}/{run}/raw")
    raw = spark.read.schema(lines.schema).parquet(f"{root}/{run}/raw")

    names = {name: f"{run}/{name}" for name in (*fl.PLAIN_DIMENSIONS, "dim_aerodromos")}
    known = {name: read_table(spark, f"{root}/{folder}") for name, folder in (log[-1]["tables"] if log else {}).items()}
    if not log:
        write_table(wh.calendar_dimension(spark).withColumn("version", F.lit(first)), f"{root}/{run}/dim_datas")
    names["dim_datas"] = log[-1]["tables"]["dim_datas"] if log else f"{run}/dim_datas"
    for name, table in _grown_dimensions(raw, gazetteer, known).items():
        write_table(table, f"{root}/{run}/{name}")
    fact = _fact(raw, read_table(spark, f"{root}/{names['dim_datas']}"), "part")
    fact.write.partitionBy("part").parquet(f"{root}/{run}/fact_voos")

    parts = dict(map(tuple, spark.read.schema(fact.schema).parquet(f"{root}/{run}/fact_voos").groupBy("part").count().collect()))
    members = {name: dict(map(tuple, read_table(spark, f"{root}/{folder}").groupBy("version").count().collect())) for name, folder in names.items()}
    for version in dict.fromkeys(v for v, _, _ in numbered):
        own = [d.asDict() | {"folder": f"{run}/fact_voos/part={n}", "rows": parts.get(n, 0)} for v, n, d in numbered if v == version]
        entry = {"version": version, "tables": names, "deliveries": own, "skipped": [d.asDict() for d in skipped]}
        log.append(entry)
        entry["rows"] = {name: sum(n for v, n in of.items() if v <= version) for name, of in members.items()}
        entry["rows"]["fact_voos"] = sum(d["rows"] for d in current_deliveries(log).values())
        publish_file(spark, f"{root}/versions/{version:08}.json", json.dumps(entry))


def new_deliveries(archives: DataFrame, log: list[Row]) -> tuple[DataFrame, list[Row], list[Row]]:
    """``(lines, usable, others)``: archives that ``log`` doesn't have, unzipped once, and which of them hold a month.

    An archive is known by its path and landing time; a path that lands again is a new delivery.
    """
    known = F.broadcast(archives.sparkSession.createDataFrame(list(_seen(log)), "path string, _landed string"))
    fresh = archives.join(known, (archives["path"] == known["path"]) & (F.col("modification_time").cast("string") == F.col("_landed")), "left_anti")
    lines = unpacked(fresh)
    delivery = F.struct("path", F.col("landed_at").cast("string").alias("landed_at"), "year", "month")
    found = inspect_archives(fresh, HEADER, lines).select(delivery, F.expr("readable and year is not null and month is not null")).collect()
    return lines, [d for d, usable in found if usable], [d for d, usable in found if not usable]


def publish_archives(spark: SparkSession, archives: DataFrame, gazetteer: DataFrame, root: str, one_by_one: bool = True) -> None:
    """Publish the archives of a binary-file listing that no earlier run has published.

    One by one, every readable archive makes a version, in order of landing.
    Otherwise the run makes one version, from the last delivery of each month.
    """
    log = read_log(spark, root)
    lines, usable, others = new_deliveries(archives, log)
    if not one_by_one:
        latest = _latest([*current_deliveries(log).values(), *usable])
        others += [d for d in usable if latest[d["year"], d["month"]] is not d]
        usable = [d for d in usable if latest[d["year"], d["month"]] is d]
    chosen = spark.createDataFrame([(d["path"],) for d in usable], "path string")
    publish(spark, rows_of(lines, chosen), usable, gazetteer, root, one_by_one, others)


def rebuild_months(spark: SparkSession, archives: DataFrame, gazetteer: DataFrame, root: str) -> DataFrame:
    """Load the last delivery of every month that has a new one; return the whole fact.

    Months without a new delivery are not touched, and members that the
    dimensions have stay as they are.  The result also has the ``path``, ``year`` and
    ``month`` of each row's delivery.
    """
    publish_archives(spark, archives, gazetteer, root, one_by_one=False)
    return current_fact(spark, root)


def version_sizes(spark: SparkSession, root: str) -> DataFrame:
    """``versao, path, tabela, linhas``: the rows of every table in each version, and the delivery that made it."""
    log = spark.read.schema(LOG).json(f"{root}/versions")
    return log.select(F.col("version").alias("versao"), F.col("deliveries")[0]["path"].alias("path"), F.explode("rows").alias("tabela", "linhas"))


def publish_warehouse_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every archive as a version of its own; return the tables' sizes in each."""
    root = scratch_path(spark, "versions")
    publish_archives(spark, read_archives(spark, folder), read_gazetteer(spark, folder), root)
    return version_sizes(spark, root)


def rebuild_restated_months_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load every month's first readable delivery, then the ones that replace them; return the fact."""
    archives, gazetteer = read_archives(spark, folder), read_gazetteer(spark, folder)
    root = scratch_path(spark, "restated")
    ranked = inspect_archives(archives, HEADER).where("readable").groupBy("year", "month")
    first = ranked.agg(F.min(F.struct("landed_at", "path"))["path"].alias("path"))
    rebuild_months(spark, archives.join(F.broadcast(first), "path", "left_semi"), gazetteer, root)
    return rebuild_months(spark, archives, gazetteer, root).select(*fl.FACT_COLUMNS)
