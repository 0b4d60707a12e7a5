"""Monthly traffic of each airline, kept current as deliveries land, with a record of what each one changed.

A run reads its new archives and the small sums of the deliveries that they
replace, never other months.  ``root`` has a folder for each run, with the sums
by delivery (``parts``), the current ``figures`` and the ``changes``, and a log
whose entry appears last, by an atomic rename.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from starlane.operators.columns import normalize
from starlane.plans import flights as fl
from starlane.plans import warehouse as wh
from starlane.plans.archives import rows_of
from starlane.plans.inputs import read_archives
from starlane.plans.versions import current_deliveries, new_deliveries, read_log
from starlane.sources.storage import publish_file, scratch_path

KEYS = ("mes", "id_companhia")
FIGURES = ("voos", "passageiros")
SUMS = "mes date, id_companhia int, voos long, passageiros double"
CHANGES = "path string, mes date, id_companhia int, voos_antes long, voos_depois long, passageiros_antes double, passageiros_depois double"


def _sums(raw: DataFrame, *by: str) -> DataFrame:
    """Legs and paid passengers per take-off month and airline of the legs that the fact keeps."""
    legs = wh.kept_legs(normalize(raw, None, fl.CONVENTION, keep=by), wh.calendar_dimension(raw.sparkSession))
    groups = legs.groupBy(*by, F.trunc("data_partida_real", "month").alias("mes"), "id_companhia")
    return groups.agg(F.count(F.lit(1)).alias("voos"), F.sum("numero_passag_pagos").alias("passageiros"))


def _totals(deltas: DataFrame) -> DataFrame:
    """For each step and the months and airlines that it touches, their figures just before and after it.

    A step has a row from its delivery and one from the delivery that it replaces.
    Both get the same totals, as rows of equal steps are summed together; one stays.
    """
    in_order = Window.partitionBy(*KEYS).orderBy("step")
    earlier = in_order.rangeBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_antes") for c in FIGURES]
    after = [F.sum(c).over(in_order).alias(f"{c}_depois") for c in FIGURES]
    return deltas.select("step", *KEYS, *before, *after, F.lead("step").over(in_order).alias("_next")).where("_next is distinct from step").drop("_next")


def revise_traffic(spark: SparkSession, archives: DataFrame, root: str) -> None:
    """Take the archives that are new to ``root`` into its figures, in order of landing.

    Each replaces the lines of its month's previous archive.  One that landed
    before the archive that its month already has changes nothing.
    """
    log = read_log(spark, root)
    lines, usable, others = new_deliveries(archives, log)
    if not usable:
        return
    run, months = f"data-{uuid.uuid4().hex[:12]}", current_deliveries(log)
    steps, parts = [], {}
    for n, new in enumerate(sorted(usable, key=lambda d: (d["landed_at"], d["path"]))):
        month = new["year"], new["month"]
        parts[n] = new.asDict() | {"folder": f"{run}/parts/part={n}"}
        old = months.get(month)
        if old is None or (old["landed_at"], old["path"]) < (new["landed_at"], new["path"]):
            steps += [(parts[n]["folder"], n, new["path"], 1)] + ([(old["folder"], n, new["path"], -1)] if old else [])
            months[month] = parts[n]

    places = F.broadcast(spark.createDataFrame([(d["path"], n) for n, d in parts.items()], "path string, part int"))
    sums = _sums(rows_of(lines, places).join(places, "path").select(*fl.RAW_COLUMNS, "part"), "part")
    # few files however many deliveries there are; sorted, so that a later run skips those that it doesn't ask for
    sums.sortWithinPartitions("part").write.parquet(f"{root}/{run}/parts")

    # every new delivery adds its sums and takes back those of the delivery that it replaces
    known, replaced = _parts(spark, root, f"{run}/parts"), {}
    for folder, *_ in steps:
        table, _, part = folder.rpartition("/part=")
        replaced.setdefault(table, []).append(int(part))
    for table in sorted(replaced.keys() - {f"{run}/parts"}):
        known = known.unionByName(_parts(spark, root, table).where(F.col("part").isin(replaced[table])))
    order = spark.createDataFrame(steps, "folder string, step int, path string, sign int")
    deltas = known.join(F.broadcast(order), "folder").select("step", *KEYS, *[(F.col(c) * F.col("sign")).alias(c) for c in FIGURES])
    before = figures(spark, root, log).select(F.lit(-1).alias("step"), *KEYS, *FIGURES)
    changed = _totals(deltas.unionByName(before))
    paths = order.where("sign = 1").select("step", "path")
    changed.join(F.broadcast(paths), "step").select("step", *[name.split()[0] for name in CHANGES.split(", ")]).write.parquet(f"{root}/{run}/changes")

    # the figures after the last change of each month and airline; those without one stay
    changed = _read(spark, f"{root}/{run}/changes", f"step int, {CHANGES}").select("step", *KEYS, *[F.col(f"{c}_depois").alias(c) for c in FIGURES])
    last = changed.unionByName(before).groupBy(*KEYS).agg(*[F.max_by(c, "step").alias(c) for c in FIGURES])
    last.where("voos > 0").write.parquet(f"{root}/{run}/figures")

    version = len(log) + 1
    entry = {"version": version, "tables": {t: f"{run}/{t}" for t in ("figures", "changes")}, "deliveries": list(parts.values()), "skipped": [d.asDict() for d in others]}
    publish_file(spark, f"{root}/versions/{version:08}.json", json.dumps(entry))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _parts(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The sums that one run stored, with the ``folder`` that the log names for each delivery."""
    return _read(spark, f"{root}/{table}", f"{SUMS}, part int").withColumn("folder", F.concat(F.lit(f"{table}/part="), "part"))


def figures(spark: SparkSession, root: str, log: list[Row] | None = None) -> DataFrame:
    """The current figures: legs and paid passengers for each month and airline."""
    log = read_log(spark, root) if log is None else log
    return _read(spark, f"{root}/{log[-1]['tables']['figures']}", SUMS) if log else spark.createDataFrame([], SUMS)


def changes(spark: SparkSession, root: str) -> DataFrame:
    """What each delivery changed: the figures just before and after it, for every month and airline that it touches."""
    folders = [f"{root}/{entry['tables']['changes']}" for entry in read_log(spark, root)]
    return spark.read.schema(CHANGES).parquet(*folders) if folders else spark.createDataFrame([], CHANGES)


def revise_published_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Take all archives into the monthly figures and return what each of them changed."""
    root = scratch_path(spark, "revisions")
    revise_traffic(spark, read_archives(spark, folder), root)
    return changes(spark, root)
