"""How dimension members are reported: over time, and in which spelling most often.

Both jobs count equal reports of a member first, so that a member that most
legs name costs one row for each task.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlane.functions.parsing import parse_date
from starlane.operators.columns import normalize
from starlane.operators.keys import broadcast_if_small
from starlane.plans import flights as fl
from starlane.plans import warehouse as wh
from starlane.plans.inputs import read_legs
from starlane.plans.versions import read_log
from starlane.sources.storage import publish_file, scratch_path
from starlane.sources.tables import read_table, write_table

#: For each way in which a leg names a member: its dimension and the leg's column with the member's id.
ROLES = {lk.foreign_key.removeprefix("id_"): (lk.dimension.removeprefix("dim_"), lk.fact_column) for lk in fl.ENTITY_LOOKUPS}


def member_fields(spark: SparkSession) -> dict[str, list[str]]:
    """The descriptive fields of each dimension, in the order of its table."""
    empty = spark.createDataFrame([], fl.RAW_SCHEMA)
    plain = {name.removeprefix("dim_"): normalize(empty, spec, fl.CONVENTION).columns for name, spec in fl.PLAIN_DIMENSIONS.items()}
    return {name: [c for c in columns if c != "id"] for name, columns in (plain | {"aerodromos": list(fl.AIRPORT_FIELDS)}).items()}


def member_reports(raw: DataFrame, **by: Column) -> DataFrame:
    """``(by..., dimensao, id, valores, linhas)``: how many rows report a member with these values.

    ``valores`` are the member's fields as given; airports count once for each end of a leg.
    """
    fields = member_fields(raw.sparkSession)
    legs = raw.select(*[column.alias(f"_{name}") for name, column in by.items()], *fl.RAW_COLUMNS)
    legs = normalize(legs, None, fl.CONVENTION, keep=tuple(f"_{name}" for name in by))

    offers = []
    for name, spec in (*fl.PLAIN_DIMENSIONS.items(), ("dim_aerodromos", fl.AIRPORTS_ORIGIN), ("dim_aerodromos", fl.AIRPORTS_DESTINATION)):
        short = name.removeprefix("dim_")
        leg_columns = dict(zip(wh.table_names(spec), map(fl.CONVENTION.expand, spec.columns(list(fl.RAW_COLUMNS)))))
        values = F.array(*[leg_columns[field] for field in fields[short]])
        offers.append(F.struct(F.lit(short).alias("dimensao"), F.col(leg_columns["id"]).alias("id"), values.alias("valores")))
    keys = [F.col(f"_{name}").alias(name) for name in by]
    return legs.select(*keys, F.inline(F.array(*offers))).groupBy(*by, "dimensao", "id", "valores").agg(F.count(F.lit(1)).alias("linhas"))


# ---- members over time

def member_history(raw: DataFrame) -> DataFrame:
    """``dimensao, id, desde, ate, atributos, linhas``: each member's versions, by reference month.

    A month's version is the most frequent way to report the member in it, where
    case and outer blanks don't count.  Months that agree with the one before
    prolong its version.
    """
    month = F.trunc(parse_date("dt_referencia"), "month")
    plain = F.array_join(F.transform("valores", lambda v: F.lower(F.regexp_replace(v, r"^\s+|\s+$", ""))), "|")
    reports = member_reports(raw, mes=month).where("mes is not null").groupBy("dimensao", "id", "mes", plain.alias("atributos")).agg(F.sum("linhas").alias("linhas"))
    usual = F.min(F.struct(-F.col("linhas"), "atributos"))["atributos"]
    months = reports.groupBy("dimensao", "id", "mes").agg(usual.alias("atributos"), F.sum("linhas").alias("linhas"))

    in_order = Window.partitionBy("dimensao", "id").orderBy("mes")
    changed = ~F.lag("atributos").over(in_order).eqNullSafe(F.col("atributos"))
    numbered = months.withColumn("_new", changed.cast("int")).withColumn("_version", F.sum("_new").over(in_order))
    versions = numbered.groupBy("dimensao", "id", "_version", "atributos").agg(F.min("mes").alias("desde"), F.sum("linhas").alias("linhas"))
    ends = F.date_sub(F.lead("desde").over(Window.partitionBy("dimensao", "id").orderBy("desde")), 1)
    return versions.select("dimensao", "id", "desde", ends.alias("ate"), "atributos", "linhas")


def legs_as_reported(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Each leg with its airline, aircraft, category and airports as they were named in its reference month.

    A leg meets one row for each member, which holds the member's versions in
    order, and takes the last that had begun.  Without a readable reference date
    a leg has no versions.
    """
    versions = F.array_sort(F.collect_list(F.struct("desde", "atributos")))
    members = broadcast_if_small(history.groupBy("dimensao", "id").agg(versions.alias("_versions")))
    legs = normalize(raw.select(*fl.RAW_COLUMNS), None, fl.CONVENTION)
    legs = legs.select("id_basica", "id_arquivo", "data_referencia", *[F.col(column).alias(f"id_{role}") for role, (_, column) in ROLES.items()])
    for role, (dimension, _) in ROLES.items():
        own = members.where(F.col("dimensao") == dimension).select(F.col("id").alias(f"id_{role}"), "_versions")
        begun = F.filter("_versions", lambda v: v["desde"] <= F.col("data_referencia"))
        legs = legs.join(own, f"id_{role}", "left").withColumn(role, F.get(begun, F.size(begun) - 1)["atributos"]).drop("_versions")
    return legs


def build_dimension_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of all members, and the legs as they were reported; return the history."""
    raw, root = read_legs(spark, folder), scratch_path(spark, "history")
    write_table(member_history(raw), f"{root}/historico")
    history = read_table(spark, f"{root}/historico")
    write_table(legs_as_reported(raw, history), f"{root}/voos_historicos")
    return history


# ---- usual spellings

def add_spellings(spark: SparkSession, raw: DataFrame, root: str) -> None:
    """Count how the monthly files in ``raw`` that are new to ``root`` spell their members.

    Earlier files aren't read again.  A file is known by its name and id, and all
    its rows must come in one run; the run counts once its log entry appears.
    """
    log = read_log(spark, root)
    file = F.to_json(F.struct("nm_arquivo", "id_arquivo"))
    known = spark.createDataFrame([(d["path"],) for entry in log for d in entry["deliveries"]], "arquivo string")
    fresh = raw.withColumn("arquivo", file).join(F.broadcast(known), "arquivo", "left_anti")
    run = f"data-{uuid.uuid4().hex[:12]}"
    write_table(member_reports(fresh, arquivo=F.col("arquivo")), f"{root}/{run}")
    files = read_table(spark, f"{root}/{run}").select("arquivo").distinct().collect()
    if files:
        entry = {"version": len(log) + 1, "tables": {"reports": run}, "deliveries": [{"path": f["arquivo"]} for f in files], "skipped": []}
        publish_file(spark, f"{root}/versions/{entry['version']:08}.json", json.dumps(entry))


def usual_spellings(spark: SparkSession, root: str) -> DataFrame:
    """``dimensao, id, campo, valor, linhas, variantes``: each field's most frequent non-empty value over all files."""
    runs = [f"{root}/{entry['tables']['reports']}" for entry in read_log(spark, root)]
    schema = "arquivo string, dimensao string, id int, valores array<string>, linhas long"
    reports = spark.read.schema(schema).parquet(*runs) if runs else spark.createDataFrame([], schema)
    names = F.create_map(*[x for name, fields in member_fields(spark).items() for x in (F.lit(name), F.array(*map(F.lit, fields)))])
    totals = reports.groupBy("dimensao", "id", "valores").agg(F.sum("linhas").alias("linhas"))
    values = totals.select("dimensao", "id", "linhas", F.posexplode("valores").alias("_n", "valor"))
    counted = values.groupBy("dimensao", "id", "_n", "valor").agg(F.sum("linhas").alias("linhas"))
    best = F.min(F.struct(F.col("valor") == "", -F.col("linhas"), "valor", "linhas"))
    fields = counted.groupBy("dimensao", "id", "_n").agg(best.alias("_b"), F.count_if(F.col("valor") != "").alias("variantes"))
    return fields.select("dimensao", "id", F.get(names[F.col("dimensao")], F.col("_n")).alias("campo"), "_b.valor", "_b.linhas", "variantes")


def usual_dimension(spellings: DataFrame, dimension: str, fields: list[str]) -> DataFrame:
    """The members of one dimension with their usual spellings, one column for each field."""
    own = spellings.where(F.col("dimensao") == dimension)
    return own.groupBy("id").agg(*[F.max(F.when(F.col("campo") == field, F.col("valor"))).alias(field) for field in fields])


def usual_member_spellings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count the spellings of all monthly files, write the dimensions with the usual ones, and return those."""
    root = scratch_path(spark, "spellings")
    add_spellings(spark, read_legs(spark, folder), root)
    write_table(usual_spellings(spark, root), f"{root}/usual")
    usual = read_table(spark, f"{root}/usual")
    for name, fields in member_fields(spark).items():
        write_table(usual_dimension(usual, name, fields), f"{root}/dim_{name}")
    return usual
