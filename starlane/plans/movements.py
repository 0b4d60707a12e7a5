"""Legs in their latest reported version, and how aircraft and airports are used minute by minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlane.functions.parsing import parse_date
from starlane.operators.columns import normalize, typed_expr
from starlane.operators.keys import broadcast_if_small
from starlane.operators.network import page_rank
from starlane.plans import flights as fl
from starlane.plans.inputs import read_gazetteer, read_legs
from starlane.plans.loads import write_calendar, write_dimensions, write_fact
from starlane.plans.quality import FILE_MONTH
from starlane.plans.warehouse import calendar_dimension, kept_legs
from starlane.sources.storage import cut_lineage, scratch_path
from starlane.sources.tables import read_table, write_table

#: Bitmaps of 4 KB, each for 32,768 rows of a file, that may be sent to every task.
MARKS_TO_SEND = 25_000
EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _version_order() -> Column:
    """What grows from one version of a leg to the next."""
    month = F.concat(F.regexp_extract("nm_arquivo", FILE_MONTH, 1), F.regexp_extract("nm_arquivo", FILE_MONTH, 2))
    restated = (month != "") & F.col("nm_arquivo").contains("_retificado")
    return F.struct(F.coalesce(month, F.lit("")), F.coalesce(restated, F.lit(False)), F.expr(typed_expr("id_arquivo", fl.CONVENTION, fill=True)), "id_arquivo")


def current_versions(raw: DataFrame) -> DataFrame:
    """One row for each leg id: the version from the latest file.

    Files are ordered by the month in their name, a restatement after the plain
    file, then by number and text of their id; names without a month come
    first.  Copies within a file count once.  ``raw`` needs ``id_basica``,
    ``nm_arquivo`` and ``id_arquivo``; select what else is wanted before, since
    whole rows are shuffled.  For all columns of a stored feed there is ``current_legs``.
    """
    return raw.groupBy("id_basica").agg(F.max_by(F.struct(*raw.columns), _version_order()).alias("_leg")).select("_leg.*")


def current_legs(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the stored feed that ``current_versions`` would choose, with all their columns.

    The choice shuffles only ids, versions and each row's place in its file.  It
    is kept as one bit a row, which every later pass over the feed looks up
    where it reads the row.
    """
    placed = read_legs(spark, folder, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    chosen = placed.groupBy("id_basica").agg(F.max_by(F.struct("_file", "_row"), _version_order()).alias("_place")).select("_place.*")
    stretch, bit = F.bitmap_bucket_number("_row").alias("_stretch"), F.bitmap_bit_position("_row")
    marks = cut_lineage(chosen.groupBy("_file", stretch).agg(F.bitmap_construct_agg(bit).alias("_marks")))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    rows = placed.select("*", stretch).join(broadcast_if_small(marks, MARKS_TO_SEND), ["_file", "_stretch"])
    return rows.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*fl.RAW_COLUMNS)


def _minute(end: str) -> Column:
    """Minutes from 1970 to a leg's actual ``partida`` or ``chegada``; null without a valid date and time."""
    clock = F.col(f"hr_{end}_real")
    valid = clock.rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z")
    minutes = F.substring(clock, 1, 2).cast("long") * 60 + F.substring(clock, 4, 2).cast("long")
    return F.when(valid, F.datediff(parse_date(f"dt_{end}_real"), F.lit("1970-01-01").cast("date")).cast("long") * 1440 + minutes)


def _instant(minute: str) -> Column:
    return F.expr(f"timestampadd(MINUTE, {minute}, {EPOCH})")


def _airport(end: str) -> Column:
    return F.expr(typed_expr(f"id_aerodromo_{end}", fl.CONVENTION, fill=False))


def _timed_legs(raw: DataFrame) -> DataFrame:
    ends = [f"{part}_{end}_real" for part in ("dt", "hr") for end in ("partida", "chegada")]
    columns = ["id_basica", "nm_arquivo", "id_arquivo", "ds_matricula", "id_aerodromo_origem", "id_aerodromo_destino", *ends]
    return current_versions(raw.select(*columns)).select(
        "id_basica", "ds_matricula", _airport("origem").alias("origem"), _airport("destino").alias("destino"),
        _minute("partida").alias("saida"), _minute("chegada").alias("pouso"),
    )


def aircraft_rotations(raw: DataFrame) -> DataFrame:
    """Each leg of an aircraft with the one before it, the minutes on the ground
    in between, and whether it departs from where that one landed."""
    flown = _timed_legs(raw).where((F.trim("ds_matricula") != "") & F.col("saida").isNotNull() & F.col("pouso").isNotNull())
    before = Window.partitionBy("ds_matricula").orderBy("saida", "pouso", "id_basica")
    return flown.select(
        "id_basica",
        F.col("ds_matricula").alias("matricula"),
        _instant("saida").alias("partida"),
        _instant("pouso").alias("chegada"),
        F.lag("id_basica").over(before).alias("id_anterior"),
        (F.col("saida") - F.lag("pouso").over(before)).alias("minutos_solo"),
        (F.lag("destino").over(before) == F.col("origem")).alias("continuo"),
    )


def airport_peak_hour(raw: DataFrame) -> DataFrame:
    """For each airport and year, the 60 minutes with the most take-offs and landings.

    Movements are counted by minute first, so a window over the busiest airport
    sorts no more rows than the feed has minutes.
    """
    moves = F.array(
        *[F.struct(F.col(at).alias("id_aerodromo"), F.col(when).alias("minuto")) for at, when in (("origem", "saida"), ("destino", "pouso"))]
    )
    counted = _timed_legs(raw).select(F.inline(moves)).where("id_aerodromo is not null and minuto is not null")
    by_minute = counted.groupBy("id_aerodromo", "minuto").agg(F.count(F.lit(1)).alias("n"))
    hour = Window.partitionBy("id_aerodromo").orderBy("minuto").rangeBetween(0, 59)
    busiest = F.max(F.struct("pico", (-F.col("minuto")).alias("_before"))).alias("_b")
    years = by_minute.withColumn("pico", F.sum("n").over(hour)).groupBy("id_aerodromo", F.year(_instant("minuto")).alias("ano"))
    return years.agg(busiest, F.sum("n").alias("movimentos")).select(
        "id_aerodromo", "ano", "_b.pico", _instant("-_b._before").alias("inicio"), "movimentos"
    )


def airport_network_rank(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each airport's weight in the network of flown legs, as the PageRank of where they lead.

    Counts the current version of each leg that the fact keeps.
    """
    keys = {lk.fact_column for lk in fl.LOOKUPS}
    columns = [c for c in fl.RAW_COLUMNS if fl.CONVENTION.expand(c) in keys or c in ("id_basica", "nm_arquivo", "id_arquivo")]
    legs = normalize(current_versions(raw.select(*columns)), None, fl.CONVENTION)
    links = kept_legs(legs, calendar).groupBy(F.col("id_aerodromo_origem").alias("source"), F.col("id_aerodromo_destino").alias("target"))
    return page_rank(links.agg(F.count(F.lit(1)).alias("weight"))).select(F.col("node").alias("id_aerodromo"), F.col("rank").alias("importancia"))


def aircraft_rotations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rotations of every aircraft in the feed."""
    return aircraft_rotations(read_legs(spark, folder))


def airport_peak_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    """The peak hour of every airport in the feed, year by year."""
    return airport_peak_hour(read_legs(spark, folder))


def airport_network_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """The weight of every airport in the network that the feed's legs form."""
    return airport_network_rank(read_legs(spark, folder), calendar_dimension(spark))


def build_current_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the warehouse from the current version of each leg; return the fact."""
    root = scratch_path(spark, "current")
    write_table(current_legs(spark, folder), f"{root}/legs")
    legs = read_table(spark, f"{root}/legs")
    dims = write_dimensions(spark, legs, read_gazetteer(spark, folder), root)
    return write_fact(spark, legs, root, dims, write_calendar(spark, root))


def hub_connections(raw: DataFrame, shortest: int = 45, longest: int = 180) -> DataFrame:
    """For each airport and year, the connections between its flights, the pairs of
    airports that they join, and those of them that no leg flies directly that year.

    A connection is a leg that lands and one that takes off ``shortest`` to
    ``longest`` minutes later, unless that leads back.  Equal movements of a minute
    are counted first.  Both sides are then joined by airport and stretch of time,
    so a group holds what one airport handles in a few hours, however busy it is.
    """
    legs = _timed_legs(raw).where("saida is not null and pouso is not null and origem != destino")
    stretch = longest - shortest + 1
    landed = legs.groupBy(F.col("destino").alias("hub"), F.col("origem").alias("de"), "pouso").agg(F.count(F.lit(1)).alias("chegadas"))
    left = legs.groupBy(F.col("origem").alias("hub"), F.col("destino").alias("para"), "saida").agg(F.count(F.lit(1)).alias("partidas"))
    first = F.floor((F.col("pouso") + shortest) / stretch)
    landed = landed.withColumn("faixa", F.explode(F.array(first, first + 1)))
    left = left.withColumn("faixa", F.floor(F.col("saida") / stretch))
    joined = landed.join(left, ["hub", "faixa"]).where((F.col("saida") - F.col("pouso")).between(shortest, longest) & (F.col("de") != F.col("para")))
    pairs = joined.groupBy("hub", F.year(_instant("pouso")).alias("ano"), "de", "para").agg(F.sum(F.col("chegadas") * F.col("partidas")).alias("n"))
    direct = legs.select(F.year(_instant("saida")).alias("ano"), F.col("origem").alias("de"), F.col("destino").alias("para"), F.lit(1).alias("direto")).distinct()
    return pairs.join(direct, ["ano", "de", "para"], "left").groupBy(F.col("hub").alias("id_aerodromo"), "ano").agg(
        F.sum("n").alias("conexoes"), F.count(F.lit(1)).alias("pares"), F.count_if(F.col("direto").isNull()).alias("pares_sem_direto")
    )


def hub_connections_job(spark: SparkSession, folder: str) -> DataFrame:
    """The connections at every airport in the feed."""
    return hub_connections(read_legs(spark, folder))
