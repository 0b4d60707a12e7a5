"""A forecast of every airport's monthly movements, and how much it errs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.functions.parsing import parse_date
from starlane.operators.columns import typed_expr
from starlane.plans import flights as fl
from starlane.plans.inputs import read_legs
from starlane.plans.movements import current_versions
from starlane.sources.storage import scratch_path
from starlane.sources.tables import read_table, write_table

MONTHLY = "id_aerodromo", "mes"


def monthly_movements(raw: DataFrame) -> DataFrame:
    """``id_aerodromo, mes, movimentos``: take-offs and landings of the current version of each leg."""
    ends = (("origem", "partida"), ("destino", "chegada"))
    columns = [name for place, when in ends for name in (f"id_aerodromo_{place}", f"dt_{when}_real")]
    legs = current_versions(raw.select("id_basica", "nm_arquivo", "id_arquivo", *columns))
    moves = [
        F.struct(F.expr(typed_expr(f"id_aerodromo_{place}", fl.CONVENTION, fill=False)).alias("id_aerodromo"), F.trunc(parse_date(f"dt_{when}_real"), "month").alias("mes"))
        for place, when in ends
    ]
    return legs.select(F.inline(F.array(*moves))).where("id_aerodromo is not null and mes is not null").groupBy(*MONTHLY).agg(F.count(F.lit(1)).alias("movimentos"))


def forecast_year(monthly: DataFrame, year: int, memory: float = 0.85, recent: int = 5) -> DataFrame:
    """``id_aerodromo, mes, previsao`` for the months of ``year``, from the movements of earlier years alone.

    An airport gets its share of all traffic, in which each year counts
    ``memory`` times as much as the next.  All traffic goes on growing as in the
    last ``recent`` years and falls on the months as it did in them.
    """
    past = monthly.where(F.year("mes") < year).withColumn("ano", F.year("mes"))
    totals = {row["ano"]: row["n"] for row in past.groupBy("ano").agg(F.sum("movimentos").alias("n")).orderBy("ano").collect()}
    last = [y for y in totals if y >= max(totals) - recent]
    growth = (totals[last[-1]] - totals[last[0]]) / (last[-1] - last[0]) if len(last) > 1 else 0.0
    expected = max(0.0, totals[last[-1]] + growth * (year - last[-1])) if totals else 0.0
    by_month = dict(past.where(F.col("ano").isin(last)).groupBy(F.month("mes")).agg(F.sum("movimentos")).collect()) if totals else {}
    months = [(m, expected * by_month.get(m, 0) / sum(by_month.values())) for m in range(1, 13)] if by_month else [(1, 0.0)]

    spark, weights = monthly.sparkSession, {y: memory ** (year - y) for y in totals}
    of_year = spark.createDataFrame([(y, weights[y] / sum(weights.values()) / n) for y, n in totals.items()], "ano int, _weight double")
    shares = past.join(F.broadcast(of_year), "ano").groupBy("id_aerodromo").agg(F.sum(F.col("movimentos") * F.col("_weight")).alias("_share"))
    in_months = F.explode(F.array(*[F.struct(F.lit(m).alias("month"), F.lit(total).alias("total")) for m, total in months])).alias("_m")
    return shares.select("id_aerodromo", "_share", in_months).select(
        "id_aerodromo", F.make_date(F.lit(year), "_m.month", F.lit(1)).alias("mes"), (F.col("_share") * F.col("_m.total")).alias("previsao")
    )


def tested_forecast(monthly: DataFrame, year: int) -> DataFrame:
    """The forecast for ``year`` beside what came: ``id_aerodromo, mes, movimentos, previsao``."""
    found = forecast_year(monthly, year).join(monthly, list(MONTHLY), "left")
    return found.select(*MONTHLY, F.coalesce("movimentos", F.lit(0)).alias("movimentos"), "previsao")


def forecast_error(tested: DataFrame, monthly: DataFrame) -> DataFrame:
    """``erro, erro_repetindo``: squared errors of a tested forecast, and of repeating the year before."""
    before = monthly.select("id_aerodromo", F.add_months("mes", 12).alias("mes"), F.col("movimentos").alias("_before"))
    squared = lambda guess: F.sum(F.pow(F.col("movimentos") - guess, 2))
    rows = tested.join(before, list(MONTHLY), "left")
    return rows.agg(squared(F.col("previsao")).alias("erro"), squared(F.coalesce("_before", F.lit(0))).alias("erro_repetindo"))


def forecast_airport_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the forecast for 2021 and the error of that for 2020; return the one for 2020 beside what came."""
    root = scratch_path(spark, "forecast")
    write_table(monthly_movements(read_legs(spark, folder)), f"{root}/movimentos")
    monthly = read_table(spark, f"{root}/movimentos")
    write_table(forecast_year(monthly, 2021), f"{root}/previsao_2021")
    write_table(tested_forecast(monthly, 2020), f"{root}/previsao_2020")
    tested = read_table(spark, f"{root}/previsao_2020")
    write_table(forecast_error(tested, monthly), f"{root}/erro_2020")
    return tested
