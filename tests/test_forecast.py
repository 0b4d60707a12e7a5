"""The traffic forecast against what came."""

import pytest
from pyspark.sql import functions as F

from starlane.plans import forecast, inputs


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_last_year(spark, data_root, scale):
    monthly = forecast.monthly_movements(inputs.read_legs(spark, f"{data_root}/{scale}")).persist()
    tested = forecast.tested_forecast(monthly, 2020).persist()
    error, repeated = forecast.forecast_error(tested, monthly).first()
    came, expected, least = tested.agg(F.sum("movimentos"), F.sum("previsao"), F.min("previsao")).first()
    assert error <= 0.7 * repeated and least >= 0 and (came < 1000 or abs(expected - came) <= 0.15 * came)
    known = monthly.where("mes < '2020-01-01'")
    assert tested.count() == 12 * known.select("id_aerodromo").distinct().count()
    # later movements don't change the forecast
    blind = {r[:2]: r.previsao for r in forecast.forecast_year(known, 2020).collect()}
    assert {r[:2]: pytest.approx(r.previsao) for r in tested.drop("movimentos").collect()} == blind


def test_forecast_without_movements(spark):
    none = spark.createDataFrame([], "id_aerodromo int, mes date, movimentos long")
    assert forecast.tested_forecast(none, 2020).count() == 0
