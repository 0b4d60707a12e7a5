import datetime as dt
import re

import pytest

from starlane.functions.parsing import parse_date, parse_double, parse_int, value_status
from starlane.operators.columns import normalize
from starlane.spec import Convention


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_int_rule(spark):
    values = [" 12 ", "12.7", "-12.7", "x", "3000000000", None, "", "+5", "007"]
    got = [r[0] for r in _one_col(spark, values).select(parse_int("v")).collect()]
    assert got == [12, 12, -12, None, None, None, None, 5, 7]


def test_double_rule(spark):
    values = ["1.5", "1,5", "NaN", "16777217", " 4140 ", "", None, "Infinity", "-0.25", "1e3", "1e400", "-1e400", "1.5d"]
    got = [r[0] for r in _one_col(spark, values).select(parse_double("v")).collect()]
    assert got == [1.5, None, None, 16777217.0, 4140.0, None, None, None, -0.25, 1000.0, None, None, None]


def test_decimal_comma_option(spark):
    conv = Convention(decimal_separator=",")
    df = _one_col(spark, ["1,5", "2.5", "x"], "nr_x")
    got = [r[0] for r in normalize(df, None, conv).collect()]
    assert got == [1.5, 2.5, 0.0]


def test_date_rule(spark):
    values = ["2000-01-05 10:00:00", "2000-1-5", "2000-02-30", "2000", "05/01/2000", "", None, "2020-12-31x"]
    got = [r[0] for r in _one_col(spark, values).select(parse_date("v")).collect()]
    d = dt.date
    assert got == [d(2000, 1, 5), d(2000, 1, 5), None, None, None, None, None, d(2020, 12, 31)]


def test_value_status(spark):
    df = _one_col(spark, [None, "  ", "1,5", "12"])
    got = [r[0] for r in df.select(value_status("v", "double")).collect()]
    assert got == ["null", "blank", "failure", "parsed"]


def test_normalize_fills_and_types(spark):
    df = spark.createDataFrame(
        [(" 12 ", "1,5", None, None), ("12.7", "NaN", "2000-1-5", "abc"), (None, "16777217", "x", "")],
        "id_x string, nr_y string, dt_z string, nm_w string",
    )
    out = normalize(df).collect()
    assert [tuple(r) for r in out] == [
        (12, 0.0, None, ""),
        (12, 0.0, dt.date(2000, 1, 5), "abc"),
        (0, 16777217.0, None, ""),
    ]
    assert normalize(df).columns == ["id_x", "numero_y", "data_z", "nome_w"]


def test_normalize_is_one_projection_with_pushdown(spark, sf001):
    from starlane.plans.flights import AIRLINES

    raw = spark.read.parquet(f"{sf001}/legs_raw.parquet")
    plan = normalize(raw, AIRLINES)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id_empresa:string,sg_empresa_icao:string" in plan
    assert "nm_pais" not in plan.split("ReadSchema")[1]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_does_not_depend_on_ansi(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = _one_col(spark, ["x", "3000000000", "2000-02-30"]).select(
            parse_int("v"), parse_double("v"), parse_date("v")
        ).collect()
        assert [tuple(r) for r in got] == [(None, None, None), (None, 3e9, None), (None, None, None)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_only_whole_text_is_a_figure(spark):
    # made-up text that a cast alone would take for a number
    values = ["12\n", "\t12", "0x1p3", "1f", "5.", ".5", ".", "5-", " "]
    got = [tuple(r) for r in _one_col(spark, values).select(parse_int("v"), parse_double("v")).collect()]
    assert got == [(None, None)] * 4 + [(5, 5.0), (None, 0.5)] + [(None, None)] * 3


def test_many_figures_are_parsed_by_compiled_code(spark, capsys):
    # Java leaves methods of over 8000 bytes to its slow interpreter
    texts = spark.range(9).selectExpr(*[f"CAST(id + {n} AS STRING) AS c{n}" for n in range(30)])
    texts.select(*[parse_double(c) for c in texts.columns]).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) <= 8000


def test_figures_keep_their_sign_and_size(spark):
    values = ["-0.0", "1.7976931348623157e308", "-1e400", " 12 ", "1 2"]
    got = [r[0] for r in _one_col(spark, values).select(parse_double("v")).collect()]
    assert list(map(str, got)) == ["-0.0", "1.7976931348623157e+308", "None", "12.0", "None"]
