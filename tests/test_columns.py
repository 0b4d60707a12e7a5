import pytest

from starlane.operators.columns import expand_prefixes, output_names, select_by_pattern, strip_name_tokens, strip_words
from starlane.plans import flights as fl
from starlane.spec import Convention, TableSpec


def test_deny_wins_over_allow():
    cols = fl.AIRPORTS_DESTINATION.columns(list(fl.RAW_COLUMNS))
    assert "nr_escala_destino" not in cols
    assert cols[0] == "id_aerodromo_destino" and len(cols) == 9


def test_select_by_pattern_keeps_source_order(spark):
    df = spark.createDataFrame([("a", "b", "c", "d")], "z_origem string, a_x string, b_origem string, escala_origem string")
    out = select_by_pattern(df, ["*origem*"], ["*escala*"])
    assert out.columns == ["z_origem", "b_origem"]


def test_globs_are_case_sensitive():
    spec = TableSpec("t", allow=("*Empresa*",))
    assert spec.columns(["id_empresa", "id_Empresa"]) == ["id_Empresa"]


def test_expand_and_strip():
    conv = Convention()
    assert strip_words(conv.expand("sg_empresa_icao"), ["*empresa*"]) == "sigla_icao"
    assert strip_words(conv.expand("ds_grupo_di"), ["*di"]) == "descricao_grupo"
    assert strip_words(conv.expand("id_aerodromo_origem"), ["*aerodromo*", "*origem*"]) == "id"
    assert conv.expand("dt_") == "data"
    assert conv.expand("kg_peso") == "kg_peso"
    # only the first word is expanded
    assert conv.expand("id_nm_x") == "id_nm_x"


def test_empty_or_colliding_names_are_errors():
    conv = Convention()
    with pytest.raises(ValueError):
        output_names(["empresa"], conv, ["*empresa*"])
    with pytest.raises(ValueError):
        output_names(["nm_a_x", "nm_a_y"], conv, ["x", "y"])


def test_dimension_names_match_tables():
    names = {
        s.name: output_names(s.columns(list(fl.RAW_COLUMNS)), fl.CONVENTION, s.strip_globs)
        for s in (fl.AIRLINES, fl.AIRCRAFT, fl.IDENTIFIERS, fl.AIRPORTS_ORIGIN)
    }
    assert names["dim_empresas"] == ["id", "sigla_icao", "sigla_iata", "nome", "descricao_tipo"]
    assert names["dim_aeronaves"] == ["id", "sigla_icao"]
    assert names["dim_digito_identificador"] == ["id", "codigo", "descricao", "descricao_grupo"]
    assert names["dim_aerodromos_origem"] == list(fl.AIRPORT_FIELDS)


def test_fact_columns():
    assert len(fl.FACT_COLUMNS) == 51
    assert fl.FACT_REST[0] == "id_basica" and fl.FACT_REST[-1] == "data_sistema"
    assert "numero_escala_destino" not in fl.FACT_REST and "hora_partida_real" not in fl.FACT_REST


def test_expand_prefixes_and_strip_on_frames(spark):
    df = spark.createDataFrame([("1", "x")], "id_empresa string, sg_empresa_icao string")
    assert strip_name_tokens(expand_prefixes(df), ["*empresa*"]).columns == ["id", "sigla_icao"]
