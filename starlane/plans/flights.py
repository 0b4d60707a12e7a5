"""The civil-aviation flight warehouse, declared as specs.

Only this module (and the job modules built on it) knows aviation names.
Column names stay Portuguese because they are the feed's data contract.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

from starlane.spec import Convention, KeyLookup, TableSpec

# The 110 columns of a monthly flight-leg file, in the feed's fixed order.
RAW_COLUMNS: tuple[str, ...] = (
    "id_basica",
    "id_empresa", "sg_empresa_icao", "sg_empresa_iata", "nm_empresa", "nm_pais", "ds_tipo_empresa",
    "nr_voo", "nr_singular",
    "id_di", "cd_di", "ds_di", "ds_grupo_di",
    "dt_referencia", "nr_ano_referencia", "nr_semestre_referencia", "nm_semestre_referencia",
    "nr_trimestre_referencia", "nm_trimestre_referencia", "nr_mes_referencia", "nm_mes_referencia",
    "nr_semana_referencia", "nm_dia_semana_referencia", "nr_dia_referencia", "nr_ano_mes_referencia",
    "id_tipo_linha", "cd_tipo_linha", "ds_tipo_linha", "ds_natureza_tipo_linha",
    "ds_servico_tipo_linha", "ds_natureza_etapa",
    "hr_partida_real", "dt_partida_real", "nr_ano_partida_real", "nr_semestre_partida_real",
    "nm_semestre_partida_real", "nr_trimestre_partida_real", "nm_trimestre_partida_real",
    "nr_mes_partida_real", "nm_mes_partida_real", "nr_semana_partida_real",
    "nm_dia_semana_partida_real", "nr_dia_partida_real", "nr_ano_mes_partida_real",
    "id_aerodromo_origem", "sg_icao_origem", "sg_iata_origem", "nm_aerodromo_origem",
    "nm_municipio_origem", "sg_uf_origem", "nm_regiao_origem", "nm_pais_origem", "nm_continente_origem",
    "nr_etapa",
    "hr_chegada_real", "dt_chegada_real", "nr_ano_chegada_real", "nr_semestre_chegada_real",
    "nm_semestre_chegada_real", "nr_trimestre_chegada_real", "nm_trimestre_chegada_real",
    "nr_mes_chegada_real", "nm_mes_chegada_real", "nr_semana_chegada_real",
    "nm_dia_semana_chegada_real", "nr_dia_chegada_real", "nr_ano_mes_chegada_real",
    "id_equipamento", "sg_equipamento_icao",
    "ds_modelo", "ds_matricula",
    "id_aerodromo_destino", "sg_icao_destino", "sg_iata_destino", "nm_aerodromo_destino",
    "nm_municipio_destino", "sg_uf_destino", "nm_regiao_destino", "nm_pais_destino", "nm_continente_destino",
    "nr_escala_destino",
    "lt_combustivel", "nr_assentos_ofertados", "kg_payload", "km_distancia", "nr_passag_pagos",
    "nr_passag_gratis", "kg_bagagem_livre", "kg_bagagem_excesso", "kg_carga_paga", "kg_carga_gratis",
    "kg_correio", "nr_decolagem", "nr_horas_voadas", "kg_peso", "nr_velocidade_media",
    "nr_pax_gratis_km", "nr_carga_paga_km", "nr_carga_gratis_km", "nr_correio_km",
    "nr_bagagem_paga_km", "nr_bagagem_gratis_km", "nr_ask", "nr_rpk", "nr_atk", "nr_rtk",
    "id_arquivo", "nm_arquivo", "nr_linha", "dt_sistema",
)

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

CONVENTION = Convention()

# Table specs: allow and deny globs over raw names.
AIRLINES = TableSpec("dim_empresas", allow=("*empresa*",), deny=("*origem*", "*destino*"))
AIRCRAFT = TableSpec("dim_aeronaves", allow=("*equipamento*",))
IDENTIFIERS = TableSpec("dim_digito_identificador", allow=("*di",))
#: The dimensions whose rows are a leg's columns as they are; airports come from both ends of a leg.
PLAIN_DIMENSIONS = {"dim_empresas": AIRLINES, "dim_aeronaves": AIRCRAFT, "dim_digito_identificador": IDENTIFIERS}
AIRPORTS_ORIGIN = TableSpec(
    "dim_aerodromos_origem", allow=("*aerodromo*", "*origem*"), deny=("*destino*", "*escala*")
)
AIRPORTS_DESTINATION = TableSpec(
    "dim_aerodromos_destino", allow=("*aerodromo*", "*destino*"), deny=("*origem*", "*escala*")
)
FACT = TableSpec(
    "fact_voos",
    allow=("*",),
    deny=(
        "*empresa*", "*aerodromo*", "*origem*", "*destino*", "*equipamento*",
        "*di", "*referencia", "*chegada_real", "*partida_real",
    ),
    strip=(),
)

AIRPORT_FIELDS = (
    "id", "sigla_icao", "sigla_iata", "nome", "nome_municipio",
    "sigla_uf", "nome_regiao", "nome_pais", "nome_continente",
)

# Foreign key -> (dimension, normalized fact column), in load order.
LOOKUPS: tuple[KeyLookup, ...] = (
    KeyLookup("dim_aerodromos", "id_aerodromo_decolagem", "id_aerodromo_origem"),
    KeyLookup("dim_aerodromos", "id_aerodromo_pouso", "id_aerodromo_destino"),
    KeyLookup("dim_digito_identificador", "id_digito_identificador", "id_di"),
    KeyLookup("dim_empresas", "id_companhia", "id_empresa"),
    KeyLookup("dim_aeronaves", "id_aeronave", "id_equipamento"),
    KeyLookup("dim_datas", "id_data_decolagem", "data_partida_real", "data"),
    KeyLookup("dim_datas", "id_data_pouso", "data_chegada_real", "data"),
    KeyLookup("dim_datas", "id_data_referencia", "data_referencia", "data"),
    KeyLookup("dim_datas", "id_data_sistema", "data_sistema", "data"),
)
ENTITY_LOOKUPS = tuple(lk for lk in LOOKUPS if lk.dimension != "dim_datas")
DATE_LOOKUPS = tuple(lk for lk in LOOKUPS if lk.dimension == "dim_datas")
# Order in which failing date lookups are reported for a rejected leg.
DATE_CHECK_ORDER = ("data_partida_real", "data_chegada_real", "data_referencia", "data_sistema")

FACT_KEYS = tuple(lk.foreign_key for lk in LOOKUPS)
FACT_REST = tuple(CONVENTION.expand(c) for c in FACT.columns(list(RAW_COLUMNS)))
FACT_COLUMNS = FACT_KEYS + FACT_REST

CALENDAR_START = "2000-01-01"
CALENDAR_END = "2020-12-31"

CALENDAR_COLUMNS = (
    "data", "numero_ano", "numero_semestre", "nome_semestre", "numero_trimestre",
    "nome_trimestre", "numero_mes", "nome_mes", "numero_semana", "nome_dia_semana",
    "numero_dia", "numero_ano_mes", "id",
)

# Warehouse table names, in the order they are written (dimensions before the fact).
TABLES = ("dim_datas", "dim_empresas", "dim_aeronaves", "dim_digito_identificador", "dim_aerodromos", "fact_voos")

SERVING_COLUMNS = (
    "Companhia", "Aeronave", "Tipo_linha", "Assentos_ofertados",
    "Decolagem", "Cidade_origem", "Pais_origem", "Latitude_origem", "Longitude_origem", "Alpha2Code_origem",
    "Pouso", "Cidade_destino", "Pais_destino", "Latitude_destino", "Longitude_destino", "Alpha2Code_destino",
)
