"""Reference SQL for some jobs, for DuckDB over the feed tables as views
(``legs_raw``, ``gazetteer``, ``archives``).

Each constant states, in plain SQL, what one job returns; tests run both and
compare.  The parsing rules are restated here in DuckDB's dialect rather than
shared with the Spark code, so a mistake in one shows up as a difference.
"""

from starlane.plans.flights import RAW_COLUMNS

# The typing rules as DuckDB templates over a column {c}: parsed value or NULL, then filled.
_INT_PARSED = "try_cast(nullif(regexp_extract(trim({c}), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER)"
_DOUBLE_PARSED = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "AND isfinite(try_cast(trim({c}) AS DOUBLE)) THEN try_cast(trim({c}) AS DOUBLE) END"
)
_DATE = "try_strptime(nullif(regexp_extract({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}', 0), ''), '%Y-%m-%d')::DATE"
_INT = f"coalesce({_INT_PARSED}, 0)"
_DOUBLE = f"coalesce({_DOUBLE_PARSED}, 0.0)"

_DATES = ", ".join(
    _DATE.format(c=c) + f" AS {a}"
    for c, a in (("dt_partida_real", "dp"), ("dt_chegada_real", "dc"), ("dt_referencia", "dr"), ("dt_sistema", "ds"))
)
_IN_RANGE = " AND ".join(f"{a} BETWEEN DATE '2000-01-01' AND DATE '2020-12-31'" for a in ("dp", "dc", "dr", "ds"))

# Legs the fact keeps: all four dates parse and fall in the default calendar.
_KEPT = f"""kept AS (
  SELECT *, {_INT.format(c='id_empresa')} AS id_companhia,
         {_DOUBLE.format(c='nr_assentos_ofertados')} AS assentos,
         {_DOUBLE.format(c='nr_passag_pagos')} AS pagos,
         {_DOUBLE.format(c='nr_ask')} AS ask, {_DOUBLE.format(c='nr_rpk')} AS rpk
  FROM (SELECT *, {_DATES} FROM legs_raw) t
  WHERE {_IN_RANGE}
)"""

FLIGHTS_PER_AIRLINE_YEAR = f"""WITH {_KEPT}
SELECT id_companhia, CAST(year(dp) AS INTEGER) AS ano, count(*) AS voos
FROM kept GROUP BY 1, 2"""

AIRLINE_MARKET_SHARE_YEAR = f"""WITH {_KEPT}, c AS (
  SELECT CAST(year(dp) AS INTEGER) AS ano, id_companhia, count(*) AS voos FROM kept GROUP BY 1, 2
)
SELECT ano, id_companhia, voos, voos / sum(voos) OVER (PARTITION BY ano) AS share,
       CAST(rank() OVER (PARTITION BY ano ORDER BY voos DESC) AS INTEGER) AS posicao
FROM c"""

MONTHLY_TRAFFIC_KPIS = f"""WITH {_KEPT}
SELECT date_trunc('month', dp)::DATE AS mes, count(*) AS voos, sum(assentos) AS assentos,
       sum(pagos) AS passageiros_pagos, sum(ask) AS ask, sum(rpk) AS rpk,
       CASE WHEN sum(ask) <> 0 THEN sum(rpk) / sum(ask) END AS load_factor
FROM kept GROUP BY 1"""

_BAD = " + ".join(
    f"coalesce(({c} <> '' AND {a} IS NULL)::INT, 0)"
    for c, a in (("dt_referencia", "dr"), ("dt_partida_real", "dp"), ("dt_chegada_real", "dc"), ("dt_sistema", "ds"))
)

PARSED_LEG_DATES = f"""SELECT id_basica, id_arquivo, dr AS data_referencia, dp AS data_partida_real,
       dc AS data_chegada_real, ds AS data_sistema, CAST({_BAD} AS INTEGER) AS bad_dates
FROM (SELECT *, {_DATES} FROM legs_raw) t"""

DUPLICATE_RAW_ROWS = f"""SELECT id_basica, id_arquivo, count(*) AS copies
FROM legs_raw GROUP BY {", ".join(RAW_COLUMNS)} HAVING count(*) > 1"""

NUMBERED_DISTINCT_LEGS = f"""SELECT id_basica, row_number() OVER (ORDER BY id_basica) AS numero
FROM (SELECT DISTINCT {_INT.format(c='id_basica')} AS id_basica FROM legs_raw) t"""

CALENDAR_2000_2020 = """SELECT d AS data, year(d)::DOUBLE AS numero_ano,
       (CASE WHEN quarter(d) <= 2 THEN 1 ELSE 2 END)::DOUBLE AS numero_semestre,
       (CASE WHEN quarter(d) <= 2 THEN 1 ELSE 2 END)::VARCHAR || 'º half' AS nome_semestre,
       quarter(d)::DOUBLE AS numero_trimestre, quarter(d)::VARCHAR || 'º quarter' AS nome_trimestre,
       month(d)::DOUBLE AS numero_mes, monthname(d) AS nome_mes,
       (dayofweek(d) + 1)::DOUBLE AS numero_semana, dayname(d) AS nome_dia_semana,
       day(d)::DOUBLE AS numero_dia, (year(d)::VARCHAR || month(d)::VARCHAR)::DOUBLE AS numero_ano_mes,
       CAST(d - DATE '2000-01-01' + 1 AS INTEGER) AS id
FROM (SELECT unnest(range(DATE '2000-01-01', DATE '2021-01-01', INTERVAL 1 DAY))::DATE AS d) t"""

LATE_ROWS_BY_FILE = f"""WITH n AS (
  SELECT coalesce(nm_arquivo, '') AS nome_arquivo, {_DATE.format(c='dt_referencia')} AS dr FROM legs_raw
), f AS (
  SELECT nome_arquivo, CAST(regexp_extract(nome_arquivo, 'basica([0-9]{{4}})-([0-9]{{2}})', 1) AS INTEGER) AS ano_arquivo,
         CAST(regexp_extract(nome_arquivo, 'basica([0-9]{{4}})-([0-9]{{2}})', 2) AS INTEGER) AS mes_arquivo, dr
  FROM n WHERE regexp_matches(nome_arquivo, 'basica[0-9]{{4}}-[0-9]{{2}}')
)
SELECT nome_arquivo, ano_arquivo, mes_arquivo, count(*) AS rows,
       count(*) FILTER (WHERE year(dr) * 12 + month(dr) < ano_arquivo * 12 + mes_arquivo) AS late,
       count(*) FILTER (WHERE year(dr) * 12 + month(dr) > ano_arquivo * 12 + mes_arquivo) AS early,
       count(*) FILTER (WHERE dr IS NULL) AS undated
FROM f GROUP BY 1, 2, 3"""

REJECTED_LEGS = f"""WITH t AS (SELECT *, {_DATES} FROM legs_raw)
SELECT {_INT.format(c='id_basica')} AS id_basica, {_INT.format(c='id_arquivo')} AS id_arquivo,
       coalesce(nm_arquivo, '') AS nome_arquivo,
       CASE
         WHEN dp IS NULL THEN 'data_partida_real null'
         WHEN dp NOT BETWEEN DATE '2000-01-01' AND DATE '2020-12-31' THEN 'data_partida_real out of range'
         WHEN dc IS NULL THEN 'data_chegada_real null'
         WHEN dc NOT BETWEEN DATE '2000-01-01' AND DATE '2020-12-31' THEN 'data_chegada_real out of range'
         WHEN dr IS NULL THEN 'data_referencia null'
         WHEN dr NOT BETWEEN DATE '2000-01-01' AND DATE '2020-12-31' THEN 'data_referencia out of range'
         WHEN ds IS NULL THEN 'data_sistema null'
         ELSE 'data_sistema out of range'
       END AS reason
FROM t WHERE NOT ({_IN_RANGE}) OR dp IS NULL OR dc IS NULL OR dr IS NULL OR ds IS NULL"""

# Normalized fields of the legs the fact keeps, for the traffic reports.
_RANGE = "DATE '2000-01-01' AND DATE '2020-12-31'"
_LEGS = f"""legs AS (
  SELECT {_INT.format(c='id_aerodromo_origem')} AS o, {_INT.format(c='id_aerodromo_destino')} AS d,
         {_INT.format(c='id_empresa')} AS cia, {_INT.format(c='id_equipamento')} AS aer, {_INT.format(c='id_di')} AS di,
         dp, dc, dr, ds,
         {_DOUBLE.format(c='nr_assentos_ofertados')} AS assentos, {_DOUBLE.format(c='nr_passag_pagos')} AS pagos,
         {_DOUBLE.format(c='nr_ask')} AS ask, {_DOUBLE.format(c='nr_rpk')} AS rpk,
         {_DOUBLE.format(c='kg_carga_paga')} AS carga_paga, {_DOUBLE.format(c='kg_carga_gratis')} AS carga_gratis,
         {_DOUBLE.format(c='kg_correio')} AS correio, {_DOUBLE.format(c='nr_horas_voadas')} AS horas,
         coalesce(ds_matricula, '') AS matricula, coalesce(ds_natureza_etapa, '') AS natureza,
         coalesce(nm_pais_origem, '') AS pais_o, coalesce(nm_pais_destino, '') AS pais_d,
         coalesce(sg_uf_origem, '') AS uf_o, coalesce(sg_uf_destino, '') AS uf_d
  FROM (SELECT *, {_DATES} FROM legs_raw) t
  WHERE {_IN_RANGE}
)"""

FLIGHTS_PER_ROUTE_MONTH = f"""WITH {_LEGS}
SELECT o AS id_aerodromo_decolagem, d AS id_aerodromo_pouso, date_trunc('month', dp)::DATE AS mes,
       count(*) AS voos, sum(assentos) AS assentos, sum(pagos) AS passageiros
FROM legs GROUP BY 1, 2, 3"""

AIRPORT_MOVEMENTS_DAILY = f"""WITH {_LEGS}, ends AS (
  SELECT o AS a, dp AS dia, 1 AS p, 0 AS c FROM legs UNION ALL SELECT d, dc, 0, 1 FROM legs
)
SELECT a AS id_aerodromo, dia AS data, sum(p)::BIGINT AS partidas, sum(c)::BIGINT AS chegadas,
       count(*)::BIGINT AS movimentos
FROM ends GROUP BY 1, 2"""

BUSIEST_AIRPORTS_PER_YEAR = f"""WITH {_LEGS}, ends AS (
  SELECT o AS a, year(dp) AS y FROM legs UNION ALL SELECT d, year(dc) FROM legs
), m AS (SELECT y, a, count(*) AS n FROM ends GROUP BY 1, 2),
r AS (SELECT y, a, n, row_number() OVER (PARTITION BY y ORDER BY n DESC, a) AS pos FROM m)
SELECT CAST(y AS INTEGER) AS ano, CAST(pos AS INTEGER) AS posicao, a AS id_aerodromo, n AS movimentos
FROM r WHERE pos <= 10"""

TOP_ROUTES_PER_AIRLINE = f"""WITH {_LEGS}, r AS (SELECT cia, o, d, count(*) AS n FROM legs GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY cia ORDER BY n DESC, o, d) AS pos FROM r)
SELECT cia AS id_companhia, CAST(pos AS INTEGER) AS posicao, o AS id_aerodromo_decolagem,
       d AS id_aerodromo_pouso, n AS voos
FROM k WHERE pos <= 5"""

DOMESTIC_INTERNATIONAL_MONTHLY = f"""WITH {_LEGS}, c AS (
  SELECT date_trunc('month', dp)::DATE AS mes, natureza, count(*) AS voos FROM legs GROUP BY 1, 2
)
SELECT mes, natureza AS descricao_natureza_etapa, voos, voos / sum(voos) OVER (PARTITION BY mes) AS share FROM c"""

SEATS_OFFERED_PER_AIRLINE_MONTH = f"""WITH {_LEGS}
SELECT cia AS id_companhia, date_trunc('month', dp)::DATE AS mes, count(*) AS voos, sum(assentos) AS assentos
FROM legs GROUP BY 1, 2"""

LOAD_FACTOR_PER_AIRLINE_YEAR = f"""WITH {_LEGS}
SELECT cia AS id_companhia, CAST(year(dp) AS INTEGER) AS ano, sum(ask) AS ask, sum(rpk) AS rpk,
       CASE WHEN sum(ask) <> 0 THEN sum(rpk) / sum(ask) END AS load_factor
FROM legs GROUP BY 1, 2"""

CARGO_MAIL_PER_ROUTE_YEAR = f"""WITH {_LEGS}
SELECT o AS id_aerodromo_decolagem, d AS id_aerodromo_pouso, CAST(year(dp) AS INTEGER) AS ano, count(*) AS voos,
       sum(carga_paga) AS carga_paga_kg, sum(carga_gratis) AS carga_gratis_kg, sum(correio) AS correio_kg
FROM legs GROUP BY 1, 2, 3"""

LEGS_BY_WEEKDAY_AND_HALF = f"""WITH {_LEGS}
SELECT dayname(dp) AS nome_dia_semana,
       (CASE WHEN quarter(dp) <= 2 THEN 1 ELSE 2 END)::VARCHAR || 'º half' AS nome_semestre,
       (dayofweek(dp) + 1)::DOUBLE AS numero_semana, count(*) AS voos
FROM legs GROUP BY 1, 2, 3"""

COUNTRY_PAIR_FLOWS_YEAR = f"""WITH {_LEGS}
SELECT CAST(year(dp) AS INTEGER) AS ano, pais_o AS nome_pais_origem, pais_d AS nome_pais_destino, count(*) AS voos
FROM legs GROUP BY 1, 2, 3"""

STATE_PAIR_FLOWS_YEAR = f"""WITH {_LEGS}
SELECT CAST(year(dp) AS INTEGER) AS ano, uf_o AS sigla_uf_origem, uf_d AS sigla_uf_destino, count(*) AS voos,
       sum(assentos) AS assentos
FROM legs WHERE uf_o <> '' AND uf_d <> '' GROUP BY 1, 2, 3"""

AIRCRAFT_USAGE_PER_YEAR = f"""WITH {_LEGS}
SELECT aer AS id_aeronave, CAST(year(dp) AS INTEGER) AS ano, count(*) AS voos, sum(horas) AS horas,
       count(DISTINCT CASE WHEN matricula <> '' THEN matricula END) AS matriculas
FROM legs GROUP BY 1, 2"""

OVERNIGHT_LEGS_PER_MONTH = f"""WITH {_LEGS}
SELECT date_trunc('month', dp)::DATE AS mes, count(*) AS voos, count(*) FILTER (WHERE dc > dp) AS pernoite,
       count(*) FILTER (WHERE dc < dp) AS antes, (count(*) FILTER (WHERE dc > dp)) / count(*) AS share_pernoite
FROM legs GROUP BY 1"""

LEGS_PER_CATEGORY_YEAR = f"""WITH {_LEGS}, c AS (SELECT di, CAST(year(dp) AS INTEGER) AS ano, count(*) AS voos FROM legs GROUP BY 1, 2)
SELECT di AS id_digito_identificador, ano, voos, voos / sum(voos) OVER (PARTITION BY ano) AS share FROM c"""

ROUTE_FIRST_LAST_SERVICE = f"""WITH {_LEGS}
SELECT o AS id_aerodromo_decolagem, d AS id_aerodromo_pouso, min(dp) AS primeiro_voo, max(dp) AS ultimo_voo,
       count(*) AS voos, count(DISTINCT cia) AS companhias
FROM legs GROUP BY 1, 2"""

AIRLINE_ACTIVE_MONTHS = f"""WITH {_LEGS}
SELECT cia AS id_companhia, min(date_trunc('month', dp))::DATE AS primeiro_mes,
       max(date_trunc('month', dp))::DATE AS ultimo_mes, count(DISTINCT date_trunc('month', dp)) AS meses_ativos,
       count(*) AS voos
FROM legs GROUP BY 1"""

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

# Airport fields of both ends of every leg, typed and filled.
_ENDS = ", ".join(
    f"{_INT.format(c='id_aerodromo_' + end)} AS id_{end}, coalesce(sg_icao_{end}, '') AS icao_{end}, "
    f"coalesce(sg_iata_{end}, '') AS iata_{end}, coalesce(nm_aerodromo_{end}, '') AS nome_{end}, "
    f"coalesce(nm_municipio_{end}, '') AS mun_{end}, coalesce(sg_uf_{end}, '') AS uf_{end}, "
    f"coalesce(nm_regiao_{end}, '') AS reg_{end}, coalesce(nm_pais_{end}, '') AS pais_{end}, "
    f"coalesce(nm_continente_{end}, '') AS cont_{end}"
    for end in ("origem", "destino")
)
STACKED_AIRPORT_ROLES = f"""WITH e AS (SELECT {_ENDS} FROM legs_raw)
SELECT 'origem' AS role, id_origem AS id, icao_origem AS sigla_icao, iata_origem AS sigla_iata, nome_origem AS nome,
       mun_origem AS nome_municipio, uf_origem AS sigla_uf, reg_origem AS nome_regiao, pais_origem AS nome_pais,
       cont_origem AS nome_continente FROM e
UNION ALL
SELECT 'destino', id_destino, icao_destino, iata_destino, nome_destino, mun_destino, uf_destino, reg_destino,
       pais_destino, cont_destino FROM e"""

# The winning candidate per normalized key, taken whole (its coordinates may be NULL).
_BEST = f"""best AS (
  SELECT k, place_id, latitude, longitude FROM (
    SELECT lower({_TRIM.format(c='search_key')}) AS k, place_id, latitude, longitude,
           row_number() OVER (PARTITION BY lower({_TRIM.format(c='search_key')}) ORDER BY match_rank, place_id) AS rn
    FROM gazetteer) g
  WHERE rn = 1
)"""

GEOCODED_PLACES = f"""WITH e AS (SELECT {_ENDS} FROM legs_raw), places AS (
  SELECT DISTINCT mun_origem AS m, uf_origem AS u, pais_origem AS p FROM e
  UNION SELECT DISTINCT mun_destino, uf_destino, pais_destino FROM e
), {_BEST}
SELECT m AS nome_municipio, u AS sigla_uf, p AS nome_pais, m || ', ' || u || ' - ' || p AS search_key,
       b.place_id, b.latitude, b.longitude
FROM places LEFT JOIN best b ON b.k = lower({_TRIM.format(c="m || ', ' || u || ' - ' || p")})"""

GEOCODE_MISSES = f"""WITH e AS (SELECT {_ENDS} FROM legs_raw), ends AS (
  SELECT id_origem AS id, mun_origem AS m, uf_origem AS u, pais_origem AS p FROM e
  UNION ALL SELECT id_destino, mun_destino, uf_destino, pais_destino FROM e
), usage AS (SELECT m, u, p, count(DISTINCT id) AS airports, count(*) AS ends FROM ends GROUP BY 1, 2, 3), {_BEST}
SELECT m AS nome_municipio, u AS sigla_uf, p AS nome_pais, m || ', ' || u || ' - ' || p AS search_key, airports, ends
FROM usage LEFT JOIN best b ON b.k = lower({_TRIM.format(c="m || ', ' || u || ' - ' || p")})
WHERE b.latitude IS NULL OR b.longitude IS NULL"""

FACT_RECONCILIATION = f"""WITH t AS (SELECT *, {_DATES} FROM legs_raw), f AS (
  SELECT coalesce(nm_arquivo, '') AS nome_arquivo, count(*) AS raw_rows,
         count(*) FILTER (WHERE {_IN_RANGE}) AS fact_rows
  FROM t GROUP BY 1
), d AS (
  SELECT coalesce(nm_arquivo, '') AS nome_arquivo, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM legs_raw) x GROUP BY 1
)
SELECT f.nome_arquivo, raw_rows, fact_rows, raw_rows - fact_rows AS rejected_rows, raw_rows - distinct_rows AS repeated_rows
FROM f JOIN d USING (nome_arquivo)"""

_PREFIX_TYPES = (("id", "int"), ("nr_", "double"), ("lt_", "double"), ("kg_", "double"), ("km_", "double"), ("dt_", "date"))


def _kind(column: str) -> str | None:
    return next((k for p, k in _PREFIX_TYPES if column.startswith(p)), None)


_PARSED = {"int": _INT_PARSED, "double": _DOUBLE_PARSED, "date": _DATE}

UNPARSEABLE_VALUE_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{_kind(c)}' AS target_type, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE trim({c}) = '') AS blanks, "
    f"count(*) FILTER (WHERE trim({c}) <> '' AND ({_PARSED[_kind(c)].format(c=c)}) IS NULL) AS failures, "
    f"count(*) FILTER (WHERE ({_PARSED[_kind(c)].format(c=c)}) IS NOT NULL) AS parsed FROM legs_raw"
    for c in RAW_COLUMNS
    if _kind(c)
)

RAW_COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {i + 1} AS position, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} = '') AS empty, count(DISTINCT {c}) AS distinct_values, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length, "
    f"count(*) FILTER (WHERE {c} <> '' AND {c} <> {_TRIM.format(c=c)}) AS padded FROM legs_raw"
    for i, c in enumerate(RAW_COLUMNS)
)

_DIM_FIELDS = {
    "empresas": ("id_empresa", ("sg_empresa_icao", "sg_empresa_iata", "nm_empresa", "ds_tipo_empresa")),
    "aeronaves": ("id_equipamento", ("sg_equipamento_icao",)),
    "digito_identificador": ("id_di", ("cd_di", "ds_di", "ds_grupo_di")),
}

DIMENSION_ATTRIBUTE_CONFLICTS = "\nUNION ALL\n".join(
    [
        f"SELECT '{name}' AS dimension, id, count(DISTINCT t) AS variants, count(*) AS rows FROM ("
        f"SELECT {_INT.format(c=key)} AS id, row({', '.join(f'coalesce({a}, {chr(39)}{chr(39)})' for a in attrs)}) AS t "
        f"FROM legs_raw) x GROUP BY id HAVING count(DISTINCT t) > 1"
        for name, (key, attrs) in _DIM_FIELDS.items()
    ]
    + [
        f"SELECT 'aerodromos' AS dimension, id, count(DISTINCT t) AS variants, count(*) AS rows FROM ("
        f"SELECT id_origem AS id, row(icao_origem, iata_origem, nome_origem, mun_origem, uf_origem, reg_origem, pais_origem, cont_origem) AS t FROM e "
        f"UNION ALL SELECT id_destino, row(icao_destino, iata_destino, nome_destino, mun_destino, uf_destino, reg_destino, pais_destino, cont_destino) FROM e"
        f") x GROUP BY id HAVING count(DISTINCT t) > 1"
    ]
)
DIMENSION_ATTRIBUTE_CONFLICTS = f"WITH e AS (SELECT {_ENDS} FROM legs_raw)\n" + DIMENSION_ATTRIBUTE_CONFLICTS

_COMPARED = sorted(c for c in RAW_COLUMNS if c not in ("id_basica", "id_arquivo", "nm_arquivo", "nr_linha", "dt_sistema"))

RESTATED_LEGS = f"""SELECT id_basica,
       count(DISTINCT id_arquivo) + max((id_arquivo IS NULL)::INT) AS versions,
       list_sort(list_distinct(list(nm_arquivo) FILTER (WHERE nm_arquivo IS NOT NULL))) AS arquivos,
       list_filter([{', '.join(f"CASE WHEN count(DISTINCT {c}) + max(({c} IS NULL)::INT) > 1 THEN '{c}' END" for c in _COMPARED)}],
                   lambda x: x IS NOT NULL) AS changed
FROM legs_raw GROUP BY id_basica
HAVING count(DISTINCT id_arquivo) + max((id_arquivo IS NULL)::INT) > 1"""

# Every row's report of each member that it names: the member's fields, in the order of its table.
_AIRPORT_FIELDS = ("sg_icao", "sg_iata", "nm_aerodromo", "nm_municipio", "sg_uf", "nm_regiao", "nm_pais", "nm_continente")
_NAMED = [(name, key, fields) for name, (key, fields) in _DIM_FIELDS.items()] + [
    ("aerodromos", f"id_aerodromo_{end}", [f"{field}_{end}" for field in _AIRPORT_FIELDS]) for end in ("origem", "destino")
]
_REPORTS = "reports AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS dimensao, {_INT.format(c=key)} AS id, [{', '.join(f'coalesce({c}, {chr(39)}{chr(39)})' for c in fields)}] AS valores, "
    f"date_trunc('month', {_DATE.format(c='dt_referencia')})::DATE AS mes FROM legs_raw"
    for name, key, fields in _NAMED
) + ")"

MEMBER_HISTORY = f"""WITH {_REPORTS}, plain AS (
  SELECT dimensao, id, mes, array_to_string(list_transform(valores, lambda v: lower({_TRIM.format(c='v')})), '|') AS atributos, count(*) AS n
  FROM reports WHERE mes IS NOT NULL GROUP BY ALL
), months AS (
  SELECT dimensao, id, mes, first(atributos ORDER BY n DESC, atributos) AS atributos, sum(n) AS linhas FROM plain GROUP BY ALL
), marked AS (
  SELECT *, (atributos IS DISTINCT FROM lag(atributos) OVER (PARTITION BY dimensao, id ORDER BY mes))::INT AS novo FROM months
), numbered AS (SELECT *, sum(novo) OVER (PARTITION BY dimensao, id ORDER BY mes) AS versao FROM marked)
SELECT dimensao, id, min(mes) AS desde,
       (lead(min(mes)) OVER (PARTITION BY dimensao, id ORDER BY min(mes)) - INTERVAL 1 DAY)::DATE AS ate, atributos, sum(linhas)::BIGINT AS linhas
FROM numbered GROUP BY dimensao, id, versao, atributos"""

_FIELD_NAMES = {
    "empresas": ["sigla_icao", "sigla_iata", "nome", "descricao_tipo"],
    "aeronaves": ["sigla_icao"],
    "digito_identificador": ["codigo", "descricao", "descricao_grupo"],
    "aerodromos": ["sigla_icao", "sigla_iata", "nome", "nome_municipio", "sigla_uf", "nome_regiao", "nome_pais", "nome_continente"],
}

USUAL_MEMBER_SPELLINGS = f"""WITH {_REPORTS}, fields AS (
  SELECT dimensao, id, unnest(valores) AS valor, unnest(map {_FIELD_NAMES}[dimensao]) AS campo FROM reports
), counted AS (SELECT dimensao, id, campo, valor, count(*) AS linhas FROM fields GROUP BY ALL)
SELECT dimensao, id, campo, first(valor ORDER BY valor = '', linhas DESC, valor) AS valor,
       first(linhas ORDER BY valor = '', linhas DESC, valor) AS linhas, count(*) FILTER (WHERE valor <> '') AS variantes
FROM counted GROUP BY ALL"""

# The latest version of every leg: by the month in its file's name, restatements last, then by the file's id.
_CURRENT = f"""atual AS (
  SELECT * FROM legs_raw QUALIFY row_number() OVER (PARTITION BY id_basica ORDER BY
    coalesce(regexp_extract(nm_arquivo, 'basica([0-9]{{4}}-[0-9]{{2}})', 1), '') DESC,
    (coalesce(regexp_extract(nm_arquivo, 'basica([0-9]{{4}}-[0-9]{{2}})', 1), '') <> '' AND contains(nm_arquivo, '_retificado')) DESC,
    {_INT.format(c='id_arquivo')} DESC, id_arquivo DESC NULLS LAST) = 1
)"""

_GIVEN = ", ".join(
    f"{_DOUBLE_PARSED.format(c=c)} AS {a}"
    for a, c in (("s", "nr_assentos_ofertados"), ("k", "km_distancia"), ("p", "nr_passag_pagos"), ("sk", "nr_ask"), ("pk", "nr_rpk"))
)
MISSING_FIGURES = f"""WITH {_CURRENT}, f AS (SELECT id_basica, {_GIVEN} FROM atual)
SELECT id_basica, 'nr_assentos_ofertados' AS figura, sk / nullif(k, 0) AS valor FROM f WHERE s IS NULL
UNION ALL SELECT id_basica, 'km_distancia', coalesce(sk / nullif(s, 0), pk / nullif(p, 0)) FROM f WHERE k IS NULL
UNION ALL SELECT id_basica, 'nr_passag_pagos', pk / nullif(k, 0) FROM f WHERE p IS NULL
UNION ALL SELECT id_basica, 'nr_ask', s * k FROM f WHERE sk IS NULL
UNION ALL SELECT id_basica, 'nr_rpk', p * k FROM f WHERE pk IS NULL"""

_MINUTES = ", ".join(
    f"CASE WHEN regexp_full_match(hr_{end}_real, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN {_DATE.format(c=f'dt_{end}_real')} + hr_{end}_real::TIME END AS {end}"
    for end in ("partida", "chegada")
)
HUB_CONNECTIONS = f"""WITH {_CURRENT}, t AS (
  SELECT {_INT_PARSED.format(c='id_aerodromo_origem')} AS o, {_INT_PARSED.format(c='id_aerodromo_destino')} AS d, {_MINUTES} FROM atual
), l AS (SELECT * FROM t WHERE o <> d AND partida IS NOT NULL AND chegada IS NOT NULL
), c AS (
  SELECT a.d AS hub, year(a.chegada) AS ano, a.o AS de, b.d AS para, count(*) AS n FROM l a
  JOIN l b ON a.d = b.o AND a.o <> b.d AND b.partida BETWEEN a.chegada + INTERVAL 45 MINUTE AND a.chegada + INTERVAL 180 MINUTE GROUP BY ALL
), direto AS (SELECT DISTINCT year(partida) AS ano, o AS de, d AS para, 1 AS tem FROM l)
SELECT hub AS id_aerodromo, ano::INTEGER AS ano, sum(n)::BIGINT AS conexoes, count(*) AS pares, count(*) FILTER (WHERE tem IS NULL) AS pares_sem_direto
FROM c LEFT JOIN direto USING (ano, de, para) GROUP BY 1, 2"""

_AT = "regexp_replace(coalesce({c}, ''), '^\\s+|\\s+$', '', 'g')"
_KEYS = ", ".join(
    "lower(" + _TRIM.format(c=f"{_AT.format(c=f'nm_municipio_{end}')} || ', ' || {_AT.format(c=f'sg_uf_{end}')} || ' - ' || {_AT.format(c=f'nm_pais_{end}')}") + f") AS {end}"
    for end in ("origem", "destino")
)
# A point on the way from (y1, x1) to (y2, x2), by the unit vectors of both ends; the angle between them is w.
_AXES = [
    f"sin(w * (n - i) / n) * {a.format(e=1)} + sin(w * i / n) * {a.format(e=2)}"
    for a in ("cos(radians(y{e})) * cos(radians(x{e}))", "cos(radians(y{e})) * sin(radians(x{e}))", "sin(radians(y{e}))")
]
FLIGHT_DENSITY = f"""WITH {_CURRENT}, {_BEST}, ends AS (
  SELECT year({_DATE.format(c='dt_partida_real')})::INTEGER AS ano, {_KEYS}, id_basica FROM atual
), arcs AS (
  SELECT id_basica, ano, a.latitude AS y1, a.longitude AS x1, b.latitude AS y2, b.longitude AS x2,
         2 * asin(least(1, sqrt(pow(sin(radians(y2 - y1) / 2), 2) + cos(radians(y1)) * cos(radians(y2)) * pow(sin(radians(x2 - x1) / 2), 2)))) AS w
  FROM ends JOIN best a ON a.k = origem JOIN best b ON b.k = destino
  WHERE ano IS NOT NULL AND a.latitude + a.longitude + b.latitude + b.longitude IS NOT NULL
), steps AS (SELECT *, ceil(w * 6371 / 25)::INTEGER AS n, unnest(range(0, ceil(w * 6371 / 25)::INTEGER + 1)) AS i FROM arcs
), points AS (
  SELECT id_basica, ano, CASE WHEN i = 0 THEN y1 WHEN i = n THEN y2 ELSE degrees(atan2({_AXES[2]}, sqrt(pow({_AXES[0]}, 2) + pow({_AXES[1]}, 2)))) END AS y,
         CASE WHEN i = 0 THEN x1 WHEN i = n THEN x2 ELSE degrees(atan2({_AXES[1]}, {_AXES[0]})) END AS x FROM steps
)
SELECT ano, floor(y)::INTEGER AS latitude, CASE WHEN x >= 180 THEN -180 ELSE floor(x) END::INTEGER AS longitude, count(DISTINCT id_basica) AS voos
FROM points GROUP BY ALL"""
