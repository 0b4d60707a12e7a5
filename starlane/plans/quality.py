"""Feed-quality reports over the raw flight feed.

They answer "what did this delivery contain and how dirty is it" before any
row is loaded: unparseable values, column profiles, repeated and restated
rows, late reporting and attribute drift within one dimension id.  Each is a
single scan with map-side aggregation; wide per-column statistics are
computed as many aggregate expressions of one pass rather than one job per
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.functions.parsing import parse_date, quote, value_status_sql
from starlane.plans import flights as fl
from starlane.plans.warehouse import airport_offers, dimension_rows
from starlane.sources.storage import cut_lineage
from starlane.spec import DATE, DOUBLE, INT, STRING

RAW_DATE_COLUMNS = ("dt_referencia", "dt_partida_real", "dt_chegada_real", "dt_sistema")


def parse_leg_dates(raw: DataFrame) -> DataFrame:
    """The four dates of each leg parsed, and how many non-empty values failed."""
    parsed = {c: parse_date(c) for c in RAW_DATE_COLUMNS}
    bad = sum(
        (F.when(F.col(c).isNotNull() & (F.col(c) != "") & parsed[c].isNull(), 1).otherwise(0) for c in RAW_DATE_COLUMNS),
        F.lit(0),
    )
    return raw.select(
        "id_basica",
        "id_arquivo",
        *[parsed[c].alias(fl.CONVENTION.expand(c)) for c in RAW_DATE_COLUMNS],
        bad.cast("int").alias("bad_dates"),
    )


def _cells(raw: DataFrame, columns: list[str], value) -> DataFrame:
    """Unpivot to one ``(position, value)`` row per raw cell of ``columns``.

    ``value(column_name)`` gives the SQL text of the value kept for a cell.  The rows are
    generated inside the scan's task and aggregated map-side right after, so
    the wide-to-long step never reaches the shuffle at full size.
    """
    cells = ", ".join(f"struct({i + 1} AS position, {value(c)} AS value)" for i, c in enumerate(columns))
    return raw.selectExpr(f"inline(array({cells}))")


def unparseable_value_counts(raw: DataFrame) -> DataFrame:
    """Per non-string raw column: rows, nulls, blanks, parse failures and parsed values.

    Every cell is classified by the loader's own parsing rules, then counted
    per (column, status) in one aggregation.  The rules apply after the texts are
    unpivoted, once for each type: written out for every column they make a
    method that is too large for Java to compile.
    """
    conv = fl.CONVENTION
    kinds = {c: conv.type_of(c) for c in fl.RAW_COLUMNS if conv.type_of(c) != STRING}
    typed = list(kinds)
    status = {kind: value_status_sql("value", kind, conv.decimal_separator) for kind in (INT, DATE, DOUBLE)}
    places = {kind: ", ".join(str(n) for n, c in enumerate(typed, 1) if kinds[c] == kind) for kind in (INT, DATE)}
    by_type = " ".join(f"WHEN position IN ({at}) THEN {status[kind]}" for kind, at in places.items())
    cells = _cells(raw, typed, quote).selectExpr("position", f"CASE {by_type} ELSE {status[DOUBLE]} END AS value")
    counts = cells.groupBy("position").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value") == "null").alias("nulls"),
        F.count_if(F.col("value") == "blank").alias("blanks"),
        F.count_if(F.col("value") == "failure").alias("failures"),
        F.count_if(F.col("value") == "parsed").alias("parsed"),
    )
    names = _catalog(raw, typed, kinds)
    return names.join(F.broadcast(counts), "position", "left").fillna(0).select(
        "column", "target_type", "rows", "nulls", "blanks", "failures", "parsed"
    )


def _catalog(raw: DataFrame, columns: list[str], kinds: dict[str, str] | None = None) -> DataFrame:
    """A small literal table of column names, positions and target types."""
    rows = [(c, i + 1, (kinds or {}).get(c, "string")) for i, c in enumerate(columns)]
    return raw.sparkSession.createDataFrame(rows, "column string, position int, target_type string")


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: nulls, empties, exact distinct values, longest value, padded values.

    Cells are unpivoted to (position, value) and counted per distinct value
    map-side; a second aggregation per position derives every statistic, so
    exact distinct counts never gather a column's values in one task.
    """
    cols = list(fl.RAW_COLUMNS)
    per_value = _cells(raw, cols, quote).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    stats = per_value.groupBy("position").agg(
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(v == "", F.col("n")).otherwise(0)).cast("long").alias("empty"),
        F.count(v).cast("long").alias("distinct_values"),
        F.max(F.char_length(v)).cast("int").alias("max_length"),
        F.sum(F.when((v != "") & (v != F.regexp_replace(v, r"^\s+|\s+$", "")), F.col("n")).otherwise(0))
        .cast("long")
        .alias("padded"),
    )
    found = _catalog(raw, cols).join(F.broadcast(stats), "position", "left")
    return found.fillna(0, subset=["nulls", "empty", "distinct_values", "padded"]).select(
        "column", "position", "nulls", "empty", "distinct_values", "max_length", "padded"
    )


def duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Raw rows delivered more than once; rows of one file with the same leg id are copies."""
    return (
        raw.groupBy("id_basica", "id_arquivo")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("id_basica", "id_arquivo", "copies")
    )


RESTATEMENT_BOOKKEEPING = ("id_arquivo", "nm_arquivo", "nr_linha", "dt_sistema")


def restated_legs(raw: DataFrame) -> DataFrame:
    """Legs delivered in more than one file and the fields the files disagree on.

    First the legs with several files are found from two narrow columns.  Only
    their rows are unpivoted to (leg, column, value); a column changed when it
    holds more than one value, grouping null with null.
    """
    versions = cut_lineage(
        raw.groupBy("id_basica")
        .agg(
            (F.count_distinct("id_arquivo") + F.max(F.col("id_arquivo").isNull().cast("int"))).cast("long").alias("versions"),
            F.array_sort(F.collect_set("nm_arquivo")).alias("arquivos"),
        )
        .where(F.col("versions") > 1)
    )
    compared = sorted(c for c in fl.RAW_COLUMNS if c not in RESTATEMENT_BOOKKEEPING and c != "id_basica")
    rows = raw.join(versions.select("id_basica"), "id_basica", "left_semi")
    structs = ", ".join(f"struct('{c}' AS column, {quote(c)} AS value)" for c in compared)
    cells = rows.selectExpr("id_basica", f"inline(array({structs}))")
    changed = (
        cells.groupBy("id_basica", "column", "value")
        .agg(F.lit(1).alias("_one"))
        .groupBy("id_basica", "column")
        .agg(F.count(F.lit(1)).alias("_values"))
        .where(F.col("_values") > 1)
        .groupBy("id_basica")
        .agg(F.array_sort(F.collect_list("column")).alias("changed"))
    )
    return versions.join(changed, "id_basica", "left").select(
        "id_basica",
        "versions",
        "arquivos",
        F.coalesce(F.col("changed"), F.array().cast("array<string>")).alias("changed"),
    )


FILE_MONTH = r"basica([0-9]{4})-([0-9]{2})"


def late_rows_by_file(legs: DataFrame) -> DataFrame:
    """Per monthly file: legs whose reference date is before, after or missing from the file's month."""
    y = F.regexp_extract("nome_arquivo", FILE_MONTH, 1)
    m = F.regexp_extract("nome_arquivo", FILE_MONTH, 2)
    named = legs.where(F.col("nome_arquivo").rlike(FILE_MONTH)).select(
        "nome_arquivo",
        y.cast("int").alias("ano_arquivo"),
        m.cast("int").alias("mes_arquivo"),
        (F.year("data_referencia") * 12 + F.month("data_referencia")).alias("_ref"),
    )
    file_month = F.col("ano_arquivo") * 12 + F.col("mes_arquivo")
    return named.groupBy("nome_arquivo", "ano_arquivo", "mes_arquivo").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_ref") < file_month).alias("late"),
        F.count_if(F.col("_ref") > file_month).alias("early"),
        F.count_if(F.col("_ref").isNull()).alias("undated"),
    )


def dimension_attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Dimension ids whose descriptive fields take more than one value across rows."""
    sources = {
        "empresas": dimension_rows(raw, fl.AIRLINES),
        "aeronaves": dimension_rows(raw, fl.AIRCRAFT),
        "digito_identificador": dimension_rows(raw, fl.IDENTIFIERS),
        "aerodromos": airport_offers(raw, with_role=False),
    }
    out = None
    for name, rows in sources.items():
        attrs = [c for c in rows.columns if c != "id"]
        tuples = rows.groupBy("id", *attrs).agg(F.count(F.lit(1)).alias("_rows"))
        per_id = (
            tuples.groupBy("id")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("_rows").cast("long").alias("rows"))
            .where(F.col("variants") > 1)
            .select(F.lit(name).alias("dimension"), "id", "variants", "rows")
        )
        out = per_id if out is None else out.unionByName(per_id)
    return out
