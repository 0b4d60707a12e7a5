"""Carve, rename, type and fill raw columns by naming convention.

Each step is a plain projection, and ``normalize`` fuses them into a single
``select``, so Catalyst prunes the raw scan to the selected columns and the
parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from fnmatch import fnmatchcase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.functions.parsing import quote, typed_sql
from starlane.spec import Convention, TableSpec

DEFAULT_CONVENTION = Convention()


def select_by_pattern(df: DataFrame, allow, deny=()) -> DataFrame:
    """Keep columns matching some allow glob and no deny glob, in source order."""
    spec = TableSpec("selection", tuple(allow), tuple(deny))
    return df.select(*[F.col(c) for c in spec.columns(df.columns)])


def strip_words(name: str, globs) -> str:
    """Remove every ``_``-separated word matching a glob, then trim underscores."""
    kept = [w for w in name.split("_") if not any(fnmatchcase(w, g) for g in globs)]
    return "_".join(kept).strip("_")


def output_names(raw: list[str], convention: Convention, strip=()) -> list[str]:
    """Expanded and stripped names; an empty or repeated result is an error."""
    names = [strip_words(convention.expand(c), strip) if strip else convention.expand(c) for c in raw]
    for source, name in zip(raw, names):
        if not name:
            raise ValueError(f"column {source!r} has no name left after stripping")
    seen: dict[str, str] = {}
    for source, name in zip(raw, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {source!r} would both be named {name!r}")
        seen[name] = source
    return names


def expand_prefixes(df: DataFrame, convention: Convention = DEFAULT_CONVENTION) -> DataFrame:
    """Rename by the convention's abbreviations: ``sg_empresa_icao`` to ``sigla_empresa_icao``."""
    names = output_names(df.columns, convention)
    return df.select(*[F.col(c).alias(n) for c, n in zip(df.columns, names)])


def strip_name_tokens(df: DataFrame, globs) -> DataFrame:
    """Drop a table's own words from names: ``sigla_empresa_icao`` to ``sigla_icao``."""
    names = [strip_words(c, globs) for c in df.columns]
    output_names(names, Convention(expansions=()))
    return df.toDF(*names)


def typed_expr(raw: str, convention: Convention, fill: bool | None = None) -> str:
    """SQL text of the raw column parsed by its prefix type, missing values filled."""
    fill = convention.fill_missing if fill is None else fill
    return typed_sql(raw, convention.type_of(raw), fill, convention.decimal_separator)


def cast_by_prefix(df: DataFrame, convention: Convention = DEFAULT_CONVENTION) -> DataFrame:
    """Parse each column by its prefix type; bad values become null."""
    return df.selectExpr(*[f"{typed_expr(c, convention, fill=False)} AS {quote(c)}" for c in df.columns])


def fill_typed_defaults(df: DataFrame, convention: Convention = DEFAULT_CONVENTION) -> DataFrame:
    """After typing, null numbers become 0 and null strings ""; dates stay null."""
    out = []
    for name, kind in df.dtypes:
        if kind in ("int", "bigint"):
            out.append(F.coalesce(F.col(name), F.lit(0)).alias(name))
        elif kind in ("double", "float"):
            out.append(F.coalesce(F.nanvl(F.col(name), F.lit(None)), F.lit(0.0)).alias(name))
        elif kind == "string":
            out.append(F.coalesce(F.col(name), F.lit("")).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def normalize(
    df: DataFrame,
    spec: TableSpec | None = None,
    convention: Convention = DEFAULT_CONVENTION,
    keep=(),
) -> DataFrame:
    """Select by ``spec``, expand and strip names, type by raw prefix, fill defaults.

    All in one projection.  Without a spec every column is kept and names are
    expanded but not stripped.  Columns named in ``keep`` pass through as they
    are, after the normalized ones.
    """
    source = [c for c in df.columns if c not in keep]
    raw = spec.columns(source) if spec is not None else source
    strip = spec.strip_globs if spec is not None else ()
    names = output_names(raw, convention, strip)
    return df.selectExpr(*[f"{typed_expr(c, convention)} AS {quote(n)}" for c, n in zip(raw, names)], *[quote(k) for k in keep])


def project_fact(df: DataFrame, keys: list[str], spec: TableSpec, raw_columns, convention=DEFAULT_CONVENTION) -> DataFrame:
    """The resolved keys, then every raw column the fact spec keeps, by expanded name."""
    rest = [convention.expand(c) for c in spec.columns(list(raw_columns))]
    return df.select(*keys, *rest)
