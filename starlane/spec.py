"""Declarative specs: how raw column names map to types, names and tables.

A ``Convention`` says how a raw column's prefix decides its type, its expanded
name and the default that replaces a missing value.  A ``TableSpec`` carves one
table out of the raw feed with allow and deny name globs.  A ``KeyLookup`` says
how a fact column is swapped for a dimension key.  All specs are frozen and
checked when they are built, so a bad spec fails before any Spark job runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fnmatch import fnmatchcase

INT = "int"
DOUBLE = "double"
DATE = "date"
STRING = "string"
_TYPES = (INT, DOUBLE, DATE, STRING)


@dataclass(frozen=True)
class Convention:
    """Prefix rules of a raw feed.

    ``type_prefixes`` is checked in order and the first matching prefix wins;
    a name matching none is a string.  ``expansions`` rewrites the first
    ``_``-separated word of a name.  Numbers default to 0 and strings to "",
    while dates stay null.
    """

    type_prefixes: tuple[tuple[str, str], ...] = (
        # prefix -> type; "id" needs no underscore
        ("id", INT),
        ("nr_", DOUBLE),
        ("lt_", DOUBLE),
        ("kg_", DOUBLE),
        ("km_", DOUBLE),
        ("dt_", DATE),
        ("nm_", STRING),
        ("sg_", STRING),
        ("cd_", STRING),
        ("hr_", STRING),
        ("ds_", STRING),
    )
    expansions: tuple[tuple[str, str], ...] = (
        # abbreviation of a name's first word -> its full word
        ("nm", "nome"),
        ("ds", "descricao"),
        ("nr", "numero"),
        ("cd", "codigo"),
        ("sg", "sigla"),
        ("dt", "data"),
        ("hr", "hora"),
    )
    fill_missing: bool = True
    decimal_separator: str = "."

    def __post_init__(self) -> None:
        for prefix, kind in self.type_prefixes:
            if kind not in _TYPES:
                raise ValueError(f"unknown type {kind!r} for prefix {prefix!r}")
        if self.decimal_separator not in (".", ","):
            raise ValueError("decimal_separator must be '.' or ','")

    def type_of(self, raw_name: str) -> str:
        for prefix, kind in self.type_prefixes:
            if raw_name.startswith(prefix):
                return kind
        return STRING

    def expand(self, raw_name: str) -> str:
        """Expand the first word and trim outer underscores: ``dt_`` gives ``data``."""
        words = raw_name.split("_")
        full = dict(self.expansions)
        words[0] = full.get(words[0], words[0])
        return "_".join(words).strip("_")


@dataclass(frozen=True)
class TableSpec:
    """Allow and deny globs over whole raw names, plus the words to strip.

    ``strip`` defaults to ``allow``: a dimension drops its own words from its
    column names, so ``sigla_empresa_icao`` becomes ``sigla_icao``.  Pass an
    empty tuple to keep names unstripped, as the fact does.
    """

    name: str
    allow: tuple[str, ...]
    deny: tuple[str, ...] = ()
    strip: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if not self.allow:
            raise ValueError(f"table spec {self.name!r} allows nothing")
        for glob in (*self.allow, *self.deny, *(self.strip or ())):
            if not glob:
                raise ValueError(f"table spec {self.name!r} has an empty glob")

    @property
    def strip_globs(self) -> tuple[str, ...]:
        return self.allow if self.strip is None else self.strip

    def selects(self, raw_name: str) -> bool:
        """Deny wins over allow."""
        return any(fnmatchcase(raw_name, g) for g in self.allow) and not any(
            fnmatchcase(raw_name, g) for g in self.deny
        )

    def columns(self, raw_names: list[str] | tuple[str, ...]) -> list[str]:
        return [c for c in raw_names if self.selects(c)]


@dataclass(frozen=True)
class KeyLookup:
    """Swap ``fact_column`` for the ``key`` of the dimension row whose
    ``dim_column`` equals it, naming the result ``foreign_key``."""

    dimension: str
    foreign_key: str
    fact_column: str
    dim_column: str = "id"
    key: str = "id"
