"""Lenient text-to-value parsing that never throws, whatever the ANSI setting.

The feed's numbers and dates are free text.  These rules turn text into typed
values or null, and ``value_status`` says why a value did not parse, so that
quality reports and the loader agree on every value.

* int: trimmed text of optional sign and digits, optionally followed by a
  fraction that is dropped (``"12.7"`` gives 12); out of 32-bit range is null.
* double: trimmed decimal or scientific text; ``NaN``, infinities and decimal
  commas are null unless the comma is declared as the separator.
* date: text starting with ``yyyy-M-d`` (one or two digits for month and
  day) that names a real Gregorian day; anything after it is ignored.

Each rule is written once as Spark SQL expression text (``*_sql``) over a
column name, so a projection of a hundred typed columns is sent to Spark in
a single call and compiled by Catalyst like any other expression; the
``Column`` forms wrap the same text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlane.spec import DATE, DOUBLE, INT, STRING

# ``(?!.)`` is the very end, where ``$`` would let a line break follow.
WHOLE_TEXT = "(?s)^[-+0-9]+(?!.)"
INT_TEXT = "^([+-]?[0-9]+)([.][0-9]*)?$"
NOT_IN_FIGURES = "[^-+.0-9eE ]"
DATE_PREFIX = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def parse_int_sql(name: str) -> str:
    """Plain integers take the cast directly; only text with a fraction, which
    the cast refuses, goes through the pattern that drops the fraction."""
    text = f"trim({quote(name)})"
    whole = f"regexp_extract({text}, '{INT_TEXT}', 1)"
    return f"try_cast(CASE WHEN {text} RLIKE '{WHOLE_TEXT}' THEN {text} WHEN contains({text}, '.') THEN {whole} END AS INT)"


def _cast_double_sql(name: str, decimal_separator: str) -> str:
    """The double a decimal text stands for, infinite if its exponent is too large."""
    text = quote(name)
    if decimal_separator == ",":
        text = f"CASE WHEN contains({text}, ',') AND NOT contains({text}, '.') THEN replace({text}, ',', '.') ELSE {text} END"
    return f"CASE WHEN NOT {text} RLIKE '{NOT_IN_FIGURES}' THEN try_cast({text} AS DOUBLE) END"


def parse_double_sql(name: str, decimal_separator: str = ".") -> str:
    """Decimal or scientific text only.

    Text made only of digits, signs, points, exponent letters and blanks is
    handed to the cast, which accepts exactly the decimal forms among such
    text; what it would also accept beyond the rule (``NaN``, ``Infinity``,
    type suffixes, hexadecimal) always holds another character.

    Java never compiles a method of over 8000 bytes, and Spark puts a whole
    projection into one.  A value that is used twice gets a method of its own,
    and is computed once, so ``value`` stands outside of any condition.
    """
    value = _cast_double_sql(name, decimal_separator)
    # an exponent too large for a double casts to infinity, which is not a figure:
    # less itself it is NaN, where any other number is zero
    return f"nanvl({value} - ({value} - {value}), CAST(NULL AS DOUBLE))"


def parse_date_sql(name: str) -> str:
    return f"try_cast(regexp_extract({quote(name)}, '{DATE_PREFIX}', 0) AS DATE)"


def parse_typed_sql(name: str, kind: str, decimal_separator: str = ".") -> str:
    if kind == INT:
        return parse_int_sql(name)
    if kind == DOUBLE:
        return parse_double_sql(name, decimal_separator)
    if kind == DATE:
        return parse_date_sql(name)
    return quote(name)


def default_sql(kind: str) -> str | None:
    """The value that replaces a missing one: 0 for numbers, '' for text."""
    return {INT: "0", DOUBLE: "CAST(0 AS DOUBLE)", STRING: "''"}.get(kind)


def typed_sql(name: str, kind: str, fill: bool = True, decimal_separator: str = ".") -> str:
    value = parse_typed_sql(name, kind, decimal_separator)
    default = default_sql(kind) if fill else None
    return value if default is None else f"coalesce({value}, {default})"


def value_status_sql(name: str, kind: str, decimal_separator: str = ".") -> str:
    """'null', 'blank' (empty after trimming), 'failure' or 'parsed'."""
    c = quote(name)
    parsed = f"({parse_typed_sql(name, kind, decimal_separator)}) IS NOT NULL"
    if kind == DOUBLE:
        parsed = f"abs({_cast_double_sql(name, decimal_separator)}) < CAST('Infinity' AS DOUBLE)"
    return (
        f"CASE WHEN {c} IS NULL THEN 'null' WHEN trim({c}) = '' THEN 'blank' "
        f"WHEN {parsed} THEN 'parsed' ELSE 'failure' END"
    )


def parse_int(name: str) -> Column:
    return F.expr(parse_int_sql(name))


def parse_double(name: str, decimal_separator: str = ".") -> Column:
    return F.expr(parse_double_sql(name, decimal_separator))


def parse_date(name: str) -> Column:
    return F.expr(parse_date_sql(name))


def parse_typed(name: str, kind: str, decimal_separator: str = ".") -> Column:
    return F.expr(parse_typed_sql(name, kind, decimal_separator))


def value_status(name: str, kind: str, decimal_separator: str = ".") -> Column:
    return F.expr(value_status_sql(name, kind, decimal_separator))
