"""Column functions for text that arrives from the sources.

Every value read from the catalogue and the price list is kept as text; these
functions turn it into typed values with strict, documented rules.  A parser
returns NULL when the text does not parse, so callers can flag a value as bad
with ``raw.isNotNull() & parsed.isNull()`` instead of failing the whole job.
All of them are built-in expressions that stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricebook.schemas import DECIMAL

# A decimal number in plain or exponent form, e.g. 0.096, 525.6, .5, 9.6E-05.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole number, e.g. 42, -3, +7.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def null_sentinel(col: Column) -> Column:
    """Map the exact text ``null`` to SQL NULL; every other text is kept as is."""
    return F.when(col != F.lit("null"), col)


def clean_restrictions(col: Column) -> Column:
    """Map restriction text that is the JSON string ``"[]"`` to NULL; a real ``[]`` stays."""
    return F.when(col != F.lit('"[]"'), col)


def parse_decimal(col: Column) -> Column:
    """Exact decimal(24,10) of a plain or exponent-form number text, else NULL."""
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast(DECIMAL))


def is_bad_decimal(col: Column) -> Column:
    """True when the text is present but is not a decimal number that fits decimal(24,10)."""
    return col.isNotNull() & parse_decimal(col).isNull()


def parse_int(col: Column) -> Column:
    """32-bit integer of a whole-number text; ``1.5`` or an overflowing value give NULL."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("int"))


def parse_boolean(col: Column) -> Column:
    """``true``/``false`` in any letter case; other text gives NULL."""
    low = F.lower(col)
    return F.when(low == F.lit("true"), F.lit(True)).when(low == F.lit("false"), F.lit(False))


def parse_date(col: Column) -> Column:
    """Date of ``yyyy-mm-dd`` or ``m/d/yyyy`` text; invalid calendar dates give NULL."""
    return F.coalesce(
        F.when(col.rlike(ISO_DATE_TEXT), F.try_to_date(col, "yyyy-MM-dd")),
        F.when(col.rlike(US_DATE_TEXT), F.try_to_date(col, "M/d/yyyy")),
    )


def leading_date(col: Column) -> Column:
    """Date written in the first ten characters (``yyyy-mm-dd``); time and offset are ignored."""
    head = F.substring(col, 1, 10)
    return F.when(head.rlike(ISO_DATE_TEXT), F.try_to_date(head, "yyyy-MM-dd"))


def midnight_of(col: Column) -> Column:
    """``leading_date`` as a timestamp at midnight, without a time zone."""
    return leading_date(col).cast("timestamp_ntz")


def typed_value(col: Column, kind: str) -> Column:
    """Parse capability text ``col`` as ``kind``: int, decimal, boolean, date, string or int_text."""
    if kind == "int":
        return parse_int(col)
    if kind == "decimal":
        return parse_decimal(col)
    if kind == "boolean":
        return parse_boolean(col)
    if kind == "date":
        return parse_date(col)
    if kind == "string":
        return col
    if kind == "int_text":
        return parse_int(col).cast("string")
    raise ValueError(f"unknown capability type {kind!r}")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1_000_000.0)

