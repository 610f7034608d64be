"""Parse raw CSV text fields into typed values with built-in column expressions.

A field is *missing* when it is null or, after surrounding white space is
removed, equals one of the missing-value tokens below.  A present field that
does not parse as its column's type is *bad*; a line with a bad field, or a
missing key, is quarantined instead of loaded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.schemas import DATE, INT, LONG, MONEY, TEXT

# Tokens that mean "no value" in a snapshot file (compared case as written).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "null", "NULL", "None",
    "<NA>", "#N/A", "#NA",
)

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
MONEY_PATTERN = r"^[0-9]+(\.[0-9]{0,2})?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_FORMAT = "yyyy-MM-dd"

_TYPE_NAMES = {LONG: "bigint", INT: "int", MONEY: "decimal(18,2)"}

# White space removed from both ends of a field before the missing and number tests.
WHITE_SPACE = " \t\n\r\f\u000b\u00a0"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (a character-set trim, no regex)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


@dataclass(frozen=True)
class ParsedField:
    present: Column   # the field holds a value
    value: Column     # typed value, null when missing or unparseable
    bad: Column       # present but does not parse


def parse_field(raw: Column, kind: str) -> ParsedField:
    """Presence, typed value and parse failure of one raw text field."""
    text = strip_ws(raw)
    present = raw.isNotNull() & ~text.isin(*MISSING_TOKENS)
    if kind == TEXT:
        return ParsedField(present, F.when(present, raw), F.lit(False))
    if kind in (LONG, INT):
        value = F.when(present & text.rlike(INTEGER_PATTERN), text.try_cast(_TYPE_NAMES[kind]))
    elif kind == MONEY:
        value = F.when(present & text.rlike(MONEY_PATTERN), text.try_cast(_TYPE_NAMES[kind]))
    elif kind == DATE:
        parsed = F.try_to_date(text, DATE_FORMAT)
        value = F.when(present & text.rlike(DATE_PATTERN) & (F.year(parsed) >= 1), parsed)
    else:
        raise ValueError(f"unknown field kind {kind!r}")
    return ParsedField(present, value, present & value.isNull())
