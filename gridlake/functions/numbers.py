"""Brazilian-formatted numbers as doubles.

A cell such as ``1.234.567`` or ``0,439`` is read the way the original crawler read
it: every ``.`` is deleted, the first ``,`` becomes the decimal point, and the
longest numeric prefix of what is left is the value.  Parsing never fails; a cell
with no numeric prefix is 0.  Percentages are not divided by 100.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlake.functions.html import SPACES

# Longest numeric prefix as JavaScript's parseFloat accepts it, after leading white
# space: optional sign, then Infinity or a decimal with an optional exponent.
NUMBER_PREFIX = r"^[+-]?(?:Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def normalize_separators(text: Column) -> Column:
    """Delete every '.', then turn the first ',' into '.'."""
    plain = F.replace(text, F.lit("."), F.lit(""))
    return F.when(F.contains(text, F.lit(",")), F.regexp_replace(plain, r"^([^,]*),", "$1.")).otherwise(plain)


def number_prefix(text: Column) -> Column:
    """The numeric prefix of the normalised text, '' when there is none."""
    return F.regexp_extract(F.ltrim(normalize_separators(text), F.lit(SPACES)), NUMBER_PREFIX, 0)


def parse_number(text: Column, on_invalid: str = "zero") -> Column:
    """The cell as a double: 0 (or null with ``on_invalid='null'``) when unreadable.

    Adding 0.0 turns a negative zero into zero.
    """
    parsed = number_prefix(text).try_cast("double")
    if on_invalid == "zero":
        parsed = F.coalesce(parsed, F.lit(0.0))
    elif on_invalid != "null":
        raise ValueError(f"on_invalid must be 'zero' or 'null', not {on_invalid!r}")
    return parsed + F.lit(0.0)


def is_fallback(text: Column) -> Column:
    """True when the cell has no numeric prefix, so its value falls back to 0."""
    return number_prefix(text) == F.lit("")
