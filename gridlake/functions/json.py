"""Strict reading of JSON texts.

``from_json`` forgives single quotes, ``NaN``, text after the document and values of another
type.  These functions don't.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def document(text: Column) -> Column:
    """``text`` as a variant if it is exactly one JSON document, else null.

    The parser ignores what follows a document.  Inside brackets, a second value or stray
    text breaks the array or makes it longer.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(wrapped, "$[0]", "variant"))


def kind(doc: Column, name: str) -> Column:
    """The type of an object's field, such as ``STRING`` or ``ARRAY<STRING>``; null if absent."""
    return F.schema_of_variant(F.try_variant_get(doc, f"$.{name}", "variant"))


def field(doc: Column, name: str, of: str) -> Column:
    """A field of a JSON object if it has the type ``of``, else null."""
    return F.when(kind(doc, name) == of.upper(), F.try_variant_get(doc, f"$.{name}", of))
