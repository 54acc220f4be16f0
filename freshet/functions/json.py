"""JSON column expressions for change envelopes and documents.

Payloads are parsed with ``from_json`` into VARIANT-typed fields, so each
field keeps its JSON type: an integer can be told from a string holding
digits, and an object from a string holding an object. Parsing stays on the
JVM, with one pass per payload.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field of the element that marks the end of a parsed text; no payload field is read under this name.
END = "_end_of_text"

# JSON value types as reported by schema_of_variant.
INTEGER = "BIGINT"
STRING = "STRING"


def parse_fields(text: Column, fields: list[str]) -> Column:
    """Parse a JSON object into a struct of VARIANT fields; null for anything else.

    The parser stops after the first value it reads, so ``{...} x`` alone would pass as an object. The text is
    therefore parsed as the first of two array elements: only if nothing but one value stands before the second,
    which marks the end, was the text read to its end.
    """
    schema = "array<struct<" + ", ".join(f"`{name}`: variant" for name in [*fields, END]) + ">>"
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f', {{"{END}": 1}}]')), schema, {"mode": "PERMISSIVE"})
    # The one-element array gives the parsed value a name, so that each text is parsed once.
    whole = F.transform(F.array(parsed), lambda p: F.when(
        (F.size(p) == 2) & F.get(p, F.lit(1))[END].isNotNull(), F.get(p, F.lit(0))))
    return F.get(whole, F.lit(0))


def is_object(parsed: Column) -> Column:
    """True when ``parse_fields`` read a JSON object."""
    return parsed.isNotNull()


def json_type(value: Column) -> Column:
    """The JSON type of a variant (``BIGINT``, ``STRING``, ``OBJECT<...>``, ``VOID``...)."""
    return F.schema_of_variant(value)


def sub(value: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``), SQL null when absent."""
    return F.variant_get(value, path, "variant")


def as_int(value: Column, path: str = "$") -> Column:
    """The integer at ``path``; null when missing, JSON null or not an integer."""
    return F.when(json_type(sub(value, path)) == F.lit(INTEGER), F.try_variant_get(value, path, "bigint"))


def as_string(value: Column, path: str = "$") -> Column:
    """The string at ``path``; null when missing, JSON null or not a string."""
    return F.when(json_type(sub(value, path)) == F.lit(STRING), F.try_variant_get(value, path, "string"))


def as_text(value: Column, path: str = "$") -> Column:
    """The value at ``path`` as text: strings as written, other scalars printed; null when missing or null."""
    return F.try_variant_get(value, path, "string")


def as_json(value: Column) -> Column:
    """A variant written back as compact JSON text; null for SQL or JSON null."""
    return F.when(value.isNotNull() & ~F.is_variant_null(value), F.to_json(value))
