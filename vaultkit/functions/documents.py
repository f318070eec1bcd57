"""JSON Lines text to semi-structured documents, and typed reads of their fields.

Everything here returns Spark ``Column`` expressions, so parsing and casting run
inside the JVM (whole-stage code generation where Spark supports it) and never
touch Python per row.

Rules
-----
* A line is *blank* when it holds only white space; blank lines are skipped.
* Any other line must be exactly one JSON value (RFC 8259) with no name repeated
  inside any object.  Spark's variant parser already rejects repeated names,
  leading zeros, ``NaN`` and other non-standard forms, but it stops after the
  first value and ignores whatever follows.  To reject trailing content the line
  is parsed wrapped in ``[ ]``: the result must be an array of exactly one
  element.  That wrapper alone would accept a value followed by ``]`` and more
  text, so lines containing ``]`` are also parsed wrapped as the value of an
  object, which fails for exactly that case.
* Fields are read by exact, case-sensitive top-level name; absent or JSON null
  gives NULL; a document that is not an object gives NULL in every field.
* Typed reads report whether the value could be cast, so callers can reject the
  document instead of silently storing NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space only (Unicode-aware), the definition of a blank line.
BLANK_LINE = r"(?U)^\s*$"
# A text holding a plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Date, optionally followed by T or a space and a time with an optional fraction.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"

# Up to and including the next number token outside of strings: what precedes it, and the number.
NUMBER_TOKEN = r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

# Names of the variant types returned by ``schema_of_variant`` for scalars.
_NUMBER_TYPES = ("BIGINT", "DOUBLE")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(line) -> Column:
    """True when the line holds only white space."""
    return _col(line).rlike(BLANK_LINE)


def wrap_line(line) -> Column:
    """The line parsed inside ``[ ]`` (NULL when that is not valid JSON)."""
    return F.try_parse_json(F.concat(F.lit("["), _col(line), F.lit("]")))


def single_value(line, wrapped) -> Column:
    """True when the line is exactly one JSON value, given :func:`wrap_line` of it."""
    line, wrapped = _col(line), _col(wrapped)
    one_value = (wrapped.isNotNull() & F.variant_get(wrapped, "$[0]", "variant").isNotNull()
                 & F.variant_get(wrapped, "$[1]", "variant").isNull())
    no_close_after = (~line.contains("]")) | F.try_parse_json(
        F.concat(F.lit('{"k":'), line, F.lit("}"))
    ).isNotNull()
    return F.coalesce(one_value & no_close_after, F.lit(False))


def unwrap(wrapped, ok) -> Column:
    """The document itself: the only element of the wrapped line."""
    return F.when(_col(ok), F.variant_get(_col(wrapped), "$[0]", "variant"))


def json_kind(line) -> Column:
    """JSON type of a valid line's value, from its first significant character."""
    head = F.regexp_extract(_col(line), r"^[ \t\r\n]*(.)", 1)
    return (
        F.when(head == "{", "object")
        .when(head == "[", "array")
        .when(head == '"', "string")
        .when(head.isin("t", "f"), "boolean")
        .when(head == "n", "null")
        .otherwise("number")
    )


def field_count(doc, kind) -> Column:
    """Number of top-level names of an object or elements of an array, else NULL."""
    doc, kind = _col(doc), _col(kind)
    return (
        F.when(kind == "object", F.size(F.try_variant_get(doc, "$", "map<string,variant>")))
        .when(kind == "array", F.size(F.try_variant_get(doc, "$", "array<variant>")))
        .cast("int")
    )


def field(doc, name: str) -> Column:
    """Top-level field ``name`` of a document as a variant (NULL if absent)."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.variant_get(_col(doc), f"$['{escaped}']", "variant")


def value_type(value) -> Column:
    """Variant type name of a field value (``STRING``, ``BIGINT``, ``OBJECT<...>``, ...)."""
    return F.schema_of_variant(_col(value))


def value_text(value) -> Column:
    """A scalar field value as text (NULL for JSON null and absent fields)."""
    return F.try_variant_get(_col(value), "$", "string")


def changes_number_text(vtype, text, line) -> Column:
    """True for numbers whose text a variant does not keep: all but plain integers of up to 64 bits, and ``-0``."""
    integer = _col(vtype) == "BIGINT"
    negative_zero = integer & (_col(text) == "0") & _col(line).rlike(r":\s*-0\s*[,}]")
    return F.coalesce(_is_number(_col(vtype)) & (~integer | negative_zero), F.lit(False))


def with_quoted_numbers(line) -> Column:
    """The line's document with every number as a string, so that its text stays as delivered."""
    return F.try_parse_json(F.regexp_replace(_col(line), NUMBER_TOKEN, '$1"$2"'))


# Each reader takes a field's variant type name (``VOID`` for JSON null, NULL
# when the field is absent) and its text, computed once per field, and returns
# the typed value and a flag that is true when a present value cannot be cast.

def _present(vtype: Column) -> Column:
    return vtype.isNotNull() & (vtype != "VOID")


def _is_number(vtype: Column) -> Column:
    return vtype.isin(*_NUMBER_TYPES) | vtype.startswith("DECIMAL")


def read_string(vtype: Column, text: Column) -> tuple[Column, Column]:
    """A JSON string unchanged, a number's text or ``true``/``false``."""
    bad = vtype.startswith("OBJECT") | vtype.startswith("ARRAY")
    return F.when(~bad, text), F.coalesce(bad, F.lit(False))


def _read_number(vtype: Column, text: Column, dtype: str) -> Column:
    usable = _is_number(vtype) | ((vtype == "STRING") & text.rlike(PLAIN_NUMBER))
    return F.when(usable, text.try_cast(dtype))


def read_decimal(vtype: Column, text: Column) -> tuple[Column, Column]:
    """A number, or text holding a plain decimal number, rounded half away from zero to 4 places."""
    out = _read_number(vtype, text, "decimal(18,4)")
    return out, F.coalesce(_present(vtype) & out.isNull(), F.lit(False))


def read_bigint(vtype: Column, text: Column) -> tuple[Column, Column]:
    """A number, or text holding a plain decimal number, rounded half away from zero to a whole."""
    out = _read_number(vtype, text, "decimal(38,0)").try_cast("bigint")
    return out, F.coalesce(_present(vtype) & out.isNull(), F.lit(False))


def read_boolean(vtype: Column, text: Column) -> tuple[Column, Column]:
    """Only the JSON literals true and false."""
    out = F.when(vtype == "BOOLEAN", text == "true")
    return out, F.coalesce(_present(vtype) & (vtype != "BOOLEAN"), F.lit(False))


def read_timestamp(vtype: Column, text: Column) -> tuple[Column, Column]:
    """Text ``YYYY-MM-DD[(T| )HH:MM:SS[.fraction]]`` naming a real date and time."""
    out = F.when((vtype == "STRING") & text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))
    return out, F.coalesce(_present(vtype) & out.isNull(), F.lit(False))


def read_date(vtype: Column, text: Column) -> tuple[Column, Column]:
    """The date part of a timestamp text."""
    ts, bad = read_timestamp(vtype, text)
    return F.to_date(ts), bad


READERS = {
    "string": read_string,
    "bigint": read_bigint,
    "decimal": read_decimal,
    "boolean": read_boolean,
    "timestamp": read_timestamp,
    "date": read_date,
}


def variant_kind(doc) -> Column:
    """JSON type of a stored document: object, array, string, number, boolean or null."""
    t = F.schema_of_variant(_col(doc))
    return (
        F.when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.isNotNull(), "number")
    )
