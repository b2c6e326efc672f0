"""Typed reads of parsed JSON (VARIANT) values.

The service tests JSON values by their Python type: truthiness picks picklist
aliases, and lenient integer conversion reduces a form state to a context.
Both depend on the JSON type, so values stay VARIANT until these steps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pickwise.functions.strings import int_from_text

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_json(text: Column | str) -> Column:
    """The JSON value that makes up the whole text, else null.

    Spark's parser ignores what follows a value. Text after it breaks the parse inside
    brackets or gives a second element, unless it closes the bracket itself; then the braces fail.
    """
    text = F.col(text) if isinstance(text, str) else text
    alone = F.size(as_array(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))) == 1
    closed = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(alone & closed, F.try_parse_json(text))


def vtype(v: Column) -> Column:
    """Type name of a scalar variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, VOID..."""
    return F.schema_of_variant(v)


def _is_number(t: Column) -> Column:
    return t.isin(*_INT_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def v_get(v: Column, type_name: str) -> Column:
    return F.try_variant_get(v, "$", type_name)


def as_object(v: Column) -> Column:
    """The variant as map<string,variant> when it is a JSON object, else null."""
    return v_get(v, "map<string,variant>")


def as_array(v: Column) -> Column:
    """The variant as array<variant> when it is a JSON array, else null."""
    return v_get(v, "array<variant>")


def is_string(v: Column) -> Column:
    return vtype(v) == "STRING"


def truthy(v: Column, t: Column | None = None) -> Column:
    """Python truthiness of a JSON value: not null, false, 0, '', [] or {}.

    ``t`` may carry the precomputed ``vtype(v)``.
    """
    t = vtype(v) if t is None else t
    return (
        F.when(v.isNull() | (t == "VOID"), F.lit(False))
        .when(t == "BOOLEAN", v_get(v, "boolean"))
        .when(_is_number(t), v_get(v, "double") != 0)
        .when(t == "STRING", F.length(v_get(v, "string")) > 0)
        .when(t.startswith("ARRAY"), F.size(as_array(v)) > 0)
        .when(t.startswith("OBJECT"), t != "OBJECT<>")
        .otherwise(F.lit(True))
    )


def lenient_bigint(v: Column) -> Column:
    """Integer conversion of a form-state value, or null when it does not convert.

    Integers are kept, other numbers truncate toward zero, booleans give 1 and
    0, and text of an optional sign and ASCII digits (white space around it
    allowed) gives that integer. Anything else, or a result outside 64 bits,
    gives null.
    """
    t = vtype(v)
    return (
        F.when(_is_number(t) | (t == "BOOLEAN"), v_get(v, "bigint"))
        .when(t == "STRING", int_from_text(v_get(v, "string")))
    )


def strict_bigint(v: Column) -> Column:
    """Integer of a picklist id: integral numbers or integer text, else null."""
    t = vtype(v)
    as_dec = v_get(v, "decimal(38,10)")
    integral_number = (
        t.isin(*_INT_TYPES)
        | ((t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")) & (as_dec == F.floor(as_dec)))
    )
    return (
        F.when(integral_number, v_get(v, "bigint"))
        .when(t == "STRING", int_from_text(v_get(v, "string")))
    )


def number_or_text(v: Column) -> Column:
    """A name value as text: strings as they are, numbers as decimal text."""
    t = vtype(v)
    return F.when(t == "STRING", v_get(v, "string")).when(_is_number(t), v_get(v, "string"))
