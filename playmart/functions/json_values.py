"""Strict parsing of JSON objects and numbers using Spark's built-in functions.

Input columns are passed by name unless annotated as ``Column``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    expr,
    from_json,
    get,
    regexp_replace,
    schema_of_variant,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_VARIANT_MAP_TYPE = MapType(StringType(), VariantType())
_SENTINEL_KEY = "playmart_end_of_text"
_NUMBER_MARKER = "playmart_bare_number"

# The JSON number grammar, and the subset that casts to DECIMAL(38, 18) without loss.
_INTEGER_PART_PATTERN = r"\A-?(0|[1-9][0-9]*)"
_INTEGER_PATTERN = _INTEGER_PART_PATTERN + r"\z"
_NUMBER_PATTERN = _INTEGER_PART_PATTERN + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_DECIMAL_PATTERN = (
    _INTEGER_PART_PATTERN + r"(\.[0-9]{1,18}+0*)?([eE][+-]?0*[0-9]{1,2})?\z"
)

# How the parser serializes doubles, arrays and objects, and their possible leading characters.
_DOUBLE_OR_NESTED_PATTERN = r'\A(-?[0-9]+\.[0-9]|"-?Infinity|[\[{])'
_LEADING_CHAR_CODES = tuple(b'0123456789-"[{')
_PRECISION_LOSS_PATTERN = r":\s*+-?+(?:[0-9.]{17}|[0-9.]++[eE]-[0-9]{3})"
# Captures the text since the previous match, then the next number with a fraction or exponent.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)([0-9.eE+-]++)'
)


def is_blank(text_col: str) -> Column:
    """Return true if the text is empty or contains only whitespace."""
    return expr(rf"NOT startswith({text_col}, '{{') AND {text_col} NOT RLIKE r'(?U)\S'")


def parse_variant_map(json_col: str) -> Column:
    """Parse ``json_col`` into a map of variants; null unless it is exactly one JSON object."""
    return _parse_single_object(json_col, _VARIANT_MAP_TYPE)


def parse_string_fields(json_col: str, keys: Sequence[str]) -> Column:
    """Parse ``keys`` into a struct of strings with an extra sentinel field.

    Returns null unless ``json_col`` is exactly one JSON object.
    """
    schema = StructType(
        [StructField(key, StringType()) for key in (*keys, _SENTINEL_KEY)]
    )
    return _parse_single_object(json_col, schema)


def _parse_single_object(json_col: str, schema: DataType) -> Column:
    """Parse ``json_col`` with ``schema`` if it is one JSON object with no trailing content.

    ``from_json`` stops after the first value and ignores the rest. To detect trailing content,
    the input is wrapped in an array whose second element is a sentinel holding the input's
    checksum. The sentinel is parsed at that index only if nothing else follows the object.
    """
    checksum = f"CAST(xxhash64({json_col}) AS STRING)"
    wrapped = expr(
        f"""'[' || {json_col} || ',{{"{_SENTINEL_KEY}":"' || {checksum} || '"}}]'"""
    )
    parsed = from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS)

    def unwrap(items: Column) -> Column:
        return when(
            get(items, 1)[_SENTINEL_KEY].cast("string") == expr(checksum), get(items, 0)
        )

    # Bind the parsed array to a lambda argument so that both references share a single parse.
    return transform(array(parsed), unwrap)[0]


def needs_exact_parse_sql(value: str, json_col: str, column_type: str) -> str:
    """Build a SQL predicate that checks whether ``value`` must be reparsed exactly.

    ``parse_string_fields`` reads fractional numbers as doubles. String columns must preserve the
    original literal, while integer columns are affected only by digits beyond double precision.
    """
    if column_type == "double":
        return "false"
    if column_type == "string":
        return f"ascii({value}) IN {_LEADING_CHAR_CODES} AND {value} RLIKE r'{_DOUBLE_OR_NESTED_PATTERN}'"
    is_large = f"right({value}, 3) IN ('E15', 'E16', 'E17', 'E18')"
    return f"contains({value}, '.') AND ({is_large} OR {json_col} RLIKE r'{_PRECISION_LOSS_PATTERN}')"


def parse_exact_fields(json_col: str, keys: Sequence[str]) -> Column:
    """Parse ``keys`` from a valid JSON object, keeping float literals verbatim between markers."""
    quoted = regexp_replace(
        json_col, _NEXT_FLOAT_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    return from_json(
        quoted, StructType([StructField(key, StringType()) for key in keys])
    )


def strip_number_markers(value: Column) -> Column:
    """Remove the markers added by ``parse_exact_fields`` to restore the original literals."""
    return regexp_replace(value, f'"?{_NUMBER_MARKER}"?', "")


def member(value: Column, step: str | int) -> Column:
    """Extract the element at a key or array index from the JSON text ``value``, as a string."""
    if isinstance(step, int):
        return get(
            from_json(value, ArrayType(StringType()), _STRICT_JSON_OPTIONS), step
        )
    return from_json(value, MapType(StringType(), StringType()), _STRICT_JSON_OPTIONS)[
        step
    ]


def passes_through_string(
    json_col: str, key: str, subpath: Sequence[str | int]
) -> Column:
    """Check whether a path has an intermediate string, which ``member`` could misread as JSON."""
    value = from_json(json_col, StructType([StructField(key, VariantType())]))[key]
    ancestors = [value]
    for step in subpath[:-1]:
        if isinstance(step, int):
            value = get(value.try_cast(ArrayType(VariantType())), step)
        else:
            value = value.try_cast(_VARIANT_MAP_TYPE)[step]
        ancestors.append(value)
    return array_contains(
        array(*map(schema_of_variant, ancestors)), "STRING"
    ).eqNullSafe(True)


def as_double(value: str) -> Column:
    """Cast a JSON number literal to a double; null if it is invalid or not finite."""
    number = f"TRY_CAST({value} AS DOUBLE)"
    is_finite = f"abs({number}) < double('inf')"
    return expr(
        f"IF({value} RLIKE r'{_NUMBER_PATTERN}' AND {is_finite}, {number}, NULL)"
    )


def as_integer(value: str, integer_type: str) -> Column:
    """Cast an integral JSON number (7, 7.0, 0.7e1) to ``integer_type`` if in range, else null."""
    rounded = f"TRY_CAST({value} AS DECIMAL(20, 0))"
    return expr(
        f"""CASE WHEN {value} RLIKE r'{_INTEGER_PATTERN}' THEN TRY_CAST({value} AS {integer_type})
                 WHEN {value} RLIKE r'{_DECIMAL_PATTERN}' AND TRY_CAST({value} AS DOUBLE) % 1 = 0
                      AND TRY_CAST({value} AS DECIMAL(38, 18)) = {rounded}
                 THEN TRY_CAST({rounded} AS {integer_type})
            END"""
    )
