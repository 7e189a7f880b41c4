"""Parse JSON records into typed staging rows and validate each record.

A parsed record has its source columns, its table's columns, and ``reason`` and ``column_name``.
``reason`` is null for a valid record, ``blank`` for one that loads skip, and otherwise one of:

- ``malformed``: the text is not exactly one JSON object;
- ``bad_number``: a value is invalid for its numeric column;
- ``too_long``: a string has more UTF-8 bytes than its column's width.

``column_name`` is the first column that fails validation. The raw text is set to null for valid
records. Keys are case-sensitive; unknown keys are ignored and missing ones become null. Numbers
may be quoted, and an empty string in a numeric column becomes null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, nvl2, when

from playmart.functions import json_values
from playmart.operators.sizing import ensure_parallelism
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, Field, Table

# A top-level key, or a path of keys and array indices.
Key = str | tuple[str | int, ...]


def is_good() -> Column:
    """Match parsed records that passed validation."""
    return expr("reason IS NULL")


def is_blank() -> Column:
    """Match parsed records that are empty or contain only whitespace."""
    return expr("reason <=> 'blank'")


def is_bad() -> Column:
    """Match invalid parsed records, which count toward a load's error limit."""
    return expr("reason IS NOT NULL AND reason != 'blank'")


def parse_log_lines(lines_df: DataFrame, keys: Sequence[Key]) -> DataFrame:
    """Parse ``line_text``, mapping keys to event columns in order. Overlong strings are errors."""
    return parse(lines_df, "line_text", STAGING_EVENTS, keys, check_widths=True)


def parse_song_files(song_files_df: DataFrame, cut: bool = True) -> DataFrame:
    """Parse ``file_text``, mapping keys to columns by name. ``cut`` truncates overlong strings."""
    parsed_df = parse(song_files_df, "file_text", STAGING_SONGS, STAGING_SONGS.columns)
    return truncate_to_widths(parsed_df, STAGING_SONGS) if cut else parsed_df


def truncate_to_widths(df: DataFrame, table: Table) -> DataFrame:
    """Truncate each string column to its declared width, measured in code points."""
    truncated = {
        name: expr(f"left({name}, {width})") for name, width in table.widths.items()
    }
    return df.withColumns(truncated)


def get_path_steps(key: Key) -> tuple[str | int, ...]:
    """Normalize ``key`` to a tuple of its top-level key and any nested keys and array indices."""
    return (key,) if isinstance(key, str) else key


def parse(
    df: DataFrame,
    json_col: str,
    table: Table,
    keys: Sequence[Key],
    check_widths: bool = False,
) -> DataFrame:
    """Parse and validate ``json_col``. The i-th key maps to the i-th column of ``table``."""
    source_columns = [name for name in df.columns if name != json_col]
    paths = {
        field: get_path_steps(key)
        for field, key in zip(table.fields, keys, strict=True)
    }
    raw_df = _with_raw_values(ensure_parallelism(df, *source_columns), json_col, paths)

    typed_columns = {}
    checks = [_fault("_is_blank", "blank"), _fault("_is_malformed", "malformed")]
    for field in table.fields:
        name, raw_col = field.name, f"_raw_{field.name}"
        typed_columns[name] = _cast_to_field_type(field, raw_col)
        if field.type != "string":
            checks.append(
                _fault(f"{raw_col} != '' AND {name} IS NULL", "bad_number", name)
            )
        elif check_widths:
            checks.append(
                _fault(f"octet_length({name}) > {field.width}", "too_long", name)
            )
    first_error = expr(f"CASE {' '.join(checks)} END")
    validated_df = raw_df.withColumns(typed_columns).withColumn("_fault", first_error)

    error_sql = f"_fault.reason, _fault.column_name, IF(_fault IS NULL, NULL, {json_col}) AS {json_col}"
    record_sql = f"struct({', '.join(table.columns)}, {error_sql})"
    # The generator blocks predicate pushdown. Without it, a filter on the result would be
    # rewritten in terms of the raw values and evaluate the casts a second time.
    return validated_df.selectExpr(*source_columns, f"inline(array({record_sql}))")


def _with_raw_values(
    df: DataFrame, json_col: str, paths: Mapping[Field, tuple]
) -> DataFrame:
    """Add each field's raw string value, plus flags for blank and malformed records.

    The few records in which the parser may have altered a numeric literal are reparsed.
    """
    # Use positional aliases, since keys that differ only in case are ambiguous to Spark.
    aliases = {key: f"_key_{index}" for index, (key, *_) in enumerate(paths.values())}
    parsed_df = df.withColumn(
        "_object", json_values.parse_string_fields(json_col, list(aliases))
    )
    fields_df = parsed_df.select(
        *df.columns,
        json_values.is_blank(json_col).alias("_is_blank"),
        expr("_object IS NULL AS _is_malformed"),
        expr(f"inline(array(_object)) AS ({', '.join(aliases.values())}, _spare)"),
    )
    reparse_conditions = (
        json_values.needs_exact_parse_sql(
            aliases[key], json_col, "string" if subpath else field.type
        )
        for field, (key, *subpath) in paths.items()
    )
    aliased_schema = (
        f"struct<{', '.join(f'{alias} string' for alias in aliases.values())}>"
    )
    exact_fields = json_values.parse_exact_fields(json_col, list(aliases)).cast(
        aliased_schema
    )
    fields_df = fields_df.withColumn(
        "_spelled", when(expr(" OR ".join(reparse_conditions)), exact_fields)
    )

    def extract_value(key: str, *subpath: str | int) -> Column:
        parsed_value, exact_value = (
            reduce(json_values.member, subpath, col(prefix + aliases[key]))
            for prefix in ("", "_spelled.")
        )
        value = nvl2(
            "_spelled", json_values.strip_number_markers(exact_value), parsed_value
        )
        if not subpath:
            return value
        traverses_string = json_values.passes_through_string(json_col, key, subpath)
        return when(isnotnull(aliases[key]) & ~traverses_string, value)

    return fields_df.withColumns(
        {f"_raw_{field.name}": extract_value(*path) for field, path in paths.items()}
    )


def _cast_to_field_type(field: Field, raw_col: str) -> Column:
    if field.type == "string":
        return col(raw_col)
    if field.type == "double":
        return json_values.as_double(raw_col)
    return json_values.as_integer(raw_col, field.type)


def _fault(condition: str, reason: str, column_name: str | None = None) -> str:
    column_sql = f"'{column_name}'" if column_name else "CAST(NULL AS STRING)"
    return f"WHEN {condition} THEN named_struct('reason', '{reason}', 'column_name', {column_sql})"
