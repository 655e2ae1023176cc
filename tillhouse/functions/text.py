"""Strict CSV and JSON parsing of string columns.

Spark's `from_csv` and `from_json` repair or ignore some malformed input. These parsers return null
for it, so the caller can quarantine the record instead of partially loading it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    schema_of_variant,
    size,
    split,
    substring,
    transform,
    when,
)

# An RFC 4180 field, quoted or unquoted. Possessive quantifiers avoid a regex stack overflow on long fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so that downstream filters reuse its result.

    Catalyst inlines a projected expression into every predicate that references it, but it does not
    inline a generator. A `select` can contain one such column.
    """
    return explode(array(value))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes; return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),")
    )
    is_well_formed = line.rlike(rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, quoted_fields
    )


def csv_unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape its doubled quotes."""
    inner_text = substring(field, 2, length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)


def parse_strict_json(text: Column, ddl: str) -> Column:
    """Parse a string containing exactly one JSON value of the given type; return null for anything else.

    The string is wrapped in an envelope object, whose end marker is reached only if the value is
    complete and has no trailing content.
    """
    envelope = from_json(
        concat(lit('{"content":['), text, lit('],"closed":true}')),
        f"content array<{ddl}>, closed boolean, damaged string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_content(parsed: Column) -> Column:
        is_valid = (
            parsed["closed"]
            & parsed["damaged"].isNull()
            & (size(parsed["content"]) == 1)
        )
        return when(is_valid, get(parsed["content"], 0))

    return get(transform(array(envelope), extract_content), 0)


def json_text(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Cast a variant to int if it is a JSON integer in range; otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is any JSON number; otherwise return null."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )
