"""Strict parsing of JSON objects in string columns. Malformed input never raises an error."""

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from cartlake.schemas import TEXT, record

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse a string containing exactly one JSON object, returning null for any other input.

    A field with the wrong type becomes null without affecting the other fields. `from_json` ignores
    anything after the object's closing brace, so the input is wrapped in an envelope whose final
    sentinel field is parsed only if there is no trailing content.
    """
    body = _quote_numbers(_null_if_trailing_content(text), schema)
    envelope = from_json(
        concat(lit('{"body":'), body, lit(',"complete":true}')),
        record(body=schema, complete=BooleanType()),
        STRICT_JSON_OPTIONS,
    )
    return get(F.filter(array(envelope), lambda parsed: parsed["complete"]), 0)["body"]


def is_object(text: Column) -> Column:
    """Check whether a string is exactly one well-formed JSON object. Never returns null."""
    return parse_json_object(text, record(any_field=BooleanType())).isNotNull()


def as_one_line(text: Column) -> Column:
    """Convert a JSON string to a single line without changing its content or validity.

    Line breaks become tabs, since both are whitespace between tokens and illegal inside strings.
    """
    return replace(replace(text, lit("\n"), lit("\t")), lit("\r"), lit("\t"))


def _quote_numbers(text: Column, schema: StructType) -> Column:
    """Quote numbers in string fields so Spark does not reformat them, e.g. `1.50` as `1.5`."""
    field_lookbehinds = "|".join(
        f'(?<="{re.escape(name)}")' for name in _string_field_names(schema)
    )
    # Look ahead for a number first, so the field name lookbehinds are skipped for most fields.
    pattern = rf'"(?=\s*+:\s*+[-\d])(?:{field_lookbehinds})(\s*:\s*)({JSON_NUMBER_PATTERN})(?=\s*[,}}])'
    return regexp_replace(text, pattern, '"$1"$2"') if field_lookbehinds else text


def _string_field_names(data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _string_field_names(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from (
                [field.name]
                if field.dataType == TEXT
                else _string_field_names(field.dataType)
            )


def _null_if_trailing_content(text: Column) -> Column:
    """Return null for input like `{}, "a": 1`, whose suffix would parse as extra envelope fields.

    A string ending at its first closing brace has no such suffix, so flat objects skip the check.
    """
    is_flat = octet_length(substring_index(text, "}", 1)) + 1 == octet_length(text)
    value_count = json_array_length(concat(lit("["), text, lit("]")))
    return when(is_flat | (value_count == 1), text)
