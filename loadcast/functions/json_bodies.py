"""Strict parsing of JSON bodies.

By default, ``from_json`` accepts single quotes and ``NaN`` and ignores anything after the first value, so it would
accept a body with an error page appended. To detect this, the body is wrapped in an envelope: an array that holds it
between two sentinels containing its hash. A body cannot forge the sentinels, so the envelope is valid only if the body
is exactly one complete JSON value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    lit,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_body(body: Column, schema: str) -> Column:
    """Parse the body with a DDL ``struct<...>`` schema, returning null for malformed JSON or a schema mismatch."""
    element_type = schema.replace("struct<", "struct<_seal: bigint, ", 1)

    def extract_body(envelope: Column) -> Column:
        is_valid = _is_valid_envelope(
            envelope, lambda sentinel: sentinel["_seal"] == xxhash64(body)
        )
        return when(is_valid, get(envelope["body"], 1).dropFields("_seal"))

    return transform(_parse_envelope(body, element_type), extract_body)[0]


def is_complete_json(body: Column) -> Column:
    """Return whether the body is exactly one JSON value of any type."""
    return exists(
        _parse_envelope(body, "string"),
        lambda envelope: _is_valid_envelope(
            envelope, lambda x: x == _build_sentinel(body)
        ),
    )


def get_json_array(body: Column, path: str) -> Column:
    """Extract the array at a JSON path as strings, or null if there is none. Used to diagnose rejected bodies."""
    return try_variant_get(try_parse_json(body), path, "array<string>")


def _build_sentinel(body: Column) -> Column:
    return concat(lit('{"_seal":'), xxhash64(body).cast("string"), lit("}"))


def _parse_envelope(body: Column, element_type: str) -> Column:
    """Return the parsed envelope in a single-element array, so a lambda can reuse it without re-parsing."""
    text = concat(
        lit('{"body":['),
        _build_sentinel(body),
        lit(","),
        body,
        lit(","),
        _build_sentinel(body),
        lit("]}"),
    )
    return array(
        from_json(
            text, f"body array<{element_type}>, corrupt string", _STRICT_JSON_OPTIONS
        )
    )


def _is_valid_envelope(
    envelope: Column, is_sentinel: Callable[[Column], Column]
) -> Column:
    elements = envelope["body"]
    has_sentinels = (
        (array_size(elements) == 3)
        & is_sentinel(get(elements, 0))
        & is_sentinel(get(elements, 2))
    )
    return coalesce(envelope["corrupt"].isNull() & has_sentinels, lit(False))
