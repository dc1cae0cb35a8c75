"""JSON Schema validation implemented as a column expression."""

import json
import operator
from collections.abc import Callable, Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    create_map,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    schema_of_variant,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

Schema = Mapping[str, Any]

# Keywords that bound a value or its size, mapped to the type they apply to and the comparison that detects a violation.
_LIMITS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}

# Annotation keywords, which don't affect validation.
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}

# Maps Spark variant type names to JSON types. All other variant types are numbers.
_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def find_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return the ``path:keyword`` of each rule that a variant violates. A missing value (SQL null) has no violations.

    Supports type, enum, const, pattern, items, properties, required, additionalProperties, and the bounds on numbers,
    lengths and item counts. Any other validation keyword raises ``ValueError`` rather than being silently ignored.
    """
    return array_distinct(
        array_compact(
            _let(value, lambda bound: _collect_violations(bound, schema, path))
        )
    )


def _collect_violations(value: Column, schema: Schema, path: str) -> Column:
    """Return the violations of an already evaluated value, including duplicates and a null for each passing rule."""
    type_map = create_map(*(lit(part) for pair in _TYPES.items() for part in pair))
    value_type = coalesce(
        try_element_at(type_map, substring_index(schema_of_variant(value), "<", 1)),
        lit("number"),
    )
    violations = _let(
        value_type,
        lambda bound_type: concat(
            _empty_violations(), *_build_checks(value, bound_type, schema, path)
        ),
    )
    return when(value.isNotNull(), violations).otherwise(_empty_violations())


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return transform(array(value), body)[0]


def _empty_violations() -> Column:
    return array().cast("array<string>")


def _build_checks(
    value: Column, value_type: Column, schema: Schema, path: str
) -> Iterator[Column]:
    def extract_as(json_type: str, sql_type: str) -> Column:
        return when(value_type == json_type, try_variant_get(value, "$", sql_type))

    def flag_violation(
        condition: Column, keyword: str, error_path: str = path
    ) -> Column:
        return array(when(condition, f"{error_path}:{keyword}"))

    def validate_each(values: Column, rule: Schema, child_path: str) -> Column:
        return coalesce(
            flatten(
                transform(
                    values, lambda child: _collect_violations(child, rule, child_path)
                )
            ),
            _empty_violations(),
        )

    number = extract_as("number", "double")
    string = extract_as("string", "string")
    elements = extract_as("array", "array<variant>")
    fields = extract_as("object", "map<string, variant>")
    operands = {
        "number": number,
        "string": length(string),
        "array": array_size(elements),
    }

    for keyword, rule in schema.items():
        if keyword in _LIMITS:
            json_type, violates = _LIMITS[keyword]
            yield flag_violation(violates(operands[json_type], rule), keyword)
        elif keyword == "type":
            allowed = [rule] if isinstance(rule, str) else list(rule)
            is_integer = (number % 1).eqNullSafe(0) & ("integer" in allowed)
            yield flag_violation(~(value_type.isin(allowed) | is_integer), keyword)
        elif keyword in ("enum", "const"):
            options = (
                lit(json.dumps(option))
                for option in (rule if keyword == "enum" else [rule])
            )
            yield flag_violation(
                ~to_json(value).isin(
                    *(to_json(parse_json(option)) for option in options)
                ),
                keyword,
            )
        elif keyword == "pattern":
            yield flag_violation(~string.rlike(rule), keyword)
        elif keyword == "items":
            yield validate_each(elements, rule, f"{path}[]")
        elif keyword == "properties":
            for name, subschema in rule.items():
                yield validate_each(
                    array(try_element_at(fields, lit(name))),
                    subschema,
                    f"{path}.{name}",
                )
        elif keyword == "required":
            yield from (
                flag_violation(
                    ~map_contains_key(fields, name), keyword, f"{path}.{name}"
                )
                for name in rule
            )
        elif keyword == "additionalProperties":
            extra_values = map_values(
                map_filter(
                    fields,
                    lambda name, _: ~name.isin(list(schema.get("properties", ()))),
                )
            )
            if rule is False:
                yield flag_violation(array_size(extra_values) > 0, keyword)
            elif rule is not True:
                yield validate_each(extra_values, rule, f"{path}.*")
        elif keyword not in _ANNOTATIONS:
            raise ValueError(f"the schema keyword {keyword} at {path} isn't supported")
