"""Spark expressions for validating variant values against a JSON Schema."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_size,
    coalesce,
    concat,
    flatten,
    isnotnull,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_keys,
    map_values,
    parse_json,
    schema_of_variant,
    sort_array,
    to_json,
    transform,
    try_variant_get,
    when,
)

from cityflow.functions.binding import bind

# Maps each JSON type to a regex for the prefix of its ``schema_of_variant`` type name.
_TYPES = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "number": "BIGINT|DECIMAL|DOUBLE",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern"),
    *(
        "items",
        "minItems",
        "maxItems",
        "properties",
        "required",
        "additionalProperties",
    ),
}


def violations(
    value: Column, schema: Mapping, exempt: Callable[[Column], Column], path: str = "$"
) -> Column:
    """Return a sorted array of schema violations, each formatted like ``$.city: type``.

    SQL nulls and ``exempt`` values, at any depth, produce no violations. Unsupported keywords
    raise ``ValueError``, so that no constraint is silently ignored.
    """
    if unsupported := set(schema) - _KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"Unsupported schema keywords at {path}: {sorted(unsupported)}"
        )

    def validate(value: Column) -> Column:
        keyword_errors = [
            when(failed, f"{path}: {keyword}")
            for keyword, failed in _keyword_checks(value, schema)
        ]
        error_arrays = [
            array(*keyword_errors),
            *_nested_violations(value, schema, exempt, path),
        ]
        errors = when(
            value.isNotNull() & ~exempt(value), _concat_non_null(array(*error_arrays))
        )
        return sort_array(
            array_distinct(coalesce(errors, array()).cast("array<string>"))
        )

    return bind(value, validate)


def _concat_non_null(arrays: Column) -> Column:
    """Flatten an array of arrays, dropping null arrays and null elements."""
    return F.filter(flatten(F.filter(arrays, isnotnull)), isnotnull)


def _is_json_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return coalesce(_cast_if_type(value, "number", "double") % 1 == 0, lit(False))
    return schema_of_variant(value).rlike(rf"\A(?:{_TYPES[json_type]})")


def _cast_if_type(value: Column, json_type: str, spark_type: str) -> Column:
    """Cast the value if it has the JSON type; otherwise return null to skip that type's checks."""
    return when(
        _is_json_type(value, json_type), try_variant_get(value, "$", spark_type)
    )


def _keyword_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield (keyword, failure condition) for each keyword that applies to the value itself."""
    if types := schema.get("type"):
        type_matches = [
            _is_json_type(value, name)
            for name in ([types] if isinstance(types, str) else types)
        ]
        yield "type", ~array_max(array(*type_matches))
    if "enum" in schema:
        options = [
            to_json(parse_json(lit(json.dumps(option)))) for option in schema["enum"]
        ]
        yield "enum", ~to_json(value).isin(options)
    if "pattern" in schema:
        yield "pattern", ~_cast_if_type(value, "string", "string").rlike(
            schema["pattern"]
        )
    range_checks = {
        ("minimum", "maximum"): _cast_if_type(value, "number", "double"),
        ("minLength", "maxLength"): length(_cast_if_type(value, "string", "string")),
        ("minItems", "maxItems"): array_size(
            _cast_if_type(value, "array", "array<variant>")
        ),
    }
    for (min_keyword, max_keyword), actual in range_checks.items():
        if min_keyword in schema:
            yield min_keyword, actual < schema[min_keyword]
        if max_keyword in schema:
            yield max_keyword, actual > schema[max_keyword]


def _nested_violations(
    value: Column, schema: Mapping, exempt: Callable[[Column], Column], path: str
) -> Iterator[Column]:
    def validate_items(values: Column, item_schema: Mapping, item_path: str) -> Column:
        return flatten(
            transform(
                values, lambda item: violations(item, item_schema, exempt, item_path)
            )
        )

    if "items" in schema:
        yield validate_items(
            _cast_if_type(value, "array", "array<variant>"),
            schema["items"],
            f"{path}[]",
        )
    fields = _cast_if_type(value, "object", "map<string, variant>")
    properties = schema.get("properties", {})
    for name, subschema in properties.items():
        yield violations(fields[name], subschema, exempt, f"{path}.{name}")
    for name in schema.get("required", ()):
        yield array(when(~map_contains_key(fields, name), f"{path}.{name}: required"))
    extra_fields = map_filter(fields, lambda name, _: ~name.isin(*properties))
    if (additional_schema := schema.get("additionalProperties", True)) is False:
        prefix = lit(f"{path}.")
        suffix = lit(": additionalProperties")
        yield transform(
            map_keys(extra_fields), lambda name: concat(prefix, name, suffix)
        )
    elif additional_schema is not True:
        yield validate_items(map_values(extra_fields), additional_schema, f"{path}.*")
