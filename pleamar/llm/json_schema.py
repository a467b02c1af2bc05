"""Strict JSON parsing and JSON Schema validation, as column expressions over variants."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from functools import reduce
from operator import gt, lt, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from pleamar.functions.arrays import let

Schema = Mapping[str, Any]

_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
# Maps each bound keyword to the JSON type it applies to and the comparison that detects a violation.
_BOUND_KEYWORDS = {
    "minimum": ("number", lt),
    "maximum": ("number", gt),
    "minLength": ("string", lt),
    "maxLength": ("string", gt),
    "minItems": ("array", lt),
    "maxItems": ("array", gt),
}
# Maps each JSON type to a regex matching the prefix of Spark's variant type name.
_VARIANT_TYPES = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "number": "BIGINT|DECIMAL|DOUBLE",
}


def parse_strict_json(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is one JSON value with no duplicate keys.

    Spark's parser ignores trailing content. To detect it, the text is parsed wrapped in an array
    and again wrapped in an object, since no trailing content can close both.
    """
    wrapped_array = _try_cast_variant(
        try_parse_json(concat(lit("["), text, lit("]"))), "array<variant>"
    )
    wrapped_object = try_parse_json(concat(lit('{"value":'), text, lit("}")))
    single_value = let(
        wrapped_array, lambda elements: when(size(elements) == 1, elements[0])
    )
    return when(wrapped_object.isNotNull(), single_value)


def find_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return the variant's schema violations as an array of ``path: keyword`` strings.

    SQL null yields an empty array. Unsupported keywords raise an error instead of being ignored.
    """
    if (
        unsupported := schema.keys()
        - _ANNOTATION_KEYWORDS
        - _STRUCTURAL_KEYWORDS
        - _BOUND_KEYWORDS.keys()
    ):
        raise ValueError(f"unsupported keywords at {path}: {sorted(unsupported)}")
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"additionalProperties at {path} must be true or false")

    def validate(variant: Column) -> Column:
        messages = [
            when(is_violated, f"{path}{rule}")
            for rule, is_violated in _build_violation_conditions(
                variant, schema
            ).items()
        ]
        violations = [array_compact(array(*messages).cast("array<string>"))]
        for name, subschema in schema.get("properties", {}).items():
            field = try_element_at(
                _try_cast_variant(variant, "map<string,variant>"), lit(name)
            )
            violations.append(find_violations(field, subschema, f"{path}.{name}"))
        if "items" in schema:
            items = coalesce(
                _try_cast_variant(variant, "array<variant>"),
                array().cast("array<variant>"),
            )
            item_violations = transform(
                items, lambda item: find_violations(item, schema["items"], f"{path}[]")
            )
            violations.append(array_distinct(flatten(item_violations)))
        return when(variant.isNotNull(), concat(*violations)).otherwise(array())

    return let(value, validate)


def _build_violation_conditions(value: Column, schema: Schema) -> dict[str, Column]:
    """Map each top-level rule of the schema to a condition that is true when it is violated."""
    conditions = {}
    fields = _try_cast_variant(value, "map<string,variant>")
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        conditions[": type"] = ~reduce(
            or_, [_has_json_type(value, json_type) for json_type in allowed_types]
        )
    if "enum" in schema:
        allowed_values = [
            to_json(parse_json(lit(json.dumps(enum_value))))
            for enum_value in schema["enum"]
        ]
        conditions[": enum"] = ~to_json(value).isin(allowed_values)
    if "pattern" in schema:
        conditions[": pattern"] = _has_json_type(value, "string") & ~_try_cast_variant(
            value, "string"
        ).rlike(schema["pattern"])
    operand_by_type = {
        "number": _try_cast_variant(value, "double"),
        "string": length(_try_cast_variant(value, "string")),
        "array": size(_try_cast_variant(value, "array<variant>")),
    }
    for keyword, (json_type, violates_bound) in _BOUND_KEYWORDS.items():
        if keyword in schema:
            conditions[f": {keyword}"] = _has_json_type(
                value, json_type
            ) & violates_bound(operand_by_type[json_type], schema[keyword])
    for name in schema.get("required", []):
        conditions[f".{name}: required"] = ~map_contains_key(fields, name)
    if schema.get("additionalProperties") is False:
        allowed_keys = lit(list(schema.get("properties", {}))).cast("array<string>")
        conditions[": additionalProperties"] = (
            size(array_except(map_keys(fields), allowed_keys)) > 0
        )
    return conditions


def _has_json_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_json_type(value, "number") & (
            _try_cast_variant(value, "double") % 1 == 0
        )
    matches_type = schema_of_variant(value).rlike(f"^({_VARIANT_TYPES[json_type]})")
    return (
        matches_type & (F.abs(_try_cast_variant(value, "double")) < math.inf)
        if json_type == "number"
        else matches_type
    )


def _try_cast_variant(value: Column, target_type: str) -> Column:
    return try_variant_get(value, "$", target_type)
