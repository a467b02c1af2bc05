"""Validation and parsing of JSON response bodies.

A valid body is an array of objects with exactly two distinct field names overall. The names are
arbitrary: the first one encountered holds the dates and the other holds the numeric values.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    concat,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from pleamar.functions.arrays import try_cast_array, let, count_non_null
from pleamar.functions.dates import DATE_PATTERN
from pleamar.functions.values import DECIMAL_PATTERN

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated so that a response body cannot forge it.
_END_SENTINEL = secrets.token_hex(12)


def decode_body(body: Column) -> Column:
    """Parse a body into a struct with ``(fecha, valor)`` ``records`` or a failure ``reason``.

    The reason is the first failed check among ``not_records``, ``field_count``, ``bad_date`` and
    ``bad_value``. A null or missing field is not an error; it is parsed as null.
    """
    # Spark ignores trailing content after the first JSON value. To detect it, wrap the body in a
    # two-element array ending in a sentinel, and accept it only if the parser reaches the sentinel.
    wrapped = concat(lit("["), body, lit(f',[{{"{_END_SENTINEL}":""}}]]'))
    parsed = from_json(
        wrapped, "array<array<map<string,string>>>", _STRICT_JSON_OPTIONS
    )
    return let(parsed, lambda elements: _decode_wrapped_body(elements, body))


def _decode_wrapped_body(wrapped: Column, body: Column) -> Column:
    objects = get(wrapped, 0)
    sentinel = get(get(wrapped, 1), 0)
    is_record_array = (
        (size(wrapped) == 2)
        & (sentinel[_END_SENTINEL] == "")
        & forall(objects, isnotnull)
    )
    keys = flatten(transform(objects, map_keys))
    decoded = let(keys, lambda keys: _read_fields(objects, keys, body))
    return when(is_record_array, decoded).otherwise(_error_result("not_records"))


def _read_fields(objects: Column, keys: Column, body: Column) -> Column:
    def decode_fields(names: Column) -> Column:
        decoded = let(
            _extract_field_strings(objects, names, size(keys)),
            lambda strings: _cast_fields(strings, body),
        )
        return when(size(names) == 2, decoded).otherwise(_error_result("field_count"))

    return let(array_distinct(keys), decode_fields)


def _extract_field_strings(objects: Column, names: Column, n_entries: Column) -> Column:
    """Extract each field's string value from every object, keeping the last of any duplicate keys.

    A map lookup returns the first occurrence, so it is used only when it accounts for every entry.
    """

    def get_last_value(record: Column, name: Column) -> Column:
        entries = F.filter(map_entries(record), lambda entry: entry.key == name)
        return try_element_at(entries, lit(-1)).value

    first_values = transform(
        names, lambda name: transform(objects, lambda record: record[name])
    )
    last_values = transform(
        names,
        lambda name: transform(objects, lambda record: get_last_value(record, name)),
    )
    return let(
        first_values,
        lambda strings: when(
            count_non_null(flatten(strings)) == n_entries, strings
        ).otherwise(last_values),
    )


def _cast_fields(strings: Column, body: Column) -> Column:
    dates = try_cast_array(strings[0], DATE_PATTERN, "date").alias("fecha")
    numbers = coalesce(
        try_cast_array(strings[1], DECIMAL_PATTERN, "double"),
        # The parser rewrites an unquoted number that overflows as "Infinity", quotes included.
        when(
            ~body.contains("Infinity"),
            try_cast_array(
                transform(strings[1], _normalize_infinity), DECIMAL_PATTERN, "double"
            ),
        ),
    ).alias("valor")

    def build_result(typed: Column) -> Column:
        reason = when(typed.fecha.isNull(), "bad_date").when(
            typed.valor.isNull(), "bad_value"
        )
        records = arrays_zip(typed.fecha.alias("fecha"), typed.valor.alias("valor"))
        return struct(reason.alias("reason"), records.alias("records"))

    return let(struct(dates, numbers), build_result)


def _normalize_infinity(text: Column) -> Column:
    return regexp_replace(text, r'\A"(-?)Infinity"\z', r"$1\1e999")


def _error_result(reason: str) -> Column:
    return struct(lit(reason).alias("reason"), lit(None).alias("records"))
