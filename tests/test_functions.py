"""Tests for column expressions on hand-picked values. The malformed inputs are synthetic."""

import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql.functions import col

from pleamar.functions.dates import parse_date, weekdays_between
from pleamar.functions.json_body import decode_body
from pleamar.functions.values import parse_decimal
from pleamar.functions.wide import (
    FINITE_OR_NULL_SQL,
    NAN_TO_NULL_SQL,
    all_measures_non_null,
    count_non_null_measures,
)
from pleamar.sources.attempts import is_good_body
from tests.made_up import make_df, march

GOOD_BODIES = {
    '[{"d":"2024-03-01","v":840.5}]': [(march(1), 840.5)],
    '[{"z":"2024-3-7","a":"840"}]': [(march(7), 840.0)],
    '[{"v":"2024-03-01","d":1},{"d":2,"v":"2024-03-04"}]': [
        (march(1), 1.0),
        (march(4), 2.0),
    ],
    ' [\n{ "d" : null , "v" : -1E2 }\n]\n': [(None, -100.0)],
    '[{},{"d":"2024-03-01"},{"v":null}]': [
        (None, None),
        (march(1), None),
        (None, None),
    ],
    '[{"d\\u00eda":"2024-03-01","":1},{"día":"2024-03-02"}]': [
        (march(1), 1.0),
        (march(2), None),
    ],
    '[{"d":"2024-03-01","v":1,"v":2}]': [(march(1), 2.0)],
    '[{"d":"2024-03-01","v":0.1234567890123456789}]': [
        (march(1), 0.1234567890123456789)
    ],
    '[{"d":null,"v":1e999},{"v":"1e999"}]': [(None, math.inf)] * 2,
    '[{"d":null,"v":-1e999}]': [(None, -math.inf)],
}
BAD_BODIES = {
    None: "not_records",
    "": "not_records",
    "null": "not_records",
    "<html></html>": "not_records",
    '{"d":"2024-03-01","v":1}': "not_records",
    '[{"d":"2024-03-01","v":1},null]': "not_records",
    '[{"d":"2024-03-01","v":1},2,{"d":"2024-03-02","v":1}]': "not_records",
    '[[{"d":"2024-03-01","v":1}]]': "not_records",
    '[{"d":"2024-03-01","v":1},{"d":': "not_records",
    '[{"d":"2024-03-01","v":1}] and more': "not_records",
    '[{"d":"2024-03-01","v":1}]]': "not_records",
    '[{"d":"2024-03-01","v":1}],[]': "not_records",
    "[{'d':'2024-03-01','v':1}]": "not_records",
    '[{"d":"2024-03-01","v":NaN}]': "not_records",
    '[{"d":"2024-03-01","v":1}],[{"end of the response body":""}]] junk': "not_records",
    "[]": "field_count",
    '[{"d":"2024-03-01"}]': "field_count",
    '[{"d":"2024-03-01","v":1},{"d":"2024-03-01","V":1}]': "field_count",
    '[{"v":1,"d":"2024-03-01"}]': "bad_date",
    '[{"d":2024,"v":1}]': "bad_date",
    '[{"d":"","v":1}]': "bad_date",
    '[{"d":"2024-03-01,2024-03-02","v":1}]': "bad_date",
    '[{"d":"2024-03-01","v":"s/d"},{"d":"2023-02-29","v":1}]': "bad_date",
    '[{"d":"2024-03-01","v":"1,5"}]': "bad_value",
    '[{"d":"2024-03-01","v":""}]': "bad_value",
    '[{"d":"2024-03-01","v":"NaN"}]': "bad_value",
    '[{"d":"2024-03-01","v":"\\"Infinity\\""}]': "bad_value",
    '[{"d":"2024-03-01","v":[1]}]': "bad_value",
}


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = make_df(spark, "text string", [(text,) for text in texts]).repartition(1)
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_valid_bodies_decode_to_records(spark):
    expected = {body: (None, records) for body, records in GOOD_BODIES.items()}
    assert apply_to_texts(spark, decode_body, GOOD_BODIES) == expected


def test_invalid_bodies_return_reason_and_no_records(spark):
    expected = {body: (reason, None) for body, reason in BAD_BODIES.items()}
    assert apply_to_texts(spark, decode_body, BAD_BODIES) == expected


def test_download_validation_matches_load_validation():
    assert all(map(is_good_body, GOOD_BODIES)) and not any(
        map(is_good_body, BAD_BODIES)
    )


def test_large_body_is_fully_validated(spark):
    prefix = "[" + '{"d":"2024-03-01","v":1.5},' * 50_000
    valid_body = prefix + '{"v":2}]'
    invalid_body = prefix + '{"v":"2f"}]'
    decoded = apply_to_texts(spark, decode_body, [valid_body, invalid_body])
    assert len(decoded[valid_body].records) == 50_001
    assert decoded[invalid_body].reason == "bad_value"


def test_dates_are_parsed_strictly(spark):
    invalid = [
        "2024",
        "2024-03",
        "2023-02-29",
        " 2024-03-07",
        "2024-03-07\n",
        "2024-03-07T00",
    ]
    expected = dict.fromkeys(invalid) | {"2024-3-7": march(7), "2024-02-29": march(0)}
    assert apply_to_texts(spark, parse_date, expected) == expected


def test_numbers_are_parsed_strictly(spark):
    invalid = ["", ".", "1d", " 1", "NaN", "Infinity", "0x1p3", "1e", "1.2.3", "٣"]
    expected = dict.fromkeys(invalid) | {"+1.5e2": 150.0, "-.5": -0.5, "7.": 7.0}
    assert apply_to_texts(spark, parse_decimal, expected) == expected


def test_counts_weekdays_before_and_after_unix_epoch(spark):
    starts = [date(1969, 12, 15) + timedelta(days) for days in range(25)]
    date_ranges = [
        (start, start + timedelta(length))
        for start in starts
        for length in range(1, 17)
    ]
    counts_df = make_df(spark, "a date, b date", date_ranges).select(
        weekdays_between(col("a"), col("b"))
    )
    assert [n for n, in counts_df.collect()] == [
        np.busday_count(start + timedelta(1), end) for start, end in date_ranges
    ]


def test_infinity_counts_as_non_null_but_not_finite(spark):
    df = make_df(
        spark,
        "a double, b double, c double, d double",
        [(1.0, -math.inf, math.nan, None)],
    )
    counts = [
        count_non_null_measures("abcd"),
        count_non_null_measures("abcd", NAN_TO_NULL_SQL),
        count_non_null_measures("abcd", FINITE_OR_NULL_SQL),
    ]
    predicates = [
        all_measures_non_null("ab", NAN_TO_NULL_SQL),
        all_measures_non_null("ab", FINITE_OR_NULL_SQL),
    ]
    assert df.select(*counts, *predicates).first() == (3, 2, 1, True, False)
