"""Test column expressions on edge cases that Spark's built-in casts mishandle."""

from __future__ import annotations

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import permutations

import pytest
from pyspark.sql.functions import array_append, col, count, lit

from cityflow.functions import dates, documents, geo, numbers, text
from tests.support import at, create_df, collect_sorted_rows


def assert_expression_results(
    spark, expression, expected: dict, input_type: str = "string"
) -> None:
    input_df = create_df(spark, f"given {input_type}", [(value,) for value in expected])
    assert (
        dict(collect_sorted_rows(input_df.select("given", expression(col("given")))))
        == expected
    )


def test_parse_instant_defaults_to_utc_without_offset(spark):
    expected = {
        "2026-03-08T02:30": at("2026-03-08T02:30"),
        "2026-03-08 02:30:15": at("2026-03-08T02:30:15"),
        "2026-03-08T02:30:15.25": at("2026-03-08T02:30:15.250"),
        "2026-03-08T02:30:15.250Z": at("2026-03-08T02:30:15.250"),
        "2026-03-08T02:30Z": at("2026-03-08T02:30"),
        "2026-03-08T00:30+01:00": at("2026-03-07T23:30"),
        "2026-03-08T00:30:00-0330": at("2026-03-08T04:00"),
        "2026-03-08": at("2026-03-08T00:00"),
        "1969-12-31T23:59:59.5": at("1969-12-31T23:59:59.500"),
    }
    assert_expression_results(spark, dates.parse_instant, expected)


def test_parse_instant_returns_null_for_invalid_timestamps(spark):
    invalid_inputs = [
        "2026",
        "2026-03",
        "12:30",
        "2026-02-30T00:00",
        "2026-03-08T25:00",
        "now",
        "",
        None,
    ]
    assert_expression_results(spark, dates.parse_instant, dict.fromkeys(invalid_inputs))


def test_month_and_date_parsing_is_strict(spark):
    invalid_months = [
        "2025-13",
        "2025-1",
        " 2025-11",
        "2025-11\n",
        "2025-11-01",
        "2025",
        "",
    ]
    assert_expression_results(
        spark,
        dates.parse_month,
        {"2025-11": date(2025, 11, 1)} | dict.fromkeys(invalid_months),
    )
    invalid_dates = ["2025-02-29", "2025-1-1", "2025-01", "2025-01-01T00:00"]
    assert_expression_results(
        spark,
        dates.parse_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )


def test_utc_date_changes_at_utc_midnight(spark):
    expected = {
        at("2026-03-07T23:59:59.999999"): date(2026, 3, 7),
        at("2026-03-08T00:00"): date(2026, 3, 8),
        at("1969-12-31T23:59:59.999999"): date(1969, 12, 31),
    }
    assert_expression_results(spark, dates.utc_date, expected, "timestamp")


def test_digits_only_requires_ascii_digits(spark):
    invalid_cases = dict.fromkeys(["-1", "+1", "1.5", " 8", "5\n", "", "٣"])
    assert_expression_results(
        spark,
        text.digits_only,
        {value: value for value in ("12", "007", "9" * 30)} | invalid_cases,
    )


def test_parse_decimal_rejects_java_specific_number_formats(spark):
    invalid_cases = dict.fromkeys(["NaN", "Infinity", "1d", "0x1p3", "", "unknown"])
    assert_expression_results(
        spark,
        text.parse_decimal,
        {"-0.25": -0.25, "51": 51.0, " 5e-1 ": 0.5} | invalid_cases,
    )


def test_strips_leading_and_trailing_unicode_whitespace(spark):
    expected = {" \t a  b \r\n": "a  b", " 　": "", "a": "a"}
    assert_expression_results(spark, text.strip_white_space, expected)


def test_words_tokenizes_on_non_letters(spark):
    expected = {
        "CAFÉ's night-time 20km e-bike": ["café", "night", "time", "bike"],
        "a b": [],
    }
    assert_expression_results(spark, lambda title: text.words(title, 4), expected)


def test_is_json_document_requires_single_well_formed_object_or_array(spark):
    valid = ["{}", " [1,\n 2] \n", '{"a": 1, "a": 2}']
    # Synthetic, intentionally malformed JSON.
    malformed = [
        '{"a": [1',
        "[1] x",
        "[1]]",
        "[1], [2]",
        "{}{}",
        "{'a': 1}",
        "[NaN]",
        "[1,]",
        "<p>",
    ]
    malformed += [
        '[1]],"x":[1',
        '[1]],"closed":true}<html>',
        "[1]]}}",
        '[1]]},"sealed":{"x":[[1]',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(
        [*malformed, "5", '"text"', "null"], False
    )
    assert_expression_results(
        spark, lambda _: documents.is_json_document("given"), expected
    )


def test_parse_json_strict_returns_null_on_schema_mismatch(spark):
    invalid_cases = dict.fromkeys(
        ['{"n": 1}', '[{"n": "1"}]', '[{"n": 1.5}]', '[{"n": 1}, 2]']
    )
    expected = {'[{"n": 1, "extra": [true]}, {}]': [1, None], "[]": []} | invalid_cases
    parsed_values = documents.parse_json_strict("given", "array<struct<n: int>>")["n"]
    assert_expression_results(spark, lambda _: parsed_values, expected)


def test_string_fields_reject_other_types_unless_exempt(spark):
    def extract_strings(_):
        schema = "struct<names: map<string, array<string>>, note: string>"
        document = documents.parse_json_strict("given", schema, any_value_in=["note"])
        return array_append(document["names"]["a"], document["note"])

    type_mismatches = [
        f'{{"names": {{"a": ["x", {value}]}}}}' for value in ("5", "true", "{}", "[]")
    ]
    expected = {
        '{"names": {"a": ["5", null, "{}"]}, "note": 1.5}': ["5", None, "{}", "1.5"]
    }
    assert_expression_results(
        spark, extract_strings, expected | dict.fromkeys(type_mismatches)
    )


def test_rounded_mean_matches_decimal_arithmetic(spark):
    rng = random.Random(3)
    groups = [
        [
            round(rng.uniform(-limit, limit), rng.choice([1, 2, 2, 3]))
            for _ in range(size)
        ]
        for size in (1, 2, 4, 8)
        for limit in (1, 50, 5000) * 50
    ]
    groups += [list(order) for order in permutations([1e16, -1e16, 9.375])]
    groups += [
        [*[1.7e308, -1.7e308] * 2, -15.625],
        [6.25, -5e-324],
        [-0.004],
        [1.7e308] * 3,
    ]
    groups += [
        [float(f"{rng.randint(-999, 999)}e{rng.randint(-12, 12)}") for _ in range(3)]
        for _ in range(200)
    ]
    rows = [
        (group_id, value)
        for group_id, values in enumerate(groups)
        for value in (*values, None)
    ]
    values_df = create_df(spark, "number int, value double", rows)
    sums_df = values_df.groupBy("number", numbers.magnitude("value")).agg(
        numbers.exact_sum("value").alias("total"), count("value").alias("count")
    )
    means_df = sums_df.groupBy("number").agg(numbers.rounded_mean("total", "count", 2))
    with localcontext(prec=700):
        exact_means = (
            sum(Decimal(repr(value)) for value in group) / len(group)
            for group in groups
        )
        expected = [
            float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP)) for mean in exact_means
        ]
    assert collect_sorted_rows(means_df) == list(enumerate(expected))


def test_distance_along_meridian_and_parallel(spark):
    endpoints_df = create_df(
        spark, "lat double, lon double", [(61.0, 0.0), (60.0, 0.001)]
    )
    distances_df = endpoints_df.select(
        geo.distance_m(lit(60.0), lit(0.0), endpoints_df.lat, endpoints_df.lon)
    )
    assert collect_sorted_rows(distances_df) == [
        (pytest.approx(55.59746),),
        (pytest.approx(111_194.93),),
    ]
