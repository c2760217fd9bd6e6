"""Edge-case tests for the column functions."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from cartlake.functions import json_text, numbers, text, times
from cartlake.functions.measures import fingerprint
from cartlake.schemas import DOUBLE, TEXT, record
from cartlake.sources.local import create_small_df
from tests.support import parse_naive_utc, records, parse_utc


@pytest.fixture
def applied(spark):
    """Return a helper that applies a column function to values and maps each input to its result."""

    def apply(column_fn, values, data_type="string"):
        input_df = create_small_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        result_df = input_df.withColumn("result", column_fn(col("value")))
        return {row["value"]: row["result"] for row in records(result_df)}

    return apply


def test_iso_timestamps_are_parsed_as_utc(applied):
    expected = {
        "2024-12-20": parse_naive_utc("2024-12-20T00:00"),
        "2024-12-20 10:15:30": parse_naive_utc("2024-12-20T10:15:30"),
        "2024-12-20T10:15:30.123456789Z": parse_naive_utc("2024-12-20T10:15:30.123456"),
        "2025-01-01T00:30:00+01:00": parse_naive_utc("2024-12-31T23:30"),
        "2024-12-31T23:30:00-03:30": parse_naive_utc("2025-01-01T03:00"),
    }
    assert applied(times.read_time, expected) == expected


def test_invalid_timestamps_are_parsed_as_null(applied):
    unsupported_formats = [
        None,
        "",
        "now",
        "2024",
        "10:15",
        "31/12/2024 10:15",
        "1733400000000",
    ]
    invalid_iso_values = ["2023-02-29", "2024-12-20T24:00:00", "2024-12-20T10:15:30\n"]
    assert set(
        applied(times.read_time, unsupported_formats + invalid_iso_values).values()
    ) == {None}


def test_datetimes_are_converted_to_utc():
    utc_plus_3 = timezone(timedelta(hours=3))
    assert (
        times.as_utc(datetime(2025, 1, 1, 1, tzinfo=utc_plus_3)).date().isoformat()
        == "2024-12-31"
    )
    assert times.as_utc(parse_naive_utc("2025-01-01T01:00")) == parse_utc(
        "2025-01-01T01:00"
    )


def test_lower_label_trims_spaces_but_not_tabs(applied):
    expected = {
        " Add_To_Cart ": "add_to_cart",
        "\tCLICK ": "\tclick",
        "": "",
        None: None,
    }
    assert applied(text.lower_label, expected) == expected


def test_place_names_are_capitalised_after_spaces_only(applied):
    expected = {
        " îLE-bRUMANE": "Île-brumane",
        "cÔTE  D'aVREL": "Côte  D'avrel",
        "a\tB": "A\tb",
    }
    assert applied(text.place_name, expected) == expected


def test_ratio_and_percentage_round_half_away_from_zero(applied):
    expected_ratios = {201: 1.01, -201: -1.01, 535: 2.68, 29: 0.15}
    assert (
        applied(
            lambda numerator: numbers.ratio(numerator, lit(200)),
            expected_ratios,
            "long",
        )
        == expected_ratios
    )
    expected_pcts = {0: None, 3: 33.33, 800: 0.13}
    assert (
        applied(lambda total: numbers.percentage(lit(1), total), expected_pcts, "long")
        == expected_pcts
    )


def test_exact_sum_and_mean_use_decimal_arithmetic(spark):
    prices_df = create_small_df(
        spark, [(0.1,), (0.2,), (None,), (2.715,)], "price double"
    )
    totals_df = prices_df.agg(numbers.exact_sum("price"), numbers.exact_mean("price"))
    assert tuple(totals_df.first()) == (3.015, 1.01)


def test_large_totals_are_exact_to_the_cent(spark):
    prices_df = spark.range(3_000_000).withColumn("price", lit(199999.99))
    totals_df = prices_df.agg(
        numbers.exact_sum("price", 2), numbers.exact_mean("price")
    )
    assert tuple(totals_df.first()) == (599999970000.0, 199999.99)


@pytest.mark.parametrize("price", [9e19, 1e300])
def test_exact_sum_and_mean_handle_decimal_overflow(spark, price):
    prices_df = create_small_df(spark, [(price,), (price,)], "price double")
    totals_df = prices_df.agg(numbers.exact_sum("price"), numbers.exact_mean("price"))
    assert tuple(totals_df.first()) == (2 * price, price)


def test_json_number_in_string_field_is_preserved_verbatim(applied):
    schema = record(price=DOUBLE, name=TEXT)
    expected = {
        '{"name": 1.50, "price": 1.50}': {"price": 1.5, "name": "1.50"},
        '{"name" :\n12345678.5}': {"price": None, "name": "12345678.5"},
        '{"name":-0}': {"price": None, "name": "-0"},
        '{"name": "\\"name\\": 1e3,"}': {"price": None, "name": '"name": 1e3,'},
        '{"name": 01.5}': None,
    }
    assert (
        applied(lambda value: json_text.parse_json_object(value, schema), expected)
        == expected
    )


def test_numbers_are_parsed_from_strings(applied):
    expected_doubles = {
        "19.5": 19.5,
        " -1e2 ": -100.0,
        "n/a": None,
        "NaN": None,
        "1e999": None,
        "1f": None,
    }
    assert applied(numbers.number_from_text, expected_doubles) == expected_doubles
    expected_ints = {"7": 7, "7.0": 7, "7.5": None, "3000000000": None, "": None}
    assert applied(numbers.whole_number_from_text, expected_ints) == expected_ints


def test_is_object_accepts_only_a_single_well_formed_json_object(applied):
    # The malformed inputs are synthetic.
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"complete": false}']
    invalid = [
        None,
        "",
        "17",
        "null",
        "[{}]",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{}}",
        "{'a': 1}",
    ]
    invalid_edge_cases = ['{}, "a": 1', '{}, "complete": true}', '{"a": NaN}']
    actual = applied(json_text.is_object, valid + invalid + invalid_edge_cases)
    assert [value for value, is_object in actual.items() if is_object] == valid


def test_json_type_mismatch_does_not_affect_other_fields(applied):
    schema = record(price=DOUBLE, name=TEXT)
    expected = {
        '{"price": "19.5", "name": "lamp"}': {"price": None, "name": "lamp"},
        '{"price": [1, {"name": "x"}], "name": true}': {"price": None, "name": "true"},
        '{"other": 1, "price": 3}': {"price": 3.0, "name": None},
    }
    assert (
        applied(lambda value: json_text.parse_json_object(value, schema), expected)
        == expected
    )


def test_as_one_line_preserves_json_validity(applied):
    expected = {'{\r\n "a": 1\n}': True, '{"a": "broken\nstring"}': False}
    assert not any(
        "\n" in line for line in applied(json_text.as_one_line, expected).values()
    )
    actual = applied(
        lambda value: json_text.is_object(json_text.as_one_line(value)), expected
    )
    assert actual == expected


def test_fingerprint_distinguishes_null_positions(spark):
    pairs = [("x", None), (None, "x"), ("x", ""), ("x", None)]
    df = create_small_df(spark, pairs, "a string, b string")
    assert df.select(fingerprint(["a", "b"])).distinct().count() == 3
