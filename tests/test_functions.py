"""Tests for column expressions on hand-picked values. The malformed JSON is synthetic."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starcart.functions import clock, json_text, numbers, text
from starcart.functions.aggregates import lowest
from starcart.schemas import EVENT_OBJECTS, RAW_EVENT
from tests.support import make_df


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases, data_type="string"):
        input_df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
        results = input_df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_order_id_normalizes_numeric_formats(check):
    cases = {
        "3.0100007E7": "30100007",
        "30100007.0": "30100007",
        "0030100007": "30100007",
        "+2.5": "3",
        "0e99": "0",
        "1e37": "1" + "0" * 37,
        "1e38": None,
        "1e2147483647": None,
        "E": None,
        "1.2.3": None,
        "": None,
        "  ": None,
        None: None,
        " 42": " 42",
        "42\n": "42\n",
        "-1.0": "-1.0",
        "(not set)": "(not set)",
    }
    check(text.order_id, cases)
    check(lambda value: text.order_id(text.order_id(value)), cases)


def test_canonical_url(check):
    cases = {
        "https://www.Shop.example/A//?q=/": "shop.example/a",
        "HTTPS://www.shop.example": "https://www.shop.example",
        "www.shop.example/a#Top.": "www.shop.example/a#top.",
        "http://shop.example/a/\\b\nc/": "shop.example/a/",
        "http://shop.example/a/\\": "shop.example/a/\\",
        "shop.example/\n": "shop.example/\n",
        "https://?q": "",
        "": None,
    }
    check(text.canonical_url, cases)


def test_numeric_parsers_accept_only_plain_formats(check):
    invalid_cases = dict.fromkeys(["", "NaN", "1d", "١", "1,5", None])
    check(
        numbers.to_amount,
        {"16.005": Decimal("16.01"), "-.505": Decimal("-0.51"), "1e16": None}
        | invalid_cases,
    )
    check(numbers.to_double, {"1e2": 100.0, "-0.5": -0.5} | invalid_cases)
    check(
        numbers.to_long,
        {"-7": -7, "7.0": None, str(2**63 - 1): 2**63 - 1, str(2**63): None}
        | invalid_cases,
    )


def test_numeric_parsers_handle_arbitrarily_long_exponents(check):
    zero_inputs = ["1e-10000", "-1e-999999999", "0e99999999999999999999"]
    long_mantissa = "0." + "0" * 10_000 + "25e10001"
    check(
        numbers.to_amount,
        dict.fromkeys(zero_inputs, Decimal(0))
        | {long_mantissa: Decimal("2.5"), "1e999999999": None},
    )
    check(numbers.to_double, dict.fromkeys(zero_inputs, 0.0) | {long_mantissa: 2.5})


def test_ratios_round_half_away_from_zero_without_double_rounding(check):
    check(
        lambda numerator: numbers.percent(numerator, F.lit(800)),
        {1: 0.13, -1: -0.13, 0: 0.0, None: None},
        "bigint",
    )
    check(
        lambda denominator: numbers.percent(F.lit(1), denominator),
        {-800: -0.13, 3: 33.33, 0: None},
        "bigint",
    )
    check(
        lambda numerator: numbers.rounded_ratio(numerator, F.lit(1)),
        {10**18: Decimal(10**18)},
        "bigint",
    )
    midpoint = 5 * 10**15
    cases = {midpoint: Decimal("0.01"), midpoint - 1: Decimal(0)}
    check(
        lambda numerator: numbers.rounded_ratio(numerator, F.lit(10**18)),
        cases,
        "bigint",
    )


def test_parse_day_requires_valid_eight_digit_date(check):
    invalid_cases = dict.fromkeys(
        ["20210229", "2021011", "2021-01-01", "20210101 ", "00000101", ""]
    )
    check(clock.parse_day, {"20200229": date(2020, 2, 29)} | invalid_cases)


def test_utc_day_ignores_session_time_zone(check, settings):
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    check(
        clock.utc_day,
        {
            -1: date(1969, 12, 31),
            0: date(1970, 1, 1),
            clock.MICROS_PER_DAY - 1: date(1970, 1, 1),
        },
        "bigint",
    )


def test_parse_objects_requires_single_well_formed_object_array(check):
    rejected = [
        '{"a":1}',
        '[{"a":1}',
        '[{"a":1}] x',
        '[{"a":1}],[]',
        "[{'a':1}]",
        '[{"a":1},null]',
        "[1]",
        "",
        None,
    ]
    cases = {
        ' [{"a":""},{"b":[1]}]\n': [{"a": ""}, {"a": None}],
        "[]": [],
    } | dict.fromkeys(rejected)
    check(lambda value: json_text.parse_objects(value, ["a"]), cases)


def test_json_parsers_reject_envelope_injection(check):
    suffixes = [
        '],"x":[1',
        '],"closed":1} junk',
        '],"closed":true}',
        ',{}],"x":[1',
        "]}",
        '],"body":[{}',
    ]
    check(
        lambda value: json_text.parse_objects(value, ["a"]),
        dict.fromkeys('[{"a":"A"}]' + suffix for suffix in suffixes),
    )
    event = '{"event_name":"x","event_params":[]}'
    check(
        lambda value: json_text.parse_json_as(value, RAW_EVENT),
        dict.fromkeys(event + suffix for suffix in suffixes),
    )


def test_parse_object_preserves_number_formatting(check):
    cases = {
        '{"a": 16.00}': "16.00",
        '{"a" :-1E+2 }': "-1E+2",
        '{"a":81812169.2401530035}': "81812169.2401530035",
        '{"a":":1.50,"}': ":1.50,",
        '{"a":"x\\":1.50}"}': 'x":1.50}',
        '{"a":01.5}': None,
        '{"a"' + " " * 500 + ":16.00}": "16.00",
        '{"a":-0}': "-0",
    }
    check(lambda value: json_text.parse_object(value, ["a"])["a"], cases)


def test_unparseable_field_does_not_affect_other_fields(check):
    cases = {
        '{"revenue": "1.5", "currency": ""}': {"revenue": 1.5, "currency": ""},
        '{"revenue": [], "currency": "USD"}': {"revenue": None, "currency": "USD"},
        '{"revenue": 2, "currency": "U': None,
    }
    check(
        lambda value: json_text.parse_json_as(
            value, EVENT_OBJECTS["user_ltv"].dataType
        ),
        cases,
    )


def generate_corrupted_copies(document, count):
    """Yield `count` copies of the document, each with one or two characters replaced, inserted or removed."""
    rng = random.Random(count)
    for _ in range(count):
        corrupted = document
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(corrupted) + 1)
            corrupted = (
                corrupted[:pos]
                + rng.choice(["", *'{}[]",:\\ \n.0e-n'])
                + corrupted[pos + rng.randrange(2) :]
            )
        yield corrupted


def parse_json_strict(document):
    try:
        return json.loads(document, parse_float=str, parse_int=str)
    except ValueError:
        return None


def test_corrupted_array_parsing_matches_strict_parser(check):
    def get_expected(document):
        value = parse_json_strict(document)
        is_valid = isinstance(value, list) and all(
            isinstance(element, dict) for element in value
        )
        return [{"a": element.get("a")} for element in value] if is_valid else None

    documents = generate_corrupted_copies(
        '[{"a": 1.50, "b": {"c": [1, "x\\n"]}}, {"b": null, "a": "y\\":2.0}"}, {}]',
        4_000,
    )
    check(
        lambda value: json_text.parse_objects(value, ["a"]),
        {doc: get_expected(doc) for doc in documents},
    )


def test_corrupted_event_rejection_matches_strict_parser(check):
    event = '{"geo": {"city": "x"}, "device": "{\\"category\\": 1.5}", "event_params": [{"key": "k"}, 2], "z": [{}]}'
    cases = {
        doc: isinstance(parse_json_strict(doc), dict)
        for doc in generate_corrupted_copies(event, 4_000)
    }
    check(
        lambda value: json_text.parse_json_as(
            value, RAW_EVENT, ["event_params"]
        ).isNotNull(),
        cases,
    )


def test_lowest_returns_minimum_row_with_nulls_last(spark):
    df = make_df(
        spark,
        [(None, "a"), ("\U0001f600", "b"), ("Ａ", None), ("Ａ", "z")],
        "x string, y string",
    )
    assert tuple(df.agg(lowest("x", "y")).first()[0]) == ("Ａ", "z")
