"""Column expressions on hand-picked values. The broken JSON and the email address are made up for the tests."""

import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, format_string, lit, md5

from tallylake.functions import json_text, numbers, text, times
from tallylake.functions.binding import with_columns_no_pushdown
from tests.support import parse_timestamp, get_executed_plan, make_df


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases, input_type="string"):
        df = make_df(spark, f"given {input_type}", [(value,) for value in cases])
        assert dict(df.select("given", column_fn(F.col("given"))).collect()) == cases

    return assert_cases


def test_member_as_text(check):
    cases = {
        '{"id": " a\\u00e9\\n"}': " aé\n",
        '{"id": 12}': "12",
        '{"id": true}': "true",
        '{"a": "\\"1.5", "n": -7, "id": 12345678.5}': "12345678.5",
        '{"id": -1e999}': "-1e999",
        '{"id": [100.10, "2.50", 3]}': '[100.10,"2.50",3]',
        '{"id": "v1.10"}': "v1.10",
        '{"id": "null"}': "null",
        '{"id": { "z": 1, "a": [ 2 ] }}': '{"z":1,"a":[2]}',
        ' {\n"id": ""} ': "",
        '{"id": null}': None,
        '{"ID": "a"}': None,
        '{"inner": {"id": "a"}}': None,
        '[{"id": "a"}]': None,
        None: None,
    }
    check(lambda col: json_text.member_as_text(col, "id"), cases)


def test_text_must_be_exactly_one_json_value(check):
    objects = ["{}", ' {"a": [1]}\n']
    non_objects = ["null", "5", '"a"', "[]", "[{}]"]
    malformed = [
        "",
        " ",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}]}",
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
    ]
    malformed += [
        '{"a":"\t"}',
        '{"a": [1',
        '{"skipped": [1,,2], "a": 1}',
        '{"skipped": "\\x", "a": 1}',
        '{}],"x":[{}',
    ]
    malformed += ['{"a":1},{"__end_of_text":true},{"a":2}']
    check(
        json_text.is_json,
        dict.fromkeys(objects + non_objects, True) | dict.fromkeys(malformed, False),
    )
    is_object = dict.fromkeys(objects, True) | dict.fromkeys(
        non_objects + malformed, False
    )
    check(lambda col: json_text.members_as_text(col, "a").isNotNull(), is_object)


@pytest.mark.parametrize("depth", [1, 9, 900])
def test_extract_raw_elements_preserves_text_regardless_of_surrounding_json(
    check, depth
):
    def extract_elements(col):
        parsed = json_text.parse_object(col, {"data": "array<string>"})
        return json_text.extract_raw_elements(col, "data", array_size(parsed["data"]))

    nested = "[ " * depth + '"],"' + "]" * depth
    elements = [
        '{"b": 100.10,\n "a": "\\u00e9😀"}',
        "{}",
        "12345678.5",
        "1e999",
        "-1e-400",
        "1.0049999999999999999",
    ]
    elements += [
        "null",
        '"text"',
        nested,
        '"{\\"a\\": 1}"',
        '"\\\\"',
        '{"data":[1, 2]}',
    ]
    cases = {
        f'{{"data":[{",".join(elements)}]}}': elements,
        f' {{ "x": {{"data": [0]}}, "d\\u0061ta" : [\n{" , ".join(elements)} ], "y": [1, 2] }}\n': elements,
        f'{{"x": {nested}, "data": [ ]}}': [],
        f'{{"x": {nested}, "data": [7]}}': ["7"],
        '{"data": [1': None,
    }
    check(extract_elements, cases)


def test_json_types(check):
    cases = {
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "1e3": "number",
        "false": "boolean",
        "null": "null",
    }
    cases |= {"{}": "object", "[1]": "array", "x": None}
    check(lambda col: json_text.json_type(json_text.parse_value(col)), cases)


def test_prices_are_rounded_once_and_null_when_invalid_or_out_of_range(check):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.0049999999999999999": "1.00",
        "12345678.9": "12345678.90",
        "99999999.994": "99999999.99",
        "1e3": "1000.00",
        "5e-3": "0.01",
        '"+007.125"': "7.13",
    }
    invalid = ["99999999.995", "1e8", "1e999", "true", "[1]", "null"]
    invalid += ['"1e3"', '"1.0E3"', '" 1"', '"1\\n"', '""', '"$1"']

    def parse_price(col):
        json_object = format_string('{"p": %s}', col)
        as_text = json_text.member_as_text(json_object, "p")
        as_variant = json_text.member_as_variant(json_object, "p")
        return numbers.price_from_json(as_text, as_variant)

    check(
        parse_price,
        {raw: Decimal(expected) for raw, expected in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_mean_just_under_half_a_cent_rounds_down(spark):
    amounts = [
        lit(Decimal(amount)).cast(numbers.TOTAL_TYPE)
        for amount in ("100.00", "-0.01", "0.01")
    ]
    means = [
        numbers.mean_to_cents(amount, lit(count))
        for amount, count in zip(amounts, (20_001, 2, 0), strict=True)
    ]
    assert tuple(spark.range(1).select(*means).first()) == (
        Decimal("0.00"),
        Decimal("-0.01"),
        None,
    )


def test_bands_include_their_upper_bound(check):
    cases = {
        -1.0: None,
        0.0: None,
        50.0: "small",
        50.01: "medium",
        200.0: "medium",
        1000.0: "large",
    }
    check(numbers.band, cases | {1000.01: "enterprise", None: None}, "double")


def test_local_timestamp_ignores_offset_and_utc_timestamp_applies_it(check):
    check(
        times.wall_clock,
        {"2023-12-31T23:30:00-05:00": parse_timestamp("2023-12-31 23:30")},
    )
    cases = {
        "2023-12-31T23:30:00-05:00": parse_timestamp("2024-01-01 04:30"),
        "2025-01-01 00:00:00.5+05:45": parse_timestamp("2024-12-31 18:15:00.5"),
        "2025-01-01T00:00:00-00:30": parse_timestamp("2025-01-01 00:30"),
        "2025-03-09T02:30:00Z": parse_timestamp("2025-03-09 02:30"),
        "2024-02-29": parse_timestamp("2024-02-29"),
    }
    invalid = [
        "2025-02-29",
        "2025-01-01T10:00",
        "2025-01-01T10:00:00+24:00",
        "2025-01-01Z",
        "2025-01-01\n",
    ]
    check(times.utc_instant, cases | dict.fromkeys([*invalid, "today", ""]))


def test_iso_text_includes_microseconds_only_when_nonzero(check):
    cases = {
        parse_timestamp("2025-03-09 02:30"): "2025-03-09T02:30:00+00:00",
        parse_timestamp("2025-03-09 02:30:00.25"): "2025-03-09T02:30:00.250000+00:00",
        None: None,
    }
    check(times.iso_text, cases, "timestamp_ntz")


def test_time_arithmetic_rounds_down_including_before_epoch(check):
    cases = {
        parse_timestamp("1969-12-31 23:59:59.9"): parse_timestamp("1969-12-31 23:55")
    }
    check(lambda col: times.window_start(col, 300), cases, "timestamp_ntz")
    start = times.moment(parse_timestamp("2025-03-09 01:00"))
    cases = {
        parse_timestamp("2025-03-09 00:59:59.5"): -1,
        parse_timestamp("2025-03-09 04:00:00.5"): 3 * 3600,
    }
    check(lambda col: times.whole_seconds_between(start, col), cases, "timestamp_ntz")


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    assert spark.range(1).select(
        times.moment(parse_timestamp("2025-06-12T02:00+02:00"))
    ).first()[0] == parse_timestamp("2025-06-12")


def test_key_generation_and_path_parsing(check):
    email = "Änn@example.invalid"
    check(
        text.pseudonym,
        {email: hashlib.sha256(email.encode()).hexdigest()[:16], None: None},
    )
    check(
        text.batch_id_of,
        {
            "a/batch_id=007/batch_id=8/t.json": "007",
            "batch_id=end": "end",
            "manual/t.json": "",
        },
    )
    check(text.label_key, {"  ÜBER   Rave ": "über rave", "a\tb": "a\tb", "  ": None})
    keys = {
        7: "P-20250309-000007",
        12345678: "P-20250309-12345678",
        -1: None,
        None: None,
    }
    check(
        lambda col: text.build_business_key(
            lit("P"), times.moment(parse_timestamp("2025-03-09 02:30")), col
        ),
        keys,
        "bigint",
    )


def test_filter_does_not_reevaluate_no_pushdown_expression(spark):
    df = with_columns_no_pushdown(
        spark.range(3), digest=md5(F.col("id").cast("string"))
    )
    assert (
        get_executed_plan(df.filter("digest > '1' AND digest < 'f'")).count("md5") == 1
    )
