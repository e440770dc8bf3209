"""Tests for the column expression helpers."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, struct

from starmart.functions.cells import (
    date_from_serial,
    parse_date,
    parse_id,
    parse_timestamp,
)
from starmart.functions.codes import normalize_code, prefixed_code
from starmart.functions.dates import date_key, date_parts, month_start
from starmart.functions.measures import clip_flag, safe_percent
from starmart.functions.text import (
    first_non_empty,
    full_name,
    null_sentinel,
    split_contact,
    strip_text,
)
from tests.support.cells import reference_parse_id, reference_parse_timestamp
from tests.support.frames import evaluate, make_df, rows_of


def generate_fuzzed_strings(seeds, alphabet, count):
    """Generate strings by randomly replacing, inserting and deleting characters in valid seeds."""
    rng = random.Random(1)
    strings = []
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice([*alphabet, ""])
                + text[pos + rng.randrange(2) :]
            )
        strings.append(text)
    return strings


def assert_maps(spark, expression, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, data_type)))
        == expected
    )


def test_parse_id_handles_format_variants(spark):
    valid = {
        "17": 17,
        "0017": 17,
        "17.5": 17,
        " +17.0\t": 17,
        "-0.9": 0,
        "0" * 40 + "1": 1,
    }
    limits = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), str(2**63): None}
    invalid = dict.fromkeys(
        ["1,204", "12-b", "1e3", "", "17.", ".5", "١٧", "1 7", None]
    )
    assert_maps(spark, parse_id, valid | limits | invalid)


def test_parse_id_returns_null_on_overflow(spark):
    expected = {"2147483647": 2**31 - 1, "2147483648": None}
    assert_maps(spark, lambda column: parse_id(column, "int"), expected)


def test_parse_timestamp_accepts_month_first_and_iso_formats(spark):
    valid = {
        "3/4/2006": datetime(2006, 3, 4),
        "2024-02-29T7:05": datetime(2024, 2, 29, 7, 5),
        " 12/31/2023 23:59:59.000001\n": datetime(2023, 12, 31, 23, 59, 59, 1),
    }
    invalid = [
        "2023-02-30",
        "25/12/2022",
        "44260",
        "",
        "2024-1-05",
        "2024-01-05 24:00",
        None,
    ]
    assert_maps(spark, parse_timestamp, valid | dict.fromkeys(invalid))


def test_parse_date_uses_proleptic_gregorian_calendar_from_year_one(spark):
    expected = {
        "0001-01-01": date.min,
        "10/10/1582": date(1582, 10, 10),
        "0000-12-31": None,
    }
    assert_maps(spark, parse_date, expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_match_python_reference_on_fuzzed_input(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    ids = generate_fuzzed_strings(
        ["17", "-003.50", "9223372036854775807"], "0189+-., \te ٣", 3000
    )
    assert_maps(spark, parse_id, {text: reference_parse_id(text) for text in ids})

    seeds = [
        "2024-02-29",
        "1/31/2021 9:05",
        "12/1/1999T23:59:59.123456",
        "2020-10-10 00:00:00",
    ]
    timestamps = {
        text: reference_parse_timestamp(text)
        for text in generate_fuzzed_strings(seeds, "012369-/:.TZ \n٣", 9000)
    }
    assert_maps(spark, parse_timestamp, timestamps)
    assert_maps(
        spark, parse_date, {text: ts and ts.date() for text, ts in timestamps.items()}
    )


def test_date_from_serial_truncates_time(spark):
    valid = {
        45351.99: date(2024, 2, 29),
        0.0: date(1899, 12, 30),
        -0.5: date(1899, 12, 29),
    }
    invalid = dict.fromkeys([1e300, -1e9, float("inf"), None])
    assert_maps(
        spark, lambda name: date_from_serial(col(name)), valid | invalid, "double"
    )


def test_strip_text_trims_unicode_whitespace(spark):
    inner_spaces = "a" + " " * 200_000 + "b"
    expected = {
        "\t a  b \u3000\n": "a  b",
        " ": "",
        "  ": "",
        "a ": "a",
        inner_spaces: inner_spaces,
    }
    assert_maps(spark, strip_text, expected | {"\u200b": "\u200b", None: None})


def test_split_contact_splits_after_first_word(spark):
    expected = {
        " Ana \tde Luz ": ("Ana", "de Luz"),
        "Solo": (None, "Solo"),
        "  ": (None, None),
        None: (None, None),
    }
    assert_maps(spark, lambda name: struct(*split_contact(name)), expected)


def test_first_non_empty_and_full_name_handle_blanks_and_nulls(spark):
    df = make_df(
        spark, {"a": "string", "b": "string"}, [("", "b"), (None, ""), (" ", "One ")]
    )
    result = df.select(first_non_empty("a", "b"), full_name("a", "b"))
    assert rows_of(result) == [("b", "b"), (None, None), (" ", "One")]


def test_null_sentinel_requires_exact_match(spark):
    assert_maps(spark, null_sentinel, {"nan": None, "NaN": "NaN", "": "", None: None})


def test_code_prefixing_and_normalization(spark):
    assert_maps(
        spark, lambda n: prefixed_code("EX_", n), {3: "EX_3", None: None}, "bigint"
    )
    assert_maps(spark, normalize_code, {"\u200b a\tb c ": "AB C", "\ufeff": ""})


def test_date_attributes_for_sunday_and_null(spark):
    def build_date_struct(column):
        return struct(
            date_key(column), month_start(column), *date_parts(column).values()
        )

    sunday = (20240107, date(2024, 1, 1), 2024, 1, 1, "January", 7, 7, 1)
    assert_maps(
        spark, build_date_struct, {date(2024, 1, 7): sunday, None: (None,) * 9}, "date"
    )


def test_clip_flag_clamps_to_zero_or_one(spark):
    assert_maps(spark, clip_flag, {None: 0, -1: 0, 0: 0, 1: 1, 2: 1}, "int")


def test_safe_percent_rounds_half_to_even(spark):
    ratios = [(part, whole) for whole in (0, 3, 16, 2000) for part in range(whole + 1)]
    ratios.append((15 * 10**11 - 1, 10**15))
    df = make_df(spark, {"part": "bigint", "whole": "bigint"}, ratios)
    actual = rows_of(df.select(safe_percent(df.part, df.whole, 1)))
    expected_tenths = (
        round(Fraction(1000 * part, max(whole, 1))) for part, whole in ratios
    )
    assert actual == [(Decimal(value) / 10,) for value in expected_tenths]


def test_normalize_code_is_unaffected_by_turkish_locale(spark):
    locale_class = spark.sparkContext._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        assert evaluate(spark, normalize_code, ["émile"]) == ["ÉMILE"]
    finally:
        locale_class.setDefault(original_locale)
