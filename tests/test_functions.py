"""Test the column expressions. All phone numbers, tax IDs and addresses are synthetic."""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from policyloom.functions import dates, text
from policyloom.functions.columns import fingerprint, flag


def apply_to_values(spark, transform, values):
    df = spark.range(1).select(
        F.explode(F.lit(list(values)).cast("array<string>")).alias("value")
    )
    return [row[0] for row in df.select(transform(F.col("value"))).collect()]


def assert_maps_to(spark, transform, expected):
    assert dict(zip(expected, apply_to_values(spark, transform, expected))) == expected


def test_parse_ymd_accepts_only_valid_eight_digit_dates(spark):
    valid = {
        "19800229": date(1980, 2, 29),
        "00010101": date(1, 1, 1),
        "99991231": date(9999, 12, 31),
    }
    invalid = ["0", "99999999", "20210230", "15000229", "00000101", "2021031", None]
    invalid += ["20210301\n", " 20210301", "２0210301"]
    assert_maps_to(spark, dates.parse_ymd, valid | dict.fromkeys(invalid))


def test_parse_short_ymd_maps_two_digit_years_to_2000s(spark):
    expected = {
        "210305": date(2021, 3, 5),
        "990315": date(2099, 3, 15),
        "0": None,
        "50101": None,
        "20210305": None,
    }
    assert_maps_to(spark, dates.parse_short_ymd, expected)


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Apia"])
def test_display_dates_are_formatted_day_first_in_any_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    expected = {
        "20210305": "05/03/2021",
        "20181104": "04/11/2018",
        "20111230": "30/12/2011",
        "09990101": "01/01/0999",
    }
    assert_maps_to(
        spark,
        lambda value: dates.format_display_date(dates.parse_ymd(value)),
        expected | {"0": None},
    )


def test_last_day_of_year_ending_in_99_is_open_ended(spark):
    expected = {
        "9999-12-31": 1,
        "2099-12-31": 1,
        "1999-12-31": 1,
        "2099-12-30": 0,
        "2021-12-31": 0,
        None: 0,
    }
    assert_maps_to(
        spark, lambda value: flag(dates.is_open_ended(value.cast("date"))), expected
    )


def test_month_number_converts_back_to_month_start(spark):
    expected = {"2020-02-29": date(2020, 2, 1), "1969-12-31": date(1969, 12, 1)}
    assert_maps_to(
        spark,
        lambda value: dates.month_start(dates.month_number(value.cast("date"))),
        expected,
    )


def test_short_numeric_codes_are_zero_padded(spark):
    expected = {"4711": "00004711", "123456789": "123456789", "AB123456": "AB123456"}
    assert_maps_to(spark, text.pad_code, expected | dict.fromkeys(["A12", "12 ", None]))


def test_clean_phone_keeps_last_ten_ascii_digits(spark):
    assert_maps_to(
        spark,
        text.clean_phone,
        {"+1 (202) 555-0143": "2025550143", "12-34５": "1234", "n/a": None, None: None},
    )


def test_clean_tax_id_keeps_ascii_letters_and_digits(spark):
    assert_maps_to(
        spark, text.clean_tax_id, {"ab-cd 12.e": "ABCD12E", "ßé1": "1", "--": None}
    )


def test_clean_email_removes_spaces_and_uppercases(spark):
    assert_maps_to(
        spark,
        text.clean_email,
        {" zoé @mail.example": "ZOÉ@MAIL.EXAMPLE", "straße": "STRASSE", "  ": None},
    )


def test_full_name_adds_space_after_non_null_given_name(spark):
    assert_maps_to(
        spark,
        lambda given_name: text.full_name(given_name, F.lit(" Lee ")),
        {" Ann": "Ann Lee", " ": " Lee", None: "Lee"},
    )
    assert_maps_to(
        spark,
        lambda given_name: text.full_name(given_name, F.lit(None)),
        {"Ann": "Ann ", None: None},
    )


def test_fingerprint_distinguishes_null_positions(spark):
    df = spark.sql(
        "VALUES ('a', NULL), (NULL, 'a'), ('a', 'a'), (NULL, NULL) AS t(x, y)"
    )
    assert df.select(fingerprint("x", "y")).distinct().count() == 4


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(max_size=20), min_size=30, max_size=30))
def test_cleaning_is_idempotent(spark, values):
    cleaners = (text.clean_phone, text.clean_tax_id, text.clean_email, text.pad_code)
    idempotence_checks = apply_to_values(
        spark,
        lambda v: F.array(
            *(clean(clean(v)).eqNullSafe(clean(v)) for clean in cleaners)
        ),
        values,
    )
    assert all(map(all, idempotence_checks))


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(r"[0-9]{4}[01][0-9][0-3][0-9]?", fullmatch=True),
        min_size=50,
        max_size=50,
    )
)
def test_parse_ymd_matches_python_date_parsing(spark, values):
    def parse_with_python(value):
        try:
            return (
                date.fromisoformat(value) if re.fullmatch("[0-9]{8}", value) else None
            )
        except ValueError:
            return None

    assert apply_to_values(spark, dates.parse_ymd, values) == [
        parse_with_python(value) for value in values
    ]
