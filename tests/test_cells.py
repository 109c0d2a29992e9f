"""Tests for parsing money, dates and timestamps from text. The malformed values are synthetic."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from daybook.functions.dates import (
    MONTH_NAMES,
    day_first_date,
    fiscal_year,
    year_first_timestamp,
)
from daybook.functions.money import digits_money, signed_money
from daybook.operators.cleaning import (
    clean_dates,
    clean_money,
    clean_money_digits,
    clean_timestamps,
    round_money,
)
from tests.support import create_df, settings

MONEY_CASES = {
    "£1,200.00": ("1200.00", "1200.00"),
    "-£1,015.5": ("-1015.50", "1015.50"),
    " £ -3 ": ("-3.00", "3.00"),
    "+.125": ("0.13", "0.13"),
    "-0.005": ("-0.01", "0.01"),
    "7.": ("7.00", "7.00"),
    "0." + "9" * 60: ("1.00", "1.00"),
    "0" * 60 + "1": ("1.00", "1.00"),
    "9999999999999999.99": ("9999999999999999.99", "9999999999999999.99"),
    "9999999999999999.995": (None, None),
    "(£15.00)": (None, "15.00"),
    "−£15": (None, "15.00"),
    "- 15": (None, "15.00"),
    "1e3": (None, "13.00"),
    "5\n": (None, "5.00"),
    "\t5": (None, "5.00"),
    "٣": (None, None),
    "1.2.3": (None, None),
    ".": (None, None),
    "NaN": (None, None),
    "": (None, None),
    None: (None, None),
}

DATE_CASES = {
    "5/7/2015": date(2015, 7, 5),
    " 05.07.15 ": date(2015, 7, 5),
    "5-jUl 15": date(2015, 7, 5),
    "5 September 2015": date(2015, 9, 5),
    "05072015": date(2015, 7, 5),
    "29/2/2016": date(2016, 2, 29),
    "1/1/68": date(2068, 1, 1),
    "1/1/69": date(1969, 1, 1),
    "1/1/0215": date(215, 1, 1),
    "31/12/9999": date(9999, 12, 31),
    **dict.fromkeys(["29/2/2015", "10/25/2015", "2015-11-23", "0/1/2015", "1/1/0000"]),
    **dict.fromkeys(
        ["050715", "5072015", "5Jul2015", "5/72015", "5//7/2015", "5/7/215"]
    ),
    **dict.fromkeys(["005/7/15", "5 Sept 2015", "5 MayMay 2015", "01010000"]),
    **dict.fromkeys(["5/7/2015\n", "5/7/2015 12:00", "٥/7/2015", "", None]),
}


def apply_parser(spark, parser, texts):
    df = create_df(spark, "text string", [(text,) for text in texts]).repartition(1)
    return dict(df.select("text", parser("text")).collect())


def reference_parse_money(text):
    number = text.replace("£", "").replace(",", "").strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]*\.?[0-9]*", number) or not re.search(
        "[0-9]", number
    ):
        return None
    value = Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=99))
    return value if abs(value) < 10**16 else None


def reference_parse_date(text):
    text = text.strip(" ")
    parts = re.split("[-/. ]", text)
    if re.fullmatch("[0-9]{8}", text):
        parts = [text[:2], text[2:4], text[4:]]
    if len(parts) != 3 or not re.fullmatch(
        "[0-9]{1,2} ([0-9]{2}){1,2}", f"{parts[0]} {parts[2]}"
    ):
        return None
    day = int(parts[0])
    month = parts[1].lower()
    year = int(parts[2])
    if len(parts[2]) == 2:
        year += 2000 if year <= 68 else 1900
    for number, name in enumerate(MONTH_NAMES, start=1):
        if month in (name, name[:3], str(number), f"{number:02}"):
            try:
                return date(year, number, day)
            except ValueError:
                return None
    return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_examples_with_and_without_ansi_mode(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        for index, parser in enumerate([signed_money, digits_money]):
            expected = {
                text: amounts[index] and Decimal(amounts[index])
                for text, amounts in MONEY_CASES.items()
            }
            assert apply_parser(spark, parser, MONEY_CASES) == expected
        assert apply_parser(spark, day_first_date, DATE_CASES) == DATE_CASES


@hypothesis_settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_parsers_match_reference_implementations_on_random_input(spark, rng):
    alphabet = "0011559£,.+- e"
    amounts = ["".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(400)]
    assert apply_parser(spark, signed_money, amounts) == {
        text: reference_parse_money(text) for text in amounts
    }

    separators = ["/", "/", "/", "-", ".", " ", "", "_"]
    token_choices = [
        ["", "", " "],
        ["1", "09", "29", "31", "0", "123"],
        separators,
        ["2", "02", "12", "13", "feb", "MAY", "June", "Ju"],
        separators,
        ["2016", "1900", "00", "68", "69", "201", "7015"],
        ["", "", " ", "x"],
    ]
    dates = ["".join(map(rng.choice, token_choices)) for _ in range(800)]
    assert apply_parser(spark, day_first_date, dates) == {
        text: reference_parse_date(text) for text in dates
    }


def test_timestamp_parsing_is_strict_and_ignores_session_time_zone(spark):
    expected = {
        "2017-03-26 01:30:00": datetime(2017, 3, 26, 1, 30),
        **dict.fromkeys(
            ["0000-00-00 00:00:00", "2017-02-30 10:00:00", "2017-03-26 24:00:00"]
        ),
        **dict.fromkeys(
            ["2017-03-26", "2017-3-26 01:30:00", "2017-03-26T01:30:00", None]
        ),
    }
    with settings(spark, {"spark.sql.session.timeZone": "Europe/London"}):
        assert apply_parser(spark, year_first_timestamp, expected) == expected


def test_rejects_legacy_time_parser_policy(spark):
    legacy_policy = settings(spark, {"spark.sql.legacy.timeParserPolicy": "legacy"})
    with legacy_policy, pytest.raises(RuntimeError, match="timeParserPolicy"):
        clean_dates(create_df(spark, "day string", [("5 July 2015",)]), ["day"])


def test_fiscal_year_starts_on_july_first(spark):
    years = apply_parser(
        spark, lambda text: fiscal_year(day_first_date(text)), ["30/6/16", "1/7/16"]
    )
    assert years == {"30/6/16": 2015, "1/7/16": 2016}


def test_typed_columns_are_not_parsed_again(spark):
    row = (Decimal("-2.50"), date(2016, 1, 2), datetime(2016, 1, 2, 3))
    typed_df = create_df(
        spark, "amount decimal(18,2), day date, time timestamp_ntz", [row]
    )
    cleaned_df = clean_timestamps(
        clean_dates(clean_money(typed_df, ["amount"]), ["day"]), ["time"]
    )
    assert cleaned_df.first() == row
    assert clean_money_digits(typed_df, ["amount"]).first().amount == Decimal("2.50")
    assert clean_timestamps(typed_df, ["time"], as_date=True).first().time == date(
        2016, 1, 2
    )


def test_round_money_rounds_half_to_even(spark):
    debts_df = create_df(spark, "owes string", [("0.005",), ("0.015",), ("0.0251",)])
    rounded_df = round_money(clean_money(debts_df, ["owes"], places=4), ["owes"])
    assert [str(row.owes) for row in rounded_df.collect()] == ["0.00", "0.02", "0.03"]
