"""Test column expressions against hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from tests.support import at, settings
from vitalsheets.functions.dates import age_band, age_in_years, to_event_time
from vitalsheets.functions.diagnoses import clean_code
from vitalsheets.functions.durations import (
    to_exact_minutes,
    to_minute_digits,
    to_double_minutes,
    parse_duration_amount,
    parse_duration_unit,
)
from vitalsheets.functions.text import dictionary_key, district, wording
from vitalsheets.operators.frames import create_constant_table


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, dtype="string"):
        df = create_constant_table(
            spark, [(value,) for value in values], f"value {dtype}"
        )
        return dict(df.select("value", column_fn(F.col("value"))).collect())

    return evaluate


def test_age_increments_on_birthday(spark):
    cases = [
        ("1960-01-01 10:00", "2019-12-31 23:59", 59),
        ("1960-01-01 10:00", "2020-01-01 00:00", 60),
        ("2004-02-29", "2020-02-28", 15),
        ("2004-02-29", "2020-02-29", 16),
        ("2004-02-29", "2021-02-28", 16),
        ("2004-02-29", "2021-03-01", 17),
        ("2020-05-05 20:00", "2020-05-05 08:00", 0),
        ("2020-05-06", "2020-05-05", None),
    ]
    rows = [(at(birth_ts), at(death_ts)) for birth_ts, death_ts, _ in cases]
    df = create_constant_table(spark, rows, "born timestamp_ntz, died timestamp_ntz")
    ages = [age for (age,) in df.select(age_in_years("born", "died")).collect()]
    assert ages == [age for _, _, age in cases]


def test_age_bands(apply):
    expected = {-1: None, 0: 0, 9: 0, 10: 10, 89: 80, 104: 90, None: None}
    assert apply(age_band, expected, "int") == expected


def test_event_time_ignores_session_time_zone_dst(spark, apply):
    times = [at("2024-03-31 01:30"), at("2024-03-31 02:30"), at("2024-03-31 03:30")]
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        seconds = apply(
            lambda _: F.unix_seconds(to_event_time("value")), times, "timestamp_ntz"
        )
    assert [seconds[time] - seconds[times[0]] for time in times] == [0, 3600, 7200]


def test_clean_code_fixes_typos(apply):
    # The mistyped codes are synthetic.
    expected = {
        "I21.0": "I21.0",
        " i21,0 ": "I21.0",
        "к70.3": "K70.3",
        "I210": "I21.0",
        "I2101*+": "I21.01",
        "C4A": "C4A",
        "*I21": None,
        "I21.": None,
        "I21.0\n": None,
        "21.0": None,
        " ": None,
    }
    assert apply(clean_code, expected) == expected


def test_durations_are_parsed_to_minutes(apply):
    expected = {
        "3 сут": 4320,
        " 1,5 ГОДА ": 788400,
        "4,1ч": 246,
        "2 мес.": 86400,
        "100000000000000000000 мин": 1e20,
        "10": None,
        "2-3 дня": None,
        None: None,
    }

    def parse_minutes(text):
        amount = parse_duration_amount(text)
        return to_double_minutes(
            to_exact_minutes(
                amount, to_minute_digits(amount, parse_duration_unit(text))
            )
        )

    assert apply(parse_minutes, expected) == expected


def test_dictionary_order_puts_yo_between_ye_and_zhe(apply):
    expected = ["Абв", " еа", "Ея", "ё", "Ёж", "жук", "Яр", "ѐ", "ђ"]
    sort_keys = apply(dictionary_key, expected)
    assert sorted(reversed(expected), key=sort_keys.get) == expected


def test_wording_normalises_only_case_and_spaces(apply):
    expected = {"  Отёк   Лёгких ": "отёк лёгких", "а\t\tб": "а\t\tб", "  ": None}
    assert apply(wording, expected) == expected


def test_district_extracts_text_before_first_comma(apply):
    expected = {
        " Северный , ул. 1, д. 2": "Северный",
        "без запятой": None,
        " , ул. 1": None,
    }
    assert apply(district, expected) == expected
