"""Test default reporting periods and parsing of user-supplied dates."""

from datetime import date

import pytest

from vitalsheets.periods import Period, parse_date

FALLBACK = date(2024, 1, 1)


@pytest.mark.parametrize(
    ("run_day", "start", "finish"),
    [
        (date(2024, 12, 16), date(2024, 1, 1), date(2024, 11, 30)),
        (date(2024, 3, 1), date(2024, 1, 1), date(2024, 2, 29)),
        (date(2026, 1, 15), date(2026, 1, 1), date(2025, 12, 31)),
    ],
)
def test_default_period_covers_completed_months_of_year(run_day, start, finish):
    assert Period.default(run_day) == Period(start, finish)


@pytest.mark.parametrize("text", ["01.02.2020", "01-02-2020", "01-02.2020"])
def test_parse_date_accepts_dot_and_hyphen_separators(text):
    assert parse_date(text, FALLBACK) == date(2020, 2, 1)


@pytest.mark.parametrize(
    "text", ["1.2.2020", "2020-02-01", " 01.02.2020", "01.02.1999"]
)
def test_parse_date_warns_and_returns_default_for_malformed_text(text, caplog):
    assert parse_date(text, FALLBACK) == FALLBACK
    assert "DD.MM.YYYY" in caplog.text


@pytest.mark.parametrize(
    "text", ["31.02.2020", "29.02.2023", "01.02.2020 г.", "01.02.2020\n"]
)
def test_parse_date_rejects_invalid_dates_and_trailing_characters(text):
    with pytest.raises(ValueError):
        parse_date(text, FALLBACK)


def test_start_and_finish_are_parsed_independently():
    period = Period.from_texts(None, "10.05.2024", date(2024, 12, 16))
    assert period == Period(date(2024, 1, 1), date(2024, 5, 10))
