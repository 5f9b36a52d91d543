"""Parse onset-to-death intervals entered as a number and a Russian unit: '3 сут', '1,5 года'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalsheets.functions.text import normalise_text

# Minutes per unit, keyed by the prefix of the unit's name.
UNIT_MINUTES = {
    "мин": 1,
    "ч": 60,
    "сут": 1440,
    "д": 1440,
    "нед": 10080,
    "мес": 43200,
    "г": 525600,
    "л": 525600,
}

# An amount with up to this many digits can be multiplied by any unit without overflowing a long.
_SAFE_DIGITS = 12
_EXPONENT_OF_ZERO = -(2**31)

_DURATION = rf"^([0-9]+(?:[.,][0-9]+)?) *({'|'.join(UNIT_MINUTES)})"


def parse_duration_amount(text: Column | str) -> Column:
    """Return a duration's amount as a decimal string, or an empty string if it cannot be parsed."""
    return F.translate(F.regexp_extract(normalise_text(text), _DURATION, 1), ",", ".")


def parse_duration_unit(text: Column | str) -> Column:
    """Return the length of a duration's unit in minutes, or null if it cannot be parsed."""
    minutes_by_unit = F.create_map(
        *(F.lit(item) for pair in UNIT_MINUTES.items() for item in pair)
    )
    return F.try_element_at(
        minutes_by_unit, F.regexp_extract(normalise_text(text), _DURATION, 2)
    )


def to_minute_digits(amount: Column, unit_minutes: Column) -> Column:
    """Return the duration in minutes as an unscaled digit string with the same scale as ``amount``."""
    digits = F.replace(amount, F.lit("."))

    def multiply_digit(acc: Column, digit: Column) -> Column:
        total = digit.try_cast("long") * unit_minutes + acc.carry
        return F.struct(
            F.floor(total / 10).alias("carry"),
            F.concat(total % 10, acc.low).alias("low"),
        )

    digitwise_product = F.aggregate(
        F.reverse(F.split(digits, "")),
        F.struct(F.lit(0).cast("long").alias("carry"), F.lit("").alias("low")),
        multiply_digit,
        lambda acc: F.concat(acc.carry, acc.low),
    )
    native_product = (digits.try_cast("long") * unit_minutes).cast("string")
    return F.when(F.length(digits) <= _SAFE_DIGITS, native_product).otherwise(
        digitwise_product
    )


def to_exact_minutes(amount: Column, digits: Column) -> Column:
    """Encode a duration as a struct that compares exactly, with value 0.``digits`` * 10^``exponent``."""
    point_position = F.instr(amount, ".")
    scale = F.when(point_position > 0, F.length(amount) - point_position).otherwise(0)
    significand = F.ltrim(digits, F.lit("0"))
    magnitude = F.length(significand) - scale
    exponent = F.when(significand == "", _EXPONENT_OF_ZERO).otherwise(magnitude)
    exact_minutes = F.struct(
        exponent.alias("exponent"), F.rtrim(significand, F.lit("0")).alias("digits")
    )
    return F.when(digits.isNotNull(), exact_minutes)


def to_double_minutes(exact_minutes: Column) -> Column:
    """Convert an exact duration to the nearest double."""
    return F.concat(
        F.lit("0."), exact_minutes.digits, F.lit("0E"), exact_minutes.exponent
    ).cast("double")
