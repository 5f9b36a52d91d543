"""Normalisation of names and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points that lie between 'е' and 'ё' in Unicode, in order.
_BETWEEN_YE_AND_YO = "жзийклмнопрстуфхцчшщъыьэюяѐ"


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null, since the source system does not distinguish the two."""
    return F.nullif(text, F.lit(""))


def normalise_text(text: Column | str) -> Column:
    """Trim and lowercase text, returning null if it is blank."""
    return F.lower(empty_as_null(F.trim(text)))


def normalise_name(name: Column | str) -> Column:
    """Normalise common data entry variations in a name: case, padding and 'ё' versus 'е'."""
    return F.replace(normalise_text(name), F.lit("ё"), F.lit("е"))


def dictionary_key(name: Column | str) -> Column:
    """Return a sort key whose binary order matches Russian collation, where 'ё' follows 'е'."""
    return F.translate(
        normalise_text(name), "ё" + _BETWEEN_YE_AND_YO, _BETWEEN_YE_AND_YO + "ё"
    )


def wording(text: Column | str) -> Column:
    """Trim and lowercase free text and collapse repeated spaces, returning null if it is blank."""
    return F.regexp_replace(normalise_text(text), " {2,}", " ")


def district(address: Column) -> Column:
    """Extract the district, the part of an address before its first comma, or null if there is none."""
    return F.when(
        address.contains(","), empty_as_null(F.trim(F.substring_index(address, ",", 1)))
    )
