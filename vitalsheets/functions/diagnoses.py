"""Parsing and normalisation of manually entered ICD-10 diagnosis codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Uppercase Cyrillic letters and their Latin homoglyphs.
CYRILLIC_LOOKALIKES = "АВСЕНКМОРТХ"
LATIN_LOOKALIKES = "ABCEHKMOPTX"

VALID_CODE_PATTERN = r"^[A-Z][0-9][0-9A-Z](\.[0-9]{1,2})?\z"


def extract_category(code: Column) -> Column:
    """Return the ICD-10 category (a leading uppercase Latin letter and two digits), or null."""
    return F.when(code.rlike("^[A-Z][0-9]{2}"), F.substring(code, 1, 3))


def clean_code(code: Column) -> Column:
    """Fix common data entry errors in a code, returning null if it is still malformed."""
    cleaned = F.upper(F.replace(code, F.lit(" ")))
    cleaned = F.translate(cleaned, CYRILLIC_LOOKALIKES + ",", LATIN_LOOKALIKES + ".")
    cleaned = F.rtrim(cleaned, F.lit("+*"))
    cleaned = F.regexp_replace(cleaned, r"^([A-Z][0-9]{2})([0-9]{1,2})\z", "$1.$2")
    # Fast path: nearly all codes are already valid and skip the cleanup.
    return F.when(code.rlike(VALID_CODE_PATTERN), code).otherwise(
        F.regexp_substr(cleaned, F.lit(VALID_CODE_PATTERN))
    )
