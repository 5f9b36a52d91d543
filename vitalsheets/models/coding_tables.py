"""Decision tables for selecting the underlying cause of death, represented as rule rows.

Each row has a ``rule_id``, a ``relation``, an ``effect``, a ``cause`` and an optional ``result``.
``effect`` and ``cause`` match diagnosis codes by prefix.

- ``ill_defined``, ``trivial``: the effect is an ill-defined or trivial condition.
- ``due_to``: the effect can be due to the cause. ``plausible`` means the same, but can be
  overridden by an ``improbable`` row.
- ``direct``, ``link``, ``specific``: if the effect is selected and the cause is mentioned, assign
  the result code, or the cause if there is no result. The lowest matching id takes precedence.

The built-in tables contain entries from ICD-10, volume 2 (2010), for the diseases that the reports
cover. They are far smaller than those of a national coding system.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from vitalsheets.operators.frames import create_constant_table
from vitalsheets.sources.schemas import get_ddl

# Code sets are space-separated lists of categories, subcodes and blocks.
ANY_CODE = "A00-Z99"

# Symptoms and modes of dying.
ILL_DEFINED = "I46.1 I46.9 I95.9 I99 J96.0 J96.9 P28.5 R00-R94 R96-R99"

# Conditions that are unlikely to cause death.
TRIVIAL = "B07 B35 B85 G43-G44 H00-H04 H10-H57 J00 J30 K00-K03 K07-K09 L20-L25 L60-L75 M20-M21 M65"

# Highly improbable sequences, as (effects, improbable causes, exceptions to those causes).
IMPROBABLE = (
    ("A00-A09 A20-A39 A50-B34", ANY_CODE, "A00-B99"),
    ("C00-C97", ANY_CODE, "B20-B24 C00-C97"),
    ("E10-E14", ANY_CODE, "B25.2 B26.3 C25 E10-E14 E40-E46 K85-K86"),
    ("I00-I09", ANY_CODE, "A38 A40 I00-I09 J02.0 J03"),
    ("I10-I15", "C00-D48", "C64-C65 C73-C75 D35"),
    ("I20 I25", "C00-D48", ""),
    ("I60-I69", "K00-K92", "K70-K76"),
    ("J09-J11", ANY_CODE, "J09-J11"),
    ("Q00-Q99", ANY_CODE, "Q00-Q99"),
    ("V01-X84", ANY_CODE, "G40-G41 V01-Y89"),
)

# Modification rules by relation, as (selected condition, required mention, resulting code).
MODIFICATIONS = {
    "direct": (
        ("A40-A41 J12-J18", "B20-B24 C00-C97", None),
        ("C46", "B20-B24", None),
        ("J18.0 J18.2 J18.8 J18.9 J69", "F01-F03 G20 G30 I60-I69 S72", None),
        ("I26", "I80 S72", None),
        ("I50 I51.9", "I05-I09 I11 I13 I20-I25 I30-I43", None),
        ("J81", "I05-I52 N17-N19", None),
        ("G93.6", "C70-C71 I60-I64 S06", None),
        ("I85 K72 K76.6", "B18 K70 K74", None),
    ),
    "link": (
        ("I10 I70.9", "I20-I25 I60-I69", None),
        ("I10", "I50", "I11.0"),
        ("I10", "N18-N19", "I12.0"),
        ("I11.0", "N18-N19", "I13.2"),
        ("I20 I24-I25", "I21-I22", None),
        ("I65-I66 I67.2", "I60-I64", None),
        ("F10", "K70", None),
        ("F10", "K74", "K70.3"),
        ("K74", "F10", "K70.3"),
    ),
    "specific": (
        ("C80", "C00-C75", None),
        ("E14", "E10-E13", None),
        ("I64", "I60-I63", None),
        ("I67.9", "I60-I66", None),
        ("I38", "I05-I08 I33-I37", None),
        ("J18", "J12-J16", None),
        ("K76.9", "K70-K75", None),
        ("N19", "N17-N18", None),
    ),
}


def build_default_tables(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of rules from the built-in decision tables."""
    entries = [
        ("ill_defined", ILL_DEFINED, None, None),
        ("trivial", TRIVIAL, None, None),
    ]
    entries.append(("plausible", ANY_CODE, ANY_CODE, None))
    for effects, causes, exceptions in IMPROBABLE:
        entries += [
            ("improbable", effects, causes, None),
            ("due_to", effects, exceptions, None),
        ]
    entries += [
        (name, *entry) for name, table in MODIFICATIONS.items() for entry in table
    ]
    rows = [
        (rule_id, relation, effect, cause, result)
        for rule_id, (relation, effects, causes, result) in enumerate(entries)
        for effect, cause in product(
            _get_covering_prefixes(effects),
            [None] if causes is None else _get_covering_prefixes(causes),
        )
    ]
    return create_constant_table(spark, rows, get_ddl("cause_rule"))


def _get_covering_prefixes(codes: str) -> list[str]:
    """Return the minimal list of prefixes (such as ``I``, ``I2``, ``I21``) covering a code set."""
    prefixes = []
    for block in codes.split():
        if "-" not in block:
            prefixes.append(block)
            continue
        current, last = (
            ord(bound[0]) * 100 + int(bound[1:]) for bound in block.split("-")
        )
        while current <= last:
            wildcard_digits = max(
                n
                for n in range(3)
                if current % 10**n == 0 and current + 10**n - 1 <= last
            )
            prefixes.append(
                f"{chr(current // 100)}{current % 100:02d}"[: 3 - wildcard_digits]
            )
            current += 10**wildcard_digits
    return prefixes
