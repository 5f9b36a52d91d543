"""A pseudonymised extract of deaths for sharing with external analysts."""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.functions.dates import age_band
from vitalsheets.operators.joins import with_group_totals
from vitalsheets.plans.causes import get_underlying_codes
from vitalsheets.plans.deaths import deaths
from vitalsheets.sinks.versions import VersionedFolder
from vitalsheets.sources.extract import Extract
from vitalsheets.workspace import resolve_output_folder

_QUASI_IDENTIFIERS = ("sex", "age_band", "code_letter")

# Reference query for the tests: the same extract, with the person id instead of its token.
MASKED_DEATHS_SQL = """
WITH coarse AS (
    SELECT agent, year(date_death) AS death_year, sex, underlying_mkb[1] AS code_letter,
           if(full_years >= 0, least(full_years // 10 * 10, 90), NULL) AS age_band
    FROM deaths LEFT JOIN underlying USING (id))
SELECT agent, death_year, if(masked, NULL, sex), if(masked, NULL, age_band),
       if(masked, NULL, code_letter), masked
FROM (SELECT *, count(*) OVER (PARTITION BY death_year, sex, age_band, code_letter) < 5 AS masked
      FROM coarse)
"""


def pseudonymised_extract(
    spark: SparkSession,
    source: str,
    *,
    secret: str | None = None,
    smallest_group: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Write and return one row per death without names, ID numbers, addresses or exact dates.

    Sex, age band and diagnosis letter are set to null when fewer than ``smallest_group`` deaths in
    a year share that combination. Person ids are replaced with tokens keyed by ``secret``, so
    extracts created with the same secret can be linked. If no secret is given, a random one is
    generated for the run and discarded.
    """
    extract = Extract(spark, source)
    generalised_df = (
        deaths(extract.cert)
        .join(get_underlying_codes(extract.death_cause), "cert_id", "left")
        .select(
            "cert_id",
            "agent",
            F.year("date_death").alias("death_year"),
            "sex",
            age_band(F.col("full_years")).alias("age_band"),
            F.substring("underlying_mkb", 1, 1).alias("code_letter"),
        )
    )
    aggregations = {"masked": F.count("*") < smallest_group}
    flagged_df = with_group_totals(
        generalised_df,
        ["death_year", *_QUASI_IDENTIFIERS],
        aggregations,
        spread_by="cert_id",
    )
    token = person_token(
        F.col("agent"), secrets.token_hex(32) if secret is None else secret
    )
    pseudonymised_df = flagged_df.select(
        token.alias("person_token"),
        "death_year",
        *(
            F.when(~F.col("masked"), F.col(name)).alias(name)
            for name in _QUASI_IDENTIFIERS
        ),
        "masked",
    )
    folder = VersionedFolder(
        spark, resolve_output_folder(spark, output, "pseudonymised")
    )
    with folder.new_version() as version:
        # Sort so that row order within a file does not leak source certificates or masked values.
        return version.write(
            "deaths", pseudonymised_df.sortWithinPartitions(*pseudonymised_df.columns)
        )


def person_token(person_id: Column, secret: str) -> Column:
    """Return the HMAC-SHA256 of a person id.

    The secret is captured in the UDF closure because a literal would expose it in query plans and
    event logs.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()

    @F.pandas_udf("string")
    def compute_hmac(ids: pd.Series) -> pd.Series:
        return ids.map(
            lambda text: hmac.digest(key, text.encode(), "sha256").hex(), "ignore"
        )

    return compute_hmac(person_id.cast("string"))
