"""Population-based mortality indicators: standardised rates and life tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalsheets.codes import FEMALE, MALE
from vitalsheets.indicators.areas import with_district
from vitalsheets.operators.frames import union_by_name
from vitalsheets.plans.catalogues import Catalogue
from vitalsheets.plans.causes import get_underlying_codes
from vitalsheets.plans.deaths import deaths
from vitalsheets.plans.groups import DiagnosisGroups
from vitalsheets.sources.extract import Extract

BAND_YEARS = 5
AGE_BANDS = range(0, 90, BAND_YEARS)

# The European standard population of 1976, in percent for each age band.
EUROPEAN_STANDARD = (8, 7, 7, 7, 7, 7, 7, 7, 7, 7, 7, 6, 5, 4, 3, 2, 1, 1)

_STRATUM_COLUMNS = ["report_year", "sex", "age_band"]


def standardised_district_rates(
    spark: SparkSession,
    source: str,
    *,
    band_weights: Sequence[float] = EUROPEAN_STANDARD,
    catalogue: Catalogue | None = None,
) -> DataFrame:
    """Compute age-standardised death rates and mortality ratios by district, year, sex and group.

    Rates are per 100,000 of the standard population given by ``band_weights``. The ratio divides a
    district's observed deaths by those ``expected`` at the pooled rates of all districts. A null
    group means all causes. Age bands without residents are excluded, along with their deaths.
    """
    if len(band_weights) != len(AGE_BANDS):
        raise ValueError(f"give a weight for each of the {len(AGE_BANDS)} age bands")
    extract = Extract(spark, source)
    groups = DiagnosisGroups(extract, catalogue)
    stratum_keys = ["district", *_STRATUM_COLUMNS]
    death_records = with_district(_stratify_deaths(extract.cert), extract.address)
    report_ids_with_all_causes = F.array_append(
        F.coalesce("report_ids", F.array()), F.lit(None).cast("string")
    )
    death_records = death_records.join(
        groups.by_certificate(), "cert_id", "left"
    ).select(
        *stratum_keys,
        "cert_id",
        F.explode(report_ids_with_all_causes).alias("report_id"),
    )
    population = _sum_residents(
        extract.resident.dropna(subset="district"), stratum_keys
    )
    strata = (
        union_by_name([groups.for_each_and_all(population), death_records])
        .groupBy(*stratum_keys, "report_id")
        .agg(F.sum("residents").alias("n"), F.count("cert_id").alias("d"))
        .where("n > 0")
    )

    n = F.col("n")
    d = F.col("d")
    weight = F.col("weight")
    all_districts_window = Window.partitionBy("report_id", *_STRATUM_COLUMNS)
    band_index = (F.col("age_band") / BAND_YEARS).cast("int")
    weighted_strata = strata.withColumns(
        {
            "weight": F.lit(list(map(float, band_weights)))[band_index],
            "expected": n
            * (
                F.sum(d).over(all_districts_window)
                / F.sum(n).over(all_districts_window)
            ),
        }
    )
    scale = F.try_divide(F.lit(100_000), F.sum(weight))
    return weighted_strata.groupBy("district", "report_year", "sex", "report_id").agg(
        F.sum(n).alias("residents"),
        F.sum(d).alias("deaths"),
        (scale * F.sum(weight * d / n)).alias("standardised_rate"),
        (scale * F.sqrt(F.sum(d * (weight / n) ** 2))).alias("standard_error"),
        F.sum("expected").alias("expected"),
        F.try_divide(F.sum(d), F.sum("expected")).alias("mortality_ratio"),
    )


def life_tables(
    spark: SparkSession, source: str, *, catalogue: Catalogue | None = None
) -> DataFrame:
    """Build all-cause and cause-deleted life tables by year and sex.

    Each cause-deleted table excludes the deaths whose underlying code is in one diagnosis group.
    The hazard is assumed constant within an age band. Tables are built only for years and sexes
    with residents in every band. Life expectancy is null if the oldest band has no deaths.
    """
    extract = Extract(spark, source)
    groups = DiagnosisGroups(extract, catalogue)
    death_records = _stratify_deaths(extract.cert)
    death_counts = death_records.groupBy(*_STRATUM_COLUMNS).agg(
        F.count("*").alias("all_deaths")
    )
    strata = _sum_residents(extract.resident, _STRATUM_COLUMNS).join(
        death_counts, _STRATUM_COLUMNS, "left"
    )
    underlying_codes = get_underlying_codes(extract.death_cause).withColumnRenamed(
        "underlying_mkb", "mkb"
    )
    excluded_deaths = groups.of_codes(death_records.join(underlying_codes, "cert_id"))
    remaining_deaths = F.coalesce(F.sum("all_deaths"), F.lit(0)) - F.count("cert_id")
    band = F.struct(
        "age_band", "residents", "deaths", F.expr("deaths / residents AS hazard")
    )
    tables = (
        union_by_name(
            [
                groups.for_each_and_all(strata),
                excluded_deaths.select(*_STRATUM_COLUMNS, "report_id", "cert_id"),
            ]
        )
        .groupBy(*_STRATUM_COLUMNS, "report_id")
        .agg(F.sum("residents").alias("residents"), remaining_deaths.alias("deaths"))
        .where("residents > 0")
        .groupBy("report_year", "sex", F.col("report_id").alias("without_group"))
        .agg(F.sort_array(F.collect_list(band)).alias("bands"))
        .where(F.size("bands") == len(AGE_BANDS))
    )

    def survival_probability(hazard: Column) -> Column:
        return F.exp(-BAND_YEARS * hazard)

    def accumulate_expectancy(next_expectancy: Column, hazard: Column) -> Column:
        years_in_band = F.coalesce(
            F.try_divide(1 - survival_probability(hazard), hazard), F.lit(BAND_YEARS)
        )
        return years_in_band + survival_probability(hazard) * next_expectancy

    hazards = F.col("bands.hazard")
    band_index = F.col("place")
    last_index = len(AGE_BANDS) - 1
    cumulative_survival = F.aggregate(
        F.slice(hazards, 1, band_index),
        F.lit(1.0),
        lambda acc, hazard: acc * survival_probability(hazard),
    )
    remaining_hazards = F.reverse(
        F.slice(hazards, band_index + 1, last_index - band_index)
    )
    life_expectancy = F.aggregate(
        remaining_hazards,
        F.try_divide(F.lit(1.0), hazards[last_index]),
        accumulate_expectancy,
    )
    return tables.select("*", F.posexplode("bands").alias("place", "band")).select(
        "report_year",
        "sex",
        "without_group",
        "band.age_band",
        "band.residents",
        "band.deaths",
        cumulative_survival.alias("surviving"),
        life_expectancy.alias("life_expectancy"),
    )


def _stratify_deaths(cert: DataFrame) -> DataFrame:
    """Return deaths with a known age, adding ``report_year`` and ``age_band``."""
    age = F.col("full_years")
    age_band = F.least(age - age % BAND_YEARS, F.lit(AGE_BANDS[-1]))
    return (
        deaths(cert)
        .where(age >= 0)
        .withColumns({"report_year": F.year("date_death"), "age_band": age_band})
    )


def _sum_residents(resident: DataFrame, keys: list[str]) -> DataFrame:
    is_valid_stratum = F.col("sex").isin(FEMALE, MALE) & F.col("age_band").isin(
        *AGE_BANDS
    )
    valid_counts = resident.where(is_valid_stratum).where(
        "report_year IS NOT NULL AND residents > 0"
    )
    return valid_counts.groupBy(*keys).agg(F.sum("residents").alias("residents"))
