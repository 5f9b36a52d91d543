"""Predict the probability of in-hospital death for certificates with no known place of death."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.codes import FEMALE, KNOWN_PLACES, MALE
from vitalsheets.plans.causes import get_chain_causes, build_letter_bitmasks
from vitalsheets.plans.deaths import deaths, places
from vitalsheets.plans.populations import DIED_IN_HOSPITAL
from vitalsheets.sources.extract import Extract
from vitalsheets.workspace import checkpoint, materialize

# ICD-10 letters: neoplasms, circulatory, respiratory, digestive, symptoms, and injuries (S and T).
CAUSE_LETTERS = "CIJKRST"
MAX_AGE = 120


def hospital_death_model(
    spark: SparkSession, source: str, *, penalty: float = 0.0005
) -> DataFrame:
    """Estimate the probability that each death occurred in hospital, from age, sex and causes.

    Fits a logistic regression on deaths with a known place. ``penalty`` is the L2 coefficient: it
    scales the sum of squared weights added to the mean log loss. Identical training examples are
    aggregated into one weighted row, so the fit uses at most 61,952 rows regardless of input size.
    """
    extract = Extract(spark, source)
    labels = (
        places(extract.death_content)
        .where(F.col("dir_place").isin(*KNOWN_PLACES))
        .groupBy("cert_id")
        .agg(F.bool_or(DIED_IN_HOSPITAL.includes()).alias("in_hospital"))
    )
    features_df = materialize(
        deaths(extract.cert)
        .where(
            F.col("sex").isin(FEMALE, MALE) & F.col("full_years").between(0, MAX_AGE)
        )
        .select("cert_id", "full_years", "sex")
        .join(
            build_letter_bitmasks(get_chain_causes(extract.death_cause), CAUSE_LETTERS),
            "cert_id",
            "left",
        )
        .join(labels, "cert_id", "left")
        .fillna({"letter_bits": 0})
    )
    example_counts = checkpoint(
        features_df.dropna(subset=["in_hospital"])
        .groupBy("full_years", "sex", "letter_bits", "in_hospital")
        .count()
    )
    has_both_classes = example_counts.agg(
        F.bool_or("in_hospital") & ~F.bool_and("in_hospital")
    ).first()[0]
    probability = (
        _fit(example_counts, penalty)
        if has_both_classes
        else F.lit(None).cast("double")
    )
    return features_df.select(
        "cert_id", "in_hospital", probability.alias("probability")
    )


def _build_features() -> list[Column]:
    letter_flags = [
        F.getbit("letter_bits", F.lit(bit)) for bit in range(len(CAUSE_LETTERS))
    ]
    return [F.col("full_years") / 100, F.col("sex"), *letter_flags]


def _fit(example_counts: DataFrame, penalty: float) -> Column:
    """Fit the model and return its predicted probability as a column expression."""
    training_df = example_counts.select(
        array_to_vector(F.array(*_build_features())).alias("features"),
        F.col("in_hospital").cast("double").alias("label"),
        "count",
    )
    # MLlib's L2 penalty is regParam / 2 times the sum of squared weights.
    model = LogisticRegression(
        weightCol="count",
        regParam=2 * penalty,
        standardization=False,
        tol=1e-14,
        maxIter=500,
    ).fit(training_df)
    terms = zip(model.coefficients.toArray().tolist(), _build_features(), strict=True)
    logit = sum((weight * feature for weight, feature in terms), F.lit(model.intercept))
    return 1 / (1 + F.exp(-logit))
