"""The most frequent diagnoses and diagnosis combinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalsheets.codes import FEMALE, MALE
from vitalsheets.functions.dates import age_band
from vitalsheets.functions.diagnoses import extract_category
from vitalsheets.functions.text import wording
from vitalsheets.operators.joins import broadcast_if_small
from vitalsheets.plans.causes import get_shown_causes, get_underlying_codes
from vitalsheets.plans.deaths import deaths
from vitalsheets.sources.extract import Extract
from vitalsheets.workspace import checkpoint

# Hash buckets per possible frequent text. At most one in this many buckets can reach the threshold.
BUCKETS_PER_FREQUENT_WORDING = 64

# Reference query with the exact count of every diagnosis text, used to test the frequent ones.
WORDING_COUNTS_SQL = """
SELECT trim(regexp_replace(lower(disease), ' +', ' ', 'g'), ' ') AS wording, count(*)
FROM causes WHERE wording <> '' GROUP BY wording
"""


def leading_causes(spark: SparkSession, source: str, *, top: int = 10) -> DataFrame:
    """Rank the categories of the underlying causes of death by year, sex and age band."""
    extract = Extract(spark, source)
    strata_cols = ["death_year", "sex", "age_band"]
    counts_df = (
        deaths(extract.cert)
        .where(F.col("sex").isin(FEMALE, MALE))
        .where("date_death IS NOT NULL AND full_years >= 0")
        .withColumn("death_year", F.year("date_death"))
        .withColumn("age_band", age_band(F.col("full_years")))
        .join(get_underlying_codes(extract.death_cause), "cert_id")
        .groupBy(*strata_cols, F.substring("underlying_mkb", 1, 3).alias("category"))
        .agg(F.count("*").alias("deaths"))
    )
    # Each window partition holds one row per category, not per death.
    stratum_window = Window.partitionBy(*strata_cols)
    return counts_df.select(
        *strata_cols,
        F.row_number()
        .over(stratum_window.orderBy(F.desc("deaths"), "category"))
        .alias("rank_no"),
        "category",
        "deaths",
        (F.col("deaths") / F.sum("deaths").over(stratum_window)).alias("proportion"),
    ).where(F.col("rank_no") <= top)


def cause_combinations(
    spark: SparkSession, source: str, *, one_in: int = 1000, at_least: int = 3
) -> DataFrame:
    """Find pairs and triples of categories that often co-occur on a certificate, with their lift.

    An itemset is frequent if it appears on at least ``at_least`` certificates and its support is at
    least 1 / ``one_in``. Certificates with the same categories form one weighted basket. A basket
    holds at most 2,600 categories (a letter and two digits), regardless of the number of cause rows.
    As in the Apriori algorithm, only frequent categories are paired and only frequent pairs extended.
    """
    baskets_df = checkpoint(_count_category_sets(Extract(spark, source)))
    total = baskets_df.agg(F.sum("count")).first()[0] or 0
    is_frequent = F.col("certificates") >= max(at_least, -(-total // one_in))

    def count_frequent(candidates_df: DataFrame, *item_cols: str) -> DataFrame:
        return (
            candidates_df.groupBy(*item_cols)
            .agg(F.sum("count").alias("certificates"))
            .where(is_frequent)
        )

    frequent_items_df = count_frequent(
        baskets_df.withColumn("a", F.explode("basket")), "a"
    )
    pruned_basket = F.array_intersect(
        "basket", frequent_items_df.agg(F.collect_list("a")).scalar()
    )
    candidate_pairs_df = (
        baskets_df.withColumn("basket", pruned_basket)
        .withColumn("a", F.explode("basket"))
        .withColumn("b", F.explode("basket"))
        .where("a < b")
    )
    frequent_pairs_df = checkpoint(count_frequent(candidate_pairs_df, "a", "b"))
    candidate_triples_df = (
        candidate_pairs_df.join(
            broadcast_if_small(frequent_pairs_df), ["a", "b"], "left_semi"
        )
        .withColumn("c", F.explode("basket"))
        .where("b < c")
    )
    itemsets_df = frequent_pairs_df.unionByName(
        count_frequent(candidate_triples_df, "a", "b", "c"), allowMissingColumns=True
    )

    support_entries = F.collect_list(F.struct("a", F.col("certificates") / total))
    item_support = frequent_items_df.agg(F.map_from_entries(support_entries)).scalar()
    expected_support = (
        item_support[F.col("a")]
        * item_support[F.col("b")]
        * F.coalesce(item_support[F.col("c")], F.lit(1))
    )
    return itemsets_df.select(
        F.concat_ws("+", "a", "b", "c").alias("categories"),
        F.when(F.col("c").isNull(), 2).otherwise(3).alias("set_size"),
        "certificates",
        (F.col("certificates") / total / expected_support).alias("lift"),
    )


def approx_frequent_diagnoses(
    spark: SparkSession, source: str, *, one_in: int = 1000
) -> DataFrame:
    """Find the most frequent free-text diagnoses, as candidates for a pick list.

    A normalised text is frequent if it appears in at least one in ``one_in`` cause rows.

    Most texts are rare, so counting them all would shuffle nearly every one. The first pass only
    counts a fixed number of hash buckets. A frequent text always falls in a frequent bucket, so the
    second pass counts only the texts in those few buckets. The resulting counts are exact.
    """
    num_buckets = F.lit(BUCKETS_PER_FREQUENT_WORDING * one_in)
    diagnoses_df = (
        Extract(spark, source)
        .death_cause.where(F.trim("disease") != "")
        .select(wording("disease").alias("wording"))
        .withColumn("bucket", F.pmod(F.xxhash64("wording"), num_buckets))
    )
    bucket_counts_df = checkpoint(diagnoses_df.groupBy("bucket").count())
    total = bucket_counts_df.agg(F.sum("count")).first()[0] or 0
    is_frequent = F.col("count") * one_in >= total
    return (
        diagnoses_df.join(
            broadcast_if_small(bucket_counts_df.where(is_frequent)),
            "bucket",
            "left_semi",
        )
        .groupBy("wording")
        .count()
        .where(is_frequent)
        .withColumnRenamed("count", "estimated_rows")
    )


def _count_category_sets(extract: Extract) -> DataFrame:
    """Return each distinct sorted set of categories with its ``count`` of deaths."""
    return (
        get_shown_causes(extract.death_cause)
        .groupBy("cert_id")
        .agg(
            F.sort_array(F.collect_set(extract_category(F.col("mkb")))).alias("basket")
        )
        .where("size(basket) > 0")
        .join(deaths(extract.cert), "cert_id", "left_semi")
        .groupBy("basket")
        .count()
    )
