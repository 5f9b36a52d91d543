"""Resolve certificate replacement chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.operators.graphs import find_roots
from vitalsheets.operators.joins import hot_keys, skew_join
from vitalsheets.plans.deaths import get_replacements
from vitalsheets.sources.extract import Extract


def replacement_chains(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each certificate to the root of its replacement chain, the first one issued.

    Only certificates that replace another known certificate are included in the iterative
    traversal. A chain that runs into a cycle is flagged as ``looped`` and has a null root.
    """
    cert = Extract(spark, source).cert
    edges = get_replacements(cert).selectExpr("id AS node", "prev_id AS parent")
    known_ids = cert.selectExpr("id AS parent")
    roots = find_roots(
        skew_join(edges, known_ids, ["parent"], hot=hot_keys(edges, "parent"))
    )
    return cert.join(roots, F.col("id") == F.col("node"), "left").selectExpr(
        "id AS cert_id",
        "if(node IS NULL, id, root) AS root_id",
        "if(node IS NULL, 0, int(hops)) AS hops",
        "node IS NOT NULL AND root IS NULL AS looped",
    )
