"""City name normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import join_parent
from marketlens.sources.schemas import CUSTOMERS, SELLERS
from marketlens.sources.tables import Marketplace


def canonical_city_names(market: Marketplace) -> DataFrame:
    """Return ``(city, canonical_city, records)`` for each customer or seller city spelling.

    Spellings match if they differ only in case, accents, Unicode normalization form or whitespace.
    The most frequent spelling is canonical, with ties broken by code point order. Join this mapping
    on ``city`` before grouping by city to avoid splitting one city across several rows.
    """
    cities = (
        market[CUSTOMERS]
        .select("customer_city")
        .union(market[SELLERS].select("seller_city"))
    )
    spellings = (
        cities.toDF("city")
        .groupBy("city")
        .agg(F.count("*").alias("records"))
        .withColumn("tidy", F.trim(F.regexp_replace("city", r"(?U)\s+", " ")))
        .filter(F.col("tidy") != "")
        .withColumn("place", F.collate("tidy", "UNICODE_CI_AI"))
    )
    most_frequent = F.min(F.struct(-F.col("records"), "tidy"))["tidy"]
    canonical_names = spellings.groupBy("place").agg(
        most_frequent.alias("canonical_city")
    )
    return join_parent(spellings, canonical_names, "place").select(
        "city", "canonical_city", "records"
    )
