"""Delivery performance by distance between seller and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.business import DELIVERED, PURCHASED
from marketlens.functions.geo import great_circle_km
from marketlens.functions.times import SECONDS_PER_DAY, elapsed_seconds
from marketlens.operators.joins import join_parent
from marketlens.operators.ordering import lower_medians
from marketlens.plans.views import filter_commercial, customer_orders
from marketlens.sources.schemas import GEOLOCATION, ITEMS, SELLERS
from marketlens.sources.scratch import checkpoint
from marketlens.sources.tables import Marketplace

_AXES = ("lat", "lng")


def geocode_prefixes(samples: DataFrame) -> DataFrame:
    """Return ``(prefix, point)`` from distinct coordinates, using medians to resist outliers."""
    coordinates = (
        samples.select(
            "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
        )
        .toDF("prefix", *_AXES)
        .dropna()
        .unpivot("prefix", _AXES, "axis", "degrees")
    )
    degrees = F.col("degrees").cast("double")
    point = F.struct(
        *(F.max(F.when(F.col("axis") == axis, degrees)).alias(axis) for axis in _AXES)
    )
    medians = lower_medians(coordinates, ["prefix", "axis"], "degrees")
    return medians.groupBy("prefix").agg(point.alias("point"))


def delivery_by_distance(market: Marketplace, band_km: int = 250) -> DataFrame:
    """Return the shipment count, mean delivery time and delayed count per distance band.

    A shipment is one seller's part of a delivered order. Shipments whose origin or destination
    cannot be geocoded are grouped under a null band.
    """
    locations = checkpoint(geocode_prefixes(market[GEOLOCATION]))

    def join_location(df: DataFrame, prefix_col: str, point_col: str) -> DataFrame:
        return join_parent(
            df, locations.toDF(prefix_col, point_col), prefix_col, "left"
        )

    delivered = filter_commercial(customer_orders(market)).dropna(
        subset=[PURCHASED, DELIVERED]
    )
    orders = join_location(delivered, "customer_zip_code_prefix", "destination")
    sellers = join_location(market[SELLERS], "seller_zip_code_prefix", "origin")
    shipments = market.delivered(ITEMS).select("order_id", "seller_id").distinct()
    shipments = join_parent(
        join_parent(shipments, sellers, "seller_id"), orders, "order_id"
    )

    distance = great_circle_km(F.col("origin"), F.col("destination"))
    band = (F.floor(distance / band_km) * band_km).cast("int")
    total_seconds = F.sum(elapsed_seconds(PURCHASED, DELIVERED)).cast("double")
    return shipments.groupBy(band.alias("band_km")).agg(
        F.count("*").alias("shipments"),
        (total_seconds / SECONDS_PER_DAY / F.count("*")).alias("average_delivery_days"),
        F.count_if("is_delayed").alias("delayed_shipments"),
    )
