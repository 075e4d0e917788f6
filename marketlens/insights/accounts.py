"""Identity resolution for accounts that likely belong to one customer and mask repeat purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.business import PERSON
from marketlens.operators.components import connected_components
from marketlens.operators.joins import join_parent
from marketlens.plans.views import customer_orders
from marketlens.sources.schemas import REVIEWS
from marketlens.sources.scratch import checkpoint
from marketlens.sources.tables import Marketplace


def linked_customer_groups(market: Marketplace) -> DataFrame:
    """Return customers linked by shared review IDs, with their group's minimum ID and size.

    Each customer is linked to the review's minimum customer ID rather than to every other customer.
    This produces the same connected components with a linear number of edges.
    """
    order_customers = customer_orders(market).select("order_id", PERSON).dropna()
    shared_reviews = join_parent(_shared_reviews(market), order_customers, "order_id")
    authors = checkpoint(shared_reviews.select("review_id", PERSON).distinct())
    first_authors = authors.groupBy("review_id").agg(
        F.min(PERSON).alias("first_author")
    )
    groups = connected_components(
        join_parent(authors, first_authors, "review_id"), PERSON, "first_author"
    )
    return groups.toDF(PERSON, "group_id", "group_size")


def _shared_reviews(market: Marketplace) -> DataFrame:
    """Return reviews whose ID appears on multiple orders. Only these can link two customers."""
    reviews = market.delivered(REVIEWS).select(*REVIEWS.key)
    is_shared = F.min("order_id") < F.max("order_id")
    shared_ids = (
        reviews.groupBy("review_id")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
    )
    return join_parent(reviews, shared_ids, "review_id", "left_semi")
