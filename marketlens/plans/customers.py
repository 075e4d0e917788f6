"""Customer reports: repeat purchases, lifetime value, cohort retention and basket size.

``orders`` is the order summary view and ``persons`` is the customer metrics view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.business import PERSON
from marketlens.functions.numbers import mean, rate
from marketlens.functions.times import months_apart
from marketlens.operators.ordering import top_n_ranked
from marketlens.plans.views import filter_commercial

LIFETIME_VALUE = "customer_lifetime_value"


def repeat_customer_summary(persons: DataFrame) -> DataFrame:
    """Return a one-row summary of repeat customers and customer lifetime value."""
    repeat_count = F.count_if(F.col("order_count") > 1)
    return persons.agg(
        F.count("*").alias("customers"),
        repeat_count.alias("repeat_customers"),
        rate(repeat_count, F.count("*")).alias("repeat_customer_rate"),
        mean(LIFETIME_VALUE).alias("average_clv"),
        F.max(LIFETIME_VALUE).alias("max_clv"),
    )


def top_customers(persons: DataFrame, limit: int = 20) -> DataFrame:
    """Return the customers with the highest lifetime value."""
    metrics = persons.drop("first_order_at", "last_order_at")
    return top_n_ranked(metrics, limit, LIFETIME_VALUE, PERSON, "clv_rank")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention rates for cohorts defined by the month of first purchase."""
    # collect_set is bounded by the number of calendar months, regardless of order count.
    customer_months = (
        filter_commercial(orders)
        .dropna(subset=[PERSON, "order_month"])
        .groupBy(PERSON)
        .agg(F.collect_set("order_month").alias("months"))
    )
    cohort_activity = (
        customer_months.select(
            F.array_min("months").alias("cohort_month"), F.explode("months").alias("m")
        )
        .groupBy(
            "cohort_month", months_apart("cohort_month", "m").alias("month_number")
        )
        .agg(F.count("*").alias("active_customers"))
    )
    # Every customer is active in their first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        cohort_activity.select(
            "cohort_month",
            "month_number",
            cohort_size.alias("cohort_customers"),
            "active_customers",
        )
        .withColumn("retention_rate", rate("active_customers", "cohort_customers"))
        .orderBy("cohort_month", "month_number")
    )


def monthly_basket_size(orders: DataFrame) -> DataFrame:
    """Compute average units and distinct products per order by month. Empty orders count as 0."""
    return (
        filter_commercial(orders)
        .groupBy("order_month")
        .agg(
            mean("items_count").alias("average_basket_size"),
            mean("distinct_products").alias("average_distinct_products"),
        )
        .orderBy(F.asc_nulls_last("order_month"))
    )
