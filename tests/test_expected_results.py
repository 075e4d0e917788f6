"""Hand-computed expected results: column names, types, rows and, for reports, row order."""

from decimal import Decimal
from typing import NamedTuple

import pytest

from marketlens.catalog import QUERIES
from marketlens.sources.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from tests.samples import at, five_orders
from tests.support import collect_as_strings, write_tables

TYPE_NAMES = {
    "decimal(20,2)": "money",
    "decimal(12,2)": "amount",
    "decimal(20,4)": "rate",
}


def make_invalid_marketplace():
    """Build synthetic tables with one or two examples of each data quality violation."""
    invalid_order = (
        "o1",
        "c1",
        "lost",
        *map(at, ("02-01", "01-31", "01-31", "01-30", "01-29")),
    )
    return {
        CUSTOMERS: [("c1", "u1", 1, "", "sp")] * 2 + [("c2", None, 10, " ", None)],
        SELLERS: [("s1", 1, "a", "S"), ("s2", 1, "a", "SP")],
        PRODUCTS: [("p1", " "), ("p2", "unknown"), ("p3", "toys")],
        ORDERS: [invalid_order] * 2
        + [("o2", "c2"), ("o3", None, "created", at("02-02T01:02:03.9"))],
        ITEMS: [
            ("o1", 0, "p1", "s1", None, Decimal(-1), Decimal(2)),
            ("o1", 1, "p2", "s1", None, Decimal(11), None),
            ("o2", 1, "p3", "s2", None, None, Decimal(-3)),
            ("gone", 1, "p3", "s2", None, Decimal(1), Decimal(1)),
        ],
        PAYMENTS: [
            *[("o1", 1, "cash", 0, Decimal("12.01"))] * 2,
            ("o3", 1, None, None, Decimal(-2)),
            ("gone", 1, "boleto", 0, None),
        ],
        REVIEWS: [
            ("r1", "o1", 0, None, " "),
            ("r2", "o2", None, None, "text"),
            ("r3", "gone", 5),
        ],
        GEOLOCATION: [(9, Decimal("0.0000001")), (10, Decimal(0))],
    }


def make_tied_sellers_marketplace():
    """Build 22 sellers with one customer each: one with a null price, three tied at the top-20 cutoff."""
    prices = [None, *map(Decimal, range(100, 82, -1)), *[Decimal(5)] * 3]
    ids = [f"{index:02}" for index in range(len(prices))]
    return {
        CUSTOMERS: [(key, key) for key in ids],
        SELLERS: [(key,) for key in ids],
        PRODUCTS: [("p",)],
        ORDERS: [(key, key) for key in ids],
        ITEMS: [(key, 1, "p", key, None, price) for key, price in zip(ids, prices)],
    }


def make_uneven_payments_marketplace():
    """Build payments that split unevenly across items and a seller whose history grows over time."""
    return {
        ORDERS: [
            ("a", None, None, at("01-01"), None, None, at("01-10"), at("01-05")),
            ("b", None, None, at("01-10"), None, None, at("01-02")),
            ("c", None, None, at("01-20")),
        ],
        ITEMS: [
            *(("a", item_id, "p", "s") for item_id in (1, 2, 3)),
            *(("b", price, "p", "s", None, Decimal(price)) for price in (-1, 1, 2)),
            ("c", 1, "p", "s"),
        ],
        PAYMENTS: [
            ("a", 1, "", 1, Decimal("0.05")),
            ("b", 1, "voucher", 1, Decimal(-1)),
        ],
        REVIEWS: [
            ("r1", "a", 1, None, None, None, at("01-09")),
            ("r2", "b", 4, None, None, None, at("01-03")),
            ("r3", "b", 5, None, None, None, at("01-20")),
        ],
    }


class Case(NamedTuple):
    """Expected schema and rows for a query.

    Columns are written as ``name:type``; the type defaults to bigint. Rows are separated by ``|``.
    """

    query: str
    columns: str
    rows: str
    tables: object = five_orders
    is_ordered: bool = False


def ordered_case(*fields):
    return Case(*fields, is_ordered=True)


MARGIN_COLUMNS = (
    "category_name:string revenue:money freight_value:money margin_proxy:money"
)
MONTHLY_COLUMNS = (
    "order_month:date orders customers revenue:money average_order_value:amount"
)
REVIEW_COLUMNS = (
    "category_name:string reviewed_orders average_review_score:amount negative_reviews"
)
PAYMENT_MIX_COLUMNS = "payment_type:string payment_rows orders payment_value:money payment_value_share:rate"
INSTALLMENT_COLUMNS = "payment_installments:int payment_rows orders payment_value:money"
SELLER_COLUMNS = "seller_id:string seller_state:string seller_city:string orders units_sold revenue:money"
BUYER_COLUMNS = (
    "customer_unique_id:string order_count customer_lifetime_value:money"
    " average_order_value:amount average_basket_size:amount clv_rank"
)
FINDINGS_COLUMNS = "constraint_name:string violating_rows"


def test_profiles_use_typed_comparison_and_plain_formatting(spark, tmp_path):
    profiles = collect_as_strings(
        QUERIES["profile_tables"](
            spark, write_tables(tmp_path, make_invalid_marketplace())
        )
    )
    assert len(profiles) == 52
    assert set(profiles) >= {
        "customers customer_city 3 0 3 2     2",
        "customers customer_state 3 1 0 1 sp sp sp 2",
        "geolocation geolocation_zip_code_prefix 2 0 0 2 9 10 9 1",
        "geolocation geolocation_lat 2 0 0 2 0.0000000 0.0000001 0.0000000 1",
        "geolocation geolocation_lng 2 2 0 0 None None None 0",
        "order_items price 4 1 0 3 -1.00 11.00 -1.00 1",
        "market_orders order_purchase_timestamp 4 1 0 2"
        " 2020-02-01 00:00:00 2020-02-02 01:02:03 2020-02-01 00:00:00 2",
    }
