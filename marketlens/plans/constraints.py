"""Definitions and validation of the 24 table constraints.

Violations are counted on the source rows, including duplicates, and returned as
``(constraint_name, violating_rows)`` with one row per constraint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.business import order_date_violations
from marketlens.functions.columns import any_of, null_as_false
from marketlens.operators import counting
from marketlens.operators.joins import flag_parent_exists, prefilter_by_keys
from marketlens.plans.cleaning import backfill_categories, fill_blank_category
from marketlens.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Table,
)
from marketlens.sources.scratch import checkpoint
from marketlens.sources.tables import Marketplace

# Allowed order statuses, payment types and state code format.
ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)
PAYMENT_TYPES = ("boleto", "credit_card", "debit_card", "voucher", "not_defined")
STATE_CODE_PATTERN = r"\A[A-Z]{2}\z"


@dataclass(frozen=True)
class PrimaryKey:
    """Constraint requiring the table's key to be unique and contain no nulls."""

    name: str
    table: Table


@dataclass(frozen=True)
class ForeignKey:
    """Constraint requiring every non-null foreign key to exist in the parent table."""

    name: str
    table: Table
    parent: Table

    @property
    def column(self) -> str:
        return self.parent.key[0]


@dataclass(frozen=True)
class Check:
    """Row-level constraint that is violated when ``fault`` evaluates to true. Null results pass."""

    name: str
    table: Table
    fault: Callable[[], Column]
    new_rows_only: bool = False

    def is_violated(self) -> Column:
        return null_as_false(self.fault())


class ConstraintViolation(Exception):
    """Raised by strict validation; ``violations`` maps constraint names to row counts."""

    def __init__(self, violations: dict[str, int]):
        details = ", ".join(
            f"{name} ({count} rows)" for name, count in sorted(violations.items())
        )
        super().__init__(f"violated constraints: {details}")
        self.violations = violations


def _is_invalid_state(column: str) -> Callable[[], Column]:
    return lambda: ~F.col(column).rlike(STATE_CODE_PATTERN)


def _is_not_in(column: str, allowed: Iterable[object]) -> Callable[[], Column]:
    return lambda: ~F.col(column).isin(*allowed)


def _is_below_minimum(**minimums: int) -> Callable[[], Column]:
    return lambda: any_of(
        F.col(column) < minimum for column, minimum in minimums.items()
    )


PRIMARY_KEYS = (
    PrimaryKey("pk_customers", CUSTOMERS),
    PrimaryKey("pk_sellers", SELLERS),
    PrimaryKey("pk_product_categories", CATEGORIES),
    PrimaryKey("pk_products", PRODUCTS),
    ORDER_KEY := PrimaryKey("pk_orders", ORDERS),
    PrimaryKey("pk_order_items", ITEMS),
    PrimaryKey("pk_order_payments", PAYMENTS),
    PrimaryKey("pk_order_reviews", REVIEWS),
    PrimaryKey("pk_geolocation", GEOLOCATION),
)
FOREIGN_KEYS = (
    ForeignKey("fk_products_category", PRODUCTS, CATEGORIES),
    ORDER_CUSTOMER := ForeignKey("fk_orders_customer", ORDERS, CUSTOMERS),
    ForeignKey("fk_order_items_order", ITEMS, ORDERS),
    ForeignKey("fk_order_items_product", ITEMS, PRODUCTS),
    ForeignKey("fk_order_items_seller", ITEMS, SELLERS),
    ForeignKey("fk_order_payments_order", PAYMENTS, ORDERS),
    ForeignKey("fk_order_reviews_order", REVIEWS, ORDERS),
)
STATE_CHECKS = (
    Check("chk_customers_state", CUSTOMERS, _is_invalid_state("customer_state")),
    Check("chk_sellers_state", SELLERS, _is_invalid_state("seller_state")),
)
DOMAIN_CHECKS = (
    ORDER_STATUS := Check(
        "chk_orders_status", ORDERS, _is_not_in("order_status", ORDER_STATUSES)
    ),
    Check(
        "chk_order_payments_type", PAYMENTS, _is_not_in("payment_type", PAYMENT_TYPES)
    ),
)
RANGE_CHECKS = (
    Check(
        "chk_order_items_values",
        ITEMS,
        _is_below_minimum(order_item_id=1, price=0, freight_value=0),
    ),
    Check(
        "chk_order_payments_values",
        PAYMENTS,
        _is_below_minimum(
            payment_sequential=1, payment_installments=0, payment_value=0
        ),
    ),
    Check("chk_order_reviews_score", REVIEWS, _is_not_in("review_score", range(1, 6))),
)
# Historical data has invalid dates that cannot be corrected, so enforce this on new orders only.
ORDER_DATES = Check(
    "chk_orders_basic_dates",
    ORDERS,
    lambda: any_of(order_date_violations().values()),
    new_rows_only=True,
)
CHECKS = (*STATE_CHECKS, *DOMAIN_CHECKS, *RANGE_CHECKS, ORDER_DATES)


def validate_primary_keys(market: Marketplace, strict: bool = False) -> DataFrame:
    """Count the rows with a null key column or a duplicate key, including every occurrence."""
    return _build_findings(
        (_count_primary_key_violations(market, pk) for pk in PRIMARY_KEYS), strict
    )


def validate_foreign_keys(market: Marketplace, strict: bool = False) -> DataFrame:
    """Count the rows that reference a missing parent. Categories are checked after cleaning."""
    products = fill_blank_category(market.delivered(PRODUCTS))
    categories = backfill_categories(market[CATEGORIES], products)
    cleaned = market.replacing(
        {PRODUCTS: products, CATEGORIES: categories}, distinct=False
    )
    parents = dict.fromkeys(fk.parent for fk in FOREIGN_KEYS)
    return _build_findings(
        (_count_foreign_key_violations(cleaned, parent) for parent in parents), strict
    )


def validate_value_checks(
    market: Marketplace, checks: Sequence[Check] = CHECKS, strict: bool = False
) -> DataFrame:
    """Count the rows that fail each check, in one scan per table."""
    conditions_by_table: dict[Table, dict[str, Column]] = {}
    for check in checks:
        conditions_by_table.setdefault(check.table, {})[
            check.name
        ] = check.is_violated()
    counts = (
        counting.count_matches(market.delivered(table), conditions)
        for table, conditions in conditions_by_table.items()
    )
    return _build_findings(counts, strict)


def validate_order_dates(orders: DataFrame) -> DataFrame:
    """Return orders with invalid dates and a flag per violation. ``orders`` may have duplicates."""
    conditions = order_date_violations()
    flagged_df = orders.select(
        "order_id", *(cond.alias(name) for name, cond in conditions.items())
    )
    return flagged_df.filter(any_of(map(F.col, conditions))).distinct()


def with_violation_flags(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the flags ``bad_dates``, ``bad_status`` and ``unknown_customer`` to new order rows."""
    key = ORDER_CUSTOMER.column
    return flag_parent_exists(
        orders, prefilter_by_keys(customers, orders, key), key, "_known"
    ).select(
        *orders.columns,
        ORDER_DATES.is_violated().alias("bad_dates"),
        ORDER_STATUS.is_violated().alias("bad_status"),
        (F.col(key).isNotNull() & ~F.col("_known")).alias("unknown_customer"),
    )


def enforce_constraints(findings: DataFrame) -> None:
    """Raise if the per-constraint findings show violations, ignoring ``new_rows_only`` checks."""
    exempt = {check.name for check in CHECKS if check.new_rows_only}
    violations = {
        name: count
        for name, count in findings.collect()
        if count and name not in exempt
    }
    if violations:
        raise ConstraintViolation(violations)


def _count_primary_key_violations(market: Marketplace, pk: PrimaryKey) -> DataFrame:
    df = market.delivered(pk.table)
    key_cols = pk.table.key
    if not set(key_cols) <= set(df.columns):
        # The load has not generated this surrogate key yet, so there can be no violations.
        return counting.count_matches(df, {pk.name: F.lit(False)})
    is_invalid = (F.col("rows") > 1) | any_of(F.col(name).isNull() for name in key_cols)
    invalid_keys = counting.count_rows_per_key(df, key_cols).filter(is_invalid)
    return counting.aggregate_named_counts(invalid_keys, {pk.name: F.sum("rows")})


def _count_foreign_key_violations(market: Marketplace, parent: Table) -> DataFrame:
    """Count the violations of each foreign key that references ``parent``."""
    children = {
        fk.name: market.delivered(fk.table).dropna(subset=[fk.column])
        for fk in FOREIGN_KEYS
        if fk.parent is parent
    }
    return counting.count_unmatched(children, market.delivered(parent), parent.key[0])


def _build_findings(counts: Iterable[DataFrame], strict: bool) -> DataFrame:
    findings = counting.union_all(counts).toDF("constraint_name", "violating_rows")
    if strict:
        findings = checkpoint(findings)
        enforce_constraints(findings)
    return findings
