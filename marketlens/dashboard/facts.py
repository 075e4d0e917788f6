"""The panels' input data interface and an implementation backed by the marketplace tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.dashboard import extracts
from marketlens.sources.schemas import CUSTOMERS
from marketlens.sources.tables import Marketplace


class Facts(Protocol):
    """Dashboard data with human-readable months, states and categories.

    Orders, customers and sellers may be keyed by source IDs or encoded indexes. An order appears on
    the dashboard if it has both a header and an item; either DataFrame may contain unmatched rows.
    """

    @property
    def heads(self) -> DataFrame:
        """Order headers: month, state, unique customer, delivery outcome and review score."""

    @property
    def orders(self) -> DataFrame:
        """Order headers that have items, with ``revenue``, ``freight`` and ``item_count``."""

    @property
    def items(self) -> DataFrame:
        """One row per unit, with order, category, seller, price and freight."""

    @property
    def payments(self) -> DataFrame:
        """One row per payment, with order, type and value."""

    @property
    def calendar(self) -> DataFrame:
        """One row per ``month`` in the data's date range."""

    @property
    def sellers(self) -> DataFrame:
        """Lookup from an item's ``seller_id`` to the displayed ``id``, ``state`` and ``city``."""

    def heads_with(self, order_totals: DataFrame) -> DataFrame:
        """Join order headers to per-order totals using a source-specific strategy."""

    def during(self, month_from: str | None, month_to: str | None) -> Facts:
        """Apply a best-effort month filter to reduce work. Orders outside the range may remain."""

    def in_states(self, states: Collection[str]) -> Facts:
        """Apply a best-effort state filter to reduce work. Orders from other states may remain."""


class TableFacts:
    """:class:`Facts` computed directly from the marketplace tables, without an export."""

    def __init__(self, market: Marketplace, unfiltered: Marketplace | None = None):
        self._market = market
        self._unfiltered = unfiltered or market

    @cached_property
    def heads(self) -> DataFrame:
        return extracts.filter_dated_orders(extracts.display_orders(self._market))

    @cached_property
    def orders(self) -> DataFrame:
        return extracts.extract_orders(self._market)

    @cached_property
    def items(self) -> DataFrame:
        return extracts.categorised_items(self._market)

    @cached_property
    def payments(self) -> DataFrame:
        return extracts.display_payments(self._market)

    @cached_property
    def calendar(self) -> DataFrame:
        return extracts.extract_calendar(self._unfiltered)

    @cached_property
    def sellers(self) -> DataFrame:
        return extracts.display_sellers(self._market).withColumn(
            "seller_id", F.col("id")
        )

    def heads_with(self, order_totals: DataFrame) -> DataFrame:
        return extracts.filter_dated_orders(
            extracts.display_orders(self._market, order_totals)
        )

    def during(self, month_from: str | None, month_to: str | None) -> TableFacts:
        bounds = (
            month and date.fromisoformat(f"{month}-01")
            for month in (month_from, month_to)
        )
        return TableFacts(self._market.purchased_between(*bounds), self._unfiltered)

    def in_states(self, states: Collection[str]) -> TableFacts:
        state = F.col("customer_state")
        # A null state is displayed as an empty string, so "" must also match nulls.
        state_filter = state.isin(*states) | (state.isNull() & F.lit("" in states))
        market = self._market.filtered(
            CUSTOMERS, lambda customers: customers.filter(state_filter)
        )
        return TableFacts(market, self._unfiltered)
