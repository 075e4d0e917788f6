"""Filter orders and items for one or more slices in a single pass."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.dashboard.extracts import aggregate_order_totals
from marketlens.dashboard.facts import Facts
from marketlens.functions.columns import any_of
from marketlens.functions.numbers import sum_money
from marketlens.operators.joins import join_parent

_MONTH = re.compile(r"(?!0000)\d{4}-(0[1-9]|1[0-2])")


@dataclass(frozen=True)
class Slice:
    """A named filter on month range, state and category, where ``None`` means no restriction.

    Months use the ``yyyy-MM`` format and both bounds are inclusive. Reversed bounds are swapped.
    """

    name: str = "all"
    month_from: str | None = None
    month_to: str | None = None
    state: str | None = None
    category: str | None = None

    def __post_init__(self) -> None:
        for month in (self.month_from, self.month_to):
            if month is not None and not _MONTH.fullmatch(month):
                raise ValueError(f"{month!r} is not a month written as yyyy-MM")

    @property
    def months(self) -> tuple[str | None, str | None]:
        """The start and end months, in chronological order."""
        start, end = self.month_from, self.month_to
        return (end, start) if start and end and end < start else (start, end)

    def covers_month(self) -> Column:
        """Return the slice's predicate on ``month``."""
        (start, end), month = self.months, F.col("month")
        meets_lower_bound = F.lit(True) if start is None else month >= start
        return meets_lower_bound if end is None else meets_lower_bound & (month <= end)

    def covers_order(self) -> Column:
        """Return the slice's predicate on ``month`` and ``state``."""
        return self.covers_month() & _matches_filter("state", self.state)

    def covers_item(self) -> Column:
        """Return the slice's predicate on ``category``."""
        return _matches_filter("category", self.category)

    def widened(
        self, ignore_state: bool = False, ignore_category: bool = False
    ) -> Slice:
        """Return a copy of the slice, optionally without its state or category filter."""
        return replace(
            self,
            state=None if ignore_state else self.state,
            category=None if ignore_category else self.category,
        )


def tag_slices(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in ``slice``."""
    slice_names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return df.select(F.explode(slice_names).alias("slice"), "*").filter(
        F.col("slice").isNotNull()
    )


def slice_items(
    facts: Facts,
    slices: Sequence[Slice],
    ignore_state: bool = False,
    ignore_category: bool = False,
) -> DataFrame:
    """Return the items matching each slice's month range, state and category.

    Each item is enriched with its order's ``month`` and ``state``.
    """
    slices = [
        slice_.widened(ignore_state, ignore_category)
        for slice_ in _validate_slices(slices)
    ]
    facts = _prune_facts(facts, slices)
    order_headers = facts.heads.filter(
        any_of(slice_.covers_order() for slice_ in slices)
    )
    items = facts.items.filter(any_of(slice_.covers_item() for slice_ in slices))
    enriched = join_parent(
        items, order_headers.select("order_id", "month", "state"), "order_id"
    )
    conditions = {
        slice_.name: slice_.covers_order() & slice_.covers_item() for slice_ in slices
    }
    return tag_slices(enriched, conditions)


def slice_orders(
    facts: Facts, slices: Sequence[Slice], ignore_state: bool = False
) -> DataFrame:
    """Return the orders in each slice's month range and state with an item in its category.

    ``revenue``, ``freight`` and ``item_count`` are order-level totals, while ``slice_revenue``
    and ``slice_freight`` cover only the items in the slice's category.
    """
    slices = [slice_.widened(ignore_state) for slice_ in _validate_slices(slices)]
    # The second predicate is implied by the first, but can be pushed down below the explode.
    in_slice = F.col("slice").isNotNull() & any_of(
        slice_.covers_order() for slice_ in slices
    )
    return tag_orders(_prune_facts(facts, slices), slices).filter(in_slice)


def tag_orders(facts: Facts, slices: Sequence[Slice]) -> DataFrame:
    """Tag orders as in :func:`slice_orders`, but keep non-matching rows with a null ``slice``."""
    categories = sorted(
        {slice_.category for slice_ in _validate_slices(slices)} - {None}
    )
    subtotal_names = {
        category: f"_part_{index}" for index, category in enumerate(categories)
    }
    subtotals = [
        _category_totals(category).alias(name)
        for category, name in subtotal_names.items()
    ]
    orders = (
        facts.heads_with(aggregate_order_totals(facts.items, *subtotals))
        if subtotals
        else facts.orders
    )

    def to_struct(slice_: Slice) -> Column:
        order_totals = F.struct("revenue", "freight")
        totals = (
            order_totals
            if slice_.category is None
            else F.col(subtotal_names[slice_.category])
        )
        return F.struct(
            F.when(
                slice_.covers_order() & totals["revenue"].isNotNull(), slice_.name
            ).alias("slice"),
            totals["revenue"].alias("slice_revenue"),
            totals["freight"].alias("slice_freight"),
        )

    return orders.select(F.inline(F.array(*map(to_struct, slices))), "*").drop(
        *subtotal_names.values()
    )


def slice_orders_from_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Derive the :func:`slice_orders` result from an existing :func:`slice_items` result."""
    slice_totals = items.groupBy("slice", "order_id").agg(
        sum_money("price").alias("slice_revenue"),
        sum_money("freight").alias("slice_freight"),
    )
    return slice_totals.join(orders, "order_id")


def _prune_facts(facts: Facts, slices: Sequence[Slice]) -> Facts:
    """Restrict fact scans to the month range and states required by the slices."""
    starts, ends = zip(*(slice_.months for slice_ in slices))
    facts = facts.during(
        min(starts) if all(starts) else None, max(ends) if all(ends) else None
    )
    states = {slice_.state for slice_ in slices}
    return facts if None in states else facts.in_states(sorted(states))


def _category_totals(category: str) -> Column:
    """Sum an order's revenue and freight for one category; both are null if no item matches."""
    in_category = _matches_filter("category", category)
    return F.struct(
        sum_money(F.when(in_category, F.col("price"))).alias("revenue"),
        sum_money(F.when(in_category, F.col("freight"))).alias("freight"),
    )


def _matches_filter(column: str, value: str | None) -> Column:
    return F.lit(True) if value is None else F.col(column) == value


def _validate_slices(slices: Sequence[Slice]) -> Sequence[Slice]:
    if not slices or len({slice_.name for slice_ in slices}) < len(slices):
        raise ValueError("give one or more slices, each with a name of its own")
    return slices
