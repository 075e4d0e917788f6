"""Serve a dashboard view from the dictionary-encoded export."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marketlens.dashboard import panels
from marketlens.dashboard.export import read_dataset
from marketlens.dashboard.facts import Facts
from marketlens.dashboard.slices import Slice, slice_orders_from_items, slice_items
from marketlens.functions.business import PERSON
from marketlens.functions.numbers import MONEY
from marketlens.operators.counting import union_all
from marketlens.operators.joins import join_parent
from marketlens.session import apply_defaults
from marketlens.sources.releases import Release, Releases
from marketlens.sources.scratch import checkpoint

# Row label column for each panel. The KPI panel is a single row and needs no label.
_PANEL_LABEL_COLUMNS = {
    "monthly_series": "month",
    "top_categories": "category",
    "top_states": "state",
    "payment_mix": "payment_type",
    "delivery_reviews": "delivery_bucket",
    "top_sellers": "seller_id",
    "cohort_matrix": "cohort_month",
}


@dataclass(frozen=True, eq=False)
class ExportFacts:
    """:class:`~marketlens.dashboard.facts.Facts` decoded from one export release.

    Orders, customers and sellers keep their integer keys, which are faster to group and join on
    than the original IDs.
    """

    release: Release
    months: Slice = Slice()

    @classmethod
    def read(cls, spark: SparkSession, export_dir: str) -> ExportFacts:
        """Open the current export release in ``export_dir``."""
        apply_defaults(spark)
        return cls(Releases(spark, export_dir).current())

    @cached_property
    def heads(self) -> DataFrame:
        return self.orders.drop("revenue", "freight", "item_count")

    @cached_property
    def orders(self) -> DataFrame:
        orders = self._decode(
            self._read("orders", "revenue", "freight"), "states", "state"
        )
        return join_parent(orders, self.calendar, "month_idx").drop("month_idx")

    @cached_property
    def items(self) -> DataFrame:
        return self._decode(
            self._read("items", "price", "freight"), "categories", "category"
        )

    @cached_property
    def payments(self) -> DataFrame:
        return self._read("payments", "payment_value")

    @cached_property
    def calendar(self) -> DataFrame:
        return self._read("months").select("month_idx", "month")

    @cached_property
    def sellers(self) -> DataFrame:
        return self._read("sellers")

    def heads_with(self, order_totals: DataFrame) -> DataFrame:
        return self.heads.join(order_totals, "order_id")

    def during(self, month_from: str | None, month_to: str | None) -> ExportFacts:
        months = Slice(month_from=month_from, month_to=month_to)
        return self if months == self.months else replace(self, months=months)

    def in_states(self, states: Collection[str]) -> ExportFacts:
        return self

    def _read(self, dataset: str, *money_columns: str) -> DataFrame:
        key_renames = {
            "order_idx": "order_id",
            "customer_idx": PERSON,
            "seller_idx": "seller_id",
        }
        df = read_dataset(self.release, dataset, self.months.covers_month())
        money_casts = {name: F.col(name).cast(MONEY) for name in money_columns}
        return df.withColumnsRenamed(key_renames).withColumns(money_casts)

    def _decode(self, df: DataFrame, dictionary: str, column: str) -> DataFrame:
        join_key = f"{column}_idx"
        return join_parent(
            df, self._read(dictionary).toDF(join_key, column), join_key
        ).drop(join_key)


def compute_panels(facts: Facts, slice_: Slice) -> dict[str, DataFrame]:
    """Compute all eight panels for one slice, filtering its orders and items once for reuse."""
    # A customer's cohort month can precede the slice but never follow it, so bound only the end.
    order_history = facts.during(None, slice_.months[1]).orders
    facts = facts.during(*slice_.months)
    all_state_items = checkpoint(slice_items(facts, [slice_], ignore_state=True))
    items = all_state_items.filter(slice_.covers_order())
    orders = checkpoint(
        slice_orders_from_items(items, facts.orders.filter(slice_.covers_order()))
    )
    orders_with_history = orders.unionByName(order_history, allowMissingColumns=True)
    return {
        "kpis": panels.kpis(orders, [slice_]),
        "monthly_series": panels.monthly_series(orders, facts.calendar, [slice_]),
        "top_categories": panels.top_categories(items),
        "top_states": panels.top_states(all_state_items, amount="price"),
        "payment_mix": panels.payment_mix(orders, facts.payments),
        "delivery_reviews": panels.delivery_reviews(orders),
        "top_sellers": panels.top_sellers(items, facts.sellers),
        "cohort_matrix": panels.cohort_matrix(orders_with_history),
    }


def serve_view(
    spark: SparkSession,
    export_dir: str,
    month_from: str | None = None,
    month_to: str | None = None,
    state: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return all metrics as ``(panel, label, measure, value)``; ``None`` disables a filter."""
    slice_ = Slice("view", month_from, month_to, state, category)
    results = compute_panels(ExportFacts.read(spark, export_dir), slice_)
    return union_all(_unpivot_panel(name, panel) for name, panel in results.items())


def _unpivot_panel(name: str, panel: DataFrame) -> DataFrame:
    label = (
        F.col(_PANEL_LABEL_COLUMNS[name]) if name in _PANEL_LABEL_COLUMNS else F.lit("")
    )
    measures = [
        field.name for field in panel.schema if isinstance(field.dataType, NumericType)
    ]
    return panel.select(
        F.lit(name).alias("panel"),
        label.alias("label"),
        *(F.col(measure).cast("double") for measure in measures),
    ).unpivot(["panel", "label"], measures, "measure", "value")
