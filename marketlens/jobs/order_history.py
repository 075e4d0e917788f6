"""SCD Type 2 order history: every state of an order, with its validity period.

The table is stored as a base release plus one small release per feed batch. A batch rewrites the
full history of each order it contains, so late-arriving versions are sequenced correctly. No-op
versions are stored too, with a null ``version_no``, because a late-arriving version may land just
before one and turn it into a real change.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.columns import null_as_false
from marketlens.functions.times import time_literal
from marketlens.operators.counting import union_all
from marketlens.operators.joins import join_parent, prefilter_by_keys
from marketlens.operators.ordering import with_row_number_in_group
from marketlens.session import apply_defaults
from marketlens.sources.releases import Release, Releases
from marketlens.sources.schemas import BIGINT, ORDERS, TIME, schema_of
from marketlens.sources.scratch import checkpoint

_BASE = "base"
_BATCH = "batch"
_DATASET = "versions"
_VERSION_SCHEMA = schema_of(
    version_no=BIGINT, valid_from=TIME, valid_to=TIME, update_id=BIGINT
)
_HISTORY_SCHEMA = StructType([*_VERSION_SCHEMA, *ORDERS.schema])


class OrderHistory:
    """Order history in one directory, compacted into a new base every ``max_batches`` batches."""

    def __init__(self, spark: SparkSession, history_dir: str, max_batches: int = 50):
        apply_defaults(spark)
        self._releases = Releases(spark, history_dir)
        self._max_batches = max_batches

    def initialise(self, orders: DataFrame) -> OrderHistory:
        """Seed the table from deduplicated orders with a null ``valid_from``, unless it exists."""
        if self._releases.latest() is None:
            null_cols = {
                field.name: F.lit(None).cast(field.dataType)
                for field in _VERSION_SCHEMA
            }
            self._publish(
                _BASE,
                orders.withColumns(null_cols | {"version_no": F.lit(1).cast(BIGINT)}),
            )
        return self

    def apply(self, updates: DataFrame) -> None:
        """Merge order feed rows into the history. Batches may be out of order or replayed."""
        order_ids = checkpoint(updates.select("order_id").distinct())
        existing = join_parent(
            self._rows(order_ids), order_ids, "order_id", "left_semi"
        )
        incoming = updates.withColumnRenamed("updated_at", "valid_from")
        self._publish(
            _BATCH,
            _build_validity_periods(
                existing.unionByName(incoming, allowMissingColumns=True)
            ),
        )
        if len(self._layers()) > self._max_batches:
            self._publish(_BASE, self._rows())

    def read(self) -> DataFrame:
        """Return one row per order version. ``valid_to`` is exclusive; null bounds are open."""
        key_col, *value_cols = ORDERS.columns
        is_current = F.isnull("valid_to").alias("is_current")
        versions = self._rows().dropna(subset=["version_no"])
        return versions.select(
            key_col, "version_no", "valid_from", "valid_to", is_current, *value_cols
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a point-in-time snapshot of the orders table, on which any report can be rerun."""
        as_of_ts = time_literal(timestamp)
        out_of_range = null_as_false(as_of_ts < F.col("valid_from")) | null_as_false(
            F.col("valid_to") <= as_of_ts
        )
        return self.read().filter(~out_of_range).select(ORDERS.columns)

    def _layers(self) -> Sequence[Release]:
        """Return the batch releases since the latest base, newest first, followed by that base."""
        layers = []
        for release in self._releases.newest_first():
            layers.append(release)
            if release.label == _BASE:
                return layers
        raise FileNotFoundError(
            "the order history was not initialised, or its base is gone"
        )

    def _rows(self, order_ids: DataFrame | None = None) -> DataFrame:
        """Read each order's history from the latest release that contains it.

        ``order_ids`` only prefilters the base, so other orders may still be returned.
        """
        *batches, base = self._layers()
        base_rows = base.read(_DATASET, _HISTORY_SCHEMA)
        if order_ids is not None:
            base_rows = prefilter_by_keys(base_rows, order_ids, "order_id")
        if not batches:
            return base_rows
        batch_rows = union_all(
            batch.read(_DATASET, _HISTORY_SCHEMA).withColumn(
                "layer", F.lit(batch.number)
            )
            for batch in batches
        )
        latest_layers = batch_rows.groupBy("order_id").agg(
            F.max("layer").alias("layer")
        )
        rewritten = join_parent(
            batch_rows, latest_layers, ["order_id", "layer"], "left_semi"
        ).drop("layer")
        return rewritten.unionByName(
            join_parent(base_rows, latest_layers, "order_id", "left_anti")
        )

    def _publish(self, label: str, df: DataFrame) -> None:
        with self._releases.publish(label) as release:
            release.write(_DATASET, df.select(_HISTORY_SCHEMA.names))


def _build_validity_periods(versions: DataFrame) -> DataFrame:
    """Assign ``version_no`` and ``valid_to`` to each version that changes an order's state.

    Adjacent versions are matched by a self-join on row number rather than a window, so a heavily
    skewed order is not processed by a single task.
    """
    state = F.struct(ORDERS.columns[1:])
    deduplicated = versions.groupBy("order_id", "valid_from").agg(
        F.max("update_id").alias("update_id"),
        F.max_by(state, F.struct("update_id")).alias("state"),
    )
    numbered = with_row_number_in_group(
        deduplicated, ["order_id"], ["valid_from"], "place"
    )
    previous = numbered.select("order_id", F.col("place") + 1, "state")
    flagged = checkpoint(
        numbered.join(
            previous.toDF("order_id", "place", "previous"),
            ["order_id", "place"],
            "left",
        )
        .withColumn("is_change", ~F.col("state").eqNullSafe(F.col("previous")))
        .drop("place", "previous")
    )
    changes = flagged.filter("is_change")
    changes = with_row_number_in_group(
        changes, ["order_id"], ["valid_from"], "version_no"
    )
    join_keys = ["order_id", "version_no"]
    end_times = changes.select("order_id", F.col("version_no") - 1, "valid_from").toDF(
        *join_keys, "valid_to"
    )
    return (
        changes.join(end_times, join_keys, "left")
        .unionByName(flagged.filter(~F.col("is_change")), allowMissingColumns=True)
        .select(*_VERSION_SCHEMA.names, "order_id", "state.*")
    )
