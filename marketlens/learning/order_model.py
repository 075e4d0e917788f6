"""A persisted generalised linear model for orders, with target-encoded categorical features.

Seller cardinality is too high for one-hot encoding. Instead, each categorical feature (``trait``),
such as seller or route, is encoded as the average deviation from the global label mean among other
orders in that category. Encodings are stored in a table and joined, so cardinality is not limited.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import ColumnOrName, as_column, or_default
from marketlens.operators.joins import join_parent
from marketlens.sources.releases import Releases
from marketlens.sources.scratch import checkpoint

_CATEGORY_KEY = ["trait", "value"]
_FOLDS = 5
# Smoothing pseudo-count that shrinks the encodings of rare categories towards the global mean.
_SHRINKAGE = 10
_RIDGE = 0.001


@dataclass(frozen=True)
class OrderModel:
    """An order-level GLM, defined by its family and its numeric and categorical features.

    ``orders`` must contain ``order_id``, the input columns of ``features`` and, for training,
    ``label``. ``order_details`` has one or more rows per order, with ``order_id`` and the input
    columns of ``traits``.
    """

    family: str
    features: Callable[[], list[Column]]
    traits: Callable[[], Mapping[str, ColumnOrName]]
    untrained_prediction: float

    def train(
        self, orders: DataFrame, order_details: DataFrame, model_dir: str
    ) -> None:
        """Fit and publish the model. If the label is constant, the model predicts that value."""
        mean, label_varies = orders.agg(
            or_default(F.avg("label"), self.untrained_prediction),
            F.min("label") < F.max("label"),
        ).first()
        fold = F.pmod(F.xxhash64("order_id"), F.lit(_FOLDS)).alias("fold")
        residuals = join_parent(self._traits(order_details), orders, "order_id").select(
            "order_id", *_CATEGORY_KEY, fold, (F.col("label") - mean).alias("excess")
        )
        fold_stats = checkpoint(
            residuals.groupBy(*_CATEGORY_KEY, "fold").agg(
                F.sum("excess").alias("excess"), F.count("*").alias("seen")
            )
        )
        encodings = fold_stats.groupBy(*_CATEGORY_KEY).agg(
            _target_encoding(F.sum("excess"), F.sum("seen"))
        )
        baseline = orders.sparkSession.range(1, numPartitions=1).select(
            F.lit(mean).alias("mean"), F.lit(bool(label_varies)).alias("varies")
        )
        with Releases(orders.sparkSession, model_dir).publish() as release:
            release.write("baseline", baseline)
            release.write("track_records", encodings)
            if label_varies:
                self._fit(orders, residuals, fold_stats).save(
                    release.location("weights", "model")
                )

    def score(
        self, orders: DataFrame, order_details: DataFrame, model_dir: str
    ) -> DataFrame:
        """Add the saved model's ``prediction``. Null and unseen categories fall back to the mean."""
        release = Releases(orders.sparkSession, model_dir).current()
        mean, label_varies = release.read("baseline").first()
        if not label_varies:
            return orders.withColumn("prediction", F.lit(mean))
        categories = join_parent(
            self._traits(order_details), orders.select("order_id"), "order_id"
        )
        encodings = join_parent(
            categories, release.read("track_records"), _CATEGORY_KEY
        )
        model = GeneralizedLinearRegressionModel.load(
            release.location("weights", "model")
        )
        return model.transform(self._with_features(orders, encodings)).drop("features")

    def _fit(
        self, orders: DataFrame, residuals: DataFrame, fold_stats: DataFrame
    ) -> GeneralizedLinearRegressionModel:
        """Fit the GLM on out-of-fold target encodings to prevent target leakage."""
        out_of_fold_sums = (
            F.sum(name).over(Window.partitionBy(*_CATEGORY_KEY)) - F.col(name)
            for name in ("excess", "seen")
        )
        out_of_fold_encodings = fold_stats.select(
            *_CATEGORY_KEY, "fold", _target_encoding(*out_of_fold_sums)
        )
        encodings = join_parent(
            residuals, out_of_fold_encodings, [*_CATEGORY_KEY, "fold"]
        )
        train_df = checkpoint(
            self._with_features(orders, encodings).select("features", "label")
        )
        return GeneralizedLinearRegression(
            family=self.family, regParam=_RIDGE, tol=1e-3
        ).fit(train_df)

    def _traits(self, order_details: DataFrame) -> DataFrame:
        category_structs = (
            F.struct(
                F.lit(name).alias("trait"),
                as_column(value).cast("string").alias("value"),
            )
            for name, value in self.traits().items()
        )
        return order_details.select(
            "order_id", F.inline(F.array(*category_structs))
        ).dropna()

    def _with_features(self, orders: DataFrame, encodings: DataFrame) -> DataFrame:
        encoding_cols = (
            F.when(F.col("trait") == name, F.col("record")) for name in self.traits()
        )
        avg_encodings = encodings.groupBy("order_id").agg(
            F.array(*map(F.avg, encoding_cols)).alias("records")
        )
        feature_cols = [
            *self.features(),
            *(F.col("records")[i] for i in range(len(self.traits()))),
        ]
        vector = array_to_vector(
            F.array(*(or_default(c.cast("double"), 0.0) for c in feature_cols))
        )
        return orders.join(avg_encodings, "order_id", "left").select(
            *orders.columns, vector.alias("features")
        )


def log_scale(amount: ColumnOrName) -> Column:
    """Return ``ln(1 + amount)``, treating negative and null amounts as 0."""
    return F.log1p(F.greatest(as_column(amount).cast("double"), F.lit(0.0)))


def _target_encoding(residual_sum: Column, count: Column) -> Column:
    return (residual_sum / (count + _SHRINKAGE)).alias("record")
