"""Logistic regression for the probability of a repeat purchase within a horizon.

Training features are computed as of one horizon before the cutoff, and the label is whether the
customer bought again by the cutoff. Later sales are excluded to prevent data leakage.
"""

from __future__ import annotations

import datetime
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import create_literal_df
from starloom.operators.staging import stage
from starloom.sources.warehouse import Warehouse
from starloom.star import StarSchema

REPEAT_MODEL = "repeat_purchase_model"
HORIZON = datetime.timedelta(days=90)

_FEATURES = {
    "years_silent": "recency_days / 365",
    "log_days_silent": "log1p(recency_days)",
    "log_tenure": "log1p(tenure_days)",
    "log_visits": "log1p(visits)",
    "log_visits_last_quarter": "log1p(visits_last_quarter)",
    "log_visits_last_year": "log1p(visits_last_year)",
    # Expected visits since the last purchase, given the customer's historical visit rate.
    "log_missed_visits": "log1p(recency_days * visits / (tenure_days - recency_days + 30))",
}


@dataclass(frozen=True)
class RepeatModel:
    """The intercept and one weight per feature, on the log-odds scale."""

    intercept: float
    weights: tuple[float, ...]

    def probability(self) -> Column:
        """Return the repeat purchase probability for a row of ``build_customer_features``."""
        terms = (
            F.expr(x) * weight for x, weight in zip(_FEATURES.values(), self.weights)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def save(self, warehouse: Warehouse) -> None:
        """Publish the model as a table with one row per term."""
        columns = {
            "term": ["intercept", *_FEATURES],
            "weight": [self.intercept, *self.weights],
        }
        warehouse.publish_table(
            REPEAT_MODEL, create_literal_df(warehouse.spark, columns)
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> RepeatModel:
        """Load the most recently saved model."""
        weights_by_term = dict(warehouse.read(REPEAT_MODEL).collect())
        return cls(
            weights_by_term["intercept"],
            tuple(weights_by_term[name] for name in _FEATURES),
        )


def get_customer_visits(star: StarSchema) -> DataFrame:
    """Return one row per known customer and purchase date, with the number of ``sales``."""
    return stage(
        star.sales("customer_id", date=["full_date"])
        .groupBy("customer_id", "full_date")
        .agg(F.count("*").alias("sales"))
        .join(star.members("customer"), "customer_id", "left_semi")
    )


def build_customer_features(visits: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Build customer features as of the cutoff, and the ``bought_again`` label for the horizon."""
    age = F.datediff(F.lit(cutoff), "full_date")
    return (
        visits.withColumn("age", age)
        .groupBy("customer_id")
        .agg(
            F.expr("sum(sales) FILTER (WHERE age >= 0) AS past_purchases"),
            F.expr("min(age) FILTER (WHERE age >= 0) AS recency_days"),
            F.expr("max(age) AS tenure_days"),
            F.expr("count_if(age >= 0) AS visits"),
            F.expr("count_if(age BETWEEN 0 AND 90) AS visits_last_quarter"),
            F.expr("count_if(age BETWEEN 0 AND 364) AS visits_last_year"),
            F.expr(f"bool_or(age BETWEEN -{HORIZON.days} AND -1) AS bought_again"),
        )
        .filter("tenure_days >= 0")
    )


def fit_repeat_model(visits: DataFrame, cutoff: datetime.date) -> RepeatModel:
    """Train on visits up to the cutoff. Return an intercept-only model if either class is absent."""
    examples = stage(
        build_customer_features(
            visits.filter(F.col("full_date") <= cutoff), cutoff - HORIZON
        )
    )
    class_counts = examples.selectExpr(
        "count_if(bought_again)", "count_if(NOT bought_again)"
    )
    num_retained, num_churned = class_counts.first()
    if not num_retained or not num_churned:
        return RepeatModel(
            math.log((num_retained + 1) / (num_churned + 1)), (0.0,) * len(_FEATURES)
        )
    training_df = examples.select(
        array_to_vector(F.array(*map(F.expr, _FEATURES.values()))).alias("features"),
        F.col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4, maxIter=50).fit(training_df)
    return RepeatModel(model.intercept, tuple(model.coefficients.toArray().tolist()))
