"""Ridge regression of quantity sold on rating and log price, per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.star import StarSchema

RIDGE_PENALTY = 0.01


def fit_quantity_regression(
    star: StarSchema, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit ``quantity = intercept + rating_slope * rating + log_price_slope * ln(price)``.

    The fit minimises the mean squared error plus ``penalty`` times the squared slopes, over the
    sales of rated products with a positive quantity and price. With two features there is a
    closed-form solution in terms of the covariances, so one aggregation fits all categories.
    """
    sales = (
        star.sales("sale_quantity", product=["category", "rating", "price"])
        .filter(
            "sale_quantity > 0 AND product_rating IS NOT NULL AND product_price > 0"
        )
        .selectExpr(
            "product_category",
            "CAST(product_rating AS DOUBLE) AS r",
            "ln(product_price) AS p",
            "CAST(sale_quantity AS DOUBLE) AS q",
        )
    )
    moments = sales.groupBy("product_category").agg(
        F.count("*").alias("sale_count"),
        *(F.avg(name).alias(f"mean_{name}") for name in "rpq"),
        *(
            F.expr(_covariance_sql(*pair)).alias(pair)
            for pair in ("rr", "pp", "qq", "rp", "rq", "pq")
        ),
    )
    determinant = f"((rr + {penalty}) * (pp + {penalty}) - rp * rp)"
    slopes = moments.selectExpr(
        "*",
        f"(rq * (pp + {penalty}) - pq * rp) / {determinant} AS a",
        f"(pq * (rr + {penalty}) - rq * rp) / {determinant} AS b",
    )
    mse_sql = "qq - 2 * (a * rq + b * pq) + a * a * rr + 2 * a * b * rp + b * b * pp"
    return slopes.selectExpr(
        "product_category",
        "sale_count",
        "mean_q - a * mean_r - b * mean_p AS intercept",
        "a AS rating_slope",
        "b AS log_price_slope",
        f"sqrt(greatest({mse_sql}, 0)) AS rmse",
    )


def _covariance_sql(x: str, y: str) -> str:
    """Build covariance SQL that returns exactly 0 for a constant input, avoiding rounding error."""
    return f"IF(min({x}) = max({x}) OR min({y}) = max({y}), 0, covar_pop({x}, {y}))"
