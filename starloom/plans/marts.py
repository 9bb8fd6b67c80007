"""Data marts for sales by product, customer, month, store, supplier and seller, and product quality.

A member's id determines its attributes, so the fact table is aggregated by id before joining
the attributes. Partial aggregation then reduces hot keys, such as a best seller or the walk-in
customer, to one row per task before any shuffle. Ranks use the exact sums, before casting to double.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import ranking_order, mean_amount, money_sum
from starloom.operators.lookup import join_lookup_tables
from starloom.operators.numbering import number_rows, number_staged
from starloom.operators.staging import stage
from starloom.plans.correlation import (
    pooled_moments,
    quantity_moments,
    rating_correlation,
)
from starloom.schemas import (
    CUSTOMER_MART,
    PRODUCT_MART,
    QUALITY_MART,
    SELLER,
    SELLER_MART,
    STAR_TABLES,
    STORE_MART,
    SUPPLIER_MART,
    TIME_MART,
    Mart,
    conform_to_schema,
)
from starloom.star import StarSchema

MART_INPUTS = tuple(table for table in STAR_TABLES if table != SELLER.table)

RowNumberFn = Callable[[DataFrame, Sequence[Column], str], DataFrame]


def get_mart_builders(
    star: StarSchema, ranked: bool = True
) -> dict[Mart, Callable[[], DataFrame]]:
    """Return a builder for each mart in a refresh. The two product marts share one fact table scan.

    If ``ranked`` is false, every rank is 1, which skips the sort for checks that do not need ranks.
    """
    products = stage(compute_product_totals(star))
    product_rank_fn, joined_rank_fn = (
        (number_rows, number_staged) if ranked else (_with_constant_rank,) * 2
    )
    return {
        PRODUCT_MART: partial(sales_by_product, products, product_rank_fn),
        CUSTOMER_MART: partial(sales_by_customer, star, joined_rank_fn),
        TIME_MART: partial(sales_by_time, star),
        STORE_MART: partial(sales_by_store, star, joined_rank_fn),
        SUPPLIER_MART: partial(sales_by_supplier, star, joined_rank_fn),
        QUALITY_MART: partial(product_quality, products, product_rank_fn),
    }


def compute_product_totals(star: StarSchema) -> DataFrame:
    """Return sales totals and attributes for each known product with at least one sale."""
    totals_df = star.fact.groupBy("product_id").agg(
        F.count("*").alias("total_sales"),
        money_sum().alias("total_revenue"),
        *quantity_moments(),
    )
    products_df = star.members(
        "product", "name", "category", "brand", "price", "rating", "reviews"
    )
    return totals_df.join(products_df, "product_id")


def sales_by_product(
    products: DataFrame, number: RowNumberFn = number_staged
) -> DataFrame:
    """Build the product mart from the output of ``compute_product_totals``.

    Attributes are constant across a product's sales, so each average is the attribute itself.
    """
    metrics_df = products.withColumnsRenamed(
        {
            "quantity": "total_quantity_sold",
            "product_price": "avg_price",
            "product_rating": "avg_rating",
            "product_reviews": "avg_reviews",
        }
    )
    return _build_ranked_mart(metrics_df, PRODUCT_MART, "product", number)


def sales_by_customer(
    star: StarSchema, number: RowNumberFn = number_staged
) -> DataFrame:
    """Build the customer mart: purchase count, total spend, average order value and rank."""
    totals_df = star.fact.groupBy("customer_id").agg(
        F.count("*").alias("total_purchases"),
        money_sum().alias("total_spent"),
        F.avg("sale_total_price").alias("avg_check"),
    )
    customers_df = star.members(
        "customer", "first_name", "last_name", "email", "country", "age"
    )
    named_customers_df = customers_df.withColumn(
        "customer_name", _full_name("customer")
    )
    metrics_df = totals_df.join(named_customers_df, "customer_id")
    return _build_ranked_mart(
        metrics_df, CUSTOMER_MART, "customer", number, "total_spent"
    )


def sales_by_time(star: StarSchema) -> DataFrame:
    """Build the time mart: sales count, revenue and average order size and value per month."""
    month_columns = ("year", "month", "month_name", "quarter")
    metrics_df = (
        star.sales("sale_quantity", "sale_total_price", date=month_columns)
        .groupBy(*month_columns)
        .agg(
            F.count("*").alias("total_sales"),
            money_sum().alias("total_revenue"),
            F.avg("sale_quantity").alias("avg_order_size"),
            F.avg("sale_total_price").alias("avg_order_value"),
        )
    )
    return conform_to_schema(metrics_df, TIME_MART.columns)


def sales_by_store(star: StarSchema, number: RowNumberFn = number_staged) -> DataFrame:
    """Build the store mart: sales count, revenue, average order value and rank."""
    totals_df = star.fact.groupBy("store_id").agg(
        F.count("*").alias("total_sales"),
        money_sum().alias("total_revenue"),
        F.avg("sale_total_price").alias("avg_check"),
    )
    stores_df = star.members("store", "name", "city", "country")
    return _build_ranked_mart(
        totals_df.join(stores_df, "store_id"), STORE_MART, "store", number
    )


def sales_by_supplier(
    star: StarSchema, number: RowNumberFn = number_staged
) -> DataFrame:
    """Build the supplier mart from sales of known products. The average price weights sales equally."""
    totals_df = (
        star.sales(
            "supplier_id", "sale_quantity", "sale_total_price", product=["price"]
        )
        .groupBy("supplier_id")
        .agg(
            F.sum("sale_quantity").alias("total_products_sold"),
            money_sum().alias("total_revenue"),
            F.avg("product_price").alias("avg_product_price"),
        )
    )
    suppliers_df = star.members("supplier", "name", "country")
    return _build_ranked_mart(
        totals_df.join(suppliers_df, "supplier_id"), SUPPLIER_MART, "supplier", number
    )


def sales_by_seller(star: StarSchema) -> DataFrame:
    """Build the seller mart: sales count, distinct customers, revenue, average order value and rank."""
    totals_df = star.fact.groupBy("seller_id").agg(
        F.count("*").alias("total_sales"),
        F.count_distinct("customer_id").alias("customer_count"),
        money_sum().alias("total_revenue"),
        mean_amount(money_sum(), F.count("sale_total_price")).alias("avg_check"),
    )
    sellers_df = star.members("seller", "first_name", "last_name", "country")
    named_sellers_df = sellers_df.withColumn("seller_name", _full_name("seller"))
    return _build_ranked_mart(
        totals_df.join(named_sellers_df, "seller_id"),
        SELLER_MART,
        "seller",
        number_staged,
    )


def product_quality(
    products: DataFrame, number: RowNumberFn = number_staged
) -> DataFrame:
    """Build the quality mart from ``compute_product_totals`` output, counting reviews once per sale.

    Both rating ranks come from a single sort. Ties are broken by product id in both rankings,
    so the worst-first rank is the number of products with a lower rating plus the product's
    position among those with the same rating.
    """
    ranked_df = number(products, ranking_order("product_rating", "product_id"), "best")
    # Wrap the rating in a struct to make the lookup join null-safe.
    ranked_df = ranked_df.withColumn("rating", F.struct("product_rating"))
    rating_stats_df = stage(
        ranked_df.groupBy("rating", "product_rating").agg(
            F.min("best").alias("first_equal"),
            F.max("best").alias("last_equal"),
            *pooled_moments(),
        )
    )
    rank_bounds_df = rating_stats_df.select("rating", "first_equal", "last_equal")
    lower_rated_count = rating_stats_df.agg(F.max("last_equal")).scalar() - F.col(
        "last_equal"
    )
    metrics_df = join_lookup_tables(ranked_df, {"rating": rank_bounds_df}).withColumns(
        {
            "avg_rating": F.col("product_rating"),
            "total_reviews": F.col("product_reviews") * F.col("total_sales"),
            "total_sales_qty": F.col("quantity"),
            "rating_rank_best": F.col("best"),
            "rating_rank_worst": lower_rated_count
            + F.col("best")
            - F.col("first_equal")
            + 1,
            "rating_sales_correlation": rating_correlation(rating_stats_df)
            .select("correlation")
            .scalar(),
        }
    )
    return conform_to_schema(metrics_df, QUALITY_MART.columns)


def _full_name(dimension: str) -> Column:
    return F.concat_ws(" ", f"{dimension}_first_name", f"{dimension}_last_name")


def _with_constant_rank(
    rows: DataFrame, order: Sequence[Column], name: str
) -> DataFrame:
    return rows.withColumn(name, F.lit(1))


def _build_ranked_mart(
    metrics_df: DataFrame,
    mart: Mart,
    dimension: str,
    number: RowNumberFn,
    rank_by: str = "total_revenue",
) -> DataFrame:
    rank_column = f"{dimension}_rank"
    unranked_df = metrics_df.selectExpr(
        *(name for name in mart.columns if name != rank_column)
    )
    return conform_to_schema(
        number(unranked_df, ranking_order(rank_by, f"{dimension}_id"), rank_column),
        mart.columns,
    )
