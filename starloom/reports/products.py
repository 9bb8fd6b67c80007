"""Product reports: best sellers, product lines, ABC classification and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import year_and_month
from starloom.functions.measures import ranking_order, money_sum, safe_ratio
from starloom.operators.lookup import join_lookup_tables
from starloom.operators.numbering import get_top_n_rows, add_running_total
from starloom.operators.overlap import compute_group_sizes, find_cooccurring_pairs
from starloom.operators.parallel import map_together
from starloom.operators.staging import stage
from starloom.plans.correlation import rating_correlation
from starloom.plans.marts import compute_product_totals
from starloom.schemas import MEASURES
from starloom.star import StarSchema

# A product is in a class if higher-ranked products earn less than this percentage of all revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def best_sellers(star: StarSchema, top_n: int = 10) -> DataFrame:
    """The products with the highest revenue."""
    totals = compute_product_totals(star).select(
        "product_id", "product_name", "total_revenue"
    )
    top_products = get_top_n_rows(
        totals, ranking_order("total_revenue", "product_id"), top_n, "product_rank"
    )
    return top_products.withColumn(
        "total_revenue", F.col("total_revenue").cast("double")
    )


def monthly_best_sellers(star: StarSchema, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by revenue for each month and category.

    Spark applies the limit on ``place`` in every task before the window's shuffle, so a large
    category shuffles only ``top_n`` rows per task and month.
    """
    monthly_totals = (
        star.sales("product_id", *MEASURES, date=["full_date"])
        .groupBy("product_id", *year_and_month("full_date"))
        .agg(
            F.sum("sale_quantity").alias("total_quantity"),
            money_sum().alias("total_revenue"),
        )
        .join(star.members("product", "name", "category"), "product_id")
    )
    partition_cols = ("year", "month", "product_category")
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        *ranking_order("total_revenue", "product_id")
    )
    rank = F.row_number().over(rank_window).alias("place")
    return monthly_totals.select(
        *partition_cols,
        rank,
        "product_id",
        "product_name",
        "total_quantity",
        "total_revenue",
    ).filter(F.col("place") <= top_n)


def correlation_by_category(star: StarSchema) -> DataFrame:
    """Compute the correlation between rating and quantity sold, overall and per category."""
    products = compute_product_totals(star)
    overall = rating_correlation(products).selectExpr(
        "'all' AS scope", "CAST(NULL AS STRING) AS product_category", "*"
    )
    by_category = rating_correlation(products, "product_category")
    return overall.unionByName(by_category.withColumn("scope", F.lit("category")))


def line_rollup(star: StarSchema) -> DataFrame:
    """Roll up product metrics by line, brand and category, with a grand total.

    The rollup runs over products, not sales, so each product's rating and reviews count once.
    """
    hierarchy = ("product_category", "product_brand", "product_name")
    level = F.lit(["line", "brand", "category", "total"])[F.bit_count(F.grouping_id())]
    metrics = {
        "product_count": F.count("*"),
        "total_sales": F.sum("total_sales"),
        "total_quantity": F.sum("quantity"),
        "total_revenue": money_sum("total_revenue"),
        "avg_rating": safe_ratio(F.sum("product_rating"), F.count("product_rating")),
        "total_reviews": F.sum("product_reviews"),
    }
    return (
        compute_product_totals(star)
        .rollup(*hierarchy)
        .agg(
            level.alias("level"), *(expr.alias(name) for name, expr in metrics.items())
        )
        .select("level", *hierarchy, *metrics)
    )


def abc_classes(star: StarSchema) -> DataFrame:
    """Classify products with positive revenue as A, B or C by cumulative revenue share."""
    product_revenue = stage(
        compute_product_totals(star)
        .filter("total_revenue > 0")
        .select("product_id", "total_revenue")
    )
    order = ranking_order("total_revenue", "product_id")
    ranked = add_running_total(
        product_revenue, order, "total_revenue", "so_far", "product_rank"
    ).withColumn("whole", product_revenue.agg(money_sum("total_revenue")).scalar())
    scaled_preceding_revenue = (F.col("so_far") - F.col("total_revenue")) * 100
    abc_class = (
        F.when(scaled_preceding_revenue < F.col("whole") * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_revenue < F.col("whole") * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "total_revenue",
        F.col("product_rank").cast("int"),
        safe_ratio(F.col("so_far"), F.col("whole")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def bought_together(fact: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two baskets and compute their lift.

    A basket is what one customer bought in one store on one day.
    """
    basket_keys = ("customer_id", "store_id", "date_id")
    product_keys = ("item",)
    basket_items = stage(
        fact.selectExpr(*basket_keys, "product_id AS item").dropna().distinct()
    )
    group_sizes = map_together(
        fact.sparkSession,
        lambda keys: stage(compute_group_sizes(basket_items, keys)),
        (basket_keys, product_keys),
    )
    frequent_items = stage(
        join_lookup_tables(
            basket_items,
            {product_keys: group_sizes[product_keys].filter("size >= 2")},
            "left_semi",
        )
    )
    pairs = find_cooccurring_pairs(
        frequent_items, group_sizes[basket_keys], basket_keys
    )
    count_lookups = {
        f"product_{side}": group_sizes[product_keys].toDF(
            f"product_{side}", f"baskets_{side}"
        )
        for side in "ab"
    }
    total_baskets = group_sizes[basket_keys].agg(F.count("*")).scalar()
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = F.col("pair_baskets").cast("double") * total_baskets / lift_denominator
    return join_lookup_tables(
        stage(pairs.toDF(*count_lookups, "pair_baskets")), count_lookups
    ).select(
        *count_lookups, "pair_baskets", "baskets_a", "baskets_b", lift.alias("lift")
    )
