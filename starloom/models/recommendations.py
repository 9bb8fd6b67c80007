"""Item-to-item recommendations based on the order in which customers first buy products.

Each customer's first purchases form a sequence, and two products are related if they are adjacent
in enough of their buyers' sequences. Each purchased product adds a weighted vote to its related
products, and products without votes fall back to overall popularity. A sequence of n purchases
has n - 1 adjacent pairs, so the cost stays linear even for very long purchase histories.

Products are identified by popularity rank (``item``) until the final join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import ranking_order
from starloom.operators.frames import union_all
from starloom.operators.lookup import join_lookup_tables
from starloom.operators.numbering import number_rows
from starloom.operators.parallel import run_concurrently
from starloom.operators.staging import stage
from starloom.star import StarSchema

# Default association thresholds: number of customers, and fraction of the product's buyers.
MIN_SUPPORT = 2
MIN_CONFIDENCE = 0.02

# Pseudocount added to a product's buyers, so small samples (2 of 2) do not get full confidence.
_PRIOR_BUYERS = 5

# Votes are scaled to integers so that sums and ties do not depend on row order.
_VOTE_SCALE = 1_000_000


def first_purchases(star: StarSchema) -> DataFrame:
    """Return the first and last purchase dates for each known customer and product."""
    sales = star.sales(customer=[], product=[], date=["full_date"])
    return stage(
        sales.groupBy("customer_id", "product_id").agg(
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
        )
    )


def recommend(
    history: DataFrame, top_k: int = 5, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Recommend up to ``top_k`` products from ``history`` that each customer has not yet bought.

    ``history`` is the output of ``first_purchases``. Returns customer_id, place and product_id.

    Associations below ``min_confidence`` are dropped as noise. Since a purchase has at most two
    neighbours, a product has at most 2 / min_confidence related items.
    """
    buyer_counts = history.groupBy("product_id").agg(F.count("*").alias("buyers"))
    products, customers = run_concurrently(
        history.sparkSession,
        lambda: number_rows(
            buyer_counts, ranking_order("buyers", "product_id"), "item"
        ),
        lambda: stage(history.groupBy("customer_id").agg(F.count("*").alias("owned"))),
    )
    purchases = stage(
        join_lookup_tables(history, {"product_id": products, "customer_id": customers})
    )

    purchased_items = purchases.select("customer_id", "item")
    related_items = join_lookup_tables(
        purchased_items, {"item": stage(_find_related_items(purchases, min_confidence))}
    )
    popular_items = _get_popular_candidates(purchases, customers, top_k)
    candidates = union_all(
        [
            related_items.selectExpr(
                "customer_id", "inline(relatives)", "false AS is_owned"
            ),
            popular_items.selectExpr("*", "0L AS vote", "false AS is_owned"),
            purchased_items.selectExpr("*", "0L AS vote", "true AS is_owned"),
        ]
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        *ranking_order("votes", "item")
    )
    top_items = (
        candidates.groupBy("customer_id", "item")
        .agg(F.sum("vote").alias("votes"), F.bool_or("is_owned").alias("is_owned"))
        .filter("NOT is_owned")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_k)
        .select("customer_id", "place", "item")
    )
    recommendations = join_lookup_tables(
        stage(top_items), {"item": products.select("item", "product_id")}
    )
    return recommendations.select("customer_id", "place", "product_id")


def link_adjacent_purchases(purchases: DataFrame) -> DataFrame:
    """Join each purchase to the same customer's next purchase, adding next_item and next_buyers.

    Purchases are numbered globally, so a long history can be split across tasks. Same-day
    purchases are ordered by a hash to avoid bias towards any product.
    """
    sort_keys = [
        "customer_id",
        "first_date",
        F.xxhash64("customer_id", "product_id"),
        "product_id",
    ]
    projected_df = purchases.select(
        "customer_id", "product_id", "first_date", "item", "buyers"
    )
    numbered_purchases = number_rows(projected_df, sort_keys, "step").select(
        "step", "customer_id", "item", "buyers"
    )
    next_purchases = numbered_purchases.selectExpr(
        "step - 1 AS step", "customer_id", "item AS next_item", "buyers AS next_buyers"
    )
    return numbered_purchases.join(next_purchases, ["step", "customer_id"])


def _find_related_items(purchases: DataFrame, min_confidence: float) -> DataFrame:
    """Return each item's related items, weighted by the share of buyers who bought them adjacently."""
    symmetric_pairs_sql = (
        "stack(2, item, buyers, next_item, next_item, next_buyers, item)"
    )
    confidence = F.col("count") / (F.col("buyers") + _PRIOR_BUYERS)
    vote = F.floor(confidence * _VOTE_SCALE).alias("vote")
    return (
        link_adjacent_purchases(purchases)
        .selectExpr(f"{symmetric_pairs_sql} AS (item, buyers, relative)")
        .groupBy("item", "buyers", "relative")
        .count()
        .filter((F.col("count") >= MIN_SUPPORT) & (confidence >= min_confidence))
        .groupBy("item")
        .agg(
            F.collect_list(F.struct(F.col("relative").alias("item"), vote)).alias(
                "relatives"
            )
        )
    )


def _get_popular_candidates(
    purchases: DataFrame, customers: DataFrame, top_k: int
) -> DataFrame:
    """Return a superset of each customer's ``top_k`` most popular unpurchased items.

    Each such item is at most ``top_k`` ranks after the start of the ranking or a purchased item,
    and within the first ``owned + top_k`` ranks.
    """
    popular_purchases = purchases.filter(F.col("item") < F.col("owned") + top_k).select(
        "customer_id", "item"
    )
    start_ranks = popular_purchases.unionByName(
        customers.selectExpr("customer_id", "0L AS item")
    )
    candidate_rank = F.explode(
        F.sequence(F.col("item") + 1, F.col("item") + top_k)
    ).alias("item")
    max_rank = purchases.agg(F.max("item")).scalar()
    return start_ranks.select("customer_id", candidate_rank).filter(
        F.col("item") <= max_rank
    )
