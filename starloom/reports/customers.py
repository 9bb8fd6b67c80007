"""Customer reports: spend by country, segmentation and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import MONEY, money_sum, money_sum_or_zero
from starloom.operators.frames import SLOT_COLUMN, explode_to_slots
from starloom.operators.numbering import number_staged, add_running_total
from starloom.operators.staging import stage
from starloom.schemas import MAX_PLAUSIBLE_AGE
from starloom.star import StarSchema

NUM_SCORE_BINS = 5


def customer_activity(star: StarSchema) -> DataFrame:
    """Summarize dated sales per known customer: last date, purchase days, sale count and spend."""
    return (
        star.sales("customer_id", "sale_total_price", date=["full_date"])
        .groupBy("customer_id")
        .agg(
            F.max("full_date").alias("last_date"),
            F.count_distinct("full_date").alias("purchase_days"),
            F.count("*").alias("total_purchases"),
            money_sum_or_zero().alias("total_spent"),
        )
        .join(star.members("customer"), "customer_id")
    )


def spend_by_country(star: StarSchema) -> DataFrame:
    """Report customer count, total spend, exact median spend and top customer per country.

    One distributed sort assigns row numbers by country and descending spend. The top and median
    rows are then looked up by position, so no country has to be collected into a single task.
    """
    customer_spend = (
        star.fact.groupBy("customer_id")
        .agg(money_sum_or_zero().alias("spent"))
        .join(star.members("customer", "country"), "customer_id")
    )
    sort_order = ["customer_country", F.desc("spent"), "customer_id"]
    ranked = number_staged(customer_spend, sort_order, "position")
    country_totals = ranked.groupBy("customer_country").agg(
        F.count("*").alias("customer_count"),
        money_sum("spent").alias("total_spent"),
        F.min("position").alias("top"),
    )
    position_exprs = (
        "top",
        "top + (customer_count - 1) DIV 2",
        "top + customer_count DIV 2",
    )
    is_top = F.col(SLOT_COLUMN) == 0
    country_metrics = (
        country_totals.select("*", explode_to_slots(position_exprs, "position"))
        .join(ranked.drop("customer_country"), "position")
        .groupBy("customer_country", "customer_count", "total_spent")
        .agg(
            F.avg(F.when(~is_top, F.col("spent"))).cast("double").alias("median_spent"),
            F.max(F.when(is_top, F.col("customer_id"))).alias("top_customer_id"),
        )
    )
    customer_share = F.col("customer_count") / ranked.agg(F.count("*")).scalar()
    return country_metrics.select(
        "customer_country",
        "customer_count",
        customer_share.alias("customer_share"),
        "total_spent",
        "median_spent",
        "top_customer_id",
    )


def segment_cube(star: StarSchema) -> DataFrame:
    """Aggregate sales by pet type, age band and product category, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up columns: 4, 2 and 1, respectively. Each customer
    has one pet type and one age band, so pre-aggregating to one row per customer and category,
    plus one across all categories, turns distinct customer counts into plain row counts.
    """
    age = F.col("customer_age")
    customers = star.members("customer", "pet_type", "age").select(
        "customer_id",
        F.col("customer_pet_type").alias("pet_type"),
        F.when(age.between(0, MAX_PLAUSIBLE_AGE), age - age % 10).alias("age_band"),
    )
    grain_columns = ("customer_id", "product_category")
    per_customer = (
        star.sales("customer_id", "sale_total_price", product=["category"])
        .groupingSets([grain_columns, ["customer_id"]], *grain_columns)
        .agg(
            F.grouping("product_category").alias("all_categories"),
            F.count("*").alias("sales"),
            money_sum().alias("revenue"),
        )
    )
    category_columns = ["product_category", "all_categories"]
    subsets = (["pet_type", "age_band"], ["pet_type"], ["age_band"], [])
    rolled_up = (
        4 * F.grouping("pet_type")
        + 2 * F.grouping("age_band")
        + F.col("all_categories")
    )
    metrics = {
        "total_sales": F.sum("sales"),
        "customer_count": F.count("*"),
        "total_revenue": money_sum("revenue"),
    }
    return (
        per_customer.join(customers, "customer_id")
        .groupingSets(
            [subset + category_columns for subset in subsets],
            "pet_type",
            "age_band",
            *category_columns,
        )
        .agg(
            rolled_up.alias("rolled_up"),
            *(value.alias(name) for name, value in metrics.items()),
        )
        .select("rolled_up", "pet_type", "age_band", "product_category", *metrics)
    )


def rfm_scores(star: StarSchema) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) by quantile."""
    activity = customer_activity(star)
    customers = stage(
        activity.select("customer_id", "last_date", "purchase_days", "total_spent")
    )
    measures = {
        "recency_score": "unix_date(last_date)",
        "frequency_score": "purchase_days",
        "spend_score": "total_spent",
    }
    latest_date = customers.agg(F.max("last_date")).scalar()
    return customers.withColumns(_quantile_scores(customers, measures)).select(
        "customer_id",
        F.datediff(latest_date, "last_date").alias("recency_days"),
        "purchase_days",
        "total_spent",
        *measures,
    )


def cohort_retention(star: StarSchema) -> DataFrame:
    """Report monthly retention and revenue for each cohort, defined by first purchase month."""
    monthly_activity = (
        star.sales("customer_id", "sale_total_price", date=["full_date"])
        .groupBy("customer_id", F.trunc("full_date", "month").alias("month"))
        .agg(money_sum().alias("revenue"))
        .join(star.members("customer"), "customer_id")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = monthly_activity.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"),
        money_sum_or_zero("revenue").alias("revenue"),
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def _quantile_scores(df: DataFrame, measures: dict[str, str]) -> dict[str, Column]:
    """Build a quantile score expression for each measure.

    The score is ``1 + floor(NUM_SCORE_BINS * w / n)``, where w of the n rows have a smaller value.
    Scores are monotonic in the value, so each bin is defined by its lower bound. These few
    thresholds come from one cumulative count over the measures' histograms and are applied as
    literals, which avoids sorting or joining ``df``.
    """
    value_exprs = [f"CAST({measure} AS {MONEY})" for measure in measures.values()]
    histogram = (
        df.select(explode_to_slots(value_exprs, "value"))
        .groupBy(SLOT_COLUMN, "value")
        .count()
    )
    cumulative_counts = add_running_total(
        histogram, [SLOT_COLUMN, "value"], "count", "so_far", "bar"
    )
    thresholds = (
        cumulative_counts.withColumn("n", df.agg(F.count("*")).scalar())
        .groupBy(
            SLOT_COLUMN,
            F.expr(
                f"1 + {NUM_SCORE_BINS} * (so_far - count - {SLOT_COLUMN} * n) DIV n AS score"
            ),
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )
    scores = {name: F.lit(1) for name in measures}
    for threshold in sorted(thresholds, key=lambda row: row.score):
        name = list(measures)[threshold[SLOT_COLUMN]]
        meets_threshold = (
            F.expr(value_exprs[threshold[SLOT_COLUMN]]) >= threshold.lowest
        )
        scores[name] = F.when(meets_threshold, threshold.score).otherwise(scores[name])
    return scores
