"""Identity resolution for customers split across dimension rows by the all-attribute key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import content_key
from starloom.functions.measures import money_sum, money_sum_or_zero
from starloom.functions.text import lower_ascii
from starloom.operators.components import connected_components
from starloom.operators.lookup import join_lookup_tables
from starloom.operators.staging import stage
from starloom.schemas import CUSTOMER
from starloom.star import StarSchema

# Two customer records are linked if they match on all attributes of either rule.
_LINK_RULES = {
    "by_email": ("email",),
    "by_name": ("first_name", "last_name", "postal_code"),
}


def identity_groups(star: StarSchema) -> DataFrame:
    """Return each customer's person_id with the size and total spend of that identity group."""
    spending = star.fact.groupBy("customer_id").agg(money_sum().alias("spent"))
    customers = stage(
        resolve_person_ids(star.table(CUSTOMER.table)).join(
            spending, "customer_id", "left"
        )
    )
    person_totals = customers.groupBy("person_id").agg(
        F.count("*").alias("group_size"),
        money_sum_or_zero("spent").alias("person_spent"),
    )
    return join_lookup_tables(
        customers.drop("spent"), {"person_id": person_totals}
    ).select("customer_id", "person_id", "group_size", "person_spent")


def resolve_person_ids(customers: DataFrame) -> DataFrame:
    """Map each customer_id to the smallest customer_id in its connected component.

    Strings are trimmed and ASCII-lowercased before matching; nulls and empty strings never match.
    Each record is linked only to the smallest id per match key (email or name), so a value shared
    by a million records produces a million edges rather than one for every pair.
    """
    match_keys = stage(_build_match_keys(customers))
    min_id_cols = [f"first_{rule}" for rule in _LINK_RULES]
    min_id_lookups = {
        rule: match_keys.dropna(subset=rule)
        .groupBy(rule)
        .agg(F.min("customer_id").alias(min_id_col))
        for rule, min_id_col in zip(_LINK_RULES, min_id_cols)
    }
    links = stage(
        join_lookup_tables(match_keys, min_id_lookups, "left").select(
            "customer_id", *min_id_cols
        )
    )
    nodes = links.select(
        "customer_id", F.least("customer_id", *min_id_cols).alias("node")
    )
    labeled_nodes = join_lookup_tables(
        nodes, {"node": connected_components(links, *min_id_cols)}, "left"
    )
    return labeled_nodes.select(
        "customer_id", F.coalesce("component", "node").alias("person_id")
    )


def _build_match_keys(customers: DataFrame) -> DataFrame:
    match_cols = {name for rule_cols in _LINK_RULES.values() for name in rule_cols}
    normalised = customers.withColumns(
        {name: lower_ascii(F.trim(name)) for name in match_cols}
    )
    match_keys = []
    for rule, rule_cols in _LINK_RULES.items():
        all_non_empty = F.expr(" AND ".join(f"{name} <> ''" for name in rule_cols))
        match_keys.append(
            F.when(all_non_empty, F.unhex(content_key(rule_cols))).alias(rule)
        )
    return normalised.select("customer_id", *match_keys)
