"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source sampled for 1.3 epochs contributes every document once, and each a second time with
probability 0.3. Independent sampling would miss the target widely. Instead, each pivotal step pairs
two undecided documents and transfers expected word count between them, randomly and without bias,
until one is rounded up or down (decided). Each step preserves the source's total, so the result is
within half a document of the target.

The steps run as a tree reduction. Each node holds about ``fan_in`` documents from one source and
passes its remaining undecided document to its parent, so even a very large source is distributed
across all tasks. Everything runs in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.expressions import (
    bind_once,
    integer_divide,
    deterministic_uniform,
    text_or_empty,
    word_count,
)
from starloom.operators.frames import get_unused_column_name, join_null_safe, union_all
from starloom.operators.lookup import MATCHING_ROWS, join_lookup_tables
from starloom.operators.numbering import number_rows
from starloom.operators.staging import stage

BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
FAN_IN = 256

_SOURCE_COLUMNS = ["source", "source_size", "target"]


def round_robin_weights(*weights: float) -> Column:
    """Assign the weights to sources round-robin, in ``source_rank`` order."""
    return F.lit(list(weights))[((F.col("source_rank") - 1) % len(weights)).cast("int")]


def plan_mix(
    documents_df: DataFrame,
    weight: Column,
    budget: float = BUDGET_RATIO,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the integer number of ``copies`` of each document to include in the mix.

    ``weight`` is an expression over ``source``, ``source_size`` (word count) and ``source_rank``
    (1-based, in code point order; null is a separate source, ranked last). ``budget`` times the
    total word count is allocated to the sources by weight. Each ``target`` is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed to the other sources.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``. Null or
    empty texts get zero copies. Rows with the same id and source, including null ids, count as one
    document with their sizes summed. The result is deterministic for the same rows and seed. Empty
    input returns an empty plan, and other columns are ignored regardless of name.
    """
    if fan_in < 2:
        raise ValueError("a node of the tree must have room for a duel")
    doc_sizes_df = stage(
        documents_df.select(
            "doc_id", "source", word_count(text_or_empty()).alias("size")
        )
        .groupBy("doc_id", "source")
        .agg(F.sum("size").alias("size"))
    )
    sources_df = _compute_source_targets(doc_sizes_df, weight, budget, max_epochs)
    n_nodes = math.ceil((sources_df.agg(F.max("documents")).first()[0] or 1) / fan_in)
    undecided_df = _build_leaf_nodes(doc_sizes_df, sources_df, seed, fan_in)
    decided_dfs = []
    while True:
        level_df = stage(_run_pivotal_round(undecided_df, seed, len(decided_dfs)))
        if n_nodes == 1:
            break
        is_decided = _is_decided(F.col("mass"), F.col("size"))
        decided_dfs.append(level_df.filter(is_decided))
        undecided_df = level_df.filter(~is_decided).withColumn(
            "node", integer_divide(F.col("node"), fan_in)
        )
        n_nodes = math.ceil(n_nodes / fan_in)
    # At the root, round each source's last undecided document to the nearest whole copy.
    has_extra_copy = 2 * F.col("mass") > F.col("size")
    copies = F.when(
        F.col("size") > 0, F.floor(_epochs()) + has_extra_copy.cast("int")
    ).otherwise(0)
    return union_all([*decided_dfs, level_df]).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )


def apply_mix(documents_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate each row of ``documents_df``, unchanged, according to the plan's ``copies``."""
    copies_col = get_unused_column_name(documents_df, "copies")
    selected_df = plan_df.filter("copies > 0").select(
        "doc_id", "source", F.col("copies").alias(copies_col)
    )
    # The plan grows with the corpus, so never broadcast it. A hash join avoids sorting the texts.
    joined_df = join_null_safe(
        documents_df, selected_df.hint("shuffle_hash"), ["doc_id", "source"], "inner"
    )
    return joined_df.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(copies_col)


def _compute_source_targets(
    doc_sizes_df: DataFrame, weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling, redistributing excess budget to sources below their cap."""
    totals_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources_df = number_rows(totals_df, [F.asc_nulls_last("source")], "source_rank")
    weight = F.greatest(weight.cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", F.least(cap, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _build_leaf_nodes(
    doc_sizes_df: DataFrame, sources_df: DataFrame, seed: int, fan_in: int
) -> DataFrame:
    """Add each document's leaf ``node`` and ``mass`` (expected words from its fractional copy)."""
    # Wrap the join key in an array to make it null-safe: arrays containing null compare equal.
    join_key = F.array("source").alias("source_key")
    source_stats_df = sources_df.select(
        join_key,
        "source_size",
        "target",
        "documents",
        F.col("documents").alias(MATCHING_ROWS),
    )
    return join_lookup_tables(
        doc_sizes_df.select("*", join_key), {"source_key": source_stats_df}
    ).withColumns(
        {
            "node": F.pmod(
                F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("documents") / fan_in)
            ),
            "mass": _epochs() % 1 * F.col("size"),
        }
    )


def _run_pivotal_round(
    undecided_df: DataFrame, seed: int, tree_level: int
) -> DataFrame:
    """Update document masses, largest documents first, leaving at most one undecided per node."""
    random_draw = deterministic_uniform(
        seed, F.lit(tree_level), "source", "doc_id"
    ).alias("luck")
    members = F.sort_array(
        F.collect_list(F.struct("size", "doc_id", "mass", random_draw)), asc=False
    )
    nodes_df = undecided_df.groupBy(*_SOURCE_COLUMNS, "node").agg(
        members.alias("members")
    )
    remaining_members = F.slice("members", 2, F.size("members"))
    updated_members = F.aggregate(
        remaining_members,
        F.struct(
            F.col("members")[0].alias("holder"), F.slice("members", 1, 0).alias("out")
        ),
        _pivotal_step,
        lambda state: F.array_append(state["out"], state["holder"]),
    )
    return nodes_df.select(*_SOURCE_COLUMNS, "node", F.inline(updated_members)).drop(
        "luck"
    )


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Move as much mass as fits to one of two documents, drawn to preserve both expected values."""
    current = state["holder"]
    total_mass = current["mass"] + challenger["mass"]
    max_mass = F.least(current["size"], total_mass)
    min_mass = total_mass - F.least(challenger["size"], total_mass)
    is_current_selected = (
        challenger["luck"] * (max_mass - min_mass) < current["mass"] - min_mass
    )

    def transfer_mass(pair: Column) -> Column:
        is_rounded_up = total_mass >= pair[0]["size"]
        recipient_mass = F.least(pair[0]["size"], total_mass)
        recipient = pair[0].withField("mass", recipient_mass)
        donor = pair[1].withField("mass", total_mass - recipient_mass)
        return F.struct(
            F.when(is_rounded_up, donor).otherwise(recipient).alias("holder"),
            F.array_append(
                state["out"], F.when(is_rounded_up, recipient).otherwise(donor)
            ).alias("out"),
        )

    ordered_pair = F.when(is_current_selected, F.array(current, challenger)).otherwise(
        F.array(challenger, current)
    )
    return bind_once(ordered_pair, transfer_mass)


def _is_decided(mass: Column, size: Column) -> Column:
    return (mass <= 0) | (mass >= size)


def _epochs() -> Column:
    return F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
