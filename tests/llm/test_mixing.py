"""Tests for source mixing: targets against a reference, and dependent rounding guarantees."""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from starloom.llm.mixing import apply_mix, round_robin_weights, plan_mix
from starloom.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_stored_rows,
    split_words,
)
from tests.support.compare import get_executed_plan, collect_sorted_rows


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        shares = {
            s: remaining * w / sum(uncapped_weights.values())
            for s, w in uncapped_weights.items()
        }
        newly_capped = {
            s: 2 * sizes[s] for s, share in shares.items() if share > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_mixed_to_targets(plan_rows, texts, sources):
    sizes, sampled_sizes, max_doc_sizes = (collections.Counter() for _ in range(3))
    for row, text, source in zip(plan_rows, texts, sources, strict=True):
        assert row.size == len(split_words(text))
        sizes[source] += row.size
        sampled_sizes[source] += row.copies * row.size
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    targets = reference_targets(sizes)
    for row, source in zip(plan_rows, sources):
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        epochs = row.target / row.source_size if row.size else 0
        assert math.floor(epochs) <= row.copies <= math.ceil(epochs) <= 2
    assert all(
        abs(sampled_sizes[s] - targets[s]) <= max_doc_sizes[s] / 2 + 1e-6 for s in sizes
    )


def test_deep_rounding_tree_is_within_half_a_document_of_each_target(
    spark, as_if_large
):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *("w " * rng.randint(1, 300) for _ in range(600)), ""]
    source_names = ["hot"] * 6 + [None, "", "B", "a", "\uffff", "\U0001f436"]
    sources = [
        *["long"] * len(EDGE_CASE_TEXTS),
        *rng.choices(source_names, k=600),
        "only empty",
    ]
    documents_df = make_documents_df(spark, texts, sources=sources)
    plan_rows = sorted(
        plan_mix(documents_df, round_robin_weights(3, 1, 2), fan_in=6).collect()
    )
    assert_mixed_to_targets(plan_rows, texts, sources)
    rerun_df = plan_mix(
        documents_df.repartition(3), round_robin_weights(3, 1, 2), fan_in=6
    )
    assert sorted(rerun_df.collect()) == plan_rows


def test_source_mix_meets_targets_without_python_udfs(spark, small_dir):
    documents = read_stored_rows(small_dir, "documents")
    result_df = source_mix(spark, small_dir)
    assert not re.search("Python|Arrow", get_executed_plan(result_df))
    rows = sorted(result_df.collect())
    assert all(row.taken == row.copies * row.size for row in rows)
    assert_mixed_to_targets(
        rows, *([row[name] for row in documents] for name in ("text", "source"))
    )


def test_sampling_probability_is_independent_of_document_size(spark):
    texts = ["w " * (1, 7, 60)[i % 3] for i in range(9000)]
    plan_df = plan_mix(make_documents_df(spark, texts), F.lit(1), budget=0.3, fan_in=32)
    sampling_rates = collect_sorted_rows(plan_df.groupBy("size").agg(F.avg("copies")))
    assert sampling_rates == [
        (size, pytest.approx(0.3, abs=0.025)) for size in (1, 7, 60)
    ]


def test_apply_mix_replicates_rows_with_duplicate_or_null_ids(spark):
    ids = [1, 1, None, 2, 3]
    sources = ["a", "a", None, "unwanted", "a"]
    documents_df = make_documents_df(
        spark, ["x", "x", "y z", "w w w", None], ids, sources
    )
    weight = F.when(F.col("source") == "unwanted", 0).otherwise(1)
    mixed_df = apply_mix(documents_df, plan_mix(documents_df, weight))
    assert mixed_df.columns == documents_df.columns
    expected = [(None, "y z", "extra")] * 2 + [(1, "x", "extra")] * 4
    assert collect_sorted_rows(mixed_df, "doc_id", "text", "copies") == expected


def test_empty_input_returns_empty_plan(spark):
    assert (
        plan_mix(make_documents_df(spark, []), round_robin_weights(1)).collect() == []
    )
