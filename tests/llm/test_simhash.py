"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from starloom.llm import byte_index
from starloom.llm.byte_index import cluster_fingerprints
from starloom.llm.queries import simhash_groups
from starloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    generate_prose,
    split_words,
    write_corpus,
)
from tests.support.compare import collect_sorted_rows
from tests.support.rows import create_df


def plain_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(fingerprints, max_distance):
    """Return the smallest index in each fingerprint's connected component."""
    roots = {}
    for start in range(len(fingerprints)):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                distances = (
                    ((fingerprints[node] ^ other) % 2**64).bit_count()
                    for other in fingerprints
                )
                stack += [
                    other
                    for other, distance in enumerate(distances)
                    if distance <= max_distance
                ]
    return [roots[node] for node in range(len(fingerprints))]


def make_clustered_fingerprints():
    """Build chains with bit flips in distinct bytes, plus a dense cluster sharing its high bits."""
    rng, fingerprints = random.Random(0), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(value)
            for byte in rng.sample(range(8), rng.choice([2, 4, 4, 5])):
                value ^= 1 << 8 * byte + rng.randrange(8)
    fingerprints.update(0xFEDC << 48 | rng.getrandbits(22) for _ in range(400))
    return sorted(value - (value >> 63 << 64) for value in fingerprints)


@pytest.mark.parametrize(
    "distance, options",
    [
        (4, {}),
        (4, {"depth": 2, "tile_rows": 64, "links_per_task": 100}),
        (4, {"depth": 4}),
        (2, {"depth": 3, "tile_rows": 16}),
    ],
)
def test_clusters_match_reference_across_depths_and_tile_sizes(
    spark, distance, options
):
    fingerprints = make_clustered_fingerprints()
    roots = [
        fingerprints[root_index]
        for root_index in reference_components(fingerprints, distance)
    ]
    fingerprints_df = create_df(
        spark,
        {"fingerprint": "bigint"},
        ({"fingerprint": value} for value in fingerprints),
    )
    expected = [
        (value, root) for value, root in zip(fingerprints, roots) if value != root
    ]
    assert (
        collect_sorted_rows(cluster_fingerprints(fingerprints_df, distance, **options))
        == expected
    )


def test_spanning_forests_preserve_connectivity_when_edge_limit_is_exceeded(
    monkeypatch,
):
    monkeypatch.setattr(byte_index, "LINKS_PER_TASK", 10)
    chain = np.random.default_rng(0).permutation(200)
    edge_batches = np.array_split(np.array([chain[:-1], chain[1:]]), 40, axis=1)
    forests = list(byte_index._build_spanning_forests(edge_batches))
    merged = byte_index._link_to_component_roots(
        np.hstack([np.array(forest.columns) for forest in forests])
    )
    assert len(forests) > 1 and merged.tolist() == [list(range(1, 200)), [0] * 199]


def test_simhash_groups_match_brute_force(spark, as_if_large, tmp_path):
    near_duplicates = [
        f"{generate_prose(seed % 5, 900)} {generate_prose(seed, seed % 9)}"
        for seed in range(60)
    ]
    texts = [
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        *[generate_prose(9)] * 40,
        generate_prose(9).replace("the", "THE"),
    ]
    fingerprints = list(map(plain_simhash, texts))
    components = reference_components(fingerprints, 4)
    assert len(set(components)) < len(set(fingerprints)) - 20
    groups_df = simhash_groups(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    assert collect_sorted_rows(groups_df) == [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]


def test_deduplication_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    texts = [
        generate_prose(1),
        generate_prose(1),
        generate_prose(1),
        generate_prose(2),
        None,
        " ",
    ]
    documents_df = make_documents_df(spark, texts, ids=[5, 3, 3, None, 8, 9])
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, generate_prose(2)),
        (3, generate_prose(1)),
        (8, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_rejects_distance_too_large_to_guarantee_a_matching_byte(spark):
    with pytest.raises(ValueError, match="not for 8"):
        cluster_fingerprints(spark.range(1).toDF("fingerprint"), 8)
