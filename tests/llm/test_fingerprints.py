"""Tests for closed syncmer fingerprints, checked against a brute-force reference."""

import pytest
from pyspark.sql import functions as F

from starloom.llm import fingerprints
from starloom.llm.fingerprints import (
    align_anchors,
    fingerprint_documents,
    jaccard_similarity,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support.compare import collect_sorted_rows


def polynomial_hash(text):
    terms = (
        ord(char) * fingerprints._HASH_BASE**power for power, char in enumerate(text, 1)
    )
    return sum(terms) % 2**64


def reference_anchors(text, k, s):
    smer_hashes = [polynomial_hash(text[i : i + s]) for i in range(len(text) - s + 1)]
    return [
        (i, polynomial_hash(text[i : i + k]))
        for i in range(len(text) - k + 1)
        if min(smer_hashes[i : i + k - s + 1])
        in (smer_hashes[i], smer_hashes[i + k - s])
    ]


def make_anchored_pairs_df(spark, *pairs):
    pairs_df = spark.createDataFrame(
        [(doc_id, -1, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id long, other_id long, text string, other string",
    )
    return pairs_df.withColumns(
        {
            "anchors": fingerprints.syncmer_anchors("text"),
            "other_anchors": fingerprints.syncmer_anchors("other"),
        }
    )


@pytest.mark.parametrize("k, s", [(32, 8), (3, 2)])
def test_anchors_match_brute_force(spark, k, s):
    texts = [*EDGE_CASE_TEXTS[:-1], generate_prose(2, 11_000)]
    anchors_by_doc = dict(
        fingerprint_documents(make_documents_df(spark, texts), k, s).collect()
    )
    for doc_id, text in enumerate(texts):
        anchors = [
            (position, value % 2**64) for position, value in anchors_by_doc[doc_id]
        ]
        if expected := reference_anchors(text or "", k, s):
            assert anchors == expected
        else:
            assert [position for position, _ in anchors] == ([0] if text else [])


def test_aligns_shared_passage_of_minimum_guaranteed_length(spark):
    min_length = 2 * fingerprints.KMER_LENGTH - fingerprints.SMER_LENGTH - 1
    passages = [generate_prose(seed)[:min_length] for seed in range(60)]
    pairs = [
        (f"{'<' * 10}{text}<<", f"{'>' * (20 + n)}{text}")
        for n, text in enumerate(passages)
    ]
    aligned_df = align_anchors(
        make_anchored_pairs_df(
            spark, *pairs, (generate_prose(1), generate_prose(2)), (None, None)
        )
    )
    assert collect_sorted_rows(aligned_df, "doc_id", "shift") == [
        (n, 10 + n) for n in range(60)
    ]
    assert aligned_df.filter("first_position < 9 OR last_position > 35").isEmpty()


def test_jaccard_similarity_reflects_text_overlap(spark):
    a, b, c = (generate_prose(seed, 600) for seed in range(3))
    pairs_df = make_anchored_pairs_df(
        spark, (a, a), (a + b, a + c), (a, b), (None, ""), ("", "x")
    )
    similarity_df = pairs_df.select(
        "doc_id", jaccard_similarity(F.col("anchors"), F.col("other_anchors"))
    )
    assert [value for _, value in collect_sorted_rows(similarity_df)] == [
        1,
        pytest.approx(1 / 3, abs=0.05),
        0,
        1,
        0,
    ]


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    rows = fingerprint_documents(
        make_documents_df(spark, ["x"] * 3, ids=[7, 7, None])
    ).collect()
    assert [row.anchors for row in rows] == [rows[0].anchors] * 3
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []


def test_smer_must_be_shorter_than_kmer():
    with pytest.raises(ValueError, match="s=8 and k=8"):
        fingerprints.syncmer_anchors("text", k=8, s=8)
