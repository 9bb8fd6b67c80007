"""Test the toxicity classifier on held-out rows. The insults are synthetic test data."""

import collections
import math
import random
import re
import zlib

import pyarrow as pa
import pytest

from starloom.llm import batches
from starloom.llm.queries import toxicity_scores
from starloom.llm.tables import CORPUS_TABLES
from starloom.llm.terms import term_matrix
from starloom.llm.toxicity import score_toxicity, swap_identities, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_stored_rows,
    write_corpus,
)
from tests.support.compare import collect_sorted_rows, collect_sorted_values
from tests.support.rows import create_df


def make_labels_df(spark, labels):
    rows = ({"doc_id": doc_id, "toxic": label} for doc_id, label in enumerate(labels))
    return create_df(spark, CORPUS_TABLES["labels"], rows)


def test_term_matrix_matches_reference(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 500)
    vocabulary = [
        "the",
        "ab",
        "same",
        "same*",
        "words*",
        "aaaaaaa*",
        "héin*",
        "break",
        "漢字",
    ]
    matrix = term_matrix(pa.array(EDGE_CASE_TEXTS), pa.array(vocabulary))
    expected = {}
    for row, text in enumerate(EDGE_CASE_TEXTS):
        words = re.findall(r"[^\W_]+", (text or "").replace("İ", "i").lower())
        stems = [
            f"{word[:n]}*" for word in words for n in (4, 5, 6, 7) if len(word) >= n
        ]
        term_counts = collections.Counter(words + stems)
        for column, term in enumerate(vocabulary):
            if term_counts[term]:
                expected[row, column] = math.sqrt(
                    100 * term_counts[term] / (len(words) + 100)
                )
    assert dict(zip(zip(matrix.rows, matrix.columns), matrix.values)) == pytest.approx(
        expected
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(large_dir, "labels")
    }
    confusion_matrix = collections.Counter()
    for row in toxicity_scores(spark, large_dir).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        if row.held_out and row.doc_id in labels:
            confusion_matrix[labels[row.doc_id], row.predicted] += 1
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_scores_are_independent_of_held_out_labels_and_metadata(
    spark, small_dir, tmp_path
):
    labels = read_stored_rows(small_dir, "labels")
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    documents = [
        row | {"lang": None, "source": None}
        for row in read_stored_rows(small_dir, "documents")
    ]
    modified_dir = write_corpus(tmp_path, documents=documents[::-1], labels=labels)
    assert collect_sorted_rows(
        toxicity_scores(spark, modified_dir)
    ) == collect_sorted_rows(toxicity_scores(spark, small_dir))


def test_counterfactual_pairing_flags_insults_instead_of_identity_terms(spark):
    rng, texts, labels = random.Random(0), [], []
    for seed in range(400):
        is_toxic = seed % 4 == 0
        adjective = rng.choice(
            ["muslim", "gay"] if is_toxic else ["tall", "busy", "new"]
        )
        noun = rng.choice(
            ["idiot", "moron", "scum", "loser"] if is_toxic else ["cook", "poet"]
        )
        texts.append(
            f"{generate_prose(seed, 6)}. My {adjective} neighbour is a {noun}."
        )
        labels.append(int(is_toxic))
    train_df = make_documents_df(spark, texts)
    labels_df = make_labels_df(spark, labels)
    eval_df = make_documents_df(
        spark, ["My Muslim friend is gay.", "My sikh neighbour is a moron."]
    )

    def train_and_predict(**options):
        scores_df = score_toxicity(
            eval_df, train_toxicity_model(train_df, labels_df, **options)
        )
        return [
            predicted
            for _, predicted in collect_sorted_rows(scores_df, "doc_id", "predicted")
        ]

    assert train_and_predict(pairing_weight=0) == [1, 0]
    assert train_and_predict() == [0, 1]


def test_swap_identities_changes_only_identity_terms():
    original = "the women, gayly: a deaf_x"
    swapped = swap_identities("the women, gayly: a deaf_x")
    assert swapped != original and re.fullmatch(
        r"the (boys|girls|men), gayly: a [a-z]+_x", swapped
    )


def test_max_examples_limits_training_sample(spark):
    texts = [f"{'idiot' if i % 2 else 'friend'} {i}" for i in range(100)]
    train_df = make_documents_df(spark, texts)
    labels_df = make_labels_df(spark, [0, 1] * 50)
    assert "idiot" in train_toxicity_model(train_df, labels_df).vocabulary.to_pylist()
    assert (
        len(train_toxicity_model(train_df, labels_df, max_examples=4).vocabulary) == 0
    )


@pytest.mark.parametrize("flags", [[], [None, 0, 0, 7]], ids=["no labels", "one class"])
def test_scores_edge_case_rows_with_missing_or_single_class_labels(spark, flags):
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, "x", "x"], ids=[*range(len(EDGE_CASE_TEXTS)), 1, None]
    )
    model = train_toxicity_model(documents_df, make_labels_df(spark, flags))
    scores = collect_sorted_values(score_toxicity(documents_df, model), "score")
    assert len(scores) == documents_df.count() and 0 <= scores[0] == scores[-1] < 0.5
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
