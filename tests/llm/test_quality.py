"""Test quality metrics against a reference and verdicts against labels. Junk text is synthetic."""

import collections
import random

import pytest

from starloom.llm.label_model import AGAINST
from starloom.llm.quality import drop_low_quality, evaluate_quality
from starloom.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_stored_rows,
    split_words,
)
from tests.support.compare import collect_sorted_rows, collect_sorted_values


def reference_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = collections.Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def junk(seed):
    words = generate_prose(seed).split()
    variants = (
        " ".join(f"{word}$%&" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:12] for _ in range(7)),
    )
    return variants[seed % len(variants)]


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b\n", "<é>\t", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n)) for n in range(150)),
    ]
    passage = " ".join(f"w{n}" for n in range(15))
    texts += [
        f"{passage} {generate_prose(3, word_count)} {passage}"
        for word_count in (69, 70)
    ]
    for row, text in zip(
        sorted(evaluate_quality(make_documents_df(spark, texts)).collect()), texts
    ):
        assert reference_measures(text).items() <= row.asDict().items()
        assert row.kept == (not row.base_failed and row.quality >= 0.5)
    assert [reference_measures(text)["base_failed"] for text in texts[-2:]] == [
        True,
        False,
    ]


def test_rejects_junk_but_tolerates_a_single_rule_violation(spark):
    symbol_heavy_text = (
        generate_prose(0) + " $5" * 3 + " and R&D" * 3 + " <b>#1 100%</b>" * 3
    )
    texts = [
        symbol_heavy_text,
        *(generate_prose(seed) for seed in range(1, 200)),
        *map(junk, range(40)),
    ]
    verdicts_df = evaluate_quality(make_documents_df(spark, texts))
    assert collect_sorted_values(verdicts_df.filter("kept"), "doc_id") == list(
        range(200)
    )
    assert verdicts_df.filter("doc_id = 0").first().votes.count(AGAINST) == 1


@pytest.mark.parametrize("junk_count", [0, 240])
def test_verdicts_are_independent_of_junk_ratio(spark, junk_count):
    texts = [
        *(generate_prose(seed, 20 + 7 * seed) for seed in range(100)),
        *map(junk, range(junk_count)),
    ]
    assert collect_sorted_values(
        drop_low_quality(make_documents_df(spark, texts)), "doc_id"
    ) == list(range(100))


def test_rule_unsuited_to_corpus_is_downweighted(spark):
    vowel_mapping = {ord(vowel): f"{vowel}h" for vowel in "aeiou"}
    unknown_language_texts = [
        generate_prose(seed).translate(vowel_mapping) for seed in range(300)
    ]
    verdicts_df = evaluate_quality(
        make_documents_df(spark, [*unknown_language_texts, *map(junk, range(60))])
    )
    assert all(AGAINST in row.votes for row in verdicts_df.collect())
    assert collect_sorted_values(
        verdicts_df.filter("kept AND quality > 0.99"), "doc_id"
    ) == list(range(300))


def test_verdicts_agree_with_unseen_labels(spark, large_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(large_dir, "labels")
    }
    verdicts = quality_verdicts(spark, large_dir).filter("NOT base_failed").collect()
    confusion_matrix = collections.Counter(
        (labels.get(row.doc_id), row.kept) for row in verdicts
    )
    assert confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.03 * confusion_matrix[0, False]


def test_filter_preserves_passing_rows_with_duplicate_or_null_ids(spark):
    documents_df = make_documents_df(
        spark,
        [generate_prose(1), generate_prose(1), None, generate_prose(2)],
        ids=[1, 1, 1, None],
    )
    assert collect_sorted_rows(drop_low_quality(documents_df)) == collect_sorted_rows(
        documents_df.dropna(subset="text")
    )
    assert drop_low_quality(make_documents_df(spark, [])).collect() == []
