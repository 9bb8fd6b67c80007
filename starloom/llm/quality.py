"""Quality filtering by weak supervision.

Each rule checks one ratio and votes positive or negative, or abstains between its two thresholds.
Rule accuracies are estimated from the votes across the whole corpus, and a document is kept if it
is more likely good than bad. Failing a single rule does not necessarily drop a document.

There are no labels, so the model relies on the corpus containing high-quality text. If it has none,
the low-quality text that fails the fewest rules may be misclassified as good.
"""

from __future__ import annotations

import operator
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import quoted
from starloom.llm.batches import iter_utf8_bytes
from starloom.llm.label_model import LabelModelPriors, LabelModel, fit_label_model, vote
from starloom.operators.frames import get_unused_column_name
from starloom.operators.staging import stage

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for with was on as be "
    "der die das und den von zu mit ist nicht ein auf "
    "le la les de des du et un une est que pour dans "
    "el los las y en del por con para se no"
).split()

# Character classes to count, keyed by metric name.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
    "n_exclamations": "!?",
}
QUALITY_METRICS = [
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_distinct_pairs",
    "n_top_word",
    "n_stop_words",
    "n_stutters",
    "n_lone_marks",
]

# High-quality text passes nearly every rule, while each type of low-quality text fails only some.
_PRIORS = LabelModelPriors(share=0.8, sensitivity=0.98, specificity=0.3, ceiling=0.99)


@dataclass(frozen=True)
class QualityRule:
    """A labeling function that thresholds the ratio ``part / whole``.

    Votes positive at or beyond ``good``, negative at or beyond ``bad``, and abstains in between.
    """

    part: str
    whole: str
    good: float
    bad: float

    def vote(self, metrics: Column) -> Column:
        """Return the rule's vote for a document, abstaining if the ratio is undefined."""
        ratio = F.try_divide(metrics[self.part], metrics[self.whole])
        if self.good < self.bad:
            return vote(ratio <= self.good, ratio >= self.bad)
        return vote(ratio >= self.good, ratio <= self.bad)


RULES = (
    QualityRule("n_symbols", "n_words", good=0.02, bad=0.1),
    QualityRule("n_capitals", "word_chars", good=0.15, bad=0.4),
    QualityRule("n_digits", "word_chars", good=0.1, bad=0.4),
    QualityRule("n_punctuation", "word_chars", good=0.08, bad=0.2),
    QualityRule("n_exclamations", "n_words", good=0.05, bad=0.3),
    QualityRule("n_lone_marks", "n_words", good=0.05, bad=0.2),
    QualityRule("n_dup_lines", "n_lines", good=0.1, bad=0.4),
    QualityRule("n_repeat_words", "n_words", good=0.1, bad=0.3),
    QualityRule("n_stutters", "n_words", good=0.05, bad=0.2),
    QualityRule("n_top_word", "n_words", good=0.12, bad=0.25),
    QualityRule("n_distinct_words", "n_words", good=0.3, bad=0.2),
    QualityRule("n_distinct_pairs", "n_words", good=0.7, bad=0.4),
    QualityRule("n_stop_words", "n_words", good=0.1, bad=0.02),
)


def evaluate_quality(
    documents: DataFrame,
    keep_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return ``keep_cols``, the full-text ``QUALITY_METRICS`` and a quality result for each row.

    ``base_failed`` flags texts with fewer than 20 words (including empty and null texts) or with
    over 30% of their words in repeated 8-grams. ``quality`` is the posterior probability that the
    text is good, given the rules' ``votes``. ``kept`` is true if the base checks pass and
    ``quality`` is at least 0.5. Duplicate rows are each evaluated and each contribute to the model
    fit. Empty input returns no rows, and result columns overwrite ``keep_cols`` of the same name.
    """
    scored_df, result_col = _with_quality_result(documents, keep_cols, rules)
    fields = scored_df.schema[result_col].dataType.names
    return scored_df.withColumns(
        {name: F.col(result_col)[name] for name in fields}
    ).drop(result_col)


def drop_low_quality(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, unchanged.

    Text is never shuffled, and its metrics are computed only once.
    """
    scored_df, result_col = _with_quality_result(documents, documents.columns, rules)
    return scored_df.filter(F.col(result_col)["kept"]).drop(result_col)


def estimate_rule_accuracies(
    df: DataFrame, votes: Column, num_rules: int
) -> LabelModel:
    """Estimate rule accuracies. Collects only vote pattern counts, at most 3 ** num_rules rows."""
    pattern_counts = sorted(df.groupBy(votes).count().collect())
    vote_matrix = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, num_rules
    )
    return fit_label_model(
        vote_matrix, np.array([count for _, count in pattern_counts]), _PRIORS
    )


def compute_text_metrics(text: Column | str) -> Column:
    """Compute ``QUALITY_METRICS`` as a struct. Words are split on ASCII whitespace."""
    byte_values = np.arange(256)
    is_word_char_start = (byte_values >> 6 != 2) & ~np.isin(
        byte_values, list(string.whitespace.encode())
    )
    class_masks = [
        np.isin(byte_values, list(chars.encode()))
        for chars in _CHARACTER_CLASSES.values()
    ]
    byte_masks = np.array([is_word_char_start, *class_masks], np.int64)
    stop_words = {word.encode() for word in STOP_WORDS}
    punctuation = {char.encode() for char in string.punctuation}

    def compute_metrics(doc: bytes) -> list[int]:
        char_counts = byte_masks @ np.bincount(
            np.frombuffer(doc, np.uint8), minlength=256
        )
        words = doc.split()
        lines = [line for line in doc.split(b"\n") if line.strip()]
        word_counts = Counter(words)
        return [
            *char_counts,
            len(words),
            len(lines),
            len(lines) - len(set(lines)),
            _count_words_in_repeated_ngrams(words),
            len(word_counts),
            len(set(pairwise(words))),
            max(word_counts.values(), default=0),
            sum(word_counts[word] for word in word_counts.keys() & stop_words),
            sum(map(operator.eq, words, islice(words, 1, None))),
            sum(word_counts[word] for word in word_counts.keys() & punctuation),
        ]

    @F.arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in QUALITY_METRICS)}>")
    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        metrics = np.array(
            [compute_metrics(doc) for doc in iter_utf8_bytes(texts)], np.int64
        )
        return pa.StructArray.from_arrays(list(metrics.T), QUALITY_METRICS)

    return compute_batch_metrics(text)


def _with_quality_result(
    documents: DataFrame, keep_cols: Sequence[str], rules: Sequence[QualityRule]
) -> tuple[DataFrame, str]:
    """Return a DataFrame of ``keep_cols`` plus a metrics and result struct, and the struct's name."""
    result_col = get_unused_column_name(documents, "verdict")
    metrics_df = stage(
        documents.select(
            *map(quoted, keep_cols), compute_text_metrics("text").alias(result_col)
        )
    )
    metrics = F.col(result_col)
    votes = F.array(*(rule.vote(metrics) for rule in rules))
    quality = estimate_rule_accuracies(metrics_df, votes, len(rules)).posterior_column(
        votes
    )
    num_words = metrics["n_words"]
    num_repeated = metrics["n_repeat_words"]
    base_failed = (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEAT_PERCENT * num_words
    )
    result = F.struct(
        f"{result_col}.*",
        base_failed.alias("base_failed"),
        votes.alias("votes"),
        quality.alias("quality"),
        (~base_failed & (quality >= 0.5)).alias("kept"),
    )
    return metrics_df.withColumn(result_col, result), result_col


def _count_words_in_repeated_ngrams(words: list[bytes]) -> int:
    """Count words covered by repeated n-grams. Only n-grams sharing a hash are compared exactly."""
    ngrams = zip(*(islice(words, offset, None) for offset in range(WINDOW_WORDS)))
    hashes = np.fromiter(map(hash, ngrams), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    first_seen = {}
    is_repeated = bytearray(len(hashes))
    for start in np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist():
        first_start = first_seen.setdefault(
            b" ".join(words[start : start + WINDOW_WORDS]), start
        )
        if first_start != start:
            is_repeated[first_start] = is_repeated[start] = 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(WINDOW_WORDS, np.uint8)))
