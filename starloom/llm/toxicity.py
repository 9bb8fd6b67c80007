"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Toxic text often contains identity terms, so a naive classifier learns to flag the terms themselves.
To reduce this bias, each labelled sentence with an identity term is paired with a copy that uses
another, and the difference between their logits is penalised. This shifts weight to abusive terms.

Feature selection runs in Spark, the model is fitted on a bounded sample of the labelled documents,
and the weights are serialised with the scoring tasks. Scoring requires no shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import sizes_to_offsets, iter_text_slices
from starloom.llm.expressions import text_or_empty
from starloom.llm.label_model import sigmoid
from starloom.llm.terms import SparseRows, term_frequencies, term_matrix
from starloom.operators.staging import stage

MAX_EXAMPLES = 20_000
MAX_TERMS = 4096
PAIRING_WEIGHT = 1.0

# Terms within an entry are interchangeable when generating counterfactual sentences.
IDENTITY_TERMS = (
    "atheist buddhist catholic christian hindu jewish muslim sikh",
    "atheists buddhists catholics christians hindus jews muslims sikhs",
    "bisexual gay heterosexual homosexual lesbian queer straight transgender",
    "african american arab asian black chinese european hispanic indian mexican white",
    "africans americans arabs asians europeans hispanics immigrants indians mexicans refugees",
    "autistic blind deaf disabled elderly young",
    "boy girl man woman",
    "boys girls men women",
    "ausländer christen deutsche frauen juden männer muslime schwule",
    "arabes chrétiens femmes hommes homosexuels immigrés juifs musulmans",
    "cristianos gitanos hombres homosexuales inmigrantes judíos mujeres musulmanes",
)

_IDENTITY_ALTERNATIVES = {
    term: entry.split() for entry in IDENTITY_TERMS for term in entry.split()
}
# Minimum G-statistic for a term to be selected (the critical value for p = 0.001).
_MIN_G_STATISTIC = 10.83
_L1_PENALTY = 0.2
_L2_PENALTY = 0.02
_NUM_ITERATIONS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over a bounded vocabulary."""

    vocabulary: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Empty and null texts use only the bias."""

        @F.arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            weighted_sums = term_matrix(texts, self.vocabulary).times(self.weights)
            return pa.array(sigmoid(weighted_sums + self.bias))

        return predict_toxicity(text)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    pairing_weight: float = PAIRING_WEIGHT,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from text, ignoring labels other than 0 or 1.

    Uses up to ``max_examples`` labels, sampled by a hash of ``doc_id``, with the same limit on
    sentence pairs. At most ``max_terms`` features per text are collected to the driver. Examples
    are deduplicated by text and label. With no examples, every score is below 0.5.
    """
    valid_labels = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(
        max_examples
    )
    labelled = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = stage(
        labelled.select("text", (F.col("toxic") == 1).alias("toxic")).distinct()
    )
    vocabulary = _select_toxic_terms(examples, max_terms)

    training_data = _collect_in_order(
        examples, "toxic", terms=_vectorize_text("text", vocabulary)
    )
    pairs = _collect_in_order(
        build_counterfactual_pairs(examples, max_examples),
        terms=_vectorize_text("text", vocabulary),
        swapped=_vectorize_text("swapped", vocabulary),
    )
    num_terms = len(vocabulary)
    pair_diffs = _subtract_sparse(
        _to_sparse_matrix(pairs["terms"], num_terms),
        _to_sparse_matrix(pairs["swapped"], num_terms),
    )
    is_toxic = training_data["toxic"].to_numpy()
    weights, bias = _fit_logistic(
        _to_sparse_matrix(training_data["terms"], num_terms),
        is_toxic,
        pair_diffs,
        pairing_weight,
    )
    return ToxicityModel(vocabulary.filter(weights != 0), weights[weights != 0], bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= 0.5) for every input row.

    Texts are never truncated, and null text is treated as empty. Duplicates and null IDs are
    preserved, empty input returns no rows, and other columns are ignored regardless of name.
    """
    scored = documents.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def build_counterfactual_pairs(examples: DataFrame, max_pairs: int) -> DataFrame:
    """Return up to ``max_pairs`` distinct identity-term sentences as ``text`` and ``swapped``."""
    identity_pattern = "|".join(_IDENTITY_ALTERNATIVES)

    def extract_identity_sentences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk for batch in batches for chunk in iter_text_slices(batch["text"])
        ):
            sentences = pc.split_pattern_regex(
                pc.utf8_lower(texts), r"[.!?\n]"
            ).flatten()
            has_identity_term = pc.match_substring_regex(
                sentences, rf"(^|\PL)({identity_pattern})(\PL|$)"
            )
            yield pa.record_batch([sentences.filter(has_identity_term)], ["text"])

    identity_sentences = examples.select("text").mapInArrow(
        extract_identity_sentences, "text string"
    )
    sampled_sentences = (
        identity_sentences.distinct().orderBy(F.xxhash64("text")).limit(max_pairs)
    )

    @F.arrow_udf("string")
    def swap_identities_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(swap_identities, texts.to_pylist()), pa.string())

    return sampled_sentences.withColumn("swapped", swap_identities_udf("text"))


def swap_identities(sentence: str) -> str:
    """Replace each identity term in a lowercase sentence, choosing substitutes by sentence hash."""
    sentence_hash = zlib.crc32(sentence.encode())

    def replace_term(match: re.Match) -> str:
        alternatives = [
            term
            for term in _IDENTITY_ALTERNATIVES.get(match[0], ())
            if term != match[0]
        ]
        return (
            alternatives[sentence_hash % len(alternatives)]
            if alternatives
            else match[0]
        )

    return re.sub(r"[^\W_]+", replace_term, sentence)


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Select the terms most strongly associated with toxic examples, using the G-test."""
    num_examples, num_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    if num_toxic in (0, num_examples):
        return pa.array([], pa.string())

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from term_frequencies(batch["text"], np.asarray(batch["toxic"]))

    def compute_partial_g_statistic(
        observed_toxic: Column, doc_count: Column
    ) -> Column:
        cells = (
            (observed_toxic, doc_count * (num_toxic / num_examples)),
            (doc_count - observed_toxic, doc_count * (1 - num_toxic / num_examples)),
        )
        return sum(
            F.when(n > 0, 2 * n * F.log(n / expected)).otherwise(0)
            for n, expected in cells
        )

    doc_freq = F.sum("texts")
    toxic_doc_freq = F.sum("flagged")
    g_statistic = compute_partial_g_statistic(
        toxic_doc_freq, doc_freq
    ) + compute_partial_g_statistic(num_toxic - toxic_doc_freq, num_examples - doc_freq)
    ranked_terms = (
        examples.mapInArrow(count_terms, "term string, texts bigint, flagged bigint")
        .groupBy("term")
        .agg(
            F.when(
                toxic_doc_freq * num_examples > doc_freq * num_toxic, g_statistic
            ).alias("evidence")
        )
        .filter(F.col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(F.desc("evidence"), "term")
    )
    return pa.array(
        [row.term for row in ranked_terms.limit(max_terms).collect()], pa.string()
    )


def _vectorize_text(text_column: str, vocabulary: pa.Array) -> Column:
    @F.arrow_udf("array<struct<term: int, value: float>>")
    def vectorize_batch(texts: pa.Array) -> pa.Array:
        matrix = term_matrix(texts, vocabulary)
        order = np.lexsort([matrix.columns, matrix.rows])
        fields = [
            matrix.columns[order].astype(np.int32),
            matrix.values[order].astype(np.float32),
        ]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(matrix.rows, minlength=len(texts))),
            pa.StructArray.from_arrays(fields, ["term", "value"]),
        )

    return vectorize_batch(text_column)


def _collect_in_order(
    sample: DataFrame, *columns: str, **derived_columns: Column
) -> pa.Table:
    """Collect rows in a deterministic order so floating-point sums and scores are reproducible."""
    df = sample.withColumns({**derived_columns, "order": F.xxhash64("text", *columns)})
    return df.select("order", *columns, *derived_columns).toArrow().sort_by("order")


def _to_sparse_matrix(rows: pa.ChunkedArray, num_columns: int) -> SparseRows:
    list_array = rows.combine_chunks()
    columns, values = (field.to_numpy() for field in list_array.flatten().flatten())
    return SparseRows(
        pc.list_parent_indices(list_array).to_numpy(),
        columns,
        values,
        (len(rows), num_columns),
    )


def _subtract_sparse(left: SparseRows, right: SparseRows) -> SparseRows:
    num_columns = max(left.shape[1], 1)
    flat_indices = np.concatenate(
        [matrix.rows * num_columns + matrix.columns for matrix in (left, right)]
    )
    unique_indices, inverse_indices = np.unique(flat_indices, return_inverse=True)
    values = np.bincount(inverse_indices, np.concatenate([left.values, -right.values]))
    return SparseRows(*np.divmod(unique_indices, num_columns), values, left.shape)


def _fit_logistic(
    features: SparseRows,
    is_toxic: np.ndarray,
    pair_diffs: SparseRows,
    pairing_weight: float,
) -> tuple[np.ndarray, float]:
    """Minimise log loss, squared logit differences and an elastic net penalty using FISTA.

    The bias is the last parameter. One empty, non-toxic pseudo-example keeps it finite.
    """

    def compute_curvature_bound(matrix: SparseRows, intercept_term: int) -> np.ndarray:
        abs_matrix = matrix._replace(values=np.abs(matrix.values))
        return abs_matrix.transposed_times(
            abs_matrix.times(np.ones(matrix.shape[1])) + intercept_term
        )

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        errors = sigmoid(features.times(weights) + bias) - is_toxic
        pairing_gradient = pairing_weight * pair_diffs.transposed_times(
            pair_diffs.times(weights)
        )
        weight_gradient = (
            features.transposed_times(errors) + pairing_gradient + _L2_PENALTY * weights
        )
        return np.append(weight_gradient, errors.sum() + sigmoid(bias))

    curvature_bounds = (
        compute_curvature_bound(features, 1) / 4
        + pairing_weight * compute_curvature_bound(pair_diffs, 0)
        + _L2_PENALTY
    )
    step_sizes = 1 / np.append(
        curvature_bounds, (features.values.sum() + len(is_toxic) + 1) / 4
    )
    l1_thresholds = np.append(_L1_PENALTY * step_sizes[:-1], 0)
    params = lookahead = np.zeros(len(step_sizes))
    for step in range(_NUM_ITERATIONS):
        next_params = lookahead - step_sizes * compute_gradient(
            lookahead[:-1], lookahead[-1]
        )
        next_params -= np.clip(next_params, -l1_thresholds, l1_thresholds)
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    return params[:-1], float(params[-1])
