"""Personal data (PII) detection using weak supervision.

Regex patterns generate candidate spans, and regex, gazetteer and context labelers vote on each.
Expectation-maximization estimates labeler accuracy, and its posteriors are used as soft labels to
train a logistic span classifier. The classifier also has features that no labeler uses, so it can
break ties and classify spans on which all labelers abstain.

Matching, classification and redaction are row-level Spark expressions, so texts are never shuffled
and stay in the JVM. Training only needs the corpus-wide count of each feature combination, of
which there are at most 160,000 and in practice a few hundred.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.expressions import bind_once, prefix_scan, text_or_empty
from starloom.llm.label_model import (
    ABSTAIN,
    AGAINST,
    LabelModelPriors,
    fit_label_model,
    sigmoid,
    vote,
)
from starloom.llm.personal_kinds import IMPERSONAL_CUES, ENTITY_TYPES, EntityType

LABELERS = ("format", "checksum", "gazetteer", "cue", "impersonal_cue", "assignment")
CONTEXT_CHARS = 32

# Cardinality of each feature: the entity type, the labeler votes and three shape features.
_FEATURE_SIZES = (len(ENTITY_TYPES), *[3] * len(LABELERS), 4, 3, 2)
_PRIORS = LabelModelPriors(
    share=0.5, sensitivity=0.8, specificity=0.8, ceiling=0.95, symmetric=True
)
_L2_PENALTY = 0.05
_NEWTON_STEPS = 30
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic model with a weight per feature value and an estimated accuracy per labeler."""

    reliability: dict[str, float]
    weights: list[list[float]]

    def spans(self, text: Column) -> Column:
        """Return the PII spans in ``text`` as (kind, start, end) structs, by kind and then start.

        Offsets are in code points, and the end is exclusive. Spans of different entity types may
        overlap. Candidates with a probability of exactly 0.5 are not flagged.
        """
        weights = F.array(*map(F.lit, self.weights))
        type_names = F.lit([t.name for t in ENTITY_TYPES])
        certain_flags = F.lit([t.certain for t in ENTITY_TYPES])

        def is_personal(span: Column) -> Column:
            terms = F.zip_with(
                weights,
                _extract_features(span),
                lambda feature_weights, value: feature_weights[value],
            )
            log_odds = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
            return certain_flags[span["kind"]] | (log_odds > 0)

        def format_span(span: Column) -> Column:
            return _named_struct(
                kind=type_names[span["kind"]], start=span["start"], end=span["end"]
            )

        return F.transform(
            F.filter(_extract_candidate_spans(text), is_personal), format_span
        )


def train_span_classifier(documents_df: DataFrame) -> SpanClassifier:
    """Train on all candidate spans. With no candidates, only ``certain`` types are detected."""
    candidates_df = documents_df.select(
        F.explode(_extract_candidate_spans(text_or_empty())).alias("span")
    )
    features_df = candidates_df.select(
        _extract_features(F.col("span")).alias("features")
    )
    count_rows = sorted(features_df.groupBy("features").count().collect())
    features = np.array([row.features for row in count_rows], int).reshape(
        -1, len(_FEATURE_SIZES)
    )
    counts = np.array([row["count"] for row in count_rows])

    votes = features[:, 1 : 1 + len(LABELERS)] + AGAINST
    label_model = fit_label_model(votes, counts, _PRIORS)
    sample_weights = counts * (votes != ABSTAIN).any(axis=1)
    weights = _fit_logistic(features, label_model.posterior(votes), sample_weights)
    return SpanClassifier(
        dict(zip(LABELERS, label_model.sensitivity.tolist())), weights
    )


def find_personal_data(
    documents_df: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for every row, including duplicates.

    Texts are searched in full, with no length limit; null or empty texts have no spans. By default
    the classifier is trained on ``documents_df``. Null ids are passed through, empty input returns
    no rows, and other columns are ignored.
    """
    classifier = classifier or train_span_classifier(documents_df)
    return documents_df.select(
        "doc_id", classifier.spans(text_or_empty()).alias("spans")
    )


def redact_personal_data(
    documents_df: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its type, such as ``[EMAIL]``.

    All rows are kept. Overlapping spans merge into the first one's placeholder. Null text stays null.
    """
    classifier = classifier or train_span_classifier(documents_df)
    text = F.col("text")
    redacted_text = bind_once(
        classifier.spans(text_or_empty()),
        lambda spans: F.when(F.size(spans) == 0, text).otherwise(
            _redact_spans(text, spans)
        ),
    )
    return documents_df.withColumn("text", redacted_text)


def _extract_candidate_spans(text: Column) -> Column:
    """Return structs of kind (entity type index), start, end, value and left context (``before``)."""

    def find_matches(entity_type: EntityType) -> Column:
        return bind_once(
            F.regexp_extract_all(text, F.lit(entity_type.pattern), 0),
            lambda values: _named_struct(
                kind=F.lit(ENTITY_TYPES.index(entity_type)),
                values=values,
                gaps=F.when(F.size(values) > 0, F.split(text, entity_type.pattern)),
            ),
        )

    def is_valid_candidate(span: Column) -> Column:
        return _dispatch_by_kind(
            span, "admits", lambda validator: validator(span["value"])
        ).otherwise(True)

    match_arrays = (
        F.when(
            text.rlike(prefilter), F.array(*map(find_matches, entity_types))
        ).otherwise(F.array())
        for prefilter, entity_types in itertools.groupby(
            ENTITY_TYPES, operator.attrgetter("needs")
        )
    )
    non_empty_matches = F.filter(
        F.concat(*match_arrays), lambda found: found["gaps"].isNotNull()
    )
    return F.filter(
        F.flatten(F.transform(non_empty_matches, _add_match_offsets)),
        is_valid_candidate,
    )


def _add_match_offsets(found: Column) -> Column:
    """Convert matches to spans, computing offsets from a prefix sum of gap and match lengths."""
    values, gaps = found["values"], found["gaps"]
    offset_deltas = F.transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    return F.transform(
        prefix_scan(offset_deltas, operator.add),
        lambda end, i: _named_struct(
            kind=found["kind"],
            start=end - F.length(values[i]),
            end=end,
            value=values[i],
            before=F.right(gaps[i], F.lit(CONTEXT_CHARS)),
        ),
    )


def _extract_features(span: Column) -> Column:
    """Return the span's categorical features as an array of zero-based indices."""
    value = span["value"]
    left_context = span["before"]
    length_bucket = F.least(F.floor(F.length(value) / 10), F.lit(3))
    prev_char_class = (
        F.when(left_context.rlike(r"\w\z"), 2)
        .when(left_context.rlike(r"\S\z"), 1)
        .otherwise(0)
    )
    has_separators = value.rlike("[ .-]")
    shape_features = (
        feature.cast("int")
        for feature in (length_bucket, prev_char_class, has_separators)
    )
    return F.array(
        span["kind"],
        *(labeler_vote - AGAINST for labeler_vote in _labeler_votes(span)),
        *shape_features,
    )


def _labeler_votes(span: Column) -> list[Column]:
    """Return one vote expression per labeler, in ``LABELERS`` order."""
    value = span["value"]
    left_context = span["before"]

    def matches(field: str) -> Column:
        return _dispatch_by_kind(
            span, field, lambda pattern: value.rlike(rf"\A(?:{pattern})\z")
        )

    def context_contains(words: str) -> Column:
        return left_context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})")

    has_valid_checksum = _dispatch_by_kind(
        span, "checksum", lambda validator: validator(value)
    )
    has_cue = _dispatch_by_kind(span, "cues", context_contains)
    return [
        vote(matches("well_formed"), matches("ill_formed")),
        vote(has_valid_checksum, ~has_valid_checksum),
        vote(matches("listed"), matches("excluded")),
        vote(has_cue, _dispatch_by_kind(span, "wants_cue", F.lit) & ~has_cue),
        vote(False, context_contains(IMPERSONAL_CUES)),
        vote(left_context.rlike(r"""[=:] ?["']?\z"""), False),
    ]


def _dispatch_by_kind(span: Column, field: str, build_expr: Callable) -> Column:
    """Apply ``build_expr`` to ``field`` of the span's entity type, or return null if it is unset."""
    case_expr = F.when(F.lit(False), None)
    for type_index, entity_type in enumerate(ENTITY_TYPES):
        if field_value := getattr(entity_type, field):
            case_expr = case_expr.when(
                span["kind"] == type_index, build_expr(field_value)
            )
    return case_expr


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[list[float]]:
    """Fit ridge logistic regression to soft labels using Newton's method with step halving."""
    design_matrix = np.hstack(
        [np.eye(size)[values] for size, values in zip(_FEATURE_SIZES, features.T)]
    )

    def compute_loss(coefs: np.ndarray) -> float:
        log_odds = design_matrix @ coefs
        return (
            counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + _L2_PENALTY * coefs @ coefs / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(design_matrix @ weights)
        gradient = (
            design_matrix.T @ (counts * (predicted - labels)) + _L2_PENALTY * weights
        )
        hessian = (
            design_matrix.T * (counts * predicted * (1 - predicted))
        ) @ design_matrix
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights = min(
            (weights - step / 2**halvings for halvings in range(8)), key=compute_loss
        )
    return [part.tolist() for part in np.split(weights, np.cumsum(_FEATURE_SIZES)[:-1])]


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing the text as UTF-32 for constant-time indexing."""

    def build_redacted_text(inputs: Column) -> Column:
        sorted_spans = inputs["ordered"]
        running_max_ends = inputs["covered"]
        utf32_bytes = inputs["wide"]

        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), byte_slice), "UTF-32"
            )

        def render_gap_and_placeholder(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        trailing_text = slice_text(F.element_at(running_max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_gap_and_placeholder), ""),
            trailing_text,
        )

    def prepare_inputs(sorted_spans: Column) -> Column:
        running_max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        return _named_struct(
            ordered=sorted_spans,
            covered=running_max_ends,
            wide=F.encode(text, "UTF-32"),
        )

    sortable_spans = F.transform(
        spans,
        lambda span, i: _named_struct(
            start=span["start"], rank=i, end=span["end"], kind=span["kind"]
        ),
    )
    return bind_once(
        bind_once(F.sort_array(sortable_spans), prepare_inputs), build_redacted_text
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
