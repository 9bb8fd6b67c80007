"""Exact token counts for any context limit, computed in one pass over the corpus.

Documents are grouped by token length. A corpus of T tokens has at most sqrt(2T) + 1 distinct
lengths, and suffix sums over this histogram answer later queries without rescanning the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tokens import BatchEncoder
from starloom.operators.numbering import add_running_total
from starloom.operators.staging import stage


def length_histogram(documents: DataFrame, encoder: BatchEncoder) -> DataFrame:
    """Build a histogram with one row per token length, ``n_tokens``.

    The ``documents`` column counts documents of that length. ``documents_at_least`` and
    ``tokens_at_least`` are suffix sums over that length and all greater ones. ``quantile`` is the
    fraction of documents at or below that length, and ``truncated_tokens`` is what remains of
    ``total_tokens`` after truncating every document to it.

    Texts are encoded in full, null and empty texts have 0 tokens, and duplicate rows are counted.
    Only the ``text`` column is read. Empty input returns no rows.
    """
    lengths_df = documents.select(encoder.token_count("text").alias("n_tokens"))
    histogram = stage(
        lengths_df.groupBy("n_tokens").agg(
            F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        )
    )
    total_documents, total_tokens = histogram.agg(
        F.sum("documents"), F.sum("tokens")
    ).first()
    for name in ("documents", "tokens"):
        histogram = add_running_total(
            histogram, [F.desc("n_tokens")], name, f"{name}_at_least", "place"
        )
    longer_docs = F.col("documents_at_least") - F.col("documents")
    return histogram.select(
        "n_tokens",
        "documents",
        "documents_at_least",
        "tokens_at_least",
        F.lit(total_documents).cast("bigint").alias("total_documents"),
        F.lit(total_tokens).cast("bigint").alias("total_tokens"),
    ).withColumns(
        {
            "quantile": (F.col("total_documents") - longer_docs)
            / F.col("total_documents"),
            "truncated_tokens": F.col("total_tokens")
            - _excess_tokens(F.col("n_tokens")),
        }
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return truncation totals for each ``context_limit``.

    ``documents_cut`` counts truncated documents; ``truncated_tokens`` counts the remaining tokens.
    """
    limit = F.col("context_limit")
    is_truncated = F.col("n_tokens") > limit
    dropped_tokens = F.when(is_truncated, _excess_tokens(limit)).otherwise(0)
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
        )
        .groupBy("context_limit")
        .agg(
            F.max(F.when(is_truncated, F.col("documents_at_least")).otherwise(0)).alias(
                "documents_cut"
            ),
            F.min(F.col("total_tokens") - dropped_tokens).alias("truncated_tokens"),
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers each given fraction (``share``) of documents."""
    exact_probabilities = F.array(*(F.lit(Decimal(str(p))) for p in probabilities))
    cumulative_docs = (
        F.col("total_documents") - F.col("documents_at_least") + F.col("documents")
    )
    return (
        histogram.withColumn("share", F.explode(exact_probabilities))
        .filter(cumulative_docs >= F.col("share") * F.col("total_documents"))
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _excess_tokens(limit: Column) -> Column:
    """Count the tokens beyond ``limit`` in documents at least as long as the row's ``n_tokens``."""
    return F.col("tokens_at_least") - limit * F.col("documents_at_least")
