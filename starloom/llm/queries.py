"""Queries that run the corpus operators on a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.expressions import text_or_empty
from starloom.llm.main_text import extract_main_text
from starloom.llm.mixing import round_robin_weights, plan_mix
from starloom.llm.packing import pack_examples
from starloom.llm.personal_data import find_personal_data
from starloom.llm.personal_kinds import ENTITY_TYPES
from starloom.llm.quality import evaluate_quality
from starloom.llm.sharding import (
    estimate_record_size,
    shuffle_into_shards,
    write_shards,
)
from starloom.llm.simhash import near_duplicate_groups
from starloom.llm.tables import read_corpus_table, read_documents
from starloom.llm.token_lengths import length_histogram
from starloom.llm.tokens import load_encoder
from starloom.llm.toxicity import score_toxicity, train_toxicity_model
from starloom.operators.staging import create_temp_folder

SOURCE_WEIGHTS = (3, 1, 2)
NUM_SHARDS = 40
NUM_FOLDS = 5


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest for the ``certain`` entity types."""
    certain_types = [
        entity_type.name for entity_type in ENTITY_TYPES if entity_type.certain
    ]

    def filter_spans(*type_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*type_names))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in certain_types
        ),
        F.sha2(serialize_spans(filter_spans(*certain_types)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each chunk."""
    return pack_examples(read_documents(spark, data_dir), load_encoder(spark)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out one fifth of them from training."""
    documents = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scores_df = score_toxicity(
        documents, train_toxicity_model(documents, train_labels_df)
    )
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words are sampled from each document to meet its source's target size."""
    plan_df = plan_mix(
        read_documents(spark, data_dir), round_robin_weights(*SOURCE_WEIGHTS)
    )
    sampled_words = F.col("copies") * F.col("size")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shuffled documents to 40 shards balanced by row count and list the written records."""
    sharded_df = shuffle_into_shards(read_documents(spark, data_dir), NUM_SHARDS)
    return write_shards(
        sharded_df, f"{create_temp_folder(spark, 'shards')}/documents"
    ).select(
        "doc_id",
        estimate_record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and a keep/drop decision from weighted rule votes."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.col("quality").alias("quality_probability"),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and the effect of truncation."""
    return length_histogram(read_documents(spark, data_dir), load_encoder(spark))
