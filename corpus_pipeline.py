"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. Its result is
materialized as Parquet in shared storage, so losing an executor recomputes at most part of one
stage. All stages except the last return only the columns of ``documents``.
Every stage processes texts without truncation and accepts empty input.

    spark-submit --py-files starloom.zip corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.mixing import apply_mix, round_robin_weights, plan_mix
from starloom.llm.packing import pack_examples
from starloom.llm.personal_data import redact_personal_data
from starloom.llm.quality import drop_low_quality
from starloom.llm.queries import SOURCE_WEIGHTS
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.tables import DOCUMENT_COLUMNS, read_documents
from starloom.llm.tokens import load_encoder
from starloom.operators.staging import stage, temporary_staging
from starloom.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts. Does not deduplicate."""
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, by smallest id. Texts with no words form one cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted = redact_personal_data(docs.select(*DOCUMENT_COLUMNS))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice according to the source weights, preserving its id.

    Null is treated as a separate source. Empty texts are dropped.
    """
    documents = docs.select(*DOCUMENT_COLUMNS)
    return apply_mix(
        documents, plan_mix(documents, round_robin_weights(*SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return the chunks with token ids and checksums."""
    return pack_examples(docs, load_encoder(spark)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory.

    Each stage's intermediate files are deleted as soon as the next stage finishes.
    """
    *transforms, final_transform = (transform for _, transform in STAGES)
    docs = read_documents(spark, sf_dir)
    previous_staging = ExitStack()
    for transform in transforms:
        with previous_staging, temporary_staging() as current_staging:
            docs = stage(transform(spark, docs, sf_dir))
            previous_staging = current_staging.pop_all()
    with previous_staging:
        return stage(final_transform(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
