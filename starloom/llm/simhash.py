"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002).

Texts are read once. Fingerprints are then deduplicated, so any number of identical documents
enters the neighbor search as a single row.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import iter_utf8_bytes
from starloom.llm.byte_index import cluster_fingerprints
from starloom.operators.frames import join_null_safe
from starloom.operators.lookup import MATCHING_ROWS, join_lookup_tables
from starloom.operators.staging import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased and duplicate shingles are counted. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts without words hash to 0.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        digests = b"".join(
            _compute_simhash_bytes(doc, shingle_words) for doc in iter_utf8_bytes(texts)
        )
        return pa.array(np.frombuffer(digests, ">i8").astype(np.int64))

    return compute_fingerprints(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; no such pair
    is missed. ``component_id`` is the smallest ID in the connected component. Rows with a null ID
    are matched like any other, and ``component_id`` is null only if every ID in the component is.
    Texts are hashed without truncation; null and empty texts have fingerprint 0. Empty input
    returns no rows, and other columns are ignored regardless of their names.
    """
    hashed_df = stage(
        documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    distinct_df = stage(
        hashed_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    roots_df = cluster_fingerprints(distinct_df.select("fingerprint"), max_distance)
    clustered_df = stage(
        distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    components_df = stage(
        clustered_df.groupBy("root").agg(
            F.min("first_id").alias("component_id"), F.count("*").alias(MATCHING_ROWS)
        )
    )
    component_lookup_df = join_lookup_tables(
        clustered_df, {"root": components_df}
    ).select("fingerprint", "component_id", F.col("copies").alias(MATCHING_ROWS))
    return join_lookup_tables(
        hashed_df, {"fingerprint": stage(component_lookup_df)}
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, with all its columns.

    If several rows share that ID, one row is kept per distinct text.
    """
    groups_df = near_duplicate_groups(documents, shingle_words, max_distance)
    canonical_df = groups_df.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    id_counts_df = stage(canonical_df.groupBy("doc_id").count())
    # The IDs grow with the corpus, so never broadcast them. A hash join avoids sorting the texts.
    canonical_ids_df = id_counts_df.select("doc_id").hint("shuffle_hash")
    deduplicated_df = join_null_safe(
        documents, canonical_ids_df, ["doc_id"], "left_semi"
    )
    if id_counts_df.filter(F.col("count") > 1).isEmpty():
        return deduplicated_df
    return deduplicated_df.dropDuplicates(["doc_id", "text"])


def _compute_simhash_bytes(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, offset, None) for offset in range(width))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, itertools.repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(itertools.islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(words) - width + 1).tobytes()
