"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer is a sequence of k code points. It is a closed syncmer if its first or last s-mer has the
smallest hash. Selection depends only on the k-mer itself, so a passage yields the same anchors
regardless of the surrounding text. About 2 / (k - s + 1) of all k-mers are selected, and two texts
that share 2k - s - 1 consecutive code points always share an anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import iter_utf8_bytes, sizes_to_offsets

KMER_LENGTH = 32
SMER_LENGTH = 8

# Long texts are scanned in overlapping chunks of this many k-mers.
_CHUNK_SIZE = 2**16
# Base of the polynomial hash modulo 2**64. Any odd number works.
_HASH_BASE = 0x9E3779B97F4A7C15


def fingerprint_documents(
    documents: DataFrame, k: int = KMER_LENGTH, s: int = SMER_LENGTH
) -> DataFrame:
    """Return each ``doc_id`` with its ``syncmer_anchors`` as ``anchors``, without a shuffle.

    Produces one row per input row, including duplicates and null ids, so empty input gives an
    empty result. Other columns are ignored regardless of their names.
    """
    return documents.select("doc_id", syncmer_anchors("text", k, s).alias("anchors"))


def syncmer_anchors(
    text: Column | str, k: int = KMER_LENGTH, s: int = SMER_LENGTH
) -> Column:
    """Return the closed syncmers of a text of any length as ordered (position, hash) structs.

    Positions are zero-based code point offsets. An s-mer tied for the minimum counts as the minimum.
    A text too short to contain a syncmer is hashed as a single anchor; empty or null text has none.
    """
    if not 0 < s < k:
        raise ValueError(f"syncmers need 0 < s < k, not s={s} and k={k}")

    @F.arrow_udf("array<struct<position: int, hash: bigint>>")
    def anchors(texts: pa.Array) -> pa.Array:
        powers = [
            _powers(base, _CHUNK_SIZE + k)
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        ]
        positions, hashes = zip(
            *(
                _compute_anchors(encoded, k, s, powers)
                for encoded in iter_utf8_bytes(texts)
            )
        )
        fields = [
            np.concatenate(positions).astype(np.int32),
            np.concatenate(hashes).view(np.int64),
        ]
        return pa.ListArray.from_arrays(
            sizes_to_offsets([len(doc_positions) for doc_positions in positions]),
            pa.StructArray.from_arrays(fields, ["position", "hash"]),
        )

    return anchors(text)


def jaccard_similarity(anchors: Column, other_anchors: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' k-mer hashes, or 1.0 if both are empty."""
    intersection_size = F.size(
        F.array_intersect(anchors["hash"], other_anchors["hash"])
    )
    union_size = F.size(F.array_union(anchors["hash"], other_anchors["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def align_anchors(pairs: DataFrame) -> DataFrame:
    """Locate the shared passages of each document pair (doc_id, anchors, other_id, other_anchors).

    All anchors in a shared passage are offset by the same ``shift``. Returns one row per pair and
    shift, with ``n_anchors`` and the anchors' ``first_position`` and ``last_position`` in the first
    text. A k-mer repeated within a text is matched at its first occurrence.
    """

    def explode_anchors(anchors_column: str, position_column: str) -> DataFrame:
        exploded = pairs.select("doc_id", "other_id", F.inline(anchors_column))
        return exploded.withColumnRenamed("position", position_column)

    all_anchors = explode_anchors("anchors", "here").unionByName(
        explode_anchors("other_anchors", "there"), allowMissingColumns=True
    )
    return (
        all_anchors.groupBy("doc_id", "other_id", "hash")
        .agg(
            F.min("here").alias("position"),
            (F.min("there") - F.min("here")).alias("shift"),
        )
        .filter(F.col("shift").isNotNull())
        .groupBy("doc_id", "other_id", "shift")
        .agg(
            F.count("*").alias("n_anchors"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
        )
    )


def _compute_anchors(
    text: bytes, k: int, s: int, powers: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
    positions = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for start in range(0, len(code_points) - k + 1, _CHUNK_SIZE):
        offsets, kmer_hashes = _find_closed_syncmers(
            code_points[start : start + _CHUNK_SIZE + k - 1], k, s, *powers
        )
        positions.append(offsets + start)
        hashes.append(kmer_hashes)
    if text and not any(map(len, positions)):
        return np.array([0]), np.array([xxhash.xxh64_intdigest(text)], np.uint64)
    return np.concatenate(positions), np.concatenate(hashes)


def _find_closed_syncmers(
    code_points: np.ndarray,
    k: int,
    s: int,
    powers: np.ndarray,
    inverse_powers: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return syncmer offsets and hashes. Each hash is a prefix sum difference scaled to position 0."""
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points * powers[1 : len(prefix_sums)], out=prefix_sums[1:])
    smer_hashes = (prefix_sums[s:] - prefix_sums[:-s]) * inverse_powers[
        : len(prefix_sums) - s
    ]
    window_min, width = smer_hashes, 1
    while width <= k - s:
        stride = min(width, k - s + 1 - width)
        window_min = np.minimum(window_min[:-stride], window_min[stride:])
        width = width + stride
    offsets = np.flatnonzero(
        (smer_hashes[: len(window_min)] == window_min)
        | (smer_hashes[k - s :] == window_min)
    )
    return (
        offsets,
        (prefix_sums[offsets + k] - prefix_sums[offsets]) * inverse_powers[offsets],
    )


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)
