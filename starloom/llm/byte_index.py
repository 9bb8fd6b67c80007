"""Cluster 64-bit fingerprints by Hamming distance using an inverted byte index and a count filter.

Fingerprints that differ in at most d bits have equal bytes at 8 - d positions or more. Matching bytes
are counted for pairs that share a posting list, and pairs that reach this threshold are verified.

There are only 2048 single-byte posting lists, so candidate pairs would grow quadratically with the
corpus. The index therefore stores list intersections: a pair that reaches the threshold has ``depth``
equal bytes among its first d + depth, and shares the list keyed by those bytes. The depth grows with
the corpus to keep lists short, and any remaining long lists are compared in tiles. Both choices only
affect performance. Candidate pairs are never shuffled: each task emits a spanning forest of its edges.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.operators.lookup import MATCHING_ROWS, join_lookup_tables
from starloom.operators.staging import stage
from starloom.session import get_shuffle_partitions

TILE_ROWS = 1024
LINKS_PER_TASK = 1_000_000

_FINGERPRINT_BYTES = 8
_TYPICAL_POSTING_LIST_ROWS = 64
# Number of fingerprints sampled per full tile to estimate posting list lengths.
_INSPECTED_PER_TILE = 32
_EDGE_SCHEMA = "fingerprint bigint, root bigint"


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    depth: int | None = None,
    tile_rows: int = TILE_ROWS,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the smallest fingerprint in its cluster.

    ``fingerprints`` must have one column of distinct values and should be cheap to rescan.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"equal bytes are guaranteed for 0 to 7 bits, not for {max_distance}"
        )
    if depth is None:
        depth = math.ceil(
            math.log(max(fingerprints.count() / _TYPICAL_POSTING_LIST_ROWS, 2), 256)
        )
    depth = min(depth, _FINGERPRINT_BYTES - max_distance)
    position_sets = list(itertools.combinations(range(max_distance + depth), depth))

    search = partial(
        _search_blocks, position_sets=position_sets, max_distance=max_distance
    )
    blocks = _build_candidate_blocks(fingerprints, position_sets, tile_rows)
    edges = stage(blocks.mapInArrow(search, _EDGE_SCHEMA))
    # Merging forests within large partitions first avoids most connected components iterations.
    num_partitions = math.ceil(max(edges.count(), 1) / links_per_task)
    merged = edges.repartition(num_partitions, "fingerprint").mapInArrow(
        _merge_forests, _EDGE_SCHEMA
    )
    return connected_components(merged, "fingerprint", "root").toDF(
        "fingerprint", "root"
    )


def _build_postings(
    fingerprints: DataFrame, position_sets: list[tuple[int, ...]]
) -> DataFrame:
    """Return one row per fingerprint and posting list, keyed by ``positions`` and their ``bytes``."""
    fingerprint = F.col("fingerprint")
    masks = (
        int.from_bytes(
            bytes(255 * (i in positions) for i in range(_FINGERPRINT_BYTES)),
            "little",
            signed=True,
        )
        for positions in position_sets
    )
    keys = F.array(*(fingerprint.bitwiseAND(mask) for mask in masks))
    return fingerprints.select(
        fingerprint, F.posexplode(keys).alias("positions", "bytes")
    )


def _build_candidate_blocks(
    fingerprints: DataFrame, position_sets: list[tuple[int, ...]], tile_rows: int
) -> DataFrame:
    """Collect a block of ``members`` for each short posting list and each tile pair of a long one."""
    sample_interval = max(tile_rows // _INSPECTED_PER_TILE, 1)
    sample = fingerprints.filter(F.hash("fingerprint") % sample_interval == 0)
    long_lists = stage(
        _build_postings(sample, position_sets)
        .groupBy("positions", "bytes")
        .agg((F.count("*") * sample_interval).alias(MATCHING_ROWS))
        .withColumn("tiles", F.ceil(F.col(MATCHING_ROWS) / tile_rows))
        .filter("tiles > 2")
    )
    postings = join_lookup_tables(
        _build_postings(fingerprints, position_sets),
        {("positions", "bytes"): long_lists},
        "left",
    )
    num_tiles = F.coalesce("tiles", F.lit(2))
    return (
        postings.withColumn("own", F.pmod(F.xxhash64("fingerprint"), num_tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .filter("own != other")
        .select(
            "positions",
            "bytes",
            (F.least("own", "other") * num_tiles + F.greatest("own", "other")).alias(
                "block"
            ),
            "fingerprint",
        )
        # Blocks are small but expensive to process, so avoid size-based partition coalescing.
        .repartition(
            get_shuffle_partitions(fingerprints.sparkSession),
            "positions",
            "bytes",
            "block",
        )
        .groupBy("positions", "bytes", "block")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("positions", "members")
    )


def _search_blocks(
    batches: Iterable[pa.RecordBatch],
    position_sets: list[tuple[int, ...]],
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    # A pair can share several posting lists. Deduplicate by emitting it only from the first.
    first_list_by_mask = np.full(2**_FINGERPRINT_BYTES, -1)
    for list_index, positions in reversed(list(enumerate(position_sets))):
        mask = sum(1 << i for i in positions)
        first_list_by_mask[np.arange(2**_FINGERPRINT_BYTES) & mask == mask] = list_index
    edges_by_batch = (
        _find_verified_edges(batch, first_list_by_mask, max_distance)
        for batch in batches
    )
    return _build_spanning_forests(itertools.chain.from_iterable(edges_by_batch))


def _find_verified_edges(
    blocks: pa.RecordBatch, first_list_by_mask: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield pairs within ``max_distance``, one index offset at a time, vectorized across blocks."""
    members = blocks["members"].flatten().to_numpy()
    sizes = blocks["members"].value_lengths().to_numpy()
    block_end = np.repeat(np.cumsum(sizes), sizes)
    list_indices = np.repeat(blocks["positions"].to_numpy(), sizes)
    left = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < block_end[left]]
        diff_bits = (members[left] ^ members[left + offset]).astype("<u8")
        equal_bytes = np.packbits(diff_bits.view(np.uint8) == 0, bitorder="little")
        candidates = np.flatnonzero(
            np.bitwise_count(equal_bytes) >= _FINGERPRINT_BYTES - max_distance
        )
        candidates = candidates[
            first_list_by_mask[equal_bytes[candidates]]
            == list_indices[left[candidates]]
        ]
        matches = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        if len(matches):
            yield np.array([members[matches], members[matches + offset]])


def _merge_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge all edges in a partition at once, so the result does not depend on row order."""
    if edges := [np.array(batch.columns) for batch in batches]:
        yield _edges_to_batch(_link_to_component_roots(np.hstack(edges)))


def _build_spanning_forests(
    edge_arrays: Iterable[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Reduce edge arrays of shape (2, n) to spanning forests, using bounded memory."""
    buffer = [np.empty((2, 0), np.int64)]
    edge_count = 0
    for edges in edge_arrays:
        buffer.append(edges)
        edge_count += edges.shape[1]
        if edge_count > 2 * LINKS_PER_TASK:
            forest = _link_to_component_roots(np.hstack(buffer))
            if forest.shape[1] > LINKS_PER_TASK:
                yield _edges_to_batch(forest)
                forest = forest[:, :0]
            buffer, edge_count = [forest], forest.shape[1]
    yield _edges_to_batch(_link_to_component_roots(np.hstack(buffer)))


def _edges_to_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(edges), ["fingerprint", "root"])


def _link_to_component_roots(edges: np.ndarray) -> np.ndarray:
    """Link each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.array([nodes, nodes[root]])[:, nodes != nodes[root]]
