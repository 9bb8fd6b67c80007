"""Pack examples into training sequences using vector bin packing with three constraints.

Each sequence is a bin with a capacity for tokens, segments and loss tokens. The dot-product
heuristic (Panigrahy et al., 2011) fills one bin at a time, always choosing the chunk whose demand
vector has the largest dot product with the remaining capacity.

Examples are hash-partitioned by id into pools of bounded size, so neither a source nor a group of
duplicates causes skew. One task tokenizes, chunks and packs each pool, so texts are shuffled once
and token ids are never shuffled. Each pool leaves about one partially filled sequence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.expressions import text_or_empty
from starloom.llm.scatter import with_shuffle_key
from starloom.llm.tokens import BatchEncoder

END_ID = 1
POOL_BYTES = 3 * 2**20
POOL_ROWS = 2048

_SEQUENCES_PER_POOL = 2**32
_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit of a sequence must be at least 1")


def pack_examples(
    examples_df: DataFrame,
    encoder: BatchEncoder,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    end_id: int = END_ID,
    pool_rows: int = POOL_ROWS,
) -> DataFrame:
    """Split examples into chunks that fit ``limits`` and assign each chunk to a sequence.

    An example's tokens are the optional ``prompt`` column, then ``text``, then ``end_id``. All but
    the prompt tokens contribute to the loss. An example is split only if it exceeds a limit; a null
    or empty one contains only ``end_id``. Duplicate rows and rows with null ids are packed normally.
    Ties go to the smaller ``doc_id``, so the result is deterministic. Empty input returns no
    chunks, and other columns are ignored regardless of name.

    Returns one row per chunk: ``doc_id``, ``start`` and ``length`` within the example's
    ``doc_tokens`` tokens, ``loss_tokens`` (counted from the end of the chunk), ``sequence_id``,
    ``offset`` and ``ids`` (little-endian uint32). Sequence ids are not consecutive.
    """
    texts_df = examples_df.select(
        F.col("doc_id").cast("bigint"),
        (text_or_empty(prompt) if prompt else F.lit("")).alias("prompt"),
        text_or_empty().alias("text"),
    )
    total_bytes_expr = F.sum(F.octet_length("prompt") + F.octet_length("text"))
    n_rows, total_bytes = texts_df.agg(F.count("*"), total_bytes_expr).first()
    n_pools = math.ceil(max(1, n_rows / pool_rows, (total_bytes or 0) / POOL_BYTES))
    capacity = np.array(astuple(limits))

    def pack(key: tuple[pa.Scalar], pool: pa.Table) -> pa.Table:
        return _pack_pool(
            pool, key[0].as_py() * _SEQUENCES_PER_POOL, encoder, capacity, end_id
        )

    pooled_df = with_shuffle_key(texts_df, "draw", ["doc_id"]).withColumn(
        "pool", F.pmod("draw", F.lit(n_pools))
    )
    return pooled_df.groupBy("pool").applyInArrow(pack, _CHUNK_SCHEMA)


def assemble_sequences(chunks_df: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``length`` and ordered ``segments``.

    Each segment's offset, length and loss_tokens define the attention and loss masks.
    """
    segment = F.struct("offset", "length", "loss_tokens", "doc_id", "start", "ids")
    grouped_df = chunks_df.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(segment)).alias("all")
    )
    token_ids = F.aggregate(
        "all.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return grouped_df.select(
        "sequence_id",
        F.rpad(token_ids, 4 * length, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        F.transform("all", lambda chunk: chunk.dropFields("ids")).alias("segments"),
    )


def place_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and its offset in that bin along the first resource.

    ``demands`` has a row per resource and a column per item; each item must fit an empty bin.
    Resources are normalized by ``capacity`` so that they are weighted equally.
    """
    bins, offsets = np.zeros((2, demands.shape[1]), np.int64)
    fills_bin = demands[0] == capacity[0]
    current_bin = np.count_nonzero(fills_bin)
    bins[fills_bin] = np.arange(current_bin)
    item_indices = np.flatnonzero(~fills_bin)
    pending_demands = np.ascontiguousarray(demands[:, item_indices])
    scaled_demands = pending_demands / np.square(capacity)[:, None]
    remaining = capacity[:, None].copy()
    for _ in item_indices:
        fits = (pending_demands <= remaining).all(axis=0)
        if not fits.any():
            current_bin = current_bin + 1
            remaining = capacity[:, None].copy()
            fits = (pending_demands <= remaining).all(axis=0)
        best = np.argmax((scaled_demands * remaining).sum(axis=0) * fits)
        bins[item_indices[best]], offsets[item_indices[best]] = (
            current_bin,
            capacity[0] - remaining[0, 0],
        )
        remaining[:, 0] -= pending_demands[:, best]
        pending_demands[:, best] = capacity + 1
    return bins, offsets


def _pack_pool(
    pool: pa.Table,
    first_sequence_id: int,
    encoder: BatchEncoder,
    capacity: np.ndarray,
    end_id: int,
) -> pa.Table:
    pool = pool.sort_by([(name, "ascending") for name in ("doc_id", "prompt", "text")])
    prompt_ids, text_ids = (
        encoder.encode(pool[name].combine_chunks()) for name in ("prompt", "text")
    )
    end_token = np.array([end_id], np.uint32)
    token_ids = [
        np.concatenate([*parts, end_token], dtype="<u4")
        for parts in zip(prompt_ids, text_ids)
    ]
    chunks = [
        (row, *span)
        for row, example in enumerate(token_ids)
        for span in _iter_chunk_spans(len(example), len(prompt_ids[row]), capacity)
    ]
    row_indices, starts, lengths, loss_tokens = np.array(chunks).T
    bins, offsets = place_by_dot_product(
        np.array([lengths, np.ones_like(row_indices), loss_tokens]), capacity
    )
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(row_indices),
            "start": starts,
            "length": lengths,
            "loss_tokens": loss_tokens,
            "doc_tokens": [len(token_ids[row]) for row in row_indices],
            "sequence_id": bins + first_sequence_id,
            "offset": offsets,
            "ids": [
                token_ids[row][start : start + length].tobytes()
                for row, start, length, _ in chunks
            ],
        }
    )


def _iter_chunk_spans(
    total_tokens: int, prompt: int, capacity: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, length, loss_tokens)`` for the longest chunks that fit an empty bin."""
    max_tokens, _, max_loss_tokens = capacity.tolist()
    start = 0
    while start < total_tokens:
        remaining_prompt_tokens = max(prompt - start, 0)
        length = min(
            total_tokens - start, max_tokens, remaining_prompt_tokens + max_loss_tokens
        )
        yield start, length, max(length - remaining_prompt_tokens, 0)
        start += length
