"""Test encoding, the token length histogram and sequence packing against the tokenizers library."""

import collections
import json
import os
import random
import zlib
from dataclasses import astuple
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.errors import SettingsError
from starloom.llm import batches
from starloom.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    place_by_dot_product,
)
from starloom.llm.queries import packed_pieces
from starloom.llm.token_lengths import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from starloom.llm.tokens import (
    DEFAULT_TOKENIZER_FILE,
    TOKENIZER_DIR_ENV_VAR,
    load_encoder,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_stored_rows,
)
from tests.support.compare import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0\u2003\u3000<.1aé漢",
    "'s",
    "'ll",
    "<|endoftext|>",
    " the",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(spark):
    return load_encoder(spark)


def unpack_token_ids(id_bytes):
    return np.frombuffer(id_bytes, "<u4").tolist()


def group_by_sequence(pieces):
    sequences = collections.defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    return sequences


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        )
    )
)
def test_batch_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == list(map(ids_of, texts))


def test_long_and_edge_case_texts_are_fully_encoded_across_slices(
    encoder, ids_of, monkeypatch
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 1000)
    texts = [*EDGE_CASE_TEXTS, "a b" + "\n" * 1_100_000 + "c", None]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
        map(ids_of, texts)
    )


def test_invalid_utf8_byte_is_replaced_without_failing_the_job(spark, encoder, ids_of):
    # The text is intentionally malformed: 0xFF is never valid in UTF-8.
    malformed_df = spark.sql("SELECT 1L AS doc_id, CAST(X'6120FF62' AS STRING) AS text")
    (piece,) = pack_examples(malformed_df, encoder).collect()
    assert unpack_token_ids(piece.ids) == [*ids_of("a \N{REPLACEMENT CHARACTER}b"), 1]


def test_rejects_unsupported_tokenizer(spark, tokenizer_file, tmp_path):
    config = json.loads(tokenizer_file.read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(config))
    with pytest.raises(SettingsError, match="not a plain byte-level BPE"):
        load_encoder(spark, str(tmp_path / "lower.json"))


def test_histogram_gives_exact_truncated_totals_and_quantiles(
    spark, as_if_large, encoder, ids_of
):
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(seed, seed % 30) for seed in range(88))]
    lengths = sorted(len(ids_of(text)) for text in texts)
    histogram_df = length_histogram(
        make_documents_df(spark, texts, ids=[None, 1] * 50), encoder
    )

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    assert collect_sorted_rows(
        histogram_df, "n_tokens", "documents", "quantile", "truncated_tokens"
    ) == [
        (
            n,
            lengths.count(n),
            sum(length <= n for length in lengths) / 100,
            count_retained_tokens(n),
        )
        for n in sorted(set(lengths))
    ]
    assert set(
        collect_sorted_rows(histogram_df, "total_documents", "total_tokens")
    ) == {(100, sum(lengths))}
    limits = [*range(120), 2048, 10**10]
    assert collect_sorted_rows(truncated_totals(histogram_df, limits)) == [
        (limit, sum(length > limit for length in lengths), count_retained_tokens(limit))
        for limit in limits
    ]
    quantiles_df = length_quantiles(
        histogram_df, [percent / 100 for percent in range(1, 101)]
    )
    assert [length for _, length in collect_sorted_rows(quantiles_df)] == lengths


def test_empty_input_returns_empty_histogram_and_no_pieces(spark, encoder):
    assert length_histogram(make_documents_df(spark, []), encoder).collect() == []
    assert pack_examples(make_documents_df(spark, []), encoder).collect() == []


def test_dot_product_bin_packing_matches_reference():
    rng = random.Random(0)
    capacity = np.array([64, 4, 32])
    lengths = rng.choices(range(1, 64), k=200)
    demands = [np.array([n, 1, rng.randint(0, min(n, 32))]) for n in lengths]
    expected, unplaced, bin_index, remaining = {}, list(range(200)), 0, capacity
    while unplaced:
        if candidates := [item for item in unplaced if all(demands[item] <= remaining)]:
            best = max(
                candidates,
                key=lambda item: (demands[item] / capacity) @ (remaining / capacity),
            )
            expected[best], remaining = (
                bin_index,
                capacity[0] - remaining[0],
            ), remaining - demands[best]
            unplaced.remove(best)
        else:
            bin_index, remaining = bin_index + 1, capacity
    assert (
        dict(enumerate(zip(*place_by_dot_product(np.array(demands).T, capacity))))
        == expected
    )


def test_instruction_packing_preserves_tokens_and_respects_all_limits(
    spark, encoder, ids_of
):
    # The prompts and answers are synthetic.
    answers = [
        *EDGE_CASE_TEXTS[:-1],
        *(generate_prose(seed, seed % 40) for seed in range(200)),
    ]
    examples_df = make_documents_df(spark, answers).withColumn(
        "question", F.expr("nullif(repeat('Why? ', CAST(doc_id % 9 * 10 AS INT)), '')")
    )
    limits = SequenceLimits(tokens=128, segments=3, loss_tokens=70)
    packed_df = pack_examples(
        examples_df, encoder, limits, prompt="question", pool_rows=64
    )
    pieces = sorted(packed_df.collect())

    for doc_id, question, answer in collect_sorted_rows(
        examples_df, "doc_id", "question", "text"
    ):
        doc_pieces = [piece for piece in pieces if piece.doc_id == doc_id]
        ids = [*ids_of(question), *ids_of(answer), 1]
        assert unpack_token_ids(b"".join(piece.ids for piece in doc_pieces)) == ids
        assert all(
            unpack_token_ids(p.ids) == ids[p.start : p.start + p.length]
            for p in doc_pieces
        )
        assert {piece.doc_tokens for piece in doc_pieces} == {len(ids)}
        assert sum(piece.loss_tokens for piece in doc_pieces) == len(ids_of(answer)) + 1
    sequences = group_by_sequence(pieces)
    usage = [
        np.sum([(p.length, 1, p.loss_tokens) for p in seq], 0)
        for seq in sequences.values()
    ]
    assert tuple(np.max(usage, axis=0)) == astuple(limits)

    for row in assemble_sequences(packed_df, 128, pad_id=300).collect():
        unpadded_ids = unpack_token_ids(
            b"".join(piece.ids for piece in sequences[row.sequence_id])
        )
        assert unpack_token_ids(row.ids) == unpadded_ids + [300] * (
            128 - len(unpadded_ids)
        )
        assert len(row.segments) == len(sequences[row.sequence_id])
    rerun_df = pack_examples(
        examples_df.repartition(3), encoder, limits, "question", pool_rows=64
    )
    assert sorted(rerun_df.collect()) == pieces


def test_packs_duplicate_and_very_long_rows(spark, encoder, ids_of):
    texts = [EDGE_CASE_TEXTS[-1], "twice", "twice", None]
    pieces = pack_examples(
        make_documents_df(spark, texts, ids=[1, 2, 2, None]), encoder
    ).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(ids_of(text)) + 1 for text in texts
    )
    assert all(
        sum(p.length for p in seq) <= 2048 for seq in group_by_sequence(pieces).values()
    )


def test_duplicate_rows_are_distributed_across_all_pools(spark, encoder):
    duplicates_df = make_documents_df(spark, ["same"] * 400, ids=[7] * 400)
    sequences = group_by_sequence(
        pack_examples(duplicates_df, encoder, pool_rows=40).collect()
    )
    assert len({sequence_id >> 32 for sequence_id in sequences}) == 10
    assert sum(map(len, sequences.values())) == 400


def test_corpus_is_packed_with_little_padding(spark, small_dir, ids_of):
    token_ids_by_doc = {
        row["doc_id"]: [*ids_of(row["text"]), 1]
        for row in read_stored_rows(small_dir, "documents")
    }
    pieces = packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        expected_ids = np.array(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length],
            "<u4",
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    total_tokens = sum(piece.length for piece in pieces)
    assert (
        total_tokens
        == sum(map(len, token_ids_by_doc.values()))
        > 0.98 * 2048 * len(group_by_sequence(pieces))
    )
