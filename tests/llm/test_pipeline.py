"""Tests for the corpus pipeline stages, chained and in isolation, using synthetic texts."""

import collections
import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm.tables import DOCUMENT_COLUMNS
from starloom.llm.tokens import DEFAULT_TOKENIZER_FILE, TOKENIZER_DIR_ENV_VAR
from starloom.operators.staging import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    generate_prose,
    write_corpus,
)


def test_packed_token_ids_reflect_every_stage(spark, tmp_path):
    clean_texts = [generate_prose(seed, 1000) for seed in range(12)]
    pii_text = f"{generate_prose(20)} mail ann@shop.example now"
    rejected_texts = [
        None,
        "too short",
        " | ".join(generate_prose(21).upper().split()),
        clean_texts[0],
        clean_texts[1] + " x",
    ]
    texts = [*clean_texts, pii_text, *rejected_texts]
    data_dir = write_corpus(tmp_path, documents=make_document_rows(texts))
    pieces = corpus_pipeline.run(spark, data_dir).collect()

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)
    )
    token_ids_by_doc = collections.defaultdict(list)
    for doc_id, _, id_bytes in sorted(
        {(p.doc_id, p.start, bytes(p.ids)) for p in pieces}
    ):
        token_ids_by_doc[doc_id] += np.frombuffer(id_bytes, "<u4").tolist()
    decoded = [
        tokenizer.decode(token_ids[:-1]) for token_ids in token_ids_by_doc.values()
    ]
    assert decoded == [*clean_texts, pii_text.replace("ann@shop.example", "[EMAIL]")]
    copies = collections.Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert set(copies.values()) == {1, 2} and 18 <= copies.total() <= 21


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    ids = [None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9, 10]
    documents_df = stage(
        make_documents_df(spark, EDGE_CASE_TEXTS, ids, sources=[None, "a"] * 6)
    )
    *stage_dfs, packed_df = (
        run_stage(spark, documents_df, str(tmp_path))
        for _, run_stage in corpus_pipeline.STAGES
    )
    assert all(dict(df.dtypes) == DOCUMENT_COLUMNS for df in stage_dfs)
    quality_count, deduplicated_count, masked_count, mixed_count = (
        len(df.collect()) for df in stage_dfs
    )
    assert (quality_count, deduplicated_count, masked_count) == (
        3,
        9,
        12,
    ) and 9 <= mixed_count <= 18
    assert packed_df.filter("start = 0").count() == 12


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
