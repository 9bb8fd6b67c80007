"""Tests for the corpus queries: output schemas and the results expressible in plain SQL."""

import zlib

import duckdb
import pytest

from starloom.definitions import load_sql_definition
from starloom.llm import queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    read_stored_rows,
    write_corpus,
)
from tests.support.compare import assert_tables_equal, collect_sorted_rows

EXPECTED_SCHEMAS = {
    queries.personal_data_spans: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,"
    "n_phone:bigint,base_sha256:string,spans:string",
    queries.packed_pieces: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,"
    "doc_tokens:bigint,sequence_id:bigint,offset:bigint",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.shuffled_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.token_length_histogram: "n_tokens:bigint,documents:bigint",
}


@pytest.fixture(scope="module")
def mixed_dir(small_dir, tmp_path_factory):
    edge_case_rows = make_document_rows(
        EDGE_CASE_TEXTS[:-1], ids=range(-len(EDGE_CASE_TEXTS), 0)
    )
    rows = [*edge_case_rows, *read_stored_rows(small_dir, "documents")]
    return write_corpus(tmp_path_factory.mktemp("corpus"), documents=rows)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_expected_schema_and_no_rows(spark, tmp_path, query):
    result_df = query(spark, write_corpus(tmp_path))
    assert result_df.schema.simpleString().startswith(
        f"struct<{EXPECTED_SCHEMAS[query]}"
    )
    assert result_df.collect() == []


def test_base_quality_metrics_match_sql_definition(spark, mixed_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{mixed_dir}/documents.parquet'"
        )
        expected = connection.sql(
            load_sql_definition("base_quality_measures")
        ).to_arrow_table()
    verdicts_df = queries.quality_verdicts(spark, mixed_dir)
    assert_tables_equal(verdicts_df.select(expected.column_names), expected)


def test_shuffled_shards_contain_every_document(spark, mixed_dir):
    texts = {
        r["doc_id"]: (r["text"] or "").encode()
        for r in read_stored_rows(mixed_dir, "documents")
    }
    shards_df = queries.shuffled_shards(spark, mixed_dir)
    assert collect_sorted_rows(
        shards_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    )
    assert {shard for (shard,) in collect_sorted_rows(shards_df, "shard")} == set(
        range(40)
    )
