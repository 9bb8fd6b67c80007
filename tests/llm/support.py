"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starloom.llm.tables import CORPUS_TABLES, DOCUMENT_COLUMNS
from tests.support.rows import create_arrow_table, create_df

_SYLLABLES = "an be cor di el fa gu hé in jo ka lu mo ne or pa qui ro sü ta".split()
_FUNCTION_WORDS = "the of and to a in is that it for".split()

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "anchors arrival bucket copies count fingerprint kept mass node places pool root score size "
    "span spans target toxic verdict verdict_ n_tokens matching_rows _salt _right_doc_id"
).split()


def generate_prose(seed, num_words=120):
    """Generate sentences of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_word(position):
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return word + ("." if position % 11 == 10 else "")

    return " ".join(map(generate_word, range(num_words)))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "İ ẞ É no\N{NO-BREAK SPACE}break\N{EM SPACE}space \x1c \x00 \U0001f436 漢字\N{BYTE ORDER MARK}",
    "a" * 5000,
    "same line\n\nsame line\r\nsame line\n \n \n",
    "ab " * 400,
    generate_prose(1),
    generate_prose(1),
    generate_prose(2, 40_000),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_rows(texts, ids=None, sources=None):
    ids, sources = ids or range(len(texts)), sources or [None] * len(texts)
    return [
        dict(zip(("doc_id", "text", "source"), row)) for row in zip(ids, texts, sources)
    ]


def make_documents_df(spark, texts, ids=None, sources=None):
    """Create a documents DataFrame, with IDs starting at 0 by default.

    Includes extra columns whose names collide with those used by the operators.
    """
    df = create_df(spark, DOCUMENT_COLUMNS, make_document_rows(texts, ids, sources))
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "dotted.name"], F.lit("extra"))
    )


def write_corpus(data_dir, **tables):
    """Write the corpus tables to ``data_dir``; omitted tables are written empty."""
    for name, columns in CORPUS_TABLES.items():
        pq.write_table(
            create_arrow_table(columns, tables.get(name, ())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_stored_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
