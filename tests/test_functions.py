"""Unit tests for the date, text, key and measure column functions."""

import datetime
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions.dates import calendar_attributes, parse_date
from starloom.functions.keys import content_key, fingerprint, natural_key
from starloom.functions.measures import mean_amount
from starloom.functions.text import fold_text, lower_ascii, trim_string_columns
from tests.support.compare import collect_sorted_rows
from tests.support.rows import create_df


def evaluate_expression(spark, expression, texts):
    df = create_df(spark, {"text": "string"}, ({"text": text} for text in texts))
    return dict(collect_sorted_rows(df.select("text", expression)))


def create_string_pairs_df(spark, *pairs):
    return create_df(
        spark, {"a": "string", "b": "string"}, (dict(zip("ab", pair)) for pair in pairs)
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_parse_date_parses_valid_dates(spark):
    expected = {
        "1/5/2021": datetime.date(2021, 1, 5),
        "01/05/2021": datetime.date(2021, 1, 5),
        "  1/5/2021 ": datetime.date(2021, 1, 5),
        "2/29/2024": datetime.date(2024, 2, 29),
        "10/10/1582": datetime.date(1582, 10, 10),
        "1/1/0001": datetime.date.min,
        "12/31/9999": datetime.date.max,
    }
    assert evaluate_expression(spark, parse_date("text"), expected) == expected


def test_parse_date_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "13/45/2021",
        "2/29/2023",
        "0/1/2021",
        "1/1/0000",
        "1/5/21",
        "2021-01-05",
    ]
    texts += [
        "1/5/2021x",
        "1/5/2021\n",
        "\t1/5/2021",
        "1/5/20211",
        "001/5/2021",
        "١/5/2021",
    ]
    assert evaluate_expression(spark, parse_date("text"), texts) == dict.fromkeys(texts)


def test_week_starts_on_sunday(spark):
    sunday_df = spark.range(1).withColumns(
        calendar_attributes(F.lit(datetime.date(2021, 1, 3)))
    )
    assert collect_sorted_rows(sunday_df.drop("id")) == [(3, 1, 2021, 1, 1, "January")]


def test_trim_removes_only_leading_and_trailing_spaces(spark):
    trimmed_df = trim_string_columns(
        create_string_pairs_df(
            spark, ("  a b ", "\ta\N{NO-BREAK SPACE}"), ("   ", None)
        )
    )
    assert collect_sorted_rows(trimmed_df) == [
        ("", None),
        ("a b", "\ta\N{NO-BREAK SPACE}"),
    ]


def test_lower_ascii_preserves_non_ascii_letters(spark):
    expected = {"AbC": "abc", "ÉA": "Éa", None: None}
    assert evaluate_expression(spark, lower_ascii(F.col("text")), expected) == expected


def test_fold_text_normalizes_case_whitespace_and_unicode(spark):
    expected = {" AB\t": "ab", "É": "é", "É\n": "é", " ": None, "": None}
    assert evaluate_expression(spark, fold_text(F.col("text")), expected) == expected


def test_natural_key_hashes_canonical_string_values(spark):
    columns = {"name": "string", "price": "decimal(12,2)", "day": "date", "age": "int"}
    row = {"name": "é", "price": Decimal("12.5"), "day": datetime.date(2021, 1, 5)}
    key = create_df(spark, columns, [row]).select(natural_key(columns)).first()[0]
    assert key == sha256("é||12.50||2021-01-05||<NULL>")


def test_content_key_prefixes_values_with_byte_length(spark):
    keys_df = create_string_pairs_df(spark, ("é", None)).select(content_key("ab"))
    assert keys_df.first()[0] == sha256("2:é-")


def test_only_natural_key_collides_on_delimiter_and_null_sentinel(spark):
    df = create_string_pairs_df(
        spark, ("a||b", "c"), ("a", "b||c"), (None, "a"), ("<NULL>", "a"), ("a", None)
    )
    assert len(set(collect_sorted_rows(df.select(natural_key("ab"))))) == 3
    assert len(set(collect_sorted_rows(df.select(content_key("ab"))))) == 5
    assert (
        len(set(collect_sorted_rows(df.select(*fingerprint("row", "ab").values()))))
        == 5
    )


def test_mean_amount_rounds_half_away_from_zero(spark):
    columns = {"total": "decimal(14,2)", "count": "bigint"}
    rows = [(Decimal("4.01"), 3), (Decimal("-0.01"), 20_000), (None, 0)]
    df = create_df(spark, columns, (dict(zip(columns, row)) for row in rows))
    means = collect_sorted_rows(df.select(mean_amount("total", "count")))
    assert means == [(None,), (Decimal("-0.000001"),), (Decimal("1.336667"),)]
