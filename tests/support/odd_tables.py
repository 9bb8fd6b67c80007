"""Small input tables of edge-case rows. All data, including the malformed text, is synthetic."""

import datetime
import random
from decimal import Decimal

from starloom.schemas import DATE_TEXT_COLUMNS, DIMENSIONS, SOURCE_COLUMNS
from tests.support.rows import (
    make_date_dimension_rows,
    format_csv_file,
    format_csv_record,
    date_range,
    make_raw_sale,
    make_staged_row,
)

INT32_MAX = 2**31 - 1

_EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        "  ",
        "<NULL>",
        "a",
        " a ",
        "A",
        "a\t",
        "\N{NO-BREAK SPACE}a",
        "a||b",
        "b",
    ),
    *("é", "é", "É", "～", "\U0001f436", 'say "hi",\r\n\\'),
]
_EDGE_CASE_DATE_STRINGS = [
    *(
        "1/5/2024",
        "01/05/2024",
        " 1/5/2024 ",
        "2/29/2024",
        "12/31/2023",
        "1/1/2024",
        "9/8/2024",
    ),
    *(
        "1/4/2021",
        "12/30/2024",
        "6/30/2024",
        "7/1/2024",
        "1/1/1900",
        "3/3/2024",
        "3/4/2024",
    ),
    *(
        None,
        "",
        "2/30/2024",
        "1/5/24",
        "2024-01-05",
        "n/a",
        "1/5/2024\t",
        "1/5/2024 0:00",
    ),
]
_EDGE_CASE_VALUES_BY_TYPE = {
    "string": _EDGE_CASE_STRINGS,
    "int": [None, 0, -1, 1, 2, 3, 30, 120, 121, INT32_MAX, -INT32_MAX - 1],
    "bigint": [None, 1, 1, 2, 3, -1, 2**62],
    "decimal(4,1)": [
        None,
        0,
        Decimal("4.5"),
        Decimal("4.5"),
        Decimal("2.1"),
        Decimal("999.9"),
    ],
    "decimal(12,2)": [
        None,
        0,
        Decimal("12.50"),
        Decimal("-1.00"),
        Decimal("0.01"),
        300,
    ],
    "decimal(14,2)": [None, 0, 10, 10, 10, -10, Decimal("2.01"), Decimal("1234567.89")],
    "date": [None, *date_range(datetime.date(2021, 1, 4), 4, step=348)],
}
_MEMBER_IDS = [-3, 0, 1, 2, 5, 8, 13, 21, 34, 2**40]


def build_edge_case_tables():
    """Return edge-case rows for every input table, keyed by table name."""
    choose = random.Random(7).choice
    date_rows = make_date_dimension_rows(
        date_range(datetime.date(2021, 1, 4), 38, step=29)[::-1]
        + _year_boundary_dates()
    )
    fact_rows = _make_fact_rows(choose, date_rows)
    return {
        "raw_pet_sales": _make_raw_sales_rows(choose),
        "load_manifest": _make_manifest_rows(),
        "csv_files": _make_delivery_rows(choose),
        **{
            f"star_{dimension.name}": _make_dimension_rows(choose, dimension)
            for dimension in DIMENSIONS
        },
        "star_date": date_rows,
        "star_fact": fact_rows,
        "staged_fact": _make_staged_rows(fact_rows),
    }


def _year_boundary_dates():
    return date_range(datetime.date(2022, 12, 29), 4)


def _make_edge_case_sale(choose):
    overrides = {"sale_date": choose(_EDGE_CASE_DATE_STRINGS)}
    for column in [
        "sale_total_price",
        *(choose(list(SOURCE_COLUMNS)) for _ in range(5)),
    ]:
        is_date = column in DATE_TEXT_COLUMNS
        overrides[column] = choose(
            _EDGE_CASE_DATE_STRINGS
            if is_date
            else _EDGE_CASE_VALUES_BY_TYPE[SOURCE_COLUMNS[column]]
        )
    return make_raw_sale(**overrides)


def _make_raw_sales_rows(choose):
    rows_by_file = {
        file_id: [_make_edge_case_sale(choose) for _ in range(25)]
        for file_id in range(1, 6)
    }
    rows_by_file[6] = [
        dict.fromkeys(SOURCE_COLUMNS),
        make_raw_sale(seller_first_name="a||b", seller_last_name="c"),
        make_raw_sale(seller_first_name="a", seller_last_name="b||c"),
        make_raw_sale(customer_email=None),
        make_raw_sale(customer_email="<NULL>"),
        make_raw_sale(
            customer_email=" ANN@shop.example",
            customer_country="moved",
            sale_date="2/1/2024",
        ),
        make_raw_sale(product_size="\U0001f436" * 20, customer_postal_code="x" * 21),
        make_raw_sale(product_description="long " * 8000),
        make_raw_sale(),
        make_raw_sale(),
    ]
    rows_by_file[7] = rows_by_file[6][::-1]
    rows_by_file[8] = rows_by_file[6][:-1]
    rows_by_file[9] = rows_by_file[1]
    first_load_time = datetime.datetime(2024, 1, 11)
    return [
        {
            **row,
            "file_id": file_id,
            "loaded_at": first_load_time + datetime.timedelta(file_id % 7 * 43),
        }
        for file_id, rows in rows_by_file.items()
        for row in rows
    ]


def _make_manifest_rows():
    entries = [
        (1, 1, 24),
        (2, 1, 25),
        (2, 1, None),
        (3, 1, 25),
        (3, 2, 30),
        (4, 1, None),
    ]
    entries += [(6, 1, 10), (6, 1, 10), (9, 1, 25), (20, 1, 5), (21, 1, 0)]
    return [
        {
            "file_id": file_id,
            "file_name": "sales.csv",
            "announced_at": datetime.datetime(2024, 1, day),
            "expected_rows": expected_rows,
        }
        for file_id, day, expected_rows in entries
    ]


def _make_delivery_rows(choose):
    valid_record = format_csv_record(make_raw_sale())
    contents = [
        format_csv_file(
            *(format_csv_record(_make_edge_case_sale(choose)) for _ in range(30))
        ),
        "﻿"
        + format_csv_file(
            *(format_csv_record(_make_edge_case_sale(choose)) for _ in range(9)),
            line_end="\r\n",
        ),
        format_csv_file(valid_record, valid_record).rstrip("\n"),
        format_csv_file(valid_record, valid_record),
        format_csv_file(
            format_csv_record(
                make_raw_sale(), product_price="1.005", sale_total_price="-2.5"
            )
        ),
        "",
        format_csv_file(),
        "only a header",
        format_csv_file(
            valid_record,
            format_csv_record(
                make_raw_sale(), customer_age="n/a", product_size="x" * 21
            ),
        ),
        format_csv_file(
            format_csv_record(make_raw_sale(), product_rating="999.95"),
            valid_record,
            valid_record + ",extra",
        ),
        format_csv_file(format_csv_record(make_raw_sale(), product_size=" " * 21)),
        format_csv_file(
            valid_record,
            format_csv_record(make_raw_sale(), store_name='"open'),
            valid_record,
        ),
        format_csv_file(valid_record, "", valid_record),
    ]
    file_names = ["sales (1).csv", "100% [b]+{c}.csv", "_café.csv", "sales (1).csv"]
    return [
        {
            "file_id": index - 2,
            "file_name": file_names[index % len(file_names)],
            "received_at": datetime.datetime(2025, 1, 1 + index % 4),
            "expected_rows": {0: 30, 3: 5, 5: 0, 6: 1}.get(index),
            "content": content,
        }
        for index, content in enumerate(contents)
    ]


def _make_dimension_rows(choose, dimension):
    def make_member(member_id):
        columns = dimension.attribute_columns
        values = {
            name: choose(_EDGE_CASE_VALUES_BY_TYPE[dtype][:8])
            for name, dtype in columns.items()
        }
        return {dimension.id_column: member_id, **values}

    members = [make_member(member_id) for member_id in _MEMBER_IDS]
    default_attributes = {
        name: make_raw_sale()[source] for name, source in dimension.sources.items()
    }
    default_attributes.update(
        release_date=datetime.date(2020, 3, 1), expiry_date=datetime.date(2030, 3, 1)
    )
    duplicate_members = [
        {**default_attributes, dimension.id_column: member_id} for member_id in (51, 50)
    ]
    return [*members, *duplicate_members, {dimension.id_column: 60}]


def _make_fact_rows(choose, date_rows):
    foreign_keys = [*_MEMBER_IDS, *[1] * 6, 50, None, 99]
    rows = [
        {
            **{dimension.id_column: choose(foreign_keys) for dimension in DIMENSIONS},
            "date_id": choose([*(row["date_id"] for row in date_rows), None, 999]),
            "sale_quantity": choose(_EDGE_CASE_VALUES_BY_TYPE["int"]),
            "sale_total_price": choose(_EDGE_CASE_VALUES_BY_TYPE["decimal(14,2)"]),
        }
        for _ in range(200)
    ]
    same_visit_rows = [{**row, "product_id": choose([2, 5])} for row in rows[:60]]
    null_member_keys = {dimension.id_column: 60 for dimension in DIMENSIONS}
    rows += [*same_visit_rows, *rows[:5], {}, {**null_member_keys, "date_id": 3}]
    return [{**row, "sale_id": sale_id} for sale_id, row in enumerate(rows, start=1)]


def _make_staged_rows(fact_rows):
    return [
        {**fact_rows[0], "staged_at": datetime.datetime(2024, 1, 1)},
        make_staged_row(2, hour=1, store_id=5),
        make_staged_row(2, hour=2, store_id=None),
        make_staged_row(2, hour=2, store_id=2),
        make_staged_row(3, hour=1, sale_total_price=Decimal("-1.005")),
        make_staged_row(3, hour=2, sale_quantity=INT32_MAX + 1),
        make_staged_row(len(fact_rows), store_id=51),
        make_staged_row(1000, sale_total_price=Decimal("999999999999.9949")),
        make_staged_row(1001, sale_total_price=Decimal("999999999999.995")),
        make_staged_row(1002),
        make_staged_row(1002),
        make_staged_row(5000, date_id=999, sale_quantity=INT32_MAX + 1),
        make_staged_row(None),
        make_staged_row(None),
        make_staged_row(
            None, customer_id=None, sale_quantity=None, sale_total_price=None
        ),
        make_staged_row(None, product_id=99),
    ]
