"""Builders for small test tables. All people, addresses and numbers are synthetic."""

import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.schemas import FOREIGN_KEYS, SOURCE_COLUMNS, STAR_TABLES
from starloom.sources.tables import INPUT_TABLES
from starloom.star import StarSchema

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(4,1)": pa.decimal128(4, 1),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
    "decimal(20,4)": pa.decimal128(20, 4),
}

_DEFAULT_SALE = {
    **{
        name: name[-8:] if dtype == "string" else 1
        for name, dtype in SOURCE_COLUMNS.items()
    },
    "customer_email": "ann@shop.example",
    "customer_age": 30,
    "product_price": Decimal("12.50"),
    "sale_total_price": Decimal("12.50"),
    "sale_date": "1/5/2024",
    "product_release_date": "3/1/2020",
    "product_expiry_date": "3/1/2030",
    "file_id": 1,
    "loaded_at": datetime.datetime(2024, 1, 6),
}


def make_raw_sale(**overrides):
    """Return a default raw sale row with the given overrides applied."""
    return {**_DEFAULT_SALE, **overrides}


def make_fact_row(sale_id, **overrides):
    """Return a fact row, defaulting to quantity 1, total 10.00 and 1 for every foreign key."""
    defaults = {
        **dict.fromkeys(FOREIGN_KEYS, 1),
        "sale_quantity": 1,
        "sale_total_price": 10,
    }
    return {"sale_id": sale_id, **defaults, **overrides}


def make_staged_row(sale_id, hour=0, **overrides):
    return make_fact_row(
        sale_id, staged_at=datetime.datetime(2024, 1, 1, hour), **overrides
    )


def make_date_dimension_rows(dates):
    """Return date dimension rows in the given order, with ids starting at 1."""
    return [
        {
            "date_id": date_id,
            "full_date": date,
            "day": date.day,
            "month": date.month,
            "year": date.year,
            "quarter": (date.month + 2) // 3,
            "day_of_week": date.isoweekday() % 7 + 1,
            "month_name": date.strftime("%B"),
        }
        for date_id, date in enumerate(dates, start=1)
    ]


def date_range(start_date, count, step=1):
    return [start_date + datetime.timedelta(days=i * step) for i in range(count)]


def format_csv_record(row, **literal_fields):
    """Format the row as one CSV record. ``literal_fields`` are written exactly as given."""
    fields = {name: _format_csv_field(row[name]) for name in SOURCE_COLUMNS}
    return ",".join({**fields, **literal_fields}.values())


def format_csv_file(*records, line_end="\n"):
    return "".join(line + line_end for line in (",".join(SOURCE_COLUMNS), *records))


def create_arrow_table(columns, rows):
    """Create an Arrow table with the given columns, filling missing fields with null."""
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark, columns, rows):
    return spark.createDataFrame(create_arrow_table(columns, rows))


def create_raw_sales_df(spark, rows):
    return create_df(spark, INPUT_TABLES["raw_pet_sales"], rows)


def create_staged_fact_df(spark, rows):
    return create_df(spark, INPUT_TABLES["staged_fact"], rows)


def build_star_schema(spark, **tables):
    """Build a star schema from rows by table name. Omitted dimensions get one member with id 1."""
    defaults = {table: [{key: 1}] for key, table in FOREIGN_KEYS.items()}
    rows = {
        **defaults,
        "dim_date": make_date_dimension_rows([datetime.date(2023, 1, 2)]),
        **tables,
    }
    return StarSchema(
        lambda table: create_df(spark, STAR_TABLES[table], rows.get(table, ()))
    )


def write_tables(data_dir, **tables):
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, columns in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(columns, tables.get(name, ())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _format_csv_field(value):
    if value is None:
        return ""
    text = str(value)
    needs_quotes = text == "" or any(char in text for char in '",\r\n')
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text
