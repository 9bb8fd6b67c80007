"""Run refresh jobs from a data directory into a new warehouse or database and return the results."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from starloom.jobs import refresh, verification
from starloom.jobs.comparison import diff_stars
from starloom.jobs.withdrawal import withdraw_files
from starloom.operators.frames import union_all
from starloom.operators.parallel import map_together
from starloom.operators.staging import stage, create_temp_folder
from starloom.plans.marts import MART_INPUTS
from starloom.quality.deliveries import find_files_to_quarantine
from starloom.quality.reconciliation import reconcile_totals
from starloom.schemas import (
    CUSTOMER_MART,
    FACT_TABLE,
    MEASURES,
    PRODUCT_MART,
    RAW_TABLE,
    REJECTED_TABLE,
    STAR_TABLES,
    STORE_MART,
    SUPPLIER_MART,
    TIME_MART,
    Mart,
)
from starloom.sources.landing import unpack_deliveries
from starloom.sources.tables import read_raw, read_star, read_table


class _InjectedFailure(Exception):
    """Raised to abort a refresh deliberately when testing failure recovery."""


def star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the seven stored star schema tables without rebuilding them."""
    return verification.count_star_rows(read_star(spark, data_dir))
