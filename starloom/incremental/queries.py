"""Queries that run the incremental jobs on a fresh copy of a data directory's star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.incremental import history, repairs, staged, star_load, totals
from starloom.incremental.merge import copy_star
from starloom.operators.frames import union_all
from starloom.plans.cleaning import compute_file_totals, get_rejected_rows
from starloom.plans.dimensions import get_member_keys
from starloom.schemas import (
    CUSTOMER,
    DIMENSIONS,
    FACT_TABLE,
    LOADED_FILES_TABLE,
    MEASURES,
    REJECTED_TABLE,
    STAR_TABLES,
    STORE,
    Dimension,
)
from starloom.sources.tables import read_raw, read_star, read_table


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's country and postal code."""
    return history.address_history(read_raw(spark, data_dir))


def surrogate_id_remap(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01"
) -> DataFrame:
    """Map customer ids from a full refresh as of the cutoff to those from a current refresh."""
    was_loaded = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    return history.id_remap(read_raw(spark, data_dir), CUSTOMER, was_loaded)
