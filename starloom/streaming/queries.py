"""Backfill each stream from a data directory into a new warehouse and return its results.

The input is split into several batches, and the stream is stopped and resumed between them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import money_sum
from starloom.incremental.totals import MONTHLY_MART
from starloom.operators.staging import create_temp_folder
from starloom.schemas import MEASURES, RAW_TABLE, TIME_MART
from starloom.sources.landing import unpack_deliveries
from starloom.sources.tables import read_raw, read_star, read_table
from starloom.streaming import hash_star, ingest, marts
from starloom.streaming.replay import replay, split_by_range
