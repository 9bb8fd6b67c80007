"""Storage-independent read access to a star schema."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from starloom.operators.lookup import join_lookup_tables
from starloom.schemas import FACT_TABLE

if TYPE_CHECKING:
    from starloom.sources.warehouse import Version


class StarSchema:
    """The fact table and its six dimension tables, each loaded lazily.

    ``open_table`` maps a table name such as ``dim_store`` to a DataFrame, so the schema can be
    backed by a warehouse ``version``, a database or a dictionary of DataFrames.
    """

    def __init__(
        self, open_table: Callable[[str], DataFrame], version: Version | None = None
    ):
        self.table = functools.cache(open_table)
        self.version = version

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT_TABLE)

    def members(self, dimension: str, *attributes: str) -> DataFrame:
        """Select a dimension's ID and the given attributes, prefixed as in ``store_city``.

        Date dimension attributes such as ``full_date`` are not prefixed.
        """
        prefix = "" if dimension == "date" else f"{dimension}_"
        return self.table(f"dim_{dimension}").selectExpr(
            f"{dimension}_id", *(f"`{name}` AS `{prefix}{name}`" for name in attributes)
        )

    def sales(
        self, *columns: str, how: str = "inner", **attributes: Sequence[str]
    ) -> DataFrame:
        """Join fact ``columns`` with the IDs and selected attributes of the given dimensions.

        ``star.sales("sale_quantity", store=["city"], date=[])`` returns the quantity and city of
        every sale with a matching store and date; ``how="left"`` also keeps unmatched sales.
        """
        lookups = {
            f"{name}_id": self.members(name, *attrs)
            for name, attrs in attributes.items()
        }
        return join_lookup_tables(
            self.fact.select(*dict.fromkeys([*lookups, *columns])), lookups, how
        )
